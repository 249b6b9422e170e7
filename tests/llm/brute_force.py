"""Brute-force Python reference implementations of the operators. Too slow for production use."""

import hashlib
import itertools
import os
import re
import string
import struct
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

Texts = Mapping[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def exact_duplicate_groups(texts: Texts) -> list[tuple]:
    """Return ``(doc_id, keep_id, group_size)`` for each document, grouping by whitespace-normalised text."""
    normalised = {
        doc_id: re.sub(r"[ \t-\r]+", " ", text or "")
        for doc_id, text in sorted(texts.items())
    }
    keep_ids = {}
    group_sizes = Counter(normalised.values())
    return [
        (doc_id, keep_ids.setdefault(text, doc_id), group_sizes[text])
        for doc_id, text in normalised.items()
    ]


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_pairs(
    texts: Texts, width: int, threshold_percent: int
) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: shingle_set
        for doc_id, text in sorted(texts.items())
        if (shingle_set := shingles(text, width))
    }
    similarities = {}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        intersection_size = len(left_set & right_set)
        if 100 * intersection_size >= threshold_percent * (
            union_size := len(left_set) + len(right_set) - intersection_size
        ):
            similarities[left_id, right_id] = intersection_size / union_size
    return similarities


def components(node_ids, edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def remove_duplicate_substrings(
    texts: Texts, width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if (window := content[start : start + width]) in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining
    return results


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_duplicate_lines(
    texts: Texts, max_edits: int, min_chars: int
) -> set[tuple[int, int]]:
    """Return ``(doc_id, line_no)`` for each non-blank line that is an exact or near duplicate of an earlier line."""

    def is_near_duplicate(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return comparable and edit_distance(line, other) <= max_edits

    seen, duplicates = set(), set()
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\v\f\r"):
                if line in seen or any(
                    is_near_duplicate(line, other) for other in seen
                ):
                    duplicates.add((doc_id, line_no))
                seen.add(line)
    return duplicates


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def ids_digest(ids: list[int]) -> str:
    return sha256(struct.pack(f"<{len(ids)}I", *ids))
