"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based exact set similarity search" (2021). Here, *tokens* are shingles.

1. Documents with identical token sets form an equivalence *class*, represented by its smallest id. Documents with too
   many tokens that occur nowhere else are pruned, as they cannot overlap enough even with the union of all others.
2. The rest are partitioned into *groups* of bounded size by their smallest token, which similar sets tend to share.
   Each group's token union is stored; indexed by token, these unions form the token-group matrix.
3. Each query probes the matrix with its rarest tokens (prefix filtering). A group that contains none of them cannot
   reach the threshold.
4. For the remaining groups, the query's overlap with the union is an upper bound on its overlap with any member.
   Members are compared exactly only if that bound meets the threshold.

Every step is exact, except that shingles are represented by 64-bit hashes.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from logsieve.errors import InvalidOptionError
from logsieve.llm.support.arrays import Ragged
from logsieve.llm.support.components import connected_components, spanning_links
from logsieve.llm.support.documents import (
    map_texts,
    compute_sum,
    select_texts,
    exclude_documents,
)
from logsieve.llm.support.shingles import shingle_sets
from logsieve.llm.support.singletons import KeyOccurrences, count_singletons
from logsieve.operators.skew import (
    add_salt,
    salted_join,
    totals_per_salt,
    salted_lookup_join,
    split_groups_by_weight,
    with_group_totals,
)
from logsieve.scratch import Workspace, workspace
from logsieve.workers import map_groups

# Expected maximum size of a group, and of each query batch compared against it.
_GROUP_TOKENS = 2**16
_GROUP_MEMBERS = 32

_UNION, _MEMBER, _QUERY = range(3)
_COMPARISON_KEY = ("group_id", "lane", "piece")


@dataclass(frozen=True)
class SimilarityOptions:
    """Shingle length (``words``) and the minimum Jaccard similarity (``percent``) for two documents to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise InvalidOptionError(
                f"Shingles need a word or more, and the percentage must be 1 to 100: {self}"
            )

    def reached(
        self, overlap: Column | np.ndarray, union_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        return overlap * 100 >= union_size * self.percent


def near_duplicate_components(
    documents: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the smallest id in the document's connected component of the similarity graph, and ``class_id``
    is the smallest id with an identical shingle set. A first pass compares documents within their own group and against
    a few hub groups. The full search then skips pairs that are already connected, so the cost of a near-duplicate
    cluster is linear in its size.

    Null, empty or blank texts have no shingles and never match. Long texts are not truncated. Rows with a null id are
    dropped, duplicate ids count once, other columns are ignored, and empty input returns no rows.
    """
    with workspace(documents.sparkSession) as work:
        matrix = TokenGroupMatrix(select_texts(documents), similarity, work)
        initial_components = connected_components(
            matrix.spanning_links(matrix.likely_groups()), work
        )
        new_edges = matrix.spanning_links(
            matrix.possible_groups(apart_from=initial_components)
        )
        components = connected_components(
            new_edges.union(initial_components), work
        ).withColumnRenamed("doc_id", "class_id")
        labelled = salted_lookup_join(
            matrix.classes, components, ["class_id"], ["doc_id"]
        )
        component_id = coalesce("component_id", "class_id").alias("component_id")
        return work.result(
            labelled.select("doc_id", "n_shingles", component_id, "class_id")
        )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the mapping from ``doc_id`` to ``class_id``.

    Pairing classes keeps duplicates from multiplying the output. Each pair has a ``doc_id``, a greater ``other_id`` and
    their ``jaccard`` similarity. Edge cases are handled as in ``near_duplicate_components``.
    """
    with workspace(documents.sparkSession) as work:
        matrix = TokenGroupMatrix(select_texts(documents), similarity, work)
        empty_components = matrix.classes.select(
            "doc_id", col("doc_id").alias("component_id")
        ).limit(0)
        edges = matrix.all_links(
            matrix.own_groups().union(
                matrix.possible_groups(apart_from=empty_components)
            )
        )
        return work.result(edges.distinct()), work.result(
            matrix.classes.select("doc_id", "class_id")
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_components``, with all its columns."""
    components = near_duplicate_components(documents, similarity)
    return exclude_documents(documents, components.where("doc_id != component_id"))


class TokenGroupMatrix:
    """Materialised token-group index of a corpus. A *candidate* pairs a query ``doc_id`` with a target ``group_id``."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityOptions, work: Workspace
    ) -> None:
        self._similarity, self._work = similarity, work
        self.classes = work.save(
            _assign_equivalence_classes(
                work.save(_profile_shingle_sets(texts, similarity.words))
            )
        )
        self._membership = work.save(
            _partition(_find_candidate_documents(texts, self.classes, similarity, work))
        )
        # Membership grows with the corpus, so use a sort-merge join even when it is small enough to broadcast.
        self._sets = work.save(
            _build_token_sets(
                texts.join(self._membership.hint("merge"), "doc_id"), similarity.words
            )
        )
        self._unions = work.save(_unions(self._sets))
        self._probes = work.save(
            _select_prefix_tokens(
                self._sets, work.save(_find_shared_tokens(self._unions)), similarity
            )
        )

    def own_groups(self) -> DataFrame:
        multi_member_groups = self._unions.where("members > 1").select("group_id")
        return self._membership.join(multi_member_groups, "group_id").select(
            "doc_id", "group_id"
        )

    def likely_groups(self) -> DataFrame:
        """Return first-pass candidates: each document's own group and the hub group of each of its prefix tokens.

        A token's hub is the set in which it has the earliest relative position. In a near-duplicate cluster, that is
        the document with the least unique content, which most of the others match.
        """
        hub_agg = (F.max, struct(col("left") / col("size"), "group_id"))
        hubs = with_group_totals(
            self._probes, ["token"], ["doc_id"], hub=hub_agg
        ).where("hub.group_id != group_id")
        return self.own_groups().union(hubs.select("doc_id", "hub.group_id").distinct())

    def possible_groups(self, apart_from: DataFrame) -> DataFrame:
        """Return all other groups where a query may match a set no larger than its own, outside its current component.

        At the first token two sets share, their remaining token counts (``left``) give an upper bound on their overlap.
        This positional filter is applied between components, then against groups, then per query. Documents in the same
        component are therefore never paired, and a large component is expanded only if a query could match it.
        """
        meets_threshold = self._similarity.reached
        save = self._work.save
        size = col("size")
        remaining = col("left")
        max_overlap = least(remaining, col("target_left"))
        target_size = col("target_size")
        may_match = (target_size <= col("largest")) & meets_threshold(
            max_overlap, greatest(size + target_size - max_overlap, size)
        )

        labelled = self._probes.join(apart_from, "doc_id", "left")
        probes = save(
            labelled.withColumns(
                {"component_id": coalesce("component_id", "doc_id"), "largest": size}
            )
        )
        indexed = probes.where(
            meets_threshold(remaining, size * 2 - remaining)
        ).withColumnRenamed("component_id", "target")
        target_bounds = F.min(size).alias("target_size"), F.max(remaining).alias(
            "target_left"
        )
        postings = save(
            indexed.groupBy(
                "token", "target", col("group_id").alias("target_group")
            ).agg(*target_bounds)
        )
        query_bounds = probes.groupBy("token", "component_id").agg(
            F.min(size).alias("size"),
            F.max(size).alias("largest"),
            F.max(remaining).alias("left"),
        )
        component_pairs = query_bounds.join(
            indexed.groupBy("token", "target").agg(*target_bounds), "token"
        )
        component_pairs = component_pairs.where(
            may_match & (col("component_id") != col("target"))
        ).select(*query_bounds.columns, "target")
        candidate_groups = salted_join(
            postings, component_pairs, ["token", "target"], ["target_group"]
        )
        candidate_groups = save(
            candidate_groups.where(may_match).select("component_id", *postings.columns)
        )
        return (
            salted_join(
                probes, candidate_groups, ["token", "component_id"], ["group_id"]
            )
            .where(may_match & (col("target_group") != col("group_id")))
            .select("doc_id", col("target_group").alias("group_id"))
            .distinct()
        )

    def spanning_links(self, candidates: DataFrame) -> DataFrame:
        """Verify the candidates and return a subset of their edges that preserves connectivity."""
        find_edges = partial(_find_spanning_edges, similarity=self._similarity)
        return map_groups(
            self.meetings(candidates),
            _COMPARISON_KEY,
            find_edges,
            "doc_id bigint, other_id bigint",
        )

    def all_links(self, candidates: DataFrame) -> DataFrame:
        find_edges = partial(_find_all_edges, similarity=self._similarity)
        schema = "doc_id bigint, other_id bigint, jaccard double"
        return map_groups(
            self.meetings(candidates), _COMPARISON_KEY, find_edges, schema
        )

    def meetings(self, candidates: DataFrame) -> DataFrame:
        """Split each group's queries into bounded batches (``piece``), each with a copy of the union and members.

        A hot group can need more copies than a single task could produce, so batches are assigned to buckets
        (``lane``). The group is shuffled once to each bucket and then replicated locally for that bucket's batches.
        """
        with_sizes = self._work.save(
            candidates.join(self._membership.select("doc_id", "n_shingles"), "doc_id")
        )
        queries = self._work.save(
            split_groups_by_weight(
                with_sizes, ["group_id"], ["doc_id"], _document_weight(), _GROUP_TOKENS
            )
        )
        queries = queries.withColumn("lane", _lane_id())
        lanes = queries.groupBy("group_id", "lane").agg(
            collect_set("piece").alias("pieces")
        )
        rows_by_side = {
            _UNION: lanes.join(self._unions, "group_id").withColumn(
                "doc_id", lit(None).cast("bigint")
            ),
            _MEMBER: lanes.join(self._sets, "group_id"),
            _QUERY: queries.join(self._sets.drop("group_id"), "doc_id").withColumn(
                "pieces", array("piece")
            ),
        }
        union_rows, member_rows, query_rows = (
            rows.select(
                "group_id",
                "lane",
                "pieces",
                lit(side).alias("side"),
                "doc_id",
                "tokens",
            )
            for side, rows in rows_by_side.items()
        )
        partitioned = (
            union_rows.union(member_rows)
            .union(query_rows)
            .repartition("group_id", "lane")
        )
        return partitioned.withColumn("piece", explode("pieces")).drop("pieces")


def _profile_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], shingle_size)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "first_token": np.append(sets.values, 0)[sets.starts],
                "set_digest": [
                    hashlib.blake2b(tokens, digest_size=16).digest() for tokens in sets
                ],
            }
        )

    return map_texts(
        texts,
        profile_batch,
        "doc_id bigint, n_shingles bigint, first_token bigint, set_digest binary",
    )


def _assign_equivalence_classes(profiles: DataFrame) -> DataFrame:
    classes = with_group_totals(
        profiles, ["set_digest"], ["doc_id"], class_id=(F.min, "doc_id")
    ).drop("set_digest")
    return classes.withColumn(
        "class_id",
        when(col("n_shingles") > 0, col("class_id")).otherwise(col("doc_id")),
    )


def _find_candidate_documents(
    texts: DataFrame, classes: DataFrame, similarity: SimilarityOptions, work: Workspace
) -> DataFrame:
    """Return the class representatives that share enough tokens with the rest of the corpus to possibly match."""

    def extract_tokens(batch: pa.RecordBatch) -> KeyOccurrences:
        sets = shingle_sets(batch["text"], similarity.words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.lengths)
        return KeyOccurrences(
            sets.values.view(np.uint64), doc_ids, np.zeros(len(doc_ids), np.int32)
        )

    singleton_counts = count_singletons(
        texts, extract_tokens, compute_sum(classes, "n_shingles")
    )
    representatives = classes.where("doc_id = class_id AND n_shingles > 0").join(
        singleton_counts, "doc_id", "left"
    )
    n_shared = col("n_shingles") - coalesce(get("singletons", 0), lit(0))
    return work.save(
        representatives.where(similarity.reached(n_shared, col("n_shingles"))).drop(
            "parts", "singletons"
        )
    )


def _document_weight() -> Column:
    return greatest("n_shingles", lit(_GROUP_TOKENS // _GROUP_MEMBERS))


def _lane_id() -> Column:
    """Assign n query batches to 8 * sqrt(n) buckets of up to sqrt(n) / 4 batches each.

    Small buckets are preferred because comparing against a group costs more than shuffling it.
    """
    return floor(8 * sqrt("piece"))


def _partition(candidate_docs: DataFrame) -> DataFrame:
    with_magnitude = candidate_docs.withColumn("magnitude", floor(log2("n_shingles")))
    grouped = split_groups_by_weight(
        with_magnitude,
        ["first_token", "magnitude"],
        ["doc_id"],
        _document_weight(),
        _GROUP_TOKENS,
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        xxhash64("first_token", "magnitude", "piece").alias("group_id"),
    )


def _build_token_sets(members: DataFrame, shingle_size: int) -> DataFrame:
    def with_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "tokens", shingle_sets(batch["text"], shingle_size).to_lists()
        )

    schema = "doc_id bigint, group_id bigint, tokens array<bigint>"
    return map_texts(members.select("doc_id", "group_id", "text"), with_tokens, schema)


def _unions(sets: DataFrame) -> DataFrame:
    token_union = sort_array(array_distinct(flatten(collect_list("tokens"))))
    return sets.groupBy("group_id").agg(
        count("*").alias("members"), token_union.alias("tokens")
    )


def _find_shared_tokens(unions: DataFrame) -> DataFrame:
    """Return tokens found in multiple groups, with the total ``groups`` count on each (``token``, ``salt``) row."""
    group_tokens = add_salt(unions, ["group_id"]).select(
        "salt", explode("tokens").alias("token")
    )
    return totals_per_salt(group_tokens, ["token"], groups=(F.sum, lit(1))).where(
        "groups > 1"
    )


def _select_prefix_tokens(
    sets: DataFrame, shared_tokens: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return each set's prefix: the tokens that could be the first it shares with a similar set in another group.

    All sets use the same token order, by ascending group frequency. Tokens found in only one group sort first and
    cannot match across groups, so they only contribute to the set size. ``left`` is the number of remaining tokens,
    including the current one.
    """
    size = F.size("tokens").cast("bigint").alias("size")
    doc_tokens = add_salt(sets, ["group_id"]).select(
        "salt", "doc_id", "group_id", size, "tokens"
    )
    doc_tokens = (
        doc_tokens.withColumn("token", explode("tokens"))
        .drop("tokens")
        .join(shared_tokens, ["token", "salt"])
    )
    sorted_tokens = sort_array(collect_list(struct("groups", "token"))).alias("shared")
    return (
        doc_tokens.groupBy("doc_id", "group_id", "size")
        .agg(sorted_tokens, count("*").alias("count"))
        .select(
            "doc_id",
            "group_id",
            "size",
            "count",
            posexplode("shared").alias("rarity", "cell"),
        )
        .withColumn("left", col("count") - col("rarity"))
        .where(similarity.reached(col("left"), col("size")))
        .select("doc_id", "group_id", "size", "left", "cell.token")
    )


def _find_spanning_edges(batch: pa.Table, similarity: SimilarityOptions) -> pa.Table:
    doc_ids, other_ids, _ = _match_group(batch, similarity)
    return pa.table(
        list(spanning_links(doc_ids, other_ids)), names=["doc_id", "other_id"]
    )


def _find_all_edges(batch: pa.Table, similarity: SimilarityOptions) -> pa.Table:
    doc_ids, other_ids, jaccard = _match_group(batch, similarity)
    edges = {
        "doc_id": np.minimum(doc_ids, other_ids),
        "other_id": np.maximum(doc_ids, other_ids),
        "jaccard": jaccard,
    }
    return pa.table(edges).filter(doc_ids != other_ids)


def _match_group(
    batch: pa.Table, similarity: SimilarityOptions
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, member ids and Jaccard similarities of the pairs that meet the threshold."""
    union_rows, member_rows, query_rows = (
        batch.filter(pc.equal(batch["side"], side))
        for side in (_UNION, _MEMBER, _QUERY)
    )
    token_union = Ragged.of_lists(union_rows["tokens"]).values
    query_sets = Ragged.of_lists(query_rows["tokens"])
    member_sets = Ragged.of_lists(member_rows["tokens"])
    query_columns = _token_indices(query_sets, token_union)
    candidate_idx = np.flatnonzero(
        similarity.reached(
            query_columns.lengths,
            np.maximum(query_sets.lengths, member_sets.lengths.min()),
        )
    )
    if not len(candidate_idx):
        return candidate_idx, candidate_idx, np.empty(0)
    overlaps = (
        _build_incidence_matrix(query_columns.take(candidate_idx), token_union)
        @ _build_incidence_matrix(
            _token_indices(member_sets, token_union), token_union
        ).T
    ).astype(int)
    union_sizes = (
        query_sets.lengths[candidate_idx, None] + member_sets.lengths - overlaps
    )
    query_idx, member_idx = np.nonzero(similarity.reached(overlaps, union_sizes))
    jaccard = overlaps[query_idx, member_idx] / union_sizes[query_idx, member_idx]
    return (
        query_rows["doc_id"].to_numpy()[candidate_idx[query_idx]],
        member_rows["doc_id"].to_numpy()[member_idx],
        jaccard,
    )


def _token_indices(sets: Ragged, token_union: np.ndarray) -> Ragged:
    """Map each token to its index in ``token_union``, dropping tokens that are not present."""
    columns = np.searchsorted(token_union, sets.values) % len(token_union)
    return Ragged(columns, sets.offsets).where(token_union[columns] == sets.values)


def _build_incidence_matrix(columns: Ragged, token_union: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(columns), len(token_union)))
    matrix[columns.row_numbers(), columns.values] = 1
    return matrix
