"""Language identification that combines a text model with markup and host signals.

Four signals are multiplied into one posterior over the known languages and ``und`` (undetermined):

* the likelihood of the text under naive Bayes models of hashed character bigrams and trigrams;
* the language declared in the markup, weighted by a configurable reliability;
* the host suffix, if it is the country-code TLD of a country with one main language;
* a host prior, estimated from the host's other documents and smoothed hierarchically: host towards domain, domain
  towards suffix, and suffix towards the whole corpus.

The likelihood dominates for long texts. The other signals matter for short ones, which a text model alone gets wrong.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_prepend,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    when,
    zip_with,
)

from logsieve.errors import InvalidOptionError
from logsieve.functions.basics import let, total
from logsieve.llm.support.arrays import Ragged
from logsieve.llm.support.counting import count_features
from logsieve.llm.support.documents import (
    map_texts,
    deduplicate_by_id,
    sanitise_text,
    exclude_documents,
)
from logsieve.llm.support.words import LETTER, casefold_and_classify
from logsieve.operators.skew import with_group_totals
from logsieve.scratch import workspace

UNDETERMINED = "und"

# Country-code TLDs with one clearly dominant language.
SUFFIXES_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "vi": "vn",
    "zh": "cn tw",
}

_BUCKETS = 2**16
_MAX_MODEL_BYTES = 2**27
# Each character appears in two bigrams and three trigrams, which naive Bayes would treat as five independent features.
_FEATURES_PER_CHARACTER = 5
# Fraction of a language's features modelled as uniform, to allow for names, quotations and noise.
_FOREIGN_SHARE = 0.05
_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Log probability ratios per language and feature bucket, relative to the uniform distribution of ``und``."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


@dataclass(frozen=True)
class PriorWeights:
    """Weights for the non-text signals.

    ``declaration`` is the probability that a declared language is not just a template default, ``suffix_odds`` is the
    factor by which a country-code TLD favours its language, and ``smoothing`` is the pseudo-count, in documents, given
    to the parent level's prior.
    """

    declaration: float = 0.8
    suffix_odds: float = 5.0
    smoothing: float = 10.0

    def __post_init__(self) -> None:
        if not (
            0 <= self.declaration < 1 and self.suffix_odds > 0 and self.smoothing > 0
        ):
            raise InvalidOptionError(
                f"No evidence can be certain, and odds and smoothing must be positive: {self}"
            )


def fit_text_model(
    documents: DataFrame, languages: Sequence[str] | None = None
) -> TextModel:
    """Fit a naive Bayes model on ``text``, using the primary subtag of ``lang`` as the label.

    By default all labelled languages are included. Rows without a two- or three-letter code are ignored.
    """
    labelled = documents.select(
        _primary_subtag("lang").alias("lang"), sanitise_text().alias("text")
    )
    if languages is None:
        codes = labelled.select("lang").where(col("lang") != UNDETERMINED).distinct()
        languages = sorted(row.lang for row in codes.collect())
    if len(languages) * _BUCKETS * np.float32().nbytes > _MAX_MODEL_BYTES:
        raise InvalidOptionError(
            f"A model of {len(languages)} languages is too large to broadcast; name fewer"
        )
    class_index = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    examples = labelled.withColumn("class_no", class_index).where("class_no >= 0")
    counts = count_features(examples, _extract_features, len(languages), _BUCKETS)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - _FOREIGN_SHARE) * frequencies * _BUCKETS + _FOREIGN_SHARE)
    return TextModel(tuple(languages), log_ratios.astype(np.float32))


def extract_document_signals(documents: DataFrame) -> DataFrame:
    """Prepare plain documents for ``identify_languages``, with no declared language and any ``source`` as the host."""
    host = col("source") if "source" in documents.columns else lit(None)
    return documents.select(
        "doc_id", "text", lit(None).alias("declared"), host.alias("host")
    )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract each web page's visible text, declared language and ``url`` host for ``identify_languages``."""
    html = sanitise_text("html")
    markup_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    )
    lang_attribute = regexp_extract(
        html, r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([\w-]+)""", 1
    )
    meta_pattern = r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?([\w-]+)"""
    return pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace(html, markup_pattern, " ").alias("text"),
        coalesce(
            nullif(lang_attribute, lit("")), regexp_extract(html, meta_pattern, 1)
        ).alias("declared"),
        regexp_extract(
            sanitise_text("url"), r"^\s*+(?:[\w+.-]*+:?//)?(?:[^/?#@]*+@)?([^/?#:]*)", 1
        ).alias("host"),
    )


def identify_languages(
    signals: DataFrame, model: TextModel, weights: PriorWeights = PriorWeights()
) -> DataFrame:
    """Predict ``language`` and its ``confidence`` for rows of ``doc_id``, ``text``, ``declared`` and ``host``.

    ``text_language`` is the prediction from the text alone, which is only meaningful if ``has_letters`` is true.

    Null, empty or unknown signals are omitted from the posterior, so a text without letters is classified by the other
    signals. Long texts are not truncated. Ties resolve to ``und``, then by the model's language order. Rows with a null
    id are dropped, duplicate ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    labels = [UNDETERMINED, *model.languages]
    with workspace(signals.sparkSession) as work:
        scored = work.save(_score_texts(_normalise_signals(signals), model))
        priors = _compute_priors(scored, len(labels), weights.smoothing)
        declared_odds = 1 + weights.declaration / (1 - weights.declaration) * len(
            labels
        )
        log_posteriors = array(
            *(
                col("log_likelihoods")[i]
                + log(col("priors")[i])
                + _log_if(col("declared") == label, declared_odds)
                + _log_if(
                    col("suffix").isin(SUFFIXES_BY_LANGUAGE.get(label, "").split()),
                    weights.suffix_odds,
                )
                for i, label in enumerate(labels)
            )
        )
        with_posteriors = scored.join(priors, "doc_id").withColumn(
            "fused", log_posteriors
        )
        confidence = 1 / aggregate(
            "fused", lit(0.0), lambda acc, x: acc + exp(x - col("best"))
        )
        return work.result(
            with_posteriors.withColumn("best", array_max("fused")).select(
                "doc_id",
                _argmax_label(labels, "fused").alias("language"),
                confidence.alias("confidence"),
                _argmax_label(labels, "log_likelihoods").alias("text_language"),
                "has_letters",
            )
        )


def is_accepted(
    wanted: Collection[str] | None = None, min_confidence: float = 0.5
) -> Column:
    """Return a filter condition for the output of ``identify_languages``.

    A text passes if it has letters and is in a ``wanted`` language (by default, any known language) with at least
    ``min_confidence``.
    """
    is_wanted = (
        col("language") != UNDETERMINED
        if wanted is None
        else col("language").isin(list(wanted))
    )
    return col("has_letters") & is_wanted & (col("confidence") >= min_confidence)


def filter_by_language(
    documents: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the plain documents that satisfy ``is_accepted``, with all columns unchanged.

    If the model has no languages, only texts without letters are rejected.
    """
    accepted = (
        is_accepted(wanted, min_confidence) if model.languages else col("has_letters")
    )
    return exclude_documents(
        documents,
        identify_languages(extract_document_signals(documents), model).where(~accepted),
    )


def _primary_subtag(tag_col: str) -> Column:
    code = regexp_extract(
        lower(sanitise_text(tag_col)), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1
    )
    return nullif(code, lit(""))


def _normalise_signals(signals: DataFrame) -> DataFrame:
    host = btrim(lower(sanitise_text("host")), lit(" ."))
    # Under suffixes such as "co.uk", a domain has three labels.
    label_offset = when(
        host.rlike(r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"), -3
    ).otherwise(-2)
    return deduplicate_by_id(
        signals.select(
            col("doc_id").cast("bigint"),
            sanitise_text().alias("text"),
            nullif(_primary_subtag("declared"), lit(UNDETERMINED)).alias("declared"),
            when(host.contains("."), substring_index(host, ".", -1))
            .otherwise("")
            .alias("suffix"),
            call_function("substring_index", host, lit("."), label_offset).alias(
                "domain"
            ),
            host.alias("host"),
        )
    )


def _extract_features(texts: pa.Array) -> list[Ragged]:
    """Return the bigram and trigram hash buckets for each letter. A run of non-letters is treated as one space."""
    code_points = Ragged.of_code_points(texts)
    casefolded, char_classes = casefold_and_classify(code_points.values)
    is_letter = char_classes >= LETTER
    chars = casefolded * is_letter
    prev_chars = np.roll(chars, 1)
    next_chars = np.roll(chars, -1)
    non_empty = code_points.lengths > 0
    (
        prev_chars[code_points.starts[non_empty]],
        next_chars[code_points.ends[non_empty] - 1],
    ) = (0, 0)
    bigrams = (prev_chars * np.uint32(0x01000193) + chars) * np.uint32(0x9E3779B1)
    trigrams = (bigrams + next_chars + 1) * np.uint32(0x85EBCA6B)
    letters = np.flatnonzero(is_letter)
    offsets = np.searchsorted(letters, code_points.offsets)
    return [
        Ragged((hashes[letters] // (2**32 // _BUCKETS)).astype(np.int64), offsets)
        for hashes in (bigrams, trigrams)
    ]


def _score_texts(signals: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with ``has_letters``, ``log_likelihoods`` and ``votes`` (the posterior under a uniform prior)."""
    log_ratios = signals.sparkSession.sparkContext.broadcast(model.log_ratios)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = _extract_features(batch["text"])
        sums = [
            sum(ngrams.sums(ratios.take(ngrams.values)) for ngrams in features)
            for ratios in log_ratios.value
        ]
        log_likelihoods = (
            np.column_stack([np.zeros(len(batch)), *sums]) / _FEATURES_PER_CHARACTER
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1)[:, None])
        has_letters = features[0].lengths > 0
        votes = odds / odds.sum(axis=1)[:, None] * has_letters[:, None]
        row_lengths = np.full(len(batch), len(sums) + 1)
        scored = batch.drop_columns("text").append_column(
            "has_letters", pa.array(has_letters)
        )
        for name, matrix in ("log_likelihoods", log_likelihoods), ("votes", votes):
            scored = scored.append_column(
                name, Ragged.of_lengths(matrix.ravel(), row_lengths).to_lists()
            )
        return scored

    schema = signals.drop("text").schema.toNullable().toDDL()
    schema += (
        ", has_letters boolean, log_likelihoods array<double>, votes array<double>"
    )
    return map_texts(signals, score_batch, schema)


def _compute_priors(scored: DataFrame, n_classes: int, smoothing: float) -> DataFrame:
    """Compute each document's hierarchical ``priors``. Each level excludes the votes of its child level.

    This avoids double counting and keeps a document out of its own prior. Documents without a host share one group.
    """
    votes = {f"votes_{i}": col("votes")[i] for i in range(n_classes)}
    exploded = scored.select(
        "doc_id", "votes", posexplode(array(*_HOST_LEVELS)).alias("level", "name")
    )
    totals = with_group_totals(
        exploded,
        ["level", "name"],
        ["doc_id"],
        **{name: (F.sum, v) for name, v in votes.items()},
    )
    votes_by_doc = totals.groupBy("doc_id").agg(
        sort_array(
            collect_list(struct("level", array(*votes).alias("votes")))
        ).votes.alias("levels"),
        collect_list("votes")[0].alias("own"),
    )
    corpus_votes = lit(
        [float(value) for value in scored.agg(*map(total, votes.values())).first()]
    )
    parent_votes = array_prepend("levels", corpus_votes)
    child_votes = array_append("levels", col("own"))
    sibling_votes = zip_with(
        parent_votes,
        child_votes,
        lambda whole, part: zip_with(whole, part, _subtract_clamped),
    )

    def update_prior(prior: Column, counts: Column) -> Column:
        total_weight = aggregate(
            counts, lit(float(smoothing)), lambda acc, count: acc + count
        )
        return let(
            total_weight,
            lambda weight: zip_with(
                counts, prior, lambda n, p: (n + smoothing * p) / weight
            ),
        )

    uniform_prior = lit([1 / n_classes] * n_classes).cast("array<double>")
    return votes_by_doc.select(
        "doc_id", aggregate(sibling_votes, uniform_prior, update_prior).alias("priors")
    )


def _subtract_clamped(whole: Column, part: Column) -> Column:
    return greatest(whole - part, lit(0.0))


def _log_if(condition: Column, odds: float) -> Column:
    return when(condition, math.log(odds)).otherwise(0.0)


def _argmax_label(labels: list[str], scores_col: str) -> Column:
    return element_at(
        lit(labels), array_position(scores_col, array_max(scores_col)).cast("int")
    )
