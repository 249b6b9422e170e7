"""Queries that run each operator with its production settings on a full table in a corpus folder.

Where an operator outputs texts, ids or files, the query reduces them to sizes and digests that are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    lower,
    octet_length,
    sha2,
    substring_index,
    when,
)

from logsieve.llm.bpe import BytePairCodec, Vocabulary
from logsieve.llm.corpus import read_table
from logsieve.llm.decontamination import flag_contaminated
from logsieve.llm.exact_dedup import find_exact_duplicates
from logsieve.llm.jaccard_join import SimilarityOptions, near_duplicate_components
from logsieve.llm.language import (
    extract_document_signals,
    fit_text_model,
    identify_languages,
    is_accepted,
    extract_page_signals,
)
from logsieve.llm.line_dedup import remove_repeated_lines
from logsieve.llm.quality import classify_and_resample
from logsieve.llm.substring_dedup import remove_repeated_spans
from logsieve.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from logsieve.scratch import create_scratch_folder


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    duplicates = find_exact_duplicates(read_table(spark, folder, "documents"))
    digest = lower(F.hex("content_digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a 90% Jaccard similarity threshold on three-word shingles."""
    components = near_duplicate_components(
        read_table(spark, folder, "documents"), SimilarityOptions(words=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, Vocabulary.load())
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", codec.round_trip("text", packed=True).alias("trip")
    )
    return encoded.select(
        "doc_id",
        expr("octet_length(trip.ids) div 4").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and summarise each document's removed and kept bytes."""
    deduplicated = remove_repeated_spans(
        read_table(spark, folder, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to whole-file gzip archives, normalise the archives, and read each record back through the index."""
    scratch = create_scratch_folder(spark, "warc")
    normalise_archives(
        write_archives(read_table(spark, folder, "pages"), f"{scratch}/whole"),
        f"{scratch}/members",
    )
    is_response = col("record_type") == "response"
    size = when(is_response, octet_length("payload")).otherwise(col("declared_bytes"))
    digest = when(is_response, sha2("payload", 256)).otherwise(
        substring_index("declared_digest", ":", -1)
    )
    return read_records(read_index(spark, f"{scratch}/members")).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of two."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents against those labelled high quality, classify them, and rank them for a 50% sample."""
    return classify_and_resample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and web page, using a text model fitted on the documents.

    Pages keep their ``page_id`` and get the negative ``doc_id`` ``-1 - page_id``, so ``doc_id`` identifies every row.
    """
    documents, pages = (
        read_table(spark, folder, name) for name in ("documents", "pages")
    )
    model = fit_text_model(documents)
    page_languages = identify_languages(extract_page_signals(pages), model)
    page_languages = page_languages.withColumns(
        {"page_id": col("doc_id"), "doc_id": bitwise_not("doc_id")}
    )
    languages = identify_languages(
        extract_document_signals(documents), model
    ).unionByName(page_languages, allowMissingColumns=True)
    return languages.withColumn("kept", is_accepted())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
