"""Write WARC archives, convert whole-file gzip archives to a splittable layout, and read their records.

A single gzip stream is not splittable, so one task must read it sequentially. ``normalise_archives`` does this once,
rewriting each record as a separate gzip member and storing its offset in a sidecar index. Spark can then read the
index as a table, and parallel tasks fetch only their assigned records.

Tasks open archives through Arrow, so the folders must be on a shared mount or a filesystem that Arrow supports.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, octet_length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from logsieve.errors import InvalidOptionError
from logsieve.filesystem import FileSystem
from logsieve.llm.support.arrays import slice_by_size, find_runs
from logsieve.llm.support.documents import deduplicate_by_id, sanitise_text
from logsieve.llm.support.warc_format import (
    DamagedArchiveError,
    Record,
    header_number,
    new_file,
    open_file,
    parse_records,
)
from logsieve.operators.skew import (
    get_shuffle_partitions,
    salted_lookup_join,
    with_group_totals,
)
from logsieve.scratch import materialize, workspace
from logsieve.workers import map_partitions

_ARCHIVE_SUFFIX = ".warc.gz"
_INDEX_SUFFIX = ".idx"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FETCH_BYTES = 2**20
_STREAM_LEVEL, _MEMBER_LEVEL = 1, 4

_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
        "declared_digest": pa.string(),
        "declared_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to whole-file gzip archives and return each ``archive`` path.

    ``folder`` must be empty. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes a response record, and the others become revisit records that reference it. Output rolls over
    to a new file once the uncompressed size reaches ``archive_bytes``.

    A null ``html`` becomes an empty payload, and long values are not truncated. A null or empty ``url`` becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded. Rows with a null ID are dropped, the
    rest are deduplicated by ID, and other columns are ignored. Empty input produces no files.
    """
    spark = pages.sparkSession
    url = sanitise_text("url").alias("url")
    payload = sanitise_text("html").cast("binary").alias("payload")
    payloads = deduplicate_by_id(
        pages.select(col("page_id").cast("bigint"), url, payload), "page_id", "payload"
    )
    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_streams,
        folder=_require_empty_folder(spark, folder),
        date=date,
        archive_bytes=archive_bytes,
    )
    with workspace(spark) as scratch:
        large_payloads = payloads.where(octet_length("payload") >= min_revisit_bytes)
        digests = scratch.save(
            large_payloads.select(
                "page_id", unhex(sha2("payload", 256)).alias("digest")
            )
        )
        canonical_ids = with_group_totals(
            digests, ["digest"], ["page_id"], refers_to=(F.min, "page_id")
        )
        revisits = scratch.save(
            canonical_ids.where("page_id != refers_to").drop("digest")
        )
        return scratch.result(
            map_partitions(
                payloads.join(revisits, "page_id", "left"), write, "archive string"
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``archive`` paths in a folder, such as crawler output, without reading file contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{_ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("path").alias("archive"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` into an empty folder with one gzip member per record and a sidecar index.

    Each source is decompressed in a single streaming pass, and its records are preserved byte for byte. Returns a
    manifest with the ``source`` path, the new ``archive`` path and the number of ``records``. For a corrupt source,
    records before the error are kept and ``damage`` holds the error message. Null and duplicate paths are ignored.
    """
    rewrite = partial(
        _normalise_archive, folder=_require_empty_folder(archives.sparkSession, folder)
    )
    sources = materialize(archives.select("archive").dropna().distinct())

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [rewrite(source) for source in batch["archive"].to_pylist()],
                _MANIFEST_SCHEMA,
            )

    repartitioned = sources.repartition(max(sources.count(), 1))
    return materialize(
        map_partitions(
            repartitioned,
            normalise_partition,
            from_arrow_schema(_MANIFEST_SCHEMA).toDDL(),
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: ``archive``, ``offset``, ``length``, ``record_type`` and ``url`` per record."""
    folder = FileSystem(spark, folder).qualified(folder)
    schema = (
        "archive string, offset bigint, length bigint, record_type string, url string"
    )
    entries = spark.read.schema(schema).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    return entries.withColumn("archive", concat(lit(f"{folder}/"), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows. Filter the index first to read a subset.

    A revisit's ``payload`` is empty; ``declared_digest`` and ``declared_bytes`` describe the original payload.
    Missing fields are null.
    """
    num_partitions = get_shuffle_partitions(index.sparkSession)
    chunk_id = floor(col("offset") / _FETCH_BYTES)
    ranges = index.select("archive", "offset", "length").repartition(
        num_partitions, "archive", chunk_id
    )
    return map_partitions(
        ranges.sortWithinPartitions("archive", "offset"),
        _fetch,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the referenced response, or with null if that response is not in ``records``."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    payloads = responses.select(col("record_id").alias("refers_to_record"), "payload")
    resolved = salted_lookup_join(
        records.where(is_revisit).drop("payload"),
        payloads,
        ["refers_to_record"],
        ["record_id"],
    )
    return records.where(~is_revisit).unionByName(resolved)


def _require_empty_folder(spark: SparkSession, folder: str) -> str:
    filesystem = FileSystem(spark, folder)
    if filesystem.names(folder):
        raise InvalidOptionError(
            f"{folder} is not empty, and its files would be taken for this run's"
        )
    filesystem.make_folder(folder)
    return filesystem.qualified(folder)


def _write_streams(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        bytes(_build_page_record(date=date, **page))
        for batch in batches
        for page in batch.to_pylist()
    )
    for file_index, first_record in enumerate(records):
        archive = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}{_ARCHIVE_SUFFIX}"
        with new_file(archive) as file, gzip.GzipFile(
            "", "wb", _STREAM_LEVEL, file, mtime=0
        ) as stream:
            bytes_written = stream.write(first_record)
            while bytes_written < archive_bytes and (record := next(records, None)):
                bytes_written += stream.write(record)
        yield pa.record_batch({"archive": [archive]})


def _build_page_record(
    page_id: int, url: str, payload: bytes, refers_to: int | None, date: str
) -> Record:
    def make_urn(page: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        or "about:blank",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if refers_to is None:
        return Record.of(fields, headers.encode() + payload)
    revisit = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_urn(refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return Record.of(fields | revisit, headers.encode())


def _normalise_archive(source: str, folder: str) -> dict:
    stem = posixpath.basename(source).removesuffix(_ARCHIVE_SUFFIX).lstrip("._")
    filename = (
        f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}{_ARCHIVE_SUFFIX}"
    )
    archive = f"{folder}/{filename}"
    offset = 0
    record_count = 0
    error_message = None
    # The index is committed last, so it never references a missing archive.
    with open_file(source) as in_file, new_file(
        archive + _INDEX_SUFFIX
    ) as index_file, new_file(archive) as out_file:
        try:
            for record in parse_records(
                gzip.GzipFile(
                    fileobj=io.BufferedReader(in_file, _FETCH_BYTES), mode="rb"
                )
            ):
                length = out_file.write(
                    gzip.compress(bytes(record), _MEMBER_LEVEL, mtime=0)
                )
                metadata = {
                    "record_type": record.field("WARC-Type"),
                    "url": record.field("WARC-Target-URI"),
                }
                entry = {
                    "archive": filename,
                    "offset": offset,
                    "length": length,
                } | metadata
                index_file.write(f"{json.dumps(entry)}\n".encode())
                offset, record_count = offset + length, record_count + 1
        except (DamagedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error_message = str(exc)
    return {
        "source": source,
        "archive": archive,
        "records": record_count,
        "damage": error_message,
    }


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch records by byte range, coalescing reads of contiguous gzip members."""
    for batch in batches:
        offsets = batch["offset"].to_numpy()
        lengths = batch["length"].to_numpy()
        gaps = offsets + lengths - np.cumsum(lengths)
        for start, count in zip(
            *find_runs(batch["archive"].dictionary_encode().indices.to_numpy(), gaps),
            strict=True,
        ):
            with open_file(batch["archive"][start].as_py()) as file:
                file.seek(offsets[start])
                member_lengths = lengths[start : start + count]
                for chunk in slice_by_size(member_lengths, _FETCH_BYTES):
                    records = parse_records(
                        gzip.GzipFile(
                            fileobj=io.BytesIO(file.read(member_lengths[chunk].sum()))
                        )
                    )
                    yield pa.RecordBatch.from_pylist(
                        [_record_to_row(record) for record in records], _RECORD_SCHEMA
                    )


def _record_to_row(record: Record) -> dict:
    http_headers, payload = record.http_parts()
    return {
        "record_id": record.field("WARC-Record-ID"),
        "record_type": record.field("WARC-Type"),
        "url": record.field("WARC-Target-URI"),
        "date": record.field("WARC-Date"),
        "page_id": header_number(record.head, "Page-ID"),
        "refers_to_record": record.field("WARC-Refers-To"),
        "refers_to_page": header_number(record.head, "Refers-To-Page-ID"),
        "declared_digest": record.field("WARC-Payload-Digest"),
        "declared_bytes": header_number(http_headers, "Content-Length"),
        "payload": payload,
    }
