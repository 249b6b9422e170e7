"""Round-trip tests for WARC archives. All pages and corrupt archives here are synthetic."""

import gzip
import json
import zlib

import pytest
from pyspark.sql.functions import col

from logsieve.errors import InvalidOptionError
from logsieve.llm import queries, sql
from logsieve.llm.warc import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.samples import make_df, random_text, with_clashing_columns
from tests.support import ArchiveUnderTest, assert_same_rows, collect_sorted_values

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (9, "http://example.org/copy", "é" * 50),
    (-3, "http://example.org/first", "é" * 50),
    (4, "http://example.org/small", "x" * 99),
    (5, "http://example.org/small", "x" * 99),
    (6, None, None),
    (
        7,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4,
    ),
    (8, "http://example.org/long", random_text(400_000, 1)),
    (10, "", ""),
]


def build_raw_warc_record(record_type: str, block: bytes) -> bytes:
    return b"WARC/1.0\r\nwarc-type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type.encode(),
        len(block),
        block,
    )


def test_query_matches_reference_sql(corpus):
    assert_same_rows(
        corpus.run(queries.warc_round_trip),
        corpus.select(sql.get_query_sql("warc_round_trip")),
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, pages):
    make_df(spark, PAGE_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    archive = ArchiveUnderTest(spark, tmp_path)
    assert_same_rows(
        archive.run(queries.warc_round_trip),
        archive.select(sql.get_query_sql("warc_round_trip")),
    )


def test_payloads_round_trip_from_dirty_input(spark, tmp_path):
    rows = [*PAGES, *PAGES[:3], (None, "lost", "x"), (9, "lesser", "a")]
    pages_df = with_clashing_columns(make_df(spark, PAGE_SCHEMA, rows))
    raw_dir = str(tmp_path / "whole 100%")
    normalised_dir = str(tmp_path / "members 100%")
    assert write_archives(pages_df, raw_dir, archive_bytes=1).count() == len(PAGES)
    normalise_archives(list_archives(spark, raw_dir), normalised_dir)
    records_df = resolve_revisits(read_records(read_index(spark, normalised_dir)))
    assert collect_sorted_values(records_df, "page_id", "payload") == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    assert collect_sorted_values(
        records_df.where(col("page_id").isin(6, 7, 9)), "record_type", "url"
    ) == [
        ("response", "about:blank"),
        ("response", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"),
        ("revisit", "http://example.org/copy"),
    ]


def test_normalise_writes_one_gzip_member_per_record_at_indexed_offsets(
    spark, tmp_path
):
    archives_df = write_archives(
        make_df(spark, PAGE_SCHEMA, PAGES).coalesce(1), str(tmp_path / "whole")
    )
    normalise_archives(archives_df, str(tmp_path / "members"))
    (raw_file,), (normalised_file,), (index_file,) = map(
        tmp_path.glob, ["whole/*.gz", "members/*.gz", "members/*.idx"]
    )
    decompressor = zlib.decompressobj(wbits=31)
    entries = [json.loads(line) for line in index_file.read_text().splitlines()]
    stream = decompressor.decompress(raw_file.read_bytes())
    records = [
        gzip.decompress(
            normalised_file.read_bytes()[entry["offset"] :][: entry["length"]]
        )
        for entry in entries
    ]
    assert decompressor.unused_data == b""
    assert [record[:10] for record in records] == [b"WARC/1.1\r\n"] * len(PAGES)
    assert b"".join(records) == stream


def test_recovers_valid_records_from_third_party_and_corrupt_archives(spark, tmp_path):
    valid_records = build_raw_warc_record(
        "warcinfo", b"software: none"
    ) + build_raw_warc_record("resource", b"\xff\x00")
    archives = {
        "whole": gzip.compress(valid_records),
        "split anywhere": gzip.compress(valid_records[:30])
        + gzip.compress(valid_records[30:]),
        "cut record": gzip.compress(
            valid_records + build_raw_warc_record("resource", b"x" * 99)[:-50]
        ),
        "cut stream": gzip.compress(
            valid_records
            + build_raw_warc_record("resource", random_text(90_000, 1).encode())
        )[:-999],
        "no gzip": valid_records,
    }
    (tmp_path / "in").mkdir()
    for name, content in archives.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    manifest_df = normalise_archives(
        list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    outcomes = [
        (record_count, error is None)
        for _, record_count, error in collect_sorted_values(
            manifest_df, "source", "records", "damage"
        )
    ]
    assert outcomes == [(2, False), (2, False), (0, False), (2, True), (2, True)]
    resources_df = read_records(
        read_index(spark, str(tmp_path / "out")).where("record_type = 'resource'")
    )
    assert (
        collect_sorted_values(resources_df, "payload", "page_id")
        == [(b"\xff\x00", None)] * 4
    )


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "older.warc.gz").touch()
    with pytest.raises(InvalidOptionError, match="not empty"):
        write_archives(make_df(spark, PAGE_SCHEMA, PAGES[:1]), str(tmp_path))
