"""Fixtures for the sample corpus used in the query tests."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import ArchiveUnderTest


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, data_root: Path) -> ArchiveUnderTest:
    return ArchiveUnderTest(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus: ArchiveUnderTest) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in corpus.select("SELECT doc_id, text FROM documents ORDER BY doc_id")
    }
