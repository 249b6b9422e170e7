"""JSON Lines log files and their label sidecars, which are matched by line number only.

Labels for ``NAME.json`` are in ``NAME_labels.txt`` in the same directory. Either may be a single file or a directory of
part files ordered by path. Line feed is the only line separator; all other characters are part of the line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    when,
)

from logsieve.errors import LogSieveError, MissingInputError
from logsieve.filesystem import FileSystem
from logsieve.functions.text import path_component
from logsieve.scratch import materialize
from logsieve.session import overridden
from logsieve.sources.tables import empty_table

LOG_SUFFIX = ".json"
SIDECAR_SUFFIX = "_labels.txt"
LINE_SCHEMA = "file_id string, line_no bigint, line_text string"
LINES_PER_PART = 500_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_SPLIT_SETTING = "spark.sql.files.minPartitionNum"


class LogFiles:
    """Reader and writer for the log files at ``path``, which is a single ``NAME.json`` or a directory of them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._stem = (
            self.path.removesuffix(LOG_SUFFIX)
            if self.path.endswith(LOG_SUFFIX)
            else f"{self.path}/*"
        )
        self._files = FileSystem(spark, path)

    def require_labelled(self) -> None:
        """Raise ``MissingInputError`` unless both log files and label sidecars exist."""
        for kind, suffix in (
            ("log files", LOG_SUFFIX),
            ("label sidecars", SIDECAR_SUFFIX),
        ):
            if not self._files.has_match(self._stem + suffix):
                raise MissingInputError(f"There are no {kind} at {self._stem}{suffix}")

    def lines(self) -> DataFrame:
        """Read all log lines as ``line_text``, without the cost of numbering them."""
        if not self._files.has_match(self._stem + LOG_SUFFIX):
            return empty_table(self.spark, "line_text string")
        return self._text(LOG_SUFFIX).select(col("value").alias("line_text"))

    def stream(self, **options: str) -> DataFrame:
        """Stream log lines as ``line_text`` as files arrive. ``options`` are passed to Spark's file stream source."""
        reader = self.spark.readStream.options(
            lineSep="\n", recursiveFileLookup="true", **options
        )
        return reader.text(self._stem + LOG_SUFFIX).select(
            col("value").alias("line_text")
        )

    def numbered_logs(self) -> DataFrame:
        """Read log lines as ``LINE_SCHEMA`` rows. ``file_id`` is the file's ``NAME``; ``line_no`` starts at 1."""
        return self._numbered(LOG_SUFFIX)

    def numbered_labels(self) -> DataFrame:
        """Read sidecar lines in the same format as ``numbered_logs``."""
        return self._numbered(SIDECAR_SUFFIX)

    def write(
        self,
        logs: DataFrame,
        labels: DataFrame | None = None,
        lines_per_part: int = LINES_PER_PART,
    ) -> None:
        """Write ``LINE_SCHEMA`` rows to new files in the directory, split into parts that are written in parallel.

        Each file's ``NAME`` is ``file=<file_id>``; the prefix is stripped on read. Raises ``LogSieveError`` if a
        file's line numbers are not consecutive from 1, as its lines would be renumbered.
        """
        lines = logs.select(
            concat(col("file_id").cast("string"), lit(LOG_SUFFIX)),
            "line_no",
            "line_text",
        )
        if labels is not None:
            sidecar_name = concat(col("file_id").cast("string"), lit(SIDECAR_SUFFIX))
            lines = lines.union(labels.select(sidecar_name, "line_no", "line_text"))
        lines = lines.toDF("file", "line_no", "line_text")
        _validate_line_numbers(lines)
        line_index = col("line_no") - 1
        text = col("line_text")
        # Readers strip a byte order mark at the start of a file, so add a second one to preserve a BOM in the data.
        needs_bom = (line_index % lines_per_part == 0) & text.startswith(
            _BYTE_ORDER_MARK
        )
        (
            lines.withColumn(
                "part", lpad(floor(line_index / lines_per_part).cast("string"), 14, "0")
            )
            .repartition("file", "part")
            .sortWithinPartitions("file", "part", "line_no")
            .select(
                "file",
                "part",
                when(needs_bom, concat(lit(_BYTE_ORDER_MARK), text)).otherwise(text),
            )
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
            .partitionBy("file", "part")
            .text(self.path, lineSep="\n")
        )

    def _text(self, suffix: str) -> DataFrame:
        # Otherwise Spark looks for file sink metadata under the literal glob path and warns with a stack trace.
        with overridden(
            self.spark, {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
        ):
            return self.spark.read.text(
                self._stem + suffix, lineSep="\n", recursiveFileLookup=True
            )

    def _numbered(self, suffix: str) -> DataFrame:
        """Number lines without sorting them, by offsetting each input split by the line count of preceding splits.

        Both scans must produce the same splits. By default Spark sizes splits by the cores currently available, so
        the minimum partition count is pinned here. The job fails if a line falls outside its split's counted range.
        """
        if not self._files.has_match(self._stem + suffix):
            return empty_table(self.spark, LINE_SCHEMA)
        if self.spark.conf.get(_SPLIT_SETTING, None) is None:
            self.spark.conf.set(
                _SPLIT_SETTING, self.spark.sparkContext.defaultParallelism
            )
        lines = self._text(suffix).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        )
        file_name = path_component(col("path"), self._files.depth(self._stem))
        preceding = (
            Window.partitionBy("file_id")
            .orderBy("path", "start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        splits = materialize(
            lines.groupBy("path", "start")
            .agg(F.min("id").alias("first_id"), count("*").alias("lines"))
            .withColumn(
                "file_id",
                regexp_extract(file_name, rf"^(?:file=)?(.*)\Q{suffix}\E$", 1),
            )
            .withColumn(
                "lines_before", coalesce(F.sum("lines").over(preceding), lit(0))
            )
        )
        row_offset = col("id") - col("first_id")
        line_no = when(
            row_offset.between(0, col("lines") - 1),
            col("lines_before") + row_offset + 1,
        ).otherwise(
            raise_error(concat(lit("Lines moved between two scans of "), "path"))
        )
        return lines.join(splits, ["path", "start"], "left").select(
            "file_id", line_no.alias("line_no"), "line_text"
        )


def _validate_line_numbers(lines: DataFrame) -> None:
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == count("*"))
    invalid = (
        lines.groupBy("file")
        .agg(is_contiguous.alias("is_whole"))
        .where("NOT is_whole")
        .first()
    )
    if invalid:
        raise LogSieveError(
            f"The line numbers of {invalid.file} have gaps or repeats, which plain text cannot keep"
        )
