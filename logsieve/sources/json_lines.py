"""JSON Lines exports that embed each log verbatim alongside its identifying columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    octet_length,
    rtrim,
    struct,
    substring,
    substring_index,
    to_json,
)
from pyspark.sql.types import StructType

from logsieve.operators.frames import with_column_evaluated_once

_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_LOG_KEY = ',"log":'


def write_logs(df: DataFrame, log_column: str, path: str) -> None:
    """Write one ``{<other columns>,"log":<log_column>}`` line per row, overwriting any export at ``path``.

    ``log_column`` must hold a single-line JSON object. There must be at least one other column, and none may be nested.
    """
    metadata_json = to_json(struct(*df.drop(log_column).columns), _OPTIONS)
    line = concat(rtrim(metadata_json, lit("}")), lit(_LOG_KEY), log_column, lit("}"))
    df.select(line.alias("value")).write.mode("overwrite").text(path, lineSep="\n")


def read_logs(
    spark: SparkSession, path: str, schema: StructType | str, log_column: str
) -> DataFrame:
    """Read a ``write_logs`` export, returning the columns in ``schema`` and the raw log text as ``log_column``."""
    # Quotes inside strings are escaped, so the first match cannot be part of a string value.
    prefix = substring_index("value", _LOG_KEY, 1)
    metadata = from_json(concat(prefix, lit("}")), schema, _OPTIONS)
    # Slice by byte offset to avoid scanning the characters.
    start = octet_length(prefix) + len(_LOG_KEY) + 1
    raw_log = substring(
        col("value").cast("binary"), start, octet_length("value") - start
    ).cast("string")
    lines = spark.read.text(path, lineSep="\n")
    return with_column_evaluated_once(lines, "others", metadata).select(
        "others.*", raw_log.alias(log_column)
    )
