"""Jobs that export labelled data sets for other tools and replay log files into a topic."""

from pyspark.sql import DataFrame, SparkSession

from logsieve.operators.labels import LABEL
from logsieve.operators.records import LOG_FIELDS, log_line
from logsieve.scratch import workspace
from logsieve.sources.json_lines import read_logs, write_logs
from logsieve.sources.line_files import LogFiles
from logsieve.sources.tables import Batch
from logsieve.sources.topics import Topic, as_messages


def export_labelled(events: DataFrame, path: str) -> None:
    """Write labelled events as JSON lines to ``path/logs`` and ``path/labels``, overwriting any previous export.

    ``seq`` is the join key between the two. The logs contain no labels, so they can be fed directly to a detector.
    """
    with workspace(events.sparkSession) as scratch:
        # Materialize once; otherwise both writes would read the logs and join them with their labels.
        materialized = scratch.save(events.select("seq", *LOG_FIELDS, LABEL))
        write_logs(
            materialized.select("seq", log_line().alias("line_text")),
            "line_text",
            f"{path}/logs",
        )
        materialized.select("seq", LABEL).write.mode("overwrite").json(f"{path}/labels")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``seq``, ``line_text`` and label of each event written by ``export_labelled``."""
    labels = spark.read.schema(f"seq bigint, {LABEL} int").json(f"{path}/labels")
    return read_logs(spark, f"{path}/logs", "seq bigint", "line_text").join(
        labels, "seq"
    )


def replay_files(files: LogFiles, topic: Topic) -> None:
    """Publish each raw line of the log files, unchanged, as a message without a key."""
    topic.publish(as_messages(files.lines()), Batch.unique())
