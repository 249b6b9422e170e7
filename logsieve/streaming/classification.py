"""Per-event random forest classification, for deployments that have labels and cannot tolerate windowing latency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from logsieve.errors import UnusableModelError
from logsieve.operators.forest import EVENT_INPUTS, Forest, predict_attacks
from logsieve.operators.records import parse_logs, filter_rejected
from logsieve.scratch import cached
from logsieve.sources.tables import AppendTable, Batch
from logsieve.sources.topics import Topic
from logsieve.streaming.runtime import RunningJob, StreamOptions, start_query


def route_critical_lines(
    lines: DataFrame,
    forest: Forest,
    alert_topic: Topic,
    predictions_table: AppendTable,
    quarantine: AppendTable,
    options: StreamOptions,
    column: str = "line_text",
) -> RunningJob:
    """Publish the raw lines classified as attacks and record the prediction for every event.

    Alerts are keyed by the line's timestamp. ``source`` holds the other input columns, for topics that preserve it.
    """
    if forest.inputs != EVENT_INPUTS:
        raise UnusableModelError("This forest was not trained on single events")
    extra_columns = lines.drop(column).columns
    source = [struct(*extra_columns).alias("source")] if extra_columns else []

    def route_batch(parsed: DataFrame, batch: Batch) -> None:
        predictions = predict_attacks(parsed.where(isnull("reject_reason")), forest)
        with cached(parsed), cached(
            predictions.withColumn("critical", col("predicted") == 1)
        ) as classified:
            quarantine.append(filter_rejected(parsed), batch)
            message_columns = (
                col("ts_text").alias("record_key"),
                col(column).alias("payload"),
                *source,
            )
            alert_topic.publish(
                classified.where("critical").select(*message_columns), batch
            )
            predictions_table.append(
                classified.drop(column, "ts_text", "reject_reason", "predicted"), batch
            )

    feature_columns = (*EVENT_INPUTS.categories, *EVENT_INPUTS.numbers)
    parsed_lines = parse_logs(lines, column).select(
        *lines.columns, *feature_columns, "ts_text", "reject_reason"
    )
    return RunningJob(start_query(parsed_lines, "classify", route_batch, options))
