"""Data quality audits for ingested logs: field profiles, offset gaps, throughput and lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lead,
    lit,
    octet_length,
    row_number,
    second,
    struct,
    try_divide,
    try_parse_json,
    when,
)

from logsieve.functions.basics import total
from logsieve.functions.json_objects import (
    SCORE_FIELD,
    json_members,
    json_type,
    may_have_key,
)
from logsieve.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
)
from logsieve.operators.frames import alias_columns, with_column_evaluated_once
from logsieve.operators.hot_keys import (
    offset_block,
    explode_salts,
    salt_bitmask,
    with_salt,
)
from logsieve.operators.labels import LABEL
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.operators.ranks import quantile, with_running_totals
from logsieve.operators.records import (
    CONTEXT_KEYS,
    TEXT_KEYS,
    filter_accepted,
    outcome,
    parse_logs,
    filter_well_formed,
)
from logsieve.scratch import materialize

ALLOWED_LATENESS_SECONDS = (0, 5, 10, 30, 60, 120, 300, 900, 1800)


def _explode_fields(df: DataFrame, column: str) -> DataFrame:
    """Explode JSON into one row per top-level or ``context`` key, adding ``holder``, ``field_name`` and ``value``."""
    top = col("_top")
    members_by_parent = create_map(
        lit("top"), top, lit("context"), json_members(top["context"])
    )
    return (
        with_column_evaluated_once(df, "_top", json_members(try_parse_json(column)))
        .select(*df.columns, explode(members_by_parent).alias("holder", "_members"))
        .select(*df.columns, "holder", explode("_members").alias("field_name", "value"))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each field and JSON type: record count, first-seen time and whether the log schema declares the field."""
    payloads = filter_well_formed(parse_logs(records)).select("payload", "broker_time")
    name = col("field_name")
    is_declared = when(
        col("holder") == "top", name.isin(*TEXT_KEYS.values(), "context")
    ).otherwise(name.isin(*CONTEXT_KEYS))
    return (
        _explode_fields(payloads, "payload")
        .groupBy("holder", "field_name", json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("records"), F.min("broker_time").alias("first_seen"))
        .withColumn("declared", is_declared)
    )


def find_leakage_fields(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Return one parsed row per key that would leak a label or spoof a score, with the key in ``field_path``."""
    candidates = lines.where(may_have_key(col(column), [LABEL, SCORE_FIELD]))
    in_context = col("holder") == "context"
    forbidden = when(in_context, col("field_name") == LABEL).otherwise(
        col("field_name").isin(LABEL, SCORE_FIELD)
    )
    path = concat_ws(".", when(in_context, "context"), "field_name")
    violations = _explode_fields(
        filter_well_formed(parse_logs(candidates, column)), column
    ).where(forbidden)
    return violations.withColumn("field_path", path).drop(
        "holder", "field_name", "value"
    )


def offset_gaps(records: DataFrame, shard: Sequence[str] = ("shard_id",)) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records of a shard.

    Consecutive records are compared within offset blocks, so no task sorts a whole shard. Only the first and last
    record of each block are then compared across blocks.
    """

    def with_next(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumn(
            "next", lead(struct("offset_no", "broker_time", "block")).over(window_spec)
        )

    block_window = Window.partitionBy(*shard, "block").orderBy("offset_no")
    pairs = with_next(
        records.select(
            *shard, "offset_no", "broker_time", offset_block().alias("block")
        ),
        block_window,
    )
    pairs = pairs.withColumn(
        "at_edge", col("next").isNull() | (row_number().over(block_window) == 1)
    )
    boundary_pairs = with_next(
        pairs.where("at_edge"), Window.partitionBy(*shard).orderBy("offset_no")
    )
    return (
        pairs.unionByName(boundary_pairs.where(col("next.block") != col("block")))
        .where(col("next.offset_no") - 1 > col("offset_no"))
        .select(
            *shard,
            (col("offset_no") + 1).alias("first_missing"),
            (col("next.offset_no") - 1).alias("last_missing"),
            (col("next.offset_no") - col("offset_no") - 1).alias("missing"),
            col("broker_time").alias("time_before"),
            col("next.broker_time").alias("time_after"),
        )
    )


def health_by_minute(records: DataFrame) -> DataFrame:
    """Compute outcome counts, bytes, peak records per second and exact lag quantiles per minute of broker time."""
    arrivals = materialize(
        parse_logs(records).select(
            floor_time("broker_time", MINUTE).alias("minute_start"),
            second("broker_time").alias("second"),
            outcome().alias("outcome"),
            octet_length("payload").alias("size"),
            micros_between("event_time", "broker_time").alias("lag"),
        )
    )
    metrics = {
        "records": count("*"),
        **{
            name: count_if(col("outcome") == name)
            for name in ("malformed", "timeless", "accepted")
        },
        "payload_bytes": total("size"),
    }
    volume = (
        arrivals.groupBy("minute_start", "second")
        .agg(*alias_columns(metrics))
        .groupBy("minute_start")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("records").alias("peak_per_second"),
        )
    )
    lag_counts = (
        arrivals.where(col("lag").isNotNull()).groupBy("minute_start", "lag").count()
    )
    lag_quantiles = (
        with_running_totals(lag_counts, ["minute_start"], ["lag"], ["count"])
        .groupBy("minute_start")
        .agg(
            quantile("lag", "count", 50).alias("median_lag_us"),
            quantile("lag", "count", 99).alias("p99_lag_us"),
        )
    )
    return volume.join(lag_quantiles, "minute_start", "left")


def sweep_allowed_lateness(
    events: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the late events and affected clients for each allowed-lateness threshold, given in seconds.

    An event's lateness is its lag behind the maximum event time that reached the broker strictly before it. Events
    dated too far in the future are excluded, because the streaming job rejects them.
    """
    valid_events = filter_accepted(events).where(~WatermarkPolicy().is_ahead())
    arrivals = materialize(
        with_salt(valid_events).select("broker_time", "salt", "event_time", "client_ip")
    )
    lateness = micros_between("event_time", "newest")
    late_flags = {
        f"late_{seconds}": lateness > seconds * MICROS_PER_SECOND
        for seconds in thresholds
    }
    client_counts = (
        arrivals.join(
            explode_salts(_max_prior_event_time(arrivals)), ["broker_time", "salt"]
        )
        .groupBy("client_ip")
        .agg(
            count("*").alias("events"),
            *(count_if(is_late).alias(name) for name, is_late in late_flags.items()),
        )
    )
    results = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            total("events").alias("event_count"),
            total(name).alias("late_events"),
            count(when(col(name) > 0, col("client_ip"))).alias("late_clients"),
        )
        for seconds, name in zip(thresholds, late_flags, strict=True)
    ]
    summary = client_counts.agg(array(*results).alias("results")).select(
        inline("results")
    )
    return summary.withColumn("late_share", try_divide("late_events", "event_count"))


def _max_prior_event_time(arrivals: DataFrame) -> DataFrame:
    """Return, per ``broker_time``, its ``salts`` and the maximum event time of strictly earlier arrivals (``newest``).

    The running maximum is computed hierarchically: over timestamps within a second, seconds within a day, and days.
    """

    def prior_max(order_col: str, *keys: str) -> Column:
        return F.max("peak").over(
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    binned = arrivals.withColumns(
        {"second": floor_time("broker_time", 1), "day": floor_time("broker_time", DAY)}
    )
    max_time = F.max("event_time").alias("peak")
    days = (
        binned.groupBy("day")
        .agg(max_time)
        .select("day", prior_max("day").alias("before_day"))
    )
    seconds = binned.groupBy("day", "second").agg(max_time).join(days, "day")
    seconds = seconds.select(
        "second",
        greatest(prior_max("second", "day"), "before_day").alias("before_second"),
    )
    times = (
        binned.groupBy("second", "broker_time")
        .agg(max_time, salt_bitmask().alias("salts"))
        .join(seconds, "second")
    )
    max_prior_time = greatest(prior_max("broker_time", "second"), "before_second")
    return times.select("broker_time", "salts", max_prior_time.alias("newest"))
