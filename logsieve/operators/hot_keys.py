"""Salting and pre-aggregation for joining topic records on a skewed key, such as the timestamp of a resent log.

Neither technique needs to know the hot keys in advance, and neither replicates the other side for ordinary keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, lit, pmod

# One salt for each bit of a positive bigint.
_SALT_BUCKETS = 63
_OFFSETS_PER_BLOCK = 2**15


def with_salt(
    df: DataFrame, id_columns: Sequence[str] = ("shard_id", "offset_no")
) -> DataFrame:
    """Add a deterministic ``salt`` by hashing ``id_columns``, so that a row gets the same salt on every read."""
    return df.withColumn("salt", pmod(F.hash(*id_columns), lit(_SALT_BUCKETS)))


def salt_bitmask() -> Column:
    """Aggregate a group's salts into a bitmask, which the caller should alias as ``salts``."""
    return expr("bit_or(shiftleft(1L, salt))")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per ``salt`` in its ``salts`` bitmask, for joining back to its records."""
    set_bits_sql = (
        f"filter(sequence(0, {_SALT_BUCKETS - 1}), bit -> bit_get(salts, bit) = 1)"
    )
    # Fast path: most groups have a single salt, which can be found without testing every bit.
    used_salts = expr(
        f"if(bit_count(salts) = 1, array(bit_count(salts - 1)), {set_bits_sql})"
    )
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def offset_block() -> Column:
    """Round a record's offset down to the start of its fixed-size block."""
    return expr(f"offset_no - pmod(offset_no, {_OFFSETS_PER_BLOCK})")


def collect_offsets(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect record ``offsets`` grouped by ``columns``, ``shard_id`` and ``block``, which bounds the array size."""
    grouped = records.groupBy(*columns, "shard_id", offset_block().alias("block"))
    return grouped.agg(collect_list("offset_no").alias("offsets"))


def explode_offsets(groups: DataFrame) -> DataFrame:
    """Explode ``offsets`` back into one row per record, with ``shard_id`` and ``offset_no`` as the first columns."""
    other_columns = groups.drop("shard_id", "block", "offsets").columns
    return groups.select(
        "shard_id", explode("offsets").alias("offset_no"), *other_columns
    )
