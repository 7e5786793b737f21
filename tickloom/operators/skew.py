"""Hot key detection and skew-resistant joins using broadcasting and salting."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickloom import settings
from tickloom.sources.scratch import materialize

# Hot keys are tracked by hash bucket to bound the lookup table. A small key that collides is harmlessly split too.
SLOTS = 2**22
# Below this fraction of the group row limit, processing a key in one task is faster than splitting it.
SIZEABLE_SHARE = 0.2
FAN_OUT_SALTS = 64


class Extent(NamedTuple):
    """The total row count across all keys and the row count of the largest key."""

    total: int
    largest: int

    @classmethod
    def of(cls, sizes: DataFrame) -> "Extent":
        return cls(
            *(
                row_count or 0
                for row_count in sizes.agg(F.sum("count"), F.max("count")).first()
            )
        )


def choose_partition_count(spark: SparkSession, rows: int) -> int | None:
    """Return the shuffle partition count for the given number of rows, or None if they fit in one task.

    Spark sizes partitions by compressed bytes. Quotes compress to a few bytes each, so it would
    assign millions of them to a single task.
    """
    num_partitions = math.ceil(rows / settings.task_rows(spark))
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def find_hot_keys(
    sizes: DataFrame, keys: Sequence[str], size_stats: Extent | None = None
) -> DataFrame | None:
    """Return the hash bucket (``_slot``) and salt count (``_parts``) of each hot key, or None if there are none.

    A key is hot if it exceeds the group row limit, or both ``SIZEABLE_SHARE`` of that limit and the mean
    partition size. ``sizes`` has the key columns and a ``count``; pass ``size_stats`` if already computed.
    """
    threshold = settings.max_group_rows(sizes.sparkSession)
    row_count = F.col("count")
    total_rows, max_key_rows = size_stats or Extent.of(sizes)
    threshold = min(
        threshold,
        max(
            threshold * SIZEABLE_SHARE,
            total_rows / settings.shuffle_partitions(sizes.sparkSession),
        ),
    )
    if max_key_rows <= threshold:
        return None
    hot_buckets = sizes.where(row_count > threshold).groupBy(_slot(keys).alias("_slot"))
    return materialize(
        hot_buckets.agg(
            F.ceil(F.max(row_count) / threshold).cast("int").alias("_parts")
        )
    )


def with_salt_counts(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add the salt count ``_parts``, which exceeds 1 only for rows in the buckets from ``find_hot_keys``."""
    return (
        rows.join(F.broadcast(hot), _slot(keys) == F.col("_slot"), "left")
        .drop("_slot")
        .fillna({"_parts": 1})
    )


def _slot(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size fits the broadcast limit. Supports numbers, strings and numeric arrays."""
    (size_bytes,) = rows.agg(
        F.sum(_estimate_bytes(F.struct("*"), rows.schema).cast("bigint"))
    ).first()
    return (size_bytes or 0) <= settings.max_broadcast_bytes(rows.sparkSession)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(8),
        )
    if isinstance(kind, StringType | BinaryType):
        return 8 + F.greatest(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType):
        return 8 + 8 * F.greatest(F.size(value), F.lit(0))
    return F.lit(8)


def attach(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``facts``, a lookup table with one row per key, without shuffling a hot key to one task.

    The lookup table is broadcast if its estimated size is small enough. Otherwise hot keys are
    salted and their lookup rows are replicated to every salt. Set ``stored`` to skip materializing
    ``facts`` when it is read directly from files.
    """
    facts = facts if stored else materialize(facts)
    if fits_broadcast(facts):
        return join_on(rows, F.broadcast(facts), keys, how)
    return salted_join(
        rows,
        facts,
        keys,
        how,
        find_hot_keys(rows.groupBy(*keys).count(), keys),
        join=join_on,
    )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: DataFrame | None,
    *,
    salt: Column | None = None,
    join: Callable[[DataFrame, DataFrame, list[str], str], DataFrame] = DataFrame.join,
) -> DataFrame:
    """Perform a shuffle join that salts the keys from ``find_hot_keys`` and replicates their ``facts`` to every salt.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, which
    aggregated ``facts`` do not. Rows are salted by the integer ``salt``, or by partition ID by default.
    """
    if hot is None:
        return join(rows, facts, [*keys], how)
    # Unlike a random number, the partition ID is deterministic across task retries.
    salt_value = F.pmod(F.spark_partition_id() if salt is None else salt, "_parts")
    salted = with_salt_counts(rows, keys, hot).withColumn("_parts", salt_value)
    replicated = with_salt_counts(facts, keys, hot).withColumn(
        "_parts", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return join(salted, replicated, [*keys, "_parts"], how).drop("_parts")


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Perform a many-to-many inner join on a key that may be skewed on both sides.

    A small ``lookup`` is broadcast. A large one is replicated to ``FAN_OUT_SALTS`` salts, and ``rows``
    is salted by the hash of ``salt_by``.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key)
    salted = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(FAN_OUT_SALTS)))
    salts = F.sequence(F.lit(0), F.lit(FAN_OUT_SALTS - 1))
    return salted.join(
        lookup.withColumn("_salt", F.explode(salts)), [key, "_salt"]
    ).drop("_salt")
