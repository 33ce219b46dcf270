"""Skew-resistant window functions for groups too large for one task.

A regular window sends an entire group to one task. These functions split each group into buckets, aggregate each
bucket, and combine only the partial aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of salt buckets per group.
NUM_SALTS = 4096


def salt(split_by: str) -> Column:
    """Compute a row's salt by hashing ``split_by``, a column that varies within the group."""
    return F.pmod(F.xxhash64(split_by), F.lit(NUM_SALTS))


def with_group_total(
    df: DataFrame,
    key: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    split_by: str,
    name: str
) -> DataFrame:
    """Add ``agg_func(value)`` over all rows with the same non-null ``key``.

    ``agg_func`` must be able to merge its own partial results, like ``F.min``, ``F.max`` and ``F.sum``. ``df`` is
    scanned twice.
    """
    salted_df = df.withColumn("_salt", salt(split_by))
    partial_aggs = salted_df.groupBy(key, "_salt").agg(agg_func(value).alias(name))
    group_totals = partial_aggs.drop(name).join(
        partial_aggs.groupBy(key).agg(agg_func(F.col(name)).alias(name)), key
    )
    return salted_df.join(group_totals, [key, "_salt"]).drop("_salt")


def with_running_sum(
    df: DataFrame, key: str, order_by: str, value: str, *, slot: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per non-null ``key``, ordered by ``order_by`` and including ties.

    ``slot`` splits a group into range buckets and must be non-decreasing in ``order_by``. ``df`` is scanned twice.
    """
    bucketed_df = df.withColumn("_slot", slot)
    bucket_sums = bucketed_df.groupBy(key, "_slot").agg(F.sum(value).alias("_in_slot"))
    preceding_sum = F.sum("_in_slot").over(
        Window.partitionBy(key).orderBy("_slot")
    ) - F.col("_in_slot")
    sum_in_bucket = F.sum(value).over(
        Window.partitionBy(key, "_slot").orderBy(order_by)
    )
    return (
        bucketed_df.join(
            bucket_sums.select(key, "_slot", preceding_sum.alias("_carried")),
            [key, "_slot"],
        )
        .withColumn(name, F.col("_carried") + sum_in_bucket)
        .drop("_slot", "_carried")
    )


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    *,
    slot: Column,
    name: str
) -> DataFrame:
    """Add the lag of the non-null column ``value`` per non-null ``key``, ordered by ``order_by``.

    ``slot`` splits a group into range buckets and must be non-decreasing in ``order_by``. ``df`` is scanned twice.
    """
    bucketed_df = df.withColumn("_slot", slot)
    last_per_bucket = bucketed_df.groupBy(key, "_slot").agg(
        F.max_by(value, F.struct(*order_by)).alias("_last")
    )
    prev_bucket_last = F.lag("_last").over(Window.partitionBy(key).orderBy("_slot"))
    lag_in_bucket = F.lag(value).over(
        Window.partitionBy(key, "_slot").orderBy(*order_by)
    )
    return (
        bucketed_df.join(
            last_per_bucket.select(key, "_slot", prev_bucket_last.alias("_carried")),
            [key, "_slot"],
        )
        .withColumn(name, F.coalesce(lag_in_bucket, "_carried"))
        .drop("_slot", "_carried")
    )
