"""Exact medians and 99th percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.operators.bloom import BloomFilter
from textgate.storage.scratch import materialize

# Maximum number of values from one group to sort in a single task.
MAX_IN_MEMORY_GROUP_SIZE = 1_000_000


def compute_exact_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    group_limit: int = MAX_IN_MEMORY_GROUP_SIZE,
) -> DataFrame:
    """Compute ``count``, ``total``, ``minimum``, ``median`` and ``p99`` of the non-null values in each group.

    ``p99`` is interpolated at rank ``0.99 * (n + 1)`` (the exclusive method), so in a small group it can exceed the
    maximum. Group sizes are counted first: groups with more than ``group_limit`` values are ranked with a
    distributed sort, and the rest are sorted in memory.
    """
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("_value")
    )
    large_group_keys = materialize(
        values_df.groupBy(*keys)
        .count()
        .filter(F.col("count") > group_limit)
        .select(*keys)
    )
    if num_large_groups := large_group_keys.count():
        large_group_filter = BloomFilter(
            large_group_keys, F.xxhash64(*keys), num_large_groups
        )
        stats_df = _compute_stats_in_memory(
            large_group_filter.strangers(values_df), keys
        )
        stats_df = stats_df.unionByName(
            _compute_stats_distributed(large_group_filter.sift(values_df), keys)
        )
    else:
        stats_df = _compute_stats_in_memory(values_df, keys)

    count = F.col("count")
    median_lower, median_upper, p99_lower, p99_upper = (
        F.col("_ranked")[i] for i in range(4)
    )
    upper_weight_pct = 99 * (count + 1) - 100 * _p99_rank(count)
    p99 = F.when(count == 1, p99_lower).otherwise(
        (p99_lower * (100 - upper_weight_pct) + p99_upper * upper_weight_pct) / 100
    )
    median = (median_lower + median_upper) / 2
    return stats_df.select(
        *keys, "count", "total", "minimum", median.alias("median"), p99.alias("p99")
    )


def _p99_rank(count: Column) -> Column:
    return F.greatest(F.least(F.floor(99 * (count + 1) / 100), count - 1), F.lit(1))


def _quantile_ranks(count: Column) -> list[Column]:
    """Return the 1-based lower and upper ranks for the median, followed by those for the 99th percentile."""
    return [
        F.floor((count + 1) / 2),
        F.floor(count / 2) + 1,
        _p99_rank(count),
        F.least(_p99_rank(count) + 1, count),
    ]


def _compute_stats_in_memory(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = values_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_value")).alias("_sorted")
    )
    count = F.size("_sorted").cast("bigint")
    return groups.select(
        *keys,
        count.alias("count"),
        F.aggregate("_sorted", F.lit(0.0), lambda acc, x: acc + x).alias("total"),
        F.element_at("_sorted", 1).alias("minimum"),
        F.array(
            *(
                F.element_at("_sorted", rank.cast("int"))
                for rank in _quantile_ranks(count)
            )
        ).alias("_ranked"),
    )


def _compute_stats_distributed(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition each group by value, and rank only within the partitions that contain a target rank."""
    # Pre-aggregate equal values so that no single value can skew a partition. The checkpoint pins the range boundaries.
    value_counts = values_df.groupBy(F.struct(*keys).alias("_group"), "_value").agg(
        F.count("*").alias("_times")
    )
    value_counts = materialize(
        value_counts.repartitionByRange("_group", "_value").withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    partition_stats = value_counts.groupBy("_group", "_slice").agg(
        F.sum("_times").alias("_size"),
        F.sum(F.col("_value") * F.col("_times")).alias("total"),
        F.min("_value").alias("minimum"),
    )
    group_window = Window.partitionBy("_group")
    partition_stats = partition_stats.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_slice"))
            - F.col("_size"),
            "count": F.sum("_size").over(group_window),
            "total": F.sum("total").over(group_window),
            "minimum": F.min("minimum").over(group_window),
        }
    )
    ranks = _quantile_ranks(F.col("count"))
    rank_offset = F.col("_before")
    target_partitions = partition_stats.filter(
        F.exists(
            F.array(*ranks),
            lambda rank: rank.between(rank_offset + 1, rank_offset + F.col("_size")),
        )
    )

    cumulative_count = rank_offset + F.sum("_times").over(
        Window.partitionBy("_group", "_slice").orderBy("_value")
    )
    values_at_ranks = (
        F.min(F.when(F.col("_reached") >= rank, F.col("_value"))) for rank in ranks
    )
    return (
        value_counts.join(target_partitions, ["_group", "_slice"])
        .withColumn("_reached", cumulative_count)
        .groupBy("_group", "count", "total", "minimum")
        .agg(F.array(*values_at_ranks).alias("_ranked"))
        .select("_group.*", "count", "total", "minimum", "_ranked")
    )
