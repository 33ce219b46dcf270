"""Compare matcher latency using a log of timed screening calls. Null and non-finite timings are ignored throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.operators.quantiles import compute_exact_statistics

# A combination is one list and one sample from a suite, timed with one matcher on one CPU type.
COMBINATION_KEYS = ("cpu", "suite_id", "impl", "list_pos", "sample_pos")

BASELINE_MATCHER = "python_naive"


def filter_valid_timings(timings: DataFrame) -> DataFrame:
    """Return the rows where ``elapsed_us`` is a finite number."""
    return timings.filter(F.abs("elapsed_us") < float("inf"))


def compute_combination_stats(timings: DataFrame) -> DataFrame:
    """Compute the number of ``calls`` and the exact median, p99, mean, minimum and total time per combination.

    All metrics except ``exact_total_us`` are rounded half-even to two decimal places.
    """
    metrics = {
        "median_us": F.col("median"),
        "p99_us": F.col("p99"),
        "mean_us": F.col("total") / F.col("count"),
        "min_us": F.col("minimum"),
        "total_us": F.col("total"),
    }
    return compute_exact_statistics(
        filter_valid_timings(timings), COMBINATION_KEYS, "elapsed_us"
    ).select(
        *COMBINATION_KEYS,
        F.col("count").alias("calls"),
        *(F.bround(metric, 2).alias(name) for name, metric in metrics.items()),
        F.col("total").alias("exact_total_us"),
    )


def matcher_comparison(
    combination_stats: DataFrame,
    suite_sizes: DataFrame,
    *,
    baseline: str = BASELINE_MATCHER,
) -> DataFrame:
    """Aggregate ``compute_combination_stats`` output by CPU type, suite and matcher, with speedups over ``baseline``.

    ``median_us`` and ``p99_us`` are the medians of the per-combination values. ``suite_sizes`` is the output of
    ``compute_suite_sizes``.
    """
    run_keys = ["cpu", "suite_id", "impl"]
    metrics = combination_stats.unpivot(
        run_keys, ["median_us", "p99_us", "exact_total_us"], "figure", "value"
    )

    def pivot_metric(metric: str, statistic: str) -> Column:
        return F.max(F.when(F.col("figure") == metric, F.col(statistic)))

    run_stats = (
        compute_exact_statistics(metrics, [*run_keys, "figure"], "value")
        .groupBy(*run_keys)
        .agg(
            pivot_metric("median_us", "median").alias("median_us"),
            pivot_metric("p99_us", "median").alias("p99_us"),
            pivot_metric("exact_total_us", "total").alias("total_us"),
        )
    )
    metric_names = ("median", "p99", "total")
    is_baseline = F.col("impl") == baseline
    return run_stats.join(suite_sizes, "suite_id", "left").select(
        *run_keys,
        "word_count",
        *(f"{name}_us" for name in metric_names),
        *(
            _speedup(f"{name}_us", is_baseline, ["cpu", "suite_id"]).alias(
                f"{name}_speedup"
            )
            for name in metric_names
        ),
    )


def compare_matcher_families(
    timings: DataFrame, families: Sequence[str] = ("python", "rust")
) -> DataFrame:
    """Compare matcher families on each CPU type by per-combination mean time, using the first family as the baseline.

    A matcher belongs to every family whose name is a substring of its lowercased name.
    """
    mean_times = compute_mean_times(timings)
    matching_families = F.filter(
        F.lit(list(families)), lambda family: F.lower("impl").contains(family)
    )
    summary = (
        mean_times.withColumn("family", F.explode(matching_families))
        .groupBy("cpu", "family")
        .agg(
            F.count("*").alias("tests"),
            F.avg("mean_us").alias("mean_us"),
            F.min("mean_us").alias("min_us"),
            F.max("mean_us").alias("max_us"),
        )
    )
    return summary.withColumn(
        "speedup", _speedup("mean_us", F.col("family") == families[0], ["cpu"])
    )


def compute_mean_times(timings: DataFrame) -> DataFrame:
    """Compute the unrounded ``mean_us`` for each combination."""
    return (
        filter_valid_timings(timings)
        .groupBy(*COMBINATION_KEYS)
        .agg(F.avg("elapsed_us").alias("mean_us"))
    )


def count_wins_by_list_size(timings: DataFrame, suite_sizes: DataFrame) -> DataFrame:
    """Count the benchmark comparisons (``contests``) and ``wins`` for each list size and matcher.

    A comparison is a list and sample timed on one CPU type with at least two matchers. The lowest median wins, with
    ties broken by matcher name in ascending order.
    """
    benchmark_window = Window.partitionBy("cpu", "suite_id", "list_pos", "sample_pos")
    ranked = compute_exact_statistics(
        filter_valid_timings(timings), COMBINATION_KEYS, "elapsed_us"
    ).withColumns(
        {
            "entrants": F.count("*").over(benchmark_window),
            "place": F.row_number().over(benchmark_window.orderBy("median", "impl")),
        }
    )
    wins_per_list = (
        ranked.filter("entrants >= 2")
        .groupBy("suite_id", "list_pos", "impl")
        .agg(
            F.count("*").alias("contests"),
            F.count_if(F.col("place") == 1).alias("wins"),
        )
    )
    list_sizes = suite_sizes.select(
        "suite_id", F.posexplode("list_sizes").alias("list_pos", "list_words")
    )
    return (
        wins_per_list.join(list_sizes, ["suite_id", "list_pos"])
        .groupBy("list_words", "impl")
        .agg(F.sum("contests").alias("contests"), F.sum("wins").alias("wins"))
    )


def estimate_quantiles(timings: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 latency per matcher and CPU type, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    estimates = F.percentile_approx("elapsed_us", list(quantiles.values()), accuracy)
    return (
        filter_valid_timings(timings)
        .groupBy("cpu", "impl")
        .agg(
            F.count("*").alias("calls"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _speedup(
    time_col: str, is_baseline: Column, partition_cols: Sequence[str]
) -> Column:
    """Divide the baseline's time by this row's. Return null without a baseline, else 0 if this row's time is not positive."""
    baseline_time = F.max(F.when(is_baseline, F.col(time_col))).over(
        Window.partitionBy(*partition_cols)
    )
    return F.when(F.col(time_col) > 0, baseline_time / F.col(time_col)).when(
        baseline_time.isNotNull(), 0.0
    )
