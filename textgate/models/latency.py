"""Model matcher latency as a function of word list size and text length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.analysis.latency import compute_mean_times

# Treat the two predictors as collinear when 1 - r**2 is below this value, i.e. within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_power_laws(timings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Fit ``ln time = intercept + words_exponent * ln words + length_exponent * ln length`` per machine and matcher.

    Each combination with positive time, word count and length is one data point. Least squares with two predictors
    has a closed-form solution in terms of covariances, so a single aggregation computes all fits. Coefficients are
    null if the solution is not unique. ``sizes`` is the output of ``compute_suite_sizes``.
    """
    variables = {
        "time": F.col("mean_us"),
        "words": F.get("list_sizes", "list_pos"),
        "length": F.get("text_lengths", "sample_pos"),
    }
    log_columns = [
        F.ln(F.when(value > 0, value)).alias(name) for name, value in variables.items()
    ]
    points = (
        compute_mean_times(timings)
        .join(sizes, "suite_id")
        .select("cpu", "impl", *log_columns)
        .dropna(subset=list(variables))
    )
    has_enough_variation = (
        (F.count_distinct("words", "length") >= 3)
        & (F.min("words") < F.max("words"))
        & (F.min("length") < F.max("length"))
    )
    moments = points.groupBy("cpu", "impl").agg(
        F.count("*").alias("points"),
        has_enough_variation.alias("varied"),
        *(F.avg(name).alias(name) for name in variables),
        F.var_pop("words").alias("ww"),
        F.var_pop("length").alias("ll"),
        F.covar_pop("words", "length").alias("wl"),
        F.covar_pop("words", "time").alias("wt"),
        F.covar_pop("length", "time").alias("lt"),
    )
    var_w, var_l, cov_wl, cov_wt, cov_lt = map(F.col, ("ww", "ll", "wl", "wt", "lt"))
    determinant = var_w * var_l - cov_wl * cov_wl
    divisor = F.when(
        F.col("varied") & (determinant > _COLLINEARITY_TOLERANCE * var_w * var_l),
        determinant,
    )
    words_exponent = (cov_wt * var_l - cov_lt * cov_wl) / divisor
    length_exponent = (cov_lt * var_w - cov_wt * cov_wl) / divisor
    return moments.select(
        "cpu",
        "impl",
        "points",
        (
            F.col("time")
            - words_exponent * F.col("words")
            - length_exponent * F.col("length")
        ).alias("intercept"),
        words_exponent.alias("words_exponent"),
        length_exponent.alias("length_exponent"),
    )
