"""Naive Bayes text classifier, trained in one aggregation and stored as a table, so vocabulary size is unbounded.

Only the features present in an example contribute to its score. Most words are uninformative, and their noise would
outweigh the few predictive ones, so each weight is shrunk with the non-negative garrote (Breiman, 1995). A weight is
zero unless the feature's positive rate differs significantly from the base rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.operators.hot_groups import salt
from textgate.storage.scratch import materialize

# Constant feature added to every example. Its weight is the intercept.
INTERCEPT = ""

# Smoothing: the number of pseudo-examples added to each feature at the base rate.
PRIOR_EXAMPLES = 2

# A feature is weighted only if its positive rate is more than this many standard errors from the base rate.
SIGNIFICANCE_THRESHOLD = 2

# Number of equal-width score buckets used for ranking.
_NUM_BANDS = 10_000


def train(examples: DataFrame) -> DataFrame:
    """Train a ``(feature, weight)`` model on rows with a boolean ``label`` and distinct string ``features``."""
    counts = materialize(
        _explode_features(examples, "label")
        .groupBy("feature")
        .agg(F.count("*").alias("seen"), F.count_if("label").alias("positive"))
    )
    num_examples = F.col("seen")
    num_positive = F.col("positive")
    base_rate = F.col("overall")
    is_intercept = F.col("feature") == INTERCEPT
    base_rate_subquery = (
        counts.filter(is_intercept)
        .select((num_positive + 1) / (num_examples + 2))
        .scalar()
    )

    log_odds_ratio = _log_odds(
        (num_positive + PRIOR_EXAMPLES * base_rate) / (num_examples + PRIOR_EXAMPLES)
    ) - _log_odds(base_rate)
    z_squared = (num_positive - num_examples * base_rate) ** 2 / (
        num_examples * base_rate * (1 - base_rate)
    )
    is_significant = z_squared > SIGNIFICANCE_THRESHOLD**2
    weight = F.when(is_intercept, _log_odds(base_rate)).when(
        is_significant, log_odds_ratio * (1 - SIGNIFICANCE_THRESHOLD**2 / z_squared)
    )
    # Decimal sums are order-independent, so identical examples get exactly the same score.
    model = counts.withColumn("overall", base_rate_subquery).select(
        "feature", weight.cast("decimal(8,6)").alias("weight")
    )
    return model.dropna()


def score(examples: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Return ``(key, score)`` per example. Scores run from 0 to 1, higher for likely positives; 0.5 if untrained."""
    # Intercept rows are salted by key to avoid join skew and match no weight. The intercept is added after the join.
    is_intercept = F.col("feature") == INTERCEPT
    salted_features = _explode_features(examples, key).withColumn(
        "part", F.when(is_intercept, salt(key)).otherwise(0)
    )
    weights = model.filter(~is_intercept).withColumn(
        "part", is_intercept.cast("bigint")
    )
    totals = (
        salted_features.join(weights, ["feature", "part"], "left")
        .groupBy(key)
        .agg(F.sum("weight").alias("total"))
    )
    intercept = model.filter(is_intercept).select("weight").scalar()
    log_odds = (F.zeroifnull("total") + F.zeroifnull(intercept)).cast("double")
    return totals.select(key, (1 / (1 + F.exp(-log_odds))).alias("score"))


def quality(predictions: DataFrame) -> DataFrame:
    """Evaluate ``score`` against ``label``, returning one row with the example count, positive count and exact ROC AUC.

    The AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties counting as half.
    It is null unless both classes are present.
    """
    label_counts = predictions.groupBy("score").agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
    )
    label_counts = label_counts.withColumn("band", F.floor(F.col("score") * _NUM_BANDS))
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("band").orderBy("score")
    )
    bands = (
        label_counts.withColumn(
            "ordered",
            F.col("positives") * (cumulative_negatives - F.col("negatives") / 2),
        )
        .groupBy("band")
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "ordered"))
        )
    )

    def merge_band(acc: Column, band: Column) -> Column:
        cross_band_pairs = band["positives"].cast("double") * acc["negatives"]
        return F.struct(
            (acc["positives"] + band["positives"]).alias("positives"),
            (acc["negatives"] + band["negatives"]).alias("negatives"),
            (acc["ordered"] + band["ordered"] + cross_band_pairs).alias("ordered"),
        )

    initial_value = F.expr(
        "named_struct('positives', 0L, 'negatives', 0L, 'ordered', 0D)"
    )
    totals = bands.agg(
        F.aggregate(
            F.sort_array(F.collect_list(F.struct("*"))), initial_value, merge_band
        ).alias("total")
    )
    positives = F.col("total.positives")
    negatives = F.col("total.negatives")
    return totals.select(
        (positives + negatives).alias("examples"),
        positives,
        F.try_divide("total.ordered", positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )


def _explode_features(examples: DataFrame, column: str) -> DataFrame:
    return examples.select(
        column, F.explode(F.array_append("features", INTERCEPT)).alias("feature")
    )


def _log_odds(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))
