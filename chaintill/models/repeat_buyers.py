"""Predict repeat purchases within two weeks using logistic regression on recency and frequency."""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from chaintill.functions import times
from chaintill.models.training import training_rows

HORIZON = timedelta(days=14)
_FEATURE_COUNT = 4
# Minimum number of examples per class needed to fit the regression.
_MIN_EXAMPLES = 10 * _FEATURE_COUNT
# With fewer examples, the fallback model lowers the log-odds by this much per standard deviation
# of recency (log days since the last purchase).
_LOG_ODDS_PER_STDDEV = 0.5
_DAY_MICROS = 86_400 * times.MICROS


def build_buyer_features(
    purchases: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build `features` as of `cutoff` and the `bought_again` label for each existing buyer."""
    days_ago = (
        times.micros_between(col("event_timestamp"), times.timestamp_literal(cutoff))
        / _DAY_MICROS
    )
    prior_days = when(col("days_ago") > 0, col("days_ago"))
    # Days since last purchase, days since first purchase, total purchases, purchases in the last week.
    features = [
        F.min(prior_days),
        F.max(prior_days),
        count(prior_days),
        count_if(prior_days <= 7),
    ]
    return (
        purchases.filter(
            col("event_timestamp") < times.timestamp_literal(cutoff + horizon)
        )
        .withColumn("days_ago", days_ago)
        .groupBy("buyer_address")
        .agg(
            count(prior_days).alias("prior_purchases"),
            bool_or(col("days_ago") <= 0).alias("bought_again"),
            array(*[log1p(feature) for feature in features]).alias("features"),
        )
        .filter("prior_purchases > 0")
    )


def fit(
    purchases: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Train on purchases before `cutoff` and return one row with the `intercept` and `weights`.

    Training features are computed one horizon earlier, so their labels are known by the cutoff.
    If the history yields too few examples, fall back to ranking buyers by recency.
    """
    examples = build_buyer_features(purchases, cutoff - horizon, horizon)
    num_examples, num_positives = examples.agg(
        count("*"), count_if("bought_again")
    ).first()
    if min(num_positives, num_examples - num_positives) >= _MIN_EXAMPLES:
        intercept, weights = _fit_logistic_regression(examples, num_examples)
    else:
        intercept, weights = _fit_recency_baseline(
            build_buyer_features(purchases, cutoff, timedelta(0))
        )
        intercept += math.log(
            (num_positives + _MIN_EXAMPLES)
            / (num_examples - num_positives + _MIN_EXAMPLES)
        )
    # Round off floating-point noise caused by nondeterministic task completion order.
    return purchases.sparkSession.range(1).select(
        lit(round(intercept, 6)).alias("intercept"),
        lit([round(weight, 6) for weight in weights]).alias("weights"),
    )


def _fit_logistic_regression(
    examples: DataFrame, num_examples: int
) -> tuple[float, list[float]]:
    labelled = examples.select(
        "buyer_address",
        array_to_vector("features").alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    with training_rows(labelled, num_examples) as training_data:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data)
    return model.intercept, model.coefficients.toArray().tolist()


def _fit_recency_baseline(buyers: DataFrame) -> tuple[float, list[float]]:
    """Fit a baseline whose log-odds are zero at mean recency and decrease with longer inactivity."""
    recency = col("features")[0]
    mean, stddev = buyers.agg(avg(recency), stddev_pop(recency)).fillna(0).first()
    slope = _LOG_ODDS_PER_STDDEV / stddev if stddev > 1e-9 else 0.0
    return slope * mean, [-slope] + [0.0] * (_FEATURE_COUNT - 1)


def score(buyers: DataFrame, model: DataFrame) -> DataFrame:
    """Replace each buyer's features with their repeat purchase `probability`."""
    intercept, weights = model.first()
    log_odds = intercept + sum(
        col("features")[i] * weight for i, weight in enumerate(weights)
    )
    return buyers.withColumn("probability", 1 / (1 + exp(-log_odds))).drop("features")


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the mean squared error.

    Buyers are first aggregated into at most 10,001 probability bins, so only the bins are sorted.
    """
    squared_error = (col("probability") - col("bought_again").cast("double")) ** 2
    bins = scored.groupBy(F.round("probability", 4).alias("level")).agg(
        count_if("bought_again").cast("double").alias("returned"),
        count_if(~col("bought_again")).alias("left"),
        F.sum(squared_error).alias("error"),
    )
    negatives_below = F.sum("left").over(Window.orderBy("level")) - col("left") / 2
    num_pairs = F.sum("returned") * F.sum("left")
    return bins.withColumn("outranked", negatives_below).agg(
        try_divide(F.sum(col("returned") * col("outranked")), num_pairs).alias(
            "area_under_roc"
        ),
        (F.sum("error") / (F.sum("returned") + F.sum("left"))).alias(
            "mean_squared_error"
        ),
    )
