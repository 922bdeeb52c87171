"""Commit activity models: author churn prediction and per-repository commit volume forecasting.

Both train on historical snapshots. Features come from the activity before each snapshot and labels from the
activity after it. All label windows end by the cutoff.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.numbers import total
from forgelake.functions.times import DAY
from forgelake.learning import regression
from forgelake.learning.regression import ModelStore
from forgelake.models.marts import filter_known_author_commits
from forgelake.operators.rows import drop_null_keys
from forgelake.scratch import materialize

CHURN_DAYS = 90
FORECAST_DAYS = 28

# Snapshot offsets before the cutoff and feature windows before each snapshot, in multiples of the horizon.
_LOOKBACK_HORIZONS = (1, 1.5, 2, 2.5)
_FEATURE_WINDOWS = {
    "latest": (0, 0.33),
    "recent": (0, 1),
    "before": (1, 2),
    "earlier": (2, 4),
    "overall": (0, 8),
}

_NUMERIC_FEATURES = (
    *(f"log_{window}" for window in _FEATURE_WINDOWS),
    "log_active_days",
    "log_idle_days",
    "log_known_days",
)


def build_features(
    commits_df: DataFrame,
    key: str,
    cutoff: datetime,
    horizon_days: int,
    lookbacks: Sequence[float] = (),
) -> DataFrame:
    """Build features for each `key` with prior commits, as of `cutoff` and each snapshot in `lookbacks`.

    `days_back` is 0 at the cutoff. `recent` counts commits in the `horizon_days` before the snapshot, and
    `following` counts those in the `horizon_days` starting at it.
    """
    day_offset = F.floor(
        (F.unix_seconds("commit_date") - cutoff.timestamp()) / DAY.total_seconds()
    )
    daily_df = (
        drop_null_keys(commits_df, "commit_date")
        .groupBy(key, day_offset.alias("day"))
        .agg(F.count("*").alias("commits"))
    )
    age = F.col("age")

    def in_window(lower: float, upper: float) -> Column:
        return (age > lower * horizon_days) & (age <= upper * horizon_days)

    features_df = (
        daily_df.withColumn(
            "days_back",
            F.explode(
                F.lit([0, *(int(lookback * horizon_days) for lookback in lookbacks)])
            ),
        )
        .withColumn("age", -F.col("day") - F.col("days_back"))
        .groupBy(key, "days_back")
        .agg(
            total(F.when(in_window(-1, 0), F.col("commits"))).alias("following"),
            *(
                total(F.when(in_window(*bounds), F.col("commits"))).alias(name)
                for name, bounds in _FEATURE_WINDOWS.items()
            ),
            F.count_if(in_window(0, 4)).alias("active_days"),
            F.min(F.when(age > 0, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
        )
    )
    log_features = {
        name: F.log1p(name.removeprefix("log_")) for name in _NUMERIC_FEATURES
    }
    return drop_null_keys(features_df, "idle_days").withColumns(log_features)


def _fit_and_score(
    features_df: DataFrame, label: Column, family: str, store: ModelStore
) -> DataFrame:
    features_df = materialize(features_df)
    is_training = F.col("days_back") > 0
    model = regression.fit(
        features_df.filter(is_training).withColumn("label", label),
        family,
        _NUMERIC_FEATURES,
    )
    store.save(model)
    return model.transform(features_df.filter(~is_training))


def predict_churn(
    commits_df: DataFrame, cutoff: datetime, store: ModelStore
) -> DataFrame:
    """Predict the probability that each author active in the 90 days before `cutoff` is inactive in the next 90."""
    features_df = build_features(
        filter_known_author_commits(commits_df),
        "author_name",
        cutoff,
        CHURN_DAYS,
        _LOOKBACK_HORIZONS,
    )
    churned = F.col("following") == 0
    scored_df = _fit_and_score(
        features_df.filter(F.col("recent") > 0),
        churned.cast("double"),
        "binomial",
        store,
    ).select(
        "author_name",
        F.col("recent").alias("recent_commits"),
        churned.alias("churned"),
        F.col("prediction").alias("churn_probability"),
    )
    store.report(
        {
            "area_under_roc": regression.area_under_roc(
                scored_df, "churned", "churn_probability"
            )
        }
    )
    return scored_df


def forecast_volume(
    commits_df: DataFrame, cutoff: datetime, store: ModelStore
) -> DataFrame:
    """Forecast the next four weeks' commit count for each repository with commits before `cutoff`."""
    features_df = build_features(
        commits_df, "repo_name", cutoff, FORECAST_DAYS, _LOOKBACK_HORIZONS
    )
    scored_df = _fit_and_score(
        features_df, F.log1p("following"), "gaussian", store
    ).select(
        "repo_name",
        F.col("recent").alias("previous_commits"),
        F.col("following").alias("actual_commits"),
        F.expm1(F.greatest("prediction", F.lit(0.0))).alias("forecast_commits"),
    )

    def mean_squared_log_error(forecast_column: str) -> Column:
        return F.avg(F.pow(F.log1p(forecast_column) - F.log1p("actual_commits"), 2))

    metrics_df = scored_df.agg(
        mean_squared_log_error("forecast_commits").alias("mean_squared_log_error"),
        mean_squared_log_error("previous_commits").alias(
            "error_of_repeating_last_period"
        ),
    )
    store.report(metrics_df.first().asDict())
    return scored_df
