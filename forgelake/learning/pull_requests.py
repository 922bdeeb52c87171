"""Predict pull request merge probability and resolution time from features available at creation."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.text import is_bot
from forgelake.functions.times import hours_between, is_weekend
from forgelake.learning import regression
from forgelake.learning.regression import ModelStore
from forgelake.models.marts import resolution_hours
from forgelake.operators.joins import lookup
from forgelake.operators.rows import drop_null_keys
from forgelake.scratch import materialize

# Repositories and authors are high-cardinality, so they are target-encoded as their mean label residual from
# the global mean. Each encoding is shrunk toward zero by adding `_SHRINKAGE` pseudo-observations at that mean.
_TARGET_ENCODED_COLUMNS = ("repo_name", "author_username")
_SHRINKAGE = 10

_NUMERIC_FEATURES = (
    "by_bot",
    "on_weekend",
    "title_size",
    "has_body",
    "body_size",
    *(f"{key}_record" for key in _TARGET_ENCODED_COLUMNS),
)
_CATEGORICAL_FEATURES = ("kind_of_work", "author_association")

# The survival model holds out one in `_HOLDOUT_MODULUS` pull requests and is evaluated at these ages in hours.
_HOLDOUT_MODULUS = 5
_EVALUATION_AGES_HOURS = (0, 24, 7 * 24)


def build_features(latest_prs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `extra_columns` and each pull request's features, all of which are available at creation time."""
    body_length = F.zeroifnull("body_length")
    return latest_prs_df.select(
        "pr_id",
        "created_at",
        *_TARGET_ENCODED_COLUMNS,
        "author_association",
        F.regexp_extract(F.lower("title"), r"\p{L}+", 0).alias("kind_of_work"),
        is_bot(F.col("author_username")).alias("by_bot"),
        F.coalesce(is_weekend("created_at"), F.lit(False)).alias("on_weekend"),
        F.log1p(F.zeroifnull(F.length("title"))).alias("title_size"),
        (body_length > 0).alias("has_body"),
        F.log1p(body_length).alias("body_size"),
        *extra_columns,
    )


def _add_target_encodings(
    features_df: DataFrame, target_stats: dict[str, DataFrame], is_training: bool
) -> DataFrame:
    """Add target-encoded features. Training rows use leave-one-out encoding to avoid label leakage."""
    for key, stats_df in target_stats.items():
        residual_sum = F.zeroifnull("total_excess")
        row_count = F.zeroifnull("rows")
        if is_training:
            residual_sum = residual_sum - F.col("excess")
            row_count = row_count - 1
        encoding = (residual_sum / (row_count + _SHRINKAGE)).alias(f"{key}_record")
        features_df = lookup(features_df, stats_df, key).select(
            *features_df.columns, encoding
        )
    return features_df


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted regression model and its target encoding statistics."""

    regressor: PipelineModel
    records: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, family: str) -> OutcomeModel:
        """Fit a model on pull request features with a `label` column."""
        label_mean = train_df.agg(F.avg("label")).first()[0] or 0.0
        train_df = train_df.withColumn("excess", F.col("label") - label_mean)
        agg_exprs = (F.sum("excess").alias("total_excess"), F.count("*").alias("rows"))
        target_stats = {
            key: train_df.groupBy(key).agg(*agg_exprs)
            for key in _TARGET_ENCODED_COLUMNS
        }
        if family != "weibull":
            encoded_df = materialize(
                _add_target_encodings(train_df, target_stats, is_training=True)
            )
            return cls(
                regression.fit(
                    encoded_df, family, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
                ),
                target_stats,
            )
        # Survival regression is unregularized: it would recover labels from leave-one-out encodings and give rare
        # categories unbounded coefficients. Train on one fold instead, with encodings computed from the other.
        in_encoding_fold = F.hash("pr_id") % 2 == 0
        fold_stats = {
            key: train_df.filter(in_encoding_fold).groupBy(key).agg(*agg_exprs)
            for key in _TARGET_ENCODED_COLUMNS
        }
        encoded_df = materialize(
            _add_target_encodings(
                train_df.filter(~in_encoding_fold), fold_stats, is_training=False
            )
        )
        return cls(regression.fit(encoded_df, family, _NUMERIC_FEATURES), target_stats)

    @classmethod
    def load(cls, store: ModelStore) -> OutcomeModel:
        return cls(*store.load(*_TARGET_ENCODED_COLUMNS))

    def save(self, store: ModelStore) -> None:
        store.save(self.regressor, self.records)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Unseen repositories and authors fall back to the global mean."""
        return self.regressor.transform(
            _add_target_encodings(features_df, self.records, is_training=False)
        )


def build_merge_examples(latest_prs_df: DataFrame) -> DataFrame:
    """Build features for closed pull requests, labelled by whether they were merged."""
    closed_df = latest_prs_df.filter(F.col("state") == "closed")
    return build_features(
        closed_df, "is_merged", F.col("is_merged").cast("double").alias("label")
    )


def build_resolution_examples(latest_prs_df: DataFrame) -> DataFrame:
    """Build features for resolved pull requests, labelled with `ln(1 + hours)`."""
    hours = resolution_hours()
    resolved_df = latest_prs_df.filter(hours >= 0)
    return build_features(
        resolved_df, hours.alias("resolution_time_hours"), F.log1p(hours).alias("label")
    )


def _predicted_hours() -> Column:
    return F.expm1(F.greatest("prediction", F.lit(0.0))).alias("predicted_hours")


def _split_by_cutoff(
    examples_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    examples_df = materialize(drop_null_keys(examples_df, "created_at"))
    is_before_cutoff = F.col("created_at") < cutoff
    return examples_df.filter(is_before_cutoff), examples_df.filter(~is_before_cutoff)


def predict_merges(
    latest_prs_df: DataFrame, cutoff: datetime, store: ModelStore
) -> DataFrame:
    """Train on closed pull requests created before `cutoff` and predict merge probability for the later ones."""
    train_df, test_df = _split_by_cutoff(build_merge_examples(latest_prs_df), cutoff)
    model = OutcomeModel.fit(train_df, "binomial")
    model.save(store)
    probability = F.col("prediction").alias("merge_probability")
    scored_df = materialize(
        model.score(test_df).select("pr_id", "is_merged", probability)
    )
    store.report(
        {
            "area_under_roc": regression.area_under_roc(
                scored_df, "is_merged", "merge_probability"
            )
        }
    )
    return scored_df


def predict_resolution_times(
    latest_prs_df: DataFrame, cutoff: datetime, store: ModelStore
) -> DataFrame:
    """Train on resolved pull requests created before `cutoff` and predict resolution hours for the later ones."""
    train_df, test_df = _split_by_cutoff(
        build_resolution_examples(latest_prs_df), cutoff
    )
    model = OutcomeModel.fit(train_df, "gaussian")
    model.save(store)
    scored_df = materialize(
        model.score(test_df).select(
            "pr_id", "resolution_time_hours", _predicted_hours()
        )
    )

    train_median = train_df.agg(F.percentile_approx("label", 0.5)).first()[0] or 0.0
    actual_log_hours = F.log1p("resolution_time_hours")
    metrics_df = scored_df.agg(
        F.avg(F.abs(actual_log_hours - F.log1p("predicted_hours"))).alias(
            "mean_absolute_log_error"
        ),
        F.avg(F.abs(actual_log_hours - train_median)).alias("error_of_training_median"),
    )
    store.report(metrics_df.first().asDict())
    return scored_df


def _age_hours() -> Column:
    """Return a pull request's age in hours at ingestion time."""
    return hours_between("created_at", F.col("ingested_at"))


def _conditional_median_hours(model: OutcomeModel, age: Column) -> Column:
    """Return a scored pull request's median total duration in hours, given that it is still open at `age`.

    For a Weibull distribution this is `t`, where `t ** shape = age ** shape + scale ** shape * ln 2`.
    """
    shape = 1 / getattr(model.regressor.stages[-1], "scale", 1.0)
    elapsed = age + 1.0
    unconditional_median = F.col("prediction") * math.log(2) ** (1 / shape)
    longer = F.greatest(elapsed, unconditional_median)
    shorter = F.least(elapsed, unconditional_median)
    return longer * F.pow(1 + F.pow(shorter / longer, shape), 1 / shape) - 1


def fit_survival_model(latest_prs_df: DataFrame, store: ModelStore) -> None:
    """Fit a survival model of time to resolution, treating open pull requests as right-censored.

    Reports the error in remaining hours for held-out, resolved pull requests at several ages, along with a
    baseline from the same model without conditioning on age.
    """
    is_open = F.col("state").eqNullSafe("open")
    hours = F.when(is_open, _age_hours()).otherwise(resolution_hours())
    event_observed = (~is_open).cast("double").alias("has_ended")
    outcome_columns = (
        (hours + 1.0).alias("duration"),
        F.log1p(hours).alias("label"),
        event_observed,
    )
    examples_df = materialize(
        build_features(latest_prs_df.filter(hours >= 0), *outcome_columns)
    )
    is_holdout = F.pmod(F.xxhash64("pr_id"), F.lit(_HOLDOUT_MODULUS)) == 0
    model = OutcomeModel.fit(examples_df.filter(~is_holdout), "weibull")
    model.save(store)

    age = F.col("age")
    actual_hours = F.col("duration") - 1
    eval_df = model.score(examples_df.filter(is_holdout & (F.col("has_ended") == 1)))
    eval_df = eval_df.withColumn(
        "age", F.explode(F.lit(list(_EVALUATION_AGES_HOURS)))
    ).filter(actual_hours >= age)

    def mean_absolute_log_error(predicted_total_hours: Column) -> Column:
        return F.avg(
            F.abs(
                F.log1p(F.greatest(predicted_total_hours - age, F.lit(0)))
                - F.log1p(actual_hours - age)
            )
        )

    metrics_df = eval_df.agg(
        mean_absolute_log_error(_conditional_median_hours(model, age)).alias(
            "mean_absolute_log_error"
        ),
        mean_absolute_log_error(_conditional_median_hours(model, F.lit(0))).alias(
            "error_when_ignoring_age"
        ),
    )
    store.report(metrics_df.first().asDict())


def score_open_pull_requests(
    latest_prs_df: DataFrame, merge_store: ModelStore, survival_store: ModelStore
) -> DataFrame:
    """Return each open pull request's merge probability, age, and median total and remaining hours given that age.

    A null or negative age is treated as zero. If either store has no model, one is trained and saved first.
    """
    prs_df = materialize(latest_prs_df)
    if not merge_store.has_model():
        OutcomeModel.fit(build_merge_examples(prs_df), "binomial").save(merge_store)
    if not survival_store.has_model():
        fit_survival_model(prs_df, survival_store)

    open_df = build_features(
        prs_df.filter(F.col("state") == "open"),
        F.greatest(_age_hours(), F.lit(0)).alias("age_hours"),
    )
    probability = F.col("prediction").alias("merge_probability")
    merge_scored_df = (
        OutcomeModel.load(merge_store)
        .score(open_df)
        .select(*open_df.columns, probability)
    )
    survival_model = OutcomeModel.load(survival_store)
    age = F.col("age_hours")
    predicted_hours = _conditional_median_hours(survival_model, age)
    return survival_model.score(merge_scored_df).select(
        "pr_id",
        "repo_name",
        "created_at",
        "merge_probability",
        age,
        predicted_hours.alias("predicted_hours"),
        (predicted_hours - age).alias("remaining_hours"),
    )
