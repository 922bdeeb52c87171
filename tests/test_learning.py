"""Tests for the ML models: holdout accuracy, temporal data leakage, and behavior with minimal training data."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from statistics import fmean, median

import numpy as np
import pytest

from forgelake.lake import Warehouse
from forgelake.learning import activity, pull_requests, queries, topics
from forgelake.learning.queries import CUTOFF
from forgelake.learning.regression import ModelStore
from forgelake.models.staging import latest_pull_requests
from forgelake.operators.rows import constant_rows
from tests.definitions import build_full_query
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    pull_request,
    make_bronze_row,
    collect_rows,
    run_sql,
)

PREDICTION_QUERIES = (
    queries.pr_merge_prediction,
    queries.pr_resolution_time_model,
    queries.contributor_churn_prediction,
    queries.commit_volume_forecast,
    queries.repository_recommendations,
    queries.contributor_work_pattern_clusters,
)


@pytest.fixture(scope="module")
def export(data_root) -> str:
    """Use scale factor 0.1, since accuracy metrics are unreliable on smaller datasets."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def target(spark, tmp_path_factory) -> Warehouse:
    return Warehouse(spark, str(tmp_path_factory.mktemp("predictors")))


@pytest.fixture(scope="module")
def predicted(spark, export, target) -> dict:
    with ThreadPoolExecutor(3) as pool:
        results = pool.map(
            lambda query: collect_rows(query(spark, export, target=target.root)),
            PREDICTION_QUERIES,
        )
        return dict(zip(PREDICTION_QUERIES, results))


@pytest.fixture(scope="module")
def commits(export) -> list[tuple]:
    sql = "SELECT repo_name, author_name, commit_date FROM stg_commits WHERE commit_date NOT NULL"
    return run_sql(export, build_full_query(sql))[1]


def area_under_roc(rows: list[tuple]) -> float:
    """Compute ROC AUC from rows whose last two fields are the label and the score."""
    positive, negative = (
        np.array([row[-1] for row in rows if row[-2] is label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def is_in_window(timestamp, start_day: int, end_day: int) -> bool:
    return CUTOFF + timedelta(start_day) <= timestamp < CUTOFF + timedelta(end_day)


def test_merge_prediction_beats_random_baseline(export, predicted, target):
    rows = predicted[queries.pr_merge_prediction]
    holdout_sql = "SELECT pr_id, is_merged FROM stg_pull_requests WHERE state = 'closed' AND created_at >= '2024-09-01'"
    assert_same_rows(
        [row[:2] for row in rows], run_sql(export, build_full_query(holdout_sql))[1]
    )
    assert all(0 <= probability <= 1 for _, _, probability in rows)
    assert area_under_roc(rows) >= 0.62
    assert ModelStore(target, "pr_merge").quality()["area_under_roc"] == pytest.approx(
        area_under_roc(rows), abs=0.01
    )


def test_resolution_time_model_beats_training_median_baseline(export, predicted):
    sql = "SELECT pr_id, resolution_time_hours AS hours, created_at FROM fct_pull_requests WHERE hours >= 0"
    resolved = run_sql(export, build_full_query(sql))[1]
    rows = predicted[queries.pr_resolution_time_model]
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in resolved if row[2] >= CUTOFF]
    )
    baseline = median(hours for _, hours, created_at in resolved if created_at < CUTOFF)
    error = fmean(
        abs(math.log1p(hours) - math.log1p(prediction)) for _, hours, prediction in rows
    )
    assert min(prediction for _, _, prediction in rows) >= 0
    assert error <= 0.95 * fmean(
        abs(math.log1p(hours) - math.log1p(baseline)) for _, hours, _ in rows
    )


def test_churn_prediction_beats_random_baseline(commits, predicted):
    recent = Counter(
        author
        for _, author, ts in commits
        if is_in_window(ts, -90, 0) and author != "Unknown Author"
    )
    retained = {author for _, author, ts in commits if is_in_window(ts, 0, 90)}
    rows = predicted[queries.contributor_churn_prediction]
    assert_same_rows(
        [row[:3] for row in rows],
        [(name, count, name not in retained) for name, count in recent.items()],
    )
    assert area_under_roc(rows) >= 0.6


def test_volume_forecast_beats_naive_baseline(commits, predicted):
    previous, actual = (
        Counter(row[0] for row in commits if is_in_window(row[2], *days))
        for days in ((-28, 0), (0, 28))
    )
    known_repos = {repo for repo, _, ts in commits if ts < CUTOFF}
    rows = predicted[queries.commit_volume_forecast]
    assert_same_rows(
        [row[:3] for row in rows],
        [(repo, previous[repo], actual[repo]) for repo in known_repos],
    )
    log_baseline, log_actual, log_forecast = np.log1p([row[1:] for row in rows]).T
    assert log_forecast.min() >= 0
    assert np.mean((log_forecast - log_actual) ** 2) <= 0.9 * np.mean(
        (log_baseline - log_actual) ** 2
    )


def test_recommendations_exclude_seen_repositories_and_beat_popularity_baseline(
    export, predicted, target
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    sql = "SELECT account, repo_name, made_at FROM account_activity WHERE made_at NOT NULL"
    for account, repo, ts in run_sql(export, build_full_query(sql))[1]:
        (train if ts < CUTOFF else holdout)[account].add(repo)
    recommendations = defaultdict(list)
    for account, *entry in sorted(predicted[queries.repository_recommendations]):
        recommendations[account].append(entry)
    assert recommendations.keys() == train.keys()

    popularity = Counter(repo for repos in train.values() for repo in repos)
    top_repos = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    hits = baseline_hits = 0
    for account, entries in recommendations.items():
        positions, repos, scores = zip(*entries)
        assert positions == (1, 2, 3, 4, 5) and len(set(repos) - train[account]) == 5
        assert list(scores) == sorted(scores, reverse=True)
        hits += not holdout[account].isdisjoint(repos)
        baseline_hits += not holdout[account].isdisjoint(
            [repo for repo in top_repos if repo not in train[account]][:5]
        )
    assert hits > baseline_hits

    eval_size = sum(not holdout[account] <= repos for account, repos in train.items())
    expected = {
        "accounts": eval_size,
        "hit_rate": hits / eval_size,
        "hit_rate_of_most_popular": baseline_hits / eval_size,
    }
    assert ModelStore(target, "recommendations").quality() == pytest.approx(expected)


def test_work_pattern_clusters_explain_commit_time_variance(commits, predicted, target):
    features = defaultdict(list)
    for _, author, ts in commits:
        features[author].append(
            [*(ts.hour // 4 == bucket for bucket in range(6)), ts.weekday() >= 5]
        )
    features.pop("Unknown Author")
    profiles = {
        author: np.mean(vectors, axis=0)
        for author, vectors in features.items()
        if len(vectors) >= 10
    }
    rows = predicted[queries.contributor_work_pattern_clusters]
    expected = [
        (author, len(features[author]), float(profile[-1]))
        for author, profile in profiles.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    clusters = [
        np.array([profiles[row[0]] for row in rows if row[3] == cluster])
        for cluster in range(5)
    ]
    within_cluster_sse = sum(
        len(members) * members.var(axis=0).sum() for members in clusters
    )
    assert (
        within_cluster_sse
        <= 0.55 * len(rows) * np.var(list(profiles.values()), axis=0).sum()
    )
    summaries = [
        (cluster, len(members), *members.mean(axis=0).tolist())
        for cluster, members in enumerate(clusters)
    ]
    assert_same_rows(target.result("work_patterns").read(), summaries)


@pytest.mark.parametrize("data", ["odd_export", "empty_export"])
def test_scores_are_finite_with_minimal_training_data(request, spark, data):
    export = request.getfixturevalue(data)
    all_queries = (*PREDICTION_QUERIES, queries.commit_message_topics)
    with ThreadPoolExecutor(4) as pool:
        for rows in pool.map(
            lambda query: collect_rows(query(spark, export)), all_queries
        ):
            assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


def test_forecast_ignores_commits_at_or_after_cutoff(spark, warehouse):
    history = [
        (f"r{step}", CUTOFF - timedelta(day, seconds=1))
        for step in range(1, 9)
        for day in range(0, 200, step**2)
    ]
    store = ModelStore(warehouse, "volume")

    def run_forecast(rows):
        df = constant_rows(spark, rows, "repo_name string, commit_date timestamp")
        return activity.forecast_volume(df, CUTOFF, store).drop("actual_commits")

    assert_same_rows(
        run_forecast(history + [("r8", CUTOFF)] * 50 + [("new", CUTOFF)]),
        run_forecast(history),
    )


def test_saved_models_score_open_pull_requests_by_author_history(spark, warehouse):
    quickly_merged = {"merged_at": "2024-01-01T02:00"}
    slowly_closed = {"closed_at": "2024-03-01"}
    history = [
        ("trusted", quickly_merged),
        ("ignored", slowly_closed),
        ("trusted", slowly_closed),
    ]
    history += history[:2] * 20 + [("ignored", quickly_merged)]
    records = [
        pull_request(pr_id, "closed", login, "2024-01-01", **outcome)
        for pr_id, (login, outcome) in enumerate(history)
    ]
    records += [
        pull_request(-1, "open", "trusted"),
        pull_request(-2, "open"),
        pull_request(-3, "open", "ignored"),
    ]
    latest_df = latest_pull_requests(
        make_bronze_df(
            spark, [make_bronze_row("a/b", "2024-06-01", record) for record in records]
        )
    )

    scored_df = pull_requests.score_open_pull_requests(
        latest_df, ModelStore(warehouse, "merges"), ModelStore(warehouse, "durations")
    )
    ignored, unseen, trusted = scored_df.orderBy("pr_id").collect()
    assert (
        ignored.merge_probability < unseen.merge_probability < trusted.merge_probability
    )
    assert ignored.predicted_hours > unseen.predicted_hours > trusted.predicted_hours


def test_predicted_remaining_time_is_positive_for_open_pull_requests(
    spark, export, warehouse
):
    rows = queries.open_pr_outlook(spark, export, warehouse.root).collect()
    assert max(row.age_hours for row in rows) > 1000
    assert all(
        0 < row.remaining_hours == row.predicted_hours - row.age_hours < math.inf
        for row in rows
    )
    metrics = ModelStore(warehouse, "pr_waiting_time").quality()
    assert metrics["mean_absolute_log_error"] < metrics["error_when_ignoring_age"]


def test_unprefixed_messages_are_assigned_topics_from_full_text(spark):
    message_groups = [
        [
            "The parser crashed on input",
            "This crash in the parser came from input",
            "so " * 5000 + "parser crashes",
        ],
        [
            "The guide had a typo",
            "This corrects typos in the guide",
            "It was a typo in our guides",
        ],
        [
            "The lockfile pins newer dependencies",
            "This pinned the dependencies in the lockfile",
        ],
    ]
    messages = [message for group in message_groups for message in group] * 20 + [
        "42",
        "It is so.",
        None,
    ]
    df = constant_rows(
        spark,
        [(message, message) for message in messages],
        "kept string, commit_message string",
    )
    labels = {
        message: label
        for message, *label in collect_rows(topics.assign_topics(df, topics=3))
    }
    label_sets = [
        {tuple(labels[message]) for message in group} for group in message_groups
    ]
    assert [len(label_set) for label_set in label_sets] == [1, 1, 1] and len(
        set.union(*label_sets)
    ) == 3
    assert not {"the", "this", "in"} & {
        term for _, terms in set.union(*label_sets) for term in terms.split()
    }
    assert [labels[message] for message in messages[-3:]] == [["other", None]] * 3


def test_topic_distribution_covers_all_commits(spark, dirty_export):
    topics_df = queries.commit_message_topics(spark, dirty_export)
    sql = "SELECT repo_name, date_trunc('month', commit_date)::DATE, count(*), 1e0 FROM stg_commits GROUP BY ALL"
    totals_df = topics_df.groupBy("repo_name", "month_start").sum(
        "commits", "month_share"
    )
    assert_same_rows(totals_df, run_sql(dirty_export, build_full_query(sql))[1])
