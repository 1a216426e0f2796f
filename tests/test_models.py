"""Test the models for holdout accuracy on the sample tables and for leakage of post-cutoff data."""

from __future__ import annotations

import json
import logging
from datetime import timedelta

import numpy as np
import pytest

from rosterflow.definitions import LIBRARY_DIR, SqlDefinitions
from rosterflow.models.churn import churn_risk
from rosterflow.models.logins import login_anomaly_scores, login_forecast, score_logins
from rosterflow.models.opens import automated_open_detection, open_propensity
from rosterflow.models.recommendations import module_recommendations
from rosterflow.models.segments import member_segments
from rosterflow.sources.tables import SCHEMAS
from tests.building import METRICS_PAGE, at, numbered
from tests.comparing import (
    pairwise_roc_auc,
    connect_duckdb,
    data_folder,
    collect_sorted,
)


@pytest.fixture(scope="module")
def sample():
    return data_folder("sf0.01")


@pytest.fixture
def altered(sample, tmp_path):
    """Return a function that copies the sample dataset, replacing the given tables with DuckDB query results."""

    def write_dataset(**queries):
        with connect_duckdb(sample) as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"COPY ({queries.get(table, f'FROM {table}')}) TO '{tmp_path}/{table}.parquet'"
                )
        return str(tmp_path)

    return write_dataset


def run_query(source_dir, sql):
    return sorted(connect_duckdb(source_dir).execute(sql).fetchall())


def assert_same_scores(rows, other_rows):
    assert {row[0]: row[1] for row in rows} == pytest.approx(
        {row[0]: row[1] for row in other_rows}, abs=1e-6
    )


def test_churn_risk(spark, sample, altered, caplog):
    with caplog.at_level(logging.INFO, "rosterflow"):
        risks = collect_sorted(churn_risk(spark, sample))
    active_at_sql = "bool_or(started_at < '{0}' AND coalesce(ended_at >= '{0}', true))"
    labels_sql = f"""SELECT user_id, NOT {active_at_sql.format("2025-06-30")}
                   FROM ({SqlDefinitions(LIBRARY_DIR).sql("subscription_terms")})
                   WHERE user_id IS NOT NULL GROUP BY 1 HAVING {active_at_sql.format("2025-04-01")}"""
    assert [(user, churned) for user, _, churned in risks] == run_query(
        sample, labels_sql
    )
    assert all(0 < risk < 1 for _, risk, _ in risks)
    assert pairwise_roc_auc(risks) > 0.75
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(
        pairwise_roc_auc(risks)
    )

    cutoff_snapshot = altered(
        login_log="FROM login_log WHERE login_time < '2025-04-01'",
        user_points="FROM user_points WHERE transaction_date < epoch(TIMESTAMP '2025-04-01')",
        posts="""SELECT * REPLACE (IF(post_modified >= '2025-04-01' AND post_status <> 'wc-pending',
                                      'wc-active', post_status) AS post_status)
                 FROM posts WHERE post_date < '2025-04-01'""",
    )
    assert_same_scores(risks, collect_sorted(churn_risk(spark, cutoff_snapshot)))


def test_open_propensity(spark, sample, altered):
    scores = collect_sorted(open_propensity(spark, sample))
    labels_sql = f"""SELECT profile_id, bool_or(kind = 'opened' AND ts >= '2025-06-01' AND ts < '2025-07-01')
                   FROM ({SqlDefinitions(LIBRARY_DIR).sql("opens_and_clicks")})
                   WHERE profile_id IS NOT NULL GROUP BY 1 HAVING min(ts) < '2025-06-01'"""
    assert [(profile, opened) for profile, _, opened in scores] == run_query(
        sample, labels_sql
    )
    assert pairwise_roc_auc(scores) > 0.8
    cutoff_snapshot = altered(
        email_events="SELECT DISTINCT * FROM email_events WHERE ts < '2025-06-01'"
    )
    assert_same_scores(scores, collect_sorted(open_propensity(spark, cutoff_snapshot)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, scale):
    members = np.array(collect_sorted(member_segments(spark, data_folder(scale))))
    log_features = np.log1p(members[:, 1:4])
    segments = members[:, 4]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.98
    assert (
        squared_distances[np.arange(len(members)), segments].sum()
        < 0.2 * (scaled_features**2).sum()
    )


def test_segments_of_nearly_identical_members(spark, source):
    points = numbered(
        (2, None, -5, "added", "redeemed", 1),
        (2, 1, 5, "Added", "redeemed", 1),
        (9, 1, 5, "added"),
    )
    segments_df = member_segments(
        spark, source(users=[(1,), (2,), (3,)], user_points=points)
    )
    assert collect_sorted(segments_df) == [
        (1, 0, 0, 0, 0),
        (2, 0, 5, 1, 1),
        (3, 0, 0, 0, 0),
    ]


def test_recommendations(spark, sample, altered):
    recommendations = collect_sorted(module_recommendations(spark, sample))
    scores_by_user = {}
    unlocked_by_user = {}
    next_unlock_by_user = {}
    for user, _, module, score in recommendations:
        scores_by_user.setdefault(user, {})[module] = score
    unlocks_sql = """SELECT user_id, make_timestamp(min(transaction_date) * 1000000), module_id FROM user_points
                 WHERE points_flag = 'redeemed' AND transaction_date > 0 AND user_id + module_id IS NOT NULL
                 GROUP BY ALL"""
    for user, time, module in run_query(sample, unlocks_sql):
        if time < at("2025-01-01"):
            unlocked_by_user.setdefault(user, set()).add(module)
        elif user in unlocked_by_user:
            next_unlock_by_user.setdefault(user, module)

    assert scores_by_user.keys() == unlocked_by_user.keys()
    for user, scores in scores_by_user.items():
        assert len(scores.keys() - unlocked_by_user[user]) == 5
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
    assert (
        np.mean(
            [
                module in scores_by_user[user]
                for user, module in next_unlock_by_user.items()
            ]
        )
        > 0.7
    )
    cutoff_snapshot = altered(
        user_points="FROM user_points WHERE transaction_date < epoch(TIMESTAMP '2025-01-01')"
    )
    assert (
        collect_sorted(module_recommendations(spark, cutoff_snapshot))
        == recommendations
    )


def test_recommends_all_remaining_modules_when_fewer_than_top_k(spark, source):
    unlocked = {1: [1, 2, 3], 2: [3], 3: [1, 2, 3, 4], 4: [4]}
    points = numbered(
        *(
            (user, 9, 1, "deducted", "redeemed", module)
            for user in unlocked
            for module in unlocked[user]
        )
    )
    recommendations = collect_sorted(
        module_recommendations(spark, source(user_points=points)),
        "user_id",
        "module_id",
    )
    assert recommendations == [
        (user, module)
        for user in unlocked
        for module in (1, 2, 3, 4)
        if module not in unlocked[user]
    ]


def test_oldest_unlock_contributes_to_recommendation_score(spark, source):
    histories = {1: [1, 9], 2: [2, 8], 3: [1, *range(10, 20)], 4: [2, *range(10, 20)]}
    unlocks = (
        (user, day, 1, "", "redeemed", module)
        for user in histories
        for day, module in enumerate(histories[user], 1)
    )
    recommendations_df = module_recommendations(
        spark, source(user_points=numbered(*unlocks))
    )
    scores = dict(
        collect_sorted(recommendations_df.filter("module_id = 9"), "user_id", "score")
    )
    assert scores[3] - scores[4] == pytest.approx(0.5 * 0.7**10)


def test_forecast_outperforms_trailing_mean_baseline(spark):
    source_dir = data_folder("sf0.1")
    days, forecast, actual = zip(
        *collect_sorted(login_forecast(spark, source_dir)), strict=True
    )
    daily_counts_sql = "SELECT login_time::DATE, count(*) FROM login_log WHERE login_result = 1 GROUP BY 1"
    counts = dict(connect_duckdb(source_dir).execute(daily_counts_sql).fetchall())
    baseline = np.mean([counts[days[0] - timedelta(lag)] for lag in range(1, 29)])
    assert list(actual) == [
        counts[at("2025-06-01").date() + timedelta(offset)] for offset in range(28)
    ]
    assert (
        np.abs(np.subtract(forecast, actual)).sum()
        < 0.4 * np.abs(baseline - np.array(actual)).sum()
    )


def test_forecast_does_not_leak_future_data(spark, sample, altered):
    cutoff_snapshot = altered(
        login_log="FROM login_log WHERE login_time < '2025-06-01'"
    )
    assert_same_scores(
        collect_sorted(login_forecast(spark, sample)),
        collect_sorted(login_forecast(spark, cutoff_snapshot)),
    )


def test_detects_scanner_not_flagged_by_platform(spark, source):
    def generate_opens(profile, day, hours, machine_open):
        for hour in hours:
            props = json.dumps(
                {"$message": f"M{hour % 3}", "machine_open": machine_open}
            )
            yield f"{profile}-{day}-{hour}", "mo", profile, at(
                "2025-05-01"
            ) + timedelta(day, hours=hour), props

    rows = [
        event
        for day in range(8)
        for event in generate_opens("marked scanner", day, range(0, 24, 2), True)
    ]
    rows += [
        event
        for n in range(60)
        for event in generate_opens(f"person {n}", n % 8, range(9, 10 + n % 2), False)
    ]
    for profile, hours in {
        "new scanner": range(14),
        "new person": [9],
        "": range(20),
    }.items():
        rows += generate_opens(profile, 3, hours, None)
    predictions = automated_open_detection(
        spark, source(catalog_pages=[METRICS_PAGE], email_events=rows * 2)
    ).collect()
    assert len(predictions) == len(rows)
    assert {row.profile_id for row in predictions if row.automated} == {
        "marked scanner",
        "new scanner",
    }


def test_anomaly_scores_use_only_prior_logins_and_rank_new_ip_above_known_ip(
    spark, source
):
    mondays = [at("2024-01-01 09:30") + timedelta(weeks=week) for week in range(60)]
    attempts = numbered(
        (1, "a", "2024-08-04 03:00", 1, "thief"),
        (4, "d", mondays[59], 1, "stranger"),
        (5, "e", mondays[59], 1, "hotel 3"),
        *((1, "a", time, 1, "home") for time in mondays[:30]),
        *(
            (member, "b", time, 1, f"hotel {week}")
            for week, time in enumerate(mondays[:40])
            for member in (4, 5)
        ),
        (3, "c", mondays[0], 1, ""),
        *(
            (1, "a", None, 1, "home"),
            (1, "a", mondays[0], 0, "home"),
            (9, "gone", mondays[0], 1, "home"),
        ),
    )
    later_attempts = [
        (1000 + n, 1, "a", "2024-08-11 03:00", 1, "thief") for n in range(15)
    ]
    scores, scores_with_later_attempts = (
        dict(
            collect_sorted(
                login_anomaly_scores(
                    spark, source(users=numbered(*[()] * 5), login_log=log)
                ),
                "id",
                "score",
            )
        )
        for log in (attempts, attempts + later_attempts)
    )
    takeover_score, new_ip_score, known_ip_score, *other_scores = scores.values()
    assert (
        len(other_scores) == 111
        and scores.items() <= scores_with_later_attempts.items()
    )
    assert (
        takeover_score > 15
        and 8 > new_ip_score > known_ip_score
        and all(0 <= score < 8 for score in other_scores)
        and scores[33] < 0.3
    )


def test_confirmed_takeover_ips_score_above_other_member_ips(spark):
    source_dir = data_folder("sf0.1")
    attempts_df, users_df, cases_df = (
        spark.read.parquet(f"{source_dir}/{table}.parquet")
        for table in ("app_logins", "users", "security_cases")
    )
    takeover_keys = set(
        collect_sorted(cases_df.filter("outcome = 'takeover'"), "user_id", "ip")
    )
    max_scores = (
        score_logins(attempts_df, users_df)
        .dropna()
        .groupBy("user_id", "ip")
        .max("score")
        .collect()
    )
    assert (
        pairwise_roc_auc(
            [(ip, score, (user, ip) in takeover_keys) for user, ip, score in max_scores]
        )
        > 0.75
    )
