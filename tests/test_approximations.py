"""Test sketch-based approximations against exact counts and ranks."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from rosterflow.plans.email.attribution import approx_open_delay_quantiles
from rosterflow.plans.email.reading import (
    approx_email_reach,
    estimate_reach_from_sketches,
)
from rosterflow.plans.logins.security import approx_heavy_failure_sources
from rosterflow.sinks.tables import StoredTable
from tests.building import (
    METRICS_PAGE,
    at,
    make_campaign,
    make_detail_page,
    numbered,
    page,
)
from tests.comparing import collect_sorted


def test_reach_is_within_tolerance_and_reproducible_from_stored_sketches(
    spark, source, output
):
    rng = random.Random(1)
    events_by_period = defaultdict(list)
    events = []
    for number in range(40_000):
        profile = rng.choice([None, "", "scanner", *[f"p{rng.randrange(20_000)}"] * 7])
        time = at("2025-01-29") + timedelta(seconds=rng.randrange(6 * 86_400))
        events.append((f"e{number}", "m", profile, time))
        for period in (f"{time:%Y-%m-%d}", f"{time:%Y-%m}", "all") if profile else ():
            events_by_period[period].append((time, profile))

    reach = collect_sorted(
        approx_email_reach(spark, source(email_events=events + events[:999]), output)
    )

    assert [row[1] for row in reach] == sorted(events_by_period)
    for _, period, first_seen, last_seen, estimate in reach:
        times, profiles = zip(*events_by_period[period], strict=True)
        assert (first_seen, last_seen, estimate) == (
            min(times),
            max(times),
            pytest.approx(len(set(profiles)), rel=0.03),
        )
    sketches_df = StoredTable(spark, output).read()
    assert collect_sorted(estimate_reach_from_sketches(sketches_df)) == reach
    assert sketches_df.selectExpr("max(length(profiles))").first()[0] < 17_000


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    rng, sent_at = random.Random(2), at("2025-01-10")
    delays = sorted(rng.randrange(-86_400, 900_000) for _ in range(20_000))
    opens = [
        (f"e{n}", "mo", None, sent_at + timedelta(seconds=s + 0.5), '{"$message":"M"}')
        for n, s in enumerate(delays)
    ]
    rng.shuffle(opens)
    ignored_events = [
        ("click", "mc", "p", sent_at, '{"$message":"M"}'),
        ("unmatched", "mo", "p", sent_at, "{}"),
        *opens[:50],
    ]
    catalog = [
        page("campaigns", "email", [make_campaign("C", "N", None)]),
        make_detail_page("C", "2025-01-10", [], ["M"]),
    ]
    source_dir = source(
        catalog_pages=[*catalog, METRICS_PAGE], email_events=opens + ignored_events
    )

    [(campaign_id, count, *estimates)] = collect_sorted(
        approx_open_delay_quantiles(spark, source_dir)
    )

    assert (campaign_id, count) == ("C", len(delays))
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert bisect_left(delays, estimate) < bisect_right(delays, estimate)
        assert bisect_right(delays, estimate) / count == pytest.approx(
            quantile, abs=0.003
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, source):
    names = (
        [" Admin"] * 5000
        + ["edge"] * 40
        + ["light"] * 39
        + [None] * 921
        + [f"n{n}" for n in range(14_000)]
    )
    random.Random(3).shuffle(names)
    attempts = [(0, name, None, None, "ip" if name == "edge" else "") for name in names]
    attempts += [(1, "successful", None, 1, "home")] * 500
    assert collect_sorted(
        approx_heavy_failure_sources(spark, source(login_log=numbered(*attempts)))
    ) == [
        ("ip", "ip", 40),
        ("name", "admin", 5000),
        ("name", "edge", 40),
    ]
