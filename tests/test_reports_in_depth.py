"""Ordered funnel, survival, buyers, rolling visitors, pauses and unusual days on made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.operators import identities, ordered_funnel, orders, pause_mixture, rolling, survival, unusual
from clickpath.operators.events import clean_events
from clickpath.plans import reports
from clickpath.plans.storage import new_run_dir

from _events import event, micros, raw_frame

SHIP, PAY, BUY = ordered_funnel.CHECKOUT


def test_attempts_equal_looking_at_every_event(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(400):
        row = event(rng.choice("abcd"), micros(0, rng.randrange(0, 80_000, 500)), rng.choice([SHIP, PAY, BUY]))
        rows += [row] * rng.choice([1, 2])
    expected = set()
    for day, at, name, visitor, *_ in rows:
        if name == SHIP:
            end = at + 4000 * 10**6
            times = lambda step, since: [r[1] for r in rows if r[2] == step and r[3] == visitor and since <= r[1] <= end]
            pay = min(times(PAY, at), default=None)
            buy = min(times(BUY, pay), default=None) if pay is not None else None
            expected.add((day, visitor, at, pay, buy))
    found = ordered_funnel.checkout_attempts(clean_events(raw_frame(spark, rows))).collect()
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_steps_out_of_order_or_too_late_do_not_count(spark):
    rows = [
        *[event("backwards", micros(0, t), name) for t, name in ((0, BUY), (60, PAY), (120, SHIP))],
        *[event("slow", micros(0, t), name) for t, name in ((0, SHIP), (60, PAY), (4001, BUY))],
        *[event("tied", micros(0, 0), name) for name in (BUY, PAY, SHIP)],
        *[event("quick", micros(0, t), name) for t, name in ((0, SHIP), (600, SHIP), (660, PAY), (725, BUY))],
    ]
    found = ordered_funnel.ordered_checkout_funnel(
        ordered_funnel.checkout_attempts(clean_events(raw_frame(spark, rows)))
    )
    assert [tuple(r) for r in found.collect()] == [("20240304", 4, 3, 2, 1.0)]


def test_survival_of_a_worked_example(spark):
    # Six visitors: purchases after 1, 3 and 3 minutes; the others have waited 2, 3 and 5 minutes.
    rows = [("A", 1, 1, 1), ("A", 2, 1, 0), ("A", 3, 3, 2), ("A", 5, 1, 0)]
    counted = spark.createDataFrame(rows, "channel string, minutes long, visitors long, purchases long")
    found = survival.purchase_survival(counted).orderBy("minutes").collect()
    assert [(r.minutes, r.at_risk, r.purchases) for r in found] == [(1, 6, 1), (3, 4, 2)]
    assert [r.still_waiting for r in found] == [pytest.approx(5 / 6), pytest.approx(5 / 12)]
    assert (found[0].log_rank, found[0].p_value) == (None, None)


def test_log_rank_equals_summing_over_single_visitors(spark):
    rng = np.random.default_rng(8)
    channels = [None, "A", "B"]
    visitors = [(int(c), int(rng.integers(0, 12 + 6 * c)), bool(rng.random() < 0.6)) for c in rng.integers(0, 3, 200)]
    apart, covariance = np.zeros(3), np.zeros((3, 3))
    for t in sorted({m for _, m, bought in visitors if bought}):
        n = np.array([sum(1 for c, m, _ in visitors if c == g and m >= t) for g in range(3)], float)
        d = np.array([sum(1 for c, m, b in visitors if c == g and m == t and b) for g in range(3)], float)
        total, deaths = n.sum(), d.sum()
        apart += d - deaths * n / total
        if total > 1:
            share = n / total
            covariance += deaths * (total - deaths) / (total - 1) * (np.diag(share) - np.outer(share, share))
    expected = apart[1:] @ np.linalg.inv(covariance[1:, 1:]) @ apart[1:]

    rows = [(channels[c], m, b) for c, m, b in visitors]
    frame = spark.createDataFrame(rows, "channel string, minutes long, bought boolean")
    counted = frame.groupBy("channel", "minutes").agg(
        F.count("*").alias("visitors"), F.count_if("bought").alias("purchases")
    )
    statistic, p_value = survival.log_rank(counted)
    assert statistic == pytest.approx(expected)
    assert p_value == pytest.approx(np.exp(-expected / 2))


def test_log_rank_is_null_when_a_channel_cannot_be_judged(spark):
    # B's only visitor left before anybody bought.
    rows = [("A", 5, 3, 2), ("B", 1, 1, 0)]
    counted = spark.createDataFrame(rows, "channel string, minutes long, visitors long, purchases long")
    assert survival.log_rank(counted) == (None, None)


def test_buyers_are_found_along_long_chains(spark):
    chain = [event(f"v{i:02}", micros(0, i), "purchase", transaction_id=f"o{j}") for i in range(40) for j in (i, i + 1)]
    loose = [
        event("x", micros(0, 0), "purchase", transaction_id=" "),
        event("y", micros(0, 0), "purchase", transaction_id="(not set)"),
        event("y", micros(0, 0), "purchase"),
        event("z", micros(0, 0), "purchase", transaction_id="own"),
        event(None, micros(0, 0), "purchase", transaction_id="own"),
    ]
    random.Random(1).shuffle(chain)
    pairs = identities.ordering_visitors(orders.purchase_rows(raw_frame(spark, [*chain, *loose, *chain[:5]])))
    buyers = identities.buyer_of_each_visitor(pairs, new_run_dir(spark, "test"))
    found = {r[0]: tuple(r)[1:] for r in identities.buyer_identities(pairs, buyers).collect()}
    assert found == {f"v{i:02}": ("v00", 40, 41) for i in range(40)} | {
        "x": ("x", 1, 0), "y": ("y", 1, 0), "z": ("z", 1, 1)
    }


def test_rolling_visitors_stay_close_to_the_exact_numbers(spark):
    rng = np.random.default_rng(2)
    days = [d for d in range(40) if d not in (10, 11)]
    active = {d: {int(v) for v in rng.integers(0, 60_000, 4000)} for d in days}
    rows = [(f"v{v}", micros(d, 60)) for d, own in active.items() for v in own]
    events = spark.createDataFrame(rows, "user_pseudo_id string, ts long")
    found = rolling.rolling_visitors(rolling.daily_summaries(events)).orderBy("event_date").collect()
    assert len(found) == 40
    for day, row in enumerate(found):
        for width, estimate in ((7, row.visitors_7), (28, row.visitors_28)):
            exact = len(set().union(*[active.get(d, set()) for d in range(day - width + 1, day + 1)]))
            assert estimate == pytest.approx(exact, rel=0.05)


def test_a_new_date_is_summarised_from_its_own_events(spark, tmp_path, monkeypatch):
    def tables(rows, name):
        raw_frame(spark, rows).write.parquet(f"{tmp_path}/{name}/raw_events.parquet")
        return f"{tmp_path}/{name}"

    read = []
    own = rolling.daily_summaries
    monkeypatch.setattr(rolling, "daily_summaries", lambda e: read.append(e.count()) or own(e))
    first = [event(f"v{i}", micros(i % 3, 60)) for i in range(30)]
    store = f"{tmp_path}/store"
    reports.rolling_visitors(spark, tables(first, "one"), store)
    more = [*first, event("late", micros(2, 90)), event("new", micros(3, 0))]
    found = reports.rolling_visitors(spark, tables(more, "two"), store).orderBy("event_date").collect()
    assert read == [30, 12]
    assert [r.visitors_7 for r in found] == [10, 20, 31, 32]
    assert reports.rolling_visitors(spark, f"{tmp_path}/two", store, since="2024-03-04").count() == 4
    assert read[-1] == 32


def test_a_known_mixture_of_pauses_is_recovered(spark):
    rng = np.random.default_rng(5)
    logs = np.concatenate([rng.normal(np.log(30), 0.9, 70_000), rng.normal(np.log(9000), 0.6, 30_000)])
    gaps, counts = np.unique(np.maximum(np.exp(logs).round(), 1).astype(int), return_counts=True)
    counted = spark.createDataFrame(list(zip(gaps.tolist(), counts.tolist())), "gap long, count long")
    found = pause_mixture.session_timeout_mixture(counted).first()
    assert found.gap_count == 100_000
    assert found.short_share == pytest.approx(0.7, rel=0.02)
    assert found.short_seconds == pytest.approx(30, rel=0.05)
    assert found.long_seconds == pytest.approx(9000, rel=0.02)
    assert found.long_deviation == pytest.approx(0.6, rel=0.02)
    density = lambda share, mean, dev: share / dev * np.exp(-((np.log(found.threshold / mean) / dev) ** 2) / 2)
    short = density(found.short_share, found.short_seconds, found.short_deviation)
    assert short == pytest.approx(density(1 - found.short_share, found.long_seconds, found.long_deviation))


@pytest.mark.parametrize("rows", [[], [(5, 9)], [(5, 9), (5000, 1)]])
def test_too_few_pauses_give_no_timeout(spark, rows):
    found = pause_mixture.session_timeout_mixture(spark.createDataFrame(rows, "gap long, count long")).first()
    assert found.gap_count == sum(n for _, n in rows)
    assert found.threshold is None and found.short_share is None


def test_planted_days_are_unusual(spark):
    first = dt.date(2024, 1, 1)
    rows = []
    for day in range(70):
        busy = 100 if day % 7 < 5 else 40
        rows.append((first + dt.timedelta(days=day), busy + day % 3, 20.0, busy * 3, 60.0, None))
    rows[30] = (*rows[30][:1], 400, *rows[30][2:])  # planted
    del rows[44]  # a date without events
    report = spark.createDataFrame(
        rows, "event_date date, conversions long, avg_purchase double, user_count long, duration double, bounced_users long"
    )
    found = unusual.unusual_days(report).collect()
    assert len(found) == 70 * 5
    odd = {((r.event_date - first).days, r.metric) for r in found if r.unusual}
    assert odd == {(30, "conversions"), (44, "conversions"), (44, "user_count")}
    missing = {r.metric: r for r in found if (r.event_date - first).days == 44}
    assert missing["duration"].value is None and missing["duration"].unusual is None
    assert missing["bounced_users"].value == 0
