"""Operators on small hand-built event tables, against brute-force Python."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from clickpath.operators import approx, funnel, purchase, quality, timeline
from clickpath.operators import sessions as S
from clickpath.operators.events import prepare_events

from _events import event, micros, raw_frame


def _random_events(seed: int, users: int = 6, per_user: int = 40):
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        t = micros(0, rng.randrange(0, 86_400))
        for _ in range(per_user):
            # Mostly short gaps, some exact repeats, some long breaks across
            # hour buckets and midnight.
            step = rng.choice([0, 1, 5, 30, 200, 900, 3_000, 4_100, 7_200, 50_000])
            t += step * 1_000_000 + rng.randrange(0, 1_000_000)
            rows.append(event(f"u{u}", t, rng.choice(["page_view", "scroll", "purchase"])))
    return rows


def _brute_sessions(rows, threshold):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[3]].append(r[1])
    out = {}
    for user, times in by_user.items():
        times.sort()
        no, prev = 0, None
        for t in times:
            if prev is None or (t - prev) // 1_000_000 > threshold:
                no += 1
            out.setdefault((user, t), set()).add(no)
            prev = t
    return out


def _brute_threshold(rows, k=1.5):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[3]].append(r[1])
    gaps = []
    for times in by_user.values():
        times.sort()
        for a, b in zip(times, times[1:]):
            g = (b - a) // 1_000_000
            if g != 0 and a // 86_400_000_000 == b // 86_400_000_000:
                gaps.append(g)
    return statistics.mean(gaps) + k * statistics.stdev(gaps), len(gaps)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", [60, 3600])
def test_fixed_timeout_sessions_match_brute_force(spark, seed, bucket):
    rows = _random_events(seed)
    events = prepare_events(raw_frame(spark, rows))
    got = S.sessionize(events, 4000, bucket_seconds=bucket).select(
        "user_pseudo_id", "ts", "session_no"
    )
    expected = _brute_sessions(rows, 4000)
    seen = {}
    for r in got.collect():
        seen.setdefault((r[0], r[1]), set()).add(r[2])
    assert seen == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_derived_threshold_matches_brute_force(spark, seed):
    rows = _random_events(seed)
    events = prepare_events(raw_frame(spark, rows))
    row = S.session_threshold(timeline.visitor_pauses(events, 600)).collect()[0]
    threshold, n = _brute_threshold(rows)
    assert row["gap_count"] == n
    assert row["threshold"] == pytest.approx(threshold, rel=1e-9)
    got = S.sessionize(events, bucket_seconds=600).select("user_pseudo_id", "ts", "session_no")
    seen = {}
    for r in got.collect():
        seen.setdefault((r[0], r[1]), set()).add(r[2])
    assert seen == _brute_sessions(rows, threshold)


def test_hot_visitor_keeps_every_row(spark):
    # One visitor holds most rows; every row must come back tagged.
    rows = [event("hot", micros(0, i * 7)) for i in range(3000)]
    rows += [event("cold", micros(0, 10)), event("cold", micros(0, 5000))]
    events = prepare_events(raw_frame(spark, rows))
    got = S.sessionize(events, 4000, bucket_seconds=60)
    assert got.count() == len(rows)
    counts = {r[0]: r[1] for r in got.groupBy("user_pseudo_id").agg({"session_no": "max"}).collect()}
    assert counts == {"hot": 1, "cold": 2}


def test_checkout_funnel_steps_and_minutes(spark):
    rows = [
        # a: ship, pay 90 s later, buy 10 minutes after pay
        event("a", micros(0, 100), "add_shipping_info"),
        event("a", micros(0, 190), "add_payment_info"),
        event("a", micros(0, 790), "purchase"),
        event("a", micros(0, 50), "page_view"),
        # b: payment recorded before shipping (negative gap), no purchase
        event("b", micros(0, 1000), "add_payment_info"),
        event("b", micros(0, 1090), "add_shipping_info"),
        # c: no shipping step at all, so not in the funnel
        event("c", micros(0, 10), "add_payment_info"),
        event("c", micros(0, 20), "purchase"),
        # a again next day: shipping only
        event("a", micros(1, 5), "add_shipping_info"),
    ]
    table = funnel.funnel_table(prepare_events(raw_frame(spark, rows)))
    got = funnel.funnel_summary(table).collect()[0].asDict()
    assert got == {
        "shipping_users_count": 3,
        "shipping_and_payment_difference": 0.0,  # mean of 1 and -1 minutes
        "payment_users_count": 2,
        "payment_and_purchase_difference": 10.0,
        "purchase_users_count": 1,
    }


def test_time_to_purchase_trim_matches_brute_force(spark):
    rng = random.Random(9)
    rows, minutes = [], []
    for u in range(40):
        wait = rng.choice([1, 2, 3, 5, 8, 13, 400])
        value = rng.choice([0.0, 12.5, 30.0])
        rows.append(event(f"v{u}", micros(0, 60), "page_view"))
        rows.append(event(f"v{u}", micros(0, 60 + wait * 60), "purchase", event_value_in_usd=value))
        rows.append(event(f"v{u}", micros(0, 60 + wait * 60 + 30), "purchase", event_value_in_usd=1.0))
        minutes.append((wait, value))
    events = prepare_events(raw_frame(spark, rows))
    candidates = purchase.time_to_purchase(events)
    assert sorted(r[0] for r in candidates.select("time_difference").collect()) == sorted(
        m for m, _ in minutes
    )
    waits = [m for m, _ in minutes]
    cut = statistics.mean(waits) + 2 * statistics.stdev(waits)
    kept = purchase.trim_outliers(candidates, k=2.0)
    assert sorted(r[0] for r in kept.select("time_difference").collect()) == sorted(
        m for m, v in minutes if v > 0 and m < cut
    )


def test_iterative_trim_matches_brute_force(spark):
    waits = [1, 2, 2, 3, 3, 3, 4, 5, 40, 90, 600, 1400]
    rows = []
    for i, w in enumerate(waits):
        rows.append(event(f"w{i}", micros(0, 0), "page_view"))
        rows.append(event(f"w{i}", micros(0, w * 60), "purchase", event_value_in_usd=5.0))
    candidates = purchase.time_to_purchase(prepare_events(raw_frame(spark, rows)))
    kept = list(waits)
    rounds = 0
    while len(kept) > 1:
        cut = statistics.mean(kept) + 2 * statistics.stdev(kept)
        if max(kept) < cut:
            break
        kept = [w for w in kept if w < cut]
        rounds += 1
    got = purchase.iterative_outlier_trim(
        candidates, purchase.rows_per_duration(candidates), k=2.0
    ).collect()
    assert sorted(r["time_difference"] for r in got) == sorted(kept)
    assert {r["rounds"] for r in got} == {rounds}


def test_duplicate_events_counts_copies(spark):
    a = event("a", micros(0, 1))
    b = event("b", micros(0, 2), "purchase", purchase_revenue_in_usd=3.5)
    c = event(None, micros(0, 3))
    rows = [a, a, a, b, c, c]
    got = quality.duplicate_events(raw_frame(spark, rows)).collect()
    expected = {r: n for r, n in Counter(rows).items() if n >= 2}
    assert {tuple(r[:-1]): r[-1] for r in got} == expected


def test_single_rows_are_not_compared_whole(spark):
    rows = [event(f"u{i}", micros(0, i), event_value_in_usd=0.0) for i in range(2000)]
    rows += rows[:20] + [event("u30", micros(0, 30), event_value_in_usd=-0.0)]
    raw = raw_frame(spark, rows)
    assert 42 <= quality.possibly_repeated(raw).count() <= 60
    copies = {r.user_pseudo_id: r.copies for r in quality.duplicate_events(raw).collect()}
    assert copies == {f"u{i}": 2 for i in [*range(20), 30]}


def test_quality_report_counts_repeated_rows_by_date(spark):
    a, b = event("a", micros(0, 1), campaign="x"), event(None, micros(1, 1), campaign="y")
    channels = spark.createDataFrame([("x", "email")], "campaign string, channel string")
    got = quality.event_quality_report(raw_frame(spark, [a, a, a, b]), channels).collect()
    found = {r.event_date: (r.rows, r.null_visitor_rows, r.repeated_rows, r.unmapped_campaign_rows) for r in got}
    assert found == {a[0]: (3, 0, 2, 0), b[0]: (1, 1, 0, 1)}


def test_approx_daily_users_close_to_exact(spark):
    rows = [event(f"u{i}", micros(i % 3, i)) for i in range(3000)]
    events = prepare_events(raw_frame(spark, rows))
    got = {r[0].isoformat(): r[1] for r in approx.approx_daily_users(events).collect()}
    assert len(got) == 3
    for users in got.values():
        assert users == pytest.approx(1000, rel=0.05)


def test_intraday_merge_adds_new_rows_once_and_is_rerunnable(spark):
    from clickpath.operators import ingest

    old = event("a", micros(0, 1))
    new = event("b", micros(0, 2), campaign=None)
    raw = raw_frame(spark, [old, old])
    # The feed repeats a known row and delivers the new row in two batches.
    feed = raw_frame(spark, [old, new, new]).withColumn(
        "exported_at", F.current_timestamp()
    )
    merged = ingest.merge_intraday(raw, feed)
    assert sorted(merged.collect()) == sorted([old, old, new])
    again = ingest.merge_intraday(merged, feed)
    assert sorted(again.collect()) == sorted([old, old, new])
    one_batch = ingest.merge_intraday(ingest.merge_intraday(raw, feed.limit(1)), feed)
    assert sorted(one_batch.collect()) == sorted([old, old, new])


def test_ingest_splits_valid_and_quarantined_rows(spark):
    from clickpath.operators import ingest

    good = event("a", micros(0, 1))
    rows = [
        good,
        good,
        event(None, micros(0, 2)),
        event("c", micros(0, 3))[:1] + (None,) + event("c", micros(0, 3))[2:],
        ("20240230",) + good[1:],  # no such calendar day
        ("2024-03-04",) + good[1:],
        (" 20240304",) + good[1:],
    ]
    checked = ingest.with_reject_reason(raw_frame(spark, rows))
    clean = ingest.typed_events(checked).collect()
    bad = ingest.quarantined_events(checked).collect()
    assert len(clean) == 2 and len(bad) == 5
    assert str(clean[0]["event_date"]) == "2024-03-04"
    assert {r["reject_reason"] for r in bad} == {
        ingest.REASON_NO_VISITOR,
        ingest.REASON_NO_TIME,
        ingest.REASON_BAD_DATE,
    }
