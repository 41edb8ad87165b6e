"""Journeys, weekdays, orders, page flow and purchase propensity on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from clickpath.operators import journeys, navigation, orders, propensity, retention, weekdays
from clickpath.operators import sessions as S
from clickpath.operators.events import prepare_events

from _events import event, micros, raw_frame

SESSIONS = "user_pseudo_id string, session_no long, purchases long, opening_channel string"


def test_removal_effect_solves_the_chain(spark):
    # Paths: A sale; A, B lost; B sale.  The last visitor has no touch at all.
    rows = [("u1", 1, 2, "A"), ("u2", 1, 0, "A"), ("u2", 2, 0, "B"), ("u3", 1, 0, None), ("u3", 2, 1, "B"), ("u4", 1, 1, None)]
    found = {r["channel"]: r for r in journeys.channel_removal_effect(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert {c: r["journeys"] for c, r in found.items()} == {"A": 2, "B": 2}
    assert found["A"]["removal_effect"] == pytest.approx(3 / 4)
    assert found["B"]["removal_effect"] == pytest.approx(1 / 2)
    assert found["A"]["conversions"] == pytest.approx(1.2)
    assert found["B"]["conversions"] == pytest.approx(0.8)


def test_removal_effect_with_repeats_and_several_journeys(spark):
    # One visitor: A, A, sale; then B lost.  Repeated touches are one journey.
    rows = [("u", 1, 0, "A"), ("u", 2, 1, "A"), ("u", 3, 0, "B")]
    found = {r["channel"]: r for r in journeys.channel_removal_effect(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert (found["A"]["journeys"], found["A"]["conversions"]) == (1, pytest.approx(1))
    assert (found["B"]["journeys"], found["B"]["conversions"]) == (1, pytest.approx(0))


def test_removal_effect_is_null_without_conversions(spark):
    found = journeys.channel_removal_effect(spark.createDataFrame([("u", 1, 0, "A")], SESSIONS)).collect()
    assert [tuple(r) for r in found] == [("A", 1, None, None)]
    assert journeys.channel_removal_effect(spark.createDataFrame([], SESSIONS)).count() == 0


@pytest.mark.parametrize("freedom, x", [(1, 3.841459), (2, 5.991465), (3, 7.814728), (4, 9.487729), (5, 11.070498), (6, 12.591587)])
def test_chi_square_tail_at_its_five_percent_points(freedom, x):
    assert weekdays.chi_square_tail(x, freedom) == pytest.approx(0.05, abs=1e-6)


def test_weekday_duration_matches_ranks_taken_one_by_one(spark):
    rng = np.random.default_rng(1)
    rows = [
        ([None, "A", "B"][rng.integers(3)], int(rng.integers(0, 9)), ["1 Monday", "2 Tuesday", "7 Sunday"][rng.integers(3)])
        for _ in range(90)
    ]
    rows += [("one day", 5, "1 Monday"), ("one day", 6, "1 Monday"), ("equal", 5, "1 Monday"), ("equal", 5, "2 Tuesday")]
    table = spark.createDataFrame(rows, "opening_channel string, duration_seconds long, week_day string")
    found = {r["channel"]: r for r in weekdays.weekday_duration_test(table).collect()}
    assert set(found) == {None, "A", "B", "one day", "equal"}
    for channel, row in found.items():
        own = [(d, w) for c, d, w in rows if channel is None or c == channel]
        n = len(own)
        rank = [sum(e < d for e, _ in own) + (sum(e == d for e, _ in own) + 1) / 2 for d, _ in own]
        days = {w: [r for r, (_, v) in zip(rank, own) if v == w] for _, w in own}
        assert row["sessions"] == n
        assert row["longest_week_day"] == min(days, key=lambda w: (-sum(days[w]) / len(days[w]), w))
        if channel in ("one day", "equal"):
            assert row["h"] is None and row["p_value"] is None
            continue
        h = 12 / n / (n + 1) * sum(sum(r) ** 2 / len(r) for r in days.values()) - 3 * (n + 1)
        h /= 1 - sum(sum(e == d for e, _ in own) ** 2 - 1 for d, _ in own) / (n**3 - n)
        assert row["h"] == pytest.approx(h)
        assert row["p_value"] == pytest.approx(weekdays.chi_square_tail(h, len(days) - 1))


def test_orders_and_doubtful_purchases_cover_every_purchase(spark):
    def buy(user, order, revenue, second=0):
        return event(user, micros(0, second), "purchase", transaction_id=order, purchase_revenue_in_usd=revenue)

    rows = [
        buy("u1", "T1", 5.0, 9), buy("u1", "T1", 5.0, 3),  # repeated at another time
        buy(None, "T2", None),  # sound: nothing contradicts
        buy("u1", "T3", 5.0), buy("u1", "T3", None),  # revenue differs
        buy("u1", "T4", 5.0), buy(None, "T4", 5.0),  # visitor differs
        buy("u1", None, 1.0), buy("u1", "(not set)", 1.0), buy("u1", "  ", 1.0), buy("u1", "", 1.0),
        buy("u1", "t1", 0.0),
        event("u1", micros(0, 1), "page_view", transaction_id="T9"),
    ]
    purchases = orders.purchase_rows(raw_frame(spark, rows))
    checked = orders.orders(purchases)
    sound = {r["transaction_id"]: r for r in checked.where("sound").collect()}
    assert {k: (r["user_pseudo_id"], r["revenue"], r["purchase_events"]) for k, r in sound.items()} == {
        "T1": ("u1", 5.0, 2), "T2": (None, None, 1), "t1": ("u1", 0.0, 1),
    }
    assert sound["T1"]["ordered_at"].second == 3
    doubtful = orders.doubtful_purchases(purchases, checked).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in doubtful} == {orders.REASON_NO_ORDER: 4, orders.REASON_CONTRADICTORY: 4}


def _sessioned(spark, rows, bucket_seconds=3600):
    channels = spark.createDataFrame([("(organic)", "Organic")], "campaign string, channel string")
    return S.sessionize(prepare_events(raw_frame(spark, rows), channels), 4000, bucket_seconds=bucket_seconds)


def test_page_flow_over_bucket_borders(spark):
    at = lambda second, page: event("u", micros(0, second), page_location=page)
    # Buckets of ten seconds, some of them empty; a repeated row; two pages at one time.
    rows = [at(1, "/a?x=1"), at(1, "/a#y"), at(35, "/b"), at(35, "/a"), at(36, "/b"), at(70, None), at(9000, "/b")]
    views = navigation.page_views(_sessioned(spark, rows, bucket_seconds=10))
    flow = navigation.page_flow(navigation.page_transitions(views)).collect()
    assert {(r["from_page"], r["to_page"]): (r["transitions"], r["sessions"], r["share"]) for r in flow} == {
        ("/a", "/a"): (1, 1, 0.5),
        ("/a", "/b"): (1, 1, 0.5),
        ("/b", "/b"): (1, 1, pytest.approx(1 / 3)),
        ("/b", None): (2, 2, pytest.approx(2 / 3)),
    }


def test_retention_counts_a_visitor_once_per_week_and_cohort(spark):
    rows = [
        event("u1", micros(0, 0)), event("u1", micros(6, 86399)), event("u1", micros(7, 0)),  # weeks 0, 0, 1
        event("u2", micros(8, 0), user_first_touch_timestamp=micros(-1, 0)),  # first seen on the Sunday before
        event("u3", micros(3, 0)),
    ]
    found = retention.visitor_retention(prepare_events(raw_frame(spark, rows))).collect()
    key = lambda r: (r["cohort_week"].isoformat(), r["week_no"])
    assert {key(r): (r["cohort_visitors"], r["active_visitors"], r["retention"]) for r in found} == {
        ("2024-03-04", 0): (2, 2, 1.0),
        ("2024-03-04", 1): (2, 1, 0.5),
        ("2024-02-26", 2): (1, 1, 1.0),
    }


def test_propensity_learns_from_early_events_of_earlier_days(spark):
    rows = []
    for i in range(200):
        user, day = f"u{i}", i % 10
        keen = i // 10 % 4 == 0
        rows.append(event(user, micros(day, 100), campaign="(organic)"))
        rows.append(event(user, micros(day, 110), "add_to_cart" if keen else "scroll"))
        if keen:
            rows.append(event(user, micros(day, 400), "purchase"))
    rows += [event("fast", micros(9, 0)), event("fast", micros(9, 5), "purchase")]
    sessions = propensity.early_sessions(_sessioned(spark, rows)).cache()
    assert sessions.count() == 200  # an early purchase leaves nothing to predict
    found = propensity.purchase_propensity(sessions).collect()
    assert {r["start_date"].day for r in found} == {11, 12, 13}
    assert all((r["propensity"] > 0.5) == (r["purchased"] == 1) for r in found)
    assert propensity.purchase_propensity(sessions.where("false")).count() == 0
