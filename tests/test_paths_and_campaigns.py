"""Page sequences, duration intervals, repaired campaigns and machines on made-up tables."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from clickpath.operators import intervals, machines, repair, sequences
from clickpath.operators.events import clean_events
from clickpath.plans.storage import new_run_dir

from _events import event, micros, raw_frame

VIEWS = "user_pseudo_id string, session_no long, _bucket long, ts long, page string"


def followed(pages, longest=4):
    """Every sequence of 2 to ``longest`` pages that can be picked from ``pages`` in order."""
    return {s for n in range(2, longest + 1) for s in itertools.combinations(pages, n)}


@pytest.mark.parametrize("share", [0.1, 0.35])
def test_sequences_equal_trying_all_of_them(spark, share):
    rng = random.Random(3)
    rows, sessions = [], []
    for no in range(60):
        length = rng.choice([1, 2, 5, 9, 25])
        views = {(rng.randrange(3 * length), rng.choice("abcdé")) for _ in range(length)}
        rows += [("v", no, ts // 7, ts, page) for ts, page in views]
        sessions.append(followed([page for _, page in sorted(views)]))
    counts = {s: sum(s in f for f in sessions) for s in set().union(*sessions)}
    expected = {s: n for s, n in counts.items() if n >= math.ceil(round(share * 60, 6))}
    found = sequences.frequent_page_sequences(
        spark.createDataFrame(rows, VIEWS), new_run_dir(spark, "test"), share
    ).collect()
    assert len(found) == len(expected)
    assert {tuple(r.pages): r.sessions for r in found} == expected
    assert all(r.share == r.sessions / 60 for r in found)


def test_long_session_is_reduced_before_it_is_laid_out(spark):
    rows = [("v", 1, ts // 1000, ts, "ab"[ts % 2]) for ts in range(5000)]
    kept = sequences.deciding_views(spark.createDataFrame(rows, VIEWS), ("user_pseudo_id", "session_no", "_bucket"))
    assert kept.count() <= 5 * 8


def test_views_are_shuffled_once_and_sorted_twice(spark, capsys):
    views = spark.createDataFrame([("v", 1, 0, 5, "b"), ("v", 1, 0, 5, "a")], VIEWS)
    capsys.readouterr()
    sequences.deciding_views(views, ("user_pseudo_id", "session_no", "_bucket")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 2)


def test_sequences_grow_within_each_session(spark):
    followed = spark.createDataFrame(
        [(["a", "b", "a", "c", "b"], ["b"], 2), (["a", "b"], ["b"], 2)],
        "views array<string>, pages array<string>, end int",
    )
    longer = sequences.one_page_longer(followed).collect()
    assert {("".join(r.pages), r.end) for r in longer} == {("ba", 3), ("bc", 4), ("bb", 5)}
    assert len(longer) == 3


def test_no_views_give_no_sequences(spark):
    empty = spark.createDataFrame([], VIEWS)
    assert sequences.frequent_page_sequences(empty, new_run_dir(spark, "test")).count() == 0


DURATIONS = "campaign string, week_day string, duration_seconds long, sessions long"


def test_bounds_leave_out_the_stated_share_of_resamples(spark):
    # Two sessions of 0 s and two of 60 s: a resample's mean is 60 b / (a + b) with
    # a and b Poisson with mean 2, so every probability can be summed up.
    weight = lambda n: math.exp(-2) * 2**n / math.factorial(n)
    means = [(60 * b / (a + b), weight(a) * weight(b)) for a in range(25) for b in range(25) if a + b]
    total = sum(p for _, p in means)
    rows = [("Direct", "1 Monday", 0, 2), ("Direct", "1 Monday", 60, 2)]
    row = intervals.mean_duration_intervals(spark.createDataFrame(rows, DURATIONS)).first()
    share = lambda keep: sum(p for m, p in means if keep(m)) / total
    assert (row.sessions_count, row.average_session_duration) == (4, 30)
    assert share(lambda m: m < row.low) <= 0.04 and share(lambda m: m <= row.low) >= 0.01
    assert share(lambda m: m > row.high) <= 0.04 and share(lambda m: m >= row.high) >= 0.01


def test_bounds_match_the_normal_ones_of_a_large_group_and_repeat(spark):
    rng = random.Random(5)
    counts = {d: rng.randrange(50, 150) for d in range(0, 1000, 10)}
    rows = [("Other", "2 Tuesday", d, n) for d, n in counts.items()]
    rows += [("Organic", "2 Tuesday", 45, 7), ("Organic", "3 Wednesday", 45, 1)]
    first, again = (
        sorted(intervals.mean_duration_intervals(spark.createDataFrame(r, DURATIONS).repartition(n)).collect())
        for r, n in ((rows, 1), (rows[::-1], 5))
    )
    assert first == again
    assert [tuple(r)[3:] for r in first[:2]] == [(45, 45, 45)] * 2
    n = sum(counts.values())
    mean = sum(d * k for d, k in counts.items()) / n
    error = math.sqrt(sum(k * (d - mean) ** 2 for d, k in counts.items())) / n
    assert first[2].low == pytest.approx(mean - 1.96 * error, abs=0.25 * error)
    assert first[2].high == pytest.approx(mean + 1.96 * error, abs=0.25 * error)


def test_campaigns_are_repaired_only_where_the_channel_is_certain(spark):
    channel_map = spark.createDataFrame(
        [("Sale_V1", "Campaigns"), ("(direct)", "Direct"), ("Spring", "Campaigns"), ("s-pring", "Other"), ("--", "Other")],
        "campaign string, channel string",
    )
    # Misspelt names, made up for the test.
    names = ["sale v1", "sale v1", "SALE‑V1 ", "Sale_V1", "Direct", "SPRING", "!!", "", None, "sale v2"]
    raw = raw_frame(spark, [event(None if i else "a", micros(0, i), campaign=c) for i, c in enumerate(names)])
    found = repair.repaired_campaigns(raw, channel_map)
    assert sorted(map(tuple, found.collect())) == [
        ("Direct", "(direct)", "Direct", 1),
        ("SALE‑V1 ", "Sale_V1", "Campaigns", 1),
        ("sale v1", "Sale_V1", "Campaigns", 2),
    ]
    assert repair.repaired_channel_map(channel_map, found).count() == 8


def test_machines_are_told_from_busy_and_travelling_people(spark):
    at = lambda user, hour, **extra: event(user, micros(0, 3600 * hour + 5), **extra)
    home, away = {"operating_system": "iOS", "country": "France"}, {"operating_system": "iOS", "country": "Peru"}
    rows = [at("always there", h, **home) for h in range(0, 24 * 20, 3)]
    rows += [at("split", h * 30, **place) for h in range(12) for place in (home, away)]
    rows += [at("busy", 24 * d + h, **home) for d in range(20) for h in range(5)]
    rows += [at("one long day", h, **home) for h in range(24)]
    rows += [at("traveller", h * 30, **(home if h < 6 else away)) for h in range(12)]
    rows += [at("unknown place", h * 30, **place) for h in range(12) for place in (home, {"country": "Peru"})]
    rows += [at(None, h, **home) for h in range(0, 24 * 20, 3)]
    found = machines.automated_visitors(machines.visitor_hours(clean_events(raw_frame(spark, rows)))).collect()
    assert {r.user_pseudo_id: (r.several_places, r.always_on) for r in found} == {
        "always there": (False, True),
        "split": (True, False),
    }
