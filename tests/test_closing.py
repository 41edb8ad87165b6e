"""Sessions that are handed out once: daily exports, late rows, and runs that stop and go on."""

from __future__ import annotations

import random

import pytest

from clickpath.operators.events import prepare_events
from clickpath.operators.timeline import DEFAULT_BUCKET_SECONDS
from clickpath.plans.storage import new_run_dir
from clickpath.sources.tables import CHANNEL_MAP_SCHEMA, RAW_EVENTS_SCHEMA
from clickpath.streaming import closing

from _events import event, micros, raw_frame

TIMEOUT = 4000
DAY_SECONDS = 86_400


def exports(days=9, seed=3):
    """Made-up rows of daily exports, some of them up to five days late."""
    rng = random.Random(seed)
    rows = []
    for day in range(days):
        for _ in range(40):
            late = rng.choice([0, 0, 0, 1, 2, 5])
            at = micros(day - late, rng.randrange(0, DAY_SECONDS, 1000))
            campaign = rng.choice(["ad", "mail", None])
            row = event(rng.choice(["a", "b", "c", None]), at, rng.choice(["page_view", "scroll"]), campaign=campaign)
            rows += [(f"2024030{day + 1}", *row[1:])] * rng.choice([1, 1, 2])
    return rows


def one_by_one(rows):
    """Closed sessions and late rows, from going through the exports one after the other."""
    latest, late, open_, closed = None, [], {}, []
    for export in sorted({r[0] for r in rows}):
        mark = None if latest is None else latest - 3 * DAY_SECONDS * 10**6
        own = [r for r in rows if r[0] == export]
        late += [r for r in own if mark is not None and r[1] < mark]
        for r in own:
            if r[3] is not None and (mark is None or r[1] >= mark):
                open_.setdefault(r[3], []).append(r)
        latest = max([latest or 0, *[r[1] for r in own]])
        mark = latest - 3 * DAY_SECONDS * 10**6
        for visitor, events in open_.items():
            events.sort(key=lambda r: (r[1], r[5] is None, r[5] or "", r[2]))
            groups = []
            for r in events:
                if groups and (r[1] - groups[-1][-1][1]) // 10**6 <= TIMEOUT:
                    groups[-1].append(r)
                else:
                    groups.append([r])
            done = [g for g in groups if (mark - g[-1][1]) // 10**6 > TIMEOUT]
            closed += [(visitor, g[0][1], g[-1][1], len(g), g[0][5] and g[0][5].upper()) for g in done]
            open_[visitor] = [r for g in groups if g not in done for r in g]
    return sorted(closed, key=str), sorted(late, key=str)


@pytest.fixture
def channels(spark):
    return spark.createDataFrame([("ad", "AD"), ("mail", "MAIL")], CHANNEL_MAP_SCHEMA)


def found(sessions):
    return sorted(
        [
            (r[0], int(r.start), int(r.end), r.event_count, r.opening_channel)
            for r in sessions.selectExpr(
                "user_pseudo_id", "unix_micros(session_start_at) start", "unix_micros(session_end_at) end",
                "event_count", "opening_channel",
            ).collect()
        ],
        key=str,
    )


@pytest.mark.parametrize("stops", [[9], [1, 2, 3, 4, 5, 6, 7, 8, 9], [4, 4, 9]])
def test_any_stops_give_the_sessions_of_one_export_after_the_other(spark, channels, stops):
    rows, state = exports(), new_run_dir(spark, "test")
    for stop in stops:
        raw = raw_frame(spark, [r for r in rows if r[0] <= f"2024030{stop}"])
        sessions = closing.closed_sessions(raw, channels, state, TIMEOUT, bucket_seconds=DEFAULT_BUCKET_SECONDS)
    closed, late = one_by_one(rows)
    assert len(late) > 10
    assert found(sessions) == closed
    assert sorted(map(tuple, closing.late_rows(spark, state, RAW_EVENTS_SCHEMA).collect()), key=str) == late


def test_sessions_come_out_once_and_are_then_forgotten(spark, channels):
    rows, state, before, open_ = exports(), new_run_dir(spark, "test"), set(), []
    for day in range(1, 10):
        raw = raw_frame(spark, [r for r in rows if r[0] <= f"2024030{day}"])
        now = set(found(closing.closed_sessions(raw, channels, state, TIMEOUT)))
        assert before <= now
        before = now
        last = closing._last_run(spark, state).part
        open_.append(closing._part(spark, state, [last]).where("NOT closed").count())
    # What is kept open spans a few days, however long the history.
    assert open_[-1] <= 1.5 * open_[4]


def test_a_run_that_was_cut_off_is_done_again(spark, channels, monkeypatch):
    rows, state = exports(), new_run_dir(spark, "test")
    closing.closed_sessions(raw_frame(spark, [r for r in rows if r[0] <= "20240305"]), channels, state, TIMEOUT)
    with monkeypatch.context() as patch:
        patch.setattr(closing, "PROGRESS", "not a schema")
        with pytest.raises(Exception):
            closing.closed_sessions(raw_frame(spark, rows), channels, state, TIMEOUT)
    assert found(closing.closed_sessions(raw_frame(spark, rows), channels, state, TIMEOUT)) == one_by_one(rows)[0]


def test_no_events(spark, channels):
    assert closing.closed_sessions(raw_frame(spark, []), channels, new_run_dir(spark, "test"), TIMEOUT).count() == 0


def test_events_are_summed_up_before_they_are_ordered(spark, channels):
    rows = [event("a", micros(0, second)) for second in range(0, 7200, 5)]
    events = prepare_events(raw_frame(spark, rows), channels)
    parts = closing.session_parts(events, TIMEOUT, DEFAULT_BUCKET_SECONDS).collect()
    assert sorted(r.event_count for r in parts) == [720, 720]
    # Wider buckets than the timeout would join sessions.
    assert closing.session_parts(events, 4, DEFAULT_BUCKET_SECONDS).count() == len(rows)
