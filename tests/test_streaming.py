"""Streamed reports equal the batch reports, whatever the batches, late rows and restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from clickpath.operators import engagement, funnel, purchase
from clickpath.operators import sessions as S
from clickpath.operators.events import prepare_events
from clickpath.plans import reports
from clickpath.plans.storage import latest_version
from clickpath.streaming import jobs, partials

from _compare import assert_same_rows
from _events import event, micros, raw_frame

NAMES = ["page_view", "session_start", "add_shipping_info", "add_payment_info", "purchase"]


def _arriving_rows(seed=5, n=300):
    """Made-up events, some repeated, in an order that differs from their times."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        at = micros(rng.randrange(3), rng.randrange(0, 86_400, 900)) + rng.choice([0, 1, 999_999])
        name = rng.choice(NAMES)
        row = event(
            rng.choice(["a", "b", "c", None]),
            at,
            name,
            campaign=rng.choice(["ad", "mail", None]),
            purchase_revenue_in_usd=rng.choice([10.25, 3.0, None]) if name == "purchase" else None,
            event_value_in_usd=rng.choice([0.0, 5.0, None]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.fixture(scope="module")
def arrivals(spark):
    rows = _arriving_rows()
    channels = spark.createDataFrame([("ad", "Paid"), ("mail", "Own")], "campaign string, channel string")
    return rows, channels, prepare_events(raw_frame(spark, rows), channels)


def _streamed(spark, rows, job):
    """The report of ``job`` after three runs, each finding new files, two files a batch."""
    folder = tempfile.mkdtemp(prefix="stream-test-")
    source, state = f"{folder}/events", f"{folder}/state"
    for i in range(6):
        part = raw_frame(spark, rows[i::6]).coalesce(1)
        part.write.mode("append").parquet(source)
        if i % 2:
            found = job(source, state)
    return found


def test_daily_conversions(spark, arrivals):
    rows, _, events = arrivals
    got = _streamed(spark, rows, lambda *p: jobs.daily_conversions(spark, *p, merge_every=2))
    assert_same_rows(got.toPandas(), engagement.daily_conversions(events).toPandas())


def test_checkout_funnel(spark, arrivals):
    rows, _, events = arrivals
    got = _streamed(spark, rows, lambda *p: jobs.checkout_funnel(spark, *p, funnel.CHECKOUT, merge_every=2))
    assert_same_rows(got.toPandas(), funnel.funnel_by_date(funnel.funnel_table(events)).toPandas())


def test_sessions_and_daily_report(spark, arrivals):
    rows, channels, events = arrivals
    got = _streamed(spark, rows, lambda *p: jobs.session_days(spark, *p, channels, 4000, merge_every=2))
    want = S.session_days(S.sessionize(events, 4000))
    for report in (lambda d: S.session_table(S.session_summary(d)), engagement.daily_metrics):
        assert_same_rows(report(got).toPandas(), report(want).toPandas())


def test_time_to_purchase(spark, arrivals):
    rows, _, events = arrivals
    got = _streamed(spark, rows, lambda *p: jobs.time_to_purchase(spark, *p, merge_every=2))
    want = purchase.daily_time_to_purchase(purchase.trim_outliers(purchase.time_to_purchase(events)))
    assert_same_rows(got.toPandas(), want.toPandas())


def test_time_to_purchase_leaves_no_part_to_read_again(spark, arrivals, capsys):
    rows, _, _ = arrivals
    found = _streamed(spark, rows, lambda *p: jobs.time_to_purchase(spark, *p))
    capsys.readouterr()
    found.explain()
    assert "candidates" in (plan := capsys.readouterr().out) and "bought" not in plan


def test_ingest_writes_every_row_once(spark, arrivals):
    rows, _, _ = arrivals
    states = []

    def job(source, state):
        states.append(state)
        return jobs.ingest_events(spark, source, state)

    clean = _streamed(spark, rows, job)
    assert clean.count() == sum(r[3] is not None for r in rows)
    assert spark.read.parquet(f"{states[-1]}/quarantine").count() == len(rows) - clean.count()


def test_each_batch_is_written_again_once_per_level(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    for i in range(9):
        raw_frame(spark, [event("a", micros(i, 0), "purchase")]).coalesce(1).write.mode("append").parquet(f"{folder}/events")
        found = jobs.daily_conversions(spark, f"{folder}/events", f"{folder}/state", merge_every=2)
    assert found.count() == 9
    stored = spark.read.parquet(f"{folder}/state/manifest")
    spans = sorted((r.first, r.last) for r in stored.collect() if r.last > r.first)
    assert spans == [(0, 1), (0, 3), (0, 7), (2, 3), (4, 5), (4, 7), (6, 7)]
    paths = partials._listed(spark, f"{folder}/state")
    assert [os.path.basename(p).rsplit("-", 1)[0] for p in paths] == ["0-7", "8-8"]


def test_latest_report_stays_in_the_state_folder(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    for _ in range(2):
        found = reports.daily_metrics_incremental(spark, f"{data_dir}/sf0.001", folder)
        kept = latest_version(spark, f"{folder}/daily_report")
        assert_same_rows(kept.toPandas(), found.toPandas())
    assert spark.read.parquet(f"{folder}/daily_report/versions").count() == 2


def test_single_file_with_scheme(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    raw_frame(spark, [event("a", micros(0, 1), "purchase")]).coalesce(1).write.parquet(f"{folder}/t")
    file = next(f for f in os.listdir(f"{folder}/t") if f.endswith(".parquet"))
    got = jobs.daily_conversions(spark, f"file:{folder}/t/{file}", f"{folder}/state").collect()
    assert [(r.conversions, r.user_count) for r in got] == [(1, 1)]
