"""How often reports read the events, and how a dominant session is spread."""

from __future__ import annotations

import re
import tempfile

import pytest

from clickpath.operators import attribution, timeline
from clickpath.operators import sessions as S
from clickpath.operators.events import prepare_events
from clickpath.plans import reports
from clickpath.plans.storage import write_table
from clickpath.sources import read_raw_events

from _events import event, micros, raw_frame


def _event_scans(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return len(re.findall(r"FileScan parquet \[[^\]]*event_timestamp", capsys.readouterr().out))


def test_reports_scan_events_once_after_the_pauses_are_stored(spark, data_dir, capsys):
    for report in (
        reports.sessionized_events,
        reports.session_number_report,
        reports.daily_metrics_by_channel,
        reports.session_days_table,
    ):
        assert _event_scans(report(spark, f"{data_dir}/sf0.001"), capsys) == 1


def test_sessions_are_found_without_sorting_or_collecting_the_events(spark, data_dir, capsys):
    """Planned ahead, since only then a plan shows which shuffles are run once for two uses."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert _event_scans(reports.pauses_table(spark, f"{data_dir}/sf0.001"), capsys) == 1
        events = reports.events_table(spark, f"{data_dir}/sf0.001")
        capsys.readouterr()
        S.sessionize(events, 4000).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    plan = capsys.readouterr().out
    assert len(re.findall(r"FileScan parquet \[[^\]]*event_timestamp", plan)) == 2
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_every_pause_has_one_row(spark):
    times = [0, 0, 0.5, 2, 100, 100.2, 7300]
    rows = [event("a", micros(0, s)) for s in times] + [event("b", micros(0, 50))]
    found = timeline.visitor_pauses(prepare_events(raw_frame(spark, rows)), 60).collect()
    at = lambda us: None if us is None else (us - micros(0, 0)) / 1e6
    assert sorted((r.user_pseudo_id, at(r.at), at(r.prev), at(r["last"])) for r in found) == [
        ("a", 0, None, 2), ("a", 2, 0.5, None), ("a", 100, 2, 100.2), ("a", 7300, 100.2, 7300), ("b", 50, None, 50)
    ]


def test_dominant_session_is_joined_by_bucket(spark, capsys):
    rows = [event("hot", micros(0, 60 * i)) for i in range(600)]
    rows += [event("hot", micros(0, 60 * 500), campaign="ad"), event("cold", micros(0, 5))]
    channels = spark.createDataFrame([("ad", "Paid")], "campaign string, channel string")
    sessioned = S.sessionize(prepare_events(raw_frame(spark, rows), channels), 4000)
    stored = write_table(sessioned, tempfile.mkdtemp(prefix="plans-test-") + "/sessioned")
    found = attribution.attributed_events(stored)
    assert {(r[0], r["attributed_channel"]) for r in found.collect()} == {("hot", "Paid"), ("cold", None)}
    assert found.count() == len(rows)
    capsys.readouterr()
    found.explain()
    joins = re.findall(r"(?:SortMergeJoin|HashJoin) \[([^\]]*)\]", capsys.readouterr().out)
    assert joins and all("_bucket" in keys for keys in joins)


def test_intraday_merge_continues_from_its_store(spark):
    """Made-up feed in two deliveries; every run sees what was delivered so far."""
    folder = tempfile.mkdtemp(prefix="merge-test-")
    old, new, late = event("a", micros(0, 1)), event("b", micros(0, 2)), event("c", micros(1, 3))
    raw_frame(spark, [old, old]).write.parquet(f"{folder}/raw_events.parquet")
    feed = f"{folder}/intraday_events.parquet"
    deliver = lambda rows, at: raw_frame(spark, rows).selectExpr(
        "*", f"timestamp'{at}' AS exported_at"
    ).write.mode("append").parquet(feed)
    merge = lambda: sorted(map(str, reports.intraday_merge(spark, folder, f"{folder}/store").collect()))
    expected = lambda rows: sorted(map(str, raw_frame(spark, rows).collect()))
    deliver([old, new, new], "2024-03-04 02:00:00")
    assert merge() == expected([old, old, new])
    assert merge() == expected([old, old, new])
    deliver([new, late], "2024-03-05 02:00:00")
    assert merge() == expected([old, old, new, late])


def test_a_first_fill_that_was_stopped_is_done_again(spark, tmp_path):
    raw_frame(spark, [event("a", micros(0, 0))]).write.parquet(f"{tmp_path}/raw_events.parquet")
    feed = read_raw_events(spark, f"{tmp_path}/raw_events.parquet").selectExpr("*", "timestamp'2024-03-04' AS exported_at")
    feed.write.parquet(f"{tmp_path}/intraday_events.parquet")
    # What a job leaves that ends before its files are in place.
    (tmp_path / "store/events/_temporary/0").mkdir(parents=True)
    assert reports.intraday_merge(spark, str(tmp_path), f"{tmp_path}/store").count() == 1
    # Files without a mark of success might be any share of the table.
    (tmp_path / "half/events").mkdir(parents=True)
    (tmp_path / "half/events/part-0.parquet").touch()
    with pytest.raises(RuntimeError, match="half filled"):
        reports.intraday_merge(spark, str(tmp_path), f"{tmp_path}/half")


def test_events_away_from_purchases_are_dropped_before_the_shuffle(spark, data_dir, capsys):
    """Under the settings of a large table, which Spark otherwise goes by size for."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        capsys.readouterr()
        reports.first_purchase_details(spark, f"{data_dir}/sf0.001").explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plan = capsys.readouterr().out
    assert "might_contain" in plan
