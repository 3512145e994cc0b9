"""Streams must give the same result whatever their batches, and wherever they are stopped."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaybook.operators import tracking
from quaybook.sources.tables import Tables
from quaybook.streaming import batch_table, feed, records
from quaybook.streaming.batch_table import BatchTable, MissingBatchError
from tests.support import datasets
from tests.support.compare import assert_matches_sql, assert_rows, get_physical_plan


@pytest.mark.parametrize(
    ("job", "replay"),
    [
        (feed.CaseStatus, feed.stream_case_status),
        (feed.DailyArrivals, feed.stream_daily_arrivals),
        (feed.TransitionAlerts, feed.stream_transition_alerts),
        (feed.OverdueArrivals, feed.stream_overdue_arrivals),
        (records.MasterUpsert, records.stream_master_upsert),
        (records.StockStatus, records.stream_stock_status),
    ],
)
def test_a_batch_stored_just_before_a_stop_counts_once(
    spark, awkward_dir, tmp_path, monkeypatch, job, replay
):
    store, stored_batches = job.store, []

    def store_and_stop_once(self, batch, batch_id):
        store(self, batch, batch_id)
        stored_batches.append(batch_id)
        if stored_batches == [0, 1]:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(job, "store", store_and_stop_once)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replay(spark, awkward_dir, tmp_path)

    assert_matches_sql(
        replay(spark, awkward_dir, tmp_path), awkward_dir, replay.__name__
    )
    assert stored_batches[:4] == [0, 1, 1, 2]


@pytest.mark.parametrize("deliveries", [1, 7])
@pytest.mark.parametrize(
    "replay", [feed.stream_daily_arrivals, feed.stream_transition_alerts]
)
def test_the_result_does_not_depend_on_batch_size(
    spark, awkward_dir, monkeypatch, replay, deliveries
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 3)
    assert_matches_sql(
        replay(spark, awkward_dir, deliveries=deliveries), awkward_dir, replay.__name__
    )


def test_a_copy_in_a_later_batch_counts_only_if_it_is_late(spark, tmp_path):
    ts = datetime(2025, 1, 1)
    delays = [0, 0, 100, 168, 169, 900]
    events = [
        {"case_no": "A1", "ts": ts, "received_at": ts + timedelta(hours=delay)}
        for delay in delays
    ]
    data_dir = datasets.write(tmp_path / "in", case_events=events)
    counts = feed.stream_daily_arrivals(spark, data_dir, tmp_path / "out", deliveries=3)
    assert_rows(counts, [("Unknown", ts.date(), 1, 2)])
    assert {
        row["event_id"] for row in datasets.published(tmp_path / "out/late_events")
    } == {5, 6}


def test_a_live_watch_list_is_current_after_each_file(spark, tmp_path):
    announced_at = datetime(2025, 1, 1)
    inbox = tmp_path / "feed"
    inbox.mkdir()
    job = feed.OverdueArrivals(spark, tmp_path / "out")
    query = job.start(str(inbox))

    def status_after(stage: int, days: int) -> list[str]:
        event = {
            "case_no": "A1",
            "stage": stage,
            "ts": announced_at + timedelta(days),
            "received_at": announced_at,
        }
        datasets.write_file(tmp_path / "next.parquet", "case_events", [event])
        (tmp_path / "next.parquet").rename(inbox / f"{days}.parquet")
        query.processAllAvailable()
        return [row.status for row in job.result().collect()]

    try:
        assert status_after(stage=1, days=5) == []
        assert status_after(stage=0, days=10) == ["OVERDUE"]
        assert status_after(stage=2, days=41) == ["LATE"]
        assert status_after(stage=0, days=0) == ["ON_TIME"]
    finally:
        query.stop()


def test_a_replay_can_go_on_with_the_files_in_its_inbox(spark, tmp_path, monkeypatch):
    def deliver_one_more(query: StreamingQuery) -> None:
        datasets.write_file(
            tmp_path / "next.parquet",
            "case_revisions",
            [{"revision_id": 2, "case_no": "B2"}],
        )
        (tmp_path / "next.parquet").rename(tmp_path / "out/inbox/next.parquet")
        query.processAllAvailable()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", deliver_one_more)
    monkeypatch.setattr("quaybook.streaming.job.FOLLOW_INTERVAL", "100 milliseconds")
    data_dir = datasets.write(tmp_path / "in", case_revisions=[{"case_no": "A1"}])
    master = records.stream_master_upsert(
        spark, data_dir, tmp_path / "out", follow=True
    )
    assert_rows(master.select("sku", "revision_id"), [("A1", 1), ("B2", 2)])


def test_a_batch_table_reads_from_its_last_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 2)
    table = BatchTable(
        spark, str(tmp_path), "id bigint", lambda rows: rows.selectExpr("sum(id) AS id")
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5, 6]:
        table.add(
            spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1), batch_id
        )
    assert_rows(table.read(), [(1_111_111,)])
    assert_rows(table.unmerged(), [(111_111,), (1_000_000,)])
    assert len(list((tmp_path / "batches").iterdir())) == 5


def test_a_table_without_a_merge_is_compacted_too_and_a_gap_is_an_error(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 3)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(4):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_rows(table.read(), [(0,), (1,), (2,), (3,)])
    assert sum("/batches/" in file for file in table.read().inputFiles()) == 1
    table.add(spark.range(1), 5)
    with pytest.raises(MissingBatchError, match=r"\[4\]"):
        table.read()


def test_a_stream_needs_no_success_files(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    assert_matches_sql(
        feed.stream_case_status(session, awkward_dir, tmp_path),
        awkward_dir,
        "stream_case_status",
    )
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_history_is_read_only_for_arrivals_that_the_state_has_not_kept(
    spark, tmp_path, monkeypatch
):
    unmerged = BatchTable.unmerged
    reads = []
    start = datetime(2025, 1, 1)
    monkeypatch.setattr(
        BatchTable,
        "unmerged",
        lambda own, before=None: reads.append(before) or unmerged(own, before),
    )
    monkeypatch.setattr(feed, "ARRIVALS_IN_STATE", 2)
    events = [
        {
            "case_no": "A1",
            "stage": stage,
            "ts": start + timedelta(day),
            "received_at": start + timedelta(batch),
        }
        for batch, stage, day in [
            (0, 1, 1),
            (0, 1, 2),
            (0, 2, 6),
            (1, 4, 9),
            (2, 0, 5),
            (3, 0, 7),
        ]
    ]
    rows = Tables(spark, datasets.write(tmp_path, case_events=events)).read(
        "case_events"
    )
    watch_list = feed.OverdueArrivals(spark).replay(rows, F.dayofmonth("received_at"))
    assert_rows(
        watch_list, [("A1", start + timedelta(5), start + timedelta(6), "ON_TIME")]
    )
    assert reads == [2, None]


def test_arrivals_in_a_file_that_comes_out_of_turn_are_reported(
    spark, tmp_path, caplog
):
    times = [
        datetime(2025, 3, 1),
        datetime(2025, 3, 2),
        datetime(2025, 3, 3),
        datetime(2025, 1, 1),
    ]
    events = [{"case_no": "A1", "ts": ts, "received_at": ts} for ts in times]
    rows = Tables(spark, datasets.write(tmp_path / "in", case_events=events)).read(
        "case_events"
    )
    counts = feed.DailyArrivals(spark, tmp_path / "out").replay(rows, F.col("event_id"))
    assert sum(row.arrivals for row in counts.collect()) == 3
    assert [
        row["event_id"] for row in datasets.published(tmp_path / "out/missed_arrivals")
    ] == [4]
    assert "1 arrivals came out of turn" in caplog.text


def replay_many_skus(
    job, folder, monkeypatch, history: list[tuple[int, int, int]]
) -> tuple[DataFrame, str, int]:
    """Give 3000 SKUs most of a history of batch, stage and day; return the result, its input and the state's size."""
    start = datetime(2025, 1, 1)
    stop = StreamingQuery.stop
    progress = []
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or stop(query),
    )
    events = [
        {
            "case_no": f"A{n}",
            "stage": stage,
            "ts": start + timedelta(day, n),
            "received_at": start + timedelta(batch),
        }
        for step, (batch, stage, day) in enumerate(history)
        for n in range(3000)
        if n % 7 != step
    ]
    data_dir = datasets.write(folder, case_events=events)
    result = job.replay(
        Tables(job.spark, data_dir).read("case_events"), F.dayofmonth("received_at")
    )
    return (
        result,
        data_dir,
        max(state.numRowsTotal for batch in progress for state in batch.stateOperators),
    )


def test_skus_share_entries_of_the_state_but_not_their_current_events(
    spark, tmp_path, monkeypatch
):
    history = [(0, 0, 1), (0, 1, 5), (1, 3, 9), (2, 2, 7), (2, 4, 10)]
    alerts, data_dir, entries = replay_many_skus(
        feed.TransitionAlerts(spark), tmp_path, monkeypatch, history
    )
    assert_matches_sql(alerts, data_dir, "stream_transition_alerts")
    assert entries <= 1024


def test_skus_share_entries_of_the_state_but_not_their_arrivals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "ARRIVALS_IN_STATE", 2)
    history = [(0, 1, 1), (0, 1, 2), (0, 2, 6), (0, 0, 8), (1, 4, 50), (2, 0, 5)]
    watch_list, data_dir, entries = replay_many_skus(
        feed.OverdueArrivals(spark), tmp_path, monkeypatch, history
    )
    assert_matches_sql(watch_list, data_dir, "stream_overdue_arrivals")
    assert entries <= 1024


@pytest.fixture
def added_plans(monkeypatch) -> list[str]:
    """The plans of all rows that the test adds to batch tables."""
    add, plans = BatchTable.add, []
    monkeypatch.setattr(
        BatchTable,
        "add",
        lambda own, rows, no: plans.append(get_physical_plan(rows))
        or add(own, rows, no),
    )
    return plans


def on_day(day: int | None) -> datetime | None:
    return None if day is None else datetime(2025, 1, 1) + timedelta(day)


def replay_history(job, folder, history: list[tuple]) -> DataFrame:
    """Replay events that are given as batch, case number, stage and day."""
    events = [
        {
            "case_no": case_no,
            "stage": stage,
            "ts": on_day(day),
            "received_at": on_day(batch),
        }
        for batch, case_no, stage, day in history
    ]
    rows = Tables(job.spark, datasets.write(folder, case_events=events)).read(
        "case_events"
    )
    return job.replay(rows, F.dayofmonth("received_at"))


def test_arrivals_are_paired_from_the_stored_batch_despite_copies_and_gaps(
    spark, tmp_path, added_plans
):
    unusable = [
        (1, None, 0, 1),
        (1, " ", 0, 1),
        (1, "A1", None, 1),
        (1, "A1", 0, None),
        (1, "A1", 5, 3),
    ]
    history = [
        *[(0, "A1", 1, 4)] * 3,
        *unusable,
        *[(2, "0a1", 0, 2)] * 2,
        (2, "A1", 1, 4),
    ]
    job = feed.OverdueArrivals(spark)
    assert_rows(
        replay_history(job, tmp_path, history),
        [("A1", on_day(2), on_day(4), "ON_TIME")],
    )
    assert_rows(
        job._sightings.read(), [("A1", on_day(2), True), ("A1", on_day(4), False)]
    )
    assert "Scan parquet" in added_plans[-1]
    assert "ExistingRDD" not in added_plans[-1]


def test_a_hot_sku_is_paired_without_storing_its_sightings(crowded, monkeypatch):
    monkeypatch.setattr(
        type(crowded.range(0)),
        "checkpoint",
        lambda _: pytest.fail("the sightings were stored"),
    )
    journey = [(1, False), (3, True), (3, False), (2, False), (5, True), (9, False)]
    rows = [
        (sku, on_day(day), announces)
        for sku in ["COLD", *["HOT", None] * 20]
        for day, announces in journey
    ]
    rows += [
        ("AWAITED", on_day(1), False),
        ("AWAITED", on_day(2), True),
        ("UNANNOUNCED", on_day(1), False),
    ] * 20
    pairs = tracking.first_arrivals(
        crowded.createDataFrame(rows, "sku string, ts timestamp_ntz, announces boolean")
    )
    assert_rows(
        pairs,
        [
            *[(sku, on_day(3), on_day(3)) for sku in ("COLD", "HOT", None)],
            ("AWAITED", on_day(2), None),
        ],
    )
