"""Tests that streaming matches batch results regardless of arrival order, batch size or restarts."""

import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.sources.upserts import UpsertTable
from quayside.streaming.canal import stream_canal_rolling
from quayside.streaming.ports import stream_riskiest_ports
from quayside.streaming.routes import stream_csv_intake, stream_route_alerts
from quayside.streaming.runner import Pace
from quayside.streaming.trade import stream_clean_trade, stream_trade_totals
from tests import plain_csv
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    collect_column,
    read_rows,
)

SOURCE_TABLE_BY_JOB = {
    stream_canal_rolling: "canal_traffic",
    stream_clean_trade: "trade_flows",
    stream_csv_intake: "csv_deliveries",
    stream_riskiest_ports: "ports",
    stream_route_alerts: "road_routes",
    stream_trade_totals: "trade_flows",
}


class StreamHarness:
    """Run a streaming job on files added by a test, one file per micro-batch."""

    def __init__(self, spark, job, base_dir):
        self.spark, self.job = spark, job
        self.data = base_dir / "in"
        self.out = base_dir / "out"
        self.table = self.data / f"{SOURCE_TABLE_BY_JOB[job]}.parquet"
        self.table.mkdir(parents=True)

    def send(self, *batches):
        for rows in batches:
            file_name = f"part-{len(list(self.table.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(SOURCE_TABLE_BY_JOB[self.job], rows),
                self.table / file_name,
            )
        return self.job(
            self.spark, str(self.data), str(self.out), Pace(files_per_batch=1)
        )

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        (commits_dir,) = self.out.glob("checkpoints/*/commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


def expected_rows(job, data_dir):
    if job is stream_csv_intake:
        return plain_csv.records(data_dir, "road_routes")
    return run_reference_sql(data_dir, job.__name__)


def test_processing_time_trigger_ingests_files_until_stopped(spark, messy, tmp_path):
    harness = StreamHarness(spark, stream_trade_totals, tmp_path)
    trigger = Pace(interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_trade_totals, spark, str(harness.data), str(harness.out), trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            Path(shutil.copy(f"{messy}/trade_flows.parquet", tmp_path)).rename(
                harness.table / "new"
            )
            while not any(progress.numInputRows for progress in query.recentProgress):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_reference_sql(messy, "stream_trade_totals"))


@pytest.mark.parametrize("job", [stream_clean_trade, stream_canal_rolling])
def test_single_row_batch_reads_one_bucket(spark, sample, tmp_path, monkeypatch, job):
    harness = StreamHarness(spark, job, tmp_path)
    buckets_per_read = []
    original_read = UpsertTable.read
    stored_df = harness.send(read_rows(sample, SOURCE_TABLE_BY_JOB[job]))

    def spy_read(table, near=None):
        df = original_read(table, near)
        buckets_per_read.append({Path(file).parent.name for file in df.inputFiles()})
        return df

    monkeypatch.setattr(UpsertTable, "read", spy_read)
    harness.send([stored_df.first().asDict() | {"row_no": 0, "date": "2021-01-01"}])
    batch_buckets, final_buckets = buckets_per_read
    assert len(batch_buckets) == 1 and len(final_buckets) > 5


def test_rejections_are_counted_by_rule(spark, messy, tmp_path):
    stream_clean_trade(spark, messy, str(tmp_path))
    counts = (
        spark.read.parquet(f"{tmp_path}/trade_rejections")
        .select("reason", "n")
        .collect()
    )
    expected = Counter(
        row["reason"]
        for row in run_reference_sql(messy, "screened_trade")
        if row["reason"]
    )
    assert dict(counts) == expected


def test_duplicate_file_id_is_ingested_once(spark, messy, tmp_path):
    files = read_rows(messy, "csv_deliveries")
    harness = StreamHarness(spark, stream_csv_intake, tmp_path)
    assert_same_rows(
        harness.send(files, files), plain_csv.records(messy, "road_routes")
    )
    quarantined_df = spark.read.parquet(f"{harness.out}/route_quarantine").drop(
        "text", "batch"
    )
    assert_same_rows(
        quarantined_df, plain_csv.get_quarantined_rows(messy, "road_routes")
    )


def test_new_max_depth_returns_excluded_port_to_ranking(spark, tmp_path):
    shallow_ports = [{"max_depth": "1", "congestion_index": 0.5}] * 8
    deep_port = {"max_depth": "10", "congestion_index": 0.7}
    dominated_ports = [
        {"max_depth": f"5.{i}", "congestion_index": 0.1} for i in range(50)
    ]
    harness = StreamHarness(spark, stream_riskiest_ports, tmp_path)
    assert collect_column(
        harness.send([*shallow_ports, deep_port, *dominated_ports]), "row_no"
    ) == list(range(1, 9))
    assert spark.read.parquet(f"{harness.out}/risk_contenders/*").count() == 9
    ranking_df = harness.send([{"row_no": 100, "max_depth": "1000"}])
    assert collect_column(ranking_df, "row_no", "position") == [9, *range(1, 8)]


def test_in_order_report_rewrites_no_rows_and_lookback_skips_null_totals(
    spark, tmp_path
):
    def make_report(row_no, total):
        return {
            "row_no": row_no,
            "waterway_id": 1,
            "date": "2021-01-01",
            "total_transits": total,
        }

    harness = StreamHarness(spark, stream_canal_rolling, tmp_path)
    harness.send([make_report(1, 100), *(make_report(i, None) for i in range(2, 40))])
    latest_row = harness.send([make_report(40, 150)]).filter("row_no = 40").first()
    assert (latest_row.mom_change_pct, latest_row.rolling_12m) == (0.5, 150)
    assert spark.read.parquet(f"{harness.out}/canal_rolling/*.changes/*=*").count() == 1
