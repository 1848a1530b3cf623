"""Tests that streaming queries restart without losing or duplicating rows."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from martwright.plans.rentals.sales import aggregate_daily_sales
from martwright.registry import QUERIES
from martwright.sources.incremental import AppendTable, KeyedTable
from martwright.sources.tables import SCHEMAS
from martwright.streaming.inbox import read_inbox, replay_table
from martwright.streaming.queries import SALES_SCHEMA
from martwright.streaming.sinks import apply_batches, upsert_aggregate
from tests.support import assert_matches_sql, assert_rows_equal, table
from tests.test_results_match_sql import REFERENCE_SQL

TABLE_SINK_QUERIES = [
    n for n in QUERIES if n.startswith("stream_") and n != "stream_grade_guard"
]

# Stream name -> (source table, column that defines the required arrival order, if any).
STREAM_SOURCES = {
    "stream_client_activity": ("user_activity_log", None),
    "stream_committed_changes": ("hr_change_log", "seq"),
    "stream_flight_boardings": ("boarding_passes", None),
    "stream_grade_guard": ("hr_change_log", None),
    "stream_position_table": ("hr_change_log", "seq"),
    "stream_salary_audit": ("hr_change_log", "seq"),
    "stream_salary_scd4": ("hr_change_log", "seq"),
    "stream_staff_daily_sales": ("payment", None),
}


def write_delivery(df, inbox, delivery_id):
    df.write.parquet(str(inbox / "draft"))
    (inbox / "draft").rename(inbox / f"delivery_{delivery_id}")


@pytest.mark.parametrize("name", TABLE_SINK_QUERIES)
def test_recovers_from_failure_between_batch_write_and_commit(
    spark, messy_dir, tmp_path, name
):
    original_append = AppendTable.append

    def append_then_fail(self, df, batch_id):
        original_append(self, df, batch_id)
        if batch_id == 1:
            raise OSError("stopped on purpose")

    with (
        mock.patch.object(AppendTable, "append", append_then_fail),
        pytest.raises(StreamingQueryException, match="stopped on purpose"),
    ):
        QUERIES[name](spark, messy_dir, location=str(tmp_path))
    resumed_df = QUERIES[name](spark, messy_dir, location=str(tmp_path), deliveries=1)
    assert_matches_sql(resumed_df, REFERENCE_SQL[name], messy_dir)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_restart_after_source_append_matches_fresh_run(
    spark, messy_dir, tmp_path, name
):
    source, order_col = STREAM_SOURCES[name]
    data_dir = tmp_path / "data"
    location = str(tmp_path / "job")
    shutil.copytree(
        messy_dir, data_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    source_table = pq.read_table(f"{messy_dir}/{source}.parquet")
    rows = (source_table.sort_by(order_col) if order_col else source_table).to_pylist()
    rows.sort(
        key=lambda row: row.get("target_table") not in ("employee", "grade_salary")
    )
    (data_dir / f"{source}.parquet").mkdir()
    for index, chunk in enumerate([rows[: len(rows) // 2], rows[len(rows) // 2 :]]):
        file_path = data_dir / f"{source}.parquet" / f"{index}.parquet"
        pq.write_table(source_table.from_pylist(chunk, source_table.schema), file_path)
        result_df = QUERIES[name](spark, str(data_dir), location=location, deliveries=1)
    assert_matches_sql(result_df, REFERENCE_SQL[name], messy_dir)


def test_replay_emits_each_row_exactly_once_across_appends_and_overwrites(
    spark, tmp_path
):
    def write_and_replay(mode, values):
        table(spark, "n int", zip(values)).coalesce(1).write.mode(mode).parquet(source)
        replay_table(
            spark.read.parquet(source), col("n"), inbox, mock.Mock(), deliveries=2
        )
        return spark.read.parquet(f"{inbox}/delivery_*").select("n")

    source = str(tmp_path / "source")
    inbox = str(tmp_path / "inbox")
    assert_rows_equal(write_and_replay("append", [5, 5, 9]), zip([5, 5, 9]))
    assert_rows_equal(write_and_replay("append", [5, 1, 9]), zip([1, 5, 5, 5, 9, 9]))
    compacted = [1, 2, 5, 5, 5, 5, 9, 9]
    assert_rows_equal(write_and_replay("overwrite", compacted), zip(compacted))
    assert_rows_equal(write_and_replay("append", [2]), zip([*compacted, 2]))
    assert_rows_equal(write_and_replay("append", []), zip([*compacted, 2]))


def test_replay_splits_deliveries_without_partitioned_write(spark, tmp_path):
    source = str(tmp_path / "source")
    inbox = tmp_path / "inbox"
    table(spark, "n int", zip([9, -4, None, -4, 2, -4, 7, -4, 3])).write.parquet(source)
    with mock.patch.object(
        DataFrameWriter, "partitionBy", side_effect=AssertionError("it sorts")
    ):
        replay_table(
            spark.read.parquet(source), col("n"), str(inbox), mock.Mock(), deliveries=4
        )
    expected = {
        "delivery_1": [-4] * 4,
        "delivery_2": [2, 3],
        "delivery_3": [7, 9, None],
    }
    assert {path.name for path in inbox.iterdir()} == set(expected)
    for name, values in expected.items():
        assert_rows_equal(
            spark.read.parquet(str(inbox / name)).select("n"), zip(values)
        )


def test_grade_guard_does_not_duplicate_uncommitted_batch(spark, messy_dir, tmp_path):
    run_grade_guard = QUERIES["stream_grade_guard"]
    run_grade_guard(spark, messy_dir, location=str(tmp_path))
    for commit_file in tmp_path.glob("checkpoint/commits/*2*"):
        commit_file.unlink()
    resumed_df = run_grade_guard(spark, messy_dir, location=str(tmp_path))
    assert_matches_sql(resumed_df, REFERENCE_SQL["stream_grade_guard"], messy_dir)
    partition_dirs = {path.name for path in tmp_path.glob("verdicts/verdict=*")}
    assert partition_dirs == {"verdict=accepted", "verdict=rejected"}


def test_running_stream_updates_daily_total_for_late_payment(spark, tmp_path):
    def create_payment_df(day):
        row = {
            "staff_id": 1,
            "amount": Decimal(2),
            "payment_date": datetime(2005, 8, day),
        }
        return table(spark, SCHEMAS["payment"], [row])

    inbox = tmp_path / "inbox"
    sales_table = KeyedTable(
        spark, str(tmp_path / "sales"), SALES_SCHEMA, ["staff_id", "payment_day"]
    )
    totals_df = aggregate_daily_sales(read_inbox(spark, str(inbox), SCHEMAS["payment"]))
    query = upsert_aggregate(
        totals_df, sales_table, str(tmp_path / "checkpoint"), interval="0.1 seconds"
    )
    try:
        for delivery_id, day in enumerate([1, 30, 1]):
            write_delivery(create_payment_df(day), inbox, delivery_id)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        sales_table.read(), [(1, date(2005, 8, 1), 2, 4), (1, date(2005, 8, 30), 1, 2)]
    )


def test_micro_batches_are_applied_with_adaptive_execution(spark, tmp_path):
    aqe_settings = []

    def record_aqe_setting(source, batch_df, position):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    job = mock.Mock(receive=record_aqe_setting)
    write_delivery(spark.range(1), tmp_path, 0)
    stream_df = read_inbox(spark, str(tmp_path), "id bigint")
    apply_batches(stream_df, job, str(tmp_path / "checkpoint")).awaitTermination()
    assert aqe_settings == ["true"]
