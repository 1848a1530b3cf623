"""Tests for shared directories, warehouse tables and incremental tables."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from martwright.folders import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    get_shared_folder,
)
from martwright.operators.constraints import Rule, enforce_rules
from martwright.plans.personnel.names import add_project_names
from martwright.sources.incremental import AppendTable, KeyedTable
from martwright.sources.warehouse import MaterializedView, Warehouse
from tests.support import assert_rows_equal, get_final_plan, settings, table

FIRST_SESSION_SCRIPT = """
import sys
from martwright.plans.personnel.names import add_project_names
from martwright.session import build_session
from martwright.sources.warehouse import Warehouse

spark = build_session("local[2]", {"spark.sql.warehouse.dir": f"{sys.argv[1]}/default"})
warehouse = Warehouse(spark, sys.argv[1])
add_project_names(warehouse, spark.sql("VALUES (1, 'a'), (2, 'b') t(seq, project_name)"), 1)
warehouse.replace("parts", spark.sql("SELECT 1 AS id, 'x' AS part"), partition_by=["part"])
warehouse.add_column("parts", "age", "int")
warehouse.replace("gone", spark.range(1))
warehouse.drop("gone")
spark.stop()
"""


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    materialized_df = materialize(spark.range(3))
    files = set(checkpoint_dir.rglob("*.parquet"))
    with materialized(spark.range(5)) as temp_df:
        assert temp_df.count() == 5
    assert materialized_df.count() == 3
    assert set(materialized_df.inputFiles()) <= {path.as_uri() for path in files}
    assert set(checkpoint_dir.rglob("*.parquet")) == files


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_supports_self_overwrite_and_schema_change(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    assert_rows_equal(
        warehouse.replace("numbers", original_df.filter("id > 0")), [(1,), (2,)]
    )
    with_name_df = warehouse.read("numbers").withColumn("name", lit("x"))
    assert_rows_equal(warehouse.replace("numbers", with_name_df), [(1, "x"), (2, "x")])
    assert original_df.count() == 3


def test_warehouse_supports_relative_path_with_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "Ann's 100% mart"))
    warehouse.replace("numbers", spark.range(1))
    assert_rows_equal(warehouse.replace("numbers", spark.range(5, 6)), [(5,)])
    assert list(tmp_path.rglob("*.parquet"))


def test_partitioned_table_can_be_replaced_with_unpartitioned_table(spark, warehouse):
    df = spark.range(2).withColumn("part", lit("a"))
    assert_rows_equal(
        warehouse.replace("numbers", df, partition_by=["part"]), df.collect()
    )
    assert_rows_equal(warehouse.replace("numbers", df.limit(1)), [(0, "a")])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    invalid_df = enforce_rules(spark.range(50), [Rule("small", col("id") < 40)])
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(SparkRuntimeException, match="breaks the rule small"):
            write("numbers", invalid_df)
    assert_rows_equal(warehouse.read("numbers"), [(0,), (1,)])


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    warehouse.add_column("numbers", "age", "int")
    assert_rows_equal(
        warehouse.append("numbers", spark.range(1, 2), {"age": 9}), [(0, None), (1, 9)]
    )


def test_drop_deletes_only_files_from_current_run(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace("numbers", spark.range(3))
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    reopened = Warehouse(spark, str(tmp_path))
    assert reopened.exists("numbers")
    reopened.replace("numbers", spark.range(9))
    reopened.drop("numbers")
    assert not reopened.exists("numbers")
    assert set(tmp_path.rglob("*.parquet")) == previous_run_files


def test_materialized_view_is_stale_until_refreshed(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    view = MaterializedView(
        warehouse, "size", lambda: warehouse.read("numbers").groupBy().count()
    )
    view.refresh()
    warehouse.append("numbers", spark.range(3))
    assert_rows_equal(view.read(), [(2,)])
    assert_rows_equal(view.refresh(), [(5,)])
    assert_rows_equal(view.refresh(), [(5,)])


def test_append_is_idempotent_and_incomplete_batches_are_ignored(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "id bigint")
    append_table.append(spark.range(1), -4)
    append_table.append(spark.range(1), -4)
    append_table.append(spark.range(70, 71), 10)
    next(tmp_path.glob("batch_10_*/_SUCCESS")).unlink()
    assert_rows_equal(append_table.read(), [(0,)])
    append_table.append(spark.range(7, 8), 10)
    assert_rows_equal(append_table.read(), [(0,), (7,)])
    assert_rows_equal(append_table.read(before=10), [(0,)])


def test_merges_match_dict_model_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "v int, k int", ["k"], snapshot_every=2
    )
    rng, states = random.Random(2), [{}]
    for batch_id in range(6):
        changes = [(batch_id, k, rng.random() < 0.3) for k in rng.sample(range(8), 4)]
        keyed_table.merge(
            table(spark, "v int, k int, is_deleted boolean", changes), batch_id
        )
        merged = states[-1] | {
            k: None if is_deleted else v for v, k, is_deleted in changes
        }
        states.append({k: v for k, v in merged.items() if v is not None})
    assert len(list(tmp_path.glob("snapshots/batch_*"))) == 2
    for batch_id, state in enumerate(states):
        assert_rows_equal(
            keyed_table.read(before=batch_id), [(v, k) for k, v in state.items()]
        )
        batch_df = table(spark, "k int", [(1,), (6,), (6,), (None,)])
        expected = [(v, k) for k, v in state.items() if k in (1, 6)]
        assert_rows_equal(keyed_table.touched_by(batch_df, ["k"], batch_id), expected)


def test_small_batch_lookup_scans_table_once_and_shuffles_only_matching_rows(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id bigint, v int", ["id"], snapshot_every=2
    )
    for batch_id in range(4):
        keyed_table.merge(spark.range(50_000).withColumn("v", lit(batch_id)), batch_id)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = keyed_table.touched_by(spark.range(7, 9), ["id"], before=4)
        plan = get_final_plan(matched_df)
    assert_rows_equal(matched_df, [(7, 3), (8, 3)])
    assert plan.count("FileScan") == 1
    assert (
        "Exchange" not in plan[plan.index("BroadcastHashJoin") : plan.index("FileScan")]
    )
    assert "GreaterThanOrEqual(id,7)" in plan


def test_tables_persist_across_sessions_without_metastore(spark, tmp_path):
    command = [sys.executable, "-c", FIRST_SESSION_SCRIPT, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    reopened = Warehouse(spark, str(tmp_path))
    batch_df = table(spark, "seq int, project_name string", [(1, "c"), (2, "a")])
    assert_rows_equal(
        add_project_names(reopened, batch_df, 2),
        [("a", 1, 1), ("b", 2, 1), ("c", 3, 2)],
    )
    assert_rows_equal(
        reopened.read("parts").select("id", "part", "age"), [(1, "x", None)]
    )
    assert not reopened.exists("gone")


def test_long_run_deletes_files_superseded_by_snapshots(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=1)

    open_table().merge(spark.range(1), 0)
    keyed_table = open_table()
    for batch_id in range(1, 7):
        keyed_table.merge(spark.range(batch_id, batch_id + 1), batch_id)
    assert list(keyed_table.batches()) == [0, 4, 5, 6]
    assert len(list(tmp_path.glob("snapshots/batch_*"))) == 3
    assert_rows_equal(keyed_table.read(before=6), zip(range(6)))
