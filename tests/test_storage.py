"""Test schema enforcement, scratch directories and warehouse tables."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courseline import schemas
from courseline.sources.folders import Folder
from courseline.sources.scratch import Scratch, get_scratch_root
from courseline.sources.tables import SchemaError, conform_to_schema, scan_source
from courseline.sources.warehouse import Warehouse, WarehouseTable
from tests.building import (
    FINISH,
    a_class,
    make_arrow_table,
    day,
    make_table_df,
    log_row,
)
from tests.comparing import get_physical_plan, collect_row_counts

EARLIER_DATE = day(49)


def make_class_logs_df(spark, *rows):
    return make_table_df(spark, "class_logs", list(rows))


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def stop(*_, **__):
    raise InterruptedError


def test_schema_error_lists_all_missing_and_incompatible_columns(spark):
    classes_df = make_table_df(spark, "classes", [a_class()])
    invalid_df = classes_df.drop("kind").withColumn("started_at", F.lit("Monday"))
    with pytest.raises(
        SchemaError, match="kind is missing; column started_at is string, not date"
    ):
        conform_to_schema(invalid_df, "classes")


def test_conform_to_schema_upcasts_types_and_drops_extra_columns(spark):
    classes_df = make_table_df(spark, "classes", [a_class()])
    input_df = classes_df.withColumns(
        {"ID": F.col("id").cast("int"), "room": F.lit("A")}
    )
    assert conform_to_schema(input_df, "classes").dtypes == classes_df.dtypes


def test_scratch_uses_shared_root_and_deletes_only_its_own_directory(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert scratch.path.startswith(get_scratch_root(spark))
    assert other_scratch.exists() and not scratch.exists()


def test_scratch_root_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_log_table_is_created_with_table_and_column_comments(spark, tmp_path):
    log_table = Warehouse(spark, str(tmp_path), "clinic").log
    assert log_table.read().dtypes == make_class_logs_df(spark).dtypes
    assert (
        spark.catalog.getTable("clinic.class_logs").description == schemas.LOG_COMMENT
    )
    comments = {
        c.name: c.description for c in spark.catalog.listColumns("clinic.class_logs")
    }
    assert comments == {
        column.name: column.metadata["comment"] for column in schemas.CLASS_LOGS
    }


def test_catalog_table_is_queryable_and_rejects_conflicting_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "here"), "branch").log.append(
        make_class_logs_df(spark, log_row(1))
    )
    assert scan_source(spark, "catalog:branch", "class_logs").count() == 1
    with pytest.raises(ValueError, match="already exists in a folder other than"):
        Warehouse(spark, str(tmp_path / "there"), "branch").log.read()


def test_append_new_deduplicates_with_partition_pruning(spark, tmp_path):
    log_table = Warehouse(spark, str(tmp_path / "it's here")).log
    log_table.append_new(
        make_class_logs_df(
            spark, log_row(1), log_row(1), log_row(2, finished_at=EARLIER_DATE)
        )
    )
    files_before = list_parquet_files(tmp_path)
    log_table.append_new(make_class_logs_df(spark, log_row(1), log_row(1, value="80 ")))

    assert collect_row_counts(log_table.read(), "which_day", "value") == Counter(
        [(1, "80"), (1, "80 "), (2, "80")]
    )
    assert files_before < list_parquet_files(tmp_path)
    assert "PartitionFilters" in get_physical_plan(log_table.read([str(FINISH)]))


def test_rejected_rows_with_nulls_are_deduplicated(spark, tmp_path):
    rejects_table = Warehouse(spark, str(tmp_path)).rejects
    rejected_df = make_class_logs_df(
        spark, log_row(1, finished_at=None), log_row(2, user_id=None)
    )
    for _ in range(2):
        rejects_table.append_new(rejected_df.withColumn("reason", F.lit("null")))
    assert rejects_table.read().count() == 2


def test_temporary_files_from_killed_load_are_not_committed(spark, tmp_path):
    stale_task_dir = (
        tmp_path / f"class_logs/_temporary/0/task_1_0001_m_000000/finished_at={FINISH}"
    )
    stale_task_dir.mkdir(parents=True)
    uncommitted_data = make_arrow_table("class_logs", [log_row(1)]).drop_columns(
        "finished_at"
    )
    pq.write_table(uncommitted_data, stale_task_dir / "part-0.parquet")

    log_table = Warehouse(spark, str(tmp_path)).log
    log_table.append_new(make_class_logs_df(spark, log_row(1)))
    assert log_table.read().count() == 1


def test_new_catalog_recovers_rewrites_and_later_appends(spark, tmp_path):
    log_table = Warehouse(spark, str(tmp_path)).log
    log_table.append(
        make_class_logs_df(spark, log_row(1), log_row(2, finished_at=EARLIER_DATE))
    )
    files_before = list_parquet_files(tmp_path)
    log_table.replace_partitions(
        make_class_logs_df(spark, log_row(3)), [str(FINISH), str(EARLIER_DATE)]
    )
    log_table.append_new(make_class_logs_df(spark, log_row(3), log_row(4)))
    spark.sql(f"DROP TABLE {log_table.name}")

    reopened_table = Warehouse(spark, str(tmp_path)).log
    assert collect_row_counts(reopened_table.read(), "which_day") == Counter(
        [(3,), (4,)]
    )
    assert files_before < list_parquet_files(tmp_path)
    superseded_dirs = {
        Path(urlparse(path).path) for path in reopened_table.superseded_paths()
    }
    assert superseded_dirs == {file.parent for file in files_before}


def test_reopening_table_does_not_restore_replaced_rows(spark, tmp_path):
    log_table = Warehouse(spark, str(tmp_path)).log
    log_table.append(make_class_logs_df(spark, log_row(1)))
    log_table.replace_partitions(make_class_logs_df(spark, log_row(2)), [str(FINISH)])
    assert collect_row_counts(
        Warehouse(spark, str(tmp_path)).log.read(), "which_day"
    ) == Counter([(2,)])

    alias_table = Warehouse(spark, str(tmp_path), "mirror").log
    alias_table.append(make_class_logs_df(spark, log_row(3, finished_at=EARLIER_DATE)))
    assert collect_row_counts(
        Warehouse(spark, str(tmp_path)).log.read(), "which_day"
    ) == Counter([(2,), (3,)])

    alias_table.append(make_class_logs_df(spark, log_row(4)))
    assert Warehouse(spark, str(tmp_path)).log.read().count() == 3


@pytest.mark.parametrize(
    "owner, step, surviving_day",
    [(Folder, "mark_complete", 1), (WarehouseTable, "_announce_rewrites", 2)],
)
def test_interrupted_partition_rewrite_is_atomic(
    spark, tmp_path, monkeypatch, owner, step, surviving_day
):
    log_table = Warehouse(spark, str(tmp_path)).log
    log_table.append(make_class_logs_df(spark, log_row(1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, stop)
        log_table.replace_partitions(
            make_class_logs_df(spark, log_row(2)), [str(FINISH)]
        )

    reopened_table = Warehouse(spark, str(tmp_path)).log
    assert collect_row_counts(reopened_table.read(), "which_day") == Counter(
        [(surviving_day,)]
    )
