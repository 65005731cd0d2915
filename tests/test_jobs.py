"""Test how batch jobs update stored tables on initial runs, reruns and late runs."""

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest

from courseline.cli import main
from courseline.operators.weekly import build_class_results
from courseline.plans import queries
from courseline.plans.log_upkeep import refresh_log
from courseline.plans.snapshot import profile_table
from courseline.plans.weekly_results import (
    merge_late_rows,
    rebuild_results,
    refresh_results,
)
from courseline.reports.queries import eight_week_sheet
from courseline.sources.warehouse import Warehouse, WarehouseTable
from tests import worked_example
from tests.building import (
    FINISH,
    RUN_DATE,
    a_class,
    make_arrow_table,
    at,
    day,
    make_table_df,
    log_row,
    order,
    write_tables,
)
from tests.comparing import collect_row_counts

EARLIER_DATE = day(49)


def make_class_logs_df(spark, *rows):
    return make_table_df(spark, "class_logs", list(rows))


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def example_dir(tmp_path):
    return write_tables(tmp_path / "data", **worked_example.TABLES)


def test_nightly_command_populates_all_three_tables_and_rerun_writes_no_files(
    spark, tmp_path, example_dir
):
    warehouse_dir = str(tmp_path / "warehouse")
    command = ["nightly", RUN_DATE, "--data", example_dir, "--warehouse", warehouse_dir]
    main(command)
    files_after_first_run = list_parquet_files(tmp_path)
    main(command)

    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_row_counts(warehouse.log.read()) == worked_example.EXPECTED_LOG
    assert (
        collect_row_counts(warehouse.results.read())
        == worked_example.EXPECTED_WEEKLY_RESULTS
    )
    assert collect_row_counts(
        warehouse.rejects.read(), "by_measurements", "key"
    ) == Counter([(506, "memo")])
    assert list_parquet_files(tmp_path) == files_after_first_run


def test_cli_backfills_and_scores_a_single_document(spark, tmp_path, example_dir):
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        [
            "backfill",
            "--pair",
            "1",
            "502",
            "--data",
            example_dir,
            "--warehouse",
            warehouse_dir,
        ]
    )
    main(["score", RUN_DATE, "--warehouse", warehouse_dir])
    expected = Counter(row for row in worked_example.EXPECTED_LOG if 502 in row)
    assert collect_row_counts(Warehouse(spark, warehouse_dir).log.read()) == expected


def test_named_query_writes_to_output_directory(spark, tmp_path, example_dir):
    output_dir = str(tmp_path / "schedule")
    main(["query", "due_class_schedule", "--data", example_dir, "--output", output_dir])
    actual = collect_row_counts(spark.read.parquet(output_dir), "run_date", "class_id")
    assert actual == Counter([("20250113", 1), ("20250120", 4)])


def test_snapshot_feeds_history_and_maintenance_commands(spark, tmp_path, example_dir):
    snapshot_dir = str(tmp_path / "staged")
    warehouse_dir = str(tmp_path / "warehouse")
    main(["snapshot", "--data", example_dir, "--output", snapshot_dir])
    main(["history", "--data", snapshot_dir, "--warehouse", warehouse_dir])
    main(["weekly", "--warehouse", warehouse_dir])
    refunds = [order(1, 12, "refunded"), order(4, 13, "refunded")]
    refunds_dir = write_tables(tmp_path / "later", class_orders=refunds)
    main(["refresh", "--data", refunds_dir, "--warehouse", warehouse_dir])
    main(["weekly", "--warehouse", warehouse_dir])

    expected = Counter(
        row for row in worked_example.EXPECTED_WEEKLY_RESULTS if "11" in row
    )
    assert (
        collect_row_counts(Warehouse(spark, warehouse_dir).results.read()) == expected
    )


def test_snapshot_fails_before_writing_when_source_column_is_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    snapshot_dir = tmp_path / "staged"
    documents = make_arrow_table("measurements", []).drop_columns("provider")
    pq.write_table(documents, f"{data_dir}/measurements.parquet")
    with pytest.raises(
        SystemExit, match="table measurements: column provider is missing"
    ):
        main(["snapshot", "--data", data_dir, "--output", str(snapshot_dir)])
    assert not snapshot_dir.exists()


def test_log_refresh_rewrites_only_stale_partitions_and_can_empty_one(spark, tmp_path):
    log = Warehouse(spark, str(tmp_path)).log
    withdrawn_row = log_row(2, client_id=12, finished_at=EARLIER_DATE)
    unknown_class_row = log_row(3, class_id=404, finished_at=day(42))
    log.append(
        make_class_logs_df(
            spark, log_row(1), log_row(1, user_id=901), withdrawn_row, unknown_class_row
        )
    )
    classes = make_table_df(spark, "classes", [a_class(user_id=901, program_id=None)])
    refresh_log(
        log, classes, make_table_df(spark, "class_orders", [order(1, 12, None)])
    )

    actual = collect_row_counts(log.read(), "which_day", "program_id", "user_id")
    assert actual == Counter([(1, 7, 901), (3, 7, 900)])
    assert len(log.superseded_paths()) == 2


def test_late_row_upsert_compares_string_columns_numerically(spark, tmp_path):
    results = Warehouse(spark, str(tmp_path)).results
    existing_rows = [
        log_row(1, "a", by_measurements=9),
        log_row(1, "b", by_measurements=10),
    ]
    late_rows = [
        log_row(1, "a", by_measurements=10),
        log_row(1, "b", by_measurements=9),
    ]
    late_rows.append(log_row(1, "c"))
    rebuild_results(make_class_logs_df(spark, *existing_rows), results)

    changes = merge_late_rows(results, make_class_logs_df(spark, *late_rows))
    assert collect_row_counts(changes, "key", "outcome") == Counter(
        [("a", "updated"), ("c", "inserted")]
    )
    assert collect_row_counts(results.read()) == collect_row_counts(
        build_class_results(make_class_logs_df(spark, *existing_rows, *late_rows))
    )
    assert merge_late_rows(results, make_class_logs_df(spark, *late_rows)).isEmpty()


def test_results_refresh_updates_only_the_class_whose_end_date_changed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_rows = [
        log_row(1, finished_at=EARLIER_DATE),
        log_row(1, class_id=2, finished_at=EARLIER_DATE),
    ]
    rebuild_results(
        make_class_logs_df(spark, *initial_rows, log_row(30, finished_at=EARLIER_DATE)),
        warehouse.results,
    )
    new_rows = [log_row(2), log_row(2, class_id=2, finished_at=EARLIER_DATE)]
    warehouse.log.append(make_class_logs_df(spark, *initial_rows, *new_rows))
    refresh_results(warehouse.log, warehouse.results, RUN_DATE)

    actual = collect_row_counts(warehouse.results.read(), "class_id", "which_day")
    assert actual == Counter([("1", "2"), ("2", "1")])


def test_results_refresh_reads_only_partitions_of_affected_classes(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    unrelated_rows = [log_row(1, class_id=n, finished_at=day(n)) for n in range(2, 9)]
    warehouse.log.append(
        make_class_logs_df(spark, *unrelated_rows, log_row(1, finished_at=EARLIER_DATE))
    )
    rebuild_results(warehouse.log.read(), warehouse.results)
    refresh_results(warehouse.log, warehouse.results, EARLIER_DATE)
    warehouse.log.append(make_class_logs_df(spark, log_row(2), log_row(2, class_id=10)))
    dates_read = set()
    original_read = WarehouseTable.read
    with monkeypatch.context() as patch:
        patch.setattr(
            WarehouseTable,
            "read",
            lambda table, dates: dates_read.update(dates)
            or original_read(table, dates),
        )
        refresh_results(warehouse.log, warehouse.results, RUN_DATE)

    assert dates_read == {str(EARLIER_DATE), str(FINISH)}
    assert collect_row_counts(warehouse.results.read()) == collect_row_counts(
        build_class_results(warehouse.log.read())
    )


def test_empty_table_profile_has_zero_counts(spark):
    orders = make_table_df(spark, "class_orders", [])
    expected = Counter(
        ("class_orders", column, 0, 0, 0, 0) for column in orders.columns
    )
    assert collect_row_counts(profile_table(orders, "class_orders")) == expected


def test_sheet_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        " padded ",
        "back\\slash\\",
        "體重🥦",
        "",
        "#1",
    ]
    rows = [
        log_row(1, text, text, program_id=7 + index % 2)
        for index, text in enumerate(texts)
    ]
    export_dir = tmp_path / "sheets"
    eight_week_sheet(
        spark, write_tables(tmp_path / "data", class_logs=rows), str(export_dir)
    )

    exported = Counter()
    for csv_path in export_dir.glob("program_id=*/*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            program_id = int(csv_path.parent.name.removeprefix("program_id="))
            exported.update(
                (program_id, row["key"], row["week_1"])
                for row in csv.DictReader(csv_file)
            )
    assert exported == Counter(
        (row["program_id"], row["key"], row["value"]) for row in rows
    )
