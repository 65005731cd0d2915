"""Test log restatement, pseudonymised log export and raw reading archival."""

import hmac
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from courseline.cli import main
from courseline.operators.weekly import build_class_results
from courseline.plans.export import ExclusionCounts, export_log
from courseline.plans.reading_archive import ReadingStore
from courseline.plans.restatement import restate_log
from courseline.plans.weekly_results import rebuild_results
from courseline.sources.warehouse import Warehouse, WarehouseTable
from tests.building import (
    a_class,
    day,
    document,
    entry,
    make_table_df,
    log_row,
    order,
    source,
    write_tables,
)
from tests.comparing import get_physical_plan, collect_row_counts


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def stop(*_):
    raise InterruptedError


def test_restatement_archives_removed_rows_and_is_idempotent(spark, tmp_path):
    entries = [
        entry(day(9), "weight", 79),
        entry(day(9), "waist", 90),
        entry(day(16), "hip", 99),
    ]
    purged_row = log_row(-60, class_id=2, finished_at=day(-40))
    stored_rows = [
        log_row(10, "weight", 80),
        log_row(10, "waist", 90),
        log_row(24, "bmi", 25),
        purged_row,
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.log.append(make_table_df(spark, "class_logs", stored_rows))
    rebuild_results(warehouse.log.read(), warehouse.results)

    changes_df = restate_log(source(spark, client_entries=entries), warehouse, day(-30))

    assert sorted(
        changes_df.select("key", "outcome", "old_value", "new_value").collect()
    ) == [
        ("bmi", "removed", "25", None),
        ("hip", "added", None, "99"),
        ("weight", "revised", "80", "79"),
    ]
    assert collect_row_counts(warehouse.withdrawn.read(), "value", "status") == Counter(
        [("80", "outdated"), ("25", "unsupported")]
    )
    logs_df = warehouse.log.read()
    assert collect_row_counts(logs_df, "class_id", "value") == Counter(
        [(1, "79"), (1, "90"), (1, "99"), (2, "80")]
    )
    assert collect_row_counts(warehouse.results.read()) == collect_row_counts(
        build_class_results(logs_df)
    )

    tables = dict(classes=[a_class()], class_orders=[order()], client_entries=entries)
    data_dir = write_tables(tmp_path / "data", **tables)
    files_before = list_parquet_files(tmp_path)
    main(
        [
            "restate",
            "20241019",
            "--data",
            data_dir,
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
    )
    assert list_parquet_files(tmp_path) == files_before


def test_export_excludes_raw_ids_free_text_small_cohorts_and_secret(
    spark, tmp_path, monkeypatch
):
    # Dummy secret for testing only.
    secret = b"kkkkkkkk"
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_write(writer, path),
    )
    weight_rows = [
        log_row(1, "weight", value, client_id=n)
        for n in (1, 2)
        for value in ("70", "70.0")
    ]
    waist_rows = [log_row(1, "waist", 90), log_row(1, "waist", "wide", client_id=2)]
    logs_df = make_table_df(spark, "class_logs", (weight_rows + waist_rows) * 2)

    assert export_log(logs_df, str(tmp_path / "out"), secret, 2) == ExclusionCounts(
        non_numeric=1, withheld=1
    )

    def pseudonymise(message):
        return hmac.new(secret, message.encode(), "sha256").hexdigest()

    exported_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_row_counts(
        exported_df, "subject", "enrolment", "start_quarter", "value"
    ) == Counter(
        (
            pseudonymise(f"subject:{n}"),
            pseudonymise(f"enrolment:1:{n}"),
            day(-48),
            Decimal(70),
        )
        for n in (1, 2)
    )
    for mask in (0, 0x36, 0x5C):
        assert bytes(byte ^ mask for byte in secret).hex() not in "".join(plans).lower()


def test_archival_preserves_retained_rows_and_duplicates_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    archived_rows = [entry(day(-8))] * 2 + [
        entry(day(3), client_id=client_id) for client_id in (12, None)
    ]
    retained_rows = [
        entry(day(-7)),
        entry(None, client_id=12),
        entry(day(20), client_id=12),
    ]
    tables = dict(
        classes=[a_class(), a_class(2, finished_at=day(19))],
        class_orders=[order(), order(2, 12), order(1, 12, "cancelled")],
        client_entries=archived_rows + retained_rows,
        measurements=[document(1, day(-8), "{}"), document(2, day(-7), "{}")],
    )
    location = str(tmp_path / "warehouse")
    data_dir = write_tables(tmp_path / "data", **tables)
    command = ["archive", "20241208", "--data", data_dir, "--warehouse", location]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WarehouseTable, "replace_partitions", stop)
        main([*command, "--load"])
    main(command)
    files_before = list_parquet_files(tmp_path)
    main(command)

    store = ReadingStore(Warehouse(spark, location))
    for tables, expected_rows, document_id in (
        (store.archived, archived_rows, 1),
        (store.live, retained_rows, 2),
    ):
        actual = collect_row_counts(
            tables["client_entries"].read(), "client_id", "date"
        )
        assert actual == Counter(
            (row["client_id"], row["date"]) for row in expected_rows
        )
        assert collect_row_counts(tables["measurements"].read(), "id") == Counter(
            [(document_id,)]
        )
    assert list_parquet_files(tmp_path) == files_before


def test_rows_missing_from_archive_remain_in_live_table(spark, tmp_path, monkeypatch):
    data_source = source(spark, client_entries=[entry(day(-99))])
    store = ReadingStore(Warehouse(spark, str(tmp_path)))
    store.load(data_source)
    monkeypatch.setattr(WarehouseTable, "append", lambda *_: None)
    with pytest.raises(RuntimeError, match="the archive lacks rows"):
        store.archive(*data_source.tables("classes", "class_orders"), day(0))
    assert store.live["client_entries"].read().count() == 1
