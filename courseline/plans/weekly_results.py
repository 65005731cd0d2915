"""Keep the weekly results table in sync with the class log.

Each job first finds the records that differ from the stored ones, then rewrites only the affected
finish date partitions. A rerun therefore writes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.dates import RunDate, parse_run_date
from courseline.operators.skew import salted_join
from courseline.operators.spreading import compute_task_count_for_frames
from courseline.operators.weekly import (
    WEEKLY_KEY,
    WEEKLY_ORDER,
    cast_to_strings,
    cast_to_log_types,
    build_class_results,
    get_latest_weekly_records,
)
from courseline.plans.class_log import run_daily
from courseline.sources.class_index import ClassIndex
from courseline.sources.scratch import Scratch, stage
from courseline.sources.tables import Source
from courseline.sources.warehouse import Warehouse, WarehouseTable, finish_dates


def rebuild_results(logs: DataFrame, results: WarehouseTable) -> None:
    """Rebuild the table so that it contains exactly the weekly results of `logs`."""
    if results.read().isEmpty():
        results.append(
            build_class_results(
                logs.repartition(compute_task_count_for_frames(logs), *WEEKLY_KEY)
            )
        )
    else:
        _replace_records(results, cast_to_log_types(results.read()), logs)


def refresh_results(
    log: WarehouseTable, results: WarehouseTable, run_date: RunDate = None
) -> None:
    """Recompute the results for classes that have log rows in the run date's partition.

    A class whose end date changed also has rows under other finish dates, which are included. Each
    table's class index identifies those partitions, so no others are read.
    """
    class_ids = (
        log.read([parse_run_date(run_date).isoformat()]).select("class_id").distinct()
    )
    stored, logs = (
        salted_join(df, class_ids, ["class_id"], "left_semi")
        for df in (
            cast_to_log_types(
                results.read(ClassIndex(results).finish_dates(class_ids))
            ),
            log.read(ClassIndex(log).finish_dates(class_ids)),
        )
    )
    _replace_records(results, stored, logs)
    ClassIndex(results).catch_up()


def restate_results(logs: DataFrame, results: WarehouseTable) -> DataFrame:
    """Rebuild the results and return the 'added', 'removed' and 'revised' records as strings."""
    changes = stage(_find_changed_records(cast_to_log_types(results.read()), logs))
    _apply_changes(results, changes)
    change_report = changes.selectExpr(
        *WEEKLY_KEY,
        "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'revised')) AS outcome",
        "old.date AS old_date",
        "old.value AS old_value",
        "new.date AS new_date",
        "new.value AS new_value",
    )
    return cast_to_strings(change_report)


def merge_late_rows(results: WarehouseTable, late_rows: DataFrame) -> DataFrame:
    """Upsert late-arriving log rows that add a new week or supersede a week's stored record.

    Returns the key of every changed record, with an `outcome` of 'inserted' or 'updated'.
    """
    old, new = F.col("old"), F.col("new")
    stored = _read_results_in_range(results, *_get_class_id_range(late_rows))
    changes = stage(
        _join_old_and_new(stored, late_rows, "right").filter(old.isNull() | (new > old))
    )
    _apply_changes(results, changes)
    outcome = F.when(old.isNull(), "inserted").otherwise("updated")
    return changes.select(*WEEKLY_KEY, outcome.alias("outcome"))


def run_nightly(source: Source, warehouse: Warehouse, run_date: RunDate = None) -> None:
    """Load the log for a run date (YYYYMMDD, default yesterday) and refresh the affected results."""
    parsed_date = parse_run_date(run_date)
    run_daily(source, warehouse.log, warehouse.rejects, parsed_date)
    refresh_results(warehouse.log, warehouse.results, parsed_date)


def _get_class_id_range(logs: DataFrame) -> tuple[int | None, int | None]:
    return tuple(logs.selectExpr("min(class_id)", "max(class_id)").first())


def _read_results_in_range(
    results: WarehouseTable, min_id: int | None, max_id: int | None
) -> DataFrame:
    """Read the stored records in a class ID range, cast to the log's column types.

    A filter on the cast ID cannot be pushed down. IDs of equal length sort the same way as strings
    and as numbers, so in that case a string filter is added to enable predicate pushdown.
    """
    stored = results.read()
    min_id_str = str(min_id)
    max_id_str = str(max_id)
    if min_id_str.isdigit() and len(min_id_str) == len(max_id_str):
        stored = stored.filter(F.col("class_id").between(min_id_str, max_id_str))
    return cast_to_log_types(stored).filter(F.col("class_id").between(min_id, max_id))


def _join_old_and_new(stored: DataFrame, logs: DataFrame, how: str) -> DataFrame:
    """Join each week's stored record (`old`) and latest log row (`new`) as comparable structs."""
    record = F.struct(*WEEKLY_ORDER)
    old = stored.select(*WEEKLY_KEY, record.alias("old"))
    logs = logs.repartition(compute_task_count_for_frames(stored, logs), *WEEKLY_KEY)
    return old.join(
        get_latest_weekly_records(logs).select(*WEEKLY_KEY, record.alias("new")),
        WEEKLY_KEY,
        how,
    )


def _find_changed_records(stored: DataFrame, logs: DataFrame) -> DataFrame:
    return _join_old_and_new(stored, logs, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def _replace_records(
    results: WarehouseTable, stored: DataFrame, logs: DataFrame
) -> None:
    """Replace the `stored` subset of the table with the results computed from `logs`."""
    with Scratch(results.spark) as scratch:
        _apply_changes(results, scratch.stage(_find_changed_records(stored, logs)))


def _apply_changes(results: WarehouseTable, changes: DataFrame) -> None:
    """Replace `old` records with `new` ones. A null `old` is an insert and a null `new` a delete."""
    old_and_new_dates = F.array_compact(F.array("old.finished_at", "new.finished_at"))
    affected_dates = finish_dates(
        changes.select(F.explode(old_and_new_dates).alias("finished_at"))
    )
    # Force a sort-merge join: the keys compress so well that Spark would broadcast millions of them.
    unchanged = results.read(affected_dates).join(
        cast_to_strings(changes.select(*WEEKLY_KEY)).hint("merge"),
        WEEKLY_KEY,
        "left_anti",
    )
    upserts = cast_to_strings(
        changes.filter(F.col("new").isNotNull()).select(*WEEKLY_KEY, "new.*")
    )
    results.replace_partitions(unchanged.unionByName(upserts), affected_dates)
