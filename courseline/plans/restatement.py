"""Reconcile a stored log with its sources and propagate corrections to the weekly results."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.dates import RunDate, parse_run_date
from courseline.operators.enrolments import ENROLMENT_KEY
from courseline.operators.log_rows import split_rejects
from courseline.operators.scores import with_scores
from courseline.operators.spreading import compute_task_count_for_frames
from courseline.plans.class_log import log_candidates
from courseline.plans.inputs import history_inputs
from courseline.plans.weekly_results import restate_results
from courseline.schemas import CLASS_LOGS, LOG_COLUMNS
from courseline.sources.scratch import Scratch
from courseline.sources.tables import Source
from courseline.sources.warehouse import Warehouse, finish_dates, filter_new_rows

_SERIES_DAY_KEY = [*ENROLMENT_KEY, "key", "which_day"]


def restate_log(
    source: Source, warehouse: Warehouse, retention_start: RunDate
) -> DataFrame:
    """Reconcile the log with its current sources and return the weekly records that changed.

    The sources retain readings from `retention_start` onwards. Stored rows dated earlier, or from
    classes that ended earlier, cannot be verified and are preserved. Rows are archived before
    deletion and the results are compared with the updated log, so a job that fails at any step can
    be completed by rerunning it. Only finish date partitions that differ are rewritten.
    """
    log = warehouse.log
    with Scratch(warehouse.spark) as scratch:
        accepted, _ = split_rejects(
            log_candidates(history_inputs(source, scratch), scratch)
        )
        rebuilt = scratch.stage(with_scores(accepted))
        discrepancies = scratch.stage(
            find_discrepancies(log.read(), rebuilt, parse_run_date(retention_start))
        )
        withdrawn = discrepancies.filter("status != 'missing'")
        affected_dates = finish_dates(withdrawn)
        warehouse.withdrawn.append_new(withdrawn, affected_dates)
        log.replace_partitions(
            filter_new_rows(log.read(affected_dates), withdrawn, CLASS_LOGS),
            affected_dates,
        )
        log.append_new(discrepancies.filter("status = 'missing'"))
    return restate_results(log.read(), warehouse.results)


def find_discrepancies(
    stored: DataFrame, rebuilt: DataFrame, retention_start: datetime.date
) -> DataFrame:
    """Return rows present in only one of the two logs, each with a `status`.

    A row only in `rebuilt` is 'missing'. A row only in `stored` is 'outdated' if the sources yield
    another row for the same enrolment, metric and course day, and 'unsupported' otherwise.
    Both logs are shuffled once on that key, and partitions that cannot differ are pruned.
    """
    finished_at = F.col("finished_at")
    is_rebuilt = F.col("is_rebuilt")
    rebuilt_dates = [F.lit(day).cast("date") for day in finish_dates(rebuilt)]
    stored_in_scope = stored.filter(
        (finished_at >= retention_start) | finished_at.isin(rebuilt_dates)
    )
    combined = stored_in_scope.selectExpr(
        *LOG_COLUMNS, "true AS is_stored"
    ).unionByName(rebuilt.selectExpr(*LOG_COLUMNS, "false AS is_stored"))
    is_verifiable = (F.col("date") >= retention_start) & (
        finished_at >= retention_start
    )
    has_replacement = F.max(is_rebuilt).over(Window.partitionBy(*_SERIES_DAY_KEY))
    status = F.when(~F.col("is_stored"), "missing").when(
        is_verifiable & ~is_rebuilt,
        F.when(has_replacement, "outdated").otherwise("unsupported"),
    )
    return (
        combined.repartition(compute_task_count_for_frames(combined), *_SERIES_DAY_KEY)
        .groupBy(*LOG_COLUMNS)
        .agg(
            F.expr("max(is_stored) AS is_stored"),
            F.expr("NOT min(is_stored) AS is_rebuilt"),
        )
        .select(*LOG_COLUMNS, status.alias("status"))
        .filter("status IS NOT NULL")
    )
