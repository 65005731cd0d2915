"""Referential integrity checks for the source tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.operators.documents import DOCUMENT_JOIN_KEY
from courseline.operators.enrolments import ENROLMENT_KEY, key_by_enrolment
from courseline.sources.tables import Source


def build_integrity_report(source: Source) -> DataFrame:
    """Count checked rows and violations per integrity rule, including duplicate rows."""
    orders, measurements = source.tables("class_orders", "measurements")
    reports = [
        _check_foreign_key(
            "order_class",
            orders.selectExpr("group_class_id AS id"),
            source.table("classes").select("id"),
        ),
        _check_foreign_key(
            "leave_order",
            key_by_enrolment(source.table("service_leaves")).select(*ENROLMENT_KEY),
            key_by_enrolment(orders).select(*ENROLMENT_KEY),
        ),
        _check_entry_rules(source.table("client_entries"), measurements),
        _check_foreign_key(
            "document_client",
            measurements.selectExpr("member_id AS client_id"),
            orders.select("client_id"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _check_foreign_key(
    rule: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Count foreign key violations, reducing both sides to distinct keys to avoid join skew."""
    key_counts = child_df.dropna().groupBy(*child_df.columns).count()
    parent_keys = parent_df.distinct().withColumn("found", F.lit(True))
    return _count_violations(
        key_counts.join(parent_keys, child_df.columns, "left"),
        {rule: ("true", "found")},
    )


def _check_entry_rules(entries: DataFrame, measurements: DataFrame) -> DataFrame:
    key_counts = (
        entries.filter("measurement_id IS NOT NULL").groupBy(*DOCUMENT_JOIN_KEY).count()
    )
    documents = measurements.selectExpr(
        "id AS measurement_id", "member_id", "date AS document_date", "true AS found"
    )
    rules = {
        "entry_document": ("true", "found"),
        "entry_client": ("found", "client_id = member_id"),
        "entry_date": ("found", "date = document_date"),
    }
    return _count_violations(
        key_counts.join(documents, "measurement_id", "left"), rules
    )


def _count_violations(
    key_counts: DataFrame, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return one row of counts per (row_filter, constraint) rule. A null constraint result fails."""
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE {row_filter}), 0) AS checked_rows"
            ),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE {row_filter} AND ({constraint}) IS NOT TRUE), 0)"
            ).alias("broken_rows"),
        )
        for rule, (row_filter, constraint) in rules.items()
    ]
    return key_counts.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )
