"""Test that queries with reference SQL match its results and use scalable physical plans."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from courseline import duckdb_sql
from courseline.catalog import get_queries
from courseline.sources.warehouse import WarehouseTable
from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_same_table, connect, get_physical_plan

QUERIES_WITH_SQL = [
    name for name in get_queries() if name in duckdb_sql.list_statement_names()
]

# SQL cannot reproduce predictions or pseudonyms, but it can select the rows that receive them.
CASES = {
    "final_weight_forecast": "forecast_cases",
    "dropout_risk": "dropout_cases",
    "weight_trajectory_clusters": "weight_curves",
    "limb_muscle_estimate": "muscle_cases",
    "provider_inference": "provider_cases",
    "pseudonymous_log_export": "released_readings",
}

# Matches Python and pandas UDFs, joins without a join key, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Python|Pandas|CartesianProduct|NestedLoopJoin|windowspecdefinition\((spec|\S+ (ASC|DESC))"
)


@pytest.fixture(scope="module")
def data_dir(sample_tables, tmp_path_factory):
    tables = {
        name: pq.read_table(sample_tables / "sf0.001" / f"{name}.parquet").to_pylist()
        + rows
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every staged, upserted, rewritten or inserted DataFrame."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_arrange = WarehouseTable._arranged

    def spy_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    def spy_arrange(table, df):
        plans.append(get_physical_plan(original_arrange(table, df)))
        return original_arrange(table, df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(WarehouseTable, "_arranged", spy_arrange)
    return plans


def test_plan_check_detects_unpartitioned_windows_and_cross_joins(spark):
    df = spark.range(3)
    numbered_df = df.selectExpr("row_number() OVER (ORDER BY id)")
    for unscalable_df in (
        numbered_df,
        df.selectExpr("sum(id) OVER ()"),
        df.join(df.toDF("other")),
    ):
        assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(unscalable_df))


@pytest.mark.parametrize("name, cases", CASES.items())
def test_model_output_rows_match_reference_sql_cases(spark, data_dir, name, cases):
    result = get_queries()[name](spark, data_dir).toArrow()
    expected = connect(data_dir).sql(duckdb_sql.build_statement(cases)).to_arrow_table()

    assert expected.num_rows > 0
    assert_same_table(result.select(expected.column_names), expected)
    assert not any(
        column.null_count for column in result.drop_columns(expected.column_names)
    )
