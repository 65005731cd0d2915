"""Integration tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from courseline import duckdb_sql
from courseline.llm import queries, staging
from courseline.llm.__main__ import main
from courseline.llm.simhash import fingerprint
from courseline.sources.scratch import Scratch
from tests.comparing import assert_same_table, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture
def data_dir(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.embedding_near_duplicates,
        queries.nearest_vectors,
    ],
)
def test_query_matches_duckdb_reference(spark, data_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(
        duckdb_sql.build_statement(query.__name__)
    ).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_license_and_pii_reports_run_no_python_on_executors(
    spark, tmp_path, monkeypatch
):
    plans, original_stage = [], Scratch.stage
    monkeypatch.setattr(
        Scratch,
        "stage",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_stage(scratch, df),
    )
    # The addresses and password are synthetic test data.
    text = "10.0.0.1 é jo@mail.test password=hunter22 CC BY-NC. All rights reserved"
    docs_df = spark.sql("SELECT 1L AS doc_id, ? AS text", [text])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    spans_df = queries.personal_data_spans(spark, str(tmp_path))
    labels_df = queries.license_labels(spark, str(tmp_path))

    high_confidence_spans = "email:11:23,ip:0:8"
    digest = hashlib.sha256(high_confidence_spans.encode()).hexdigest()
    assert spans_df.collect() == [
        (1, 1, 1, 0, 0, digest, f"{high_confidence_spans},secret:33:41")
    ]
    assert labels_df.collect() == [
        (1, 16, 2, 10, 13, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0)
    ]
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        "".join([*plans, get_physical_plan(spans_df), get_physical_plan(labels_df)]),
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    chunks = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    tables = [pq.read_table(f"{data_dir}/documents.parquet")]
    tables += [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.names == tables[0].schema.names for table in tables)
    raw, non_toxic, deduplicated, masked, mixed = (
        dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        for table in tables
    )
    for label in pq.read_table(f"{data_dir}/labels.parquet").to_pylist():
        assert (label["doc_id"] in non_toxic) != label["toxic"]
    assert (
        raw.keys()
        > non_toxic.keys()
        > deduplicated.keys()
        == masked.keys()
        > mixed.keys()
    )
    assert len({fingerprint(text.encode()) for text in deduplicated.values()}) == len(
        deduplicated
    )
    assert "@" in "".join(deduplicated.values()) and "@" not in "".join(masked.values())
    assert mixed.items() <= masked.items()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == sorted(mixed)
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, apply_stage):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "said twice", "web")] * 2 + [(None, "has no id", "web")]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")

    result_df = apply_stage(spark, docs_df, data_dir)

    if name == "packing":
        assert result_df.where("start = 0").count() == len(rows)
    else:
        expected = {"simhash_near_dedup": [7], "mixing": range(6, 10)}.get(
            name, [len(rows)]
        )
        assert (
            result_df.dtypes == docs_df.dtypes and len(result_df.collect()) in expected
        )
    assert apply_stage(spark, docs_df.limit(0), data_dir).isEmpty()


@pytest.mark.parametrize(
    "apply_stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_stage_returns_same_rows_and_metadata_above_broadcast_threshold(
    spark, data_dir, monkeypatch, apply_stage
):
    docs_df = queries.read_table(spark, data_dir, "documents")
    docs_df = docs_df.selectExpr("*", "map('lang', lang) AS metadata")

    def run_stage():
        return sorted(
            apply_stage(spark, docs_df, data_dir).collect(), key=lambda row: row.doc_id
        )

    broadcast_rows = run_stage()
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    assert run_stage() == broadcast_rows and 0 < len(broadcast_rows) < docs_df.count()


def test_cli_runs_query(spark, data_dir, tmp_path):
    main(["license_labels", "--data", data_dir, "--output", str(tmp_path / "labels")])
    assert len(pq.read_table(tmp_path / "labels")) == 200
