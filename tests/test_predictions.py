"""Test predictive models for accuracy on held-out data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courseline.catalog import get_queries
from courseline.models import course, queries
from courseline.sources.tables import scan_sources
from tests.building import START, a_class, document, entry, log_row, write_tables


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return str(sample_tables / "sf0.01")


def index_by_enrolment(df):
    return df.toArrow().to_pandas().set_index(["class_id", "client_id"]).sort_index()


def is_held_out(pdf):
    return F.col("class_id").isin(
        list({int(ids[0]) for ids in pdf.index[pdf.split == "test"]})
    )


def test_weight_forecast_beats_mid_course_baseline_without_leakage(spark, data_dir):
    logs_df, classes_df = scan_sources(spark, data_dir, "class_logs", "classes")
    pdf = index_by_enrolment(course.forecast_final_weight(logs_df, classes_df))
    test_pdf = pdf[pdf.split == "test"]
    mae = (test_pdf.predicted_weight - test_pdf.final_weight).abs().mean()
    assert mae <= 0.85 * (test_pdf.mid_weight - test_pdf.final_weight).abs().mean()

    is_test_outcome = is_held_out(pdf) & (F.col("which_day") > 28)
    altered_df = logs_df.withColumn(
        "value", F.when(is_test_outcome, "250").otherwise(F.col("value"))
    )
    rerun_pdf = index_by_enrolment(course.forecast_final_weight(altered_df, classes_df))
    np.testing.assert_allclose(
        rerun_pdf.predicted_weight[pdf.index], pdf.predicted_weight
    )


def test_dropout_risk_meets_auc_threshold_without_leakage(spark, data_dir):
    logs_df, classes_df = scan_sources(spark, data_dir, "class_logs", "classes")
    pdf = index_by_enrolment(course.predict_dropout(logs_df, classes_df))
    test_pdf = pdf[pdf.split == "test"]
    margins = np.subtract.outer(
        test_pdf.risk[test_pdf.dropped].values, test_pdf.risk[~test_pdf.dropped].values
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75
    assert pdf.risk.between(0, 1).all()

    logged_days = (
        index_by_enrolment(logs_df)
        .groupby(["class_id", "client_id"])
        .which_day.agg(set)[pdf.index]
    )
    assert list(pdf.early_days) == [
        len(days & set(range(1, 15))) for days in logged_days
    ]
    assert list(pdf.dropped) == [max(days) < 43 for days in logged_days]

    altered_df = logs_df.where(~is_held_out(pdf) | (F.col("which_day") <= 14))
    rerun_pdf = index_by_enrolment(course.predict_dropout(altered_df, classes_df))
    np.testing.assert_allclose(rerun_pdf.risk, pdf.risk)


def test_weight_curves_form_five_compact_clusters(spark, data_dir):
    pdf = index_by_enrolment(queries.weight_trajectory_clusters(spark, data_dir))
    curves = pdf.drop(columns="cluster").values
    centroids = pdf.groupby("cluster").mean()
    squared_distances = ((curves[:, None] - centroids.values) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.pct_4.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    inertia = squared_distances[np.arange(len(pdf)), pdf.cluster].sum()
    assert inertia <= 0.4 * ((curves - curves.mean(axis=0)) ** 2).sum()


def test_limb_muscle_estimate_beats_fixed_weight_ratio_baseline(spark, data_dir):
    pdf = queries.limb_muscle_estimate(spark, data_dir).toArrow().to_pandas()
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    baseline = test_pdf.weight * (train_pdf.limb_muscle / train_pdf.weight).mean()

    mae = (test_pdf.predicted_muscle - test_pdf.limb_muscle).abs().mean()
    assert mae <= 0.8 * (baseline - test_pdf.limb_muscle).abs().mean()
    assert list(pdf.split == "apply") == list(pdf.limb_muscle.isna())
    np.testing.assert_allclose(
        pdf.predicted_score, 100 * pdf.predicted_muscle / pdf.weight
    )


def test_infers_provider_from_documents(spark, data_dir):
    pdf = queries.provider_inference(spark, data_dir).toArrow().to_pandas()
    test_pdf = pdf[pdf.split == "test"]
    assert (test_pdf.predicted_source == test_pdf.source).mean() >= 0.95
    assert set(pdf.predicted_source) <= set(pdf.source[pdf.split == "train"])


@pytest.mark.parametrize("year, source", [(2023, 12), (2030, None)])
def test_predictions_are_finite_with_zero_or_one_training_example(
    spark, tmp_path, year, source
):
    date = START.replace(year=year)
    limb_keys = [
        f"{side}_{limb}_muscle" for side in ("left", "right") for limb in ("arm", "leg")
    ]
    readings = {"weight": 80, "body_fat": 30, **dict.fromkeys(limb_keys, 5)}
    conflicting_entries = [
        entry(date, key, value, client_id=12) for key in readings for value in (50, 51)
    ]
    data_dir = write_tables(
        tmp_path,
        classes=[a_class(started_at=date, finished_at=date.replace(year=year + 1))],
        class_logs=[*map(log_row, (0, 3, 25, 30, 55)), log_row(4, value="７０")],
        client_entries=[
            *(entry(date, *pair) for pair in readings.items()),
            entry(None),
            *conflicting_entries,
        ],
        measurements=[
            document(n, date, data) for n, data in enumerate(['{"a":1}', "{}", None])
        ],
    )

    def collect_single_row(query_name):
        (row,) = get_queries("models")[query_name](spark, data_dir).collect()
        return row

    assert collect_single_row("final_weight_forecast").predicted_weight == 80
    assert 0 <= collect_single_row("dropout_risk").risk <= 0.5
    assert collect_single_row("weight_trajectory_clusters").cluster == 0
    assert 20 <= collect_single_row("limb_muscle_estimate").predicted_score <= 30
    assert collect_single_row("provider_inference").predicted_source == source
