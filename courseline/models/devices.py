"""Models for device data: estimate scale bias, impute limb muscle and infer unknown providers."""

import datetime

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from courseline.functions import json_fields, metrics
from courseline.models.fitting import (
    clamp,
    fit_linear,
    train_test_label,
    filter_training_rows,
)
from courseline.operators.documents import with_parsed_fields
from courseline.operators.series import filter_positive_entries
from courseline.sources.scratch import stage

# Readings and documents dated on or after this day are held out for testing.
FIRST_TEST_DAY = datetime.date(2025, 1, 1)

_SOURCES = range(len(metrics.PROVIDER_CODES))

# Plausible range and typical value of limb muscle as a percentage of body weight.
_VALID_SCORE_RANGE = (5.0, 60.0)
_TYPICAL_SCORE = 28.0

_FEATURE_BUCKETS = 1 << 14


def estimate_scale_biases(entries: DataFrame, max_spread_kg: int = 3) -> DataFrame:
    """Estimate each source's weight bias relative to the clinic scanner by least squares.

    Each observation is modelled as a client-day fixed effect plus a source bias. Subtracting each
    day's mean removes the fixed effects, so days with the same set of sources can be aggregated.
    With 14 sources that leaves fewer than 2^14 rows, regardless of input size.
    """
    means_sql = ", ".join(
        f"avg(weight) FILTER (WHERE source = {source})" for source in _SOURCES
    )
    deviations_sql = ", ".join(
        f"sum(observed[{source}] - level)" for source in _SOURCES
    )
    source_sets = stage(
        filter_positive_entries(entries)
        .filter((F.col("key") == metrics.WEIGHT) & F.col("source").isin(*_SOURCES))
        .filter(F.col("number_value").between(*metrics.PLAUSIBLE_WEIGHT))
        .selectExpr(
            "client_id",
            "date",
            "source",
            "CAST(number_value AS DECIMAL(21, 18)) AS exact",
        )
        .distinct()
        .withColumn("weight", F.expr("double(exact)"))
        .groupBy("client_id", "date")
        .agg(
            F.expr("bit_or(shiftleft(1, source)) AS sources"),
            F.expr("max(exact) - min(exact) AS spread"),
            F.expr(f"array({means_sql}) AS observed"),
        )
        .filter(f"bit_count(sources) > 1 AND spread <= {max_spread_kg}")
        .withColumn(
            "total", F.expr("aggregate(array_compact(observed), 0D, (a, b) -> a + b)")
        )
        .withColumn("level", F.expr("total / bit_count(sources)"))
        .groupBy("sources")
        .agg(F.expr("count(*) AS days"), F.expr(f"array({deviations_sql}) AS excesses"))
    )
    biases = F.lit(_solve_biases(source_sets.collect())).cast("array<double>")
    return (
        source_sets.selectExpr("days", "posexplode(excesses) AS (source, excess)")
        .filter("excess IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("days").alias("day_count"))
        .withColumn("bias", F.get(biases, "source"))
    )


def _solve_biases(source_sets: list[Row]) -> list[float | None]:
    """Solve the normal equations for sources connected to the clinic scanner by shared days."""
    num_sources = len(_SOURCES)
    normal_matrix = np.zeros((num_sources, num_sources))
    rhs = np.zeros(num_sources)
    for row in source_sets:
        present = np.array([value is not None for value in row.excesses], dtype=float)
        normal_matrix += row.days * (
            np.diag(present) - np.outer(present, present) / present.sum()
        )
        rhs += [value or 0.0 for value in row.excesses]
    connected = np.linalg.matrix_power(normal_matrix != 0, num_sources)[
        metrics.CLINIC_SCANNER
    ]
    unknowns = [
        source
        for source in _SOURCES
        if connected[source] and source != metrics.CLINIC_SCANNER
    ]
    solution = np.linalg.solve(
        normal_matrix[np.ix_(unknowns, unknowns)], rhs[unknowns]
    ).tolist()
    biases = {metrics.CLINIC_SCANNER: 0.0, **dict(zip(unknowns, solution))}
    return [biases.get(source) for source in _SOURCES]


def estimate_limb_muscle(
    entries: DataFrame, first_test_day: datetime.date = FIRST_TEST_DAY
) -> DataFrame:
    """Estimate limb muscle and its score for every client-day with weight and body fat readings.

    The model predicts the score and is trained on days when all four limbs were measured.
    """
    metric_keys = (metrics.WEIGHT, "body_fat", *metrics.LIMB_MUSCLES)
    split = F.when(F.isnull("limb_muscle"), "apply").otherwise(
        train_test_label("date", first_test_day)
    )
    daily_df = stage(
        filter_positive_entries(entries)
        .filter(F.col("key").isin(*metric_keys))
        .groupBy("client_id", "date")
        .agg(*map(_unanimous_value, metric_keys))
        .filter(
            F.col("weight").between(*metrics.PLAUSIBLE_WEIGHT)
            & (F.col("body_fat") < 100)
        )
        .withColumns({name: F.expr(f"double({name})") for name in metric_keys})
        .withColumn("limb_muscle", F.expr(" + ".join(metrics.LIMB_MUSCLES)))
        .select(
            "client_id",
            "date",
            split.alias("split"),
            "weight",
            "body_fat",
            "limb_muscle",
        )
    )
    measured_score = F.expr("100 * limb_muscle / weight")
    label = F.when(measured_score.between(*_VALID_SCORE_RANGE), measured_score)
    prediction = fit_linear(
        daily_df, ["weight", "body_fat"], label, untrained=_TYPICAL_SCORE
    )
    score = clamp(prediction, *_VALID_SCORE_RANGE)
    return daily_df.withColumns(
        {"predicted_muscle": score * F.col("weight") / 100, "predicted_score": score}
    )


def _unanimous_value(metric: str) -> Column:
    """Aggregate to the metric's value if all of its entries agree, or null otherwise."""
    value_sql = f"if(key = '{metric}', number_value, NULL)"
    return F.expr(
        f"if(min({value_sql}) = max({value_sql}), max({value_sql}), NULL) AS {metric}"
    )


def infer_providers(
    documents: DataFrame, first_test_day: datetime.date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict each document's source from its schema and formatting with Bernoulli naive Bayes.

    Features are the field names and JSON types, plus the whitespace around the first field. The
    model also treats missing fields as evidence, which distinguishes a basic scale from a scanner.
    """
    field_tokens = F.transform(
        "fields",
        lambda field: F.concat(json_fields.field_type(field["value"]), field["key"]),
    )
    layout = F.regexp_replace("data", r"(?s)\A\s*\{(\s?)[^:]*:(\s?).*", "{$1:$2")
    is_unknown = F.col("source") == metrics.UNKNOWN_SOURCE
    features_df = stage(
        with_parsed_fields(documents.withColumn("layout", layout))
        .withColumn("source", metrics.provider_code(F.col("provider")))
        .select(
            "measurement_id",
            "source",
            F.when(is_unknown, "apply")
            .otherwise(train_test_label("date", first_test_day))
            .alias("split"),
            F.concat(field_tokens, F.array("layout")).alias("traits"),
        )
    ).filter("size(traits) > 1")
    base_cols = ["measurement_id", "source", "split"]

    train_df = stage(
        filter_training_rows(features_df).groupBy("source", "traits").count()
    )
    sources = sorted(
        source for (source,) in train_df.select("source").distinct().collect()
    )
    if not sources:
        return features_df.select(
            *base_cols, F.lit(None).cast("int").alias("predicted_source")
        )
    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_FEATURE_BUCKETS,
        binary=True,
    )
    labelled_df = train_df.withColumn(
        "label", F.array_position(F.lit(sources), F.col("source")) - 1
    )
    estimator = NaiveBayes(
        modelType="bernoulli", weightCol="count", smoothing=1 / _FEATURE_BUCKETS
    )
    predictions = estimator.fit(hasher.transform(labelled_df)).transform(
        hasher.transform(features_df)
    )
    predicted_source = F.get(F.lit(sources), F.col("prediction").cast("int"))
    return predictions.select(*base_cols, predicted_source.alias("predicted_source"))
