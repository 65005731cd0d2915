"""Course outcome models: final weight forecast, dropout risk and weight trajectory clustering."""

import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.functions.dates import COURSE_DAYS
from courseline.models.fitting import (
    clamp,
    fit_linear,
    fit_probability,
    train_test_label,
)
from courseline.operators.enrolments import ENROLMENT_KEY, select_class_details
from courseline.operators.series import get_daily_weights, median_weight
from courseline.sources.scratch import stage

# Classes that start on or after this day are held out for testing.
FIRST_TEST_START = datetime.date(2024, 1, 1)

# Maximum plausible weekly weight change, in percent. Anything larger is a measurement error.
_MAX_WEEKLY_CHANGE = 3.0

_EARLY_DAYS = 14
_FIRST_DAY_OF_WEEK_SEVEN = 43

_FORTNIGHTS = {
    "pct_1": (1, 14),
    "pct_2": (15, 28),
    "pct_3": (29, 42),
    "pct_4": (43, 56),
}


def _percent_change(start_col: str, end_col: str, weeks: int) -> Column:
    limit = weeks * _MAX_WEEKLY_CHANGE
    return clamp(F.expr(f"100 * ({end_col} - {start_col}) / mid_weight"), -limit, limit)


def forecast_final_weight(
    logs: DataFrame,
    classes: DataFrame,
    first_test_start: datetime.date = FIRST_TEST_START,
) -> DataFrame:
    """Predict each enrolment's weight in week eight from its weights up to day 28.

    The remaining change is regressed on the changes since weeks one, two and three, which together
    distinguish steady loss from a plateau. A missing week two or three is interpolated.
    """
    per_enrolment = get_daily_weights(logs).groupBy(*ENROLMENT_KEY)
    weekly_weights = per_enrolment.agg(
        median_weight(0, 7).alias("week_1"),
        median_weight(8, 14).alias("week_2"),
        median_weight(15, 21).alias("week_3"),
        median_weight(22, 28).alias("mid_weight"),
        median_weight(50, 56).alias("final_weight"),
    )
    total_pct = _percent_change("week_1", "mid_weight", 3)
    features = {
        "since_week_1": total_pct,
        "since_week_2": F.coalesce(
            _percent_change("week_2", "mid_weight", 2), total_pct * 2 / 3
        ),
        "since_week_3": F.coalesce(
            _percent_change("week_3", "mid_weight", 1), total_pct / 3
        ),
    }
    features_df = stage(
        weekly_weights.join(select_class_details(classes), "class_id")
        .dropna(subset=["week_1", "mid_weight", "final_weight", "started_at"])
        .withColumns(
            {"split": train_test_label("started_at", first_test_start), **features}
        )
    )
    remaining_pct = _percent_change("mid_weight", "final_weight", 4)
    predicted_pct = fit_linear(
        features_df, list(features), remaining_pct, untrained=0.0
    )
    prediction = (F.col("mid_weight") * (1 + predicted_pct / 100)).alias(
        "predicted_weight"
    )
    return features_df.select(
        *ENROLMENT_KEY, "split", "mid_weight", "final_weight", prediction
    )


def predict_dropout(
    logs: DataFrame,
    classes: DataFrame,
    first_test_start: datetime.date = FIRST_TEST_START,
) -> DataFrame:
    """Predict the probability that a client logs nothing from week seven on.

    Features cover the first two weeks: days logged, days logged in the second week, and days since
    the last log. Logged days are encoded as a bitmask.
    """
    is_early = f"which_day BETWEEN 1 AND {_EARLY_DAYS}"
    features = {
        "early_days": F.expr("bit_count(days)"),
        "second_week_days": F.expr("bit_count(shiftright(days, 8))"),
        "silent_days": F.expr(f"{_EARLY_DAYS} + 1 - length(bin(days))"),
    }
    features_df = stage(
        logs.groupBy(*ENROLMENT_KEY)
        .agg(
            F.expr(
                f"bit_or(shiftleft(1, which_day)) FILTER (WHERE {is_early}) AS days"
            ),
            F.expr(f"max(which_day) < {_FIRST_DAY_OF_WEEK_SEVEN} AS dropped"),
        )
        .join(select_class_details(classes), "class_id")
        .filter(
            f"days IS NOT NULL AND datediff(finished_at, started_at) >= {COURSE_DAYS}"
        )
        .withColumns(
            {"split": train_test_label("started_at", first_test_start), **features}
        )
    )
    risk = fit_probability(features_df, list(features), F.col("dropped"))
    return features_df.select(
        *ENROLMENT_KEY, "split", "early_days", "dropped", risk.alias("risk")
    )


def cluster_trajectories(
    logs: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster enrolments by their median weight in each fortnight, as a percentage of baseline.

    K-means clusters are ordered by last-fortnight weight, so cluster 0 has the largest loss.
    """
    baseline = F.expr("max(weight) FILTER (WHERE which_day = 0)")
    percentages = (
        clamp(100 * median_weight(*day_range) / baseline, 80.0, 120.0).alias(name)
        for name, day_range in _FORTNIGHTS.items()
    )
    curves = stage(
        get_daily_weights(logs).groupBy(*ENROLMENT_KEY).agg(*percentages).dropna()
    )
    # Fewer than two distinct curves leave nothing to fit, and MLlib fails on a single centroid.
    if len(curves.select(*_FORTNIGHTS).distinct().take(2)) < 2:
        return curves.withColumn("cluster", F.lit(0))
    assembler = VectorAssembler(inputCols=list(_FORTNIGHTS), outputCol="features")
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.02).fit(
        assembler.transform(curves)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    centroids.sort(key=lambda centroid: centroid[::-1])
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {coord}D, 2)" for name, coord in zip(_FORTNIGHTS, centroid)
        )
        for centroid in centroids
    )
    return curves.withColumn("distances", F.expr(f"array({distances_sql})")).selectExpr(
        *curves.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
    )
