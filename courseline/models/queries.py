"""Entry points that fit and apply each model on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from courseline.models import course, devices
from courseline.models.dietitians import estimate_adjusted_effects
from courseline.models.metric_names import match_names
from courseline.models.ranges import compute_sigma_clipped_ranges
from courseline.models.shared_accounts import split_accounts
from courseline.operators.documents import as_documents
from courseline.sources.tables import scan_source, scan_sources


def final_weight_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each client's week-eight weight from the data available at mid-course."""
    return course.forecast_final_weight(
        *scan_sources(spark, data_dir, "class_logs", "classes")
    )


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the first two weeks how likely each client is to stop logging by week seven."""
    return course.predict_dropout(
        *scan_sources(spark, data_dir, "class_logs", "classes")
    )


def weight_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients by the shape of their eight-week weight trajectory."""
    return course.cluster_trajectories(scan_source(spark, data_dir, "class_logs"))


def dietitian_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate client weight loss per dietitian, adjusted for program mix and small caseloads."""
    return estimate_adjusted_effects(
        *scan_sources(spark, data_dir, "class_logs", "classes")
    )


def device_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bias of each source's scale relative to the clinic scanner."""
    return devices.estimate_scale_biases(scan_source(spark, data_dir, "client_entries"))


def limb_muscle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate limb muscle from weight and body fat, so clients with basic scales get a score."""
    return devices.estimate_limb_muscle(scan_source(spark, data_dir, "client_entries"))


def provider_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the source of documents with an unknown provider from their content."""
    return devices.infer_providers(
        as_documents(scan_source(spark, data_dir, "measurements"))
    )


def metric_plausible_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a plausible range for each numeric metric by iterative sigma clipping."""
    return compute_sigma_clipped_ranges(scan_source(spark, data_dir, "client_entries"))


def metric_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a canonical name for each metric across providers, spellings and languages."""
    entries, measurements = scan_sources(
        spark, data_dir, "client_entries", "measurements"
    )
    return match_names(entries, as_documents(measurements))


def shared_account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to a person on its account, or report why it is unassigned."""
    entries, measurements = scan_sources(
        spark, data_dir, "client_entries", "measurements"
    )
    return split_accounts(entries, as_documents(measurements))
