"""Export numeric log data for analysts, without ids, reading dates, free text or small cohorts."""

import hashlib
import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseline.functions.values import numeric_value
from courseline.operators.skew import salted_join
from courseline.sources.scratch import Scratch

logger = logging.getLogger(__name__)

MIN_CLIENTS = 5

_COHORT_KEY = ["program_id", "start_quarter", "key"]
_HASH_BLOCK_BYTES = 64


@dataclass(frozen=True)
class ExclusionCounts:
    """Counts of distinct log rows excluded from an export, by reason."""

    non_numeric: int
    withheld: int


def export_log(
    logs: DataFrame, output_path: str, secret: bytes, min_clients: int = MIN_CLIENTS
) -> ExclusionCounts:
    """Write a log's distinct numeric readings to a new directory and return the exclusion counts.

    `subject` is a pseudonym for the client, and `enrolment` for the client in one class. Both are
    stable across exports with the same secret and cannot be derived from the ids without it.
    A *cohort* is a program's readings of one metric from the classes that start in one quarter.
    Cohorts with fewer than `min_clients` clients are suppressed to prevent re-identification.
    """
    key_pads = _build_hmac_key_pads(logs.sparkSession, secret)
    with Scratch(logs.sparkSession) as scratch:
        readings = scratch.stage(
            logs.distinct()
            .withColumn("start_quarter", F.trunc("started_at", "quarter"))
            .withColumn("value", numeric_value(F.col("value")))
            .groupBy(
                *_COHORT_KEY, "class_id", "client_id", "which_day", "source", "value"
            )
            .count()
        )
        numeric_readings = readings.filter("value IS NOT NULL")
        small_cohorts = scratch.stage(
            numeric_readings.groupBy(*_COHORT_KEY)
            .agg(
                F.count_distinct("client_id").alias("clients"),
                F.sum("count").alias("count"),
            )
            .filter(F.col("clients") < min_clients)
        )
        salted_join(numeric_readings, small_cohorts, _COHORT_KEY, "left_anti").select(
            _pseudonymise(key_pads, "subject", "client_id"),
            _pseudonymise(key_pads, "enrolment", "class_id", "client_id"),
            *_COHORT_KEY,
            "which_day",
            "source",
            "value",
        ).sortWithinPartitions("subject", "enrolment").write.parquet(output_path)
        exclusions = ExclusionCounts(
            _sum_counts(readings.filter("value IS NULL")), _sum_counts(small_cohorts)
        )
    logger.info("exported to %s; rows not shown: %s", output_path, exclusions)
    return exclusions


def _build_hmac_key_pads(spark: SparkSession, secret: bytes) -> Column:
    """Build the inner and outer padded keys for HMAC (RFC 2104).

    They are passed as data because literals would leak into query plans and event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret).digest() if len(secret) > _HASH_BLOCK_BYTES else secret
    key = key.ljust(_HASH_BLOCK_BYTES, b"\0")
    key_pads = [bytes(byte ^ mask for byte in key) for mask in (0x36, 0x5C)]
    return spark.createDataFrame(pa.table({"pads": [key_pads]})).scalar()


def _pseudonymise(key_pads: Column, output_col: str, *id_cols: str) -> Column:
    """Compute HMAC-SHA256 of the ids, prefixed with `output_col` for domain separation."""
    message = F.concat_ws(":", F.lit(output_col), *id_cols).cast("binary")
    inner_hash = F.unhex(F.sha2(F.concat(key_pads[0], message), 256))
    return F.sha2(F.concat(key_pads[1], inner_hash), 256).alias(output_col)


def _sum_counts(df: DataFrame) -> int:
    return df.agg(F.sum("count")).first()[0] or 0
