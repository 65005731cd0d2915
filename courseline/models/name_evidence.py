"""Value-based evidence that two names refer to the same metric.

Candidate generation covers every pair whose evidence could be statistically significant. Equi-joins
find names that enough clients use in the same months, and names with similar distributions. Cost
scales with the pairs of frequent names that co-occur in a client-month, not with all name pairs.
Pairs that cannot reach significance never match, but nearest neighbours by value are still compared
to provide suggestions for manual review.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseline.operators.skew import broadcast_or_salted_join, with_salts
from courseline.operators.spreading import (
    compute_task_count,
    compute_task_count_for_frames,
)
from courseline.sources.scratch import stage

PAIR_KEY = ["name", "matched_name"]

# Conversion factors: pounds, stones, catties and jin to kilograms; inches and feet to centimetres;
# kcal to kJ; mmol/L to mg/dL for glucose, cholesterol and triglycerides; and decimal prefixes.
UNIT_FACTORS = (
    0.45359,
    6.3503,
    0.6,
    0.5,
    2.54,
    30.48,
    4.184,
    18.016,
    38.67,
    88.57,
    10,
    100,
    1000,
)

# Gaps are normalised by the interquartile range, so they are unit-independent. Unrelated metrics of
# similar magnitude fall within _MAX_GAP for about _CHANCE_AGREEMENT_RATE of clients.
_MAX_GAP = 0.2
_CHANCE_AGREEMENT_RATE = 0.15
# A ratio matching no known unit must be almost constant, since many metrics scale with body size.
_MAX_UNKNOWN_UNIT_GAP = 0.02
# Percentiles may differ by device bias plus the sampling error of the less frequent name. They are
# weak evidence once sampling error dominates.
_MAX_BIAS = 0.05
_MAX_SAMPLING_ERROR = 0.09

_NUM_NEIGHBOURS = 3
# Self-join output is quadratic in bucket size, so even small buckets are salted.
_NAMES_PER_SALT = 100
_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
_CLIENT_MONTH_KEY = ["client_id", "month"]


def profile_names(occurrences: DataFrame) -> DataFrame:
    """Return usage counts and numeric distribution statistics for each name."""
    return (
        occurrences.groupBy("name")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("count_if(NOT is_field) AS entry_count"),
            F.expr("count_if(is_field) AS field_count"),
            F.expr("count(number) AS numbers"),
            F.expr("count(text) AS texts"),
            F.percentile_approx("number", list(_PERCENTILES), 1_000).alias(
                "percentiles"
            ),
        )
        .selectExpr(
            "*", "percentiles[2] AS median", "percentiles[3] - percentiles[1] AS spread"
        )
    )


def aggregate_monthly_values(occurrences: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate by name, client and month: median `level`, robust-scaled `standing` and `text`."""
    monthly = (
        occurrences.filter("client_id IS NOT NULL AND date IS NOT NULL")
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("name", "client_id", F.expr("trunc(date, 'month') AS month"))
        .agg(
            F.expr("percentile_approx(number, 0.5, 100) AS level"),
            F.expr("min(text) AS text"),
        )
    )
    return broadcast_or_salted_join(monthly, profiles, ["name"]).select(
        "name",
        "uses",
        *_CLIENT_MONTH_KEY,
        "level",
        F.expr("try_divide(level - median, spread) AS standing"),
        # Text in a mostly numeric metric is an error marker that unrelated metrics may share.
        F.expr("if(texts > numbers, text, NULL) AS text"),
    )


def generate_candidate_pairs(monthly: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return candidate name pairs, with the less frequent name first.

    Includes every pair that can reach significance, regardless of how small a fraction of their
    months overlap or how many other names lie between them by value.
    """
    return (
        _pair_by_shared_clients(monthly, profiles)
        .union(_pair_by_distribution(profiles))
        .union(_pair_by_nearest_value(monthly, profiles))
        .distinct()
    )


def _pair_by_shared_clients(monthly: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair names that co-occur for enough clients to be significant if all of them agree.

    Text values must be equal. Numeric values pair at any magnitude, since any factor may link them.
    """
    min_clients = math.ceil(
        _significance_threshold(profiles) / -math.log(_CHANCE_AGREEMENT_RATE)
    )

    def find_frequent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        client_counts = df.groupBy(*keys).agg(
            F.count_distinct("client_id").alias("clients")
        )
        return client_counts.filter(F.col("clients") >= min_clients).select(*keys)

    frequent_names = stage(find_frequent_keys(monthly, ["name"]))
    eligible = stage(
        broadcast_or_salted_join(monthly, frequent_names, ["name"], "left_semi")
    )
    text_pairs = _pair_within_buckets(
        eligible.filter("text IS NOT NULL"), [*_CLIENT_MONTH_KEY, "text"]
    )
    numeric_pairs = _pair_within_buckets(
        eligible.filter("level IS NOT NULL"), _CLIENT_MONTH_KEY
    )
    return find_frequent_keys(text_pairs.drop("text").union(numeric_pairs), PAIR_KEY)


def _pair_by_distribution(profiles: DataFrame) -> DataFrame:
    """Pair well-sampled names whose percentiles may match.

    The percentile gaps of a matching pair sum to less than the smaller IQR. The IQRs thus differ by
    less than a factor of two and the medians by less than one IQR, so the names share a bucket.
    """
    buckets = (
        profiles.filter(_is_well_sampled() & (F.col("spread") > 0))
        .withColumn("scale", F.expr("ceil(log2(spread))"))
        .withColumn("scale", F.expr("explode(array(scale, scale + 1))"))
        .withColumn("band", F.expr("floor(median / pow(2, scale))"))
        .withColumn("band", F.expr("explode(array(band, band + 1))"))
    )
    return _pair_within_buckets(buckets, ["scale", "band"]).select(*PAIR_KEY)


def _pair_by_nearest_value(monthly: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair nearest neighbours by value, as suggestions where data is too sparse for a match.

    `text` and `level` find identical values; `standing` finds the same values in different units.
    """
    client_pairs = (
        _pair_sorted_neighbours(
            monthly.filter("text IS NOT NULL"), [*_CLIENT_MONTH_KEY, "text"], "uses"
        )
        .union(
            _pair_sorted_neighbours(
                monthly.filter("level IS NOT NULL"), _CLIENT_MONTH_KEY, "level"
            )
        )
        .union(
            _pair_sorted_neighbours(
                monthly.filter("standing IS NOT NULL"), _CLIENT_MONTH_KEY, "standing"
            )
        )
    )
    # Put each name in two overlapping magnitude buckets. Also pair well-sampled names separately.
    buckets = (
        profiles.filter("numbers > 0")
        .withColumn("size", F.expr("floor(10 * asinh(median))"))
        .withColumn("band", F.expr("explode(array(size, size + 1))"))
        .withColumn(
            "tier",
            F.explode(F.array_distinct(F.array(F.lit(False), _is_well_sampled()))),
        )
    )
    return client_pairs.union(
        _pair_sorted_neighbours(buckets, ["band", "tier"], "median")
    )


def evaluate_value_evidence(
    pairs: DataFrame, monthly: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the pairs whose values agree, with `evidence`, `value_gap`, `factor` and `is_firm`.

    `is_firm` marks agreement that is significant after correcting for the number of names.
    """
    profiled_pairs = pairs.join(
        profiles.selectExpr("name", "struct(*) AS a"), "name"
    ).join(
        profiles.selectExpr("name AS matched_name", "struct(*) AS b"), "matched_name"
    )
    pair_spreads = stage(
        profiled_pairs.selectExpr(*PAIR_KEY, "least(a.spread, b.spread) AS spread")
    )
    threshold = F.lit(_significance_threshold(profiles))

    findings = F.array(
        _evaluate_agreement(
            "equal text", "equal_texts", "text_clients", F.lit(0.0), threshold
        ),
        _evaluate_agreement(
            "paired values", "close_levels", "number_clients", F.col("gap"), threshold
        ),
        _evaluate_constant_ratio(threshold),
        _evaluate_distribution_match(),
    )
    return (
        profiled_pairs.join(
            _compute_client_agreement(pair_spreads, monthly), PAIR_KEY, "left"
        )
        .select(*PAIR_KEY, F.array_compact(findings).alias("findings"))
        .selectExpr(
            *PAIR_KEY,
            "inline(slice(filter(findings, f -> f.is_firm) || findings, 1, 1))",
        )
    )


def _build_evidence_struct(
    evidence: str, is_match: Column, is_significant: Column, gap: Column, factor: Column
) -> Column:
    fields = dict(
        is_firm=is_significant, evidence=F.lit(evidence), value_gap=gap, factor=factor
    )
    return F.when(
        is_match, F.struct(*(field.alias(name) for name, field in fields.items()))
    )


def _evaluate_agreement(
    evidence: str, agreeing_col: str, total_col: str, gap: Column, threshold: Column
) -> Column:
    agreement_rate = F.try_divide(agreeing_col, total_col)
    is_significant = (
        F.col(total_col) * _significance_per_client(agreement_rate) >= threshold
    )
    return _build_evidence_struct(
        evidence, agreement_rate >= 0.5, is_significant, gap, F.lit(1.0)
    )


def _evaluate_constant_ratio(threshold: Column) -> Column:
    """Test for a constant ratio using its IQR across clients. Constant metrics give no evidence."""
    factor = F.expr("ratios[1]")
    is_informative = F.expr("ratios[0] > 0 AND a.spread * b.spread > 0")
    median_to_iqr = (
        F.expr(f"try_divide(abs({side}.median), {side}.spread)") for side in "ab"
    )
    dispersion = F.expr("try_divide(ratios[2] - ratios[0], 2 * ratios[1])")
    gap = dispersion * F.greatest(*median_to_iqr, F.lit(1))
    is_exact = gap <= _MAX_UNKNOWN_UNIT_GAP
    is_known_unit = F.exists(
        F.lit([float(unit) for unit in UNIT_FACTORS]),
        lambda unit: F.abs(F.abs(F.ln(factor)) - F.abs(F.ln(unit))) <= 0.02,
    )
    is_match = is_informative & (is_exact | (is_known_unit & (gap <= _MAX_GAP)))
    significance = F.col("number_clients") * _significance_per_client(
        F.when(is_exact, 1.0).otherwise(0.5)
    )
    return _build_evidence_struct(
        "constant ratio", is_match, significance >= threshold, gap, factor
    )


def _evaluate_distribution_match() -> Column:
    gaps = [
        F.expr(f"abs(a.percentiles[{i}] - b.percentiles[{i}])")
        for i in range(len(_PERCENTILES))
    ]
    gap = F.try_divide(sum(gaps) / len(gaps), F.least("a.spread", "b.spread"))
    sample_size = F.least("a.numbers", "b.numbers")
    tolerance = _MAX_BIAS + F.least(
        F.try_divide(F.lit(2), F.sqrt(sample_size)), F.lit(_MAX_GAP)
    )
    return _build_evidence_struct(
        "distribution", gap <= tolerance, _is_well_sampled(sample_size), gap, F.lit(1.0)
    )


def _pair_within_buckets(df: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Return all name pairs in each bucket, less frequent name first. Skewed buckets are salted.

    The self-join emits far more rows than it reads, so partitions are sized by output row count.
    """
    (pair_count,) = (
        df.groupBy(*bucket_keys).count().selectExpr("sum(count * count) DIV 2").first()
    )
    join_keys = [*bucket_keys, "_salt"]
    num_partitions = compute_task_count(df.sparkSession, pair_count or 0)
    left = df.selectExpr(*bucket_keys, "struct(uses, name) AS own")
    right = df.selectExpr(*bucket_keys, "struct(uses, name) AS other")
    salted_sides = with_salts(left, right, bucket_keys, left, _NAMES_PER_SALT)
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in salted_sides
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("own < other")
        .selectExpr("own.name AS name", "other.name AS matched_name", *bucket_keys)
    )


def _pair_sorted_neighbours(
    df: DataFrame, partition_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Pair each name with the next few in sort order, less frequent name first."""
    window = Window.partitionBy(*partition_keys).orderBy(order_col, "name")
    current = F.struct("uses", "name")
    neighbours = F.array(
        *(
            F.lead(current, offset).over(window)
            for offset in range(1, _NUM_NEIGHBOURS + 1)
        )
    )
    return (
        df.select(current.alias("own"), neighbours.alias("following"))
        .selectExpr("own", "explode(array_compact(following)) AS other")
        .selectExpr(
            "least(own, other).name AS name",
            "greatest(own, other).name AS matched_name",
        )
    )


def _compute_client_agreement(pairs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Count clients with values for both names in the same month and measure their agreement.

    Monthly values are repartitioned by client before the join to pairs. A self-pair exposes each
    matched name's value through a window, which avoids shuffling the larger join output.
    """
    self_pairs = pairs.selectExpr("matched_name AS name", "matched_name").distinct()
    all_pairs = pairs.unionByName(self_pairs, allowMissingColumns=True)
    num_partitions = compute_task_count_for_frames(
        broadcast_or_salted_join(monthly.select("name"), all_pairs, ["name"])
    )
    matched_value = F.first(
        F.expr("if(name = matched_name, struct(level, text), NULL)"), True
    )
    quartiles = F.percentile_approx("ratio", [0.25, 0.5, 0.75])
    return (
        broadcast_or_salted_join(
            monthly.repartition(num_partitions, "client_id"), all_pairs, ["name"]
        )
        .withColumn(
            "partner",
            matched_value.over(Window.partitionBy(*_CLIENT_MONTH_KEY, "matched_name")),
        )
        .filter("name != matched_name AND partner IS NOT NULL")
        .selectExpr(
            "*", "partner.level AS matched_level", "partner.text AS matched_text"
        )
        .groupBy(*PAIR_KEY, "spread", "client_id")
        .agg(
            F.expr("avg(abs(level - matched_level)) AS gap"),
            F.expr("avg(try_divide(level, matched_level)) AS ratio"),
            F.expr("avg(int(text = matched_text)) AS equal_share"),
        )
        .groupBy(*PAIR_KEY, "spread")
        .agg(
            F.expr("count(equal_share) AS text_clients"),
            F.expr("count_if(equal_share >= 0.5) AS equal_texts"),
            F.expr("count(gap) AS number_clients"),
            F.expr(f"count_if(gap <= {_MAX_GAP} * spread) AS close_levels"),
            F.expr(
                "coalesce(try_divide(percentile_approx(gap, 0.5), spread), 0) AS gap"
            ),
            F.when(F.count("ratio") > 2, quartiles).alias("ratios"),
        )
    )


def _significance_threshold(profiles: DataFrame) -> float:
    return math.log(100 * max(1, profiles.count()))


def _significance_per_client(rate: Column) -> Column:
    """Return the per-client negative log Chernoff bound on this agreement rate arising by chance."""
    disagreement_term = F.coalesce(
        (1 - rate) * F.ln((1 - rate) / (1 - _CHANCE_AGREEMENT_RATE)), F.lit(0.0)
    )
    return rate * F.ln(rate / _CHANCE_AGREEMENT_RATE) + disagreement_term


def _is_well_sampled(sample_size: Column | str = "numbers") -> Column:
    return F.sqrt(sample_size) >= 2 / _MAX_SAMPLING_ERROR
