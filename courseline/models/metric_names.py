"""Match entry keys and document fields that refer to the same metric.

Five types of evidence can link a name to a more frequent one. From strongest to weakest:

- spelling: the names differ only in case, whitespace and punctuation, e.g. `Weight` and `weight `;
- equal text: both names have the same text values for the same clients and months;
- paired values: their numeric values are nearly equal, which detects translations and vendor terms;
- constant ratio: their numeric values differ by a constant factor, e.g. pounds and kilograms;
- distribution: their percentiles match over many readings. This detects metrics such as pulse,
  which varies more from minute to minute than from person to person.

Names that co-occur in a payload (one document, or the entries derived from it) are different
metrics, however similar their values are. So are names with opposite qualifiers, such as left/right
or min/max. No cluster contains such a conflicting pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.values import numeric_value, value_text
from courseline.models import name_evidence
from courseline.models.name_evidence import PAIR_KEY
from courseline.operators.chains import find_chain_roots
from courseline.operators.documents import DOCUMENT_JOIN_KEY, explode_fields
from courseline.operators.skew import salted_join
from courseline.operators.winners import get_max_row_per_group
from courseline.sources.scratch import Scratch

EVIDENCE_TYPES = [
    "distribution",
    "constant ratio",
    "paired values",
    "equal text",
    "spelling",
]

# Patterns for body-side (left/right) and range-bound (min/max) qualifiers.
_QUALIFIER_PATTERNS = {
    "left": "left|左|(?<![a-z])l(?![a-z])",
    "right": "right|右|(?<![a-z])r(?![a-z])",
    "least": "(?<![a-z])min(?![a-z])",
    "greatest": "(?<![a-z])max(?![a-z])",
}

# Tolerate rare co-occurrence: a few outlier documents do not prove the metrics are different.
_MAX_COOCCURRENCE_RATE = 0.05

_PAYLOAD_KEY = ["is_field", "measurement_id"]


def match_names(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per name with its `proposed_name`, the most frequent name for that metric.

    `matched_name`, `evidence`, `value_gap` and `factor` (the ratio of this name's values to the
    other's) describe the best candidate for manual review. `status` is one of 'matched', 'thin
    evidence' (too few clients or values), 'kept apart' (similar, but a different metric), 'no
    match' (no more frequent name is similar), or 'no values' (only spelling could be compared).
    """
    scratch = Scratch(entries.sparkSession)
    occurrences = scratch.stage(_extract_name_occurrences(entries, documents))
    names = scratch.stage(
        _with_spelling_features(name_evidence.profile_names(occurrences))
    )
    monthly_df = scratch.stage(
        name_evidence.aggregate_monthly_values(occurrences, names)
    )
    pairs = scratch.stage(name_evidence.generate_candidate_pairs(monthly_df, names))
    value_matches = scratch.stage(
        name_evidence.evaluate_value_evidence(pairs, monthly_df, names)
    )
    payload_names = scratch.stage(_get_payload_names(occurrences))

    candidates = _match_by_spelling(names).unionByName(
        _with_conflict_flag(value_matches, names, payload_names),
        allowMissingColumns=True,
    )
    strength = F.array_position(F.lit(EVIDENCE_TYPES), F.col("evidence"))
    order_by = [~F.col("is_apart"), F.col("is_firm"), strength, -F.col("value_gap")]
    best_matches = scratch.stage(get_max_row_per_group(candidates, ["name"], order_by))
    clusters = _cluster_names(
        best_matches.filter("is_firm AND NOT is_apart"), names, payload_names, scratch
    )
    status = """CASE
        WHEN name != proposed_name THEN 'matched'
        WHEN is_apart OR is_firm THEN 'kept apart'
        WHEN evidence IS NOT NULL THEN 'thin evidence'
        WHEN numbers + texts > 0 THEN 'no match'
        ELSE 'no values' END AS status"""
    return clusters.join(best_matches, "name", "left").selectExpr(
        "name",
        "proposed_name",
        status,
        "matched_name",
        "evidence",
        "value_gap",
        "factor",
        "entry_count",
        "field_count",
    )


def _extract_name_occurrences(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each occurrence of a name, with its value as a `number` or else as hashed `text`."""
    value = value_text(F.col("number_value"), F.col("string_value")).alias("value")
    keys = entries.select(
        *DOCUMENT_JOIN_KEY, "key", value, F.lit(False).alias("is_field")
    )
    fields = (
        explode_fields(documents)
        .withColumn("is_field", F.lit(True))
        .select(*keys.columns)
    )
    text = F.lower(F.trim(F.replace("value", F.lit("'"))))
    return (
        keys.unionByName(fields)
        .filter("key IS NOT NULL")
        .withColumn("number", numeric_value(F.col("value")).cast("double"))
        .withColumn(
            "text",
            F.when(F.isnull("number") & ~text.isin("", "null"), F.xxhash64(text)),
        )
        .withColumnRenamed("key", "name")
        .drop("value")
    )


def _get_payload_names(occurrences: DataFrame) -> DataFrame:
    """Return each payload's names, deduplicating payloads by name set with a count in `copies`."""
    return (
        occurrences.filter("measurement_id IS NOT NULL")
        .groupBy(*_PAYLOAD_KEY)
        .agg(F.expr("sort_array(collect_set(name)) AS names"))
        .groupBy("names")
        .agg(
            F.min(F.struct(*_PAYLOAD_KEY)).alias("first"), F.expr("count(*) AS copies")
        )
        .selectExpr("explode(names) AS name", "first.*", "copies")
    )


def _with_spelling_features(names: DataFrame) -> DataFrame:
    name = F.lower("name")
    normalised_name = F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}%]", "")
    qualifiers = (
        F.when(name.rlike(regex), label) for label, regex in _QUALIFIER_PATTERNS.items()
    )
    return names.withColumns(
        {
            "letters": F.coalesce(F.nullif(normalised_name, F.lit("")), "name"),
            "side": F.nullif(F.concat_ws(" ", *qualifiers), F.lit("")),
        }
    )


def _match_by_spelling(names: DataFrame) -> DataFrame:
    canonical_df = names.groupBy("letters").agg(
        F.expr("max(struct(uses, name)).name AS matched_name")
    )
    return (
        names.join(canonical_df, "letters")
        .filter("name != matched_name")
        .selectExpr(
            *PAIR_KEY, "'spelling' AS evidence", "true AS is_firm", "false AS is_apart"
        )
    )


def _with_conflict_flag(
    pairs: DataFrame, names: DataFrame, payload_names: DataFrame
) -> DataFrame:
    """Add `is_apart`, true for name pairs that co-occur in payloads or have opposite qualifiers."""
    matched_df = payload_names.selectExpr(
        "name AS matched_name", *_PAYLOAD_KEY, "1 AS together"
    )
    cooccurrence_rates = (
        salted_join(payload_names, pairs.select(*PAIR_KEY), ["name"])
        .join(matched_df, ["matched_name", *_PAYLOAD_KEY], "left")
        .groupBy(*PAIR_KEY)
        .agg(F.expr("sum(nvl2(together, copies, 0)) / sum(copies) AS share"))
    )
    is_conflict = f"(share > {_MAX_COOCCURRENCE_RATE} OR side != matched_side) IS TRUE AS is_apart"
    return (
        pairs.join(cooccurrence_rates, PAIR_KEY, "left")
        .join(names.select("name", "side"), "name")
        .join(
            names.selectExpr("name AS matched_name", "side AS matched_side"),
            "matched_name",
        )
        .selectExpr(*pairs.columns, is_conflict)
    )


def _cluster_names(
    edges: DataFrame, names: DataFrame, payload_names: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each name's `proposed_name`, the root of its chain of matches.

    Conflicting names can still be connected transitively. In that case the edge of the more weakly
    connected name (by depth, then value gap) is removed, repeating until no cluster has a conflict.
    """
    while True:
        roots = find_chain_roots(
            edges.selectExpr("name AS node", "matched_name AS parent"), [], scratch
        )
        clusters = scratch.stage(
            names.join(roots.withColumnRenamed("node", "name"), "name", "left")
            .join(edges.select("name", "value_gap"), "name", "left")
            .selectExpr(
                *names.columns,
                "coalesce(root, name) AS proposed_name",
                "struct(depth, value_gap, letters, side) AS hold",
            )
        )
        conflicts = scratch.stage(_find_conflicting_names(clusters, payload_names))
        if conflicts.isEmpty():
            return clusters
        edges = scratch.stage(edges.join(conflicts, "name", "left_anti"))


def _find_conflicting_names(clusters: DataFrame, payload_names: DataFrame) -> DataFrame:
    """Return names that conflict with a name closer to the root of their cluster."""
    best_rank = F.min("hold").over(Window.partitionBy("proposed_name", *_PAYLOAD_KEY))
    cooccurrence_conflicts = (
        salted_join(
            payload_names, clusters.select("name", "proposed_name", "hold"), ["name"]
        )
        .withColumn("clashes", best_rank["letters"] != F.col("hold.letters"))
        .groupBy("name")
        .agg(F.expr("sum(if(clashes, copies, 0)) / sum(copies) AS share"))
        .filter(F.col("share") > _MAX_COOCCURRENCE_RATE)
    )
    qualified_df = clusters.filter("side IS NOT NULL")
    canonical_df = qualified_df.groupBy("proposed_name").agg(
        F.expr("min(hold).side AS usual_side")
    )
    qualifier_conflicts = qualified_df.join(canonical_df, "proposed_name").filter(
        "side != usual_side"
    )
    return cooccurrence_conflicts.select("name").union(
        qualifier_conflicts.select("name")
    )
