"""Find and mask personal data by weak supervision, using built-in functions only.

Patterns propose spans and labelers vote on them. Expectation-maximisation estimates how reliable
each labeler is on this corpus, and a span classifier is trained on the resulting soft labels. A
span is personal data if it passes a strict rule or if the classifier accepts it. All of this
happens within each document's row; only the counts of vote patterns are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.llm.pii_labelers import (
    DETECTORS,
    PII_KINDS,
    LABELERS,
    PiiDetector,
    extract_digits,
    votes,
)
from courseline.llm.spans import find_matches_with_offsets, masked, with_covered_offset
from courseline.llm.texts import text_or_empty
from courseline.llm.weak_supervision import WeakClassifier, train_on_votes
from courseline.sources.scratch import stage

_LENGTH_CLASSES = 7
_DIGIT_CLASSES = 5


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """`doc_id` and the `spans` of every text, in order of their starts.

    A span has a `kind`, `start` and exclusive `end` in code points, the classifier's `probability`,
    and `by_rule` if it is a well-formed mail or IP address, card number or international phone
    number. Those are always reported. Other spans need `threshold`, and must not lie within
    another.

    Every input row gives one result row, also if it is repeated or has no id. A null or empty text
    has no spans, and texts are read whole. With few candidates the model stays near its priors.
    """
    found = _with_spans(docs, F.col("doc_id"), threshold)
    spans = F.transform("spans", lambda span: span.dropFields("covered"))
    return found.select(F.col("carried").alias("doc_id"), spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame, threshold: float = 0.5, length_column: str | None = None
) -> DataFrame:
    """All rows and columns, with the spans of `find_personal_data` replaced by tags like [EMAIL].

    Where a text changes, its new length goes into `length_column` if the rows have that column.
    Rows without personal data, null texts included, stay exactly as they are.
    """
    found = _with_spans(docs, F.struct("*"), threshold)
    changed = F.col("carried").withField("text", F.col("masked"))
    if length_column in docs.columns:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        changed = changed.withField(length_column, length)
    row = F.when(F.size("spans") > 0, changed).otherwise(F.col("carried"))
    with_text = found.withColumn(
        "masked", masked(F.col("carried.text"), F.col("spans"))
    )
    return with_text.select(F.inline(F.array(row)))


def _with_spans(docs: DataFrame, carried: Column, threshold: float) -> DataFrame:
    # The candidates are staged, so the patterns run once for both training and prediction.
    proposed = stage(
        docs.select(carried.alias("carried"), text_or_empty().alias("text"))
        .withColumn("has_digit", F.col("text").rlike("[0-9]"))
        .select(
            "carried",
            F.concat(*map(_extract_candidates, DETECTORS)).alias("candidates"),
        )
    )
    classifier = train_on_votes(
        proposed.select(F.inline("candidates")),
        len(LABELERS),
        len(PII_KINDS) + _LENGTH_CLASSES + _DIGIT_CLASSES,
    )
    accepted = _select_accepted_spans(F.col("candidates"), classifier, threshold)
    spans = F.filter(
        with_covered_offset(F.col("accepted")),
        lambda span: span["by_rule"] | (span["end"] > span["covered"]),
    )
    return proposed.withColumn("accepted", accepted).select(
        "carried", spans.alias("spans")
    )


def _extract_candidates(finder: PiiDetector) -> Column:
    def describe(match: Column) -> Column:
        return F.struct(
            F.lit(finder.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            votes(finder, match["value"], match["before"]).alias("votes"),
            _extract_features(finder.kind, match["value"]).alias("traits"),
        )

    matches = find_matches_with_offsets(
        F.col("text"), finder.pattern, F.expr(finder.guard)
    )
    return F.transform(matches, describe)


def _extract_features(kind: str, value: Column) -> Column:
    """What no labeler looks at: the kind, the class of length, and the share of digits."""
    length = F.least(F.log2(F.length(value)).cast("int"), F.lit(_LENGTH_CLASSES - 1))
    digits = (
        (_DIGIT_CLASSES - 1) * F.length(extract_digits(value)) / F.length(value)
    ).cast("int")
    return F.array(
        F.lit(PII_KINDS.index(kind)),
        len(PII_KINDS) + length,
        len(PII_KINDS) + _LENGTH_CLASSES + digits,
    )


def _select_accepted_spans(
    candidates: Column, classifier: WeakClassifier, threshold: float
) -> Column:
    """The accepted spans by start. At one start the longest comes first, and then a rule's."""

    def assess(candidate: Column) -> Column:
        by_rule = candidate["votes"][LABELERS.index("passes_rule")] > 0
        return F.struct(
            F.struct(candidate["start"], -candidate["end"], ~by_rule).alias("order"),
            *(candidate[name].alias(name) for name in ("kind", "start", "end")),
            classifier.probability(candidate["votes"], candidate["traits"]).alias(
                "probability"
            ),
            by_rule.alias("by_rule"),
        )

    accepted = F.filter(
        F.transform(candidates, assess),
        lambda span: span["by_rule"] | (span["probability"] >= threshold),
    )
    return F.transform(F.sort_array(accepted), lambda span: span.dropFields("order"))
