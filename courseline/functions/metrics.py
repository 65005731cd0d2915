"""Metric names and source codes for the devices and apps that report them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT = "weight"
SCORE = "so_score"
LIMB_MUSCLES = (
    "left_arm_muscle",
    "right_arm_muscle",
    "left_leg_muscle",
    "right_leg_muscle",
)

# Inclusive body weight range in kg. Reports treat values outside it as measurement errors.
PLAUSIBLE_WEIGHT = (30, 300)

# Maps provider names, as spelled in device documents, to the source codes stored in the log.
PROVIDER_CODES = {
    "fora": 0,
    "omron": 1,
    "InBody": 2,
    "FileUpload": 3,
    "AbdominalUltrasound": 4,
    "soft_bio": 5,
    "imedtac": 6,
    "TG3D": 7,
    "app": 8,
    "pro_web": 9,
    "accu": 10,
    "phalanx": 11,
    "tanita": 12,
    "manual": 13,
}
UNKNOWN_SOURCE = -1
FILE_UPLOAD = "FileUpload"
CLINIC_SCANNER = PROVIDER_CODES["InBody"]
HAND_TYPED_SOURCES = tuple(
    PROVIDER_CODES[name] for name in ("app", "pro_web", "manual")
)

# Sentinel document id for readings that did not come from a device document.
NO_DOCUMENT = 0


def source_or_unknown(source: Column | str = "source") -> Column:
    """Return the source code, or -1 if it is null."""
    return F.coalesce(source, F.lit(UNKNOWN_SOURCE))


def provider_code(provider: Column) -> Column:
    """Look up a provider's source code (case- and whitespace-sensitive), or -1 if unknown."""
    map_args = ", ".join(f"'{name}', {code}" for name, code in PROVIDER_CODES.items())
    return source_or_unknown(F.try_element_at(F.expr(f"map({map_args})"), provider))


def is_limb_muscle(key: Column) -> Column:
    """Check whether a key is a muscle mass metric for a left or right limb."""
    return (key.startswith("left") | key.startswith("right")) & key.endswith("muscle")


def is_range_bound(key: Column) -> Column:
    """Check whether a key has the suffix of a reference range bound, such as weight_max.

    No underscore is required, so albumin also matches. Existing logs were built with this rule.
    """
    return key.endswith("min") | key.endswith("max")
