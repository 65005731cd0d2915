"""PII candidate detectors, and the regex, gazetteer and context labelers that vote on matches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PiiDetector(NamedTuple):
    """A regex detector for one kind of PII.

    `guard` is an SQL prefilter that must hold for any `text` containing a match. A match that
    passes `check` is PII by rule. All others are left to the classifier.
    """

    kind: str
    pattern: str
    guard: str
    check: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in `value` have a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(extract_digits(value)), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & passes_luhn(value)


def _is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


# Possessive quantifiers and lookbehinds do not change the matches. They keep the regex engine
# from recursing or restarting at every character of a very long run.
DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        F.isnotnull,
    ),
    PiiDetector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "has_digit", _is_ip_address
    ),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9])++", "has_digit", _is_card_number),
    PiiDetector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "contains(text, '+')", _is_phone_number
    ),
    PiiDetector(
        "email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?\w++(?:(?:\.| ?[\[(]dot[\])] ?)\w++)++",
        "contains(text, '[at]') OR contains(text, '(at)')",
    ),
    PiiDetector(
        "phone",
        r"(?<![\w.-])(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]\d{3,4}\b",
        "has_digit",
    ),
    PiiDetector("national_id", r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])", "has_digit"),
    PiiDetector(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Z]{4}|[A-Za-z_-]*+\d)[\w-]++",
        "has_digit OR text RLIKE '[A-Z]{4}'",
    ),
    PiiDetector(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"'/][^\s"']{5,}+""",
        "contains(text, '=') OR contains(text, ':')",
    ),
    PiiDetector(
        "name", r"[A-ZÀ-Þ](?<!\p{L}.)\p{Ll}++ [A-ZÀ-Þ]\p{Ll}++(?! ?[A-ZÀ-Þ])", "true"
    ),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))

# PII formats: North American phone and social security numbers, grouped card numbers, obfuscated
# email addresses and random keys. Non-PII: dates, versions, decimals, repeated words or characters.
_PII_FORMATS = {
    "phone": r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "email": r"[\w.]++ ?[\[(]at[\])].+",
    "secret": r"(?=.*[a-z])(?=.*[A-Z])(?=(?:\D*+\d){3})[A-Za-z0-9]{24,}",
}
_NON_PII_FORMATS = (
    r"\d{4}-\d\d-\d\d(?: \d\d)?|(?:19|20)\d\d[ -](?:19|20)\d\d.*",
    r"[\d.]{1,6}",
    r"(?<word>\p{L}+) \k<word>|(?<sign>.)\k<sign>{5}.*",
)

# Common English, German, French and Spanish given names that are not also everyday words.
GIVEN_NAMES = """
    Alice Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christopher Daniel David
    Elizabeth Emily Emma Francisco George Hans Isabelle James Javier Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Luis Manuel Margaret Maria María Marie
    Mary Matthew Michael Michel Monika Nancy Nathalie Nicolas Olivia Patricia Paul Peter Petra
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()

# Published access key prefixes, and the number ranges of the major card networks.
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_CARD_PATTERNS = (r"4\d{12}(?:\d{3})?", r"5[1-5]\d{14}", r"3[47]\d{13}", r"6011\d{12}")

# Words that indicate a place, organization or title rather than a person, or a placeholder value.
_NON_PII_WORDS = """
    airport avenue bridge church city college company county foundation hospital hotel institute
    license museum park river road school square station street the university
    changeme dummy placeholder redacted
""".split()

# Context keywords that precede each kind of PII, and those that precede non-PII identifiers.
_PII_CUES = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|ip address|host",
    "card": "card|card number|visa|mastercard|amex",
    "phone": "phone|tel|telephone|mobile|fax|call|call me at|call me on",
    "national_id": "ssn|social security number|passport",
    "secret": "password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|bearer",
    "name": "mr|mrs|ms|dr|prof|dear|herr|frau|madame|monsieur|señor|señora|my name",
}
_NON_PII_CUES = (
    "version|isbn|issn|doi|order|invoice|sku|serial|commit|sha\\d*|md5|checksum|page"
)


def _matches_any(value: Column, patterns: tuple[str, ...]) -> Column:
    return value.rlike(f"^(?:{'|'.join(patterns)})$")


def _has_preceding_cue(context: Column, cues: str) -> Column:
    return context.rlike(
        rf"""(?i)(?<!\p{{L}})(?:{cues})(?: is| no| number)?[\s.:=#"']{{1,4}}$"""
    )


def _matches_pii_gazetteer(kind: str, value: Column) -> Column:
    if kind == "name":
        return F.array_contains(F.lit(GIVEN_NAMES), F.substring_index(value, " ", 1))
    if kind == "card":
        return _matches_any(extract_digits(value), _CARD_PATTERNS) & passes_luhn(value)
    return _matches_any(
        value, tuple(rf"{prefix}[\w-]{{12,}}" for prefix in _KEY_PREFIXES)
    )


def _matches_non_pii_gazetteer(value: Column) -> Column:
    return value.rlike(rf"(?i)\b(?:{'|'.join(_NON_PII_WORDS)})\b")


LABELERS = (
    "passes_rule",
    "personal_layout",
    "harmless_layout",
    "personal_gazetteer",
    "impersonal_gazetteer",
    "personal_context",
    "harmless_context",
)


def votes(detector: PiiDetector, value: Column, context: Column) -> Column:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for non-PII, 0 to abstain."""
    pii_format = _PII_FORMATS.get(detector.kind)
    labeling_rules = (
        (1, detector.check(value) if detector.check else F.lit(False)),
        (1, _matches_any(value, (pii_format,)) if pii_format else F.lit(False)),
        (-1, _matches_any(value, _NON_PII_FORMATS)),
        (1, _matches_pii_gazetteer(detector.kind, value)),
        (-1, _matches_non_pii_gazetteer(value)),
        (1, _has_preceding_cue(context, _PII_CUES[detector.kind])),
        (-1, _has_preceding_cue(context, _NON_PII_CUES)),
    )
    return F.array(
        *(condition.cast("int") * vote for vote, condition in labeling_rules)
    )
