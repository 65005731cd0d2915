"""Extract the top-level fields of a JSON object whose field names are not known in advance.

Parsing uses `from_json` with a map of strings, which on its own loses whether a value was quoted,
rewrites numbers as doubles and ignores trailing text. Scalars are therefore tagged beforehand: the
string "abc" becomes "|abc" and the number 70.50 becomes the string "70.50|". After a single parse,
the first character of a value identifies its type and numbers keep their original formatting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_BODY = r'(?:[^"\\]++|\\.?)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SCALAR = rf'(?s)"({_STRING_BODY})"?|(?<!\d)({_NUMBER})(?=\s*+[,\]}}])'
_TAGGED_SCALAR = rf'(")\|({_STRING_BODY}")|"({_NUMBER})\|"'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_tagged(json_text: Column) -> Column:
    """Tag and parse JSON text with an end marker appended. Pass the result to `object_fields`."""
    tagged = F.regexp_replace(json_text, _SCALAR, '"$2|$1"')
    terminated = F.concat(F.lit("["), tagged, F.lit(',{"end":""}]'))
    return F.from_json(terminated, "array<map<string,string>>", _STRICT_JSON)


def object_fields(parsed: Column) -> Column:
    """Return tagged (key, value) fields in order, or null unless the text was exactly one object.

    The end marker is the only untagged key, so it cannot collide with a key in the document.
    """
    return F.when(
        F.map_contains_key(F.get(parsed, 1), "end"), F.map_entries(F.get(parsed, 0))
    )


def field_name(tagged: Column) -> Column:
    """Return a field name with its tag removed."""
    return F.substr(tagged, F.lit(2))


def field_type(tagged: Column) -> Column:
    """Return the JSON type of a tagged value: null, string, object, array, number or boolean."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith("|"), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.endswith("|"), "number")
        .otherwise("boolean")
    )


def field_text(tagged: Column) -> Column:
    """Convert a tagged value to the text stored in the log.

    Strings have double quotes and extra spaces removed, numbers keep their original formatting,
    nested values become compact JSON, and null, true and false become their literal text.
    """
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith("|"), _clean_text(F.substr(tagged, F.lit(2))))
        .when(tagged.endswith("|"), F.rtrim(tagged, F.lit("|")))
        .otherwise(
            F.regexp_replace(_unescape_surrogates(tagged), _TAGGED_SCALAR, "$1$2$3")
        )
    )


def _clean_text(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.replace(text, F.lit('"')), " {2,}", " "))


def _unescape_surrogates(nested_json: Column) -> Column:
    """Restore emoji that Spark writes as escaped surrogate pairs inside nested values.

    The text is quoted as a JSON string and decoded again with only those escapes left active.
    """
    quoted = F.regexp_replace(
        F.to_json(F.array(nested_json)), r"(\\{4})|\\(\\uD[89A-F])", "$1$2"
    )
    decoded = F.get(F.from_json(quoted, "array<string>"), 0)
    return F.when(nested_json.contains("\\uD"), decoded).otherwise(nested_json)
