"""Test JSON parsing with synthetic documents, many of them deliberately malformed."""

import json
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from courseline.operators.documents import (
    as_documents,
    explode_fields,
    explode_measurement,
)
from tests.building import START, document, make_table_df
from tests.comparing import collect_row_counts


def make_documents_df(spark, payloads):
    rows = [document(doc_id, START, payload) for doc_id, payload in enumerate(payloads)]
    return as_documents(make_table_df(spark, "measurements", rows))


def parse_fields(spark, payloads):
    """Return a dict of fields for each payload, or {None: None} for one that cannot be parsed."""
    parsed = [{} for _ in payloads]
    for row in explode_measurement(make_documents_df(spark, payloads)).collect():
        assert row.key not in parsed[row.measurement_id]
        parsed[row.measurement_id][row.key] = row.value
    return parsed


def test_json_values_are_normalized_to_log_strings(spark):
    cases = {
        r'{"a": "  it' + "'" + r's  \"08:30\"\t "}': {"a": "it's 08:30\t"},
        '{"a":null,"b":true,"c":"null","":""}': {
            "a": "null",
            "b": "true",
            "c": "null",
            "": "",
        },
        '{"a":70.50,"b":12345678.5,"c":-1E+3}': {
            "a": "70.50",
            "b": "12345678.5",
            "c": "-1E+3",
        },
        '{"a":0.12345678901234567890123}': {"a": "0.12345678901234567890123"},
        '{"a":1,"b":2,"\\u0061":3}': {"a": "3", "b": "2"},
        '{\n "a": {"z": 1.50, "b": [" x  y", "1|"]}\n}': {
            "a": '{"z":1.50,"b":[" x  y","1|"]}'
        },
        r'{"a":["🥦","\\uD83E"]}': {"a": r'["🥦","\\uD83E"]'},
        r'{"a":"{\"b\":  1}","|":"5|"}': {"a": "{b: 1}", "|": "5|"},
        " { } ": {},
    }
    assert parse_fields(spark, list(cases)) == list(cases.values())


def test_payload_that_is_not_a_single_json_object_returns_one_null_row(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "70",
        '"retry"',
        "[]",
        '[{"a":1}]',
        "{bad",
        '{"a":"x',
        '{"a":1',
    ]
    payloads += [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"end":""}]',
        '{"a":1}]',
        '{"a":1,}',
        "{1:2}",
    ]
    payloads += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1.}', '{"a":+1}']
    payloads += ['{"a":"x\ty"}', '{"a":"\\']
    assert parse_fields(spark, payloads) == [{None: None}] * len(payloads)


def test_long_values_are_not_truncated(spark):
    wave, memo = list(range(20_000)), 'a\\"' * 50_000
    (fields,) = parse_fields(spark, [json.dumps({"wave": wave, "memo": memo})])
    assert json.loads(fields["wave"]) == wave
    assert fields["memo"] == "a\\" * 50_000


def test_quoted_values_have_string_type_regardless_of_content(spark):
    payload = '{"a":"1","b":1,"c":"true","d":true,"e":"[]","f":[],"g":{},"h":null}'
    expected_types = [
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "array",
        "object",
        "null",
    ]
    actual = collect_row_counts(
        explode_fields(make_documents_df(spark, [payload])), "key", "json_type"
    )
    assert actual == Counter(zip("abcdefgh", expected_types))


TEXT = st.text(' "\\|{}[],:1-eu體🥦\n', max_size=8)
JSON_SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXT
JSON_VALUES = st.recursive(
    JSON_SCALARS, lambda v: st.lists(v) | st.dictionaries(TEXT, v), max_leaves=5
)


@given(
    st.lists(st.dictionaries(TEXT, JSON_VALUES, max_size=4), min_size=25), st.booleans()
)
def test_parsed_fields_match_stdlib_json(spark, objects, escaped):
    def to_log_string(value):
        if isinstance(value, str):
            return re.sub(" +", " ", value.replace('"', "")).strip(" ")
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    payloads = [
        json.dumps(item, ensure_ascii=escaped, indent=escaped or None)
        for item in objects
    ]
    expected = [
        {key: to_log_string(value) for key, value in item.items()} for item in objects
    ]
    assert parse_fields(spark, payloads) == expected
