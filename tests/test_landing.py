"""Test landing-line parsing and casting against Python's JSON parser. The invalid lines here are synthetic."""

import json
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.plans.load import ingest_lines
from playmart.plans.queries import ingest_landed_plays
from playmart.sources.landing import parse_lines
from playmart.sources.schemas import PLAY
from tests.support import (
    assert_same_rows,
    records_by_key,
    make_dataframe,
    collect_records,
    sql_records,
)

KEY = '"game_id":"G","play_id":1,"season":2024'
REASONS = {
    "{%s}": None,
    ' \t{%s, "EPA" : "-1.5e2", "Week":3.0, "cpoe":"NaN", "posteam":"NaN"}\r\n': None,
    '{%s,"posteam":"","defteam":"a\\"b\\\\","home_team":"\\u00e9~$1","away_team":null}': None,
    '{%s,"tracking":{"a":1,"a":[2,{"EPA":"x"}]},"end":0}': None,
    '{%s,"\\u0065pa":1e999,"week":"2e1","wee\u212a":"not the week"}': None,
    '{%s,"week":-2147483648,"ep":123456789012345678901234567890}': None,
    "{%s": "malformed",
    '{%s,"posteam":"cut': "malformed",
    "[{%s}]": "malformed",
    "{%s} trailing": "malformed",
    "{%s}{}": "malformed",
    "{%s},{}": "malformed",
    "{%s}]": "malformed",
    '{%s},{"end":0}]': "malformed",
    "{%s,}": "malformed",
    '{%s,"epa":NaN}': "malformed",
    '{%s,"epa":01}': "malformed",
    "{%s,'epa':1}": "malformed",
    '{%s,"posteam":"a\tb"}': "malformed",
    '{%s,"epa":1,"EPA":"x"}': "name_collision",
    '{%s,"other":null,"other":null}': "name_collision",
    '{%s,"week":3.5}': "bad_type",
    '{%s,"week":2147483648}': "bad_type",
    '{%s,"epa":"n/a"}': "bad_type",
    '{%s,"epa":" 1"}': "bad_type",
    '{%s,"epa":"1\\n"}': "bad_type",
    '{%s,"epa":"1d"}': "bad_type",
    '{%s,"epa":"Infinity"}': "bad_type",
    '{%s,"epa":"nan"}': "bad_type",
    '{%s,"epa":true}': "bad_type",
    '{%s,"epa":[1]}': "bad_type",
    '{%s,"passer_player_id":5000191}': "bad_type",
    '{%s,"posteam":{}}': "bad_type",
}
REASONS = {line % KEY: reason for line, reason in REASONS.items()} | {
    None: "malformed",
    "": "malformed",
    "  ": "malformed",
    "null": "malformed",
    '"text"': "malformed",
    '""': "malformed",
    "7": "malformed",
    "[]": "malformed",
    "{}": "missing_key",
    '{"game_id":"G","play_id":"NaN","season":2024}': "missing_key",
    '{"play_id":1,"week":"x"}': "bad_type",
}


class JsonObjectPairs(list):
    """A JSON object as ordered key-value pairs, including duplicate keys."""


def refuse_constant(name):
    raise ValueError(name)


def cast_value(value, data_type):
    if value is None or data_type == "string" and isinstance(value, str):
        return value
    if value == "NaN":
        return None
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        value = float(value)
    if data_type == "double" and isinstance(value, float):
        return value
    if (
        data_type == "int"
        and isinstance(value, float)
        and value.is_integer()
        and -(2**31) <= value < 2**31
    ):
        return int(value)
    raise TypeError(value)


def parse_in_python(line):
    def make_rejected_row(reason):
        return {"reject_reason": reason} | dict.fromkeys(PLAY.names)

    try:
        pairs = json.loads(
            line or "",
            object_pairs_hook=JsonObjectPairs,
            parse_int=float,
            parse_constant=refuse_constant,
        )
    except ValueError:
        return make_rejected_row("malformed")
    if not isinstance(pairs, JsonObjectPairs):
        return make_rejected_row("malformed")
    fields = {name.encode().lower().decode(): value for name, value in pairs}
    if len(fields) < len(pairs):
        return make_rejected_row("name_collision")
    try:
        row = {
            field.name: cast_value(
                fields.get(field.name), field.dataType.simpleString()
            )
            for field in PLAY
        }
    except TypeError:
        return make_rejected_row("bad_type")
    if None in (row["game_id"], row["play_id"], row["season"]):
        return make_rejected_row("missing_key")
    return {"reject_reason": None} | row


def make_landing_df(spark, lines):
    return make_dataframe(
        spark,
        "pbp_landing",
        [
            {"line_id": n, "file_name": "f", "raw_line": line}
            for n, line in enumerate(lines)
        ],
    )


def assert_matches_python_parser(spark, lines):
    for line_id, row in records_by_key(
        parse_lines(make_landing_df(spark, lines)), "line_id"
    ).items():
        assert row == {
            "line_id": line_id,
            "file_name": "f",
            "raw_line": lines[line_id],
        } | parse_in_python(lines[line_id])


def test_assigns_expected_reject_reasons(spark):
    assert {line: parse_in_python(line)["reject_reason"] for line in REASONS} == REASONS
    assert_matches_python_parser(spark, list(REASONS))


def test_single_character_mutations_match_python_parser(spark):
    rng = random.Random(3)
    valid_lines = [line for line, reason in REASONS.items() if reason is None]
    lines = []
    for line in rng.choices(valid_lines, k=3000):
        index = rng.randrange(len(line))
        lines.append(
            line[:index]
            + rng.choice([*'"\\{}[],:.e-0 ', ""])
            + line[index + rng.randrange(2) :]
        )
    assert_matches_python_parser(spark, lines)


values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text()
    | st.floats().map(str),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text(), inner, max_size=2),
    max_leaves=3,
)
objects = st.dictionaries(
    st.sampled_from(["epa", "EPA", "Week", "posteam", "season", "other"]),
    values,
    max_size=2,
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(objects, min_size=25, max_size=40))
def test_arbitrary_json_values_match_python_parser(spark, payloads):
    assert_matches_python_parser(
        spark,
        [
            json.dumps({"game_id": "G", "play_id": 1, "season": 2024} | fields)
            for fields in payloads
        ],
    )


def test_ingestion_returns_expected_row_for_every_sample_line(spark, sample_dir):
    expected = [
        {"line_id": line["line_id"], "file_name": line["file_name"]}
        | parse_in_python(line["raw_line"])
        for line in sql_records("FROM pbp_landing", sample_dir)
    ]
    result_df = ingest_landed_plays(spark, sample_dir)
    assert result_df.columns == ["line_id", "file_name", "reject_reason", *PLAY.names]
    assert_same_rows(collect_records(result_df), expected, tolerance=0)


def test_quarantine_preserves_raw_text_of_rejected_lines(spark, warehouse):
    ingest_lines(warehouse, make_landing_df(spark, ["{%s}" % KEY, "{cut"]))
    assert [
        (row.line_id, row.season)
        for row in warehouse.raw("pbp_landed").read().collect()
    ] == [(0, 2024)]
    assert collect_records(warehouse.raw("pbp_quarantine").read()) == [
        {
            "line_id": 1,
            "file_name": "f",
            "raw_line": "{cut",
            "reject_reason": "malformed",
        }
    ]
