"""Table-driven tests for column expressions."""

import json
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from gaugeline.functions import times, web
from gaugeline.functions.json_text import set_json_field, drop_json_fields
from gaugeline.functions.numbers import parse_integer, parse_number
from gaugeline.functions.sketches import distinct_sketch
from gaugeline.functions.tags import literal_tag_matches, tag_matches
from gaugeline.records.layout import RecordLayout
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.made_up import SITE_URL, at, make_dataframe

JSON_OBJECTS = [
    "{}",
    ' { "topic" : 1 } ',
    '{"a":"1","b":1,"c":null,"d":true,"topic":"x","e":"true"}',
    '{"inner":{"topic":"kept","list":["#",{"a":"]"}]},"topic":{"a":1}}',
    r'{"topic":"escaped name","quote\"d":"back\\slash\n","":"[]"}',
    '{"topic":1,"big":12345678901234567890123,"topic":2,"text":"監視"}',
]


@pytest.fixture
def check(spark):
    def check_cases(expression, cases, data_type="string"):
        input_df = make_dataframe(
            spark, f"x {data_type}", [(value,) for value in cases]
        )
        assert_rows_equal(input_df.select("x", expression), cases.items())

    return check_cases


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "16777217": 16777216.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e3",
        "1e",
        "1e39",
        "NaN",
        "-Infinity",
        "inf",
        "1f",
        "0x1p3",
        "\t1",
    ]
    check(parse_number("x"), valid | dict.fromkeys(invalid))
    check(parse_number("x", "double"), {"1.25E7": 1.25e7, "1e39": 1e39, "1e309": None})


def test_parse_integer_rejects_decimals_and_overflow(check):
    valid = {"404": 404, " +0404 ": 404, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    check(
        parse_integer("x"),
        valid | dict.fromkeys(["404.0", "2147483648", "4 04", "-", "404\n"]),
    )
    check(parse_integer("x", "bigint"), {"2147483648": 2**31, "9" * 19: None})


def test_parse_time_requires_exact_format_and_valid_datetime(check):
    valid = {
        "2024/02/29 23:59:59": at(0, -1),
        "2024/03/10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        None,
        "2023/02/29 00:00:00",
        "2024/3/1 00:00:00",
        "2024/03/01 24:00:00",
        "2024/03/01 00:00:60",
        "2024/03/01 00:00:00 ",
        "2024/03/01 00:00:00.5",
        " 2024/3/01 00:00:00",
        "2024-03-01 00:00:00",
        "0000/01/01 00:00:00",
    ]
    check(times.parse_time("x"), valid | dict.fromkeys(invalid))


def test_time_formatting_uses_utc_and_truncates_fractional_seconds(check):
    timestamp = at(0, -0.001)
    check(
        times.format_record_time("x"),
        {timestamp: "2024/02/29 23:59:59", None: None},
        "timestamp",
    )
    check(
        times.format_month("x"),
        {timestamp: "202402", at(): "202403", None: None},
        "timestamp",
    )


def test_periods_are_epoch_aligned_before_and_after_1970(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    expected_starts = {
        at(4, 59): at(),
        at(5): at(5),
        pre_epoch: datetime(1969, 12, 31, 23, 55),
    }
    check(times.period_start("x", 300), expected_starts, "timestamp")
    check(
        times.month_start("x"),
        {at(): at(), pre_epoch: datetime(1969, 12, 1)},
        "timestamp",
    )


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        (
            "td.*.*",
            ["td.a.b", "td. .\n"],
            ["td.a", "td..b", "td.a.b.c", "TD.a.b", "xtd.a.b"],
        ),
        (
            "debug.**",
            ["debug", "debug.", "debug.a.b"],
            ["debugs", "a.debug", "debug\n"],
        ),
        ("**.error", ["error", "a.b.error"], ["terror", "error.a"]),
        ("a+b.c", ["a+b.c"], ["aab.c", "a+bxc"]),
    ],
)
def test_tag_patterns_match_whole_tags(check, pattern, matching, others):
    cases = dict.fromkeys(matching, True) | dict.fromkeys(others, False)
    check(tag_matches(F.col("x"), pattern), cases)
    assert {tag: literal_tag_matches(tag, pattern) for tag in cases} == cases


def test_referring_page_accepts_only_internal_referers(check):
    cases = {
        f"{SITE_URL}/": "/",
        f"{SITE_URL}/a?b?c": "/a",
        SITE_URL: None,
        f"{SITE_URL}.org/": None,
        None: None,
    }
    check(web.referring_page(F.col("x"), SITE_URL), cases)


def test_json_edits_preserve_other_fields_and_types(spark):
    json_col = F.col("x")
    new_value = 'a "quoted" [value]'
    edits = drop_json_fields(json_col, ["topic"]), set_json_field(
        json_col, "topic", F.lit(new_value)
    )
    edited_df = make_dataframe(spark, "x string", zip(JSON_OBJECTS)).select("x", *edits)
    for original, removed, replaced in collect_sorted_rows(edited_df):
        other_fields = {
            name: value
            for name, value in json.loads(original).items()
            if name != "topic"
        }
        assert json.loads(removed) == other_fields
        assert json.loads(replaced) == other_fields | {"topic": new_value}


def test_json_edits_preserve_other_values_verbatim(check):
    other_fields = r'"a":1709251200.123456789, "b":[1e400,{"topic":"\\"}],"c":"\u00e9"'
    check(
        drop_json_fields(F.col("x"), ["topic"]),
        {rf'{{"\u0074opic":{{}},{other_fields}}}': f"{{{other_fields}}}"},
    )


def test_well_formed_is_true_only_for_single_json_objects(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Fuzz a synthetic record with insertions, replacements and deletions at every position.
    valid_json = '{"a":"x","o":{"n":1,"u":[true,{"v":null}]},"p":[2],"z":{"y":"w"}}'
    tokens = ["", *"{}[],:\"'x1 \\", '],"x":[1', '}],"closed":true} ']
    mutations = product(range(len(valid_json) + 1), tokens, (0, 1))
    payloads = {
        valid_json[:pos] + token + valid_json[pos + num_deleted :]
        for pos, token, num_deleted in mutations
    }
    layout = RecordLayout({"a": ("a",), "n": ("o", "n"), "q": ("p", "q")})
    parsed_df = layout.flatten(make_dataframe(spark, "payload string", zip(payloads)))
    assert_rows_equal(
        parsed_df["payload", "well_formed"],
        [(text, is_json_object(text)) for text in payloads],
    )


def test_distinct_sketch_counts_empty_string_but_not_null(spark):
    df = make_dataframe(spark, "x string", zip(["", "a", "a", None]))
    assert_rows_equal(df.agg(F.hll_sketch_estimate(distinct_sketch("x"))), [(2,)])
