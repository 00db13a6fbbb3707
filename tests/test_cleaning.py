from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_entries

from blotter.functions.dates import hours_between, parse_time
from blotter.functions.json_text import parse_record, parse_records, parse_text_map
from blotter.functions.text import normalize_address, parse_decimal
from blotter.operators.cleaning import CleaningRules, clean
from blotter.operators.counts import daily_counts, monthly_counts
from blotter.schemas import RAW_INCIDENT
from blotter.session import create_local_df
from tests.support import assert_same_rows, make_df, make_incident


def evaluate(spark, function, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(col("text"))).collect())


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    expected = {
        "2022-03-13T02:30:00": datetime(2022, 3, 13, 2, 30),
        "2020-02-29T23:59:59.5": datetime(2020, 2, 29, 23, 59, 59, 500_000),
        "0001-01-01T00:00:00": datetime(1, 1, 1),
        **dict.fromkeys(
            [
                "0000-01-01T00:00:00",
                "2021-02-29T00:00:00",
                "2022-01-01T00:00:00+01:00",
                "2022",
                None,
            ]
        ),
    }
    assert evaluate(spark, parse_time, expected) == expected


def test_parse_time_supports_custom_format(spark):
    expected = {
        "03/13/2022 02:30": datetime(2022, 3, 13, 2, 30),
        "02/30/2022 00:00": None,
        "soon": None,
    }
    assert (
        evaluate(spark, lambda text: parse_time(text, "MM/dd/yyyy HH:mm"), expected)
        == expected
    )


def test_hours_between_ignores_dst_transitions(spark):
    start = lit("2022-03-13").cast("timestamp_ntz")
    expected = {"2022-03-14T00:00:00": 24.0, "2022-03-12T23:59:59.1": -0.00025}
    assert (
        evaluate(spark, lambda text: hours_between(start, parse_time(text)), expected)
        == expected
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    expected = {
        "-44.25": -44.25,
        "007": 7.0,
        **dict.fromkeys(["1e3", "1.", "+1", " 1", "1\n", "Infinity", ""]),
    }
    assert evaluate(spark, parse_decimal, expected) == expected


def test_normalize_address_only_uppercases_and_removes_extra_spaces(spark):
    expected = {
        "  1  Große   Straße ": "1 GROSSE STRASSE",
        "\t1 é\n": "\t1 É\n",
        "   ": "",
    }
    assert evaluate(spark, normalize_address, expected) == expected


def test_json_parsers_require_single_well_formed_value(spark):
    # Synthetic malformed JSON.
    malformed = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1},',
        '{"a":1}]',
        '{"a":1},null',
        '{"a":NaN}',
        '{"a":01}',
        '{"b":"\\x"}',
    ]
    for parse in (
        parse_text_map,
        lambda text: parse_record(text, ["a"]),
        lambda text: parse_record(text, []),
    ):
        assert set(evaluate(spark, parse, [*malformed, "[]", "null", ""]).values()) == {
            None
        }
    arrays = evaluate(
        spark,
        lambda text: parse_records(text, ["a"]),
        ["[]", '[{"a":1}]', '{"a":1}', "[null]", "[{}"],
    )
    assert list(arrays.values()) == [[], [("1",)], None, None, None]


def test_json_parsers_reject_unmatched_closing_brackets(spark):
    # Synthetic trailing fragments of split exports, plus other malformed JSON.
    malformed = [
        '{"a":"a"},{"a":"b"}]}',
        '[{"a":"bad"}],null]} junk',
        '{"a":"y"},null],"z":[1',
        '{"a":"y"}],"items":[{},{"a":"z"}',
        '[{}]],"items":[[],[{}]',
        '{"a":"y"},{"_seal":"#0#"}]}',
        '{"a":1.5,2.5:1}',
        '{"a":1.5,"b":01}',
        '{"a":1.}',
    ]
    for parse in (
        parse_text_map,
        lambda text: parse_record(text, ["a"]),
        lambda text: parse_records(text, ["a"]),
    ):
        assert list(evaluate(spark, parse, malformed).values()) == [None] * len(
            malformed
        )


def test_json_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "0.0001",
        "1e3",
        "-0",
        "12345678.5",
        "0.12345678901234567890123",
        "-2E+07",
        "7",
    ]
    nested = f'{{"latitude":0.0001,"all":[{",".join(numbers)}],"note":"\\":1.0, 2.50"}}'
    records = [
        f'{{"a" : {number}, "b":{nested}, "c": "{"x" * 20_000}"}}' for number in numbers
    ]
    parsed = evaluate(spark, lambda text: parse_record(text, ["a", "b"]), records)
    assert list(parsed.values()) == [(number, nested) for number in numbers]
    page = f"[{','.join(records)}]"
    assert evaluate(spark, lambda text: parse_records(text, ["a", "b"]), [page])[
        page
    ] == list(parsed.values())
    entries = {
        "latitude": "0.0001",
        "all": f"[{','.join(numbers)}]",
        "note": '":1.0, 2.50',
    }
    assert evaluate(spark, parse_text_map, [nested])[nested] == entries
    assert (
        evaluate(
            spark, lambda text: parse_decimal(parse_record(text, ["a"])["a"]), records
        )[records[1]]
        == 0.0001
    )


def test_parse_text_map_returns_strings_and_keeps_last_duplicate_key(spark):
    text = (
        '{"a": "1", "b": {"c": [1, true]}, "a": null, "d": "\\u00e9", "d": "\\u00e8"}'
    )
    entries = evaluate(spark, lambda text: map_entries(parse_text_map(text)), [text])[
        text
    ]
    assert entries == [("b", '{"c":[1,true]}'), ("a", None), ("d", "è")]


def test_city_name_mapping_is_configurable(spark):
    raw_df = make_df(
        spark, [{"city": city} for city in ("M", "Q", "q", None)], RAW_INCIDENT
    )
    for city_names, expected in [
        ({"Q": "Quillbeck"}, ["M", "Quillbeck", "q", None]),
        ({}, ["M", "Q", "q", None]),
    ]:
        assert [
            row.city for row in clean(raw_df, CleaningRules(city_names)).collect()
        ] == expected


@pytest.mark.parametrize("field", ["offense_date", "coord1", "coord2"])
def test_strict_cleaning_rejects_malformed_values_but_allows_nulls(spark, field):
    assert (
        clean(make_df(spark, [{field: None}], RAW_INCIDENT), strict=True).count() == 1
    )
    with pytest.raises(Exception, match="Malformed time or coordinate"):
        clean(make_df(spark, [{field: ""}], RAW_INCIDENT), strict=True).select(
            "city"
        ).collect()


def test_monthly_report_counts_crime_ids_and_daily_report_counts_crime_types(spark):
    incidents_df = make_df(
        spark,
        [
            make_incident("1", "2022-01-31T23:59:59.999"),
            make_incident("2", "2022-02-01"),
            make_incident("2", "2022-02-01"),
            make_incident(None, "2022-02-01", category=None),
            make_incident("3", "2022-02-11", category="Property"),
            make_incident("4", "2022-03-13T02:30", None),
            make_incident(None, None, "Arson", category=None),
        ],
    )
    expected_monthly = [
        ("Shoplifting", date(2022, 1, 1), "Theft", 1),
        ("Shoplifting", date(2022, 2, 1), "Property", 3),
        (None, date(2022, 3, 1), "Theft", 1),
        ("Arson", None, None, 0),
    ]
    expected_daily = [
        ("Shoplifting", date(2022, 1, 31), "Theft", 1),
        ("Shoplifting", date(2022, 2, 1), "Theft", 3),
        ("Shoplifting", date(2022, 2, 11), "Property", 1),
        (None, date(2022, 3, 13), "Theft", 0),
        ("Arson", None, None, 1),
    ]
    assert_same_rows(monthly_counts(incidents_df), expected_monthly)
    assert_same_rows(daily_counts(incidents_df), expected_daily)
    assert ("Shoplifting", date(2022, 2, 1), "Theft", 3) in monthly_counts(
        incidents_df, pick=F.max
    ).collect()


def test_decimal_literal_is_preserved_after_escapes_and_large_string_arrays(spark):
    prefixes = [
        '"b":"7 and 8"',
        r'"b":"an escaped \" mark"',
        r'"b":"\\"',
        '"b":[' + ",".join(['"1"'] * 100_000) + "]",
    ]
    json_df = create_local_df(
        spark, [(f'{{{prefix}, "a" : 1.50}}',) for prefix in prefixes], "text string"
    )
    assert_same_rows(
        json_df.select(parse_record(col("text"), ["a"])["a"]),
        [("1.50",)] * len(prefixes),
    )
