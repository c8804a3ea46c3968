"""Test column expressions against plain Python equivalents. The malformed strings are synthetic test data."""

import json
import random
import re
from datetime import UTC, date, datetime

import pytest

from quarterbook.functions import formats, parsing, periods, ratios, sql_text
from quarterbook.sources.tables import create_literal_table
from tests.compare import rows


def evaluate(spark, function, values, data_type="STRING"):
    df = create_literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in rows(df.select(function("x")))]


def generate_mutations(seeds, alphabet, count):
    rng = random.Random(1)
    for _ in range(count):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        yield "".join(chars)


def test_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    def parse_strict_date(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )
        except ValueError:
            return None

    texts = list(
        generate_mutations(
            ["2024-02-29", "2023-12-31", "0001-01-01"], "0129-+ T/\t\x7f٣", 5000
        )
    )
    assert evaluate(spark, parsing.iso_date, texts) == [
        parse_strict_date(text) for text in texts
    ]


def test_decimal_number_trims_spaces_and_rejects_malformed_input(spark):
    valid = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "5.": 5.0, "1.2E+3": 1200.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        "1,204.5",
        "12.3 (p)",
        "1e",
        "\t1",
        "1\n",
        "1 2",
    ]
    assert evaluate(spark, parsing.decimal_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_json_object_accepts_only_standard_json_objects(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    seeds = [
        '{"a":[1,{"b":null}],"c":"x\\n"}',
        "{}",
        " {}\n",
        "[{}]",
        "{},{}",
        '{"a":NaN}',
        "{'a':1}",
        "null",
        "",
    ]
    texts = [
        *generate_mutations(seeds, '{}[],:"\\ 0', 3000),
        '{},"x":{}',
        "{}}}",
        '{},"text":{}',
    ]
    actual = evaluate(
        spark, lambda text: parsing.parse_json_object(text, "").isNotNull(), texts
    )
    assert dict(zip(texts, actual, strict=True)) == {
        text: is_json_object(text) for text in texts
    }


def test_period_type_bounds_are_inclusive(spark):
    boundary_cases = {80: "quarter", 100: "quarter", 170: "half", 195: "half"}
    boundary_cases |= {260: "ytd9", 285: "ytd9", 350: "annual", 380: "annual"}
    expected = {
        None: "instant",
        **boundary_cases,
        **dict.fromkeys([-90, 0, 79, 101, 169, 196, 259, 286, 349, 381], "other"),
    }
    assert evaluate(spark, periods.period_type, expected, "INT") == list(
        expected.values()
    )


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    assert evaluate(spark, periods.utc_date, timestamps, "TIMESTAMP") == [
        date(2025, 1, 1),
        date(1969, 12, 31),
    ]
    expected_hours = [datetime(2025, 1, 1, 23), datetime(1969, 12, 31, 23)]
    assert evaluate(spark, periods.utc_hour, timestamps, "TIMESTAMP") == expected_hours


def test_formatters_match_python_formatting(spark):
    rng = random.Random(2)
    fractions = [step / 4000 for step in range(-400, 400)] + [
        -0.0,
        -1e-9,
        1e-9,
        12345.678,
    ]
    fractions += [rng.gauss(0, 1) * 10 ** rng.randint(-5, 5) for _ in range(1000)]
    amounts = [fraction * 1e11 for fraction in fractions]
    assert evaluate(spark, formats.percent_text, fractions, "DOUBLE") == [
        f"{x:.1%}" for x in fractions
    ]
    assert evaluate(spark, formats.signed_percent_text, fractions, "DOUBLE") == [
        f"{x:+.1%}" for x in fractions
    ]
    assert evaluate(spark, formats.money_text, amounts, "DOUBLE") == [
        f"${x / 1e9:,.1f}B" for x in amounts
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (formats.money_text, "n/a"),
        (formats.percent_text, "n/a"),
        (formats.signed_percent_text, None),
    ],
)
def test_formatters_handle_null(spark, function, expected):
    assert evaluate(spark, function, [None], "DOUBLE") == [expected]


def test_constant_column_has_exact_mean_and_null_correlation(spark):
    df = create_literal_table(
        spark, [(3.3, 1.0), (3.3, 2.0), (3.3, 4.0)], "x DOUBLE, y DOUBLE"
    )
    assert rows(df.agg(ratios.clamped_mean("x"), ratios.correlation("x", "y"))) == [
        (3.3, None)
    ]


def test_validate_query_returns_ok_or_rejection_reason(spark):
    expected = {
        "SELECT a, b FROM t": "ok",
        "WITH c AS (SELECT * FROM t) SELECT max(a) FROM c": "ok",
        "SELECT 1 FROM t;": "ok",
        "SELECT a FROM t -- drop": "ok",
        "/* one;\n two */ select load_date FROM t": "ok",
        "```SQL\nSELECT 1;\n```": "ok",
        "selection": "ok",
        "SELECT '--'; DROP TABLE t": "ok",
        None: sql_text.EMPTY,
        " \xa0\n": sql_text.EMPTY,
        "``````": sql_text.EMPTY,
        "SELECT 1; DROP TABLE t": sql_text.MULTIPLE_STATEMENTS,
        "SELECT 1;;": sql_text.MULTIPLE_STATEMENTS,
        "SELECT ';'": sql_text.MULTIPLE_STATEMENTS,
        "ATTACH 'x.db' AS x; SELECT * FROM x.t": sql_text.MULTIPLE_STATEMENTS,
        "EXPLAIN SELECT * FROM t": sql_text.NOT_A_QUERY,
        "DELETE FROM t": sql_text.NOT_A_QUERY,
        "-- only a comment": sql_text.NOT_A_QUERY,
        "(SELECT 1)": sql_text.NOT_A_QUERY,
        "```sql SELECT 1```": sql_text.NOT_A_QUERY,
        "SELECT * FROM (UPDATE t SET a=1, set=2)": "Forbidden keyword(s): set, update.",
        "SELECT set1 FROM t": "Forbidden keyword(s): set.",
        "SELECT 1 /* unclosed drop": "Forbidden keyword(s): drop.",
        "SELECT " + "x, " * 100_000 + "vacuum": "Forbidden keyword(s): vacuum.",
    }

    def validate(text):
        return sql_text.validate_query(
            sql_text.strip_code_fence(text),
            sql_text.strip_comments(sql_text.strip_code_fence(text)),
        )

    assert evaluate(spark, validate, expected) == list(expected.values())
