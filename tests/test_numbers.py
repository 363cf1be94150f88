"""Reading text as numbers. The junk in here is made up for the tests."""

import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwise import Field, Kind, TableContract
from layerwise.errors import FractionError
from layerwise.functions import numbers
from layerwise.functions.sql import literal, quoted
from layerwise.operators.coercion import coerce_numbers, fraction_errors
from layerwise.sources.layers import create_small_dataframe

NUMERIC_CONTRACT = TableContract((Field("whole"), Field("real", Kind.REAL)))
ANY_SHORT_TEXT = st.text("0159+-.eE \t", max_size=5)
DIGITS = st.sampled_from(
    ["", "0", "7", "120", "0" * 20, "9" * 20, "0" * 19 + "1", str(2**63)]
)
LONG_NUMBER = st.builds("{}.{}e{}".format, DIGITS, DIGITS, st.integers(-25, 25))


def evaluate(spark, texts, expression):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", expression).collect())


def test_lenient_integer_parses_varied_formats_and_nulls_invalid_input(spark):
    expected = dict.fromkeys(
        ["63", "+63", "0063", "63.", "63.000", " 63\t", "6.3E+01"], 63
    )
    expected |= {"630e-1": 63, ".5e1": 5, "-0": 0, ".0": 0, "0e99": 0, "-7": -7}
    expected |= {str(value): value for value in (2**53 + 1, 2**63 - 1, -(2**63))}
    expected |= {
        f"{2**63 - 1}.0": 2**63 - 1,
        "0" * 60 + "7": 7,
        "0e-400": 0,
        "1200e-2": 12,
    }
    expected |= {"\t-63.00 ": -63, " +7\t": 7, "-0.0": 0, f"{'9' * 18}.0": 10**18 - 1}
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "NaN",
        "inf",
        "1,5",
        "1d",
        "0x1p3",
        "1_0",
        "1e",
        "6 3",
        "63\n",
    ]
    invalid += [
        "\uff16\uff13",
        "\u0661",
        "1\u00a0",
        str(2**63),
        "1e19",
        "1e999999999999",
    ]
    fractions = [
        "63.5",
        "1e-1",
        "63.00000000000000000001",
        "1e-400",
        "0.99999999999999999999e0",
    ]
    fractions += [
        "6.30000000000000000001E1",
        "99999999999999999999.5",
        "1e-99999999999",
    ]
    expected |= dict.fromkeys(invalid + fractions)

    assert evaluate(spark, expected, numbers.lenient_integer("text")) == expected
    is_fraction = evaluate(spark, expected, numbers.is_fraction("text"))
    assert [text for text in expected if is_fraction[text]] == fractions


def test_lenient_real_accepts_infinity_and_rejects_nan(spark):
    expected = {
        ".5": 0.5,
        "14e-1": 1.4,
        " 2. ": 2.0,
        "INF": math.inf,
        "-Infinity\t": -math.inf,
    }
    expected |= dict.fromkeys(["NaN", "nan", "2f", "infinite", "1.2.3", None])
    assert evaluate(spark, expected, numbers.lenient_real("text")) == expected


def test_strict_integer_accepts_only_sign_and_digits(spark):
    expected = {"63": 63, "+063": 63, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["63.0", " 63", "63 ", "2147483648", "1e2", ""])
    assert evaluate(spark, expected, numbers.parse_strict_integer("text")) == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(ANY_SHORT_TEXT | LONG_NUMBER, min_size=150, max_size=300, unique=True))
def test_lenient_integer_matches_exact_arithmetic(spark, texts):
    def parse_exact_integer(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
            return None
        value = Fraction(text.strip())
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    expected = {text: parse_exact_integer(text) for text in texts}
    assert evaluate(spark, texts, numbers.lenient_integer("text")) == expected


def test_numeric_columns_are_widened(spark):
    rows = [(63.0, 2, "a"), (63.5, None, "b"), (math.nan, 0, "c"), (1e10, 1, "d")]
    typed_df = coerce_numbers(
        create_small_dataframe(spark, rows, "whole double, real int, note string"),
        NUMERIC_CONTRACT,
    )
    assert typed_df.dtypes == [
        ("whole", "bigint"),
        ("real", "double"),
        ("note", "string"),
    ]
    assert [row.whole for row in typed_df.collect()] == [63, None, None, 10**10]


def test_fail_on_fractions_reports_column_and_value(spark):
    rows = [("?", "1.5"), ("1e30", "1"), (" 63.5", "1")]
    raw_df = create_small_dataframe(spark, rows, "whole string, real string")
    with pytest.raises(FractionError, match=r"column whole: 63\.5$"), fraction_errors():
        coerce_numbers(raw_df, NUMERIC_CONTRACT, fail_on_fractions=True).collect()


def test_identifiers_and_literals_escape_special_characters(spark):
    values = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak"]
    values += [0.1, -1e-300, -math.inf, -5]
    name = "a`b.c d"
    df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS {quoted(name)}" for value in values)
    )
    assert list(df.first()) == values
    assert set(df.columns) == {name}
