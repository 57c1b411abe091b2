"""Tests for column expressions, using Python's string and number handling as the reference."""

import random
import re
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from stockflow.functions import parsing
from stockflow.functions.measures import format_timestamp
from tests.support import column, frame, settings


def evaluate(spark, expression, values):
    df = frame(spark, {"n": "bigint", "text": "string"}, enumerate(values))
    return column(df.withColumn("result", expression(F.col("text"))), "result")


def test_lenient_parsers_match_decimal_arithmetic(spark):
    rng = random.Random(0)

    def random_digits():
        return "".join(rng.choices("0012459999", k=rng.choice([1, 2, 3, 8, 19, 45])))

    literals = [
        rng.choice(["", "+", "-", " "])
        + rng.choice(
            [
                random_digits(),
                f".{random_digits()}",
                f"{random_digits()}.{random_digits()}",
            ]
        )
        + exponent
        for exponent in ["", "e3", "E-2", "e+17", "e-40", "e60"]
        for _ in range(150)
    ]
    literals += [
        "9223372036854775807.9",
        "-9223372036854775808.9",
        "9223372036854775808",
        "0." + "9" * 50,
    ]
    literals += ["99999999.994", "99999999.995", "-0.005", "0.004" + "9" * 50, "5."]
    numbers = [Decimal(literal) for literal in literals]
    assert evaluate(spark, parsing.lenient_integer, literals) == [
        int(n) if -(2**63) <= int(n) < 2**63 else None for n in numbers
    ]
    assert evaluate(spark, parsing.lenient_money, literals) == [
        (
            n.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if n.copy_abs() < Decimal("99999999.995")
            else None
        )
        for n in numbers
    ]


def test_lenient_integer_returns_null_for_invalid_literals(spark):
    invalid_literals = [
        "abc",
        "59,9",
        "5d",
        "inf",
        "NaN",
        "",
        ".",
        "-",
        "1e",
        "0x1",
        "5\n",
        "\t5",
        "\uff15",
        None,
    ]
    assert set(evaluate(spark, parsing.lenient_integer, invalid_literals)) == {None}
    huge_exponent = "9" * 400
    assert evaluate(
        spark,
        parsing.lenient_integer,
        [f"1e{huge_exponent}", f"1e-{huge_exponent}", f"0e{huge_exponent}"],
    ) == [None, 0, 0]


def test_strict_parsers_do_not_round_or_coerce(spark):
    assert evaluate(spark, parsing.strict_integer, [" +5 ", "5.0", "1e3"]) == [
        5,
        None,
        None,
    ]
    assert evaluate(spark, parsing.strict_money, ["-0.5", ".5", "1.005"]) == [
        Decimal("-0.50"),
        None,
        None,
    ]
    invalid_timestamps = [
        "2025-02-29",
        "2025",
        "2025-1-2",
        "2025-01-02 10:00",
        "2025-01-02 10:00:60",
    ]
    timestamps = ["2024-02-29T23:59:59", *invalid_timestamps]
    assert evaluate(spark, parsing.strict_time, timestamps) == [
        datetime(2024, 2, 29, 23, 59, 59),
        *[None] * 5,
    ]


def test_format_timestamp_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        formatted = evaluate(
            spark,
            lambda col: format_timestamp(col.cast("timestamp_ntz")),
            ["2025-03-30 02:30:00.9"],
        )
    assert formatted == ["2025-03-30 02:30:00"]
