"""Value-level tests for cleaning, type casting and SQL literal formatting."""

import random
import struct
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from marksheet.functions.numbers import format_decimal
from marksheet.functions.text import WHITE_SPACE, strip_leading_zeros
from marksheet.operators import cleaning
from marksheet.operators.conform import conform_to_schema
from marksheet.operators.reshape import union_sources
from marksheet.schema.relational import INTEGER, REAL, TEXT
from tests.builders import frame
from tests.compare import collect_sorted_tuples


def collect_values(df) -> list:
    return [row[0] for row in df.collect()]


def test_strips_all_and_only_whitespace_characters(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    texts = [
        pattern.format(character)
        for character in characters
        for pattern in ("{}", "{}a", "a{}")
    ]
    assert len(WHITE_SPACE) == 29
    cleaned_df = cleaning.clean_strings(frame(spark, "text string", *zip(texts)))
    assert collect_values(cleaned_df) == [text.strip() or None for text in texts]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(WHITE_SPACE + "aă'\N{ZERO WIDTH SPACE}", max_size=5),
        min_size=30,
    )
)
def test_cleaning_is_idempotent_and_matches_strip_then_blank_to_null(spark, texts):
    df = frame(spark, "`a text` string", *zip(texts))
    cleaned_df = cleaning.clean_strings(df)
    assert collect_values(cleaned_df) == collect_values(
        cleaning.clean_strings(cleaned_df)
    )
    assert collect_values(cleaned_df) == collect_values(
        cleaning.blank_to_null(cleaning.strip_strings(df))
    )


def test_sentinels_become_null_only_in_specified_columns(spark):
    df = frame(
        spark,
        "grade double, average double",
        (-1.0, -1.0),
        (-2.0, -2.0),
        (-3.0, float("nan")),
    )
    cleaned_df = cleaning.nan_to_null(
        cleaning.sentinels_to_null(df, ["grade"], [-1, -2])
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (None, -2.0),
        (None, -1.0),
        (-3.0, None),
    ]


def test_strips_leading_zeros(spark):
    df = frame(spark, "code string", ("0070",), ("000",), ("0",), ("700",), ("0\n1",))
    assert collect_values(df.select(strip_leading_zeros("code"))) == [
        "70",
        "0",
        "0",
        "700",
        "\n1",
    ]


def test_sources_are_cast_before_union(spark):
    schema = StructType().add("code", TEXT).add("id", INTEGER).add("grade", REAL)
    first_df = frame(spark, "code string, id string", ("007", " 123456789012345678.0"))
    second_df = frame(
        spark,
        "grade int, id double, code double",
        (9, 12.0, 7.0),
        (None, 12.5, float("nan")),
    )
    union_df = union_sources(
        [
            ("a", conform_to_schema(first_df, schema)),
            ("b", conform_to_schema(second_df, schema)),
        ],
        "label",
    )
    assert collect_sorted_tuples(
        union_df, "source_no", "label", "id", "code", "grade"
    ) == [
        (0, "a", 123456789012345678, "007", None),
        (1, "b", None, None, None),
        (1, "b", 12, "7", 9.0),
    ]


def test_missing_required_value_raises(spark):
    df = conform_to_schema(
        frame(spark, "id string", ("1",), ("x",)),
        StructType().add("id", INTEGER),
        required=["id"],
    )
    with pytest.raises(PySparkException, match="required column id"):
        df.collect()


def test_formats_doubles_as_shortest_round_trip_strings(spark):
    rng = random.Random(1)
    numbers = [(-2.0) ** power for power in range(-900, 1000)] + [
        mark / 300 for mark in range(3001)
    ]
    numbers += [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0]
        for _ in range(3000)
    ]
    numbers += [-rng.uniform(0, 10.0 ** rng.randrange(25)) for _ in range(3000)]
    formatted = collect_values(
        frame(spark, "x double", *zip(numbers)).select(format_decimal("x"))
    )
    for number, text in zip(numbers, formatted, strict=True):
        assert float(text) == number
        if number.is_integer():
            assert text.lstrip("-").isdigit()
        else:
            assert len(Decimal(text).normalize().as_tuple().digits) == len(
                Decimal(repr(number)).as_tuple().digits
            )
            assert "E" not in text or not 0.001 <= abs(number) <= 9_999_999
