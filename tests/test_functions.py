"""Tests for column functions that differ from Spark built-ins. Malformed inputs are synthetic."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from quayside.functions import geo, labels, numbers, parsing, statistics
from quayside.sources.tables import create_small_df
from tests.support import collect_column, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, request):
    """Apply a column function to a list of values, with ANSI mode on and off."""

    def run(column_fn, values, data_type="string"):
        df = create_small_df(
            spark, enumerate(values), f"row_no bigint, value {data_type}"
        )
        return collect_column(
            df.withColumn("value", column_fn(F.col("value"))), "value"
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield run


def test_parse_number_accepts_only_finite_decimals(apply):
    valid = {
        "12.5": 12.5,
        " 12.5\t": 12.5,
        "\u00a0+9": 9,
        "14.": 14,
        ".5": 0.5,
        "-1.35E1": -13.5,
    }
    invalid = [
        "12d",
        "1f",
        "12,5",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1e",
        ".",
        "",
        "1 2",
        "١",
        None,
    ]
    assert apply(parsing.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_rejects_fractions_and_overflow(apply):
    valid = {
        "2023": 2023,
        "2023.0": 2023,
        " +2.023e3 ": 2023,
        "-0.0": 0,
        "0e999999999": 0,
    }
    valid |= {str(n): n for n in (2**53 + 1, 2**63 - 1, -(2**63))} | {
        f"{2**53 + 1}.0": 2**53 + 1
    }
    invalid = [
        "2023.5",
        "0.5",
        str(2**63),
        "1e19",
        "1e-300",
        "1e999999999",
        "12d",
        "1,234",
        "",
        None,
    ]
    valid |= {
        "202300e-2": 2023,
        ".2023e4": 2023,
        "20.": 20,
        f"7.{'0' * 60}": 7,
        "0.001e21": 10**18,
    }
    invalid += ["2023.00000000000000000001", "1e-400", "202301e-2", f"7.{'0' * 60}1"]
    assert apply(parsing.parse_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_date_requires_valid_date_in_exact_format(apply):
    invalid = [
        "2021-02-29",
        "2021-3-1",
        "2021-03",
        "2021-03-01 ",
        "2021-03-01\n",
        "0000-01-01",
        None,
    ]
    assert apply(parsing.parse_date, invalid) == [None] * len(invalid)
    assert apply(parsing.parse_date, ["2020-02-29"]) == [date(2020, 2, 29)]


def test_parse_date_uses_first_matching_format(spark, apply):
    formats = [
        "yyyy-MM-dd HH:mm:ss",
        "yyyy-MM",
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "yyyyMMddTHH",
    ]
    valid = {
        "2021-03-28 02:30:00": (date(2021, 3, 28), formats[0]),
        "2021-03": (date(2021, 3, 1), formats[1]),
        "01/03/2021": (date(2021, 1, 3), formats[2]),
        "13/03/2021": (date(2021, 3, 13), formats[3]),
        "20210304T05": (date(2021, 3, 4), formats[4]),
    }
    invalid = [
        "2021-03-01 24:00:00",
        "2021-03-01 00:00:60",
        "2021-13",
        "1/3/2021",
        " 2021-03",
        None,
    ]

    def parse_with_format(col):
        return struct(
            parsing.parse_date(col, formats), parsing.detect_date_format(col, formats)
        )

    # The first timestamp falls in this time zone's daylight saving time gap.
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        assert apply(parse_with_format, [*valid, *invalid]) == [
            *valid.values(),
            *[(None, None)] * len(invalid),
        ]
    for invalid_format in ("MM/dd", "yy-MM", "yyyy-MMM", "yyyy-MM-MM"):
        with pytest.raises(ValueError, match="is no date format"):
            parsing.parse_date(lit(""), [invalid_format])


def test_strict_parse_date_raises_on_invalid_input_but_allows_nulls(apply):
    def parse_strict(col):
        return parsing.parse_date(col, strict=True)

    assert apply(parse_strict, ["2021-03-01", None]) == [date(2021, 3, 1), None]
    with pytest.raises(PySparkException, match="Not a yyyy-MM-dd date: mars 2020"):
        apply(parse_strict, ["mars 2020"])


def test_encode_yes_no_requires_exact_match_after_trimming(apply):
    values = ["Yes", "\tYes", "Yes\u00a0", "yes", "Yes!", "No", None]
    assert apply(parsing.encode_yes_no, values) == [1, 1, 1, 0, 0, 0, 0]


def test_normalize_name_preserves_punctuation(apply):
    names = [" LPI  Score\t", "Max-Depth", "\u00a0ÉTÉ Sec"]
    assert apply(parsing.normalize_name, names) == [
        "lpi__score",
        "max-depth",
        "été_sec",
    ]


def test_null_if_missing_requires_exact_token_match(apply):
    assert apply(parsing.null_if_missing, ["", "N/A", " NA", "na"]) == [
        None,
        None,
        " NA",
        "na",
    ]


@pytest.mark.parametrize("decimals", [0, 1, 3])
def test_round_half_even_matches_numpy(apply, decimals):
    values = (np.arange(-2000, 2000) + 0.5) / 10**decimals
    rounded = apply(
        lambda col: numbers.round_half_even(col, decimals), values.tolist(), "double"
    )
    assert rounded == np.round(values, decimals).tolist()


def test_non_finite_numbers_become_null(apply):
    values = [1e308, math.nan, math.inf, -math.inf, None]
    assert apply(numbers.finite, values, "double") == [1e308, None, None, None, None]


def test_cut_is_right_closed_and_threshold_label_is_left_closed(apply):
    values = [0, 1, 2, 3, None]
    cut_labels = apply(lambda col: labels.cut(col, [0, 1, 2], "ab"), values, "double")
    threshold_labels = apply(
        lambda col: labels.threshold_label(col, [1, 2], "abc"), values, "double"
    )
    assert cut_labels == [None, "a", "b", None, None]
    assert threshold_labels == ["a", "b", "c", "c", "c"]


def test_label_formatting_and_mapping(apply):
    amounts = [1234.125, -1, None]
    formatted = apply(
        lambda col: labels.format_value(col, 2, "$", "T"), amounts, "double"
    )
    assert formatted == ["$1234.12T", "$-1.00T", None]
    names = ["Port of Port of A", "port of B", None]
    assert apply(labels.display_name, names) == ["A", "port of B", None]
    sizes = apply(
        lambda col: labels.map_values(col, {"L": "Large"}, "?"), ["L", "l", None]
    )
    assert sizes == ["Large", "?", "?"]


def test_total_preserves_precision_with_large_amounts(spark):
    amounts_df = create_small_df(
        spark, [(8e15,), *[(0.25,)] * 400], "value double"
    ).coalesce(1)
    assert amounts_df.agg(numbers.total(F.col("value"))).first()[0] == 8e15 + 100
    assert amounts_df.limit(0).agg(numbers.total(F.col("value"))).first()[0] == 0


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7)
    assert df.agg(statistics.pearson(lit(0.1), F.col("id"))).first()[0] is None


@pytest.mark.parametrize(
    ("a", "b", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((90, 5), (90, 77), 0),
        ((0, 0), (0, 180), 180),
    ],
)
def test_great_circle_distance_handles_antimeridian_and_poles(spark, a, b, degrees):
    endpoints = (geo.to_cartesian(lit(lat), lit(lon)) for lat, lon in (a, b))
    distance = spark.range(1).select(geo.great_circle_km(*endpoints)).first()[0]
    assert distance == pytest.approx(
        math.radians(degrees) * geo.EARTH_RADIUS_KM, abs=1e-6
    )
