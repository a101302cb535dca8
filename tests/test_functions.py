"""Test cleaning, money and date expressions against manually calculated values. Email addresses are fictitious."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tillhouse.functions import cleaning, dates, file_text
from tillhouse.functions.amounts import line_amount
from tillhouse.plans import gold, silver
from tillhouse.sources.scratch import create_literal_df


def evaluate(spark, expression, data_type: str, values, column: str = "x") -> dict:
    input_df = create_literal_df(
        spark, [(value,) for value in values], f"{column} {data_type}"
    )
    results = input_df.select(
        F.expr(expression) if isinstance(expression, str) else expression
    ).collect()
    return {value: result for value, (result,) in zip(values, results, strict=True)}


@pytest.mark.parametrize(
    "cleaner, data_type, cases",
    [
        (
            cleaning.trimmed,
            "string",
            {"  a b ": "a b", "\ta\u00a0": "\ta\u00a0", " ": "", None: None},
        ),
        (
            cleaning.lower_cased,
            "string",
            {" APLICACIÓN ": "aplicación", "O\u0301": "o\u0301"},
        ),
        (
            cleaning.title_cased,
            "string",
            {
                "villa DE leyva": "Villa De Leyva",
                "o'neil-smith": "O'neil-smith",
                " ñu  él": "Ñu  Él",
                "\tAB": "\tab",
            },
        ),
        (
            cleaning.folded,
            "string",
            dict.fromkeys(["Perú", "PERU\u0301", "\tpe ru\u00a0"], "peru"),
        ),
        (
            cleaning.iso_date,
            "string",
            {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)},
        ),
        (
            cleaning.iso_date,
            "string",
            dict.fromkeys(
                [
                    "2023-02-29",
                    "2024-1-5",
                    "2024-01-05 ",
                    "2024-01-05\n",
                    "2024-01-05T00",
                    "2024",
                    "",
                ]
            ),
        ),
        (cleaning.units, "bigint", {2**31 - 1: 2**31 - 1, 2**31: None, -5: -5}),
        (
            cleaning.money,
            "double",
            {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 0.004: Decimal(0)},
        ),
        (cleaning.money, "double", dict.fromkeys([1e16, float("inf"), float("nan")])),
        (
            cleaning.fraction,
            "double",
            {0.12345: Decimal("0.1235"), 1.00004: Decimal(1), 99999.99995: None},
        ),
    ],
)
def test_cleaning_function(spark, cleaner, data_type, cases):
    assert evaluate(spark, cleaner("x"), data_type, cases) == cases


def test_email_validation_requires_full_match_and_literal_dot(spark):
    cases = {
        "a.b+c@example.com": True,
        "a@bcom": False,
        "a@example.c": False,
        "a@example.com\n": False,
        None: None,
    }
    assert evaluate(spark, silver.VALID_EMAIL, "string", cases, "email") == cases


def test_line_amount_is_rounded_once_and_null_on_overflow(spark):
    cases = [
        (3, Decimal("0.05"), Decimal("0.1"), Decimal("0.14")),
        (1, Decimal("0.01"), Decimal("0.5001"), Decimal("0")),
        (1, Decimal("0.01"), Decimal("1.5"), Decimal("-0.01")),
        (2**31 - 1, Decimal("9999999999999999.99"), Decimal("1"), Decimal("0")),
        (2, Decimal("9999999999999999.99"), Decimal("0"), None),
        (2, Decimal("1"), None, None),
    ]
    schema = "cantidad int, precio_unitario decimal(18,2), descuento decimal(9,4)"
    lines_df = create_literal_df(spark, [case[:3] for case in cases], schema)
    assert lines_df.select("*", line_amount()).collect() == cases


def test_date_dimension_uses_iso_weeks_and_numbers_weekdays_from_sunday(spark):
    order_dates = [date(2023, 1, 1), date(2024, 12, 30), date(2023, 1, 1), None]
    assert collect_sorted(
        gold.build_date_dimension(
            create_literal_df(spark, list(zip(order_dates)), "fecha_pedido date")
        )
    ) == [
        (20230101, order_dates[0], 2023, 1, 1, "January", 1, 1, "Sunday", 52),
        (20241230, order_dates[1], 2024, 4, 12, "December", 30, 2, "Monday", 1),
    ]


def test_timestamps_convert_to_utc_dates_and_shift_by_elapsed_time(spark):
    before_dst_change = datetime(2024, 9, 8, 1, tzinfo=UTC)
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
        before_dst_change,
    ]
    assert evaluate(spark, dates.utc_date("x"), "timestamp", timestamps) == {
        x: x.date() for x in timestamps
    }
    elapsed_hours = dates.hours_between(
        "x", dates.shift_timestamp("x", timedelta(days=2))
    )
    assert evaluate(spark, elapsed_hours, "timestamp", timestamps) == dict.fromkeys(
        timestamps, 48
    )


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "bigint",
            {
                "-12": -12,
                "+007": 7,
                "1.0": None,
                "9223372036854775808": None,
                "N/D": None,
            },
        ),
        (
            "double",
            {
                "1e3": 1000.0,
                ".5": 0.5,
                "12,50": None,
                "10%": None,
                "NaN": None,
                "1d": None,
            },
        ),
    ],
)
def test_parses_numeric_strings(spark, data_type, cases):
    assert (
        evaluate(spark, file_text.parse_as_type(F.col("x"), data_type), "string", cases)
        == cases
    )


def test_csv_parsing_unquotes_fields_and_preserves_content(spark):
    cases = {
        '1,"a, ""b""", c ,,""': ["1", 'a, "b"', " c ", None, None],
        '27" monitor,': ['27" monitor', None],
    }
    parsed_fields = F.transform(
        file_text.tokenize_csv_line(F.col("x")), file_text.csv_value
    )
    assert evaluate(spark, parsed_fields, "string", cases) == cases


def test_json_validation_requires_complete_array_of_flat_objects(spark):
    large_json = (
        "[" + ",".join(['{"a": "' + "x\\n" * 50 + '", "b": -1.5e3}'] * 20_000) + "]"
    )
    valid_inputs = ["[]", ' [\n{ }, {"a": null}\n]\n', large_json]
    # Synthetic inputs that are deliberately invalid.
    invalid_inputs = [
        "",
        "{}",
        "[1]",
        "[{}] []",
        "[{},]",
        '[{"a": [1]}]',
        '[{"a": 01}]',
        "[{'a': 1}]",
        large_json[:-1],
    ]
    cases = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    assert (
        evaluate(spark, file_text.is_json_records(F.col("x")), "string", cases) == cases
    )
