"""Test lenient parsing of individual values. The malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tillhouse.functions.parsing import (
    parse_amount,
    parse_integer,
    parse_precise_time,
    parse_time,
)

VALID_TIMESTAMPS = {
    "2025-01-05 10:15:00.123456 UTC": datetime(2025, 1, 5, 10, 15, 0, 123000),
    "2025-01-05 10:15:00.1235": datetime(2025, 1, 5, 10, 15, 0, 124000),
    "2025-01-05 10:15:00.123499999": datetime(2025, 1, 5, 10, 15, 0, 123000),
    "2025-01-05T10:15:00.1Z": datetime(2025, 1, 5, 10, 15, 0, 100000),
    "  2025-01-05 10:15:00-08:00 ": datetime(2025, 1, 5, 10, 15),
    "2025-01-05 UTC 10:15:00 UTC": datetime(2025, 1, 5, 10, 15),
    "2024-02-29": datetime(2024, 2, 29),
    "2024-12-31 23:59:59.9995": datetime(2025, 1, 1),
    "1969-12-31 23:59:59.9994": datetime(1969, 12, 31, 23, 59, 59, 999000),
    "9999-12-31 23:59:59.9999999": datetime(9999, 12, 31, 23, 59, 59, 999000),
    # This time falls in a DST gap in the Spark session time zone.
    "2025-03-09 02:30:00.0005": datetime(2025, 3, 9, 2, 30, 0, 1000),
}
INVALID_TIMESTAMPS = [
    *(
        "2025-01",
        "01/05/2025",
        "2025-1-5",
        "2025-02-30",
        "0000-01-01",
        "2025-01-05Z",
        "２０２５-01-05",
    ),
    *(
        "2025-01-05 10:15",
        "2025-01-05 24:00:00",
        "2025-01-05 10:15:60",
        "2025-01-05 10:15:00.",
    ),
    *(
        "2025-01-05 10:15:00.1234567891",
        "2025-01-05 10:15:00 utc",
        "2025-01-05\r",
        "2025-01-05\n",
        "\t2025-01-05",
    ),
]
VALID_AMOUNTS = {
    " 12.345 ": Decimal("12.35"),
    "-12.345": Decimal("-12.35"),
    "0.004999999999": Decimal(0),
    "+7.": Decimal(7),
    ".5": Decimal("0.5"),
    "9999999999999999.99": Decimal("9999999999999999.99"),
    "0" * 45 + "1.5": Decimal("1.5"),
    "1.00" + "4" + "9" * 60: Decimal(1),
}
INVALID_AMOUNTS = [
    ".",
    "-",
    "2e2",
    "1,204.5",
    "$5.00",
    "1.2.3",
    "- 5",
    "5\r",
    "5\n",
    "٥",
    "NaN",
    "9999999999999999.995",
]
VALID_INTEGERS = {
    " 3 ": 3,
    "+0": 0,
    "007": 7,
    "-2147483648": -(2**31),
    "2147483647": 2**31 - 1,
}
INVALID_INTEGERS = ["3.0", "3.", "2147483648", "1e2", "3\t", "+", "٣"]


def apply_parser(spark, parse, texts) -> dict:
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(df.select("text", parse("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "values", "failures"),
    [
        (parse_time, VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        (parse_amount, VALID_AMOUNTS, INVALID_AMOUNTS),
        (parse_integer, VALID_INTEGERS, INVALID_INTEGERS),
    ],
    ids=["time", "amount", "integer"],
)
def test_parses_valid_input_and_returns_null_for_invalid_input(
    spark, configure, ansi, parse, values, failures
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = values | dict.fromkeys([*failures, None, "", " ", "n/a"])
    assert apply_parser(spark, parse, expected) == expected


def test_parse_precise_time_truncates_to_microseconds(spark):
    text = "2024-12-31 23:59:59.999999999 UTC"
    assert apply_parser(spark, parse_precise_time, [text]) == {
        text: datetime(2024, 12, 31, 23, 59, 59, 999999)
    }
