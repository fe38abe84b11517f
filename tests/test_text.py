from datetime import date

import pytest

from ridelake.functions.text import decimal_number, iso_date, whole_number
from tests.support import settings

CASES = {
    whole_number: {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            ["1" * 19, "1.0", "1,250", "", " ", "7\n", "\t7", "٧", "- 1", "1e3", None]
        ),
    },
    decimal_number: {
        " 8.25 ": 8.25,
        "-7": -7.0,
        **dict.fromkeys(["7.", ".5", "8,5", "NaN", "1e3", "7d", None]),
    },
    iso_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-1",
                "2024-03",
                "Mar-24",
                "2024-01-01 00:00",
                "2024-01-01\n",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", CASES)
def test_parses_only_strict_formats(spark, read, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = spark.createDataFrame(
            [(text,) for text in CASES[read]], "text string"
        )
        assert dict(input_df.select("text", read("text")).collect()) == CASES[read]
