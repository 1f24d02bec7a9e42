"""Tests for parsing raw text into dates, amounts and names. The malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tests.building import make_df
from tillcast.functions import parsing


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_valid_dates(spark):
    expected = {
        "1/5/2015": datetime(2015, 1, 5),
        "  01/31/2015 ": datetime(2015, 1, 31),
        "2/29/2020": datetime(2020, 2, 29),
        " 2021-03-04 ": datetime(2021, 3, 4),
        "2021-03-04 10:11:12": datetime(2021, 3, 4, 10, 11, 12),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    assert apply_to_texts(spark, parsing.parse_date, expected) == expected


def test_invalid_dates_are_null(spark):
    texts = [
        None,
        "",
        "NA",
        "2/30/2021",
        "2/29/2100",
        "13/1/2021",
        "0/1/2021",
        "1/5/21",
        "45123",
    ]
    texts += [
        "3/4/2022 10:00",
        "2021-3-4",
        "2021-03",
        "2021-03-04 24:00:00",
        "2021-03-04 10:11",
    ]
    texts += [
        "2021-03-04T10:11:12Z",
        "2021-03-04\n",
        "\t1/5/2015",
        "١/٥/2015",
        "04.03.2021",
    ]
    assert set(apply_to_texts(spark, parsing.parse_date, texts).values()) == {None}


def test_dates_are_limited_to_plausible_years(spark):
    for template in ("12/31/{}", "{}-01-01"):
        parsed = apply_to_texts(
            spark, parsing.parse_date, map(template.format, range(1000, 3000))
        )
        assert sorted(ts.year for ts in parsed.values() if ts) == list(
            range(1678, 2262)
        )


def test_date_formats_are_configurable(spark):
    def parse_day_first(text):
        return parsing.parse_date(text, [parsing.DAY_FIRST])

    expected = {"4.3.2021": datetime(2021, 3, 4), "13/1/2021": datetime(2021, 1, 13)}
    assert apply_to_texts(spark, parse_day_first, expected) == expected


def test_valid_amounts(spark):
    expected = {
        " +12.5 ": "12.5",
        "5.": "5",
        "-.5": "-0.5",
        "1.5E2": "150",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.00004999": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "99999999999999.99994": "99999999999999.9999",
    }
    amounts = apply_to_texts(spark, parsing.parse_amount, expected)
    assert amounts == {text: Decimal(value) for text, value in expected.items()}


def test_invalid_amounts_are_null(spark):
    texts = [
        None,
        "",
        "NaN",
        "inf",
        "3d",
        "1,234.50",
        "$18.00",
        "-",
        ".",
        "1.2.3",
        "0x10",
        "1\n",
    ]
    texts += ["1e20", "1e999999999", "99999999999999.99995"]
    assert set(apply_to_texts(spark, parsing.parse_amount, texts).values()) == {None}


def test_missing_value_tokens_require_exact_match(spark):
    expected = {
        None: True,
        "": True,
        "N/A": True,
        "NaN": True,
        " NA": False,
        "null": False,
    }
    assert apply_to_texts(spark, parsing.is_missing, expected) == expected


def test_name_normalisation_matches_in_python_and_spark(spark):
    assert parsing.normalise_name(" Sub-Category No. ") == "_sub_category_no_"
    names = ["Équipe No.", bytes(range(1, 256)).decode("latin-1")]
    expected = {name: parsing.normalise_name(name) for name in names}
    assert apply_to_texts(spark, parsing.normalise_header_name, names) == expected
