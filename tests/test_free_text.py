"""Tests for parsing free-text money, dates and durations against hand-computed values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from recordflow.operators.normalize import (
    extract_id,
    normalize_dates,
    normalize_durations,
    normalize_money,
)
from recordflow.plans import rules
from recordflow.plans.records import parse_amounts, with_texts
from tests.support import assert_rows_equal, create_df, create_records_df


def create_texts_df(spark, value):
    record = dict.fromkeys(rules.PARSED_FIELDS.values(), value)
    return with_texts(create_records_df(spark, [record]), rules.PARSED_FIELDS)


@pytest.mark.parametrize(
    ("value", "dollars"),
    [
        ("$2.5 million", 2.5e6),
        ("$1.5 Billion", 1.5e9),
        ("$3 millon", 3e6),
        ("$3\u00a0million", 3e6),
        ("$12,345,678", 12_345_678),
        (["US$", "30 million"], 30e6),
        ("$10–12 million", 12e6),
        ("$10-$12 million", 12e6),
        ("$5 million (1990–91)", None),
        ("$5 million\n(1990–91)", 5e6),
        ("$5 million\r(1990–91)", None),
        ("$5 million (re-release)", 5e6),
        ("HK$3 million", 3e6),
        ("£3 million", None),
        ("$500", None),
        ("$1,234 million", None),
        ("$1.234", 1.234),
        ("$1.234.567", None),
        (None, None),
    ],
)
def test_parses_dollar_amounts(spark, value, dollars):
    amounts_df = parse_amounts(create_texts_df(spark, value))
    assert_rows_equal(amounts_df.select("box_office", "budget"), [(dollars, dollars)])


def test_strips_citations_from_budget_only(spark):
    amounts_df = parse_amounts(create_texts_df(spark, "$4[2] million"))
    assert_rows_equal(amounts_df.select("box_office", "budget"), [(None, 4e6)])


@pytest.mark.parametrize(
    ("value", "day"),
    [
        ("July 14, 1996", date(1996, 7, 14)),
        ("July\u00a014,\u00a01996", date(1996, 7, 14)),
        ("1996/07/14", date(1996, 7, 14)),
        ("14 July 1996", date(1996, 7, 1)),
        (["14 July 1996", "(", "1996-07-14", ")"], date(1996, 7, 1)),
        ("July 4, 1996", date(1996, 1, 1)),
        ("1996-07-04", date(1996, 1, 1)),
        ("july 14, 1996", date(1996, 1, 1)),
        (2001, date(2001, 1, 1)),
        ("February 30, 1996 or 1997", None),
        ("0000", None),
        ("TBA", None),
        (None, None),
    ],
)
def test_parses_dates(spark, value, day):
    dates_df = normalize_dates(create_texts_df(spark, value), "release_date", "day")
    assert_rows_equal(dates_df.select("day"), [(day,)])


def test_date_parsing_supports_ignore_case(spark):
    texts_df = create_texts_df(spark, "DECEMBER 14, 1996")
    dates_df = normalize_dates(texts_df, "release_date", "day", ignore_case=True)
    assert_rows_equal(dates_df.select("day"), [(date(1996, 12, 14),)])


@pytest.mark.parametrize(
    ("value", "minutes"),
    [
        ("102 minutes", 102),
        (["102 min", "110 min"], 102),
        ("1 hour 30 minutes", 90),
        ("1h30", 90),
        ("2 hrs", 120),
        ("1 hr, 30 min", 60),
        ("90–100 minutes", 100),
        ("1.5 hours", 300),
        ("95 Minutes", 0),
        (95, 0),
        ("", 0),
        (None, None),
    ],
)
def test_parses_durations(spark, value, minutes):
    durations_df = normalize_durations(
        create_texts_df(spark, value), "running_time", "minutes"
    )
    assert_rows_equal(durations_df.select("minutes"), [(minutes,)])


@pytest.mark.parametrize(
    ("normalize", "text"),
    [(normalize_money, "$1.234.567"), (normalize_dates, "February 30, 1996")],
)
def test_raises_only_for_invalid_values_that_match_a_pattern(spark, normalize, text):
    unmatched_df = create_df(spark, "text string", [("TBA",), (None,)])
    assert_rows_equal(
        normalize(unmatched_df, "text", "text", on_error="raise"), [(None,), (None,)]
    )
    with pytest.raises(PySparkException, match="cannot read"):
        normalize(
            create_df(spark, "text string", [(text,)]), "text", "x", on_error="raise"
        ).collect()


def test_extracts_seven_digit_imdb_ids(spark):
    links_df = create_df(
        spark, "link string", [("/title/tt12345678/",), ("/tt123456/",), (None,)]
    )
    ids_df = extract_id(links_df, "link", rules.IMDB_ID_PATTERN, "code").select("code")
    assert_rows_equal(ids_df, [("tt1234567",), (None,), (None,)])
