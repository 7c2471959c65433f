"""Test column expressions against plain Python equivalents. Malformed inputs are synthetic."""

import calendar
import random
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from submart.functions.cycles import count_due_dates_through
from submart.functions.ids import id_sort_key, number_too_large
from submart.functions.instants import utc_day, utc_hour
from submart.functions.money import to_money
from submart.functions.parsing import parse_amount, parse_date
from tests.comparing import assert_rows, rows_of
from tests.sources import create_dataframe, parse_utc_timestamp


def test_parse_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    valid = {
        " 2024-02-29  ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2025-02-29",
        "2026-13-01",
        "0000-01-01",
        "2026",
        "2026-07",
        "2026-7-4",
        "+2026-07-04",
        "12026-07-04",
        "2026-07-04T00",
        "2026-07-04 10:00",
        "\t2026-07-04",
        "2026-07-04\n",
        "２０２６-07-04",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    input_df = create_dataframe(spark, [(text,) for text in expected], "text string")
    assert_rows(input_df.select("text", parse_date("text")), expected.items())


def test_parse_amount_accepts_only_plain_decimals_within_range(spark):
    valid = {
        "10.005": "10.01",
        "-10.005": "-10.01",
        " +.5 ": "0.5",
        "7.": "7",
        "0" * 50 + "3": "3",
    }
    valid |= {"9999999999.994": "9999999999.99", "0.004" + "9" * 60: "0"}
    invalid = [
        "9999999999.995",
        "9" * 60,
        "1e3",
        "1,200",
        "1 200",
        "NaN",
        "12\t",
        ".",
        "-",
        "",
        None,
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    input_df = create_dataframe(spark, [(text,) for text in expected], "text string")
    assert_rows(input_df.select("text", parse_amount("text")), expected.items())


def test_ids_sort_by_concatenated_digits_then_lexicographically(spark):
    def reference_sort_key(tx_id: str) -> tuple:
        digits = re.sub("[^0-9]", "", tx_id)
        return not digits, int(digits or 0), tx_id

    rng = random.Random(1)
    ids = {
        "".join(rng.choices("0019aZ -٣𝒜", k=rng.choice([0, 1, 2, 3, 5, 60])))
        for _ in range(2000)
    }
    sorted_df = create_dataframe(
        spark, [(tx_id,) for tx_id in (None, *ids)], "tx_id string"
    ).orderBy(id_sort_key(col("tx_id")))
    assert [tx_id for (tx_id,) in rows_of(sorted_df)] == [
        *sorted(ids, key=reference_sort_key),
        None,
    ]


def test_id_overflows_only_above_max_bigint(spark):
    expected = {
        f"a{2**63 - 1}": False,
        f"a{2**63}": True,
        "0" * 30 + "7": False,
        "1-" * 20: True,
        "x" * 30: False,
    }
    ids_df = create_dataframe(spark, [(tx_id,) for tx_id in expected], "tx_id string")
    assert_rows(
        ids_df.select("tx_id", number_too_large(col("tx_id"))), expected.items()
    )


def test_to_money_rounds_half_up_without_intermediate_rounding(spark):
    cases = [
        (units, days)
        for units in (*range(-90, 91), 10**17 + 1)
        for days in (1, 28, 29, 30, 31)
    ]
    expected = [
        (Decimal(units) / (1200 * days)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for units, days in cases
    ]
    result_df = create_dataframe(spark, cases, "units bigint, days int").select(
        "*", to_money("units", col("days"))
    )
    assert_rows(result_df, [(*case, amount) for case, amount in zip(cases, expected)])


def test_due_dates_clamp_to_month_end(spark):
    def add_months(start: date, months: int) -> date:
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        return date(
            year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
        )

    cases = [
        (
            plan,
            start,
            None,
            day,
            sum(add_months(start, n * cycle_months) <= day for n in range(20)),
        )
        for plan, cycle_months in (("Annual", 12), ("Monthly", 1), (None, 1))
        for start in (date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 1))
        for day in (date(2024, 1, 1) + timedelta(n) for n in range(460))
    ]
    input_df = create_dataframe(
        spark,
        cases,
        "plan_type string, start_date date, end_date date, day date, due bigint",
    )
    assert_rows(input_df.withColumn("due", count_due_dates_through(col("day"))), cases)


def test_utc_hour_and_day_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps_df = create_dataframe(
        spark,
        [
            (parse_utc_timestamp("2026-07-01 23:59:59.999999"),),
            (parse_utc_timestamp("1969-12-31 23:30"),),
        ],
        "at timestamp",
    )
    assert_rows(
        timestamps_df.select(utc_hour("at"), utc_day("at")),
        [
            (parse_utc_timestamp("2026-07-01 23:00"), date(2026, 7, 1)),
            (parse_utc_timestamp("1969-12-31 23:00"), date(1969, 12, 31)),
        ],
    )
