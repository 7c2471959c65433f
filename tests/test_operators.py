"""Test generic operators against brute-force implementations on random data with key skew, ties and nulls."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import asc, col, desc

from submart.operators.as_of import as_of_join
from submart.operators.compare import diff_snapshots
from submart.operators.components import connected_components
from submart.operators.dedupe import (
    find_key_violations,
    get_latest_records,
    deduplicate_dropping_conflicts,
)
from submart.operators.intervals import sessionize_intervals
from submart.operators.joins import ROWS_PER_SALT_BUCKET, salted_join
from submart.operators.ordering import with_preceding_extreme, with_global_row_number
from submart.operators.spans import compute_monthly_totals
from submart.operators.versions import build_scd2_history
from tests.comparing import assert_rows, assert_tables_equal, rows_of
from tests.sources import create_dataframe, parse_utc_timestamp

SKEWED_KEYS = ["busy"] * 3 + ["a", "b", "c", "", None]


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_table_plans, draw, how):
    facts_df = create_dataframe(
        spark,
        [(draw.choice(SKEWED_KEYS), n) for n in range(10 * ROWS_PER_SALT_BUCKET)],
        "key string, id int",
    )
    lookup_df = create_dataframe(
        spark,
        [("busy", 1), ("busy", 2), ("a", 3), ("", 4), (None, 5), ("z", 6)],
        "key string, value int",
    )
    assert_tables_equal(
        salted_join(facts_df, lookup_df, ["key"], ["id"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "event_count", [4, 120], ids=["ranges without events", "simultaneous events"]
)
def test_as_of_join_matches_latest_event(spark, large_table_plans, draw, event_count):
    def find_latest_event(key: str | None, as_of: int) -> int | None:
        candidates = [
            (event_time, event_id)
            for event_key, event_time, event_id in events
            if key is not None and event_key == key and event_time <= as_of
        ]
        return max(candidates)[1] if candidates else None

    events = [
        (draw.choice(SKEWED_KEYS), draw.randrange(-200, 200, 5), n)
        for n in range(event_count)
    ]
    probes = [(draw.choice(SKEWED_KEYS), draw.randrange(-220, 220)) for _ in range(900)]
    joined_df = as_of_join(
        create_dataframe(spark, probes, "key string, at bigint"),
        create_dataframe(spark, events, "key string, at bigint, event int"),
        "key",
    )
    assert_rows(
        joined_df,
        [(key, as_of, find_latest_event(key, as_of)) for key, as_of in probes],
    )


@pytest.mark.parametrize("best", [max, min])
def test_preceding_extreme_propagates_across_range_partitions_but_not_keys(
    spark, large_table_plans, draw, best
):
    def find_preceding_extreme(key: str | None, position: int) -> int | None:
        return best(
            (
                v
                for k, _, v in rows[:position]
                if key is not None and k == key and v is not None
            ),
            default=None,
        )

    rows = [
        (draw.choice(SKEWED_KEYS), n, draw.choice([None, draw.randrange(-500, 500)]))
        for n in range(900)
    ]
    input_df = create_dataframe(spark, rows, "key string, place int, value int")
    result_df = with_preceding_extreme(
        input_df, "key", ["place"], col("value"), highest=best is max
    )
    assert_rows(
        result_df,
        [
            (key, position, value, find_preceding_extreme(key, position))
            for key, position, value in rows
        ],
    )


def test_connected_components_handles_chain_star_and_ring_graphs(spark, draw):
    nodes = draw.sample(range(1000), 120)
    chain = nodes[:60]
    star = nodes[60:100]
    ring = nodes[100:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(ring + ring[:2]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(create_dataframe(spark, edges, "a int, b int")), expected
    )


def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, large_table_plans, draw
):
    rows = [(draw.choice([5, 5, draw.randrange(100)]), n) for n in range(3000)]
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    running_totals = list(accumulate(amount for amount, _ in sorted_rows))
    expected = [
        (*row, n + 1, len(rows), running_totals[n], running_totals[-1])
        for n, row in enumerate(sorted_rows)
    ]
    amounts_df = create_dataframe(spark, rows, "amount bigint, id int")
    assert_rows(
        with_global_row_number(
            amounts_df, [desc("amount"), asc("id")], running="amount"
        ),
        expected,
    )


@pytest.mark.parametrize("through", [None, 30, 90])
def test_monthly_totals_match_sum_over_expanded_spans(spark, draw, through):
    first_months = [draw.randrange(60) for _ in range(80)]
    spans = [
        (
            draw.choice(SKEWED_KEYS),
            first,
            first + draw.randrange(4),
            draw.randrange(-9, 9),
        )
        for first in first_months
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        key_spans = [span[1:] for span in spans if span[0] == key]
        months = range(
            min(key_spans)[0], (through or max(last for _, last, _ in key_spans)) + 1
        )
        expected += [
            (
                key,
                m,
                sum(value for first, last, value in key_spans if first <= m <= last),
            )
            for m in months
        ]
    spans_df = create_dataframe(
        spark, spans, "key string, first_month int, last_month int, value int"
    )
    assert_rows(compute_monthly_totals(spans_df, ["key"], ["value"], through), expected)


def test_nested_intervals_share_session_of_enclosing_interval(spark):
    expected = [
        (0, 20, None, 1),
        (2, 3, -18, 1),
        (10, 11, -10, 1),
        (21, 22, 1, 1),
        (24, 24, 2, 2),
    ]
    intervals_df = create_dataframe(
        spark,
        [("k", first, last) for first, last, *_ in expected],
        "key string, first int, last int",
    )
    assert_rows(
        sessionize_intervals(intervals_df, ["key"], max_gap=1).drop("key"), expected
    )


def test_scd2_history_matches_event_replay(spark, large_table_plans, settings, draw):
    settings({"spark.sql.shuffle.partitions": "90"})
    events, expected = [], []
    for key in "abc":
        minute_offsets = sorted(draw.sample(range(0, 3000, 10), 100))
        current_price, history = None, []
        for changed_at in (
            None,
            *(
                parse_utc_timestamp("2026-07-01") + timedelta(minutes=n)
                for n in minute_offsets
            ),
        ):
            price = draw.choice(
                [current_price, current_price, current_price, None, 1, 2]
            )
            events.append((key, changed_at, price and {"price": price}))
            if price != current_price and current_price:
                history[-1][-1] = changed_at
            if price != current_price and price:
                history.append([key, len(history) + 1, price, changed_at, None])
            current_price = price
        expected += map(tuple, history)
    events_df = create_dataframe(
        spark, events, "key string, changed_at timestamp, state struct<price: int>"
    )
    assert_rows(build_scd2_history(events_df, "key"), expected)


def test_deduplication_handles_exact_duplicates_conflicts_and_null_keys(spark):
    rows = [
        ("copied", 1, None),
        ("copied", 1, None),
        ("clashing", 1, "x"),
        ("clashing", 2, None),
        (None, 3, "y"),
    ]
    input_df = create_dataframe(
        spark, [*rows, ("single", None, None)], "key string, rank int, value string"
    )
    assert_rows(
        deduplicate_dropping_conflicts(input_df, "key"),
        [("copied", 1, None), ("single", None, None)],
    )
    assert_rows(
        get_latest_records(input_df, ["key"], ["rank"]),
        [rows[0], rows[3], rows[4], ("single", None, None)],
    )
    assert_rows(
        find_key_violations(input_df, "key"),
        [("copied", 2), ("clashing", 2), (None, 1)],
    )


def test_diff_snapshots_uses_null_safe_equality(spark):
    before_df = create_dataframe(
        spark,
        [("same", None), (None, 1), ("gone", 2), ("emptied", 3)],
        "key string, value int",
    )
    after_df = create_dataframe(
        spark,
        [("same", None), (None, 1), ("new", None), ("emptied", None)],
        "key string, value int",
    )
    assert sorted(rows_of(diff_snapshots(before_df, after_df, ["key"]))) == [
        ("emptied", None, "updated"),
        ("gone", 2, "deleted"),
        ("new", None, "inserted"),
    ]
