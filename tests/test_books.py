"""Tests for order-book operators and batch jobs. The malformed messages are synthetic."""

import json
import random
import statistics
from collections import defaultdict
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexmill.operators import books, quotes
from hexmill.plans.books import rebuild_indicators
from hexmill.sources import schemas
from tests.support import (
    StreamInputDirectory,
    assert_rows_equal,
    timestamp_at,
    make_book_message,
    create_df,
    make_price_levels,
    make_price_records,
)

PRICES_SCHEMA = "msg_offset bigint, symbol string, timestamp timestamp, price double"


@pytest.fixture
def topic(spark):
    return lambda values: create_df(
        spark, "msg_offset bigint, value string", list(enumerate(values))
    )


def make_message(**overrides):
    return json.dumps(
        {"symbol": "A", "timestamp": "2024-11-01T05:30:00+05:30"} | overrides
    )


def test_decode_fills_defaults_for_missing_optional_fields(topic):
    values = [
        make_message(),
        json.dumps(make_message(bids=None, reset="true", extra={"a": 1})),
    ]
    values += [
        make_message(reset=1),
        make_message(reset=True, asks=[{"size": 0, "price": 2, "venue": "x"}]),
    ]
    expected = [(offset, "A", timestamp_at(0), [], [], False) for offset in range(3)]
    expected.append((3, "A", timestamp_at(0), [], make_price_levels((2.0, 0.0)), True))
    assert_rows_equal(
        books.decode(topic(values)).select(*books.MESSAGE_COLUMNS), expected
    )


def test_decode_flags_invalid_messages_with_reason(topic):
    messages_by_reason = {
        "malformed": [
            *(
                None,
                "",
                "ping",
                "null",
                '"hello"',
                make_message()[:-1],
                f"[{make_message()}]",
            ),
            json.dumps(json.dumps(make_message())),
            make_message(bids="none"),
            make_message(asks=[{"price": "1.5", "size": 1}]),
        ],
        "bad_symbol": [
            "{}",
            make_message(symbol=7),
            make_message(symbol=None),
            make_message(symbol=["A"]),
        ],
        "bad_timestamp": [
            make_message(timestamp="soon"),
            make_message(timestamp=1730419200),
        ],
        "incomplete_level": [
            make_message(bids=[None]),
            make_message(asks=[{"price": 1}]),
        ],
    }
    cases = [
        (value, reason)
        for reason, values in messages_by_reason.items()
        for value in values
    ]
    expected = [
        (offset, *[None] * 5, False, *pair) for offset, pair in enumerate(cases)
    ]
    assert_rows_equal(books.decode(topic(value for value, _ in cases)), expected)


FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
BOOK_SIDES = st.lists(
    st.fixed_dictionaries({"price": FINITE_FLOATS, "size": FINITE_FLOATS}), max_size=3
)
TIMESTAMPS = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)
BOOK_UPDATES = st.tuples(st.text(), TIMESTAMPS, BOOK_SIDES, BOOK_SIDES, st.booleans())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(updates=st.lists(BOOK_UPDATES, min_size=8, max_size=20), twice=st.booleans())
def test_encode_decode_round_trip(spark, updates, twice):
    rows = [(book_seq, *update) for book_seq, update in enumerate(updates)]
    encoded_df = books.encode(
        create_df(spark, schemas.ORDER_BOOKS, rows), symbols=None, twice=twice
    )
    decoded_df = books.decode(encoded_df.withColumnRenamed("book_seq", "msg_offset"))
    assert_rows_equal(decoded_df.select(*books.MESSAGE_COLUMNS), rows)


def test_encode_fills_null_arrays_and_preserves_null_elements(spark):
    asks = [None, *make_price_levels((None, 1.0))]
    rows = [
        (1, "BTC/USD", timestamp_at(0.000001), None, asks, None),
        (2, "btc/usd", timestamp_at(0), [], [], True),
    ]
    (encoded_row,) = books.encode(create_df(spark, schemas.ORDER_BOOKS, rows)).collect()
    assert json.loads(encoded_row.value) == {
        "symbol": "BTC/USD",
        "timestamp": "2024-11-01T00:00:00.000001+00:00",
        "bids": [],
        "asks": asks,
        "reset": False,
    }


def test_extract_prices_uses_only_levels_with_positive_size(topic):
    values = [
        make_book_message(
            "A", 0, bids=[(1, 1), (9, 0), (5, 1)], asks=[(4, 1), (2, -1), (6, 1)]
        ),
        make_book_message("A", 0, bids=[(3, 0)], asks=[(7, 1)]),
        make_book_message("A", 0, bids=[(3, 0)]),
    ]
    assert_rows_equal(
        books.extract_prices(topic(values)),
        [(0, "A", timestamp_at(0), 4.5), (1, "A", timestamp_at(0), 7.0)],
    )


def test_indicators_match_hand_calculated_values(spark):
    cases = {
        (10, 12, 11, 15): (75.0, 11.5, 4.0, 1.0),
        (1, 2, 4): (0.0, 2.0, 2.0, -1.0),
        (4, 2, 1): (0.0, 2.0, -1.0, 2.0),
        (5, 5): (0.0, 5.0, 0.0, 0.0),
        (7,): (0.0, 7.0, None, None),
    }
    rows = [
        (n, str(prices), timestamp_at(5), float(price))
        for prices in cases
        for n, price in enumerate(prices)
    ]
    expected = [
        (60, str(prices), timestamp_at(0), timestamp_at(60), *indicators)
        for prices, indicators in cases.items()
    ]
    assert_rows_equal(
        books.compute_stored_price_indicators(
            create_df(spark, PRICES_SCHEMA, rows), [60]
        ),
        expected,
    )


def test_indicators_match_reference_implementation(spark, any_group_size):
    rng = random.Random(5)
    rows = [
        (
            offset,
            rng.choice("AAAAB"),
            rng.randrange(-50, 130, 5),
            float(rng.randrange(30)),
        )
        for offset in range(90)
    ]
    prices_by_window = defaultdict(list)
    for _, symbol, second, price in sorted(rows, key=lambda row: (row[2], row[0])):
        for horizon in (20, 30):
            prices_by_window[horizon, symbol, second // horizon * horizon].append(price)
    expected = []
    for (horizon, symbol, start), prices in prices_by_window.items():
        deltas = [current - previous for previous, current in pairwise(prices)]
        avg_gain = statistics.fmean([delta for delta in deltas if delta > 0] or [0])
        avg_loss = statistics.fmean([-delta for delta in deltas if delta < 0] or [0])
        rsi = 100 * avg_gain / (avg_gain + avg_loss) if avg_loss else 0.0
        extremes = (max(deltas), -min(deltas)) if deltas else (None, None)
        window = (horizon, symbol, timestamp_at(start), timestamp_at(start + horizon))
        expected.append((*window, rsi, statistics.median(prices), *extremes))

    prices_df = create_df(
        spark,
        PRICES_SCHEMA,
        [(n, symbol, timestamp_at(s), price) for n, symbol, s, price in rows],
    )
    assert_rows_equal(
        books.compute_stored_price_indicators(prices_df, [20, 30]), expected
    )


def test_rebuild_overwrites_only_affected_windows(spark, tmp_path, output):
    prices_by_run = {"first": {0: 1, 60: 2}, "second": {60: 3}}
    for name, prices in prices_by_run.items():
        input_dir = StreamInputDirectory(tmp_path / name, schemas.TOPIC_RECORDS)
        input_dir.deliver(make_price_records(prices))
        store = rebuild_indicators(spark, input_dir.path, output, [60])
    medians_df = store.read("indicators").select("window_start", "median_price")
    assert_rows_equal(medians_df, [(timestamp_at(0), 1.0), (timestamp_at(60), 3.0)])


def replay_updates(updates):
    """Apply the updates sequentially and yield the best quotes after each one."""
    books_by_symbol = defaultdict(lambda: ({}, {}))
    for book_seq, symbol, timestamp, *sides, reset in sorted(
        updates, key=lambda u: (u[2], u[0])
    ):
        if reset:
            books_by_symbol.pop(symbol, None)
        for side, changes in zip(books_by_symbol[symbol], sides):
            valid_levels = (
                level for level in changes or () if level and None not in level.values()
            )
            side.update((level["price"], level["size"]) for level in valid_levels)
        bids, asks = (
            [price for price in side if side[price] > 0]
            for side in books_by_symbol[symbol]
        )
        best_prices = max(bids, default=None), min(asks, default=None)
        non_null_prices = [price for price in best_prices if price is not None]
        yield book_seq, symbol, timestamp, *best_prices, (
            statistics.fmean(non_null_prices) if non_null_prices else None
        )


def generate_random_updates(count, prices, reset_chance, seed):
    rng = random.Random(seed)

    def generate_side():
        sizes = rng.choices([0.0, 0.0, -1.0, 2.0, 3.0, None], k=rng.randrange(4))
        levels = make_price_levels(
            *((float(rng.randrange(prices)), size) for size in sizes)
        )
        return rng.choice([levels, levels, [None, *levels], None])

    return [
        (
            book_seq,
            rng.choice("AAAAAAB"),
            timestamp_at(rng.randrange(count // 2)),
            generate_side(),
            generate_side(),
            rng.random() < reset_chance or rng.choice([False, None]),
        )
        for book_seq in range(count)
    ]


def test_best_quotes_match_sequential_replay(spark, any_group_size):
    updates = generate_random_updates(120, prices=4, reset_chance=0.03, seed=1)
    quotes_df = quotes.best_quotes(create_df(spark, schemas.ORDER_BOOKS, updates))
    assert_rows_equal(quotes_df, list(replay_updates(updates)))


def test_best_quotes_handle_levels_spanning_many_blocks(spark):
    updates = generate_random_updates(6_000, prices=3_000, reset_chance=0.0002, seed=2)
    quotes_df = quotes.best_quotes(create_df(spark, schemas.ORDER_BOOKS, updates))
    assert_rows_equal(quotes_df, list(replay_updates(updates)))


def test_decode_rejects_trailing_text_and_infinite_values(spark):
    # The malformed messages are synthetic.
    valid_message = '{"symbol": "A", "timestamp": "20240101T000000Z", "bids": [{"price": 1, "size": 2}]}'
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],"x":[',
        '],"":[',
        "]}} ",
        ']},"x":{"y":[',
    ]
    invalid_messages = [valid_message + suffix for suffix in suffixes]
    invalid_messages += [
        valid_message.replace(": 1,", ": 1e999,"),
        valid_message.replace(": 2}", ": -1e999}"),
    ]
    records = [
        (offset, value, timestamp_at(0))
        for offset, value in enumerate([valid_message, *invalid_messages])
    ]
    decoded_df = books.decode(create_df(spark, schemas.TOPIC_RECORDS, records))
    assert_rows_equal(decoded_df.filter("is_valid").select("msg_offset"), [(0,)])


def test_audit_counts_unusable_records_by_category(spark):
    records = [
        (1, make_book_message("A", 0, [(1, 1)]), timestamp_at(30)),
        (2, make_book_message("A", 0, [(1, 0)]), timestamp_at(31)),
        (3, "junk", timestamp_at(40)),
        (4, None, timestamp_at(3600)),
    ]
    audit_df = books.audit_records(create_df(spark, schemas.TOPIC_RECORDS, records))
    assert_rows_equal(
        audit_df,
        [(timestamp_at(0), 3, 1, 1, 1, 31.0), (timestamp_at(3600), 1, 1, 0, 0, None)],
    )
