"""Test ticker and heartbeat operators on batch DataFrames."""

from datetime import datetime

import pytest

from hexmill.operators import ticks
from hexmill.sources import schemas
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    make_heartbeat,
    make_tick,
)

UNSET_CLOCK_TIMESTAMP = datetime.fromisoformat("1970-12-31T23:59:59.999999Z")


@pytest.fixture
def channels(spark):
    def create_channel_dfs(trades, heartbeats=()):
        return create_df(spark, schemas.TICKS, trades), create_df(
            spark, schemas.HEARTBEATS, list(heartbeats)
        )

    return create_channel_dfs


def test_each_channel_is_decoded_with_its_own_schema(spark):
    # The invalid messages are synthetic.
    invalid_messages = [
        '{"channel": "status", "about": "ticker"}',
        '{"channel": "ticker", "price": "high"}',
        '{"channel": "ticker", "time": "soon"}',
        '{"channel": "heartbeat", "last_trade_id": 1',
        "",
    ]
    valid_messages = [
        '{"channel": "ticker", "trade_id": 1, "side": "heartbeat", "last_trade_id": 5}',
        '{"last_trade_id": 2, "price": "x", "time": "2024-11-01T00:00:01", "channel": "heartbeat"}',
    ]
    feed_df = create_df(
        spark, "value string", [(text,) for text in valid_messages + invalid_messages]
    )
    decoded_df = ticks.decode_feed(feed_df)
    assert_rows_equal(
        decoded_df.filter("channel IS NULL").select("value"),
        [(text,) for text in invalid_messages],
    )
    valid_df = decoded_df.dropna(subset="channel").select(
        "channel", "trade_id", "last_trade_id", "time"
    )
    assert_rows_equal(
        valid_df, [("ticker", 1, None, None), ("heartbeat", None, 2, timestamp_at(1))]
    )


def test_tick_on_window_boundary_belongs_to_later_window(channels):
    trades_df, _ = channels(
        [
            make_tick(1, 4.0, 60),
            make_tick(2, None, 59.999),
            make_tick(3, 9.0, None, received=0),
        ]
    )
    expected = [
        (timestamp_at(-60), timestamp_at(60), "A", 1, None),
        (timestamp_at(0), timestamp_at(120), "A", 2, 4.0),
        (timestamp_at(60), timestamp_at(180), "A", 1, 4.0),
    ]
    assert_rows_equal(ticks.sliding_means(trades_df), expected)


def test_heartbeat_join_is_many_to_many_and_ignores_product(channels):
    trades = [make_tick(1, 5.0, 0)] * 2 + [
        make_tick(2, 6.0, 0, side="BUY"),
        make_tick(None, 7.0, 0),
    ]
    heartbeats = [
        make_heartbeat(1, 1),
        make_heartbeat(1, 2),
        make_heartbeat(1, 9e6, "B"),
    ]
    heartbeats += [make_heartbeat(2, 1), make_heartbeat(None, 1)]
    joined_df = ticks.pair_with_heartbeats(*channels(trades, heartbeats))
    assert_rows_equal(
        joined_df, [(1, "A", product, 5.0, timestamp_at(0)) for product in "AAB" * 2]
    )


def test_interval_join_includes_bounds_and_matches_across_buckets(channels):
    arrival_seconds = range(0, 620, 10)
    trades = [make_tick(1, float(second), second) for second in arrival_seconds]
    heartbeats = [
        make_heartbeat(1, second, str(second))
        for second in (0, 270, 299.999999, 300, 330.000001)
    ]
    expected = [
        (1, "A", product, float(second), timestamp_at(second))
        for second in arrival_seconds
        for _, product, _, received_at in heartbeats
        if abs((received_at - timestamp_at(second)).total_seconds()) <= 30
    ]
    assert_rows_equal(
        ticks.pair_with_heartbeats(*channels(trades, heartbeats), within_seconds=30),
        expected,
    )


def test_confirmed_trades_keep_earliest_received_with_nulls_last(channels):
    trades = [make_tick(1, 1.0, 0, received=9), make_tick(1, 2.0, None, received=5)]
    trades += [
        make_tick(1, None, 3, received=5),
        make_tick(1, 4.0, 3, received=5),
        make_tick(2, 5.0, 0),
    ]
    heartbeats = [
        make_heartbeat(1, 0),
        make_heartbeat(1, 1),
        make_heartbeat(2, 1, "B"),
        make_heartbeat(3, 1),
    ]
    confirmed_df = ticks.confirmed_trades(*channels(trades, heartbeats)).drop(
        "noticed_at"
    )
    assert_rows_equal(confirmed_df, [("A", 1, 4.0, timestamp_at(3))])


def test_invalid_heartbeat_timestamps_are_repaired(channels):
    trades = [
        make_tick(1, 1.0, 7, side="sell"),
        make_tick(1, 1.0, 5),
        make_tick(None, 1.0, 1),
    ]
    heartbeats = [
        make_heartbeat(1, 1, time=timestamp_at(9)),
        *[make_heartbeat(1, 2, time=UNSET_CLOCK_TIMESTAMP)] * 2,
    ]
    heartbeats += [make_heartbeat(1, 3, "B"), make_heartbeat(None, 4)]
    expected = [
        ("A", 1, timestamp_at(1), timestamp_at(9), "kept"),
        *[("A", 1, timestamp_at(2), timestamp_at(5), "repaired")] * 2,
        ("B", 1, timestamp_at(3), None, "unknown"),
        ("A", None, timestamp_at(4), None, "unknown"),
    ]
    assert_rows_equal(
        ticks.repair_heartbeat_times(*channels(trades, heartbeats)), expected
    )


def test_lateness_spans_products_and_minutes_but_ignores_tied_arrivals(
    channels, any_group_size
):
    trades = [
        make_tick(1, 1.0, second, received=1)
        for second in (100, 0, 50, 20, 20, 20, 99, 3)
    ]
    trades += [
        make_tick(1, 1.0, 70, received=2, product="B"),
        make_tick(1, 1.0, None, received=3),
    ]
    trades += [
        make_tick(1, 1.0, 69.5, received=600, product="B"),
        make_tick(1, 1.0, 100, 601, product="B"),
    ]
    assert_rows_equal(
        ticks.lateness(channels(trades)[0]), [("A", 8, 0, 0, 0.0), ("B", 3, 2, 1, 30.5)]
    )


def test_lateness_carries_max_event_time_across_many_minutes(channels, any_group_size):
    trades = [
        make_tick(1, 1.0, 100 - 4 * minute, received=60 * minute)
        for minute in range(20)
    ]
    assert_rows_equal(ticks.lateness(channels(trades)[0]), [("A", 20, 19, 12, 76.0)])


def test_trades_with_same_timestamp_are_ordered_by_id_with_nulls_last(channels):
    id_price_pairs = [(None, 15.0), (None, 11.0), (8, 12.0), (7, 10.0)]
    trades_df, _ = channels(
        [make_tick(trade_id, price, 1) for trade_id, price in id_price_pairs]
    )
    assert_rows_equal(
        ticks.trade_indicators(trades_df),
        [(60, "A", timestamp_at(0), timestamp_at(60), 75.0, 11.5, 4.0, 1.0)],
    )


def test_finds_trade_id_gaps_between_ticks_and_up_to_last_heartbeat(
    channels, any_group_size
):
    trades = [make_tick(trade_id, 1.0, 0) for trade_id in (5, 5, 6, 9, 10**15, None)]
    heartbeats = [
        make_heartbeat(trade_id, 0) for trade_id in (1, 6, 7, 7, 9, 10**15 + 2, None)
    ]
    expected = [
        ("A", 7, 8, 2, 2),
        ("A", 10, 10**15 - 1, 10**15 - 10, 0),
        ("A", 10**15 + 1, 10**15 + 2, 2, 1),
    ]
    assert_rows_equal(
        ticks.missed_trades(
            *channels(trades, [*heartbeats, make_heartbeat(8, 0, "B")])
        ),
        expected,
    )
