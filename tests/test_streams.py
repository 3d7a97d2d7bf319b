"""Test streaming jobs across micro-batches, stops and restarts. Malformed input is synthetic."""

import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hexmill.operators import books as book_operators
from hexmill.plans.books import read_order_book
from hexmill.runtime import ROCKSDB_STATE, defaults_applied
from hexmill.sources import schemas
from hexmill.sources.filesystem import FileSystem
from hexmill.sources.store import Commit, Store
from hexmill.streaming import air, books, ticks, weblog
from hexmill.streaming.runner import TriggerConfig
from tests.support import (
    StreamInputDirectory,
    assert_rows_equal,
    timestamp_at,
    make_book_message,
    make_heartbeat,
    make_price_levels,
    make_log_line,
    make_price_records,
    make_reading,
    collect_rows,
    make_station,
    make_tick,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path):
    return lambda name, schema=None: StreamInputDirectory(tmp_path / name, schema)


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


def remove_last_checkpoint_commit(output):
    """Delete the latest checkpoint commit to simulate a stop right after the sink commits."""
    commits_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_request_log_line(hour, ip="10.0.0.1"):
    return make_log_line(ip, f"01/Nov/2024:{hour + 2:02d}:30:00 +0200")


def test_status_counts_process_late_lines_and_replayed_batch_exactly_once(
    spark, inbox, output, store
):
    logs = inbox("logs")
    logs.deliver([make_request_log_line(0), make_request_log_line(5), "junk"])
    logs.deliver([make_request_log_line(0), make_request_log_line(0), "junk"])
    assert (
        weblog.status_counts(spark, logs.path, output, ONE_FILE_PER_BATCH).batches == 2
    )
    remove_last_checkpoint_commit(output)
    logs.deliver([make_request_log_line(5)])
    assert weblog.status_counts(spark, logs.path, output).batches == 2
    assert_rows_equal(
        store.read("status_counts"),
        [(timestamp_at(0), 200, 3), (timestamp_at(5 * 3600), 200, 2)],
    )
    assert_rows_equal(
        store.read("rejected_lines").select("line", "copies"), [("junk", 1)] * 2
    )


def test_partially_failed_batch_is_applied_exactly_once_after_restart(
    spark, inbox, output, store, monkeypatch
):
    logs = inbox("logs")
    logs.deliver([make_request_log_line(0), "junk"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Commit, "merge")
        weblog.status_counts(spark, logs.path, output)
    assert store.snapshot().tables == []
    weblog.status_counts(spark, logs.path, output)
    assert_rows_equal(store.read("status_counts"), [(timestamp_at(0), 200, 1)])
    assert store.read("rejected_lines").count() == 1


def test_rejects_tables_written_with_different_checkpoint(spark, inbox, output, store):
    logs = inbox("logs")
    logs.deliver([make_request_log_line(0)])
    weblog.status_counts(spark, logs.path, output)
    Path(output, "_checkpoint").rename(Path(output, "_mislaid"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        weblog.status_counts(spark, logs.path, output)
    assert_rows_equal(store.read("status_counts"), [(timestamp_at(0), 200, 1)])


def test_state_for_clients_below_threshold_survives_restart_and_replay(
    spark, inbox, output, store
):
    logs = inbox("logs")
    logs.deliver(
        [
            make_request_log_line(3, "slow"),
            make_request_log_line(4, "slow"),
            make_request_log_line(1, "rare"),
        ]
    )
    weblog.busy_clients(spark, logs.path, output, limit=2)
    assert_rows_equal(store.read("busy_clients"), [])
    remove_last_checkpoint_commit(output)
    logs.deliver([make_request_log_line(0, "slow"), make_request_log_line(1, "rare")])
    assert weblog.busy_clients(spark, logs.path, output, limit=2).state_rows == 2
    assert_rows_equal(
        store.read("busy_clients"),
        [("slow", 3, timestamp_at(1800), timestamp_at(4.5 * 3600))],
    )


def test_late_reading_can_only_increase_hourly_peak(spark, inbox, output, store):
    readings = inbox("in", schemas.AIR_READINGS)
    stations = inbox("st", schemas.AIR_LOCATIONS)
    stations.deliver([make_station("Town", "Land", 1)])
    for values in ({0: 5, 3600: 5}, {9 * 86400: 1}, {10: 9, 3610: 2}):
        readings.deliver(
            [make_reading(1, value, second, "pm10") for second, value in values.items()]
        )
        run = air.hourly_peaks(spark, readings.path, stations.path, output)
        assert run.input_rows == len(values)
    expected = [
        ("Town", timestamp_at(0), 9.0),
        ("Town", timestamp_at(3600), 5.0),
        ("Town", timestamp_at(9 * 86400), 1.0),
    ]
    assert_rows_equal(store.read("hourly_peak"), expected)


def test_cities_below_peak_are_added_and_removed_across_batches(
    spark, inbox, output, store
):
    readings = inbox("in", schemas.AIR_READINGS)
    stations = inbox("st", schemas.AIR_LOCATIONS)
    stations.deliver(
        [
            make_station("Bergen", None, 1),
            make_station("A", "Land", 2),
            make_station("B", "Land", 3),
        ]
    )
    batches = [
        ({2: 4, 3: 12}, []),
        ({1: 10}, [("A", 1, 4.0, 10.0)]),
        ({1: 20, 2: 40}, [("B", 1, 12.0, 20.0)]),
    ]
    for values, expected in batches:
        readings.deliver(
            [make_reading(sensor, value) for sensor, value in values.items()]
        )
        run = air.cities_below_peak(
            spark, readings.path, stations.path, output, "Land", "Ber"
        )
        assert run.input_rows == len(values)
        assert_rows_equal(store.read("below_peak"), expected)


def test_timed_run_stops_and_next_run_resumes_from_checkpoint(spark, inbox, output):
    trades = inbox("ticks", schemas.TICKS)
    trades.deliver([make_tick(1, 1.0, 0)] * 2)
    start_time = time.monotonic()
    ticks.copy_ticker(
        spark,
        trades.path,
        output,
        pace=TriggerConfig(run_seconds=2, interval_seconds=0.2),
    )
    assert time.monotonic() - start_time >= 2
    assert spark.streams.active == []
    trades.deliver([make_tick(None, None, None, received=1)])
    ticks.copy_ticker(spark, trades.path, output)
    assert_rows_equal(
        spark.read.parquet(output).select("trade_id"), [(1,), (1,), (None,)]
    )


def test_timed_run_stops_gracefully_with_backlog(spark, inbox, output, store):
    logs = inbox("logs")
    for _ in range(40):
        logs.deliver([make_request_log_line(0)])
    short_run_trigger = TriggerConfig(
        run_seconds=1, interval_seconds=0, files_per_batch=1
    )
    assert (
        weblog.status_counts(spark, logs.path, output, short_run_trigger).batches < 40
    )
    weblog.status_counts(spark, logs.path, output)
    assert_rows_equal(store.read("status_counts"), [(timestamp_at(0), 200, 40)])


def test_copy_heartbeats_supports_json_source_and_console_sink(spark, inbox, output):
    heartbeats = inbox("beats")
    heartbeats.deliver(
        ['{"last_trade_id": 4, "product_id": "A", "time": "1970-01-02T00:00:00Z"}']
    )
    run = ticks.copy_heartbeats(
        spark, heartbeats.path, output, console=True, file_format="json"
    )
    assert run.input_rows == 1
    assert not list(Path(output).glob("*.parquet"))


def test_feed_is_split_by_channel(spark, inbox, output, store):
    feed = inbox("feed")
    feed.deliver(['{"type": "ticker", "trade_id": 1}', "junk"])
    ticks.split_channels(spark, feed.path, output, channel_field="type")
    feed.deliver(['{"type": "heartbeat", "last_trade_id": 1}', '{"type": "status"}'])
    ticks.split_channels(spark, feed.path, output, channel_field="type")
    assert_rows_equal(store.read("ticker"), [(1, *[None] * 7)])
    assert_rows_equal(store.read("heartbeat"), [(1, None, None)])
    assert_rows_equal(store.read("set_aside"), [("junk",), ('{"type": "status"}',)])


def test_complete_mode_averages_include_arbitrarily_late_ticks(
    spark, inbox, output, store
):
    trades = inbox("ticks", schemas.TICKS)
    for batch in (
        [make_tick(1, 2.0, 0), make_tick(2, 9.0, 86400)],
        [make_tick(3, 4.0, 30, received=99999)],
    ):
        trades.deliver(batch)
        assert ticks.sliding_averages(spark, trades.path, output).state_rows == 4
    expected = [
        (timestamp_at(-60), 3.0),
        (timestamp_at(0), 3.0),
        (timestamp_at(86340), 9.0),
        (timestamp_at(86400), 9.0),
    ]
    assert_rows_equal(
        store.read("averages").select("window_start", "avg_price"), expected
    )


def test_late_ticks_update_only_open_windows(spark, inbox, output, store, monkeypatch):
    # Per batch: event times in seconds (also used as prices) and expected (count, sum) by window start.
    batches = [
        ([0, 14, 7], {-5: (1, 0), 0: (2, 7), 5: (2, 21), 10: (1, 14)}),
        ([15, 8, 21], {0: (3, 15), 5: (3, 29), 10: (2, 29), 15: (2, 36), 20: (1, 21)}),
        ([4, 17], {-5: (2, 4), 0: (4, 19), 10: (3, 46), 15: (3, 53)}),
        ([100], {95: (1, 100), 100: (1, 100)}),
        ([101], {95: (2, 201), 100: (2, 201)}),
        ([3, 68], {65: (1, 68)}),
    ]
    emitted, original_upsert = [], Commit.upsert

    def upsert_spy(commit, table, updates_df, *args):
        emitted.append(sorted(collect_rows(updates_df.persist())))
        original_upsert(commit, table, updates_df, *args)

    def build_window_rows(updates):
        return sorted(
            (timestamp_at(s), timestamp_at(s + 10), "A", n, total / n)
            for s, (n, total) in updates.items()
        )

    monkeypatch.setattr(Commit, "upsert", upsert_spy)
    trades = inbox("ticks", schemas.TICKS)
    for run_batches in (batches[:2], batches[2:]):
        for seconds, _ in run_batches:
            trades.deliver([make_tick(1, float(second), second) for second in seconds])
        run = ticks.watermarked_averages(
            spark, trades.path, output, pace=ONE_FILE_PER_BATCH
        )

    assert [batch for batch in emitted if batch] == [
        build_window_rows(updates) for _, updates in batches
    ]
    latest_aggregates = {
        start: totals for _, updates in batches for start, totals in updates.items()
    }
    assert_rows_equal(store.read("averages"), build_window_rows(latest_aggregates))
    assert (run.dropped_late, run.state_rows) == (3, 3)


def test_stream_join_retains_state_for_both_sides_across_restart(spark, inbox, output):
    trades = inbox("ticks", schemas.TICKS)
    heartbeats = inbox("beats", schemas.HEARTBEATS)
    trades.deliver([make_tick(1, 1.0, 0)])
    heartbeats.deliver([make_heartbeat(1, 0), make_heartbeat(2, 0)])
    ticks.pair_buys(spark, trades.path, heartbeats.path, output)
    trades.deliver([make_tick(2, 2.0, 86400)])
    heartbeats.deliver([make_heartbeat(1, 86400 + n) for n in range(9)])
    ticks.pair_buys(spark, trades.path, heartbeats.path, output, lanes=7)
    assert_rows_equal(
        spark.read.parquet(output).select("trade_id"), [(1,)] * 10 + [(2,)]
    )
    with pytest.raises(ValueError, match="started with within_seconds=None"):
        ticks.pair_buys(spark, trades.path, heartbeats.path, output, within_seconds=30)


def test_interval_join_evicts_expired_state(spark, inbox, output):
    trades = inbox("ticks", schemas.TICKS)
    heartbeats = inbox("beats", schemas.HEARTBEATS)
    batches = [
        ([make_tick(1, 1.0, 100)], [make_heartbeat(2, 100)]),
        ([make_tick(2, 1.0, 130)], [make_heartbeat(1, 130), make_heartbeat(1, 131)]),
        ([make_tick(3, 1.0, 1000)], [make_heartbeat(1, 1000)]),
    ]
    for new_trades, new_heartbeats in batches:
        trades.deliver(new_trades)
        heartbeats.deliver(new_heartbeats)
        run = ticks.pair_buys(
            spark, trades.path, heartbeats.path, output, within_seconds=30
        )
    assert_rows_equal(spark.read.parquet(output).select("trade_id"), [(1,), (2,)])
    assert run.state_rows == 2


@pytest.mark.parametrize(
    ("first_settings", "within", "stores", "pairs", "waiting"),
    [
        ({}, None, 1, 5, 5),
        ({}, 30, 1, 3, 2),
        ({"spark.sql.streaming.join.stateFormatVersion": "2"}, None, 4, 5, 5),
    ],
)
def test_new_stream_join_uses_one_rocksdb_store_per_partition(
    spark, inbox, output, configure, first_settings, within, stores, pairs, waiting
):
    for setting in ROCKSDB_STATE.items():
        configure(*setting)
    trades = inbox("ticks", schemas.TICKS)
    heartbeats = inbox("beats", schemas.HEARTBEATS)
    trades.deliver(
        [make_tick(1, None, 100), make_tick(1, None, 100), make_tick(None, 1.0, 100)]
    )
    heartbeats.deliver([make_heartbeat(2, 100), make_heartbeat(None, 100)])
    with defaults_applied(spark, first_settings):
        ticks.pair_buys(spark, trades.path, heartbeats.path, output, within)
    trades.deliver([make_tick(2, 1.0, 110), make_tick(3, 1.0, 1000)])
    heartbeats.deliver([make_heartbeat(1, 110), make_heartbeat(1, 1000)])
    run = ticks.pair_buys(spark, trades.path, heartbeats.path, output, within)
    assert (spark.read.parquet(output).count(), run.state_rows) == (pairs, waiting)
    changelog_files = Path(output, "_checkpoint", "state", "0", "1").rglob(
        "*.changelog"
    )
    assert len({file.parent for file in changelog_files}) == stores


def test_confirmed_buys_are_deduplicated_across_batches(spark, inbox, output, store):
    trades = inbox("ticks", schemas.TICKS)
    heartbeats = inbox("beats", schemas.HEARTBEATS)
    trades.deliver([make_tick(1, 5.0, 10), make_tick(2, 6.0, 10)])
    heartbeats.deliver([make_heartbeat(1, 10), make_heartbeat(3, 10)])
    ticks.confirm_buys(spark, trades.path, heartbeats.path, output)
    trades.deliver(
        [make_tick(1, 4.0, 10), make_tick(1, 1.0, 11), make_tick(3, 7.0, 86400)]
    )
    heartbeats.deliver([make_heartbeat(1, 11), make_heartbeat(2, 11, "B")])
    assert (
        ticks.confirm_buys(spark, trades.path, heartbeats.path, output).state_rows == 4
    )
    expected = [("A", 1, 4.0, timestamp_at(10)), ("A", 3, 7.0, timestamp_at(86400))]
    assert_rows_equal(store.read("confirmed_buys").drop("noticed_at"), expected)


def test_publisher_and_indicator_job_restart_independently(
    spark, inbox, tmp_path, output, store
):
    updates = inbox("updates", schemas.ORDER_BOOKS)
    topic = str(tmp_path / "topic")

    def make_update(book_seq, second, price, symbol="A"):
        return (
            book_seq,
            symbol,
            timestamp_at(second),
            make_price_levels((price, 1.0)),
            None,
            None,
        )

    def publish(*rows):
        updates.deliver(list(rows))
        books.publish(spark, updates.path, topic, str(tmp_path / "state"), ["A"])

    publish(
        make_update(1, 0, 10.0),
        make_update(2, 40, 15.0),
        make_update(3, 1, 99.0, "other"),
    )
    books.indicators(spark, topic, output, [30, 60])
    publish(make_update(4, 7200, 1.0), make_update(5, 2, None))
    publish(make_update(6, 20, 12.0), make_update(7, 20, 11.0))
    books.indicators(spark, topic, output, [30, 60])

    expected = [
        (60, "A", timestamp_at(0), timestamp_at(60), 75.0, 11.5, 4.0, 1.0),
        (30, "A", timestamp_at(0), timestamp_at(30), 200 / 3, 11.0, 2.0, 1.0),
        (30, "A", timestamp_at(30), timestamp_at(60), 0.0, 15.0, None, None),
        *(
            (s, "A", timestamp_at(7200), timestamp_at(7200 + s), 0.0, 1.0, None, None)
            for s in (30, 60)
        ),
    ]
    assert_rows_equal(store.read("indicators"), expected)
    assert_rows_equal(
        store.read("messages").select("msg_offset"), [(n,) for n in (1, 2, 4, 6, 7)]
    )
    assert_rows_equal(
        store.read("rejected_messages").drop("value"), [(5, "incomplete_level")]
    )
    for record in spark.read.parquet(topic).collect():
        assert record.msg_key is None and isinstance(json.loads(record.value), str)


def test_indicator_job_handles_batch_with_only_invalid_messages(
    spark, inbox, output, store
):
    topic = inbox("topic", schemas.TOPIC_RECORDS)
    topic.deliver([(1, None, timestamp_at(0))])
    books.indicators(spark, topic.path, output)
    assert_rows_equal(store.read("indicators"), [])
    with pytest.raises(ValueError, match="divide an hour"):
        books.indicators(spark, topic.path, output, [7])


def test_approximate_medians_resume_after_restart(spark, inbox, output, store):
    topic = inbox("topic", schemas.TOPIC_RECORDS)
    for prices in ({1: 9, 2: 1, 7200: 4}, {3: 5}):
        topic.deliver(make_price_records(prices))
        books.approximate_medians(spark, topic.path, output)
    expected = [
        ("A", timestamp_at(0), timestamp_at(600), 3, 5.0),
        ("A", timestamp_at(7200), timestamp_at(7800), 1, 4.0),
    ]
    assert_rows_equal(store.read("medians"), expected)


def test_late_message_does_not_overwrite_or_restore_price_level(
    spark, inbox, output, store
):
    topic = inbox("topic", schemas.TOPIC_RECORDS)
    batches = [
        [
            make_book_message("A", 10, [(1, 1), (2, 1)], [(9, 1)]),
            make_book_message("B", 10, [(1, 1)]),
            "junk",
        ],
        [
            make_book_message("A", 30, [(1, 0), (2, 0), (2, 3)]),
            make_book_message("B", 30, [], [(5, 1)], reset=True),
        ],
        [
            make_book_message("A", 20, [(1, 7), (2, 7), (3, 7)]),
            make_book_message("B", 20, [(2, 1)]),
        ],
    ]
    for batch_index, messages in enumerate(batches):
        topic.deliver(
            [
                (10 * batch_index + n, message, timestamp_at(0))
                for n, message in enumerate(messages)
            ]
        )
        assert books.current_levels(spark, topic.path, output).input_rows == len(
            messages
        )
    expected = [
        ("A", "ask", 9.0, 1.0, timestamp_at(10)),
        ("A", "bid", 2.0, 3.0, timestamp_at(30)),
        ("A", "bid", 3.0, 7.0, timestamp_at(20)),
        ("B", "ask", 5.0, 1.0, timestamp_at(30)),
    ]
    assert_rows_equal(read_order_book(store), expected)
    assert_rows_equal(store.read("rejected_messages"), [(2, "junk", "malformed")])


def test_ledger_compaction_preserves_order_book(spark, inbox, output, store):
    topic = inbox("topic", schemas.TOPIC_RECORDS)
    for second in range(1, 9):
        topic.deliver(
            [
                (
                    second,
                    make_book_message("A", second, [(second, 1), (second - 1, 0)]),
                    timestamp_at(0),
                )
            ]
        )
    topic.deliver([(9, make_book_message("A", 0, [(3, 5)]), timestamp_at(0))])
    books.current_levels(spark, topic.path, output, ONE_FILE_PER_BATCH)
    assert len(store.snapshot().folders("ledger")) == 2
    assert_rows_equal(read_order_book(store), [("A", "bid", 8.0, 1.0, timestamp_at(8))])


def test_batch_scans_only_affected_frames(spark, inbox, output, store, monkeypatch):
    topic = inbox("topic", schemas.TOPIC_RECORDS)
    scanned_row_counts = []
    original_stored_frames = books._stored_frames

    def stored_frames_spy(*args):
        frames_df = original_stored_frames(*args)
        scanned_row_counts.append(spark.read.parquet(*frames_df.inputFiles()).count())
        return frames_df

    monkeypatch.setattr(books, "_stored_frames", stored_frames_spy)
    # Three frames in the same hour, a late batch, a next-day batch, and a batch one day late.
    for start in (0, 600, 1200, 5, 86400, 605):
        topic.deliver(
            make_price_records({start + 10 * n: start + n * n % 3 for n in range(3)})
        )
    books.indicators(spark, topic.path, output, pace=ONE_FILE_PER_BATCH)
    assert scanned_row_counts[:5] == [3, 3, 3, 6, 3]
    assert spark.read.parquet(*store.read("indicators").inputFiles()).count() == 6 * 4
    assert len(store.snapshot().partitions("prices")) == 3
    expected_df = book_operators.compute_indicators(spark.read.parquet(topic.path))
    assert_rows_equal(store.read("indicators"), collect_rows(expected_df))


def test_skewed_join_key_uses_one_state_row_per_batch(spark, inbox, output):
    trades = inbox("ticks", schemas.TICKS)
    heartbeats = inbox("beats", schemas.HEARTBEATS)
    for _ in range(2):
        trades.deliver(
            [make_tick(0, 1.0, 0), make_tick(0, 1.0, 0), make_tick(1, 1.0, 0)]
        )
        heartbeats.deliver(
            [make_heartbeat(n, n) for n in range(1, 51)]
            + [make_heartbeat(0, n % 7) for n in range(6000)]
        )
        run = ticks.pair_buys(spark, trades.path, heartbeats.path, output)
    assert_rows_equal(
        spark.read.parquet(output).groupBy("trade_id").count(), [(0, 48_000), (1, 4)]
    )
    assert run.state_rows == 2 * (2 + 51)


def make_buy_message(trade_id, price, seconds=0, product="A"):
    trade_time = None if seconds is None else timestamp_at(seconds).isoformat()
    fields = {
        "trade_id": trade_id,
        "product_id": product,
        "price": price,
        "time": trade_time,
    }
    return json.dumps({"channel": "ticker", "side": "buy", **fields})


def make_heartbeat_message(trade_id):
    return json.dumps({"channel": "heartbeat", "last_trade_id": trade_id})


def run_analyses_separately(spark, feed_path, output, pace=TriggerConfig()):
    """Run each analysis as a separate query on the raw feed."""
    ticks.split_channels(spark, feed_path, f"{output}/channels", pace=pace)
    raw_feed_options = {"file_format": ticks.FEED_TABLE, "pace": pace}
    ticks.sliding_averages(spark, feed_path, f"{output}/sliding", **raw_feed_options)
    ticks.watermarked_averages(
        spark, feed_path, f"{output}/watermarked", **raw_feed_options
    )
    ticks.pair_buys(spark, feed_path, feed_path, f"{output}/pairs", **raw_feed_options)


def assert_counted_once(spark, output, buys):
    assert_rows_equal(
        Store(spark, f"{output}/sliding").read("averages").select("n"), [(buys,)] * 2
    )
    assert Store(spark, f"{output}/channels").read("ticker").count() == buys
    assert spark.read.parquet(f"{output}/pairs").count() == buys


def test_channel_split_delivers_exactly_once_after_partial_failure(
    spark, inbox, output, monkeypatch
):
    original_rename = FileSystem.rename

    def fail_on_ticker_rename(filesystem, source, target):
        if "table=ticker" in target:
            raise OSError("no space left")
        original_rename(filesystem, source, target)

    feed = inbox("feed")
    feed.deliver([make_buy_message(1, 2), make_heartbeat_message(1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no space"
    ):
        patch.setattr(FileSystem, "rename", fail_on_ticker_rename)
        ticks.analyse_feed(spark, feed.path, output)
    runs = ticks.analyse_feed(
        spark, feed.path, output, pace=TriggerConfig(2, interval_seconds=0.2)
    )
    assert runs["pairs"].input_rows == 2 and spark.streams.active == []
    assert_counted_once(spark, output, buys=1)


def test_analyses_started_on_raw_feed_resume_from_same_source(spark, inbox, output):
    feed = inbox("feed")
    feed.deliver([make_buy_message(1, 2), make_heartbeat_message(1)])
    run_analyses_separately(spark, feed.path, output)
    feed.deliver([make_buy_message(1, 3)])
    ticks.split_channels(spark, feed.path, f"{output}/channels")
    ticks.analyse_feed(spark, feed.path, output)
    assert_counted_once(spark, output, buys=2)


def test_indicators_are_printed_for_every_horizon(spark, inbox, output, capsys):
    topic = inbox("topic", schemas.TOPIC_RECORDS)
    topic.deliver(make_price_records({1: 4, 2: 6}))
    books.indicators(spark, topic.path, output, console=True)
    printed_rows = [
        line
        for line in capsys.readouterr().out.replace(" ", "").split()
        if "|A|" in line
    ]
    assert [line.split("|")[1] for line in printed_rows] == ["30", "60", "300", "600"]
    assert all(line.endswith("|0.0|5.0|2.0|-2.0|") for line in printed_rows)
