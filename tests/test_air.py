"""Tests for air-quality analyses and jobs."""

import gzip
import re

import pytest
from pyspark.errors import StreamingQueryException

from hexmill.operators import air
from hexmill.plans.deliveries import current_readings, merge_deliveries
from hexmill.runtime import cached
from hexmill.sources import schemas
from hexmill.sources.store import Store
from hexmill.streaming.runner import TriggerConfig
from tests.support import (
    StreamInputDirectory,
    assert_rows_equal,
    timestamp_at,
    executed_plans,
    create_df,
    make_reading,
    make_station,
)


@pytest.fixture
def tables(spark):
    def build(readings, stations):
        directory_df = air.build_sensor_directory(
            create_df(spark, schemas.AIR_LOCATIONS, stations)
        )
        return create_df(spark, schemas.AIR_READINGS, readings), directory_df

    return build


def test_enrichment_emits_one_row_per_listing_and_keeps_unmatched_readings(tables):
    stations = [
        make_station("Twice", "Land", 1, 1, None),
        make_station("null", None, 1),
        make_station("NULL", "Land", 2),
        make_station(None, "Land", 2),
        make_station("Bare", "Land"),
    ]
    readings = [
        make_reading(" 1 ", "2e1"),
        make_reading(2, "NaN"),
        make_reading(None, 5, None),
    ]
    expected = [
        *[(1, timestamp_at(0), "pm25", 20.0, "Twice", "Land")] * 2,
        (1, timestamp_at(0), "pm25", 20.0, "null", None),
        (2, timestamp_at(0), "pm25", None, None, None),
        (None, None, "pm25", 5.0, None, None),
    ]
    assert_rows_equal(air.enrich_readings(*tables(readings, stations)), expected)
    assert_rows_equal(air.summarize_ingestion(*tables(readings, stations)), [(3, 2, 2)])


def test_finds_only_cities_with_mean_strictly_below_peak(tables):
    stations = [
        make_station("Nova Berza", None, 1),
        make_station("Halberwyn", "Other", 2),
        make_station("Equal", "Land", 3),
        make_station("Weighted", "Land", 4, 4, 5),
        make_station("Above", "Land", 2),
    ]
    readings = [
        make_reading(1, 0.7, None),
        make_reading(1, 99, parameter="PM25"),
        make_reading(2, 50),
    ]
    readings += [make_reading(3, 0.7)] * 3 + [
        make_reading(4, -1),
        make_reading(5, 2),
        make_reading(5, "n/a"),
    ]
    inputs = tables(readings, stations)
    assert_rows_equal(air.city_peak(*inputs, "Ber"), [(0.7,)])
    assert_rows_equal(
        air.find_cities_below_peak(*inputs, "Land", "Ber"), [("Weighted", 0.0)]
    )
    assert_rows_equal(air.city_peak(*inputs, "Nowhere"), [(None,)])
    assert_rows_equal(air.find_cities_below_peak(*inputs, "Land", "Nowhere"), [])


def test_hourly_peak_groups_by_utc_hour(tables):
    non_utc_reading = (
        "1",
        0,
        "2024-11-01T06:15:00+05:30",
        "pm10",
        "",
        "-2",
        timestamp_at(0),
    )
    readings = [
        non_utc_reading,
        make_reading(1, -3, 0, "pm10"),
        make_reading(2, 8, 3599, "pm10"),
    ]
    inputs = tables(
        readings, [make_station("Bera", "Land", 1), make_station("Berb", "Land", 2)]
    )
    assert_rows_equal(
        air.hourly_peak(*inputs),
        [("Bera", timestamp_at(0), -2.0), ("Berb", timestamp_at(0), 8.0)],
    )
    assert_rows_equal(
        air.hourly_peak(*inputs, city_text="Ber", by_city=False),
        [(timestamp_at(0), 8.0)],
    )


def test_city_ranking_keeps_ties_and_counts_duplicate_listings(tables):
    stations = [make_station("Tied", "Land", 1), make_station("Double", "Land", 2, 2)]
    readings = [make_reading(1, value) for value in (9, 5, 5, 5, 1)] + [
        make_reading(2, 8),
        make_reading(2, 2),
    ]
    inputs = tables(readings, stations)
    highest_df = air.rank_cities(*inputs, n=2)
    assert_rows_equal(highest_df, [("Double", 2, 8.0), ("Tied", 4, 6.0)], ordered=True)
    lowest_df = air.rank_cities(*inputs, n=2, highest=False)
    assert_rows_equal(lowest_df, [("Tied", 4, 4.0), ("Double", 2, 2.0)], ordered=True)


def test_audit_detects_duplicates_within_and_across_deliveries(tables):
    resent_reading = (
        "1",
        0,
        "2024-11-01T02:00:00+02:00",
        "pm25",
        "",
        "1",
        timestamp_at(2),
    )
    readings = [
        make_reading(1, -1, delivered=1),
        make_reading(1, "", delivered=1),
        resent_reading,
    ]
    readings += [
        make_reading(9, 1, None, delivered=2),
        make_reading(None, 1, delivered=2),
    ]
    audit_df = air.audit_deliveries(
        *tables(readings, [make_station("Town", "Land", 1, 1)])
    )
    assert_rows_equal(
        audit_df,
        [(timestamp_at(1), 2, 1, 1, 0, 0, 1), (timestamp_at(2), 3, 0, 0, 1, 2, 1)],
    )


def write_archive_file(root, month, *rows):
    file = root / f"locationid=7/year=2024/month={month:02d}/readings.csv.gz"
    file.parent.mkdir(parents=True, exist_ok=True)
    text = "\n".join(["sensors_id,datetime,parameter,value", *rows])
    file.write_bytes(gzip.compress(text.encode()))


def test_continent_ranking_joins_on_normalized_country_names(spark, tables):
    stations = [
        make_station("Town", "Up and Down", 1),
        make_station("Town", "Far", 2),
        make_station("X", None, 3),
    ]
    readings_df, directory_df = tables(
        [
            make_reading(1, 4),
            make_reading(1, 6),
            make_reading(2, 9),
            make_reading(3, 9),
        ],
        stations,
    )
    regions = [("Up & Down ", "WESTERN EUROPE  "), ("Far", "OCEANIA")]
    countries_df = create_df(spark, "country string, region string", regions)
    european_sensors_df = air.filter_by_continent(directory_df, countries_df, "Europe")
    ranking_df = air.rank_cities(
        readings_df, european_sensors_df, place=("country", "city")
    )
    assert_rows_equal(ranking_df, [("Up and Down", "Town", 2, 5.0)])


DELIVERIES = {
    1: [make_reading(1, 9, delivered=1), make_reading(2, 1, 86400, delivered=1)],
    2: [
        make_reading(1, 4, delivered=2),
        make_reading(1, 5, delivered=2),
        make_reading(3, 7, delivered=2),
    ],
    3: [make_reading(2, "n/a", 86400, delivered=3)],
}
EXPECTED_MERGED_ROWS = [
    (1, "pm25", timestamp_at(0), 5.0, timestamp_at(2)),
    (2, "pm25", timestamp_at(86400), 1.0, timestamp_at(1)),
    (3, "pm25", timestamp_at(0), 7.0, timestamp_at(2)),
]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1, 2)])
def test_merge_is_independent_of_delivery_order(spark, tmp_path, output, order):
    input_dir = StreamInputDirectory(tmp_path / "deliveries", schemas.AIR_READINGS)
    for delivery_id in order:
        input_dir.deliver(DELIVERIES[delivery_id])
        store = merge_deliveries(spark, input_dir.path, output)
    assert_rows_equal(current_readings(store), EXPECTED_MERGED_ROWS)
    assert_rows_equal(store.read("rejected_readings").select("raw_value"), [("n/a",)])


def test_merge_handles_split_deliveries_and_rerun_is_noop(spark, tmp_path, output):
    input_dir = StreamInputDirectory(tmp_path / "deliveries", schemas.AIR_READINGS)
    rows = [row for rows in DELIVERIES.values() for row in rows]
    for batch in (rows[::2], rows[1::2]):
        input_dir.deliver(batch)
        store = merge_deliveries(spark, input_dir.path, output)
    assert_rows_equal(current_readings(store), EXPECTED_MERGED_ROWS)
    folders = store.snapshot().all_folders()
    assert (
        merge_deliveries(spark, input_dir.path, output).snapshot().all_folders()
        == folders
    )


def test_failed_merge_leaves_table_readable_and_can_resume(
    spark, tmp_path, output, monkeypatch
):
    input_dir = StreamInputDirectory(tmp_path / "deliveries", schemas.AIR_READINGS)
    for rows in DELIVERIES.values():
        input_dir.deliver(rows)
    merge_once = [air.latest_readings]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="IndexError"
    ):
        patch.setattr(air, "latest_readings", lambda df: merge_once.pop()(df))
        merge_deliveries(
            spark, input_dir.path, output, pace=TriggerConfig(files_per_batch=1)
        )
    assert_rows_equal(
        current_readings(Store(spark, output)),
        [(1, "pm25", timestamp_at(0), 9.0, timestamp_at(1)), EXPECTED_MERGED_ROWS[1]],
    )
    assert_rows_equal(
        current_readings(merge_deliveries(spark, input_dir.path, output)),
        EXPECTED_MERGED_ROWS,
    )


def test_daily_partition_is_compacted_only_after_late_row_threshold(
    spark, tmp_path, output
):
    input_dir = StreamInputDirectory(tmp_path / "deliveries", schemas.AIR_READINGS)
    expected = {}

    def merge_and_verify(delivery_id, sensor_ids):
        input_dir.deliver(
            [
                make_reading(sensor_id, -delivery_id, delivered=delivery_id)
                for sensor_id in sensor_ids
            ]
        )
        store = merge_deliveries(spark, input_dir.path, output)
        expected.update(
            {
                sensor_id: max(delivery_id, expected.get(sensor_id, 0))
                for sensor_id in sensor_ids
            }
        )
        rows = [
            (sensor_id, "pm25", timestamp_at(0), float(-n), timestamp_at(n))
            for sensor_id, n in expected.items()
        ]
        assert_rows_equal(current_readings(store), rows)
        return store.snapshot().folders("settled_readings")

    initial_folders = merge_and_verify(5, range(1, 41))
    assert merge_and_verify(7, [1, 99]) == initial_folders
    assert merge_and_verify(2, [2, 99]) == initial_folders
    assert merge_and_verify(6, [1, 3]) != initial_folders
    assert Store(spark, output).read("late_readings").count() == 0


def test_uncompacted_partitions_are_scanned_once_without_broadcast(
    spark, tmp_path, output, configure
):
    input_dir = StreamInputDirectory(tmp_path / "deliveries", schemas.AIR_READINGS)
    input_dir.deliver(
        [make_reading(sensor_id, 5, delivered=5) for sensor_id in range(1, 101)]
    )
    # The invalid rows and the rows without a delivery timestamp are synthetic.
    invalid_rows = [
        make_reading(None, 9),
        make_reading(7, 9, None),
        make_reading(7, 9, 0, None),
        make_reading(7, "n/a"),
    ]
    undated_rows = [(*make_reading(sensor_id, 9)[:-1], None) for sensor_id in (6, 102)]
    late_readings = [
        (1, 1, 6),
        (1, 1, 6),
        (2, 9, 4),
        (3, 9, 5),
        (4, 1, 5),
        (5, 5, 5),
        (101, 2, 1),
    ]
    input_dir.deliver(
        [make_reading(s, value, delivered=n) for s, value, n in late_readings]
        + invalid_rows
        + undated_rows
    )
    store = merge_deliveries(
        spark, input_dir.path, output, pace=TriggerConfig(files_per_batch=1)
    )
    latest_by_sensor = dict.fromkeys(range(1, 101), (5.0, 5))
    latest_by_sensor |= {1: (1.0, 6), 3: (9.0, 5), 101: (2.0, 1), 102: (9.0, None)}
    expected = [
        (sensor_id, "pm25", timestamp_at(0), value, timestamp_at(n))
        for sensor_id, (value, n) in latest_by_sensor.items()
    ]

    def verify_and_get_plan_nodes():
        with executed_plans(spark) as plans:
            assert_rows_equal(current_readings(store), expected)
        return re.findall(
            r"^\(\d+\) (Scan parquet|Exchange|Sort|\w+Join)\b", plans[-1], re.M
        )

    configure("spark.sql.adaptive.enabled", "false")
    assert verify_and_get_plan_nodes().count("BroadcastHashJoin") == 2
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert verify_and_get_plan_nodes() == ["Scan parquet"] * 3 + ["Exchange", "Sort"]


def test_batch_caches_raw_text_only_for_rejected_rows(
    spark, tmp_path, output, monkeypatch
):
    cached_valid_rows = []

    def spy_on_cache(df):
        cached_valid_rows.extend(df.filter("is_valid").collect())
        return cached(df)

    monkeypatch.setattr("hexmill.plans.deliveries.cached", spy_on_cache)
    event_time = "2024-05-01T00:00:00Z"
    # The invalid and all-null rows are synthetic.
    rejected_rows = [
        *[("1", 7, event_time, "pm25", "ppm", "n/a", timestamp_at(2))] * 2,
        (None, 8, event_time, "pm25", "ppm", "3", timestamp_at(2)),
        ("1", None, "", "pm25", None, "3", None),
        ("1", 7, event_time, None, "ppm", "3", timestamp_at(2)),
        (None,) * 7,
    ]
    input_dir = StreamInputDirectory(tmp_path / "deliveries", schemas.AIR_READINGS)
    input_dir.deliver(
        [(" 1", 7, event_time, "pm25", "ppm", "2.5", timestamp_at(1))] * 2
        + rejected_rows
    )
    store = merge_deliveries(spark, input_dir.path, output)

    assert_rows_equal(
        current_readings(store).drop("ts"), [(1, "pm25", 2.5, timestamp_at(1))]
    )
    quarantined_rows = [
        (location_id, parameter, sensor_id, raw_time, value, delivered_at)
        for sensor_id, location_id, raw_time, parameter, _, value, delivered_at in rejected_rows
    ]
    assert_rows_equal(store.read("rejected_readings"), quarantined_rows)
    assert [
        field for row in cached_valid_rows for field in row if isinstance(field, str)
    ] == ["pm25"] * 2
