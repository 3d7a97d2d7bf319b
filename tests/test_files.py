"""Tests for the source readers, using small synthetic files."""

import gzip
import json
import re

import pytest
from pyspark.errors import PySparkException

from hexmill.sources import files, streams
from tests.support import assert_rows_equal, timestamp_at, executed_plans, create_df


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def test_reads_log_lines_from_nested_and_compressed_files(spark, tmp_path):
    write(tmp_path / "web0/a.log", "one\n\n two\n")
    write(tmp_path / "web1/b.log.gz", "three")
    rows = files.read_log_lines(spark, str(tmp_path)).collect()
    actual = sorted((line, file.rpartition("/")[2]) for line, file in rows)
    assert actual == [
        ("", "a.log"),
        (" two", "a.log"),
        ("one", "a.log"),
        ("three", "b.log.gz"),
    ]


def test_country_columns_are_resolved_by_header(spark, tmp_path):
    path = write(
        tmp_path / "countries.csv",
        "Deathrate,Extra,GDP ($ per capita),Country,Area (sq. mi.),Region,Birthrate\r\n"
        '"8,1",x,700," Évor, The ",12,,n/a\r\n',
    )
    assert_rows_equal(
        files.read_countries(spark, path),
        [(" Évor, The ", None, 12, 700.0, "n/a", "8,1")],
    )


def test_error_lists_missing_headers(spark, tmp_path):
    path = write(tmp_path / "countries.csv", "Country,Region,Birthrate,Deathrate\n")
    with pytest.raises(
        ValueError, match=r"lacks the headers \['Area \(sq. mi.\)', 'GDP"
    ):
        files.read_countries(spark, path)


def test_airport_names_preserve_special_characters(spark, tmp_path):
    trailing_fields = r",City,Land,\N,ABCD,1.5,,-3,\N,U,Zone,airport,Registry"
    names = {1: '"A, ""B"" C\\"', 2: '""', 3: "", 4: '"two\nlines"', 5: " padded "}
    path = write(
        tmp_path / "a.csv",
        "".join(f"{n},{name}{trailing_fields}\n" for n, name in names.items()),
    )
    airports_df = files.read_airports(spark, path)
    expected = [
        (1, 'A, "B" C\\'),
        (2, ""),
        (3, None),
        (4, "two\nlines"),
        (5, " padded "),
    ]
    assert_rows_equal(airports_df.select("id", "name"), expected)
    common_fields_df = airports_df.select(
        "iata", "latitude", "longitude", "altitude", "source"
    ).distinct()
    assert_rows_equal(common_fields_df, [("\\N", 1.5, None, -3, "Registry")])


@pytest.mark.parametrize(
    "options", [{}, {"schema": None}], ids=["declared", "inferred"]
)
def test_reads_national_airports_from_multiple_files(spark, tmp_path, options):
    header = "LATITUDE,IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LONGITUDE\n"
    write(tmp_path / "a.csv", header + '1.5,AAA,"Muñoz, Field","",PR,Land,-2.5\n')
    write(tmp_path / "b.csv", header + ",BBB,Bare,Town,UT,Land,\n")
    expected = [
        ("AAA", "Muñoz, Field", None, "PR", "Land", 1.5, -2.5),
        ("BBB", "Bare", "Town", "UT", "Land", None, None),
    ]
    assert_rows_equal(
        files.read_national_airports(spark, str(tmp_path), **options), expected
    )


def test_month_pattern_skips_other_archive_partitions(spark, tmp_path):
    text = "value,units,parameter,datetime,sensors_id\n 1.5 ,ppb,pm25,2022-05-01T00:00:00Z,7\n"
    write(tmp_path / "locationid=10000000001/year=2022/month=05/a.csv.gz", text)
    write(tmp_path / "locationid=2/year=2022/month=5/a.csv.gz", text)
    corrupt_file = tmp_path / "locationid=2/year=2022/month=06/a.csv.gz"
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("not compressed at all")

    may_df = files.read_air_archive(spark, str(tmp_path), files.month_pattern(2022, 5))
    reading = ("7", "2022-05-01T00:00:00Z", "pm25", " 1.5 ")
    assert_rows_equal(may_df, [(10000000001, *reading), (2, *reading)])
    assert_rows_equal(
        files.read_air_archive(spark, str(tmp_path), files.month_pattern(2022, 7)), []
    )
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        files.read_air_archive(spark, str(tmp_path / "misspelt"))


def test_archive_headers_are_resolved_per_file(spark, tmp_path):
    partition_dir = tmp_path / "an archive/locationid=1/year=2022/month=05"
    write(
        partition_dir / "a.csv.gz",
        "sensors_id,datetime,parameter,value\n1,then,pm25,2\n",
    )
    write(
        partition_dir / "b [1].csv.gz",
        "Value,parameter,x,datetime,sensors_id\r\n4,pm10,,now,3\r\n",
    )
    readings_df = files.read_air_archive(spark, str(tmp_path / "an archive"))
    assert_rows_equal(
        readings_df, [(1, "1", "then", "pm25", "2"), (1, "3", "now", "pm10", "4")]
    )


def test_archive_header_scan_does_not_sort_before_shuffle(spark, tmp_path):
    text = "sensors_id,datetime,parameter,value\n" + "1,then,pm25,2\n" * 50
    write(tmp_path / "locationid=1/year=2022/month=05/a.csv.gz", text)
    with executed_plans(spark) as plans:
        readings_df = files.read_air_archive(spark, str(tmp_path))
    (header_plan,) = (plan for plan in plans if "open_quotes" in plan)
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", header_plan, re.MULTILINE)
    assert (
        plan_nodes[0] == "Scan"
        and "Sort" not in plan_nodes[: plan_nodes.index("Exchange")]
    )
    assert_rows_equal(readings_df, [(1, "1", "then", "pm25", "2")] * 50)


def test_read_stations_drops_only_malformed_elements(spark, tmp_path):
    path = write(
        tmp_path / "stations.json",
        '[{"id": 1}, null, 7, {"sensors": 3}, [], {"id": 2}]',
    )
    assert_rows_equal(files.read_stations(spark, path).select("id"), [(1,), (2,)])
    assert (
        files.read_station_elements(spark, path).filter("station IS NULL").count() == 4
    )


def test_all_station_fields_are_optional(spark, tmp_path):
    stations = [
        {"id": 1},
        {"locality": "A", "country": {"name": "B"}, "sensors": [{}], "more": 1},
    ]
    path = write(tmp_path / "stations.json", json.dumps(stations, indent=2))
    stations_df = files.read_stations(spark, path).select(
        "id", "locality", "country.name", "sensors.id"
    )
    assert_rows_equal(stations_df, [(1, None, None, None), (None, "A", "B", [None])])


def count_non_empty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


def test_station_jsonl_file_is_split_into_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    json_lines = "\n".join(json.dumps({"id": station_id}) for station_id in range(500))
    stations_df = files.read_stations(
        spark, write(tmp_path / "stations.jsonl", json_lines)
    )
    assert_rows_equal(
        stations_df.select("id"), [(station_id,) for station_id in range(500)]
    )
    assert count_non_empty_partitions(stations_df) > 1


def test_station_json_array_is_decoded_in_multiple_partitions(spark, tmp_path):
    json_array = json.dumps([{"id": station_id} for station_id in range(500)])
    stations_df = files.read_stations(
        spark, write(tmp_path / "stations.json", json_array)
    )
    assert_rows_equal(
        stations_df.select("id"), [(station_id,) for station_id in range(500)]
    )
    assert count_non_empty_partitions(stations_df) > 1


def test_reads_stations_from_mixed_json_and_jsonl_files(spark, tmp_path):
    write(tmp_path / "a [1].json", '[{"id": 1}]')
    write(tmp_path / "b.jsonl", '\ufeff{"id": 2}\r\n\n{"id": \n{"id": 3}\n')
    write(tmp_path / "c.ndjson.gz", '{"id": 4}')
    elements_df = files.read_station_elements(spark, str(tmp_path))
    assert_rows_equal(
        elements_df.select("station.id"), [(1,), (2,), (None,), (3,), (4,)]
    )
    write(tmp_path / "d.jsonl", "\n")
    with pytest.raises(ValueError, match="empty or missing"):
        files.read_stations(spark, str(tmp_path))


def test_reads_graph_files_with_custom_delimiter(spark, tmp_path):
    vertices_path = write(
        tmp_path / "pages.csv", 'page_type;id;other;page_name\nclub;1;x;"a;\n""b"""\n'
    )
    edges_path = write(tmp_path / "links.csv", "id_2;id_1\n2;1\n")
    assert_rows_equal(
        files.read_vertices(spark, vertices_path, ";"), [(1, 'a;\n"b"', "club")]
    )
    assert_rows_equal(files.read_edges(spark, edges_path, ";"), [(1, 2)])


def test_read_edges_raises_on_non_integer_id(spark, tmp_path):
    edges_path = write(tmp_path / "links.csv", "id_1,id_2\n1,two\n")
    with pytest.raises(PySparkException, match="not a 64-bit integer: two"):
        files.read_edges(spark, edges_path).collect()


def test_parses_kafka_addresses_and_records(spark):
    brokers = "a.test:1,b.test:2"
    assert streams.parse_kafka_address(f"kafka://{brokers}/books") == (brokers, "books")
    assert streams.parse_kafka_address("/a/folder") is None
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        streams.parse_kafka_address("kafka://a.test:1")
    schema = "partition int, offset bigint, value binary, timestamp timestamp"
    messages = [(0, 5, "c"), (1, 4, "ż"), (0, 4, "a")]
    kafka_df = create_df(
        spark,
        schema,
        [(*position, text.encode(), timestamp_at(0)) for *position, text in messages],
    )
    records_df = streams.from_kafka_records(kafka_df)
    assert records_df.select("msg_offset").distinct().count() == 3
    sorted_df = records_df.orderBy("msg_offset").drop("msg_offset")
    assert_rows_equal(
        sorted_df, [(text, timestamp_at(0)) for text in "ażc"], ordered=True
    )
