"""Readers for raw text, CSV and JSON files.

Each path may be a file, a directory or a glob pattern. Except in the air quality archive, CSV files
read together must have the same header. A mismatch fails the read instead of misaligning columns.
"""

from __future__ import annotations

import csv
import logging
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hexmill.functions.messages import decode_json
from hexmill.functions.parsing import parse_double, parse_long
from hexmill.operators.common import union_all, with_computed_columns
from hexmill.runtime import default_partitions
from hexmill.sources import schemas
from hexmill.sources.filesystem import FileSystem, escape_glob

log = logging.getLogger(__name__)

# RFC 4180: quotes inside a field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Use a null sentinel absent from the data so missing fields are null and quoted empty ones stay ''.
_KEEP_EMPTY_STRINGS = {"nullValue": "\u0000"}

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_CSV_RECORD_PATTERN = rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})++(?![^\r\n])"
_BYTE_ORDER_MARK = "\ufeff"
_JSON_LINES_SUFFIX_PATTERN = re.compile(
    r"\.(jsonl|ndjson)(\.(gz|bz2|deflate|lz4|snappy|zst))?$", re.IGNORECASE
)

_READING_FIELDS = ("location_id", "sensors_id", "datetime", "parameter", "value")

ARCHIVE_LAYOUT = "locationid=*/year={year}/month={month}"
FULL_ARCHIVE_GLOB = "*=*"


def with_log_file(lines_df: DataFrame) -> DataFrame:
    """Select each line of a text source along with its source file path."""
    return lines_df.select("value", F.col("_metadata.file_path").alias("log_file"))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read plain or compressed log files under ``path`` as (value, log_file) rows."""
    return with_log_file(spark.read.text(path, recursiveFileLookup=True))


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read the country CSV by header name. Rates remain strings because they use decimal commas."""
    raw_df = spark.read.options(**CSV_DIALECT, **_KEEP_EMPTY_STRINGS).csv(
        path, header=True, multiLine=True, enforceSchema=False
    )
    return _select_by_header(raw_df, schemas.COUNTRY_HEADERS, path).withColumns(
        {"area": parse_long(F.col("area")), "gdp": parse_double(F.col("gdp"))}
    )


def read_airports(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headerless world airport CSV files, mapping the 14 columns by position.

    Pass ``multi_line=False`` if no field contains a line break, so Spark can split large files.
    """
    return spark.read.options(**CSV_DIALECT, **_KEEP_EMPTY_STRINGS).csv(
        path, schema=schemas.AIRPORTS, multiLine=multi_line
    )


def read_national_airports(
    spark: SparkSession, path: str, schema: str | None = schemas.NATIONAL_AIRPORTS
) -> DataFrame:
    """Read national airport CSV files by header name, treating empty strings as null.

    Columns are cast to the types in ``schema``. If it is None, the types are inferred.
    """
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        path,
        header=True,
        multiLine=True,
        enforceSchema=False,
        inferSchema=schema is None,
    )
    fields = StructType.fromDDL(schema or schemas.NATIONAL_AIRPORTS).fields
    airports_df = _select_by_header(
        raw_df, {field.name: field.name.upper() for field in fields}, path
    )
    if schema is None:
        return airports_df
    return airports_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in fields)
    )


def month_pattern(year: int, month: int, layout: str = ARCHIVE_LAYOUT) -> str:
    """Return a glob matching one month's archive partitions, with or without zero padding."""
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}")
    month_variants = ",".join(sorted({f"{month:02d}", str(month)}))
    return layout.format(year=year, month=f"{{{month_variants}}}")


def _group_archive_files(
    lines_df: DataFrame,
) -> list[tuple[str | None, bool, list[str]]]:
    """Group files by header and by whether any line has unbalanced quotes."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    line_metadata_df = lines_df.filter(line != "").select(
        F.col("_metadata.file_path").alias("file"),
        F.when(F.lower(line).contains("sensors_id"), line).alias("header"),
        (quote_count % 2 == 1).alias("open_quotes"),
    )
    # min() on strings forces a sort-based aggregation, so first reduce each file to a row or two.
    per_header_df = line_metadata_df.groupBy("file", "header").agg(
        F.max("open_quotes").alias("open")
    )
    grouped_by_file = per_header_df.groupBy("file")
    file_metadata_df = grouped_by_file.agg(
        F.min("header").alias("header"), F.max("open").alias("open")
    )
    return (
        file_metadata_df.groupBy("header", "open").agg(F.collect_list("file")).collect()
    )


def _parse_multiline_csv(contents_df: DataFrame, header: str) -> DataFrame:
    """Parse whole CSV files, allowing quoted line breaks while confining a stray quote to its line.

    A record spans multiple lines only if it is entirely well formed. Otherwise, the line is parsed
    on its own, with quotes treated as literal characters.
    """
    column_names = next(csv.reader([header.removeprefix(_BYTE_ORDER_MARK)]))
    schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    ).toDDL()
    record = F.col("record")
    partition_columns = contents_df.columns[1:]
    records = F.posexplode(
        F.regexp_extract_all("value", F.lit(rf"{_CSV_RECORD_PATTERN}|[^\r\n]++"), 0)
    )
    fields = F.when(
        record.rlike(rf"^{_CSV_RECORD_PATTERN}"),
        F.from_csv(record, schema, CSV_DIALECT | _KEEP_EMPTY_STRINGS),
    ).otherwise(F.from_csv(record, schema, {"quote": ""} | _KEEP_EMPTY_STRINGS))
    data_rows_df = contents_df.select(
        *partition_columns, records.alias("number", "record")
    ).filter("number > 0")
    return with_computed_columns(data_rows_df, fields=fields).select(
        "fields.*", *partition_columns
    )


def read_air_archive(
    spark: SparkSession, root: str, patterns: str | Sequence[str] = FULL_ARCHIVE_GLOB
) -> DataFrame:
    """Load raw readings from gzipped CSV files in the ``key=value`` partitions under ``root``.

    Only partitions matching ``patterns`` are listed and read; if none match, the result is empty.
    A first pass groups files by header, so column order may vary between files, and detects those
    that need multiline parsing. Fields remain strings, except for the station ID, which comes from
    the ``locationid=`` partition or falls back to the ``location_id`` column.
    """
    root, fs = root.rstrip("/"), FileSystem(spark, root)
    patterns = [patterns] if isinstance(patterns, str) else patterns
    matching_patterns = (
        pattern
        for pattern in patterns
        if not fs.exists(root) or fs.last_match(root, pattern)
    )
    partition_globs = [f"{root}/{pattern}" for pattern in matching_patterns]
    file_groups = (
        _group_archive_files(spark.read.option("basePath", root).text(partition_globs))
        if partition_globs
        else []
    )
    if not file_groups:
        log.warning("No readings under %s match %s", root, patterns)
        return spark.createDataFrame([], schemas.AIR_READINGS).select(*_READING_FIELDS)

    def read_file_group(
        header: str | None, has_unbalanced_quotes: bool, file_uris: list[str]
    ) -> DataFrame:
        paths = (
            partition_globs
            if len(file_groups) == 1
            else [escape_glob(unquote(uri)) for uri in file_uris]
        )
        reader = spark.read.options(**CSV_DIALECT, **_KEEP_EMPTY_STRINGS, basePath=root)
        if has_unbalanced_quotes and header:
            raw_df = _parse_multiline_csv(reader.text(paths, wholetext=True), header)
        else:
            raw_df = reader.csv(paths, header=True, enforceSchema=False)
        location_override = (
            {"location_id": "locationid"} if "locationid" in raw_df.columns else {}
        )
        readings_df = _select_by_header(
            raw_df,
            {name: name for name in _READING_FIELDS} | location_override,
            file_uris[0],
        )
        return readings_df.withColumn(
            "location_id", F.col("location_id").try_cast("bigint")
        )

    return union_all(read_file_group(*group) for group in file_groups)


def _read_json_array_elements(
    spark: SparkSession, paths: list[str]
) -> tuple[DataFrame, int]:
    """Return the JSON array elements, repartitioned across cores, and the non-empty file count."""
    text = F.btrim("value", F.lit(_BYTE_ORDER_MARK))
    file_path = F.col("_metadata.file_path")
    error_message = F.concat(
        F.lit("The station document is not a whole JSON array: "), file_path
    )
    elements = F.explode(
        F.coalesce(decode_json(text, "array<string>"), F.raise_error(error_message))
    )
    documents_df = spark.read.text(paths, wholetext=True)
    elements_df = documents_df.select(file_path.alias("file"), elements.alias("text"))
    return elements_df.repartition(default_partitions(spark)), documents_df.count()


def _read_json_lines_elements(
    spark: SparkSession, paths: list[str]
) -> tuple[DataFrame, int]:
    """Return the non-blank lines of JSON Lines files and the number of files containing any."""
    text = F.btrim("value", F.lit(_BYTE_ORDER_MARK))
    file_path = F.col("_metadata.file_path")
    lines_df = spark.read.text(paths).select(
        file_path.alias("file"), text.alias("text")
    )
    elements_df = lines_df.filter(F.col("text").rlike(r"\S"))
    return elements_df, elements_df.select("file").distinct().count()


def read_station_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read station JSON elements as (file, text, station) rows, with a null station if invalid.

    ``.jsonl`` and ``.ndjson`` files contain one element per line and are splittable. Any other
    file contains a JSON array, which must be parsed by a single task. An empty document or a
    malformed array fails the read, since an unknown number of stations could be missing.
    """
    input_files = spark.read.text(path).inputFiles()
    paths_by_reader = {}
    for uri in input_files:
        reader = (
            _read_json_lines_elements
            if _JSON_LINES_SUFFIX_PATTERN.search(uri)
            else _read_json_array_elements
        )
        paths_by_reader.setdefault(reader, []).append(escape_glob(unquote(uri)))
    results = [
        read(spark, [path] if len(paths_by_reader) == 1 else paths)
        for read, paths in paths_by_reader.items()
    ]
    if sum(non_empty_count for _, non_empty_count in results) < max(
        len(input_files), 1
    ):
        raise ValueError(f"A station document in {path} is empty or missing")
    elements_df = union_all(df for df, _ in results)
    station = decode_json(
        F.col("text"), StructType.fromDDL(schemas.AIR_LOCATIONS).simpleString()
    )
    return with_computed_columns(elements_df, station=station)


def valid_stations(elements_df: DataFrame) -> DataFrame:
    """Return the successfully parsed stations from the output of :func:`read_station_elements`."""
    return elements_df.filter(F.col("station").isNotNull()).select("station.*")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read monitoring stations from JSON array or JSON Lines files. All fields are optional."""
    return valid_stations(read_station_elements(spark, path))


def read_vertices(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    multi_line: bool = True,
    text_ids: bool = False,
) -> DataFrame:
    """Read page vertices (id, page_name, page_type) from delimited files with a header."""
    raw_df = spark.read.options(**CSV_DIALECT, **_KEEP_EMPTY_STRINGS).csv(
        path, sep=separator, header=True, multiLine=multi_line, enforceSchema=False
    )
    header_mapping = {name: name for name in ("id", "page_name", "page_type")}
    return _select_by_header(raw_df, header_mapping, path).withColumn(
        "id", _parse_page_id("id", text_ids)
    )


def read_edges(
    spark: SparkSession, path: str, separator: str = ",", text_ids: bool = False
) -> DataFrame:
    """Read edges (src, dst) from delimited files with the headers id_1 and id_2."""
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        path, sep=separator, header=True, multiLine=text_ids, enforceSchema=False
    )
    edges_df = _select_by_header(raw_df, {"src": "id_1", "dst": "id_2"}, path)
    return edges_df.select(
        *(
            _parse_page_id(endpoint, text_ids).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )


def _parse_page_id(column_name: str, as_text: bool) -> Column:
    """Parse a page ID column, failing on invalid IDs that would silently corrupt the graph."""
    raw_id = F.col(column_name)
    if as_text:
        return F.when(raw_id != "", raw_id).otherwise(
            F.raise_error("A page id is empty")
        )
    error_message = F.concat(
        F.lit("Page id is not a 64-bit integer: "), F.coalesce(raw_id, F.lit(""))
    )
    return F.coalesce(raw_id.try_cast("bigint"), F.raise_error(error_message))


def _select_by_header(
    df: DataFrame, header_mapping: Mapping[str, str], path: str
) -> DataFrame:
    """Select and rename columns by header, ignoring case, outer whitespace and extra columns."""
    columns_by_header = {column.strip().lower(): column for column in df.columns}
    missing = [
        header
        for header in header_mapping.values()
        if header.lower() not in columns_by_header
    ]
    if missing:
        raise ValueError(f"{path} lacks the headers {missing}; it has {df.columns}")
    return df.select(
        *(
            F.col(f"`{columns_by_header[header.lower()]}`").alias(name)
            for name, header in header_mapping.items()
        )
    )
