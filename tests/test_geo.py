"""Tests for the country and airport operators and jobs."""

import pytest

from hexmill.operators import geo
from hexmill.plans import geo as jobs
from hexmill.sources import schemas
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def countries(spark):
    rows = [
        ("Congo, Lower ", "AFRICA", 5, 100.0, "40,5", "n/a"),
        ("Congo, Upper", "AFRICA", 9, 100.0, "30", "10"),
        ("Empty Is.", "OCEANIA", None, 900.0, "10", "5"),
        ("A & B", None, 7, 500.0, None, "5"),
    ]
    return create_df(spark, schemas.COUNTRIES, rows)


@pytest.fixture
def airports(spark):
    rows = [
        ("Congo", 90.0, 180.0, 100),
        ("Congo (North)", -0.5, 0.0, -10),
        ("A and B", 91.0, 0.0, None),
        ("CONGO", None, 5.0, 100),
        (None, 89.5, 179.0, 100),
    ]
    return create_df(
        spark, "country string, latitude double, longitude double, altitude int", rows
    )


def test_gdp_extremes_break_ties_by_name_and_keep_rows_with_unparseable_rates(
    countries,
):
    expected = [
        ("richest", "Empty Is.", 10.0, 5.0, 900.0),
        ("richest", "Congo, Lower ", 40.5, None, 100.0),
        ("poorest", "Congo, Lower ", 40.5, None, 100.0),
        ("poorest", "Congo, Upper", 30.0, 10.0, 100.0),
    ]
    assert_rows_equal(geo.gdp_extremes(countries, k=2), expected)


def test_hexbin_assigns_points_to_nearest_lattice(spark):
    points = [
        (0.0, 0.0),
        (20.0, 11.0),
        (4.4, 3.5),
        (4.6, 3.4),
        (8.9, 6.1),
        (None, 99.0),
    ]
    cells_df = geo.hexbin(create_df(spark, "x double, y double", points), "x", "y")
    assert_rows_equal(
        cells_df, [(0.0, 0.0, 1), (20.0, 11.0, 1), (4.5, 3.5, 2), (9.0, 6.0, 1)]
    )


def test_hexbin_handles_identical_points(spark):
    points_df = create_df(spark, "x double, y double", [(3.0, 4.0)] * 2)
    assert_rows_equal(geo.hexbin(points_df, "x", "y"), [(0.0, 0.0, 2)])


def test_airport_map_includes_boundaries_and_excludes_invalid_coordinates(airports):
    assert_rows_equal(geo.airport_map_grid(airports), [(89, 179, 2), (-1, 0, 1)])
    flags_df = geo.airport_points(airports, labels=()).select("on_map")
    assert_rows_equal(
        flags_df, [(True,), (True,), (False,), (False,), (True,)], ordered=True
    )


def test_elevation_ranking_sorts_null_country_last_among_ties(airports):
    tied_rows = [(country, 100, 30.48) for country in ("CONGO", "Congo", None)]
    expected = [*tied_rows, ("Congo (North)", -10, -3.05)]
    assert_rows_equal(
        geo.rank_countries_by_min_elevation(airports), expected, ordered=True
    )


def test_countries_with_duplicate_join_key_each_get_matching_airports(
    countries, airports
):
    expected_by_area = [
        ("Empty Island", None, 0),
        ("Congo", 5, 2),
        ("A and B", 7, 1),
        ("Congo", 9, 2),
    ]
    assert_rows_equal(
        geo.airports_vs_area(countries, airports), expected_by_area, ordered=True
    )
    by_continent_df = geo.airports_per_continent(countries, airports, if_none=1)
    assert_rows_equal(
        by_continent_df, [("Other", 1), ("Africa", 4), (None, 1)], ordered=True
    )


def test_unmatched_countries_are_reported_with_reason(countries, airports):
    expected = [
        ("Congo", "ambiguous", 2, 2),
        ("Empty Island", "no_airport", 1, 0),
        ("CONGO", "no_country", 0, 1),
        (None, "no_country", 0, 1),
    ]
    assert_rows_equal(geo.find_unmatched_countries(countries, airports), expected)


def test_report_reads_all_three_input_formats(spark, tmp_path, output):
    file_contents = {
        "countries": ",".join(schemas.COUNTRY_HEADERS.values())
        + '\nA & B ,BALTICS,7,9,"1,5",2\n',
        "airports": "1,Field,Town,A and B,AAA,AAAA,1.5,2.5,1000,1,E,Zone,airport,List\n",
        "national": "IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE\nBBB,Strip,T,S,C,,\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    countries_path, airports_path, national_path = (
        str(tmp_path / name) for name in file_contents
    )

    store = jobs.report(spark, countries_path, airports_path, output, national_path)
    assert_rows_equal(store.read("rate_cells"), [(0.0, 0.0, 2)])
    assert_rows_equal(store.read("altitudes"), [("A and B", 1000, 304.8)])
    assert_rows_equal(store.read("airports_by_continent"), [("Europe", 1)])
    assert_rows_equal(store.read("positions"), [(1, "Field", 1.5, 2.5, True)])
    assert_rows_equal(
        store.read("national_positions"), [("BBB", "Strip", None, None, False)]
    )
    loaded_df = jobs.load_countries(spark, countries_path, output).read("countries")
    assert_rows_equal(loaded_df, [("A & B ", "BALTICS", 7, 9.0, 1.5, 2.0)])
