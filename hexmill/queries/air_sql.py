"""DuckDB reference SQL for :mod:`hexmill.queries.air`. Assumes a UTC session time zone."""

from hexmill.queries.geo_sql import CONTINENT, COUNTRY_KEY

ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"

TYPED_READINGS = rf"""
SELECT location_id, delivered_at, parameter, datetime,
       CASE WHEN regexp_full_match(sensors_id, ' *[+-]?\d+ *')
            THEN try_cast(sensors_id AS BIGINT) END AS sensors_id,
       CASE WHEN regexp_full_match(trim(datetime), '{ISO_TIME}')
            THEN try_cast(regexp_replace(trim(datetime), '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)
            END AS ts,
       CASE WHEN regexp_full_match(value, '[ 0-9.eE+-]+') AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE) END AS value
FROM air_readings
"""

SENSOR_DIRECTORY = """
SELECT unnest(sensors).id AS sensors_id, locality AS city, country.name AS country
FROM air_locations WHERE locality <> 'NULL'
"""

ENRICHED_READINGS = f"""
SELECT sensors_id, ts, parameter, value, city, country
FROM ({TYPED_READINGS}) LEFT JOIN ({SENSOR_DIRECTORY}) USING (sensors_id)
"""

_PM25_READINGS = f"""
SELECT * FROM ({ENRICHED_READINGS})
WHERE parameter = 'pm25' AND value IS NOT NULL AND city IS NOT NULL
"""

CITY_PEAK = (
    f"SELECT max(value) AS peak FROM ({_PM25_READINGS}) WHERE contains(city, 'Ber')"
)

CITIES_BELOW_PEAK = f"""
SELECT city, avg(value) AS avg_value FROM ({_PM25_READINGS}) WHERE country = 'Poland'
GROUP BY city HAVING avg_value < ({CITY_PEAK}) ORDER BY avg_value DESC, city
"""

HOURLY_PEAK = f"""
SELECT city, date_trunc('hour', ts) AS hour, max(value) AS peak FROM ({ENRICHED_READINGS})
WHERE parameter = 'pm10' AND city IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY ALL ORDER BY hour, city
"""

POOLED_HOURLY_PEAK = f"""
SELECT hour, max(peak) AS peak FROM ({HOURLY_PEAK}) WHERE contains(city, 'Ber')
GROUP BY hour ORDER BY hour
"""


def _ranking_sql(readings: str, group_keys: str, direction: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n, avg(value) AS avg_value
    FROM (FROM ({readings})
          QUALIFY rank() OVER (PARTITION BY {group_keys} ORDER BY value {direction}) <= 10)
    GROUP BY ALL
    """


CITY_RANKING = _ranking_sql(_PM25_READINGS, "city", "DESC")

CITY_RANKING_BY_LOWEST = _ranking_sql(_PM25_READINGS, "city", "ASC")

_EUROPEAN_COUNTRIES = (
    f"SELECT {COUNTRY_KEY} FROM countries WHERE {CONTINENT} = 'Europe'"
)

EUROPEAN_RANKING = _ranking_sql(
    f"FROM ({_PM25_READINGS}) WHERE {COUNTRY_KEY} IN ({_EUROPEAN_COUNTRIES})",
    "country, city",
    "DESC",
)

DELIVERY_AUDIT = f"""
SELECT delivered_at, count(*) AS readings, count(*) FILTER (value IS NULL) AS bad_value,
       count(*) FILTER (value < 0) AS negative_value, count(*) FILTER (ts IS NULL) AS bad_time,
       count(*) FILTER (listed IS NOT TRUE) AS no_city,
       count(*) FILTER (nth > 1 AND sensors_id || parameter || ts IS NOT NULL) AS repeats
FROM (
    SELECT *, sensors_id IN (SELECT sensors_id FROM ({SENSOR_DIRECTORY})) AS listed,
           row_number() OVER (PARTITION BY sensors_id, parameter, ts ORDER BY delivered_at) AS nth
    FROM ({TYPED_READINGS})
)
GROUP BY delivered_at
"""

CURRENT_READINGS = f"""
SELECT sensors_id, parameter, ts, value, delivered_at FROM ({TYPED_READINGS})
WHERE sensors_id || parameter || ts || value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensors_id, parameter, ts ORDER BY delivered_at DESC, value DESC) = 1
"""
