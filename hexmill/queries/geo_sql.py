"""DuckDB reference SQL for :mod:`hexmill.queries.geo`."""

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x85]"

COUNTRY_KEY = rf"""
(country).replace('&', 'and').replace(', The', '').replace('Rep.', 'Republic')
    .replace('Korea, North', 'North Korea').replace('Korea, South', 'South Korea')
    .replace('Is.', 'Island').replace('Islands', 'Island')
    .regexp_replace('Is({_WHITESPACE_PATTERN}+|$)', 'Island', 'g')
    .regexp_replace('(?s)(Congo|Micronesia).*', '\1')
    .regexp_replace('^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')
"""

TYPED_RATES = ", ".join(
    rf"""CASE WHEN regexp_full_match({rate}, '\s*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?\s*')
         THEN replace({rate}, ',', '.')::DOUBLE END AS {rate}"""
    for rate in ("birthrate", "deathrate")
)

GDP_EXTREMES = f"""
WITH stated AS (
    SELECT * FROM countries WHERE gdp IS NOT NULL AND birthrate || deathrate IS NOT NULL
)
SELECT side, country, {TYPED_RATES}, gdp
FROM (
    (SELECT 'richest' AS side, * FROM stated ORDER BY gdp DESC, country LIMIT 30)
    UNION ALL (SELECT 'poorest', * FROM stated ORDER BY gdp, country LIMIT 30)
)
"""

RATE_HEXBIN = f"""
WITH scaled AS (
    SELECT coalesce((x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) * 20, 0) AS u,
           coalesce((y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) * 11, 0) AS v
    FROM (SELECT birthrate AS x, deathrate AS y FROM ({GDP_EXTREMES})) WHERE x + y IS NOT NULL
), centres AS (
    SELECT round(u) AS a, round(v) AS b, floor(u) + 0.5 AS c, floor(v) + 0.5 AS d,
           (u - a) ** 2 + 3 * (v - b) ** 2 < (u - c) ** 2 + 3 * (v - d) ** 2 AS whole
    FROM scaled
)
SELECT if(whole, a, c) AS cx, if(whole, b, d) AS cy, count(*) AS n FROM centres GROUP BY ALL
"""

HIGHEST_LOWEST_AIRPORT = """
SELECT country, min(altitude) AS min_ft, round(min_ft * 0.3048, 2)::DOUBLE AS min_m
FROM airports GROUP BY country HAVING min_ft IS NOT NULL
ORDER BY min_ft DESC, country NULLS LAST LIMIT 10
"""

AIRPORT_MAP_GRID = """
SELECT if(latitude = 90, 89, floor(latitude))::INT AS lat_cell,
       if(longitude = 180, 179, floor(longitude))::INT AS lon_cell, count(*) AS airports
FROM airports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
"""

COUNTRY_SPELLINGS = f"""
SELECT source, country, {COUNTRY_KEY} AS country_key, count(*) AS n
FROM (SELECT 'countries' AS source, country FROM countries
      UNION ALL SELECT 'airports', country FROM airports)
GROUP BY source, country
"""

CONTINENT = """
CASE WHEN region LIKE '%ASIA%' THEN 'Asia'
     WHEN region LIKE '%AFRICA%' THEN 'Africa'
     WHEN region LIKE '%BALTICS%' OR region LIKE '%EUROPE%' THEN 'Europe'
     WHEN region LIKE '%IND. STATES%' THEN 'Asia'
     WHEN region LIKE '%LATIN AMER%' THEN 'South America'
     WHEN region LIKE '%NEAR EAST%' THEN 'Africa'
     WHEN region LIKE '%NORTHERN AMERICA%' THEN 'North America'
     WHEN region IS NOT NULL THEN 'Other' END
"""

CONTINENTS = f"SELECT country, region, {CONTINENT} AS continent FROM countries"

_COUNTRY_AIRPORT_JOIN = f"""
(SELECT {COUNTRY_KEY} AS key, area, {CONTINENT} AS continent FROM countries)
LEFT JOIN (SELECT {COUNTRY_KEY} AS key, id FROM airports) USING (key)
"""

AIRPORTS_VS_AREA = f"""
SELECT key AS country, area, count(id) AS airports FROM {_COUNTRY_AIRPORT_JOIN}
GROUP BY ALL ORDER BY area NULLS FIRST, country
"""

AIRPORTS_PER_CONTINENT = f"""
SELECT continent, count(id) AS airports FROM {_COUNTRY_AIRPORT_JOIN}
GROUP BY ALL ORDER BY continent DESC NULLS LAST
"""

AIRPORTS_VS_AREA_FROM_ONE = AIRPORTS_VS_AREA.replace("count(id)", "count(*)")

AIRPORTS_PER_CONTINENT_FROM_ONE = AIRPORTS_PER_CONTINENT.replace(
    "count(id)", "count(*)"
)

UNMATCHED_COUNTRIES = f"""
SELECT country_key,
       CASE WHEN country_rows = 0 THEN 'no_country' WHEN country_rows > 1 THEN 'ambiguous'
            ELSE 'no_airport' END AS problem,
       country_rows, airport_rows
FROM (
    SELECT country_key, sum(if(source = 'countries', n, 0))::BIGINT AS country_rows,
           sum(if(source = 'airports', n, 0))::BIGINT AS airport_rows
    FROM ({COUNTRY_SPELLINGS}) GROUP BY ALL
)
WHERE country_rows <> 1 OR airport_rows = 0
"""
