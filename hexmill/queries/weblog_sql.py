"""DuckDB SQL equivalents of the queries in :mod:`hexmill.queries.weblog`."""

_QUOTED_TEXT_PATTERN = r'(?:[^"\\]|\\.)*'
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4_PATTERN = (
    rf"{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}"
)
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_CRAWLER_PATTERN = (
    "Googlebot|OkHttp library|Headless Chrome|Python HTTP library|cURL|Nessus|Facebook|Bingbot|"
    "AhrefsBot|SemrushBot|Chrome-Lighthouse|Adbeat|Comscore|Proximic|Bytespider|PetalBot"
)

PARSED_LINES = rf"""
WITH matched AS (
    SELECT value, regexp_extract(
        value,
        '(?s)^([^ ]+) [^ ]+ [^ ]+ \[(\d\d/[A-Z][a-z][a-z]/\d{{4}}(?::\d\d){{3}} [+-]\d{{4}})\] '
        || '"([A-Z]+) ({_QUOTED_TEXT_PATTERN})" (\d{{3}})(?:$| (?:[^ ]+ (")({_QUOTED_TEXT_PATTERN})" "({_QUOTED_TEXT_PATTERN})")?)',
        ['ip', 'stamp', 'method', 'target', 'status', 'complete', 'referrer', 'agent']) AS m
    FROM access_log
), checked AS (
    SELECT value, try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S %z') AS instant,
           instant IS NOT NULL AND split_part(m.target, ' ', 1) <> '' AS is_valid,
           CASE WHEN is_valid THEN m END AS f
    FROM matched
)
SELECT value AS line, f.ip, f.stamp[1:2]::INT AS day, f.stamp[13:14]::INT AS hour,
       CASE WHEN is_valid THEN instant END AS ts, f.method, string_split(f.target, ' ')[1] AS path,
       f.status::INT AS status, CASE WHEN f.complete <> '' THEN f.referrer END AS referrer,
       CASE WHEN f.complete <> '' THEN f.agent END AS agent, is_valid
FROM checked
"""

VALID_REQUESTS = f"""
SELECT *, regexp_matches(line, '{_CRAWLER_PATTERN}') AS named FROM ({PARSED_LINES}) WHERE is_valid
"""

TOP_DOMAINS = """
SELECT array_to_string(labels[-2:], '.') AS domain, count(*) AS hits
FROM (
    SELECT regexp_extract_all(regexp_extract(value, 'https?://([A-Za-z0-9.-]*)', 1), '[^.]+') labels
    FROM access_log WHERE NOT contains(value, 'fernquill.example')
)
WHERE len(labels) >= 2 GROUP BY ALL ORDER BY hits DESC, domain LIMIT 10
"""

TOP_DOMAINS_OF_ALL_URLS = """
SELECT array_to_string(regexp_extract_all(host, '[^.]+')[-2:], '.') AS domain, count(*) AS hits
FROM (
    SELECT unnest(regexp_extract_all(value, 'https?://([A-Za-z0-9.-]*)', 1)) AS host
    FROM access_log WHERE NOT contains(value, 'fernquill.example')
)
WHERE contains(domain, '.') GROUP BY ALL ORDER BY hits DESC, domain LIMIT 10
"""

TOP_EXTENSIONS = r"""
SELECT regexp_extract(word, '(gif|jpeg|jpg|pdf|png|tiff|tif|psd|eps|bmp)$') AS extension,
       count(*) AS hits
FROM (SELECT unnest(regexp_extract_all(value, '[\pL\pN_]+')) AS word FROM access_log)
WHERE extension <> '' GROUP BY ALL ORDER BY hits DESC, extension LIMIT 10
"""

REQUESTED_FILE_TYPES = rf"""
SELECT regexp_extract(path, '^[^?#]*\.(gif|jpeg|jpg|pdf|png|tiff|tif|psd|eps|bmp)($|[?#])', 1)
       AS extension, count(*) AS hits
FROM ({VALID_REQUESTS}) WHERE extension <> '' GROUP BY ALL ORDER BY hits DESC, extension
"""

STATUS_BY_HOUR = (
    f"SELECT day, hour, status, count(*) AS hits FROM ({VALID_REQUESTS}) GROUP BY ALL"
)

TOP_PLATFORMS = r"""
SELECT *, 100 * hits / sum(hits) OVER () AS share_pct
FROM (
    SELECT ltrim(regexp_extract(text, '(?s)^.+[0-9]'), '/') AS platform, count(*) AS hits
    FROM (SELECT unnest(regexp_extract_all(value, '\(([^)]*)', 1)) AS text FROM access_log)
    WHERE platform <> '' GROUP BY ALL ORDER BY hits DESC, platform LIMIT 10
)
ORDER BY hits DESC, platform
"""

BOT_SHARE_BY_AGENT = f"""
SELECT count(*) FILTER (regexp_matches(value, '{_CRAWLER_PATTERN}')) AS bot_hits, count(*) AS total,
       100 * bot_hits / nullif(total, 0) AS pct
FROM access_log
"""

_ADDRESS_MENTIONS = (
    f"SELECT unnest(regexp_extract_all(value, '{_IPV4_PATTERN}')) AS ip FROM access_log"
)

BOT_SHARE_BY_VOLUME = f"""
SELECT *, 100 * bot_hits / nullif(total, 0) AS pct
FROM (
    SELECT coalesce(sum(n), 0)::BIGINT AS bot_hits, (SELECT count(*) FROM access_log) AS total
    FROM (SELECT count(*) AS n FROM ({_ADDRESS_MENTIONS}) GROUP BY ip) WHERE n > 100
)
"""

BOT_METHODS_COMPARED = f"""
SELECT named AS by_agent, by_volume, count(*) AS requests, count(DISTINCT ip) AS clients,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT *, count(*) OVER (PARTITION BY ip) > 100 AS by_volume FROM ({VALID_REQUESTS}))
GROUP BY named, by_volume
"""

DISTINCT_ADDRESSES = f"SELECT DISTINCT ip FROM ({_ADDRESS_MENTIONS})"

LOCATED_ADDRESSES = f"""
SELECT ip, split_part(loc, ',', 1)::DOUBLE AS lat, split_part(loc, ',', 2)::DOUBLE AS lon
FROM (SELECT ip, string_split(ip, '.')::BIGINT[] AS o FROM ({DISTINCT_ADDRESSES}))
JOIN ip_ranges ON ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN ip_start AND ip_end
WHERE regexp_full_match(loc, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}')
"""

CLIENT_MAP_GRID = f"""
SELECT floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell, count(DISTINCT ip) AS clients,
       count(*) AS requests, count(*) FILTER (named) AS bot_requests
FROM ({VALID_REQUESTS}) JOIN ({LOCATED_ADDRESSES}) USING (ip) GROUP BY ALL
"""

VISITS = f"""
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end,
       first(path ORDER BY ts, path) AS entry_path, last(path ORDER BY ts, path) AS exit_path,
       count(*) AS requests, bool_or(named) AS named_bot
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY ip ORDER BY ts) AS visit
    FROM (SELECT ip, ts, path, named,
                 epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY ip ORDER BY ts) AS pause
          FROM ({VALID_REQUESTS}))
)
GROUP BY ip, visit
"""
