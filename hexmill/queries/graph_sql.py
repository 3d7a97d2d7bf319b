"""DuckDB reference SQL for :mod:`hexmill.queries.graph`."""

_LINKS = """
SELECT id_1 AS src, id_2 AS dst FROM page_links
WHERE id_1 IN (SELECT id FROM page_nodes) AND id_2 IN (SELECT id FROM page_nodes)
"""

_CONTACTS = f"""
SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst
FROM (FROM ({_LINKS}) WHERE src <> dst)
"""

_CONTACT_DEGREES = f"""
SELECT id, count(dst) AS degree FROM page_nodes LEFT JOIN ({_CONTACTS}) ON id = src GROUP BY id
"""


def _components_sql(undirected_edges: str) -> str:
    return f"""
    WITH RECURSIVE contacts AS MATERIALIZED ({undirected_edges}),
    labels(id, component) USING KEY (id) AS (
        SELECT id, id FROM page_nodes
        UNION ALL
        SELECT dst, min(changed.component)
        FROM labels changed JOIN contacts ON src = changed.id
        JOIN recurring.labels known ON known.id = dst
        WHERE changed.component < known.component GROUP BY dst
    )
    FROM labels
    """


def _ranks(edges: str) -> str:
    return f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY src) AS fan_out FROM ({edges})
    ), changes(id, change) AS (
        SELECT id, 0.15::DOUBLE FROM page_nodes
        UNION ALL
        SELECT dst, 0.85 * sum(change / fan_out) FROM changes JOIN links ON src = id
        WHERE round(change, 12) > 0.01 GROUP BY dst
    )
    SELECT id, sum(change) / avg(sum(change)) OVER () AS pagerank FROM changes GROUP BY id
    """


def _reach_sql(share_percents: str) -> str:
    return f"""
    WITH RECURSIVE draws AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY turn, src) AS degree, row_number() OVER (
            PARTITION BY turn, src ORDER BY md5(concat_ws(':', 42, turn, src, dst))) AS place
        FROM (SELECT *, unnest(range(1, 6)) AS turn FROM ({_CONTACTS}))
    ), reached(share_pct, step, id) AS (
        SELECT unnest([{share_percents}]), 0, id
        FROM (FROM ({_CONTACT_DEGREES}) ORDER BY degree DESC, id LIMIT 1)
        UNION
        SELECT share_pct, step + 1, unnest([id, coalesce(dst, id)])
        FROM reached LEFT JOIN draws
            ON src = id AND turn = step + 1 AND place <= (degree * share_pct + 99) // 100
        WHERE step < 5
    )
    SELECT share_pct, step,
           count(*) - lag(count(*), 1, 0) OVER (PARTITION BY share_pct ORDER BY step) AS new_pages,
           count(*) AS total
    FROM reached GROUP BY share_pct, step
    """


PAGE_COMPONENTS = _components_sql(_CONTACTS)

CONNECTIVITY = f"""
SELECT count(DISTINCT component) AS components, components = 1 AS is_connected
FROM ({PAGE_COMPONENTS})
"""

COMPONENT_SIZES = f"""
SELECT size, count(*) AS components
FROM (SELECT count(*) AS size FROM ({PAGE_COMPONENTS}) GROUP BY component)
GROUP BY size ORDER BY size DESC
"""

LINK_AUDIT = f"""
SELECT links, links - inside AS dangling, inside - proper AS loops, proper - directed AS repeats,
       directed - contacts AS reverses, contacts
FROM (
    SELECT (SELECT count(*) FROM page_links) AS links, count(*) AS inside,
           count(*) FILTER (src <> dst) AS proper,
           count(DISTINCT (src, dst)) FILTER (src <> dst) AS directed,
           (SELECT count(*) // 2 FROM ({_CONTACTS})) AS contacts
    FROM ({_LINKS})
)
"""

_SAME_TYPE_CONTACTS = f"""
SELECT src, dst FROM ({_CONTACTS}) JOIN page_nodes a ON a.id = src JOIN page_nodes b ON b.id = dst
WHERE a.page_type = b.page_type
"""

TYPE_CONNECTIVITY = f"""
SELECT page_type, count(DISTINCT component) AS components, components = 1 AS is_connected
FROM (SELECT unnest(['government', 'tvshow']) AS page_type)
LEFT JOIN page_nodes USING (page_type) LEFT JOIN ({_components_sql(_SAME_TYPE_CONTACTS)}) USING (id)
GROUP BY page_type
"""

LINK_COUNTS = "SELECT id_1 AS id, count(*) AS out_degree FROM page_links GROUP BY id_1"

PAGE_RANKS = f"SELECT * FROM page_nodes JOIN ({_ranks(_LINKS)}) USING (id)"

MUTUAL_PAGE_RANKS = (
    f"SELECT * FROM ({_CONTACT_DEGREES}) JOIN ({_ranks(_CONTACTS)}) USING (id)"
)

RANK_VS_DEGREE = f"SELECT * FROM ({PAGE_RANKS}) JOIN ({LINK_COUNTS}) USING (id)"

RANKED_EXTREMES = f"""
WITH leaders AS MATERIALIZED (
    FROM ({RANK_VS_DEGREE}) ORDER BY round(pagerank, 9) DESC, id LIMIT 1000
)
(SELECT 'most' AS side, * FROM leaders ORDER BY out_degree DESC, id LIMIT 50)
UNION ALL (SELECT 'fewest', * FROM leaders ORDER BY out_degree, id LIMIT 50)
"""

DOMINANT_TYPES = f"""
SELECT side, page_type, count(*) AS n FROM ({RANKED_EXTREMES}) WHERE page_type IS NOT NULL
GROUP BY side, page_type QUALIFY row_number() OVER (PARTITION BY side ORDER BY -n, page_type) = 1
"""

RANK_DEGREE_FIT = f"""
SELECT count(*) AS n, nullif(regr_slope(pagerank, out_degree), 'NaN') AS slope,
       nullif(regr_intercept(pagerank, out_degree), 'NaN') AS intercept,
       nullif(corr(pagerank, out_degree), 'NaN') AS correlation
FROM ({RANK_VS_DEGREE})
"""

POST_REACH = f"SELECT step, new_pages, total FROM ({_reach_sql('25')})"

POST_REACH_BY_SHARE = _reach_sql("10, 25, 50, 100")

DEGREE_HISTOGRAM = f"""
WITH degrees AS ({LINK_COUNTS}), bins AS (
    SELECT unnest(range(20))::INT AS bin, a - if(a = b, 0.5, 0) AS a, b + if(a = b, 0.5, 0) AS b
    FROM (SELECT min(out_degree) AS a, max(out_degree) AS b FROM degrees HAVING count(*) > 0)
)
SELECT bin, a + bin * (b - a) / 20 AS lo, a + (bin + 1) * (b - a) / 20 AS hi,
       (SELECT count(*) FROM degrees WHERE 20 * (out_degree - a) >= bin * (b - a)
        AND (bin = 19 OR 20 * (out_degree - a) < (bin + 1) * (b - a))) AS n
FROM bins ORDER BY bin
"""

DEGREE_DISTRIBUTION = f"""
SELECT degree, count(*) AS n, any_value(share) AS share_at_least
FROM (SELECT *, cume_dist() OVER (ORDER BY degree DESC) AS share FROM ({_CONTACT_DEGREES}))
GROUP BY degree ORDER BY degree
"""

DEGREE_PROFILE = f"""
SELECT unnest(['p50', 'p90', 'p99', 'max', 'mean', 'tail_exponent']) AS statistic,
       unnest(quantile_disc(out_degree::DOUBLE, [0.5, 0.9, 0.99, 1])
              || [avg(out_degree), 1 + 1 / avg(ln(2 * out_degree))]) AS value
FROM ({LINK_COUNTS}) HAVING count(*) > 0
"""

POWER_LAW_FIT = f"""
WITH degrees AS ({LINK_COUNTS}), tails AS (
    SELECT k, count(*) AS n_tail, 1 + count(*) / sum(ln(out_degree / (k - 0.5))) AS alpha
    FROM (SELECT DISTINCT out_degree AS k FROM degrees) JOIN degrees ON out_degree >= k GROUP BY k
)
SELECT c.k AS k_min, c.n_tail, c.alpha,
       max(abs(d.n_tail / c.n_tail - pow((d.k - 0.5) / (c.k - 0.5), 1 - c.alpha))) AS distance
FROM tails c JOIN tails d ON d.k >= c.k WHERE c.n_tail >= 50
GROUP BY c.k, c.n_tail, c.alpha ORDER BY round(distance, 9), k_min LIMIT 1
"""
