"""DuckDB reference SQL for :mod:`hexmill.queries.ticks`. Assumes a UTC session time zone."""

from hexmill.queries.books_sql import indicators_sql

TICKER_FEED = """
SELECT trade_id, side, product_id, price, last_size, best_bid, best_ask, time FROM ticks
"""

HEARTBEAT_FEED = "SELECT last_trade_id, product_id, time FROM heartbeats"

BACKFILLED_AVERAGES = """
SELECT date_trunc('minute', time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 2 MINUTES AS window_end, product_id, count(*) AS n,
       avg(price) AS avg_price, avg(last_size) AS avg_last_size, avg(best_bid) AS avg_best_bid,
       avg(best_ask) AS avg_best_ask
FROM (SELECT *, unnest([0, 1]) AS back FROM ticks WHERE time IS NOT NULL)
GROUP BY window_start, product_id
"""

SLIDING_AVERAGE = f"""
SELECT window_start, window_end, product_id, avg_price FROM ({BACKFILLED_AVERAGES})
ORDER BY window_start, product_id
"""

BUY_HEARTBEAT_PAIRS = """
SELECT trade_id, t.product_id AS buy_product_id, h.product_id AS heartbeat_product_id, price,
       t.time AS buy_time
FROM ticks t JOIN heartbeats h ON trade_id = last_trade_id WHERE side = 'buy'
"""

LATENESS = """
SELECT product_id, count(*) AS n, count(*) FILTER (lag > 0) AS out_of_order,
       count(*) FILTER (lag > 30) AS over_allowance, max(lag) AS max_lag_s
FROM (
    SELECT product_id, greatest(max(epoch_us(time)) OVER earlier - epoch_us(time), 0) / 1e6 AS lag
    FROM ticks WHERE time IS NOT NULL
    WINDOW earlier AS (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY product_id
"""

REPAIRED_HEARTBEATS = """
SELECT product_id, last_trade_id, received_at,
       CASE WHEN year(time) > 1970 THEN time ELSE traded END AS repaired_time,
       CASE WHEN year(time) > 1970 THEN 'kept' WHEN traded IS NULL THEN 'unknown'
            ELSE 'repaired' END AS status
FROM (
    SELECT *, (SELECT min(t.time) FROM ticks t
               WHERE t.product_id = h.product_id AND t.trade_id = h.last_trade_id) AS traded
    FROM heartbeats h
)
"""

_MINUTE_INDICATORS = indicators_sql(
    "FROM ticks WHERE time IS NOT NULL AND price IS NOT NULL",
    "product_id",
    "time",
    "trade_id NULLS LAST, price",
    "60",
)

TRADE_INDICATORS = f"SELECT * EXCLUDE (horizon_s) FROM ({_MINUTE_INDICATORS})"

MISSED_TRADES = """
WITH ends AS (
    SELECT product_id, max(last_trade_id) AS last_named FROM heartbeats GROUP BY ALL
), runs AS (
    SELECT product_id, trade_id AS before, coalesce(
        lead(trade_id) OVER (PARTITION BY product_id ORDER BY trade_id) - 1, last_named) AS last_id
    FROM (SELECT DISTINCT product_id, trade_id FROM ticks WHERE trade_id IS NOT NULL)
    LEFT JOIN ends USING (product_id)
)
SELECT r.product_id, before + 1 AS first_id, last_id, last_id - before AS missed,
       count(last_trade_id) AS heartbeats
FROM runs r LEFT JOIN heartbeats h
     ON r.product_id = h.product_id AND last_trade_id > before AND last_trade_id <= last_id
WHERE last_id > before GROUP BY ALL
"""
