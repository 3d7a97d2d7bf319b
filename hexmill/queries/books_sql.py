"""DuckDB reference SQL for :mod:`hexmill.queries.books`. Assumes a UTC session time zone."""

from hexmill.queries.air_sql import ISO_TIME


def _is_valid_side_sql(side: str) -> str:
    return f"""
    CASE coalesce(json_type(body, '$.{side}'), 'NULL') WHEN 'NULL' THEN true WHEN 'ARRAY' THEN
        len(list_filter(json_extract(body, '$.{side}[*]'), lambda level:
            json_type(level, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND
            json_type(level, '$.size') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        )) = json_array_length(body, '$.{side}')
    ELSE false END
    """


def _side(side: str) -> str:
    schema = '[{"price": "DOUBLE", "size": "DOUBLE"}]'
    parsed = f"from_json(json_extract(body, '$.{side}'), '{schema}')"
    return f"if(is_valid, coalesce({parsed}, []), NULL) AS {side}"


DECODED_MESSAGES = rf"""
WITH unwrapped AS (
    SELECT msg_offset, try_cast(value AS JSON) AS sent,
           if(json_type(sent) = 'VARCHAR', try_cast(sent ->> '$' AS JSON), sent) AS body
    FROM book_messages
), checked AS (
    SELECT *, body ->> '$.timestamp' AS stamp,
           CASE WHEN regexp_full_match(stamp, '{ISO_TIME}')
                THEN try_cast(regexp_replace(stamp, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)
                END AS instant,
           coalesce(json_type(body, '$.symbol') = 'VARCHAR' AND instant IS NOT NULL
                    AND {_is_valid_side_sql("bids")} AND {_is_valid_side_sql("asks")}, false) AS is_valid
    FROM unwrapped
)
SELECT msg_offset, if(is_valid, body ->> '$.symbol', NULL) AS symbol,
       if(is_valid, instant, NULL) AS timestamp, {_side("bids")}, {_side("asks")},
       if(is_valid, (body -> '$.reset')::VARCHAR IS NOT DISTINCT FROM 'true', NULL) AS reset,
       is_valid
FROM checked
"""


def prices_sql(messages: str) -> str:
    """Build SQL that extracts prices from ``messages``, a query with the decoded message schema."""
    return f"""
    SELECT msg_offset, symbol, timestamp, coalesce((bid + ask) / 2, bid, ask) AS price
    FROM (SELECT *, list_max([each.price FOR each IN bids IF each.size > 0]) AS bid,
                 list_min([each.price FOR each IN asks IF each.size > 0]) AS ask
          FROM ({messages}))
    WHERE price IS NOT NULL
    """


def indicators_sql(
    prices: str, key_col: str, time_col: str, tie_breakers: str, horizons: str
) -> str:
    """Build SQL that computes indicators from ``prices`` per horizon, key and window."""
    return f"""
    WITH windowed AS (
        SELECT *, to_timestamp(floor(epoch({time_col}) / horizon_s) * horizon_s) AS start
        FROM (SELECT *, unnest([{horizons}]) AS horizon_s FROM ({prices}))
    ), moves AS (
        SELECT *, price - lag(price) OVER (
            PARTITION BY horizon_s, {key_col}, start ORDER BY {time_col}, {tie_breakers}) AS d
        FROM windowed
    )
    SELECT horizon_s, {key_col}, start AS window_start, start + to_seconds(horizon_s) AS window_end,
           coalesce(100 - 100 / (1 + avg(d) FILTER (d > 0) / avg(-d) FILTER (d < 0)), 0) AS rsi,
           median(price) AS median_price, max(d) AS max_gain, max(-d) AS max_loss
    FROM moves GROUP BY horizon_s, {key_col}, start
    """


MESSAGE_PRICES = prices_sql(DECODED_MESSAGES)

MESSAGE_AUDIT = f"""
SELECT date_trunc('hour', received_at) AS hour, count(*) AS messages,
       count(*) FILTER (NOT is_valid) AS invalid, count(delay) - count(price) AS unpriced,
       count(*) FILTER (delay > 30) AS late, max(delay) AS max_delay_s
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay
    FROM book_messages JOIN ({DECODED_MESSAGES}) USING (msg_offset)
) LEFT JOIN ({MESSAGE_PRICES}) USING (msg_offset)
GROUP BY hour
"""

ALL_INDICATORS = indicators_sql(
    MESSAGE_PRICES, "symbol", "timestamp", "msg_offset", "30, 60, 300, 600"
)

_MINUTE_INDICATORS = f"FROM ({ALL_INDICATORS}) WHERE horizon_s = 60"

RELATIVE_STRENGTH = f"SELECT symbol, window_start, window_end, rsi {_MINUTE_INDICATORS}"

MEDIAN_PRICE = (
    f"SELECT symbol, window_start, window_end, median_price {_MINUTE_INDICATORS}"
)

MAX_GAIN_LOSS = f"""
SELECT symbol, window_start, window_end, max_gain, max_loss {_MINUTE_INDICATORS} AND max_gain IS NOT NULL
"""

BEST_QUOTES = """
WITH updates AS (
    SELECT *, row_number() OVER earlier AS nth, count(*) FILTER (reset) OVER earlier AS resets
    FROM order_books WINDOW earlier AS (PARTITION BY symbol ORDER BY timestamp, book_seq)
), levels AS (
    SELECT symbol, resets, nth AS set_by, side, unnest(list) AS level,
           generate_subscripts(list, 1) AS place
    FROM (SELECT *, unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS list FROM updates)
), books AS (
    SELECT book_seq, side, level.price AS price, last(level.size ORDER BY set_by, place) AS size
    FROM updates JOIN levels USING (symbol, resets)
    WHERE set_by <= nth AND level.price + level.size IS NOT NULL GROUP BY ALL
)
SELECT book_seq, symbol, timestamp, max(price) FILTER (side = 'bid' AND size > 0) AS best_bid,
       min(price) FILTER (side = 'ask' AND size > 0) AS best_ask,
       coalesce((best_bid + best_ask) / 2, best_bid, best_ask) AS mid_price
FROM order_books LEFT JOIN books USING (book_seq) GROUP BY book_seq, symbol, timestamp
"""
