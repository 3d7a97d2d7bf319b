"""Order-book messages: encoding, decoding, prices, indicators and book reconstruction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.functions.messages import (
    decode_json,
    encode_json,
    extract_json_string,
    is_json_true,
    quote_json,
    unquote_json,
)
from hexmill.functions.parsing import is_finite, parse_instant
from hexmill.functions.time import HOUR, MICROS_PER_SECOND, floor_time
from hexmill.operators.common import (
    repartition_small_input,
    skew_join,
    union_all,
    with_computed_columns,
)
from hexmill.operators.indicators import HORIZONS, window_indicators
from hexmill.runtime import materialize_with_metrics
from hexmill.sources.schemas import BOOK_SIDE

# Currency pairs that the publisher forwards by default.
SUBSCRIBED_SYMBOLS = tuple(
    f"{coin}/USD"
    for coin in (
        "AAVE",
        "AVAX",
        "BAT",
        "BCH",
        "BTC",
        "CRV",
        "DOGE",
        "DOT",
        "ETH",
        "GRT",
    )
)

MESSAGE_COLUMNS = ("msg_offset", "symbol", "timestamp", "bids", "asks", "reset")
REJECT_COLUMNS = ("msg_offset", "value", "problem")

# Variants preserve the JSON type, distinguishing a string symbol from a number and true from "true".
_MESSAGE_SCHEMA = (
    "struct<symbol: variant, timestamp: string, "
    f"bids: {BOOK_SIDE}, asks: {BOOK_SIDE}, reset: variant>"
)


def _coalesce_book_side(side: Column) -> Column:
    return F.coalesce(side, F.array().cast(BOOK_SIDE))


def encode(
    updates: DataFrame,
    symbols: Sequence[str] | None = SUBSCRIBED_SYMBOLS,
    twice: bool = False,
) -> DataFrame:
    """Serialize updates for ``symbols`` (all if None) as topic messages: book_seq, msg_key, value.

    If ``twice`` is set, the payload is double-encoded as a JSON string for legacy consumers.
    """
    if symbols is not None:
        updates = updates.filter(F.col("symbol").isin(*symbols))
    payload = encode_json(
        F.struct(
            "symbol",
            "timestamp",
            _coalesce_book_side(F.col("bids")).alias("bids"),
            _coalesce_book_side(F.col("asks")).alias("asks"),
            F.coalesce("reset", F.lit(False)).alias("reset"),
        )
    )
    return updates.select(
        "book_seq",
        F.col("symbol").alias("msg_key"),
        (quote_json(payload) if twice else payload).alias("value"),
    )


def decode(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode topic records whose ``value`` is single- or double-encoded JSON.

    Returns :data:`MESSAGE_COLUMNS`, ``is_valid``, the raw ``value``, ``problem`` and
    ``passthrough_cols``. Invalid records never fail the job: their decoded fields are null and
    ``problem`` holds the rejection reason.
    """
    message = F.col("message")
    parsed_df = with_computed_columns(
        repartition_small_input(records).select(
            "msg_offset", "value", *passthrough_cols
        ),
        message=decode_json(unquote_json(F.col("value")), _MESSAGE_SCHEMA),
    )
    with_header_df = with_computed_columns(
        parsed_df,
        symbol=extract_json_string(message["symbol"]),
        timestamp=parse_instant(message["timestamp"]),
    )

    def has_incomplete_level(side: str) -> Column:
        return ~F.forall(
            message[side],
            lambda level: is_finite(level["price"]) & is_finite(level["size"]),
        )

    reject_reason = (
        F.when(message.isNull(), "malformed")
        .when(F.col("symbol").isNull(), "bad_symbol")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(
            has_incomplete_level("bids") | has_incomplete_level("asks"),
            "incomplete_level",
        )
    )
    is_valid = F.col("problem").isNull()
    fields = {
        "symbol": F.col("symbol"),
        "timestamp": F.col("timestamp"),
        "bids": _coalesce_book_side(message["bids"]),
        "asks": _coalesce_book_side(message["asks"]),
        "reset": is_json_true(message["reset"]),
    }
    return with_computed_columns(with_header_df, problem=reject_reason).select(
        "msg_offset",
        *(F.when(is_valid, field).alias(name) for name, field in fields.items()),
        is_valid.alias("is_valid"),
        "value",
        "problem",
        *passthrough_cols,
    )


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the bid-ask midpoint, falling back to whichever price is non-null."""
    return F.coalesce((bid + ask) / 2, bid, ask)


def with_price(messages: DataFrame) -> DataFrame:
    """Add ``price``: the midpoint of the best bid and ask within each message."""

    def get_quoted_prices(side: str) -> Column:
        return F.filter(side, lambda level: level["size"] > 0)["price"]

    quotes_df = with_computed_columns(
        messages,
        bid=F.array_max(get_quoted_prices("bids")),
        ask=F.array_min(get_quoted_prices("asks")),
    )
    return quotes_df.withColumn("price", mid_price(F.col("bid"), F.col("ask"))).drop(
        "bid", "ask"
    )


def filter_priced_messages(messages: DataFrame) -> DataFrame:
    """Filter :func:`with_price` output to non-null prices: msg_offset, symbol, timestamp, price."""
    priced_df = messages.filter(F.col("price").isNotNull())
    return priced_df.select("msg_offset", "symbol", "timestamp", "price")


def extract_prices(records: DataFrame) -> DataFrame:
    """Return the price of each valid topic record that has one."""
    return filter_priced_messages(with_price(decode(records)))


def audit_records(
    records: DataFrame, allowed_lateness_seconds: float = 30
) -> DataFrame:
    """Count invalid, unpriced and late records per hour of arrival.

    ``late`` counts valid messages that arrived more than ``allowed_lateness_seconds`` after their
    event time. A consumer with that watermark delay may drop them.
    """
    delay_seconds = (
        F.unix_micros("received_at") - F.unix_micros("timestamp")
    ) / MICROS_PER_SECOND
    return (
        with_price(decode(records, "received_at"))
        .groupBy(floor_time(F.col("received_at"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("is_valid")).alias("invalid"),
            F.count_if(F.col("is_valid") & F.col("price").isNull()).alias("unpriced"),
            F.count_if(delay_seconds > allowed_lateness_seconds).alias("late"),
            F.max(delay_seconds).alias("max_delay_s"),
        )
    )


def compute_stored_price_indicators(
    prices: DataFrame, horizons: Sequence[int] = HORIZONS, max_rows: int | None = None
) -> DataFrame:
    """Compute indicators in timestamp and offset order. ``prices`` should be cheap to rescan."""
    return window_indicators(
        prices, "symbol", "timestamp", ["msg_offset"], horizons, max_rows
    )


def compute_indicators(
    records: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute a topic's RSI, median price and max gain and loss per horizon, symbol and window."""
    prices_df, metrics = materialize_with_metrics(
        extract_prices(records), prices=F.count("*")
    )
    return compute_stored_price_indicators(prices_df, horizons, metrics["prices"])


def approximate_medians(
    prices: DataFrame, window_seconds: int = 600, accuracy: int = 400
) -> DataFrame:
    """Estimate the median price per symbol and window using a bounded-size sketch.

    Supports batch and streaming input. Each estimate is an observed price with a rank error of at
    most ``n / accuracy``.
    """
    return (
        prices.groupBy("symbol", F.window("timestamp", f"{window_seconds} seconds"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
        )
        .select(
            "symbol",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n",
            "median_price",
        )
    )


def explode_level_changes(updates: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode updates into one row per level, dropping levels without a price or size.

    Returns ``passthrough_cols``, side, list_index, price and size.
    """
    sides = F.stack(F.lit(2), F.lit("bid"), "bids", F.lit("ask"), "asks")
    return (
        updates.select(*passthrough_cols, sides.alias("side", "levels"))
        .select(
            *passthrough_cols,
            "side",
            F.posexplode("levels").alias("list_index", "level"),
        )
        .select(*passthrough_cols, "side", "list_index", "level.price", "level.size")
        .dropna(subset=["price", "size"])
    )


def build_ledger_entries(messages: DataFrame) -> DataFrame:
    """Convert valid messages to order-book ledger entries: symbol, side, price, size, version.

    A reset is an entry with null side and price. ``version`` orders each symbol's entries, so they
    can be merged regardless of arrival order.
    """
    header_cols = ("symbol", "timestamp", "msg_offset")
    resets_df = messages.filter("reset").select(
        *header_cols, F.lit(-1).alias("list_index")
    )
    version = F.struct("timestamp", "msg_offset", "list_index")
    return union_all([explode_level_changes(messages, *header_cols), resets_df]).select(
        "symbol", "side", "price", "size", version.alias("version")
    )


def fold_ledger(entries: DataFrame) -> DataFrame:
    """Compact the ledger to the latest entry per level, dropping entries superseded by a reset.

    Tombstones and the last reset are retained so that a late message cannot restore a level.
    """
    latest_df = (
        entries.groupBy("symbol", "side", "price")
        .agg(F.max(F.struct("version", "size")).alias("newest"))
        .select("symbol", "side", "price", "newest.size", "newest.version")
    )
    last_resets_df = (
        entries.filter(F.col("side").isNull())
        .groupBy("symbol")
        .agg(F.max("version").alias("last_reset"))
    )
    return (
        skew_join(latest_df, last_resets_df, ["symbol"], "left")
        .filter(
            F.col("last_reset").isNull() | (F.col("version") >= F.col("last_reset"))
        )
        .drop("last_reset")
    )


def get_current_levels(ledger: DataFrame) -> DataFrame:
    """Return the current book from a compacted ledger: symbol, side, price, size, updated_at."""
    return ledger.filter(F.col("size") > 0).select(
        "symbol",
        "side",
        "price",
        "size",
        F.col("version.timestamp").alias("updated_at"),
    )
