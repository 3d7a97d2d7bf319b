"""An exchange's ticker and heartbeat channels.

Unless a docstring says that it needs stored history, an operator takes batches and streams alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hexmill.functions.messages import decode_json
from hexmill.functions.parsing import parse_instant
from hexmill.functions.time import DAY, MICROS_PER_SECOND, MINUTE, time_bucket_index
from hexmill.operators.common import skew_join, union_all, with_computed_columns
from hexmill.operators.indicators import window_indicators
from hexmill.operators.running import preceding_max, with_running_aggregates
from hexmill.runtime import default_partitions, materialize, materialize_with_metrics
from hexmill.sources import schemas

TICKER_COLUMNS = (
    "trade_id",
    "side",
    "product_id",
    "price",
    "last_size",
    "best_bid",
    "best_ask",
    "time",
)
HEARTBEAT_COLUMNS = ("last_trade_id", "product_id", "time")

CHANNEL_SCHEMAS = {
    "ticker": schemas.TICKER_MESSAGE,
    "heartbeat": schemas.HEARTBEAT_MESSAGE,
}

# A clock that was never set reports a time in the first year of the epoch.
_UNSET_CLOCK_SECONDS = 365 * DAY

_COUNT_BATCH_ROWS = 1_000_000
_COPIES_PER_CHUNK = 10_000


def decode_feed(feed: DataFrame, channel_field: str = "channel") -> DataFrame:
    """Decode the JSON messages in ``value``, each with the schema of the channel that it names.

    Gives ``channel``, the fields of both channels and the feed's own columns. The channel is null
    for a message that is unreadable or of another channel.
    """
    value = F.col("value")
    attempts = {}
    channels = []
    sources = defaultdict(list)
    for name, schema in CHANNEL_SCHEMAS.items():
        declared = StructType.fromDDL(schema.replace(" timestamp", " string"))
        on_the_wire = StructType([*declared, StructField(channel_field, StringType())])
        # Looking for the name first spares parsing each message once more just to find its channel.
        attempts[name] = F.when(
            value.contains(f'"{name}"'), decode_json(value, on_the_wire.simpleString())
        )
        belongs = F.col(name)[channel_field] == name
        channels.append(F.when(belongs, name))
        for field in declared.names:
            sources[field].append(F.when(belongs, F.col(name)[field]))

    fields = {field: F.coalesce(*columns) for field, columns in sources.items()}
    time_text = fields.pop("time")
    decoded = with_computed_columns(feed, **attempts)
    timed = with_computed_columns(decoded, time=parse_instant(time_text))
    readable_time = time_text.isNull() | F.col("time").isNotNull()
    return timed.select(
        F.when(readable_time, F.coalesce(*channels)).alias("channel"),
        *(column.alias(field) for field, column in fields.items()),
        "time",
        *feed.columns,
    )


def channel_messages(
    feed: DataFrame, name: str, channel_field: str = "channel"
) -> DataFrame:
    """The readable messages of one channel of a feed, typed, with the feed's ``received_at``."""
    likely = feed.filter(F.col("value").contains(f'"{name}"'))
    own = decode_feed(likely, channel_field).filter(F.col("channel") == name)
    return own.select(*StructType.fromDDL(CHANNEL_SCHEMAS[name]).names, "received_at")


def sliding_means(
    ticks: DataFrame,
    size: str = "2 minutes",
    slide: str = "1 minute",
    measures: Sequence[str] = ("price",),
    allowance: str | None = None,
) -> DataFrame:
    """Per product and sliding window of trade time, the tick count and ``avg_<measure>``.

    On a stream, ``allowance`` says how late a tick may be; windows older than that are released.
    """
    ticks = ticks.filter(F.col("time").isNotNull())
    if allowance is not None:
        ticks = ticks.withWatermark("time", allowance)
    means = {f"avg_{name}": F.avg(name) for name in measures}
    return (
        ticks.groupBy(F.window("time", size, slide), "product_id")
        .agg(
            F.count("*").alias("n"), *(mean.alias(name) for name, mean in means.items())
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "product_id",
            "n",
            *means,
        )
    )


def _filter_trades(ticks: DataFrame, side: str) -> DataFrame:
    return ticks.filter((F.col("side") == side) & F.col("trade_id").isNotNull())


def _count_duplicates_per_partition(rows: DataFrame, count: str) -> DataFrame:
    """Turn the equal rows of each partition into one with their number.

    A stream has no aggregate that stops short of a shuffle and of state, so Arrow does the
    counting.
    """
    names, most_rows = rows.columns, _COUNT_BATCH_ROWS

    def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            held = [first]
            while (
                sum(map(len, held)) < most_rows
                and (batch := next(batches, None)) is not None
            ):
                held.append(batch)
            groups = pa.Table.from_batches(held).group_by(names, use_threads=False)
            counted = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": count}
            )
            yield from counted.select([*names, count]).to_batches()

    return rows.mapInArrow(
        count_copies, StructType([*rows.schema.toNullable()]).add(count, "long")
    )


def _replicate_rows(rows: DataFrame, copies: Column) -> DataFrame:
    """Each row that many times. Large numbers are cut into pieces that are dealt to all tasks."""
    starts = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK)))
    pieces = rows.withColumn("piece", starts).repartition(
        default_partitions(rows.sparkSession)
    )
    size = F.least(copies - F.col("piece"), F.lit(_COPIES_PER_CHUNK))
    return pieces.withColumn("copy", F.explode(F.sequence(F.lit(1), size)))


def pair_with_heartbeats(
    ticks: DataFrame,
    heartbeats: DataFrame,
    side: str = "buy",
    within_seconds: int | None = None,
    lanes: int = 1,
) -> DataFrame:
    """One row per pair of a trade of ``side`` and a heartbeat that names its id, in any product.

    A quiet product repeats one id in all its heartbeats. So equal rows are counted before the join,
    which then meets a few rows per id, and the pairs are expanded from the counts on all cores.
    Without a time bound a stream keeps these counts for ever.

    With ``within_seconds``, only rows that arrived that close together pair up, and a stream
    releases what can no longer match; a row may then reach it at most ``within_seconds`` after rows
    received later. Arrival times now tell heartbeats apart, so those of one id are dealt by stretch
    of time and over ``lanes``, and a trade waits wherever it may find one.
    """
    trades = _filter_trades(ticks, side).select(
        "trade_id",
        F.col("product_id").alias("buy_product_id"),
        "price",
        F.col("time").alias("buy_time"),
        F.col("received_at").alias("trade_at"),
    )
    beats = heartbeats.filter(F.col("last_trade_id").isNotNull()).select(
        "last_trade_id",
        F.col("product_id").alias("heartbeat_product_id"),
        F.col("received_at").alias("beat_at"),
    )
    if within_seconds is None:
        trades = trades.drop("trade_at")
        beats = beats.drop("beat_at")
    trades = _count_duplicates_per_partition(trades, "trades")
    beats = _count_duplicates_per_partition(beats, "beats")
    paired = F.col("trade_id") == F.col("last_trade_id")
    if within_seconds is not None:
        trade_at = F.col("trade_at")
        beat_at = F.col("beat_at")
        reach = F.expr(f"INTERVAL {within_seconds} SECONDS")
        allowance = f"{within_seconds + 1} seconds"

        def first_lane(arrival: Column) -> Column:
            return time_bucket_index(arrival, 10 * max(within_seconds, 1)) * lanes

        trade_lanes = F.sequence(
            first_lane(trade_at - reach), first_lane(trade_at + reach) + lanes - 1
        )
        beat_lane = first_lane(beat_at) + F.pmod(
            F.hash(beat_at, "heartbeat_product_id"), F.lit(lanes)
        )
        trades = trades.withWatermark("trade_at", allowance).withColumn(
            "lane", F.explode(trade_lanes)
        )
        beats = beats.withWatermark("beat_at", allowance).withColumn(
            "beat_lane", beat_lane
        )
        paired &= F.col("lane") == F.col("beat_lane")
        paired &= beat_at.between(trade_at - reach, trade_at + reach)
    pairs = _replicate_rows(
        trades.join(beats, paired), F.col("trades") * F.col("beats")
    )
    return pairs.select(
        "trade_id", "buy_product_id", "heartbeat_product_id", "price", "buy_time"
    )


def confirmed_trades(
    ticks: DataFrame, heartbeats: DataFrame, side: str = "buy"
) -> DataFrame:
    """Each trade of ``side`` that a heartbeat of its product names, once, as first received.

    This is one aggregate over both channels rather than a join, so repeats on either side collapse
    before the shuffle and a stream keeps one small row per trade. ``noticed_at`` is when the job
    first saw either side; unlike the other columns, no later row can change it.
    """
    as_received = F.struct(
        "received_at",
        F.col("time").isNull().alias("lacks_time"),
        "time",
        F.col("price").isNull().alias("lacks_price"),
        "price",
    )
    trades = _filter_trades(ticks, side).select(
        "product_id", "trade_id", as_received.alias("trade")
    )
    beats = heartbeats.filter(F.col("last_trade_id").isNotNull()).select(
        "product_id",
        F.col("last_trade_id").alias("trade_id"),
        F.lit(True).alias("confirmed"),
    )
    return (
        union_all([trades, beats])
        .withColumn("noticed_at", F.current_timestamp())
        .groupBy("product_id", "trade_id")
        .agg(
            F.min("trade").alias("trade"),
            F.bool_or("confirmed").alias("confirmed"),
            F.min("noticed_at").alias("noticed_at"),
        )
        .filter(F.col("confirmed") & F.col("trade").isNotNull())
        .withColumn("buy_time", F.col("trade.time"))
        .select("product_id", "trade_id", "trade.price", "buy_time", "noticed_at")
    )


def missed_trades(ticks: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """The runs of ids that stored ticks lack: product_id, first_id, last_id, missed, heartbeats.

    A product's ids count up from its first tick to the last id that a tick or a heartbeat names.
    ``heartbeats`` counts those that name an id of the run. A run of any length costs one row.
    """
    trade_id = F.col("trade_id")
    delivered = F.col("delivered")
    mentions = union_all(
        rows.select(
            "product_id",
            F.col(name).alias("trade_id"),
            F.lit(is_tick).alias("delivered"),
        )
        for rows, name, is_tick in (
            (ticks, "trade_id", True),
            (heartbeats, "last_trade_id", False),
        )
    )
    named = materialize(
        mentions.dropna(subset="trade_id")
        .groupBy("product_id", "trade_id")
        .agg(
            F.bool_or(delivered).alias("delivered"),
            F.count_if(~delivered).alias("heartbeats"),
        )
    )
    placed = with_running_aggregates(
        named,
        ["product_id"],
        ["trade_id"],
        after=preceding_max(F.when(delivered, trade_id)),
    )
    return (
        placed.dropna(subset="after")
        .withColumn("last_id", trade_id - delivered.cast("int"))
        .filter(F.col("last_id") > F.col("after"))
        .groupBy("product_id", (F.col("after") + 1).alias("first_id"))
        .agg(
            F.max("last_id").alias("last_id"),
            F.max(F.try_subtract("last_id", "after")).alias("missed"),
            F.sum(F.when(delivered, 0).otherwise(F.col("heartbeats"))).alias(
                "heartbeats"
            ),
        )
    )


def repair_heartbeat_times(ticks: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Give stored heartbeats with a missing or unset clock the time of the trade that they name.

    ``status`` is 'kept', 'repaired' or 'unknown'. Only faulty heartbeats go through the join.
    """
    sound = F.coalesce(F.unix_seconds("time") >= _UNSET_CLOCK_SECONDS, F.lit(False))
    trade_times = (
        ticks.dropna(subset=["trade_id", "time"])
        .groupBy("product_id", F.col("trade_id").alias("last_trade_id"))
        .agg(F.min("time").alias("repaired_time"))
    )
    kept = heartbeats.filter(sound).withColumns(
        {"repaired_time": F.col("time"), "status": F.lit("kept")}
    )
    looked_up = skew_join(
        heartbeats.filter(~sound), trade_times, ["product_id", "last_trade_id"], "left"
    ).withColumn(
        "status",
        F.when(F.col("repaired_time").isNull(), "unknown").otherwise("repaired"),
    )
    return kept.unionByName(looked_up).select(
        "product_id", "last_trade_id", "received_at", "repaired_time", "status"
    )


def lateness(ticks: DataFrame, allowance_seconds: float = 30) -> DataFrame:
    """Per product, how far stored ticks lag behind the newest trade time received before them.

    The running maximum over the whole feed is taken within each minute of arrival and topped up
    with that of the earlier minutes. Among equal arrivals the earlier trade goes first, so they
    never make each other late.
    """
    timed = ticks.filter(F.col("time").isNotNull()).select(
        "product_id",
        "received_at",
        F.unix_micros("time").alias("traded"),
        time_bucket_index(F.col("received_at"), MINUTE).alias("minute"),
    )
    minutes, sizes = materialize_with_metrics(
        timed.groupBy("minute").agg(
            F.max("traded").alias("newest"), F.count("*").alias("ticks")
        ),
        minutes=F.count("*"),
        busiest=F.max("ticks"),
    )
    earlier_minutes = with_running_aggregates(
        minutes,
        [],
        ["minute"],
        sizes["minutes"],
        carried=preceding_max(F.col("newest")),
    ).select("minute", F.col("carried").alias("before_minute"))
    within_minute = with_running_aggregates(
        timed,
        ["minute"],
        ["received_at", "traded"],
        sizes["busiest"],
        in_minute=preceding_max(F.col("traded")),
    )
    lag = (
        F.greatest("before_minute", "in_minute", "traded") - F.col("traded")
    ) / MICROS_PER_SECOND
    return (
        skew_join(within_minute, earlier_minutes, ["minute"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(lag > 0).alias("out_of_order"),
            F.count_if(lag > allowance_seconds).alias("over_allowance"),
            F.max(lag).alias("max_lag_s"),
        )
    )


def trade_indicators(
    ticks: DataFrame, horizons: Sequence[int] = (MINUTE,)
) -> DataFrame:
    """RSI, median price and largest gain and loss of stored trades, per product and window."""
    trades = ticks.filter(
        F.col("time").isNotNull() & F.col("price").isNotNull()
    ).select("product_id", "time", "trade_id", "price")
    tie_breakers = [F.col("trade_id").isNull(), "trade_id", "price"]
    return window_indicators(trades, "product_id", "time", tie_breakers, horizons)
