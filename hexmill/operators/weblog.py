"""Access-log analyses. ``lines`` is a batch or streaming DataFrame with log lines in ``value``."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexmill.functions import weblog as find
from hexmill.functions.time import (
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket_index,
    utc_date,
)
from hexmill.functions.weblog import CRAWLER_NAMES, GRAPHIC_EXTENSIONS
from hexmill.operators.common import percent, with_computed_columns
from hexmill.operators.geolocation import geolocate_clients

# Clients with more requests than this are classified as bots.
BUSY_LIMIT = 100

REQUEST_COLUMNS = (
    "ip",
    "day",
    "hour",
    "ts",
    "method",
    "path",
    "status",
    "referrer",
    "agent",
)

# Pre-merge the sketches of all input splits across this many tasks instead of in a single task.
_SKETCH_MERGE_PARTITIONS = 512

_QUOTED_TEXT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_TIMESTAMP_PATTERN = (
    r"[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
)
_LOG_PREFIX_PATTERN = rf'(?s)^[^ ]++ [^ ]++ [^ ]++ \[{_TIMESTAMP_PATTERN}\] "[A-Z]++ (?![ "]){_QUOTED_TEXT_PATTERN}" ([0-9]{{3}})(?= |\z)'


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse lines in the Common or Combined Log Format into typed fields.

    Returns ``line``, the :data:`REQUEST_COLUMNS`, ``is_valid`` and any other input columns. ``day``
    and ``hour`` are in the log's local time; ``ts`` is the absolute timestamp. All parsed fields
    are null for an invalid line. A single regex match validates each line; the remaining fields
    are only computed if selected.
    """
    line = F.col("line")

    def get_token(position: int) -> Column:
        return F.substring_index(F.substring_index(line, " ", position), " ", -1)

    status = F.regexp_extract(line, _LOG_PREFIX_PATTERN, 1).try_cast("int")
    with_status = with_computed_columns(
        lines.withColumnRenamed("value", "line"), status=status
    )
    time_text = F.substring(F.substring_index(line, " ", 5), -27, 26)
    timestamp = F.try_to_timestamp(time_text, F.lit("dd/MMM/yyyy:HH:mm:ss xx"))
    with_ts = with_computed_columns(
        with_status, ts=F.when(F.col("status").isNotNull(), timestamp)
    )

    combined_pattern = rf'{_LOG_PREFIX_PATTERN} [^ ]++ ("{_QUOTED_TEXT_PATTERN}" "{_QUOTED_TEXT_PATTERN})"'
    suffix = F.col("ending")
    referrer = F.col("referrer")
    parsed = with_ts.withColumn(
        "ending", F.regexp_extract(line, combined_pattern, 2)
    ).withColumn(
        "referrer", F.regexp_extract(suffix, f'(?s)^"({_QUOTED_TEXT_PATTERN})', 1)
    )
    fields = {
        "ip": F.substring_index(line, " ", 1),
        "day": F.substring(time_text, 1, 2).try_cast("int"),
        "hour": F.substring(time_text, 13, 2).try_cast("int"),
        "ts": F.col("ts"),
        "method": F.substr(get_token(6), F.lit(2)),
        "path": F.regexp_extract(get_token(7), r'(?s)^(?:[^"\\]++|\\.?)*+', 0),
        "status": F.col("status"),
        "referrer": F.when(suffix != "", referrer),
        "agent": F.when(
            suffix != "", F.substr(suffix, F.length(referrer) + len('"" "') + 1)
        ),
    }
    is_valid = F.col("ts").isNotNull()
    return parsed.select(
        "line",
        *(F.when(is_valid, fields[name]).alias(name) for name in REQUEST_COLUMNS),
        is_valid.alias("is_valid"),
        *(name for name in lines.columns if name != "value"),
    )


def valid_requests(lines: DataFrame) -> DataFrame:
    return parse_requests(lines).filter("is_valid")


def count_requests(lines: DataFrame, **keys: Column) -> DataFrame:
    """Count valid requests by ``keys`` and invalid lines by text and file, in a single pass.

    Split the result with :func:`get_request_counts` and :func:`get_reject_counts`.
    """
    reject = F.when(~F.col("is_valid"), F.struct("log_file", "line"))
    return (
        parse_requests(lines)
        .groupBy(
            *(key.alias(name) for name, key in keys.items()), reject.alias("reject")
        )
        .agg(F.count("*").alias("hits"))
    )


def get_request_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("reject").isNull()).drop("reject")


def get_reject_counts(counts: DataFrame) -> DataFrame:
    rejects = counts.filter(F.col("reject").isNotNull())
    return rejects.select("reject.*", F.col("hits").alias("copies"))


def status_by_hour(lines: DataFrame) -> DataFrame:
    """Count requests by day of month, hour and status, in the log's local time."""
    return (
        valid_requests(lines)
        .groupBy("day", "hour", "status")
        .agg(F.count("*").alias("hits"))
    )


def count_mentions(lines: DataFrame, **extractors: Column) -> DataFrame:
    """Count several kinds of items in a single pass over the log: kind, item, hits.

    Each extractor is an array column of the items found in a line. The ``line`` kind is always
    included and has a single item whose hits are the total line count.
    """
    extractors = {"line": F.array(F.lit("")), **extractors}
    item_structs = [
        F.struct(F.lit(kind).alias("kind"), items.alias("items"))
        for kind, items in extractors.items()
    ]
    return (
        lines.select(F.inline(F.array(*item_structs)))
        .select("kind", F.explode("items").alias("item"))
        .filter(F.col("item").isNotNull())
        .groupBy("kind", "item")
        .agg(F.count("*").alias("hits"))
    )


def top_mentions(mentions: DataFrame, kind: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` items of ``kind`` by hits, in a column named after the kind."""
    items = mentions.filter(F.col("kind") == kind).select(
        F.col("item").alias(kind), "hits"
    )
    return items.orderBy(F.desc("hits"), kind).limit(k)


def with_shares(top_items: DataFrame) -> DataFrame:
    """Add each row's percentage of the total hits in a small :func:`top_mentions` result."""
    share = percent(F.col("hits"), F.sum("hits").over(Window.partitionBy()))
    return top_items.withColumn("share_pct", share).orderBy(
        F.desc("hits"), top_items.columns[0]
    )


def bot_share(mentions: DataFrame, kind: str, above: int = 0) -> DataFrame:
    """Sum the hits of ``kind`` items with more than ``above`` hits, as a share of all lines."""

    def sum_hits_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("hits"))), F.lit(0))

    return mentions.agg(
        sum_hits_where((F.col("kind") == kind) & (F.col("hits") > above)).alias(
            "bot_hits"
        ),
        sum_hits_where(F.col("kind") == "line").alias("total"),
    ).withColumn("pct", percent(F.col("bot_hits"), F.col("total")))


def crawler_mention(crawlers: Sequence[str] = CRAWLER_NAMES) -> Column:
    """Build a :func:`count_mentions` extractor that matches lines containing a crawler name."""
    return F.when(find.names_crawler(F.col("value"), crawlers), F.array(F.lit("")))


def top_domains(
    lines: DataFrame, site: str, k: int = 10, all_urls: bool = False
) -> DataFrame:
    """Return the ``k`` most frequent domains in lines that don't mention ``site`` itself."""
    domains = find.extract_external_domains(F.col("value"), site, all_urls)
    return top_mentions(count_mentions(lines, domain=domains), "domain", k)


def top_extensions(
    lines: DataFrame, extensions: Sequence[str] = GRAPHIC_EXTENSIONS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` file extensions, matched anywhere in a line ('steps' counts as eps)."""
    matches = find.mentioned_extensions(F.col("value"), extensions)
    return top_mentions(count_mentions(lines, extension=matches), "extension", k)


def top_platforms(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most common client platforms, each with its share of the top-``k`` hits."""
    mentions = count_mentions(lines, platform=find.platforms(F.col("value")))
    return with_shares(top_mentions(mentions, "platform", k))


def bot_share_by_agent(
    lines: DataFrame, crawlers: Sequence[str] = CRAWLER_NAMES
) -> DataFrame:
    """Compute the share of lines containing a crawler name: bot_hits, total, pct."""
    return bot_share(
        count_mentions(lines, crawler=crawler_mention(crawlers)), "crawler"
    )


def bot_share_by_volume(lines: DataFrame, threshold: int = BUSY_LIMIT) -> DataFrame:
    """Compute hits per 100 lines for IPs seen more than ``threshold`` times: bot_hits, total, pct.

    Anything that looks like an IP address counts, including version numbers, so pct can exceed 100.
    """
    mentions = count_mentions(lines, address=find.addresses(F.col("value")))
    return bot_share(mentions, "address", above=threshold)


def distinct_addresses(lines: DataFrame) -> DataFrame:
    """Return the distinct IPv4 addresses found anywhere in the log, as ``ip``."""
    return lines.select(
        F.explode(find.addresses(F.col("value"))).alias("ip")
    ).distinct()


def requested_file_types(
    lines: DataFrame, extensions: Sequence[str] = GRAPHIC_EXTENSIONS
) -> DataFrame:
    """Count requests by the file extension of the request path, sorted by hits descending."""
    paths = with_computed_columns(valid_requests(lines), file=F.col("path")).select(
        "file"
    )
    return (
        with_computed_columns(
            paths, extension=find.requested_extension(F.col("file"), extensions)
        )
        .filter(F.col("extension").isNotNull())
        .groupBy("extension")
        .agg(F.count("*").alias("hits"))
        .orderBy(F.desc("hits"), "extension")
    )


def client_totals(
    lines: DataFrame, crawlers: Sequence[str] = CRAWLER_NAMES
) -> DataFrame:
    """Count total and crawler requests per client: ip, requests, bot_requests."""
    return (
        valid_requests(lines)
        .select(
            "ip", find.names_crawler(F.col("line"), crawlers).cast("int").alias("named")
        )
        .groupBy("ip")
        .agg(F.count("*").alias("requests"), F.sum("named").alias("bot_requests"))
    )


def bot_methods_compared(
    lines: DataFrame,
    crawlers: Sequence[str] = CRAWLER_NAMES,
    threshold: int = BUSY_LIMIT,
) -> DataFrame:
    """Cross-tabulate requests and clients by bot detection method: crawler name versus volume."""
    crawler_hits = F.col("bot_requests")
    other_hits = F.col("requests") - F.col("bot_requests")
    stacked = F.stack(F.lit(2), F.lit(True), crawler_hits, F.lit(False), other_hits)
    crosstab = (
        client_totals(lines, crawlers)
        .select(
            stacked.alias("by_agent", "lines"),
            (F.col("requests") > threshold).alias("by_volume"),
        )
        .filter(F.col("lines") > 0)
        .groupBy("by_agent", "by_volume")
        .agg(F.sum("lines").alias("requests"), F.count("*").alias("clients"))
    )
    total_requests = F.sum("requests").over(Window.partitionBy())
    return crosstab.withColumn("pct", percent(F.col("requests"), total_requests))


def client_map_grid(
    lines: DataFrame, ip_ranges: DataFrame, crawlers: Sequence[str] = CRAWLER_NAMES
) -> DataFrame:
    """Count geolocated clients, requests and crawler requests per one-degree grid cell."""
    return (
        geolocate_clients(client_totals(lines, crawlers), ip_ranges)
        .groupBy(
            F.floor("lat").try_cast("int").alias("lat_cell"),
            F.floor("lon").try_cast("int").alias("lon_cell"),
        )
        .agg(
            F.count("*").alias("clients"),
            F.sum("requests").alias("requests"),
            F.sum("bot_requests").alias("bot_requests"),
        )
    )


def busy_clients(lines: DataFrame, threshold: int = BUSY_LIMIT) -> DataFrame:
    """Return clients with more than ``threshold`` requests: ip, hits, first_seen, last_seen."""
    return (
        valid_requests(lines)
        .groupBy("ip")
        .agg(
            F.count("*").alias("hits"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .filter(F.col("hits") > threshold)
    )


def sessionize_requests(lines: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Split each client's requests into sessions at gaps longer than ``gap_seconds``. Batch only.

    Returns ip, visit_start, visit_end, entry_path, exit_path, requests and named_bot. Timestamp
    ties are broken by path. A time bucket of ``gap_seconds`` cannot span two sessions, so requests
    are pre-aggregated by bucket, which reduces even the busiest client to a few rows per day.
    """
    request = F.struct("ts", "path")
    buckets = (
        valid_requests(lines)
        .groupBy("ip", time_bucket_index(F.col("ts"), gap_seconds).alias("period"))
        .agg(
            F.min(request).alias("entry"),
            F.max(request).alias("exit"),
            F.count("*").alias("requests"),
            F.bool_or(find.names_crawler(F.col("line"))).alias("named_bot"),
        )
    )
    client_window = Window.partitionBy("ip").orderBy("period")
    gap_micros = F.unix_micros("entry.ts") - F.unix_micros(
        F.lag("exit.ts").over(client_window)
    )
    return (
        buckets.withColumn("resumes", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("visit", F.count_if("resumes").over(client_window))
        .groupBy("ip", "visit")
        .agg(
            F.min("entry.ts").alias("visit_start"),
            F.max("exit.ts").alias("visit_end"),
            F.min_by("entry.path", "period").alias("entry_path"),
            F.max_by("exit.path", "period").alias("exit_path"),
            F.sum("requests").alias("requests"),
            F.bool_or("named_bot").alias("named_bot"),
        )
        .drop("visit")
    )


def daily_client_sketches(
    lines: DataFrame, *group_by: str, precision_bits: int = 16
) -> DataFrame:
    """Compute the request count and a HyperLogLog client sketch per UTC date and ``group_by``.

    At the default precision a sketch takes at most 32 KiB, with a relative error of about 0.4%.
    """
    return (
        valid_requests(lines)
        .groupBy(*group_by, utc_date(F.col("ts")).alias("date"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("ip", precision_bits).alias("sketch"),
        )
    )


def distinct_clients(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into request counts and client estimates, per date and for 'all'."""
    aggregates = (
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias(
            "clients"
        ),
    )
    daily = sketches.groupBy(F.col("date").cast("string").alias("period")).agg(
        *aggregates
    )
    return daily.unionByName(sketches.agg(F.lit("all").alias("period"), *aggregates))


def heavy_hitter_clients(
    lines: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find clients that send more than ``share`` of all requests, using bounded memory.

    A frequent-items sketch estimates ``hits`` to within ``error * total / 2``, so no client
    above ``share`` is missed and none below ``share - error`` is reported.
    """
    if not 0 < error < share:
        raise ValueError("Expected 0 < error < share")
    max_results = math.ceil(1 / (share - error))
    max_tracked = F.lit(max(math.ceil(8 / error), max_results))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_results)
    )
    return (
        valid_requests(lines)
        .select(
            "ip", (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("ip"), max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("requests"),
        )
        # Without a grouping key, an empty task would still emit a sketch, which Spark cannot merge.
        .groupBy(F.lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("requests").alias("total"))
        .select(F.inline("frequent").alias("ip", "hits"), "total")
        .filter(F.col("hits") >= (share - error / 2) * F.col("total"))
    )
