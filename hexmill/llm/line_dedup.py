"""Near-duplicate line removal using an exact set-similarity self-join.

Each line is tokenized into its distinct lower-cased words, split on ASCII whitespace. A line is
removed if its Jaccard similarity with any earlier line in the corpus meets the threshold. Exact
duplicates are identified first by digest. Tokens of the remaining lines are sorted by ascending
frequency, and only prefix tokens are used as join keys. Candidates must then pass the length and
positional filters (Xiao, Wang, Lin and Yu, 2008) and a bitmap filter (Sandes, Teodoro and Melo,
2017). These filters have no false negatives, and only lines that pass all of them have their tokens
shuffled, as 64-bit hashes, for verification.

One earlier match is enough to remove a line, so every similarity join is a semi-join that stops at
the first match. The pairs within a group of near duplicates are never materialized.
"""

from __future__ import annotations

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.llm.corpus import (
    join_annotations,
    content_digest,
    select_keyed_texts,
    materialize_lookup,
)
from hexmill.operators.common import skew_join, union_all, with_computed_columns
from hexmill.runtime import defaults_applied, materialize

# Maximum number of hash slots for token counts, which bounds the frequency table. Any global token
# ordering keeps the join exact; a slot collision only overestimates a token's frequency.
_MAX_HASH_SLOTS = 1 << 20
# A token's integer sort key holds this many bits of frequency level, then as many hash bits as fit.
_LEVEL_BITS = 7

_FAST_MAP_CAPACITY_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Hashes are incompressible, so skip Parquet's compression and encoding overhead.
_PLAIN_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def _explode_lines(documents: DataFrame) -> DataFrame:
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("number", "text")
    lines = select_keyed_texts(documents).select("key", numbered_lines)
    return lines.select(F.struct("key", "number").alias("place"), "text")


def _tokenize_line(line: Column) -> Column:
    # Java splits on a single character several times faster, and most lines only use spaces.
    words = F.when(line.rlike(r"[\t-\r]"), F.split(F.lower(line), r"\s"))
    return F.array_except(words.otherwise(F.split(F.lower(line), " ")), F.lit([""]))


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Return a unique id, location, digest and 32-bit token hashes for each non-blank line.

    Token hash collisions can cause false positives in the filters, but never false negatives.
    """
    return lines.filter(F.btrim("text", F.lit(string.whitespace)) != "").select(
        F.monotonically_increasing_id().alias("line"),
        "place",
        content_digest(F.col("text")).alias("digest"),
        F.transform(_tokenize_line(F.col("text")), lambda token: F.hash(token)).alias(
            "hashes"
        ),
    )


def _split_exact_duplicates(hashed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the locations of exact duplicates and the first occurrence of each distinct line."""
    short_digest = F.col("digest.low").alias("short_digest")
    repeated_digests = (
        hashed_lines.groupBy(short_digest)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    line_digests = hashed_lines.select("line", "place", "digest", short_digest)
    candidates = materialize(
        skew_join(line_digests, materialize_lookup(repeated_digests), ["short_digest"])
    )
    first_occurrences = candidates.groupBy("digest").agg(
        F.min(F.struct("place", "line")).alias("first")
    )
    later_occurrences = skew_join(candidates, first_occurrences, ["digest"]).filter(
        "line != first.line"
    )
    # Duplicate rows of one document share line locations, so they do not mark each other removed.
    duplicates = materialize(
        later_occurrences.select(
            "line", "place", F.expr("place > first.place AS removed")
        )
    )
    distinct_lines = hashed_lines.join(
        materialize_lookup(duplicates.select("line")), "line", "left_anti"
    )
    return duplicates.filter("removed").select("place"), distinct_lines


def _compute_frequency_levels(hashed_lines: DataFrame, num_slots: int) -> DataFrame:
    """Return one row with an array of per-slot log counts, each in an integer's high bits."""
    hashes = hashed_lines.select(F.explode("hashes").alias("hash"))
    counts = hashes.groupBy(
        F.col("hash").bitwiseAND(num_slots - 1).cast("long").alias("id")
    ).count()
    slot_counts = hashed_lines.sparkSession.range(num_slots).join(
        counts.hint("shuffle_hash"), "id", "left"
    )
    num_levels = 1 << _LEVEL_BITS
    level = F.least(
        F.coalesce(F.floor(4 * F.log2("count")), F.lit(0)), F.lit(num_levels - 1)
    )
    levels_by_slot = F.sort_array(
        F.collect_list((F.col("id") * num_levels + level).cast("int"))
    )
    signed_levels = F.transform(
        levels_by_slot,
        lambda entry: F.shiftleft(entry - num_levels // 2, 32 - _LEVEL_BITS),
    )
    fast_map_conf = {_FAST_MAP_CAPACITY_KEY: str(max(num_slots.bit_length() - 1, 16))}
    with defaults_applied(hashed_lines.sparkSession, fast_map_conf):
        return materialize(slot_counts.agg(signed_levels.alias("levels")))


def _parity_bitmap(hashes: Column) -> Column:
    """Build a 64-bit bitmap where bit i is the parity of the count of hashes equal to i mod 64."""

    def toggle_bit(bitmap: Column, token_hash: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), token_hash)
        )

    return F.aggregate(hashes, F.lit(0).cast("long"), toggle_bit)


def _build_prefix_entries(
    hashed_lines: DataFrame, distinct_lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per prefix token of each distinct line, with the columns the filters need.

    ``reach`` is the maximum size of a matching line, given that this is the first shared token.
    It acts as the length filter for the first token and as the positional filter for later ones.
    """
    hashes = F.col("hashes")
    size = F.col("size").cast("long")
    position = F.col("position")
    numerator = threshold.numerator
    denominator = threshold.denominator
    num_slots = min(2 << hashed_lines.count().bit_length(), _MAX_HASH_SLOTS)

    def to_sort_key(token: Column) -> Column:
        level = F.col("levels")[token.bitwiseAND(num_slots - 1)]
        return level.bitwiseOR(F.shiftrightunsigned(token, _LEVEL_BITS))

    max_unmatched = F.floor(
        F.size(hashes).cast("long") * (denominator - numerator) / denominator
    ).cast("int")
    prefix = F.slice(
        F.sort_array(F.transform(hashes, to_sort_key)), 1, max_unmatched + 1
    ).alias("prefix")
    lines_with_levels = distinct_lines.withColumn(
        "levels", _compute_frequency_levels(hashed_lines, num_slots).scalar()
    )
    line_features = with_computed_columns(
        lines_with_levels.select("line", hashes, prefix),
        size=F.size(hashes),
        all_bits=_parity_bitmap(hashes),
        bits_0=_parity_bitmap(F.filter(hashes, lambda token: token < 0)),
    )
    # An inner explode would make Spark evaluate each prefix twice more to check for emptiness.
    return line_features.select(
        "*", F.posexplode_outer("prefix").alias("position", "token")
    ).select(
        "line",
        "token",
        "size",
        (
            F.floor((size - position) * (denominator + numerator) / numerator) - size
        ).alias("reach"),
        "bits_0",
        F.col("all_bits").bitwiseXOR(F.col("bits_0")).alias("bits_1"),
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether lines ``a`` and ``b`` meet the threshold given ``overlap`` shared tokens."""
    total_size = F.col("a.size").cast("long") + F.col("b.size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    return overlap.cast("long") * (denominator + numerator) >= total_size * numerator


def _filter_candidate_entries(
    left: DataFrame, right: DataFrame, threshold: Fraction, condition: Column
) -> DataFrame:
    """Semi-join ``left`` (alias ``a``) to ``right`` (``b``) on token, filters and ``condition``."""
    a, b = ({name: F.col(f"{side}.{name}") for name in left.columns} for side in "ab")
    size_filter = (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
    hamming_distance = sum(
        F.bit_count(a[bits].bitwiseXOR(b[bits])) for bits in ("bits_0", "bits_1")
    )
    bitmap_filter = _meets_threshold(
        F.shiftright(a["size"] + b["size"] - hamming_distance, 1), threshold
    )
    join_condition = (
        (a["token"] == b["token"]) & size_filter & bitmap_filter & condition
    )
    return left.alias("a").join(right.alias("b"), join_condition, "left_semi")


def _get_token_sets(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Return (place, tokens) for the given locations. Hash collisions may add extra lines."""
    location_hash = F.xxhash64("place").alias("mark")
    matched_lines = skew_join(
        lines.select("*", location_hash),
        materialize_lookup(locations.select(location_hash)),
        ["mark"],
    )
    token_hashes = F.transform(
        _tokenize_line(F.col("text")), lambda token: F.xxhash64(token)
    )
    return materialize(
        matched_lines.distinct().select("place", token_hashes.alias("tokens"))
    )


def _verify_candidates(
    probes: DataFrame, candidates: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return lines whose probe entries match an earlier line, verified on the full token sets."""
    earlier_entries = _filter_candidate_entries(
        candidates, probes, threshold, F.col("a.place") < F.col("b.place")
    )
    is_similar = _meets_threshold(
        F.size(F.array_intersect("a.tokens", "b.tokens")), threshold
    )
    join_sides = (
        skew_join(side, token_sets, ["place"]) for side in (probes, earlier_entries)
    )
    matched = _filter_candidate_entries(
        *join_sides, threshold, (F.col("b.place") < F.col("a.place")) & is_similar
    )
    return materialize(matched.select("line", "place").distinct())


def _find_near_duplicate_lines(
    lines: DataFrame, hashed_lines: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the locations of lines in ``entries`` that are near duplicates of an earlier line."""
    candidates = materialize(
        _filter_candidate_entries(
            entries, entries, threshold, F.col("a.line") != F.col("b.line")
        )
    )
    candidate_lines = materialize_lookup(candidates.select("line").distinct())
    locations = materialize(
        hashed_lines.join(candidate_lines, "line").select("line", "place")
    )
    token_sets = _get_token_sets(lines, locations)
    candidates = materialize(candidates.join(locations, "line"))
    probes = materialize(
        _filter_candidate_entries(
            candidates, candidates, threshold, F.col("b.place") < F.col("a.place")
        )
    )

    # Verify each line's rarest shared token first, since it finds nearly every match.
    rarest_probes = probes.groupBy("line").agg(
        F.max_by(F.struct("*"), "reach").alias("probe")
    )
    initial_matches = _verify_candidates(
        rarest_probes.select("probe.*"), candidates, token_sets, threshold
    )
    remaining_matches = _verify_candidates(
        probes.join(initial_matches, "line", "left_anti"),
        candidates,
        token_sets,
        threshold,
    )
    return union_all([initial_matches, remaining_matches]).select("place")


def find_duplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each affected document's key and zero-based duplicate line numbers (``removed``)."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    lines = _explode_lines(documents)
    with defaults_applied(documents.sparkSession, _PLAIN_PARQUET_CONF):
        hashed_lines = materialize(_hash_lines(lines))
    exact_duplicates, distinct_lines = _split_exact_duplicates(hashed_lines)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    near_duplicates = _find_near_duplicate_lines(
        lines,
        hashed_lines,
        _build_prefix_entries(hashed_lines, distinct_lines, ratio),
        ratio,
    )
    line_numbers = F.sort_array(F.collect_set("place.number")).alias("removed")
    return (
        union_all([exact_duplicates, near_duplicates])
        .groupBy("place.key")
        .agg(line_numbers)
    )


def _rewrite_documents(documents: DataFrame, threshold: float) -> DataFrame:
    duplicates = materialize_lookup(
        find_duplicate_lines(documents, threshold), 1 + F.size("removed") / 16
    )
    annotated = with_computed_columns(
        join_annotations(documents, duplicates),
        lines=F.split(F.col("row.text").cast("string"), "\n"),
        removed=F.coalesce("removed", F.array()),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return annotated.withColumn("text", text)


def dedup_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove duplicate lines and return (doc_id, n_lines, n_removed, text) for every row.

    Text is split on line feeds. Lines are ordered by ``document_key`` and then by line number, so
    duplicates within a document are also removed. Lines are compared against the original input,
    so the earlier match may itself be removed. Blank lines are always retained. Null text stays
    null and has no lines. Rows with the same id and text are one document and get the same result.
    """
    return _rewrite_documents(documents, threshold).select(
        "key.doc_id",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        "text",
    )


def drop_duplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Apply :func:`dedup_lines`, keeping the input columns and dropping documents it made blank."""
    deduplicated = with_computed_columns(
        _rewrite_documents(documents, threshold), text=F.col("text")
    )
    retained = deduplicated.filter(
        (F.size("removed") == 0) | F.col("text").rlike(r"\S")
    )
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
