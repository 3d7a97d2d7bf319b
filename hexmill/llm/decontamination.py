"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window is any span of a document's words with the same length as some benchmark item. Its
fingerprint is looked up in a multi-index of item fingerprints, which returns every item of that
size within the Hamming radius. Each candidate pair is verified with the exact weighted Jaccard
similarity of the two shingle sets. Shingles are weighted by character count, so sequences of short,
common words contribute little.

Nearly all windows share no shingle with any item, so fingerprinting them is wasted work. A
prefilter locates the shingles that occur in any benchmark item, and windows are generated only
where those shingles have enough weight to reach the threshold. This does not affect the results.

A document that contains only part of an item has low similarity to the full item. To detect partial
matches, fixed-length excerpts can be indexed alongside the item and matched in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.llm import simhash
from hexmill.llm.corpus import (
    join_annotations,
    select_keyed_texts,
    materialize_lookup,
    sanitized_text,
    exclude_documents,
)
from hexmill.operators.common import skew_join, with_computed_columns
from hexmill.runtime import materialize


def _words(text: Column | str = "text") -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_starts(words: Column, width: int) -> Column:
    return F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))


def _shingle_set(words: Column, width: int) -> Column:
    def build_shingle(start: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, width), " ")

    return F.array_distinct(F.transform(_shingle_starts(words, width), build_shingle))


def _total_shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, "")).cast("long")


def _explode_shingles(tokenized: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle, with its starting word position (``at``) and its ``hash``."""
    words, start = F.col("words"), F.col("at")
    starts = tokenized.select("*", F.explode(_shingle_starts(words, width)).alias("at"))
    return starts.withColumn(
        "hash", F.xxhash64(*(words[start + i] for i in range(width)))
    )


def _extract_excerpts(tokenized: DataFrame, length: int) -> DataFrame:
    """Return each item's spans of ``length`` words, including those formed by removing one line."""
    words = F.col("words")
    line_sizes = F.col("line_sizes")
    context_size = length - 1

    def get_surrounding_words(line_size: Column, line_index: Column) -> Column:
        start = F.aggregate(
            F.slice(line_sizes, 1, line_index), F.lit(0), lambda acc, n: acc + n
        )
        n_before = F.least(start, F.lit(context_size))
        words_after = F.slice(words, start + line_size + 1, context_size)
        return F.concat(F.slice(words, start - n_before + 1, n_before), words_after)

    with_line_sizes = with_computed_columns(
        tokenized.filter(F.size(words) > length),
        line_sizes=F.transform(
            F.split("text", "\n"), lambda line: F.size(_words(line))
        ),
    )
    spans = F.explode(
        F.array_append(F.transform(line_sizes, get_surrounding_words), words)
    )
    return (
        with_line_sizes.select("item_id", spans.alias("words"))
        .withColumn("at", F.explode(_shingle_starts(words, length)))
        .select("item_id", F.slice(words, F.col("at") + 1, length).alias("words"))
        .distinct()
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, excerpt_words: int | None
) -> DataFrame:
    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text()
    ).distinct()
    words, size = F.col("words"), F.size("words")
    eligible_items = with_computed_columns(distinct_items, words=_words()).filter(
        size >= width
    )
    items = eligible_items.select("item_id", "words")
    if excerpt_words is not None:
        items = items.union(_extract_excerpts(eligible_items, excerpt_words))
    return with_computed_columns(items, votes=simhash.total_votes(words)).select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        "words",
        size.alias("size"),
        _shingle_set(words, width).alias("item_shingles"),
        simhash.fingerprint(size, F.col("votes")).alias("item_print"),
    )


def _find_candidate_passages(
    documents: DataFrame, items: DataFrame, width: int, stride: int
) -> DataFrame:
    """Return passages that contain benchmark shingles, with the shingle offsets in ``known``.

    Passages are two strides long and the stride is the length of the longest item, so every window
    fits in the passage for the stride it starts in.
    """
    item_hashes = materialize_lookup(
        _explode_shingles(items, width).select("hash").distinct(), F.lit(0.25)
    )
    tokenized = with_computed_columns(
        select_keyed_texts(documents), words=_words()
    ).drop("text")
    # Spark would push a semi-join below the projection and shuffle all words with each shingle.
    hits = skew_join(
        _explode_shingles(tokenized, width).drop("words"), item_hashes, ["hash"]
    )
    stride_start = F.col("at") - F.col("at") % stride
    positions = (
        hits.select(
            "key",
            "at",
            F.explode(F.array(stride_start - stride, stride_start)).alias("origin"),
        )
        .filter(F.col("origin") >= 0)
        .groupBy("key", "origin")
        .agg(F.collect_set(F.col("at") - F.col("origin")).alias("known"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("origin", "known")).alias("places"))
    )
    positions = materialize_lookup(
        positions, F.size("places") + F.size(F.flatten("places.known")) / 16
    )
    candidate_docs = skew_join(
        select_keyed_texts(documents), positions, ["key"]
    ).dropDuplicates(["key"])
    return (
        with_computed_columns(candidate_docs, words=_words())
        .select("key", "words", F.inline("places"))
        .withColumn("words", F.slice("words", F.col("origin") + 1, 2 * stride))
    )


def _cumulative_matched_weight(words: Column, width: int) -> Column:
    def accumulate_weight(prefix_sums: Column, start: Column) -> Column:
        weight = _total_shingle_weight(F.slice(words, start + 1, width)) + width - 1
        matched_weight = F.when(F.array_contains("known", start), weight).otherwise(0)
        return F.array_append(
            prefix_sums, F.element_at(prefix_sums, -1) + matched_weight
        )

    return F.aggregate(
        _shingle_starts(words, width), F.array(F.lit(0).cast("long")), accumulate_weight
    )


def _fingerprint_windows(
    passages: DataFrame, min_weights: dict[int, int], width: int
) -> DataFrame:
    """Fingerprint every window whose matched shingles meet the minimum weight for its size."""
    words, weights, votes, start, size = map(
        F.col, ("words", "weights", "votes", "start", "size")
    )
    weighted = with_computed_columns(
        passages, weights=_cumulative_matched_weight(words, width)
    )
    candidates = weighted.filter(F.element_at(weights, -1) >= min(min_weights.values()))
    min_weight_by_size = F.map_from_arrays(
        F.lit(list(min_weights)), F.lit(list(min_weights.values()))
    )
    last_start = F.least(F.size(words) - size, F.lit(max(min_weights) - 1))
    windows = (
        with_computed_columns(candidates, votes=simhash.cumulative_votes(words))
        .select("*", F.explode(min_weight_by_size).alias("size", "least_weight"))
        .filter(last_start >= 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .filter(
            weights[start + size - width + 1] - weights[start] >= F.col("least_weight")
        )
        .withColumns({"before": votes[start], "through": votes[start + size]})
    )
    fingerprint = simhash.fingerprint(size, F.col("through"), F.col("before"))
    fingerprinted = with_computed_columns(windows, fingerprint=fingerprint)
    return fingerprinted.select("key", "origin", start, size, "fingerprint")


def _match_within_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Collect, per passage and item, the item-sized ``windows`` within the Hamming radius."""
    size_prefix = F.shiftleft(F.col("size").cast("long"), 16)
    block = F.col("block")
    index = (
        items.withColumn("block", F.explode(simhash.block_keys(F.col("item_print"))))
        .withColumn("flips", F.explode(simhash.block_flip_masks(radius)))
        .withColumn("slot", size_prefix + block.bitwiseXOR(F.col("flips")))
        .select("item", "item_print", "slot")
    )
    probes = windows.withColumn(
        "block", F.explode(simhash.block_keys(F.col("fingerprint")))
    )
    # The index compresses so well that Spark would broadcast it even when it has too many rows.
    probes = probes.hint("merge")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
    return (
        skew_join(
            probes.withColumn("slot", size_prefix + block),
            materialize_lookup(index),
            ["slot"],
        )
        .filter(distance <= radius)
        .groupBy("key", "origin", "item")
        .agg(
            F.collect_set(F.struct("start", distance.alias("distance"))).alias(
                "windows"
            )
        )
    )


def _select_best_windows(
    candidates: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Verify each candidate window, and keep the best per document and item."""
    windows = candidates.select("*", F.inline("windows"))
    windows = with_computed_columns(
        windows, words=F.slice("words", F.col("start") + 1, F.col("size"))
    )
    windows = with_computed_columns(
        windows, shingles=_shingle_set(F.col("words"), width)
    )
    intersection_weight = _total_shingle_weight(
        F.array_intersect("shingles", "item_shingles")
    )
    union_weight = _total_shingle_weight(F.array_union("shingles", "item_shingles"))
    first_word = (F.col("origin") + F.col("start")).cast("long")
    match_struct = F.struct(
        "first_word", F.col("size").alias("n_words"), "similarity", "distance"
    )
    return (
        with_computed_columns(
            windows,
            similarity=intersection_weight / union_weight,
            first_word=first_word,
        )
        .filter(F.col("similarity") >= threshold)
        .groupBy("key", "item", "item_id")
        .agg(F.max_by(match_struct, F.struct("similarity", -first_word)).alias("best"))
        .select("key", "item_id", "best.*")
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    radius: int,
    excerpt_words: int | None = None,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if excerpt_words is not None and excerpt_words < width:
        raise ValueError("An excerpt must be at least as long as a shingle")
    items = materialize(_prepare_benchmark_items(benchmark, width, excerpt_words))
    min_weight = F.floor(
        F.min(_total_shingle_weight(F.col("item_shingles"))) * threshold
    )
    # Collects one row per size, so the result is bounded by the longest item's word count.
    min_weights = dict(items.groupBy("size").agg(min_weight).collect()) or {width: 1}
    if max(min_weights) > simhash.MAX_WORDS:
        raise ValueError(f"A benchmark item has more than {simhash.MAX_WORDS} words")

    passages = materialize(
        _find_candidate_passages(documents, items, width, max(min_weights))
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    repartitioned = passages.repartition(2 * parallelism, "key", "origin")
    near_matches = _match_within_radius(
        _fingerprint_windows(repartitioned, min_weights, width), items, radius
    )
    candidates = skew_join(
        near_matches.join(passages, ["key", "origin"]), items.drop("words"), ["item"]
    )
    return _select_best_windows(candidates, width, threshold)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 14,
) -> DataFrame:
    """Return each document's best window for every benchmark item (item_id, text) it contains.

    Columns: doc_id, item_id, first_word (0-based), n_words, similarity, distance (out of 60 bits).
    Ties go to the earliest window. Words are lower-cased runs of letters and digits. Null texts and
    items with fewer than ``width`` words never match. Null ids are preserved. Rows with the same id
    and text are deduplicated.
    """
    matches = _find_matches(documents, benchmark, width, threshold, radius)
    return matches.select("key.doc_id", *matches.columns[1:])


def summarize_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 14,
) -> DataFrame:
    """Aggregate the :func:`find_benchmark_matches` results for every input row.

    Columns: doc_id, contaminated, n_items, similarity.
    """
    matches = _find_matches(documents, benchmark, width, threshold, radius)
    summary = matches.groupBy("key").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    annotated = join_annotations(documents, materialize_lookup(summary)).fillna(
        0, ["n_items", "similarity"]
    )
    return annotated.select(
        "key.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "similarity",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 14,
    excerpt_words: int | None = None,
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, preserving the input schema.

    If ``excerpt_words`` is set, every span of that many words in an item is also treated as an item,
    including spans formed by removing one of its lines. Use it on texts that may have lost lines.
    """
    matches = _find_matches(
        documents, benchmark, width, threshold, radius, excerpt_words
    )
    return exclude_documents(documents, matches.select("key").distinct())
