"""Detect licence notices with an exact set-containment join between text blocks and templates.

A block matches a template if it contains at least a threshold fraction of the template's distinct
words. Words are ordered by ascending document frequency, and three lossless filters prune
candidates before the comparison (Xiao, Wang, Lin and Yu, 2008):

- prefix: a block allowed to miss k words of a template must contain one of its k + 1 rarest;
- length: the block must contain enough template words in total;
- position: enough words must follow the shared one, in both the block and the template.

Blocks overlap by half and are twice as long as the longest template, so no notice is missed at a
block boundary. They are processed in the task that read their document: only matches are shuffled.

Texts are read and tokenized once. The word ranking and the join both use a materialized outline of
each document, which blanks out all words that are not in the template vocabulary.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmill.llm.corpus import select_keyed_texts
from hexmill.llm.license_templates import BASE_PHRASES, NOTICES, Template
from hexmill.operators.common import skew_join, with_computed_columns
from hexmill.runtime import materialize

# Runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Word separators. Java regexes use a lookup table for listed characters but test ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match(WORD_PATTERN, chr(code))
)

# Replacements for uppercase letters that ``lower`` maps into or out of ASCII in some locales.
_LOWERCASE_OVERRIDES = {"I": "i", "İ": "�", "\N{KELVIN SIGN}": "�"}

_PREFIX_ENTRY_SCHEMA = (
    "label: string, phrase: array<string>, verbatim: boolean, is_base: boolean, "
    "template: array<int>, needed: int, rank: int, in_template: int"
)


def _lowercase_text(text: Column, vocabulary: list[str]) -> Column:
    """Lowercase A to Z. Non-ASCII letters change only if the vocabulary is entirely ASCII."""
    if not all(word.isascii() for word in vocabulary):
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    for uppercase, replacement in _LOWERCASE_OVERRIDES.items():
        text = F.replace(text, F.lit(uppercase), F.lit(replacement))
    return F.lower(text)


def _words(text: Column, vocabulary: list[str]) -> Column:
    return F.array_remove(
        F.split(_lowercase_text(text, vocabulary), f"[{_SEPARATORS}]+"), ""
    )


def tokenize_template(template: Template) -> list[str]:
    return re.findall(WORD_PATTERN, template.text.encode().lower().decode())


def _min_overlap(template: Template, threshold: float) -> int:
    """Return the minimum number of distinct template words that a match must contain."""
    min_fraction = 1 if template.verbatim else Fraction(str(threshold))
    return math.ceil(len(set(tokenize_template(template))) * min_fraction)


def _build_outlines(
    documents: DataFrame,
    templates: list[Template],
    vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    """Return each row's key, n_words, distinct template words (``held``) and ``outline``.

    The outline is the row's words joined by spaces, with out-of-vocabulary words replaced by empty
    strings. It is null if even the whole document fails the length filter for every template.
    """

    def passes_length_filter(template: Template) -> Column:
        shared_words = F.array_intersect("held", F.lit(tokenize_template(template)))
        return F.size(shared_words) >= _min_overlap(template, threshold)

    is_candidate = F.array_contains(
        F.array(*map(passes_length_filter, templates)), True
    )
    masked_words = F.transform(
        "words", lambda word: F.when(word.isin(vocabulary), word).otherwise("")
    )
    return (
        select_keyed_texts(documents)
        .withColumn("words", _words(F.col("text"), vocabulary))
        .withColumn("held", F.array_intersect("words", F.lit(vocabulary)))
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            "held",
            F.when(is_candidate, F.array_join(masked_words, " ")).alias("outline"),
        )
    )


def _ranks(outlines: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank template words by ascending document frequency. Collects one row per word."""
    document_words = outlines.select(F.explode("held").alias("word"))
    doc_frequencies = dict(document_words.groupBy("word").count().collect())
    sorted_words = sorted(
        vocabulary, key=lambda word: (doc_frequencies.get(word, 0), word)
    )
    return {word: rank for rank, word in enumerate(sorted_words)}


def _build_prefix_entries(
    template: Template, ranks: dict[str, int], threshold: float
) -> list[dict]:
    """Return one index entry for each word in the template's prefix."""
    words = tokenize_template(template)
    sorted_ranks = sorted({ranks[word] for word in words})
    min_overlap = _min_overlap(template, threshold)
    entry = {
        "label": template.label,
        "phrase": words,
        "verbatim": template.verbatim,
        "template": sorted_ranks,
        "needed": min_overlap,
    }
    prefix = sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
    return [
        entry | {"rank": rank, "in_template": pos} for pos, rank in enumerate(prefix)
    ]


def _find_candidate_blocks(
    tokenized: DataFrame, prefix_words: list[str], stride: int
) -> DataFrame:
    """Return the blocks that contain at least one prefix word."""

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("start"), F.slice("words", start + 1, 2 * stride).alias("block")
        )

    positions = F.transform(
        "words", lambda word, pos: F.when(word.isin(prefix_words), pos)
    )
    stride_starts = F.array_distinct(
        F.transform(F.array_compact(positions), lambda pos: pos - pos % stride)
    )
    block_starts = F.transform(
        stride_starts,
        lambda start: F.array(F.greatest(start - stride, F.lit(0)), start),
    )
    blocks = F.transform(F.array_distinct(F.flatten(block_starts)), build_block)
    return tokenized.select("key", F.inline(blocks))


def _match_templates(
    spark: SparkSession, blocks: DataFrame, entries: list[dict], ranks: dict
) -> DataFrame:
    """Join each block to the templates for which it meets the containment threshold."""
    rank_by_word = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    vocabulary_words = F.array_distinct(
        F.filter("block", lambda word: word.isin(list(ranks)))
    )
    probes = with_computed_columns(
        blocks,
        ordered=F.sort_array(
            F.transform(vocabulary_words, lambda word: rank_by_word[word])
        ),
    ).select("*", F.posexplode_outer("ordered").alias("in_block", "probe"))

    min_overlap = F.col("needed")
    size = F.size("ordered")
    overlap = F.size(F.array_intersect("ordered", "template"))
    remaining = F.least(
        size - F.col("in_block"), F.size("template") - F.col("in_template")
    )
    passes_filters = (
        (F.col("probe") == F.col("rank"))
        & (size >= min_overlap)
        & (remaining >= min_overlap)
    )
    # Safe to broadcast: the index has a few rows per template, regardless of corpus size.
    entry_array = F.from_json(
        F.lit(json.dumps(entries)), f"array<struct<{_PREFIX_ENTRY_SCHEMA}>>"
    )
    index = F.broadcast(spark.range(1, numPartitions=1).select(F.inline(entry_array)))
    joined = probes.join(index, passes_filters & (overlap >= min_overlap))
    return joined.withColumn("containment", overlap / F.size("template"))


def _find_phrase_positions(stride: int) -> Column:
    """Return phrase start positions in the block's first half; the next block covers the rest."""
    length = F.size("phrase")
    starts = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, length) == F.col("phrase"),
    )
    return F.transform(starts, lambda offset: (F.col("start") + offset).cast("long"))


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(labels)), ",")


def scan_licenses(
    documents: DataFrame,
    base_phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
    threshold: float = 0.85,
) -> DataFrame:
    """Detect licences in the full text of every row, ignoring case for the letters A to Z.

    Columns: doc_id; n_words; n_base, the number of occurrences of ``base_phrases``; first_word and
    last_word, the positions of the first and last occurrence (0-based, or null); base_labels and
    labels, sorted and comma-separated, the latter including labels from ``notices``; and score, the
    highest containment of any matching template, or 0.

    A null or empty text has no words, no labels and score 0. Null ids are preserved, and duplicate
    rows each get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    templates = [*base_phrases, *notices]
    stride = max(len(tokenize_template(template)) for template in templates)
    vocabulary = sorted(
        {word for template in templates for word in tokenize_template(template)}
    )

    outlines = materialize(_build_outlines(documents, templates, vocabulary, threshold))
    tokenized = outlines.filter(F.col("outline").isNotNull()).select(
        "key", F.split("outline", " ").alias("words")
    )
    ranks = _ranks(outlines, vocabulary)
    entries = [
        entry | {"is_base": template in base_phrases}
        for template in templates
        for entry in _build_prefix_entries(template, ranks, threshold)
    ]
    prefix_ranks = {entry["rank"] for entry in entries}
    blocks = _find_candidate_blocks(
        tokenized, [w for w in ranks if ranks[w] in prefix_ranks], stride
    )
    matches = with_computed_columns(
        _match_templates(documents.sparkSession, blocks, entries, ranks),
        places=F.when(F.col("verbatim"), _find_phrase_positions(stride)),
    )

    is_valid = ~F.col("verbatim") | (F.size("places") > 0)
    match_struct = F.struct("label", "phrase", "is_base", "containment")
    position = F.explode_outer(F.when(F.col("is_base"), F.col("places")))
    valid_matches = matches.filter(is_valid).select(
        "key", match_struct.alias("found"), position.alias("place")
    )
    label = F.col("found.label")
    summary = (
        valid_matches.distinct()
        .groupBy("key")
        .agg(
            F.count("place").alias("n_base"),
            F.min("place").alias("first_word"),
            F.max("place").alias("last_word"),
            _concat_distinct_labels(F.when(F.col("found.is_base"), label)).alias(
                "base_labels"
            ),
            _concat_distinct_labels(label).alias("labels"),
            F.max("found.containment").alias("score"),
        )
    )
    annotated = skew_join(outlines.select("key", "n_words"), summary, ["key"], "left")
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return annotated.select("key.doc_id", "n_words", *summary.columns[1:]).fillna(
        defaults
    )
