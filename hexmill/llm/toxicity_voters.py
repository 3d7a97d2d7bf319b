"""Lexicons and regex patterns used as noisy labelling functions for toxicity detection."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmill.operators.common import union_all, with_computed_columns
from hexmill.runtime import materialize


@dataclass(frozen=True)
class Cue:
    """A text feature that counts matches of whole words, word stems or a regex pattern."""

    name: str
    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    pattern: str | None = None


def _build_lexicon_cue(name: str, words: str = "", stems: str = "") -> Cue:
    return Cue(name, frozenset(words.split()), frozenset(stems.split()))


# Abusive English terms by category, followed by patterns matched against the lowercased text.
MANUAL_CUES = (
    _build_lexicon_cue(
        "dullness", "dumb fool fools stupid dimwit moron morons", "idiot imbecil cretin"
    ),
    _build_lexicon_cue(
        "contempt",
        "loser losers pathetic worthless useless clown clowns jerk jerks creep",
    ),
    _build_lexicon_cue(
        "disgust",
        "disgusting vile filth filthy scum trash garbage vermin parasite parasites",
    ),
    _build_lexicon_cue(
        "profanity",
        "crap damn piss wanker",
        "fuck shit bitch asshole bastard motherfuck",
    ),
    Cue(
        "address",
        pattern=r"you(?:'re| are) (?:such an?|nothing but|a waste of|a disgrace)\b",
    ),
    Cue("dismissal", pattern=r"shut (?:up|your mouth|your face)\b"),
    Cue("threat", pattern=r"kill (?:you|yourself|yourselves|them all)\b"),
)

_SENTENCE_END_PATTERN = r"[.!?。\n]"
_STEM_LENGTHS = range(3, 9)
_MIN_CONTEXTS = 6
_LEXICON_SIZE = 2000
# Minimum fraction of an entry's occurrences that must be in toxic texts, per confidence level.
_PRECISION_THRESHOLDS = {"sure": 0.9, "likely": 0.75}


def extract_words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(r"\p{L}+"), 0)


def matches_lexicon(word: Column, words: Iterable[str], stems: Iterable[str]) -> Column:
    """Return whether ``word`` is in ``words`` or starts with one of ``stems``."""
    stems_by_length: dict[int, list[str]] = {}
    for stem in sorted(stems):
        stems_by_length.setdefault(len(stem), []).append(stem)
    prefix_matches = (
        F.substring(word, 1, length).isin(prefixes)
        for length, prefixes in stems_by_length.items()
    )
    return reduce(or_, prefix_matches, word.isin(sorted(words)))


def _explode_words(df: DataFrame) -> DataFrame:
    """Emit one row per ``word``, with the previous word as ``context``; skip adjacent repeats."""
    words = F.col("words")
    tokenized_df = with_computed_columns(df, words=extract_words(F.lower("text"))).drop(
        "text"
    )
    return (
        tokenized_df.select("*", F.posexplode(words).alias("at", "word"))
        .withColumn("context", F.coalesce(F.get(words, F.col("at") - 1), F.lit("")))
        .filter(F.col("context") != F.col("word"))
    )


def _compute_word_stats(labelled_df: DataFrame) -> DataFrame:
    """Count each word's ``toxic`` and ``clean`` occurrences and its ``contexts`` in toxic texts.

    Occurrences are counted over deduplicated sentences in both classes, so their ratio is not
    affected by the number of labels or by duplicates. The context count (distinct preceding words)
    saturates as labels are added, so it is only used to check that a word is not specific to
    near-duplicates of a single toxic text.
    """
    is_toxic = F.col("toxic")
    sentences_df = labelled_df.select(
        is_toxic, F.explode(F.split("text", _SENTENCE_END_PATTERN)).alias("text")
    )
    occurrences_df = (
        _explode_words(sentences_df.distinct())
        .groupBy("word")
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )
    contexts_df = (
        _explode_words(labelled_df.filter(is_toxic))
        .groupBy("word", F.hash("context").alias("context"))
        .agg(F.min("doc_id").alias("source"))
    )
    combined_df = union_all([occurrences_df, contexts_df])
    return combined_df.groupBy(F.col("word").alias("entry")).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.count("context").alias("contexts"),
        F.min("source").alias("first_source"),
        F.max("source").alias("last_source"),
    )


def induce_cues(labelled_df: DataFrame) -> list[Cue]:
    """Learn lexicons of words and stems that predict toxicity from labelled texts in any language.

    ``labelled_df`` must have doc_id, text and toxic columns. An entry needs support from at least
    two documents. Only the top 2000 words and top 2000 stems by context count are collected.
    """
    word_stats_df = materialize(_compute_word_stats(labelled_df))
    stem_lengths = F.explode(F.lit(list(_STEM_LENGTHS))).alias("length")
    stem_stats_df = (
        word_stats_df.select("*", stem_lengths)
        .filter(F.length("entry") >= F.col("length"))
        .groupBy(F.left("entry", "length").alias("entry"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.sum("contexts").alias("contexts"),
            F.min("first_source").alias("first_source"),
            F.max("last_source").alias("last_source"),
        )
    )
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)
    context_count = F.col("contexts")
    has_min_support = (context_count >= _MIN_CONTEXTS) & (
        F.col("first_source") < F.col("last_source")
    )
    entries = union_all(
        stats_df.filter(
            has_min_support & (precision >= min(_PRECISION_THRESHOLDS.values()))
        )
        .orderBy(context_count.desc(), "entry")
        .limit(_LEXICON_SIZE)
        .select(F.lit(kind).alias("kind"), "entry", precision.alias("precision"))
        for kind, stats_df in (("words", word_stats_df), ("stems", stem_stats_df))
    ).collect()

    cues = []
    for kind in ("words", "stems"):
        for confidence, min_precision in _PRECISION_THRESHOLDS.items():
            lexicon = frozenset(
                row.entry
                for row in entries
                if row.kind == kind and row.precision >= min_precision
            )
            cues += [Cue(f"{confidence} {kind}", **{kind: lexicon})] if lexicon else []
    return cues
