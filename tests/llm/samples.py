"""Small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "words",
    "line",
    "score",
    "size",
    "start",
    "_digest",
    "n_tokens",
    "kept",
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n \t\n",
    "a",
    "It's we'RE they've I'm you'll he'd 'r 'v 'l 'rx 'lll ''s !'s 's' x'",
    "Tabs\tand  double   spaces \n line ends\r\nand trailing   ",
    "12345 3.14,15 ٣٤ ½ x2y a.b,c. ,d",
    "İstanbul ΟΔΟΣ Straße ǅ K é\u0301 é 각",
    "no break  wide \u3000 thin  \x85 next\x1c\x1f \x00 nul",
    "漢字かな交じり文" * 60,
    "👩\u200d👩\u200d👧 🙂🙂🙂 \U000e0001 \U0001e4d0 \U00011f04",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> a<|endoftext|>'s <|endoftext",
    "a" * 3001,
    "ab" * 700 + "!" * 900 + " " * 300 + "=" * 257 + "haha" * 200,
]


def generate_words(num_words: int, seed: int = 0, vocabulary: int = 5000) -> list[str]:
    """Generate pronounceable pseudo-words with a Zipf-like frequency distribution."""
    vocab_rng = random.Random(1)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    vocab_words = [
        "".join(vocab_rng.choices(syllables, k=vocab_rng.randint(2, 4)))
        for _ in range(vocabulary)
    ]
    return random.Random(seed).choices(
        vocab_words, [1 / (rank + 20) for rank in range(vocabulary)], k=num_words
    )


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for word in generate_words(num_edits, seed + 10_000):
        index = rng.randrange(len(words))
        words[index : index + 1] = (
            rng.choice([[word], [word], [], [words[index], word]])
            if len(words) > 1
            else [word]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, empty and very long texts, duplicate rows and IDs, and extreme IDs."""
    duplicate_text = generate_text(80, 1)
    long_text = generate_text(30_000, 2)
    return [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, generate_text(40, 3)),
        (4, generate_text(45, 4)),
        (5, long_text),
        (None, generate_text(30, 5)),
        (None, None),
        (None, duplicate_text),
        (-(2**63), generate_text(20, 6)),
        (2**63 - 1, duplicate_text),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]


def create_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    documents_df = create_df(spark, "doc_id bigint, text string", rows)
    return documents_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
