"""Synthetic data and helpers for the corpus operator tests."""

import random

import pyarrow.parquet as pq

from tallyfold.sources.tables import create_summary_df, table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "x",
    "Ünï İi ſ \u00a0 \x1c\x00 中文 😀😀 e\u0301",
    "we're   here\n\n'll <|endoftext|> it's",
    "a" * 30_000,
    "Many words follow one another. " * 40_000,
]


def prose(seed, num_words):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)) + "."


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ID."""
    return create_summary_df(spark, enumerate(texts), "doc_id long, text string")


def collect_ordered_by_key(df, column, key="doc_id"):
    """Collect a column's values, sorted by the key column."""
    return [
        row[1]
        for row in sorted(df.select(key, column).collect(), key=lambda row: row[0])
    ]


def read_column_by_key(data_dir, table_name, key, column):
    """Read a column of an input table into a dict indexed by the key column."""
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))
