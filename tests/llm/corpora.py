"""Synthetic test data for the corpus operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "pu",
    "ra",
    "si",
    "to",
    "vé",
    "ßu",
    "an",
    "er",
    "ol",
    "it",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces   and a tail  ",
    "NUL\x00inside and\x1fcontrols\x85too",
    "It's 12:30, isn't it? WE'LL see...",
    "ΟΔΥΣΣΕΥΣ İstanbul J̌ é ́ ﬁn de siècle",
    "日本語の文と emoji 😀😀 mixed",
    "marker▁inside ▁ and ▁▁ runs",
    "<s> </s> <unk> x<|endoftext|>y <|startoftext|>",
    "x" * 5_000,
]


def words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(n_words, seed):
    return " ".join(words(n_words, seed))


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts (assigned ids from 0) or (doc_id, text) pairs."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(pa.table(columns, schema)).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's output or temp columns, each set to its name."""
    return df.withColumns({name: lit(name) for name in names})


def read_sample_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
