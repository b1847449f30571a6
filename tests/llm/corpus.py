"""Synthetic text, edge cases and DataFrame helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é ñu".split()
_VOCABULARY = [
    "".join(random.Random(rank).choices(_SYLLABLES, k=1 + len(str(rank))))
    for rank in range(3000)
]
_WEIGHTS = list(accumulate(1 / (rank + 5) for rank in range(len(_VOCABULARY))))

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One TWO",
    "É é ß 𝒜𝒜 大 \N{NO-BREAK SPACE} a\N{NO-BREAK SPACE}b \x1c \0 x\0",
    "same line\nsame line\n\n \n \nsame line \nsame line\r\n",
    "#*$%&|<> " * 9,
    "\N{BYTE ORDER MARK}it's  <|endoftext|>  \n\n 12,5 ",
    "x" * 3000,
    "a b c d e f g h " * 3,
]


def prose(chance: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with Zipf-like frequencies and occasional newlines."""
    words = chance.choices(_VOCABULARY, cum_weights=_WEIGHTS, k=n_words)
    separators = chance.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2], k=n_words)
    return "".join(map(str.__add__, words, separators)).strip()


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text with all caps, repeated symbols or menu separators."""
    words = prose(chance, n_words).split()
    return chance.choice(
        ["!! ".join(words).upper(), "### ".join(words), " | ".join(words)]
    )


def replace_random_words(chance: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with out-of-vocabulary words."""
    words = text.split()
    for index in chance.sample(range(len(words)), n_edits):
        words[index] = f"new{chance.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_TO_LOWER)


def table(spark: SparkSession, rows, columns: str) -> DataFrame:
    """Create a DataFrame with at most two partitions from rows and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus one whose name requires quoting."""
    return rows.withColumns(dict.fromkeys([*names, "a.b c"], lit("extra")))


def collect_sorted_by_id(rows: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls first."""
    return sorted(rows.collect(), key=lambda row: (row[0] is not None, row[0]))
