"""Helpers that build small corpora for testing the training-data operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 34 -- !!",
    "a\x00b \x00 \x1c",
    "no break   em　wide \u0085",
    "Ärger ÄRGER ärger 東京 😀 ǅ İ",
    "x" * 70_000,
    "again " * 3_000,
    "  blanks   before and  after \n",
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "n_tokens",
    "size",
    "block",
    "shard",
    "row",
    "count",
    "label",
    "weight",
    "target",
    "_salt",
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    """Sample `count` words with replacement from `vocabulary` distinct words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a DataFrame with three partitions and extra columns whose names collide with the operators' columns."""
    df = make_df(spark, schema, rows)
    extra_columns = {
        name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.repartition(3, df.columns[0]).withColumns(extra_columns)
