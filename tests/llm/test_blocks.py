"""Test aggregation across blocks against local counts, including a task failure and retry."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from aneroid.llm.arrays import group_hashes
from aneroid.llm.blocks import DocumentBlocks, HashAggregates
from aneroid.llm.documents import select_id_and_text
from aneroid.llm.words import split_on_whitespace
from tests.llm.support import make_corpus_df, random_words
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("fan_in", [1_000, 4])
def test_single_and_multi_level_aggregation_return_count_and_first_doc_per_word(
    spark, fan_in
):
    rng = random.Random(0)
    texts = [
        random_words(rng, rng.randint(0, 30), vocabulary=200) + ["hot"] * (doc_id % 9)
        for doc_id in range(120)
    ]
    docs_processed = spark.sparkContext.accumulator(0)

    def aggregate_block(docs):
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise RuntimeError("the executor is lost")
        docs_processed.add(len(docs))
        words = split_on_whitespace(docs["text"])
        groups = group_hashes(words.hashes())
        doc_ids = docs["doc_id"].to_numpy()[words.text_numbers()]
        return HashAggregates(
            groups.keys,
            np.column_stack([groups.sizes(), groups.reduce(np.minimum, doc_ids)]),
        )

    def lookup_word_totals(docs, totals):
        words = split_on_whitespace(docs["text"])
        counts, first_doc_ids = totals.reshape(-1, 2)[
            group_hashes(words.hashes()).numbers()
        ].T
        return {
            "doc_id": docs["doc_id"].take(words.text_numbers()),
            "n": counts,
            "first": first_doc_ids,
        }

    blocks = DocumentBlocks(
        select_id_and_text(make_corpus_df(spark, enumerate(map(" ".join, texts)))),
        block_bytes=300,
        fan_in=fan_in,
    )
    actual_df = blocks.map(
        lookup_word_totals,
        "doc_id long, n long, first long",
        [blocks.totals(aggregate_block, [np.add, np.minimum])],
    )
    counts = Counter(word for text in texts for word in text)
    first_doc_ids = {
        word: doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
        for word in text
    }
    assert collect_sorted_rows(actual_df) == sorted(
        (doc_id, counts[word], first_doc_ids[word])
        for doc_id, text in enumerate(texts)
        for word in text
    )
    assert docs_processed.value == len(texts)
