"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its lowercased words with punctuation removed, plus short byte prefixes (stems) that let the model
generalize across word forms. Each term has a binary presence feature, so a single insult is not diluted in a long
text, and separate repetition and density features, which distinguish abuse from benign use of the same word.
In addition to per-term weights, the model learns pairwise interactions, such as an insult with a group's name.

Terms retain 62 bits of their hash. With a fixed number of hash buckets, benign words in a large corpus would
collide with insults and share their weights.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, log, when

from aneroid.llm import factorization
from aneroid.llm.arrays import find, group_hashes, mix64
from aneroid.llm.documents import batch_slices, bounded_batches, sanitize_text
from aneroid.llm.factorization import FactorizationMachine
from aneroid.llm.sampling import sample_by_label
from aneroid.llm.words import Words, extract_lowercase_words, hash_spans

THRESHOLD = 0.3

MAX_EXAMPLES = 30_000
MAX_TERMS = 2_048
RANK = 8

_STEM_BYTES = (3, 5, 7)
_DENSE_FREQUENCY_DIVISOR = 200
_BATCH_BYTES = 2 << 20

_MODEL_SCHEMA = "terms binary, bias double, weights binary, factors binary, rank long"


class ToxicityModel(NamedTuple):
    """A factorization `machine` and the sorted hashes of the `terms` it uses as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no known terms."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in batch_slices(texts, _BATCH_BYTES):
                scores[rows] = self.machine.probabilities(
                    *_extract_features(self.terms, texts[rows]), len(scores[rows])
                )
            return pa.array(scores)

        return toxicity(sanitize_text(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter `docs` to the rows that score below the threshold, preserving all columns.

        Rows are scored independently on their full text, so ids may be duplicated or null. Empty input returns no rows.
        """
        return docs.filter(self.score(col("text")) < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table so that future crawls are scored consistently."""
        bias, weights, factors = self.machine
        row = (
            self.terms.tobytes(),
            float(bias),
            weights.tobytes(),
            factors.tobytes(),
            len(factors),
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)


def load(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `ToxicityModel.save`."""
    terms, bias, weights, factors, rank = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    terms = np.frombuffer(terms, "<u8")
    factors = np.frombuffer(factors, "<f8").reshape(rank, len(terms))
    return ToxicityModel(
        terms, FactorizationMachine(bias, np.frombuffer(weights, "<f8"), factors)
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    rank: int = RANK,
) -> ToxicityModel:
    """Train on the full text of up to `max_examples` documents that have a `toxic` value of 0 or 1 in `labels`.

    Classes are sampled evenly and reweighted to their original proportions. Spark counts all terms in the sample and
    selects the top `max_terms` by information gain; these two limits bound the data collected to the driver. Null
    labels and labels with no matching document are ignored. With no training examples, the model scores every text 0.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("label")
    )
    examples = sample_by_label(docs, binary_labels, max_examples)
    terms = _select_informative_terms(examples, max_terms)

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            rows, features = _extract_features(terms, batch["text"])
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield batch.select(["doc_id", "label", "weight"]).append_column(
                "features", feature_lists
            )

    table = examples.mapInArrow(
        featurize, "doc_id long, label boolean, weight double, features array<int>"
    ).toArrow()
    if not len(table):
        return ToxicityModel(
            terms, FactorizationMachine(-np.inf, np.zeros(0), np.zeros((rank, 0)))
        )
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    feature_lists = table["features"].combine_chunks()
    fit_args = (
        feature_lists.values.to_numpy(),
        feature_lists.offsets.to_numpy(),
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
    )
    return ToxicityModel(
        terms, factorization.fit(*fit_args, feature_count=len(terms), rank=rank)
    )


def _hash_term_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem occurrence, with the hash's two lowest bits cleared."""
    text_indices = words.text_numbers()
    rows, hashes = [text_indices], [words.hashes()]
    for length in _STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > length)
        rows.append(text_indices[longer_words])
        # Invert the bits so that a stem does not collide with a full word that has the same spelling.
        hashes.append(
            ~hash_spans(
                words.data,
                words.starts[longer_words],
                words.starts[longer_words] + length,
            )
        )
    return np.concatenate(rows), np.concatenate(hashes) << 2


def _terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, term hash) pairs. The hash's two lowest bits encode present, repeated or dense.

    If a sorted `vocabulary` is given, words and stems with no term in it are filtered out early to avoid counting them.
    """
    words = extract_lowercase_words(texts)
    rows, hashes = _hash_term_occurrences(words)
    if vocabulary is not None:
        in_vocabulary = find(vocabulary >> 2 << 2, hashes) >= 0
        rows = rows[in_vocabulary]
        hashes = hashes[in_vocabulary]
    groups = group_hashes(hashes + mix64(rows.view(np.uint64)))
    rows = rows[groups.first_places()]
    hashes = hashes[groups.first_places()]
    counts = groups.sizes()
    feature_types, indices = np.nonzero(
        [
            counts > 0,
            counts > 1,
            counts * _DENSE_FREQUENCY_DIVISOR >= words.counts()[rows],
        ]
    )
    return rows[indices], hashes[indices] | feature_types.astype(np.uint64)


def _extract_features(
    terms: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row index, index into `terms`) pairs for the terms found in each text."""
    rows, hashes = _terms(texts, terms)
    term_indices = find(terms, hashes)
    stride = len(terms) + 1
    return np.divmod(
        np.sort(rows[term_indices >= 0] * stride + term_indices[term_indices >= 0]),
        stride,
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _BATCH_BYTES):
        rows, hashes = _terms(batch["text"])
        terms = group_hashes(hashes)
        toxic_counts = terms.reduce(np.add, np.array(batch["label"], np.int64)[rows])
        yield pa.record_batch(
            {
                "term": terms.keys.view(np.int64),
                "docs": terms.sizes(),
                "toxic": toxic_counts,
            }
        )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms with the highest information gain (lowest conditional label entropy)."""

    def entropy(toxic_docs: Column, docs: Column) -> Column:
        return sum(
            when(n > 0, -n * log(n / docs)).otherwise(0.0)
            for n in (toxic_docs, docs - toxic_docs)
        )

    total_docs, total_toxic = examples.agg(count("*"), count_if("label")).first()
    docs, toxic_docs = F.sum("docs"), F.sum("toxic")
    conditional_entropy = entropy(toxic_docs, docs) + entropy(
        total_toxic - toxic_docs, total_docs - docs
    )
    counts = examples.mapInArrow(_count_terms, "term long, docs long, toxic long")
    top_terms = (
        counts.groupBy("term")
        .agg(conditional_entropy.alias("left"))
        .orderBy("left", "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy().view(np.uint64))
