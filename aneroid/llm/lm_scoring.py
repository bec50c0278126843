"""Document scoring with a word n-gram model trained on the corpus itself.

The model uses unpruned counts from all training documents, so it grows with the corpus and stays distributed. Each
block of documents receives counts only for the n-grams it contains. These cover all the states and arcs its texts can
reach, so the block builds just that part of the backoff automaton and uses it for scoring.

Smoothing is Jelinek-Mercer interpolation down to an add-one unigram model. A history's interpolation weight (`trust`)
depends on its length and the magnitude of its count, and is fitted by leave-one-out estimation on all training tokens.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from aneroid.llm.arrays import (
    HashGroups,
    group_hashes,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from aneroid.llm.automaton import BackoffAutomaton, Ngrams
from aneroid.llm.blocks import (
    DocumentBlocks,
    HashAggregates,
    decompress_values,
    shuffles_freed,
)
from aneroid.llm.documents import select_id_and_text
from aneroid.llm.words import HASH_BASE, split_on_whitespace, rolling_hashes

NGRAM_ORDER = 3

_NUM_MAGNITUDE_BUCKETS = 64
_INTERPOLATION_WEIGHT_GRID = np.linspace(0, 0.95, 191)

# Power-of-two bins for the likelihood ratio (gain) a history gives a token, with 0 for a token never seen after it.
_GAIN_BINS = np.append(0, 2.0 ** np.arange(-15, 48))

_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    docs: DataFrame, training: Column, order: int = NGRAM_ORDER
) -> DataFrame:
    """Train an n-gram model of the given `order` on the rows where `training` is true, and score every row.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. Each output row has
    `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training), the log10 probabilities `unigram_score`
    and `score`, the per-token `perplexity`, and the model's total `train_tokens`.

    A null or empty text has only the end-of-text token. Duplicate rows and rows with null IDs all count. With no
    training rows, every token maps to the unknown token and all scores are 0. To score one corpus against another,
    pass their union. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    blocks = DocumentBlocks(
        select_id_and_text(docs, training.eqNullSafe(True).alias("training"))
    )
    unigrams = blocks.totals(_count_unigrams, [np.add, np.add])
    counts = [
        unigrams,
        *(
            blocks.totals(partial(_count, length), [np.add])
            for length in range(2, order + 1)
        ),
    ]
    train_tokens, distinct_tokens = _vocabulary_size(unigrams)
    denominator = train_tokens + distinct_tokens + 1

    histograms = blocks.map(
        partial(_leave_one_out_histogram, denominator), "bin long, n long", given=counts
    )
    with shuffles_freed(docs.sparkSession):
        weights = _fit_trust(
            histograms.groupBy("bin").agg(F.sum("n").alias("n")).toArrow(), order
        )
    scores = blocks.map(
        partial(_score_block, denominator, weights), _SCORES_SCHEMA, given=counts
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"perplexity": perplexity, "train_tokens": lit(train_tokens).cast("long")}
    )


class _BlockTokens:
    """The hashed tokens of a block. An end-of-text token also precedes each text, as the history of its first token."""

    def __init__(self, docs: pa.RecordBatch) -> None:
        words = split_on_whitespace(pc.ascii_lower(docs["text"]))
        self.hashes = np.insert(
            words.hashes(), np.repeat(words.offsets, 2)[1:-1], HASH_BASE
        )
        self.offsets = words.offsets + 2 * np.arange(len(docs) + 1)
        self.depths = concat_ranges(0, np.diff(self.offsets))
        self.trained_on = np.repeat(
            np.array(docs["training"]), np.diff(self.offsets)
        ) & (self.depths > 0)

    def ngrams(self, length: int) -> tuple[np.ndarray, HashGroups]:
        """Return the end positions and hash groups of all n-grams of the given length."""
        ends = np.flatnonzero(self.depths >= length - 1)
        return ends, group_hashes(
            rolling_hashes(self.hashes, length)[ends - length + 1]
        )

    def numbered(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID of the n-gram ending at each position, if any, and one end position per distinct n-gram."""
        ends, ngram_groups = self.ngrams(length)
        ngram_ids = np.zeros(len(self.hashes), np.int64)
        ngram_ids[ends] = ngram_groups.numbers()
        return ngram_ids, ends[ngram_groups.first_places()]


def _count(length: int, docs: pa.RecordBatch) -> HashAggregates:
    tokens = _BlockTokens(docs)
    ends, ngram_groups = tokens.ngrams(length)
    return HashAggregates(
        ngram_groups.keys,
        ngram_groups.reduce(np.add, tokens.trained_on[ends].astype(np.int64)),
    )


def _count_unigrams(docs: pa.RecordBatch) -> HashAggregates:
    """Count unigrams, adding a column of ones that sums to the number of blocks containing each token."""
    keys, counts = _count(1, docs)
    return HashAggregates(keys, np.column_stack([counts, np.ones_like(counts)]))


def _vocabulary_size(unigrams: DataFrame) -> tuple[int, int]:
    """Return the total and distinct training token counts. A token found in k blocks appears k times in `unigrams`."""

    def aggregate_by_block_count(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, block_counts = decompress_values(batch["values"]).reshape(-1, 2).T
            known_tokens = pa.table(
                {"spread": block_counts[counts > 0], "n": counts[counts > 0]}
            )
            yield from known_tokens.group_by("spread").aggregate(
                [("n", "sum"), ("n", "count")]
            ).to_batches()

    grouped = unigrams.mapInArrow(
        aggregate_by_block_count, "spread long, n_sum long, n_count long"
    ).groupBy("spread")
    deduplicated = grouped.agg(
        *[
            expr(f"sum({name}::decimal(28)) div spread AS {name}")
            for name in ("n_sum", "n_count")
        ]
    )
    total_tokens, distinct_tokens = deduplicated.agg(
        F.sum("n_sum"), F.sum("n_count")
    ).first()
    return total_tokens or 0, distinct_tokens or 0


def _magnitude_bucket(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _leave_one_out_histogram(
    denominator: int, docs: pa.RecordBatch, unigrams: np.ndarray, *longer: np.ndarray
) -> dict:
    """Build a histogram of training tokens by history length, history count magnitude and likelihood gain.

    Each token's own occurrence is subtracted from the counts. Lower orders use a provisional interpolation weight of
    0.5, so a single pass covers all lengths.
    """
    tokens = _BlockTokens(docs)
    histogram = np.zeros(
        (len(longer) + 1, _NUM_MAGNITUDE_BUCKETS * len(_GAIN_BINS)), np.int64
    )
    lower_order_counts = unigrams[::2][tokens.numbered(1)[0]]
    probs = lower_order_counts / denominator
    for length, totals in enumerate(longer, start=2):
        counts = np.append(totals, 0)[tokens.numbered(length)[0]]
        positions = np.flatnonzero(tokens.trained_on & (tokens.depths >= length - 1))
        positions = positions[lower_order_counts[positions - 1] > 1]
        history_counts = lower_order_counts[positions - 1] - 1
        frequencies = (counts[positions] - 1) / history_counts
        gain_bins = (
            np.searchsorted(
                _GAIN_BINS, frequencies / probs[positions] * np.sqrt(2), "right"
            )
            - 1
        )
        histogram[length - 2] = np.bincount(
            _magnitude_bucket(history_counts) * len(_GAIN_BINS) + gain_bins,
            minlength=histogram.shape[1],
        )
        probs[positions] = (probs[positions] + frequencies) / 2
        lower_order_counts = counts
    bins = np.flatnonzero(histogram)
    return {"bin": bins, "n": histogram.ravel()[bins]}


def _fit_trust(bin_counts: pa.Table, order: int) -> np.ndarray:
    """Fit interpolation weights by history length and count magnitude, maximizing the leave-one-out likelihood."""
    histogram = np.zeros((order, _NUM_MAGNITUDE_BUCKETS, len(_GAIN_BINS)))
    histogram.put(bin_counts["bin"].to_numpy(), bin_counts["n"].to_numpy())
    log_likelihoods = histogram @ np.log(
        1
        - _INTERPOLATION_WEIGHT_GRID
        + _GAIN_BINS[:, None] * _INTERPOLATION_WEIGHT_GRID
    )
    return _INTERPOLATION_WEIGHT_GRID[log_likelihoods.argmax(axis=2)]


def _score_block(
    denominator: int,
    trust: np.ndarray,
    docs: pa.RecordBatch,
    unigrams: np.ndarray,
    *longer: np.ndarray,
) -> dict:
    tokens = _BlockTokens(docs)
    ngrams_by_order = []
    lower_order_ids = np.zeros(len(tokens.hashes), np.int64)
    for length, counts in enumerate([unigrams[::2], *longer], start=1):
        ngram_ids, ends = tokens.numbered(length)
        if length == 1:
            word_ids = ngram_ids
        weights = trust[length - 1][_magnitude_bucket(counts)]
        ngrams_by_order.append(
            Ngrams(
                word_ids[ends],
                lower_order_ids[ends - 1],
                lower_order_ids[ends],
                counts,
                weights,
            )
        )
        lower_order_ids = ngram_ids

    is_scored = tokens.depths > 0
    word_counts = ngrams_by_order[0].counts[word_ids]
    return {
        "doc_id": docs["doc_id"],
        "training": docs["training"],
        "n_tokens": np.diff(tokens.offsets) - 1,
        "n_known": segment_sums(is_scored & (word_counts > 0), tokens.offsets),
        "unigram_score": np.bincount(
            offsets_to_segment_ids(tokens.offsets),
            is_scored * np.log10((word_counts + 1) / denominator),
        ),
        "score": BackoffAutomaton(ngrams_by_order, denominator).score(
            word_ids, tokens.offsets
        ),
    }
