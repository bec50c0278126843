"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language whose model has the lowest cross-entropy, in bits per character. Text is lowercased
and each run of non-letters is collapsed to one space. Some examples are held out from the counts, and excerpts of
several lengths from them calibrate the confidence score and the cross-entropy threshold for unknown languages.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    left,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    substr,
    when,
)

from aneroid.llm.arrays import (
    find,
    group_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)
from aneroid.llm.documents import batch_slices, select_id_and_text
from aneroid.llm.sampling import sampling_hash, sample_by_label
from aneroid.llm.words import HASH_BASE, rolling_hashes
from aneroid.scratch import materialize

UNDETERMINED = "und"

NGRAM_ORDER = 4
MAX_EXAMPLES = 8_000
MAX_NGRAMS = 1_000_000
FALSE_REJECTION_RATE = 0.01

_BATCH_BYTES = 2 << 20
_HOLDOUT_FOLDS = 5
_EXCERPT_LENGTHS = (8, 32, 128, 512)
_EXCERPTS_PER_LENGTH = 8
_INVERSE_TEMPERATURE_GRID = np.geomspace(0.01, 1, 41)

_MODEL_SCHEMA = (
    "languages array<string>, models array<struct<ngrams binary, shares binary, histories binary, backoffs binary>>, "
    "order long, alphabet_size long, sharpness double, limits array<array<double>>"
)
_MODEL_ARRAY_DTYPES = ("<u8", "<f8", "<u8", "<f8")


class CharacterModel(NamedTuple):
    """Sorted hashes of n-grams with their discounted probabilities (`shares`) and of histories with backoff weights."""

    ngrams: np.ndarray
    shares: np.ndarray
    histories: np.ndarray
    backoffs: np.ndarray

    def interpolate(
        self, ngrams: np.ndarray, histories: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(last character | history) for each n-gram, interpolated with `lower_order_probs`."""
        ngram_indices = find(self.ngrams, ngrams)
        history_indices = find(self.histories, histories)
        discounted_probs = np.where(ngram_indices >= 0, self.shares[ngram_indices], 0)
        return (
            discounted_probs
            + np.where(history_indices >= 0, self.backoffs[history_indices], 1)
            * lower_order_probs
        )


class LanguageIdentifier(NamedTuple):
    """A calibrated language classifier with one character model for each of the sorted `languages`.

    `sharpness` is the inverse temperature that scales log-likelihoods into calibrated probabilities. `limits` holds
    the maximum accepted cross-entropy for each language and excerpt length.
    """

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    order: int
    alphabet_size: int
    sharpness: float = 1.0
    limits: Sequence[np.ndarray] = ()

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, predicted `language`, its probability as `score`, `cross_entropy` and `rejected`.

        A text is rejected if its cross-entropy exceeds the threshold for the predicted language. Ties are broken by
        language name. Null texts, texts without letters, and all texts if no language was trained are rejected as
        `UNDETERMINED`, with score 0 and null cross-entropy. IDs pass through unchanged, including duplicates.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """

        @arrow_udf(
            "language string, score double, cross_entropy double, rejected boolean"
        )
        def predict_language(texts: pa.Array) -> pa.Array:
            return self._verdicts(texts)

        predictions = select_id_and_text(docs).select(
            "doc_id", predict_language(_normalize_text(col("text"))).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models and their calibration to a new single-row Parquet table, bounded in size by `max_ngrams`."""
        models = [tuple(array.tobytes() for array in model) for model in self.models]
        calibration = float(self.sharpness), [
            thresholds.tolist() for thresholds in self.limits
        ]
        row = list(self.languages), models, self.order, self.alphabet_size, *calibration
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return negative log-likelihoods in bits, with one row per normalized text and one column per model."""
        bits = np.zeros((len(texts), len(self.models)))
        for rows in batch_slices(texts, _BATCH_BYTES):
            lengths = pc.utf8_length(texts[rows]).to_numpy()
            char_hashes = _hash_characters(
                "".join(
                    " " * (self.order - 1) + text for text in texts[rows].to_pylist()
                )
            )
            starts = concat_ranges(
                lengths_to_offsets(lengths + self.order - 1)[:-1], lengths
            )
            ngram_groups = group_hashes(rolling_hashes(char_hashes, self.order)[starts])
            distinct_ngrams = char_hashes[
                starts[ngram_groups.first_places(), None] + np.arange(self.order)
            ]
            ngram_ids = ngram_groups.numbers()
            text_ids = offsets_to_segment_ids(lengths_to_offsets(lengths))
            for model_index, probs in enumerate(self._chances(distinct_ngrams)):
                bits[rows, model_index] = np.bincount(
                    text_ids, -np.log2(probs)[ngram_ids], len(lengths)
                )
        return bits

    def _chances(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return P(last character | history) for each model and n-gram. Shared suffixes are looked up only once."""
        if not ngrams.shape[1]:
            return [np.full(len(ngrams), 1 / self.alphabet_size)] * len(self.models)
        suffixes = group_hashes(_hash_rows(ngrams[:, 1:]))
        lower_order_probs = self._chances(ngrams[suffixes.first_places(), 1:])
        suffix_ids = suffixes.numbers()
        keys = _hash_rows(ngrams), _hash_rows(ngrams[:, :-1])
        return [
            model.interpolate(*keys, probs[suffix_ids])
            for model, probs in zip(self.models, lower_order_probs)
        ]

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(texts).to_numpy()
        predicted_ids = np.full(len(texts), len(self.models))
        scores = np.zeros(len(texts))
        entropies = np.zeros(len(texts))
        scorable = (lengths > 0) & bool(self.models)
        rejected = ~scorable
        if scorable.any():
            bits = self.bits(texts)[scorable]
            predicted_ids[scorable], entropies[scorable] = (
                bits.argmin(axis=1),
                bits.min(axis=1) / lengths[scorable],
            )
            scores[scorable] = _posteriors(bits, self.sharpness).max(axis=1)
        for language_id, thresholds in enumerate(self.limits):
            mask = predicted_ids == language_id
            rejected[mask] = entropies[mask] > np.interp(
                np.log(lengths[mask]), np.log(_EXCERPT_LENGTHS), thresholds
            )
        languages = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        columns = [languages, scores, pa.array(entropies, mask=~scorable), rejected]
        return pa.StructArray.from_arrays(
            columns, ["language", "score", "cross_entropy", "rejected"]
        )


def load(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load an identifier written by `LanguageIdentifier.save`."""
    saved = LanguageIdentifier(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())
    models = [
        CharacterModel(*map(np.frombuffer, model, _MODEL_ARRAY_DTYPES))
        for model in saved.models
    ]
    return saved._replace(models=models, limits=np.array(saved.limits))


def train(
    docs: DataFrame,
    *,
    order: int = NGRAM_ORDER,
    max_examples: int = MAX_EXAMPLES,
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on the full `text` and the `lang` of at most `max_examples` documents, sampled evenly by language.

    Rows with no ID, no language or no letters are ignored. The models are estimated from the `max_ngrams` most
    frequent n-grams, which bounds the data sent to each task. Thresholds are calibrated to reject held-out excerpts
    at `false_rejection_rate`; a language with too few examples to calibrate rejects nothing.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    examples = sample_by_label(docs, labels, max_examples).withColumn(
        "text", _normalize_text(col("text"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(sampling_hash(seed=2))
    )
    examples = examples.filter(col("text") != "").withColumn(
        "kept_back", row_number % _HOLDOUT_FOLDS == 0
    )
    examples = materialize(
        examples.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
        )
    )

    estimates = _kneser_ney(
        _ngram_counts(examples.filter("NOT kept_back"), order, max_ngrams), order
    ).toArrow()
    languages = sorted(estimates["label"].unique().to_pylist())
    models = [
        _build_character_model(estimates.filter(pc.field("label") == language), order)
        for language in languages
    ]
    alphabet = estimates.filter(pc.field("length") == 1)["gram"].unique()
    identifier = LanguageIdentifier(
        languages, models, order, alphabet_size=len(alphabet) + 1
    )
    return (
        _calibrate(identifier, examples.filter("kept_back"), false_rejection_rate)
        if languages
        else identifier
    )


def _normalize_text(text: Column) -> Column:
    """Return the lowercased words, each followed by a space, or an empty string if the text has no letters."""
    words = ltrim(regexp_replace(concat(lower(text), lit(" ")), r"[^\p{L}\p{M}]+", " "))
    return when(text.rlike(r"\p{L}"), words).otherwise("")


def _hash_characters(text: str) -> np.ndarray:
    return mix64(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64))


def _hash_rows(char_hashes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(char_hashes), np.uint64)
    for column in char_hashes.T:
        hashes = hashes * HASH_BASE + column
    return hashes


def _ngram_counts(examples: DataFrame, order: int, max_ngrams: int) -> DataFrame:
    padded = concat(lit(" " * (order - 1)), "text")
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))."))
    grouped = examples.select("label", explode(ngrams).alias("gram")).groupBy(
        "label", "gram"
    )
    return materialize(
        grouped.agg(F.count("*").alias("n"))
        .orderBy(desc("n"), "label", "gram")
        .limit(max_ngrams)
    )


def _kneser_ney(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Estimate the discounted probability (`share`) and history `backoff` weight for n-grams of every `length`.

    Lower orders use continuation counts: the number of distinct preceding characters. Each order's discount is
    n1 / (n1 + 2 n2), where n1 and n2 are the numbers of n-grams with counts 1 and 2. Both are incremented by one to
    keep the discount strictly between 0 and 1.
    """
    n, ngram = col("n"), col("gram")
    suffixes = F.array(*[right(ngram, lit(length + 1)) for length in range(order)])
    suffix_rows = ngram_counts.select("label", explode(suffixes).alias("gram"))
    continuations = (
        suffix_rows.filter(F.length(ngram) > 1)
        .distinct()
        .groupBy("label", substr(ngram, lit(2)).alias("gram"))
    )
    counts = ngram_counts.unionByName(
        continuations.agg(F.count("*").alias("n"))
    ).withColumn("length", F.length(ngram))

    length_window = Window.partitionBy("label", "length")
    n1, n2 = (count_if(n == count).over(length_window) + 1 for count in (1, 2))
    discounted = counts.withColumn("discount", n1 / (n1 + 2 * n2))
    history_window = Window.partitionBy(
        "label", "length", left(ngram, col("length") - 1)
    )
    total = F.sum(n).over(history_window)
    discounted_prob = (n - col("discount")) / total
    backoff = F.sum("discount").over(history_window) / total
    return discounted.select(
        "label",
        "length",
        ngram,
        discounted_prob.alias("share"),
        backoff.alias("backoff"),
    )


def _build_character_model(estimates: pa.Table, order: int) -> CharacterModel:
    # NUL hashes to 0, so left-padding with it leaves the hashes unchanged.
    padded = pc.utf8_lpad(estimates["gram"], order, "\0")
    char_hashes = _hash_characters("".join(padded.to_pylist())).reshape(-1, order)
    ngrams = group_hashes(_hash_rows(char_hashes))
    histories = group_hashes(_hash_rows(char_hashes[:, :-1]))
    discounted_probs = estimates["share"].to_numpy()[ngrams.first_places()]
    backoffs = estimates["backoff"].to_numpy()[histories.first_places()]
    return CharacterModel(ngrams.keys, discounted_probs, histories.keys, backoffs)


def _posteriors(bits: np.ndarray, inverse_temp: float) -> np.ndarray:
    odds = np.exp2(inverse_temp * (bits.min(axis=1, keepdims=True) - bits))
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrate(
    identifier: LanguageIdentifier, examples: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Fit the maximum-likelihood inverse temperature and conformal quantile thresholds on evenly spaced excerpts."""

    @arrow_udf("array<double>")
    def compute_bits(texts: pa.Array) -> pa.Array:
        return pa.array(identifier.bits(texts).tolist(), pa.list_(pa.float64()))

    size, text = col("size"), col("text")
    stride = greatest(size, ceil(F.length(text) / _EXCERPTS_PER_LENGTH).cast("int"))
    excerpts = (
        examples.filter(col("label").isin(identifier.languages))
        .withColumn("size", explode(lit(list(_EXCERPT_LENGTHS))))
        .filter(size <= F.length(text))
        .withColumn(
            "start", explode(sequence(lit(1), F.length(text) - size + 1, stride))
        )
        .select(
            "label", size, compute_bits(substr(text, col("start"), size)).alias("bits")
        )
        .toArrow()
    )
    label_ids = pc.index_in(
        excerpts["label"], pa.array(identifier.languages)
    ).to_numpy()
    sizes = excerpts["size"].to_numpy()
    bits = (
        pc.list_flatten(excerpts["bits"])
        .to_numpy()
        .reshape(-1, len(identifier.languages))
    )
    true_label_index = np.arange(len(label_ids)), label_ids

    def fit_threshold(language_id: int, length: int) -> float:
        entropies = (
            np.sort(
                bits[true_label_index][(label_ids == language_id) & (sizes == length)]
            )
            / length
        )
        tail_rank = int((len(entropies) + 1) * false_rejection_rate)
        return entropies[-tail_rank] if tail_rank else np.finfo(np.float32).max.item()

    log_likelihoods = [
        np.log(_posteriors(bits, inverse_temp)[true_label_index] + 1e-6).sum()
        for inverse_temp in _INVERSE_TEMPERATURE_GRID
    ]
    inverse_temp = (
        _INVERSE_TEMPERATURE_GRID[np.argmax(log_likelihoods)]
        if len(label_ids)
        else identifier.sharpness
    )
    thresholds = [
        [fit_threshold(i, length) for length in _EXCERPT_LENGTHS]
        for i in range(len(identifier.languages))
    ]
    return identifier._replace(sharpness=inverse_temp, limits=np.array(thresholds))
