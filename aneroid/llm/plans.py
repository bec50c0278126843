"""Entry points of the form `plan(spark, data_dir)` that run each operator with its production settings.

`data_dir` contains the `documents`, `labels`, `benchmark` and `embeddings` tables, each as `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from aneroid.llm import (
    decontamination,
    jaccard,
    language,
    lm_scoring,
    mixing,
    neighbours,
    substrings,
    token_counts,
    token_shards,
    toxicity,
)
from aneroid.llm.sampling import in_fold
from aneroid.llm.tokenizer import read_vocabulary
from aneroid.scratch import output_folder

# One fold of the documents is held out from training so the models can be evaluated on it.
HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7

QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score and a rejection flag for poor fits."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(HELD_OUT_FOLD, CLASSIFIER_FOLDS)
    predictions = (
        language.train(docs.filter(~held_out))
        .identify(docs)
        .withColumnRenamed("language", "lang_pred")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the filtering threshold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(HELD_OUT_FOLD, CLASSIFIER_FOLDS)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, along with the tokens retained by a context window of each length."""
    lengths = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    )
    return token_counts.length_histogram(lengths)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and return word counts and a digest of the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model of the corpus and under a unigram baseline."""
    held_out = in_fold(HELD_OUT_FOLD, LANGUAGE_MODEL_FOLDS)
    scores = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), training=~held_out
    )
    return scores.withColumns(
        {"held_out": ~col("training"), "base_score": col("unigram_score")}
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(docs, overlaps)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, including repeats."""
    doc_sizes = mixing.count_words(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = mixing.with_copies(doc_sizes, plan_standard_mix(doc_sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NUM_NEIGHBOURS)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return a summary of the stored tokens for each document."""
    return write_and_verify_shards(read_table(spark, data_dir, "documents"))


def plan_standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix with round-robin source weights 5, 2 and 1, a budget of 150% of all words, and at most two epochs."""
    sources = mixing.with_round_robin_weights(
        mixing.sum_sizes_by_source(doc_sizes), MIX_WEIGHTS
    )
    return mixing.plan_mix(
        doc_sizes, mixing.with_targets(sources, MIX_SHARE, MIX_MAX_EPOCHS)
    )


def write_and_verify_shards(docs: DataFrame) -> DataFrame:
    """Write token shards to a new output directory, and read back each document's offset, length and checksum."""
    store = token_shards.write_tokens(
        docs, output_folder(docs.sparkSession, "tokens"), read_vocabulary()
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


PLANS = {
    plan.__name__: plan
    for plan in (
        document_languages,
        toxicity_scores,
        token_length_histogram,
        repeated_passages,
        near_duplicates,
        language_model_scores,
        benchmark_contamination,
        source_mix,
        nearest_embeddings,
        stored_token_ids,
    )
}
