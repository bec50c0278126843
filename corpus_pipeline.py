"""Convert raw documents into token shards for training.

    spark-submit --conf spark.aneroid.outputDir=OUTPUT corpus_pipeline.py TABLES

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of input tables, and processes the full output of
the previous stage. All but the last preserve their input columns. Null, empty and very long texts, duplicate rows and
empty tables are handled as documented by each stage's operator.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from aneroid.llm import decontamination, jaccard, mixing, plans, toxicity
from aneroid.llm.blocks import shuffles_freed
from aneroid.scratch import scratch_folder, scratch_scope
from aneroid.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on labelled data. Without labels, nothing is dropped."""
    training_docs, labels = (
        plans.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    with scratch_scope():
        model = toxicity.train(training_docs, labels)
    return model.drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Blank texts are not deduplicated."""
    path = scratch_folder(spark, "groups")
    with scratch_scope():
        groups = _write_and_reload(jaccard.find_near_duplicate_groups(docs), path)
    return jaccard.drop_near_duplicates(docs, groups)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    overlaps = decontamination.find_benchmark_overlaps(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix. A document sampled twice yields two rows with the same id."""
    return mixing.apply_mix_plan(
        docs, plans.plan_standard_mix(mixing.count_words(docs))
    )


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row's token ids to shards and return a per-row summary of the written data."""
    return plans.write_and_verify_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage and then freeing its intermediate data."""
    docs = plans.read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        path = scratch_folder(spark, name)
        with scratch_scope():
            docs = _write_and_reload(stage(spark, docs, sf_dir), path)
    return _write_and_reload(
        last_stage(spark, docs, sf_dir), scratch_folder(spark, last_name)
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path, mode="append", compression="zstd")
    return df.sparkSession.read.parquet(path)


if __name__ == "__main__":
    written = run(build_session("corpus-pipeline"), sys.argv[1])
    written.selectExpr("count(*) AS n_docs", "sum(n_tokens) AS n_tokens").show()
