"""Test the plans on sample tables and the pipeline on synthetic documents with injected defects."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from aneroid.llm import plans, sql
from aneroid.llm.__main__ import main
from aneroid.llm.tokenizer import read_vocabulary
from aneroid.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    random_words,
    split_words,
)
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_rows

SCHEMAS = {
    "documents": ", ".join(
        [
            "doc_id long",
            *(f"{name} string" for name in ("text", "source", *CONFLICTING_COLUMNS)),
        ]
    ),
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(data_dir, **rows) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), rows.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.mark.parametrize("plan", [plans.repeated_passages, plans.near_duplicates])
def test_plan_matches_reference_sql(spark, sample_dir, plan):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.execute(sql.get_statement(plan.__name__)).fetchall()
    result_df = plan(spark, sample_dir)
    assert result_df.columns == [column[0] for column in connection.description]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_language_identification_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth_df = plans.read_table(spark, sample_dir, "documents")
    held_out_df = plans.document_languages(spark, sample_dir).filter("held_out")
    predictions = collect_sorted_rows(
        held_out_df.join(ground_truth_df, "doc_id"), "lang_pred", "lang"
    )
    assert (
        sum(predicted == label for predicted, label in predictions)
        >= 0.98 * len(predictions)
        > 0
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = plans.read_table(spark, data_dir, "labels")
    predictions_df = (
        plans.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(collect_sorted_rows(predictions_df, "predicted", "toxic"))
    assert (
        confusion[1, 1] > 10 * confusion[1, 0] and confusion[1, 1] > 5 * confusion[0, 1]
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = plans.language_model_scores(spark, sample_dir).filter("held_out")
    base_score, score = held_out_df.selectExpr("sum(base_score)", "sum(score)").first()
    assert base_score < score < 0


def test_cli_writes_plan_output(sample_dir, spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aneroid.llm.__main__.build_session", lambda _: spark)
    main(["nearest_embeddings", sample_dir, str(tmp_path / "nearest")])
    queries = collect_sorted_rows(
        plans.read_table(spark, sample_dir, "embeddings").filter("vec_id % 50 = 0"),
        "vec_id",
    )
    actual = collect_sorted_rows(
        pq.read_table(tmp_path / "nearest"), "query_id", "rank"
    )
    assert actual == [
        (query_id, rank) for (query_id,) in queries for rank in range(1, 6)
    ]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    eval_words, *texts = (random_words(rng, 80, vocabulary=400) for _ in range(301))
    clean = [
        (i, " ".join(text), rng.choice(["a", "b", None]))
        for i, text in enumerate(texts[:240])
    ]
    clean += [
        (500 + i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS) if text != "ONE"
    ]
    clean.append((None, "no id", "a"))
    # A nonsense word stands in for a toxic term.
    toxic = [
        (1_000 + i, " ".join([*text, "krazzle"]), "a")
        for i, text in enumerate(texts[240:])
    ]
    duplicates = [
        clean[0],
        (2_000, *clean[1][1:]),
        (2_001, clean[2][1] + " and more", "b"),
    ]
    contaminated = [
        (
            3_000,
            " ".join(
                [
                    *eval_words[40:],
                    *random_words(rng, 200, vocabulary=400),
                    *eval_words[:40],
                ]
            ),
            "a",
        )
    ]
    labels = [(row[0], 0) for row in clean[:200]] + [(row[0], 1) for row in toxic[:40]]
    documents = clean + toxic + duplicates + contaminated
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, " ".join(eval_words))],
    )

    docs_df = plans.read_table(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        outputs.append(
            Counter(collect_sorted_rows(docs_df, "doc_id", "text", "source"))
        )
    assert outputs[:3] == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]

    mixture = [row for row in clean for _ in range(outputs[3][row])]
    n_clean_words, n_mixture_words = (
        sum(len(split_words(row[1])) for row in rows) for rows in (clean, mixture)
    )
    assert max(outputs[3].values()) == 2 and n_mixture_words == pytest.approx(
        1.5 * n_clean_words, rel=0.05
    )

    hf_tokenizer = Tokenizer.from_str(read_vocabulary())
    token_ids = [
        np.array(
            [*hf_tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for row in mixture
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(mixture, starts, token_ids)
    ]
    assert_same_rows(
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir)), expected
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
