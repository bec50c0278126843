"""Test that model predictions survive a save/load round trip. The languages and toxic term are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from aneroid.llm import language, toxicity
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, toxic int"
ALPHABETS = {"aa": "aeklmn ", "öö": "öuрстz "}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [(-1 - i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    for doc_id in range(200):
        lang = rng.choice(list(ALPHABETS))
        toxic = int(rng.random() < 0.3)
        rows.append(
            (
                doc_id,
                "".join(rng.choices(ALPHABETS[lang], k=200)) + " krazzle" * toxic,
                lang,
                toxic,
            )
        )
    return make_corpus_df(spark, rows, DOCS_SCHEMA)


@pytest.mark.parametrize("learns", [True, False])
def test_toxicity_model_save_load_round_trip(spark, docs, tmp_path, learns):
    model = toxicity.train(docs, docs.filter(lit(learns)))
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = toxicity.load(spark, path)
    before, after = (
        collect_sorted_rows(docs.select("doc_id", m.score(col("text"))))
        for m in (model, loaded)
    )
    assert after == before
    assert any(score > toxicity.THRESHOLD for _, score in after) == learns
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)


@pytest.mark.parametrize("learns", [True, False])
def test_language_identifier_save_load_round_trip(spark, docs, tmp_path, learns):
    identifier = language.train(docs.filter(lit(learns)), order=3)
    path = str(tmp_path / "model")
    identifier.save(spark, path)
    predictions = collect_sorted_rows(language.load(spark, path).identify(docs))
    assert predictions == collect_sorted_rows(identifier.identify(docs))
    assert {row[1] for row in predictions} == {
        language.UNDETERMINED,
        *(ALPHABETS if learns else ()),
    }
