"""Tests for saving and loading fitted text classifiers."""

import pytest

from cardloom.llm.learning import load_model, save_model
from cardloom.llm.quality_classifier import fit_quality, score_quality
from cardloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import make_corpus_from_texts, generate_text
from tests.support import rows_of


@pytest.mark.parametrize("labelled", [0, 40])
@pytest.mark.parametrize(
    "fit, score", [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, fit, score, labelled):
    # The offensive word is made up.
    docs = make_corpus_from_texts(
        spark, [generate_text(n, 30) + " grumblewort" * (n % 2) for n in range(40)]
    )
    model = fit(
        docs, spark.range(labelled).selectExpr("id AS doc_id", "id % 2 AS label")
    )
    path = str(tmp_path / "model.json")
    save_model(spark, model, path)
    assert rows_of(score(docs, load_model(spark, path))) == rows_of(score(docs, model))
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
