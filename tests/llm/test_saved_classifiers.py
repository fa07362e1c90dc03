from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import make_dataframe, random_text
from tests.support import assert_rows_equal, collect_rows
from tillstream.llm.quality import fit_quality_model, quality_score
from tillstream.llm.toxicity import fit_toxicity_model, toxicity_score


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, quality_score), (fit_toxicity_model, toxicity_score)],
)
def test_saved_classifier_preserves_scores_and_rejects_overwrite(
    spark, tmp_path, fit, score
):
    docs = make_dataframe(
        spark,
        [
            (doc_id, random_text(doc_id, 20) + " zork" * (doc_id % 2))
            for doc_id in range(20)
        ],
    )
    model = fit(
        docs,
        make_dataframe(
            spark, [(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(20)], "labels"
        ),
    )
    path = str(tmp_path / "model")
    model.save(spark, path)
    expected = collect_rows(docs.select("doc_id", score(model)))
    assert len({value for _, value in expected}) > 1
    assert_rows_equal(
        docs.select("doc_id", score(type(model).load(spark, path))), expected
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, path)
