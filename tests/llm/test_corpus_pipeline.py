"""The stages from raw documents to sequences, each on what the one before it kept.  All texts are made up."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_keep_an_empty_table_empty(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
