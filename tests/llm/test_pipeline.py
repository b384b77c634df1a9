"""The corpus pipeline on odd rows, stage by stage."""

import os

import pytest

import corpus_pipeline
from ledgerlake.llm import source_mixing
from tests.llm.rows import DOCUMENTS, documents, odd_texts, prose


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_and_clean_documents(spark, tmp_path, empty):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    clean = [" ".join(prose(s, 80, 10**6)) for s in range(30)]
    docs = spark.createDataFrame([], DOCUMENTS) if empty else documents(spark, clean + [clean[3]] + odd_texts())
    left = docs
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, str(tmp_path)).write.parquet(str(tmp_path / name))
        left = spark.read.parquet(str(tmp_path / name))
        if i < 4:
            assert left.columns == docs.columns, name
            if not empty:
                assert set(range(1, 31)) <= {r.doc_id for r in left.select("doc_id").collect()}, name
    assert left.isEmpty() == empty
    if not empty:
        assert 31 not in {r.doc_id for r in left.collect()}


def test_sequences_keep_the_place_of_their_document_in_the_mix(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, [" ".join(prose(s, 80)) for s in range(20)] + odd_texts())
    places = source_mixing.mix_sources(docs, source_mixing.tempered_shares(docs)).collect()
    # Stored in another order than the mix.
    docs.orderBy("text").write.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.packed(spark, spark.read.parquet(str(tmp_path / "docs")), str(tmp_path)).collect()
    assert {(r.doc_id, r.slot, r.start_char) for r in found} == {(r.doc_id, r.slot, r.start_char) for r in places}


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    a, b, c = (" ".join(prose(s, 80, 10**6)) for s in range(3))
    rows = [(1, a), (1, a), (None, a), (2, a), (None, b), (None, b), (1, c)]
    left = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (None, b), (1, c)], key=str)
