"""The stages on the given tables: columns stay, decisions take effect, nothing else goes."""

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_in_turn(spark, small_dir):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir))
        assert docs.dtypes == first.dtypes, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).toPandas()
    assert set(pieces.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert np.isin(pieces.groupby("sequence_id").length.sum(), 2 ** np.arange(13)).all()


def test_empty_documents(spark, small_dir):
    empty = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0
