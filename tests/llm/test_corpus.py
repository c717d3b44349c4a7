"""Classifiers on labels that they have not seen, and the pipeline from end to end."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from monokey.llm import pu, quality, toxicity


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", 0.9), (quality.document_quality, "quality", 0.93)])
def test_held_out_ranking(spark, data_dir, job, label, least):
    """The chance that a labelled 1 scores above a labelled 0."""
    tables = f"{data_dir}/sf0.1"
    scored = job(spark, tables).filter("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    ones, zeros = (scored[scored[label] == k].score.to_numpy() for k in (1, 0))
    above = (ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2
    assert above > least


def test_prior_estimate():
    rng = np.random.default_rng(0)
    draw = lambda n, share: (rng.random((n, 6)) < np.where(rng.random((n, 1)) < share, 0.8, 0.1)).astype(np.float32)
    assert pu.estimate_prior(draw(2000, 1.0), draw(4000, 0.3)) == pytest.approx(0.3, abs=0.08)


def test_classifiers_without_labels(spark):
    """Without positives nothing counts as toxic; odd rows get a score."""
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some text"), (3, "some text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    toxic = toxicity.toxic_scores(docs, toxicity.learn_weights(docs, labels)).collect()
    shapes = quality.measured(docs)
    good = quality.quality_scores(shapes, quality.learn_shape(shapes, labels)).collect()
    assert len(toxic) == len(good) == 4 and all(r.score < 0.5 for r in toxic)
    nothing = quality.measured(docs.limit(0))
    assert quality.quality_scores(nothing, quality.learn_shape(nothing, labels)).count() == 0


def test_copies_of_a_toxic_text_hide_no_words(spark):
    """One long text's copies neither displace other toxic texts' words nor count as evidence of their own."""
    plain = lambda i: " ".join(f"plain{(i * k) % 97}" for k in range(1, 20))
    long = " ".join(f"long{k}" for k in range(700))
    # Made-up texts: "blarg" and "snork" stand for insults.
    texts = [plain(i) for i in range(1200)] + [f"{plain(i)} blarg snork" for i in range(60)] + [long] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = docs.filter("doc_id >= 1200").selectExpr("doc_id", "1 AS toxic")
    assert toxicity.learn_weights(docs, labels).keys() == {b"", b"blarg", b"snork"}


def test_sparse_rows_multiply_like_dense_ones():
    rng = np.random.default_rng(0)
    dense = (rng.random((9, 5)) < 0.4).astype(float)
    sparse = pu.Ones([np.flatnonzero(row) for row in dense], 5)
    for part in (slice(None), slice(1, None, 2), slice(0, 0)):
        few, same = pu.with_constant(sparse[part]), pu.with_constant(dense[part])
        right, left = rng.random(6), rng.random(len(same))
        assert few.shape == same.shape and np.allclose(few @ right, same @ right) and np.allclose(left @ few, left @ same)


def test_pipeline_stages(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    assert 0.7 * before < docs.count() < before
    assert corpus_pipeline.run(spark, tables).filter("ids is null or n_tokens * 4 != octet_length(ids)").isEmpty()
