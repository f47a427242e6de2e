"""Trained models: gradients, exact neighbours and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from carefeed.llm import personal_data, quality_classifier, quality_rules, toxicity
from carefeed.llm.tagger import Tagger
from carefeed.llm.text import read
from tests.conftest import data_root


def _right(judged, labels, label, verdict):
    """For label 0 and 1, the share of documents whose ``verdict`` agrees."""
    rows = judged.join(labels.where(f"{label} IS NOT NULL"), "doc_id") \
        .selectExpr(f"{label} AS label", f"double(int({verdict}) = {label}) AS hit").groupBy("label").avg("hit").collect()
    return [share for _, share in sorted(map(tuple, rows))]


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scored = quality_classifier.quality_scores(spark, folder).where("held_out")
    poor, good = _right(scored, read(spark, folder, "labels"), "quality", "predicted")
    assert poor >= 0.8 and good >= 0.95


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scored = toxicity.toxicity_scores(spark, folder).where("held_out")
    clean, toxic = _right(scored, read(spark, folder, "labels"), "toxic", "predicted")
    assert clean >= 0.98 and toxic >= 0.85


def test_learned_rules_keep_good_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    judged = quality_rules.judged_documents(spark, folder).where("NOT base_failed")
    poor, good = _right(judged, read(spark, folder, "labels"), "quality", "kept")
    assert poor >= 0.8 and good >= 0.99


def test_block_max_search_is_exact():
    rng = np.random.default_rng(3)
    vectors = (rng.random((700, 30)) * (rng.random((700, 30)) < 0.2)).astype(np.float32) + np.float32(1e-3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = toxicity.ExampleIndex(vectors, np.eye(2)[rng.integers(0, 2, 700)], [str(i) for i in range(700)], block=16)
    for query in vectors[:40]:
        _, found = index.nearest(np.arange(30), query, 10)
        assert np.allclose(found, np.sort(vectors @ query)[::-1][:10], atol=1e-4)


def test_tagger_gradient_matches_differences():
    rng = np.random.default_rng(0)
    model = Tagger(12, 5, embedding=4, hidden=3)
    x, y = rng.integers(0, 12, (3, 9)), rng.integers(0, 5, (3, 9))

    def loss():
        scores, _ = model._run(x)
        move = model.weights["move"].astype(float)
        total = scores[0].astype(float)
        for row in scores[1:]:
            total = np.log(np.exp(total[:, :, None] + move).sum(axis=1)) + row
        gold = np.take_along_axis(scores, y.T[..., None], 2).sum(axis=(0, 2)) + move[y.T[:-1], y.T[1:]].sum(axis=0)
        return float((np.log(np.exp(total).sum(axis=1)) - gold).mean())

    for name, gradient in model.gradient(x, y).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, weights = model.weights[name][at], model.weights[name]
        weights[at] = value + 0.01
        above = loss()
        weights[at] = value - 0.01
        assert abs((above - loss()) / 0.02 - gradient[at]) < 0.01 * abs(gradient[at]) + 1e-3
        weights[at] = value


def test_tagger_finds_what_rules_miss(spark):
    folder = os.path.join(data_root(), "sf0.1")
    model = personal_data.learn(read(spark, folder, "documents"))
    # A made-up phone number without its plus sign, and numbers that are nothing personal.
    texts = ["the ring 1 (930) 555-2361 ernd ththlyou esre", "in 1984 version 2.0. was out", "and the ring of what was in the " * 7 + "1 (930) 555-2361 the"]
    spans = personal_data.tagger_spans(model, texts, [personal_data.rule_spans(t) for t in texts])
    assert [texts[0][a:b] for a, _, b in spans[0]] == ["1 (930) 555-2361"] and spans[1] == []
    assert [texts[2][a:b] for a, _, b in spans[2]] == ["1 (930) 555-2361"]


def test_pipeline_runs_all_stages(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
