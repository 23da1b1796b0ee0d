"""Toxicity scores: held-out accuracy on the labelled sample, and odd texts.  The insults here are made up for the test."""

import numpy as np

from wxverify.llm import toxicity


def test_held_out_accuracy(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels")]
    rows = toxicity.held_out_toxicity(*tables).join(tables[1], "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    others = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.9
    assert np.mean(others) < 0.03


def test_odd_rows(spark):
    rude, kind = "You are a worthless idiot and a pathetic clown.", "The weather will be fine tomorrow."
    texts = [None, "", "123 !!", kind, rude, rude, kind * 20_000] + [f"{kind} {i}" for i in range(60)] + [f"{rude} {i}" for i in range(20)]
    docs = spark.createDataFrame([(i % 80, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, mask int")
    labels = spark.createDataFrame([(i, None, None) for i in range(5)], "doc_id long, quality int, toxic int")
    rows = toxicity.held_out_toxicity(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    score = {t: toxicity_of for t, toxicity_of in zip(texts, (r.score for r in rows))}
    assert score[rude] > 0.5 > score[kind]
    assert toxicity.held_out_toxicity(docs.limit(0), labels).count() == 0


def test_relatives_count_once():
    """Two voters that always agree tell no more than one of them."""
    rng = np.random.default_rng(1)
    toxic = rng.random(20_000) < 0.2
    a, b, c = ((rng.random(len(toxic)) < np.where(toxic, 0.7, 0.1)) for _ in range(3))
    masks = a + 2 * a + 4 * b + 8 * c
    patterns, counts = np.unique(masks, return_counts=True)
    model = toxicity.fit_votes(patterns, np.full(len(patterns), -1), counts.astype(float))
    twins, others = model.posterior(np.array([3, 12]))
    assert twins < others
