import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import language_model
from cardrisk.llm.language_model import FREQUENT, HIDDEN, Model, score_documents


def test_probabilities_sum_to_one():
    model = Model.start()
    states = np.random.default_rng(1).normal(size=(1, HIDDEN)).astype(np.float32)
    every = np.arange(FREQUENT + 1)
    found = model.outputs(np.repeat(states, len(every), 0), every)[0]
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-3)


def test_gradients():
    rng = np.random.default_rng(2)
    model = Model({k: v.astype(np.float64) * 3 for k, v in Model.start().weights.items()})
    inputs, targets = rng.integers(0, FREQUENT + 1, (2, 5, 3))
    begins = np.zeros((5, 3), bool)
    begins[2, 1] = True
    state = rng.normal(size=(3, HIDDEN))
    loss = lambda m: -m.outputs(language_model._after(m.forward(inputs, begins, state)), targets.ravel())[0].mean()
    squares = {k: np.zeros_like(v) for k, v in model.weights.items()}
    trained = Model({k: v.copy() for k, v in model.weights.items()})
    trained.learn(inputs, targets, begins, state, squares)
    for name, value in model.weights.items():
        at = np.unravel_index(np.argmax(squares[name]), value.shape)
        old = value[at]
        value[at] = old + 1e-5
        up = loss(model)
        value[at] = old - 1e-5
        slope = (up - loss(model)) / 2e-5 * inputs.size / (language_model.WINDOW * language_model.LANES)
        value[at] = old
        assert squares[name][at] == pytest.approx(slope ** 2, rel=1e-3), name


def test_scores_beat_single_words_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 30)
    rng = random.Random(1)
    speech = [[f"w{lang}x{k}" for k in range(40)] for lang in range(3)]
    rows = [(0, None), (1, ""), (2, "Never seen"), (2, "Never seen")]
    for i in range(3, 6000):
        words = rng.choice(speech)
        rows.append((i, " ".join(rng.choice(words) for _ in range(rng.randint(60, 140)))))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = score_documents(df, F.col("doc_id") % 7 == 2).collect()
    assert len(got) == len(rows)
    split = lambda t: [w for w in re.split("[\x20\x09-\x0D]+", (t or "").lower()) if w] + [None]
    counts = Counter(w for i, t in rows if i % 7 != 2 for w in split(t))
    total, texts = sum(counts.values()), dict(rows)
    for r in got:
        words = split(texts[r.id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.id % 7 == 2, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(base)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(df, F.lit(False)).count() == 0
