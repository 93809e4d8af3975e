"""Tests for the toxicity classifier: gradients, held-out accuracy and edge-case inputs."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm.queries import toxicity_scores
from streamtally.llm.recurrent import ForwardPass, init_weights
from streamtally.llm.toxicity import (
    drop_toxic,
    sample_labelled_documents,
    score_toxicity,
    train_toxicity,
)
from streamtally.llm.toxicity_model import ToxicityModel, TrainingConfig
from tests.compare import query_duckdb
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)
from tests.rows import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed: int) -> str:
    # The insults are synthetic: a few fixed words, plus many variants of one stem.
    rng = Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(2):
        insult = rng.choice(["zorp", "Blergh!", f"grobb{generate_text(seed + 9, 1)}"])
        words.insert(rng.randrange(80), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (n, generate_text(n, 80) if n % 4 else insulting(n)) for n in range(100, 500)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 0),
        (4, 0),
        (5, 1),
        (100, 0),
        (9999, 1),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    return train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    token_mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, token_mask, for_training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, inputs, token_mask).logits @ logit_grads
            values[index] += 1e-7
            after = ForwardPass(weights, inputs, token_mask).logits @ logit_grads
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_classifies_unseen_texts(model):
    seeds = range(1000, 1200)
    toxic_scores, _ = model.score(pa.array(map(insulting, seeds)))
    clean_scores, _ = model.score(pa.array(generate_text(seed, 80) for seed in seeds))
    assert np.mean(toxic_scores >= 0.5) > 0.97 and np.mean(clean_scores >= 0.5) < 0.02


def test_detects_insult_at_any_position_in_long_text(model):
    words = generate_text(1, 3000).split()
    positions = [0, 23, 24, 31, 32, 1500, 2999, 3000]
    texts = (
        " ".join([*words[:pos], "GROBBNEW zorp", *words[pos:]]) for pos in positions
    )
    scores, starts = model.score(pa.array(texts))
    assert min(scores) > 0.5 and all(abs(positions - starts) < 32)


def test_scores_rows_independently_and_drops_only_toxic_rows(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, insulting(7))])
    scored_rows = collect_sorted_rows(score_toxicity(docs, model), "text", "score")
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1
    for text, score in scored_rows:
        assert score == pytest.approx(
            model.score(pa.array([text or ""]))[0][0], rel=1e-3
        )
    assert collect_sorted_rows(drop_toxic(docs, model)) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(6, 0), (7, 0)]])
def test_training_without_toxic_examples_yields_low_scores(spark, labels):
    trained_model = train_toxicity(
        documents(spark, EDGE_CASE_ROWS), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert max(trained_model.score(pa.array(["", insulting(1)]))[0]) < 0.1


def test_fit_handles_blank_texts():
    config = TrainingConfig(steps_per_pass=2)
    trained_model = ToxicityModel.fit(
        pa.array(["", " "]), np.array([True, False]), np.ones(2), config
    )
    assert 0 < trained_model.score(pa.array(["any"]))[0][0] < 1


def test_training_sample_is_bounded_and_weighted(spark):
    docs = documents(spark, [(n, "x" * (10 if n % 4 else 100)) for n in range(400)])
    labels = spark.range(400).selectExpr("id AS doc_id", "id % 4 = 0 AS toxic")
    sample = sample_labelled_documents(
        docs, labels, sample_documents=30, sample_bytes=1000
    )
    assert collect_sorted_rows(sample.groupBy("is_toxic", "share").count()) == [
        (False, 10, 30),
        (True, 10, 10),
    ]


def test_held_out_accuracy_on_standard_corpus(spark, large_tables):
    labels = dict(query_duckdb(large_tables, "SELECT doc_id, toxic FROM labels"))
    scored_rows = collect_sorted_rows(
        toxicity_scores(spark, large_tables).where("held_out"), "doc_id", "score"
    )
    clean_scores, toxic_scores = (
        np.array([s for n, s in scored_rows if labels.get(n) == label])
        for label in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.93
    assert np.mean(toxic_scores >= 0.5) > 0.8 and np.mean(clean_scores >= 0.5) < 0.02
