"""Tests for the toxicity classifier, using synthetic nonsense words as insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm.gru import ForwardPass, Weights
from hazecast.llm.toxicity import (
    ToxicityTrainingSettings,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from hazecast.llm.word_features import WordSequences
from hazecast.session import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    words,
)

INSULTS = ["zogwump", "zogwumpish", "grelvix", "grelvixer", "plonkquat"]


def insulting(count, seed, insults=INSULTS):
    rng = random.Random(seed)
    tokens = words(count, seed)
    for _ in range(3):
        tokens.insert(rng.randrange(count), rng.choice(insults))
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (insulting if n % 5 == 0 else prose)(20 + n % 150, n)) for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 0),
        (None, 1),
        (900, 1),
        (901, None),
    ]
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_labels_df(spark, labels),
    )


def test_classifies_unseen_texts(model):
    seeds = range(1000, 1100)
    assert (
        model.score(pa.array([insulting(100, seed) for seed in seeds])) >= 0.7
    ).all()
    assert (model.score(pa.array([prose(100, seed) for seed in seeds])) < 0.7).all()


def test_character_features_generalize_to_unseen_spellings(model):
    assert (
        model.score(pa.array([insulting(60, 1, ["ZOGWUMPERY", "ungrelvixed"])]))[0]
        >= 0.7
    )


def test_detects_toxic_passage_at_either_end_of_long_text(model):
    clean_text = prose(60_000, 7)
    toxic_passage = insulting(40, 8)
    scores = model.score(
        pa.array(
            [
                clean_text,
                f"{toxic_passage} {clean_text}",
                f"{clean_text} {toxic_passage}",
            ]
        )
    )
    assert scores[0] < 0.7 <= scores[1:].min()


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs = make_documents_df(
        spark,
        [*make_edge_case_rows(), (None, insulting(30, 1)), (904, insulting(30, 2))],
    )
    filtered_docs = drop_toxic(docs, model)
    assert filtered_docs.columns == docs.columns
    assert sort_rows(filtered_docs.select("doc_id", "text").collect()) == sort_rows(
        make_edge_case_rows()
    )
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []


def test_batch_scores_match_individual_scores(model):
    texts = [None, "zogwump", "", prose(50, 1), "grelvix " + prose(23, 2)]
    individual_scores = [
        model.score(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.score(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-5)


@pytest.mark.parametrize(
    "marks", [[], [(903, 1), (904, 1)]], ids=["no labels", "one label"]
)
def test_score_defaults_to_half_without_both_classes(spark, marks):
    docs = make_documents_df(spark, make_edge_case_rows())
    untrained_model = fit_toxicity(
        docs, make_labels_df(spark, marks), ToxicityTrainingSettings()
    )
    assert {
        row[0] for row in docs.select(toxicity_score(docs, untrained_model)).collect()
    } == {0.5}


def test_windows_overlap_and_attend_to_every_word_once():
    sequences = WordSequences(pa.array(["a b c d e f g", None, "b"]))
    windows, counts = sequences.windows(stride=3, margin=1)
    decoded = [
        "".join("abcdefg_"[word_id] for word_id in window) for window in windows.T
    ]
    assert (decoded, counts.tolist()) == (
        ["_abcd", "cdefg", "fg___", "_b___", "_____"],
        [3, 0, 1],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.7, array.shape) for array in Weights.draw(3, 2, rng))
    )
    windows = rng.standard_normal((6, 3, 4))
    d_logits = rng.standard_normal(4)
    d_weights, d_windows = ForwardPass(weights, windows, margin=1).gradients(d_logits)
    for array, gradient in zip((*weights, windows), (*d_weights, d_windows)):
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                array[index] += delta
                losses.append(ForwardPass(weights, windows, margin=1).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
