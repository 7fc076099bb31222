"""Tests for toxicity scoring. The insults are synthetic test data."""

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import records, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tramlake.llm import queries
from tramlake.llm.noisy_or import Bags, NoisyOr
from tramlake.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["You utter grobnik", "What a grobnak", "Such grobnish talk"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def corpus_with_insults():
    insertions = [
        f" {INSULTS[doc_id % 3]}. " if doc_id % 4 == 0 else " " for doc_id in range(120)
    ]
    texts = [
        generate_text(doc_id, 45) + insertion + generate_text(-doc_id, 45)
        for doc_id, insertion in enumerate(insertions)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    return documents([*texts, None]), create_df(
        LABELS_SCHEMA, [*labels, (0, 0), (1, None), (None, 1), (120, 0), (999, 1)]
    )


@pytest.fixture(scope="module")
def model():
    return fit_toxicity(*corpus_with_insults())


def test_bag_probability_is_noisy_or_of_its_instances():
    model = NoisyOr(np.array([1.0, 2.5]), np.array([-2.0, 0.0]), np.array([-3.0]))
    bags = Bags(
        np.array([0, 1, 1]), np.array([0, 0, 1]), np.array([0, 0]), np.array([2, 0])
    )
    p_first, p_second, p_leak = 1 / (1 + np.exp([1, -1.5, 3]))
    assert model.chances(bags)[0] == pytest.approx(
        [1 - (1 - p_first) * (1 - p_second) * (1 - p_leak), p_leak]
    )


def test_learns_to_locate_toxic_sentences_from_document_labels(model):
    texts = [
        f"Ünï 🙂. {generate_text('a', num_words)}\n“GROBNIK” he said! {generate_text('b', 40)}"
        for num_words in (20, 30_000)
    ]
    scored = records(
        score_toxicity(documents([*texts, generate_text("c", 30_000)]), model).orderBy(
            "doc_id"
        )
    )
    assert [row["predicted"] for row in scored] == [1, 1, 0]
    flagged_sentences = [
        [row["text"][span["start"] : span["end"]] for span in row["offending"]]
        for row in scored
    ]
    assert flagged_sentences == [["“GROBNIK” he said"], ["“GROBNIK” he said"], []]


def test_edge_case_texts_score_at_base_rate(model):
    scored_df = score_toxicity(
        documents(EDGE_CASE_TEXTS, predicted=["old"] * len(EDGE_CASE_TEXTS)), model
    )
    ((predicted, score),) = set(rows(scored_df, "predicted", "score"))
    assert predicted == 0 and 0 < score < 0.1


def test_model_trained_on_bounded_sample_detects_toxicity():
    bounded_model = fit_toxicity(
        *corpus_with_insults(), max_labels=100, max_cues=5, max_cue_hits=40
    )
    assert len(bounded_model.cues) == 5
    assert rows(
        score_toxicity(
            documents([f"{generate_text(1, 90)} {INSULTS[0]}"]), bounded_model
        ),
        "predicted",
    ) == [(1,)]


def test_predicts_held_out_labels(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out = [
        row
        for row in records(queries.toxicity(spark, sample_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    toxic_scores, clean_scores = (
        [row["score"] for row in held_out if true_labels[row["doc_id"]] == label]
        for label in (1, 0)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.8
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.95
    )
