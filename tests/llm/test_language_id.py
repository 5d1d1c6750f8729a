"""Gradient checks for the GRU and language identification tests on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from perilgrid.llm import jobs, language_id
from perilgrid.llm.gru import PAD, ByteGru
from perilgrid.llm.rows import in_fold
from tests.compare import sample_dir
from tests.llm.corpus import create_documents_df, make_edge_case_rows, sort_rows
from tests.rows import values

WINDOWS = np.array([[1, 2, 3], [2, 2, 1], [3, 1, PAD], [1, PAD, PAD]], np.int16)
LABELS = np.array([0, 2, 1])


def test_backpropagation_matches_finite_differences():
    network = ByteGru(classes=3, hidden=3, dtype=np.float64)

    def compute_loss() -> float:
        return -np.log(
            network.label(WINDOWS)[:, LABELS, np.arange(3)][WINDOWS != PAD]
        ).mean()

    for name, gradient in network.gradients(WINDOWS, LABELS).items():
        weights = network.weights[name]
        for index in np.ndindex(weights.shape):
            if name == "input" and index[1] % (PAD + 1) > 4:
                continue
            weights[index] += 1e-5
            loss_plus = compute_loss()
            weights[index] -= 2e-5
            assert gradient[index] == pytest.approx(
                (loss_plus - compute_loss()) / 2e-5, abs=1e-8
            )
            weights[index] += 1e-5


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru(classes=2, hidden=4)

    def predict_second_byte(*window: int) -> list[float]:
        return network.label(np.array(window, np.int16)[:, None])[1, :, 0].tolist()

    assert predict_second_byte(1, 2, 3) == pytest.approx(
        predict_second_byte(1, 2, 3, PAD, PAD)
    )
    assert (
        predict_second_byte(9, 2, 3)
        != predict_second_byte(1, 2, 3)
        != predict_second_byte(1, 2, 9)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return jobs.read_table(spark, sample_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return language_id.fit_language_model(corpus.filter(~in_fold(4, 2)), steps=150)


def test_identifies_language_of_held_out_documents(corpus, model):
    held_out = corpus.filter(in_fold(4, 2))
    predictions = language_id.identify_languages(held_out.drop("lang"), model).join(
        held_out, "doc_id"
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_mixed_language_document_gets_dominant_language_and_span_labels(
    spark, corpus, model
):
    def get_passage(lang: str) -> str:
        return (
            corpus.filter(f"lang = '{lang}' AND n_chars BETWEEN 900 AND 1500")
            .first()
            .text
        )

    english = get_passage("en")
    german = get_passage("de") * 4
    docs = create_documents_df(spark, [(1, english + german), (2, None)])
    assert values(language_id.identify_languages(docs, model), "lang_pred") == [
        "de",
        "und",
    ]

    spans, null_text_spans = (
        row.spans for row in language_id.language_spans(docs, model).collect()
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    boundary = len(english.encode())
    assert len(labels) == len((english + german).encode()) and null_text_spans == []
    assert labels[:boundary].count("en") > 0.8 * boundary
    assert labels[boundary:].count("de") > 0.8 * (len(labels) - boundary)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions = language_id.identify_languages(
        create_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert sort_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sort_rows(
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    )
    assert all(
        0 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )
    assert language_id.identify_languages(
        create_documents_df(spark, []), model
    ).isEmpty()


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("xx", ("xx", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, lang, expected):
    docs = create_documents_df(spark, [(1, "some words")]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs, steps=2)
    )
    assert values(predictions, "lang_pred", "score") == [expected]
