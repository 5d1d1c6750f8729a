"""Test the block-max index against brute force and toxicity scores against held-out labels."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perilgrid.llm import jobs, toxicity
from perilgrid.llm.block_max import BlockMaxIndex
from perilgrid.llm.tfidf import STEM_LENGTHS, count_terms, fit_tfidf
from tests.compare import assert_same_rows, sample_dir
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.rows import create_df, values

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up words used as placeholders for insults.
INSULTS = ["grobnak", "snurfle", "blorvish"]


@pytest.mark.parametrize("block_rows", [1, 8, 1_000])
def test_index_returns_exact_top_k_including_ties(block_rows):
    rng = np.random.default_rng(6)
    matrix = rng.integers(1, 4, (300, 25)) * (rng.random((300, 25)) < 0.15) / 4
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 25, block_rows)
    for k in (1, 5, 400):
        for _ in range(30):
            terms = np.unique(rng.integers(25, size=4))
            weights = rng.integers(1, 4, len(terms)) / 2
            scores = matrix[:, terms] @ weights
            expected_rows = [
                row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]
            ]
            actual_rows, actual_scores = index.nearest(terms, weights, k)
            assert (actual_rows.tolist(), actual_scores.tolist()) == (
                expected_rows,
                scores[expected_rows].tolist(),
            )


def test_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    weights = np.linspace(0.1, 1, 6_400)
    scored_blocks = []
    index = BlockMaxIndex(np.arange(6_400), np.zeros(6_400, int), weights, 1)
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    assert index.nearest(np.array([0]), np.ones(1), 2)[0].tolist() == [6_399, 6_398]
    assert len(scored_blocks) < 10


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aAÉé1\u0301山 \n\x00_,«\u00a0") | st.text("aAÉ "), max_size=4),
    st.sampled_from([None, [], ["a", "é1", "aaaa", "aaaa*", "aéaaa*", "山"]]),
)
def test_term_counts_match_brute_force(texts, vocabulary):
    expected, oov_counts = Counter(), [0] * len(texts)
    for row, text in enumerate(texts):
        normalized = "".join(
            c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower()
        )
        for word in normalized.split():
            forms = [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) >= n)]
            terms = [form for form in forms if vocabulary is None or form in vocabulary]
            expected.update((row, term) for term in terms)
            oov_counts[row] += not terms
    actual = count_terms(pa.array(texts, pa.string()), vocabulary)
    row_term_pairs = zip(actual.rows, actual.vocabulary.take(actual.terms).to_pylist())
    assert (dict(zip(row_term_pairs, actual.counts)), actual.other_words.tolist()) == (
        expected,
        oov_counts,
    )


def test_tfidf_vectors_are_l2_normalized_and_use_corpus_document_frequencies(spark):
    docs = create_documents_df(
        spark, [(1, "Cat, cat… CAT! dog"), (2, "cat walking"), (3, None)]
    )
    terms, weights, offsets = fit_tfidf(docs, ["cat", "walk*"]).vectors(
        pa.array(["cat «walked» cat one two three", ""])
    )
    raw_weights = (1 + np.log([2, 1, 4])) * (1 + np.log([4 / 3, 4 / 2, 4 / 4]))
    assert (terms.tolist(), offsets.tolist()) == ([0, 1, 2, 2], [0, 3, 4])
    assert weights == pytest.approx([*raw_weights / np.linalg.norm(raw_weights), 1])


def test_calibration_recovers_known_logistic_parameters():
    rng = np.random.default_rng(7)
    votes = rng.random(50_000)
    labels = rng.random(len(votes)) < 1 / (1 + np.exp(3 - 5 * votes))
    assert toxicity.calibrate(votes, labels.astype(int)) == pytest.approx(
        (5, -3), abs=0.15
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)

    def generate_toxic_text() -> str:
        return f"{generate_text(rng, 60)} {' '.join(rng.choices(INSULTS, k=3))}"

    duplicated_text = f"innocent bystanders {generate_toxic_text()}"
    texts = [
        generate_toxic_text() if n % 5 == 0 else generate_text(rng, 60)
        for n in range(300)
    ]
    texts += [f"{duplicated_text} own{n}" for n in range(100)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(len(texts))]
    labels += [(1, None), (None, 1), (777_777, 1), (5, 0), (9_000, 0), (9_010, 0)]
    docs = create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    return toxicity.fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))


def test_scores_include_toxic_examples_as_evidence(spark, model):
    toxic_text = f"{generate_text(random.Random(9), 50)} You SNURFLE, grobnaks!"
    docs = create_documents_df(spark, [(1, toxic_text), (2, "innocent bystanders")])
    toxic_row, benign_row = (
        toxicity.score_toxicity(docs, model).sort("doc_id").collect()
    )
    assert toxic_row.score > 0.9 and benign_row.score < 0.1
    assert [
        (int(example.example_id) % 5, example.toxic) for example in toxic_row.evidence
    ] == [(0, 1)] * 3


def test_padding_does_not_hide_insults(spark, model):
    padding = generate_text(random.Random(11), 3_000)
    docs = create_documents_df(
        spark, [(1, f"{padding} {' '.join(INSULTS)}"), (2, padding)]
    )
    assert values(toxicity.drop_toxic(docs, model), "doc_id") == [2]


def test_drops_only_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs = create_documents_df(spark, [(1, "blorvish grobnak"), *make_edge_case_rows()])
    assert_same_rows(
        toxicity.drop_toxic(docs, model), docs.where("doc_id IS DISTINCT FROM 1")
    )
    assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("label", [None, 0, 1])
def test_trains_with_zero_or_one_label(spark, label):
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    model = toxicity.fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, [(1, label)]))
    scores = values(toxicity.score_toxicity(docs, model), "score")
    assert [score >= 0.5 for score in scores] == [label == 1] * 2


def test_held_out_labels_are_predicted_and_scores_are_calibrated(spark):
    data_dir = sample_dir("sf0.1")
    scored = jobs.document_toxicity(spark, data_dir).where("held_out")
    results = scored.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert results.predicted[results.toxic == 1].mean() > 0.85
    assert results.predicted[results.toxic == 0].mean() < 0.01
    assert results.score.mean() == pytest.approx(results.toxic.mean(), abs=0.02)
