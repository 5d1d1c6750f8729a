"""Toxicity scoring by k-nearest neighbours, with the nearest labelled examples as evidence.

A bounded sample of examples is indexed by TF-IDF and broadcast, so scoring needs no shuffle. Each
text's neighbours are found by exact cosine similarity and vote with inverse-distance weights. Platt
scaling, fitted on the examples' leave-one-out votes, converts the vote to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.llm.arrays import pack, offsets_to_row_indices, unpack
from perilgrid.llm.block_max import BlockMaxIndex
from perilgrid.llm.rows import sample_by_hash, text_or_empty
from perilgrid.llm.shingles import build_shingle_set
from perilgrid.llm.tasks import map_texts
from perilgrid.llm.tfidf import TfIdf, fit_tfidf, select_discriminative_terms
from perilgrid.scratch import materialize, temporary_table

# Sample and vocabulary limits, which bound the size of the collected and broadcast model.
MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000

NEIGHBOURS = 15
EVIDENCE_COUNT = 3
THRESHOLD = 0.5

# Added to each distance, so that an exact match doesn't get all the weight.
_SMOOTHING = 0.1

# Examples are near-duplicates if they share the two lowest shingle hashes of any band.
_BANDS, _SHINGLE_WORDS = 4, 5

_SCORES_SCHEMA = "score double, evidence array<struct<example_id: string, cosine: double, toxic: int>>"


@dataclass
class ToxicityModel:
    """A k-NN classifier over indexed examples, calibrated by ``slope`` and ``intercept``."""

    tfidf: TfIdf
    index: BlockMaxIndex
    example_ids: list[str]
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, texts: pa.Array) -> list:
        """Return each text's toxicity probability and its nearest examples."""
        vectors, inverse_indices = _deduplicate_vectors(*self.tfidf.vectors(texts))
        knn_results = [
            self.index.nearest(*vector, self.neighbours) for vector in vectors
        ]
        votes = np.array([self.vote(*nearest) for nearest in knn_results])
        scores = _logistic(self.slope * votes + self.intercept) * self.labels.any()
        evidence = [list(self._evidence(*nearest)) for nearest in knn_results]
        return [scores[inverse_indices], [evidence[i] for i in inverse_indices]]

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted fraction of toxic neighbours, or 0 if there are no neighbours."""
        weights = 1 / (1 - similarities + _SMOOTHING)
        return weights @ self.labels[rows] / weights.sum() if len(rows) else 0.0

    def _evidence(self, rows: np.ndarray, similarities: np.ndarray) -> Iterator[tuple]:
        for row, similarity in zip(rows[:EVIDENCE_COUNT], similarities.tolist()):
            yield self.example_ids[row], similarity, int(self.labels[row])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents that ``labels`` marks as ``toxic`` or not.

    Document frequencies are computed over all of ``docs``. Null and unmatched labels are ignored,
    and an id with conflicting labels is toxic. Near-duplicates count as one example, so a heavily
    duplicated text cannot bias its terms towards toxic. Without toxic examples, all scores are 0.
    """
    with temporary_table(_sample_examples(docs, labels, max_examples)) as sample:
        examples = _drop_near_duplicates(sample)
        tfidf = fit_tfidf(docs, select_discriminative_terms(examples, max_terms))

        def vectorise(texts: pa.Array) -> list:
            terms, weights, offsets = tfidf.vectors(texts)
            return [pack(terms, offsets), pack(weights, offsets)]

        vectors = map_texts(
            examples, vectorise, "terms binary, weights binary", ["id", "label"]
        )
        table = vectors.select(
            "row.*", "terms", "weights", F.xxhash64("row.id").alias("draw")
        )
        # Sorting makes examples with the same terms adjacent, which tightens the block-max bounds.
        table = table.toArrow().sort_by([("terms", "ascending"), ("draw", "ascending")])

    terms, offsets = unpack(table["terms"], np.int64)
    weights, _ = unpack(table["weights"], np.float64)
    index = BlockMaxIndex(
        offsets_to_row_indices(offsets), terms, weights, len(tfidf.terms) + 1
    )
    model = ToxicityModel(
        tfidf, index, table["id"].to_pylist(), table["label"].to_numpy(), neighbours
    )
    vectors, inverse_indices = _deduplicate_vectors(terms, weights, offsets)
    knn_results = [index.nearest(*vector, neighbours + 1) for vector in vectors]
    votes = []
    for held_out_row, (rows, similarities) in enumerate(
        knn_results[i] for i in inverse_indices
    ):
        neighbour_indices = np.flatnonzero(rows != held_out_row)[:neighbours]
        votes.append(
            model.vote(rows[neighbour_indices], similarities[neighbour_indices])
        )
    model.slope, model.intercept = calibrate(np.array(votes), model.labels)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and nearest examples as ``evidence``.

    Scores depend only on the text. Null or empty text scores like text with no discriminative term.
    """
    return _with_scores(docs, model, ["doc_id"]).select(
        "row.doc_id", "score", "evidence"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return (
        _with_scores(docs, model, docs.columns)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve from votes to labels and return its slope and intercept (Platt, 1999).

    Targets are smoothed with one pseudo-count per class, which keeps the coefficients finite.
    Uninformative or negatively correlated votes fall back to predicting the base rate.
    """
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    base_rate_coefs = np.array([0, np.log((n_toxic + 1) / (n_clean + 1))])
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(inputs @ coefs)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        coefs += np.clip(np.linalg.solve(hessian, inputs.T @ (targets - fitted)), -2, 2)
    return tuple((coefs if coefs[0] > 0 else base_rate_coefs).tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _with_scores(
    docs: DataFrame, model: ToxicityModel, passthrough_columns: list[str]
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: broadcast_model.value.score(texts),
        _SCORES_SCHEMA,
        passthrough_columns,
    )


def _deduplicate_vectors(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return the distinct vectors and each row's index into them, to avoid repeated searches."""
    seen, vectors, inverse_indices = {}, [], []
    for start, end in pairwise(offsets.tolist()):
        vector = (terms[start:end], weights[start:end])
        inverse_indices.append(
            seen.setdefault(b"".join(part.tobytes() for part in vector), len(seen))
        )
        if inverse_indices[-1] == len(vectors):
            vectors.append(vector)
    return vectors, inverse_indices


def _sample_examples(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of ``id``, ``label`` and ``text``, shuffling only sampled text."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = F.broadcast(
        sample_by_hash(matched_labels, size, matched_labels.count())
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    by_id = texts.groupBy(F.col("doc_id").cast("string").alias("id"), "label")
    return by_id.agg(F.make_valid_utf8(F.max("text")).alias("text"))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate examples that share a label and a shingle band, keeping the lowest id."""

    def compute_bands(text: bytes) -> list[bytes]:
        shingles = build_shingle_set(text, _SHINGLE_WORDS)
        min_hashes = (shingles[shingles % _BANDS == band][:2] for band in range(_BANDS))
        return [pair.tobytes() for pair in min_hashes if len(pair) == 2]

    def compute_batch_bands(texts: pa.Array) -> list:
        return [[compute_bands(text) for text in texts.cast(pa.binary()).to_pylist()]]

    banded = map_texts(
        sample, compute_batch_bands, "bands array<binary>", ["id", "label"]
    )
    min_id = F.min("id").over(Window.partitionBy("band", "label"))
    exploded = banded.select("row.*", F.explode("bands").alias("band")).withColumn(
        "first", min_id
    )
    duplicate_ids = materialize(
        exploded.filter(F.col("id") != F.col("first")).select("id")
    )
    return sample.join(F.broadcast(duplicate_ids), "id", "left_anti")
