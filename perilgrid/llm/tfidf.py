"""TF-IDF vectors with supervised vocabulary selection.

Terms are lowercased words and their truncated stems. Over the full vocabulary, cosine similarity
mostly reflects topic and is barely affected by a few insults. The vocabulary is therefore selected
by a likelihood-ratio test (Dunning, 1993), as is usual for nearest-neighbour text classification.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.llm.rows import text_or_empty
from perilgrid.llm.tasks import Batches, map_batches, slice_batches
from perilgrid.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)

# A selected term must be at least this many times as common in positive as in negative examples.
MIN_LIFT = 10

# Expected number of terms that pass the significance test by chance.
EXPECTED_FALSE_POSITIVES = 1.0

# Byte translation table that lowercases ASCII letters and maps ASCII separators to spaces.
_ASCII_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class TermCounts(NamedTuple):
    """Sparse term frequencies per text, sorted by text and term."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array
    other_words: np.ndarray


@dataclass
class TfIdf:
    """A vocabulary with its inverse document frequencies.

    Out-of-vocabulary (OOV) words map to one extra, final term. It is counted at least once in every
    text, so its ``idf`` is 1 and texts with no other term are each other's nearest neighbours. It
    outweighs a single incidental match, but grows too slowly for benign padding to mask several.
    """

    terms: list[str]
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised ``(1 + ln tf) * idf`` vectors as CSR (indices, weights, offsets)."""
        tf = count_terms(texts, self.terms)
        text_indices = np.arange(len(texts))
        ends = np.searchsorted(tf.rows, text_indices, side="right")
        term_weights = (1 + np.log(tf.counts)) * self.idf[tf.terms]
        weights = np.insert(term_weights, ends, 1 + np.log1p(tf.other_words))
        rows = np.insert(tf.rows, ends, text_indices)
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        offsets = np.concatenate([[0], ends + text_indices + 1])
        return np.insert(tf.terms, ends, len(self.terms)), weights, offsets


def count_terms(texts: pa.Array, terms: list[str] | None = None) -> TermCounts:
    """Count ``terms`` (default: all) per text. Each distinct word is stemmed and looked up once."""
    words = _split_words(texts)
    encoded = words.flatten().dictionary_encode()
    distinct = pc.utf8_lower(encoded.dictionary)
    lengths = pc.utf8_length(distinct).to_numpy()
    rows = pc.list_parent_indices(words).to_numpy()
    codes = encoded.indices.to_numpy()
    n_words = np.bincount(rows[(lengths > 0)[codes]], minlength=len(texts))
    if terms is not None:
        # Prefilter: a word or its stem can only match a term that has the same prefix.
        term_prefixes = pa.array(
            [term[: min(STEM_LENGTHS)] for term in terms], pa.string()
        )
        word_prefixes = pc.utf8_slice_codeunits(distinct, 0, min(STEM_LENGTHS))
        is_candidate = np.asarray(pc.is_in(word_prefixes, term_prefixes))
        distinct = distinct.filter(is_candidate)
        lengths = lengths[is_candidate]
        mask = is_candidate[codes]
        rows = rows[mask]
        codes = (np.cumsum(is_candidate) - 1)[codes[mask]]

    forms = [pc.if_else(lengths > 0, distinct, None)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(distinct, stem_length, 2**31, "*")
        forms.append(pc.if_else(lengths >= stem_length, stems, None))
    forms = pa.concat_arrays(forms)
    vocabulary = (
        forms.unique().drop_null() if terms is None else pa.array(terms, pa.string())
    )
    term_lookup = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
    term_lookup = term_lookup.reshape(1 + len(STEM_LENGTHS), len(distinct))

    has_term = (term_lookup >= 0).any(axis=0)[codes]
    stride = max(1, len(vocabulary))
    term_ids = term_lookup.take(codes[has_term], axis=1)
    keys, counts = np.unique(
        (rows[has_term] * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    oov_counts = n_words - np.bincount(rows[has_term], minlength=len(texts))
    return TermCounts(*np.divmod(keys, stride), counts, vocabulary, oov_counts)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenise texts into runs of letters, marks and digits. Either end may have an empty token.

    A byte table replaces ASCII separators first, so the regex only handles the rare non-ASCII ones.
    """
    normalised = [
        text.translate(_ASCII_NORMALISATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalised, pa.string()), r"[^\pL\pM\pN ]+", " "
    )
    return pc.ascii_split_whitespace(cleaned)


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select up to ``max_terms`` terms significantly more common in ``text`` with ``label`` 1."""
    n, n_pos = examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if n_pos in (0, n):
        return []
    counts = materialize(_compute_document_frequencies(examples, None))
    pos_freq = F.col("n_labelled")
    neg_freq = F.col("n_docs") - F.col("n_labelled")

    def entropy(pos: Column, neg: Column) -> Column:
        parts = (
            F.when(k > 0, k * F.log((pos + neg) / k)).otherwise(0) for k in (pos, neg)
        )
        return sum(parts)

    split_entropy = entropy(pos_freq, neg_freq) + entropy(
        n_pos - pos_freq, n - n_pos - neg_freq
    )
    statistic = 2 * (entropy(F.lit(n_pos), F.lit(n - n_pos)) - split_entropy)
    threshold = (
        NormalDist().inv_cdf(
            EXPECTED_FALSE_POSITIVES / (counts.count() + 2 * EXPECTED_FALSE_POSITIVES)
        )
        ** 2
    )
    meets_min_lift = pos_freq / n_pos >= MIN_LIFT * neg_freq / (n - n_pos)
    ranked = counts.filter(meets_min_lift & (statistic >= threshold)).sort(
        statistic.desc(), "term"
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def fit_tfidf(docs: DataFrame, terms: list[str]) -> TfIdf:
    """Fit IDF weights for ``terms`` over all documents: ``idf = 1 + ln((1 + n) / (1 + df))``."""
    texts = docs.select(
        F.make_valid_utf8(text_or_empty()).alias("text"), F.lit(0).alias("label")
    )
    doc_counts = (
        dict(
            _compute_document_frequencies(texts, terms)
            .select("term", "n_docs")
            .collect()
        )
        if terms
        else {}
    )
    frequencies = np.array([doc_counts.get(term, 0) for term in terms])
    return TfIdf(terms, 1 + np.log((1 + docs.count()) / (1 + frequencies)))


def _compute_document_frequencies(
    texts: DataFrame, terms: list[str] | None
) -> DataFrame:
    schema = "term string, n_docs long, n_labelled long"
    partial_counts = map_batches(
        texts.select("text", "label"), partial(_count_terms_in_batches, terms), schema
    )
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_labelled"))
    return partial_counts.groupBy("term").agg(*sums)


def _count_terms_in_batches(
    terms: list[str] | None, batches: Batches
) -> Iterator[list]:
    for batch in slice_batches(batches, "text"):
        tf = count_terms(batch["text"], terms)
        is_positive = batch["label"].to_numpy()[tf.rows] == 1
        vocab_size = len(tf.vocabulary)
        n_docs = np.bincount(tf.terms, minlength=vocab_size)
        yield [
            tf.vocabulary,
            n_docs,
            np.bincount(tf.terms[is_positive], minlength=vocab_size),
        ]
