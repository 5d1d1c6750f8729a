"""Language identification using a byte-level bidirectional GRU.

The network is trained on a bounded sample and broadcast. Each task runs inference on every byte of
its texts in consecutive windows, and averages the per-byte probabilities for each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    unpack,
)
from perilgrid.llm.gru import PAD, ByteGru
from perilgrid.llm.rows import sample_by_hash, text_or_empty
from perilgrid.llm.tasks import map_texts

UNDETERMINED = "und"

# Training sample limits: at most this many documents, with one excerpt of this size from each.
SAMPLE_DOCS = 8_000
EXCERPT_BYTES = 1_024
MAX_LANGUAGES = 1_000

# Context window size for both training and inference.
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
_TRAINING_WINDOWS, _LABELLED_WINDOWS = 32, 512
_SPANS_SCHEMA = "spans array<struct<start: long, end: long, lang: string>>"


@dataclass
class LanguageModel:
    """A trained language classifier, with ``languages`` ordered by the network's class index."""

    languages: list[str]
    network: ByteGru

    def identify(self, texts: pa.Array) -> list:
        """Return each text's most likely language and its mean probability."""
        data, offsets = unpack(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for row_indices, _, probabilities in self._label_windows(data, offsets):
            np.add.at(sums, row_indices, probabilities.sum(axis=0).T)
        predictions = np.take(self.languages, sums.argmax(axis=1))
        is_known = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN)) & (
            predictions != UNDETERMINED
        )
        scores = np.minimum(sums.max(axis=1) / np.maximum(np.diff(offsets), 1), 1)
        return [np.where(is_known, predictions, UNDETERMINED), scores * is_known]

    def segment(self, texts: pa.Array) -> list:
        """Split each text into maximal byte spans with the same predicted language."""
        data, offsets = unpack(texts)
        labels = np.empty(len(data), np.int16)
        for _, positions, probabilities in self._label_windows(data, offsets):
            valid_mask = probabilities.any(axis=1)
            labels[positions[valid_mask]] = probabilities.argmax(axis=1)[valid_mask]
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        list_offsets = np.searchsorted(boundaries, offsets)
        text_starts = offsets[offsets_to_row_indices(list_offsets)]
        span_languages = pa.array(self.languages).take(labels[boundaries[:-1]])
        fields = [
            boundaries[:-1] - text_starts,
            boundaries[1:] - text_starts,
            span_languages,
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return [pa.ListArray.from_arrays(list_offsets, spans)]

    def _label_windows(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield row indices, positions in ``data`` and class probabilities per batch of windows."""
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        row_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
        starts = offsets[row_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        for batch_start in range(0, len(row_indices), _LABELLED_WINDOWS):
            batch = slice(batch_start, batch_start + _LABELLED_WINDOWS)
            positions, windows = _extract_windows(
                data, starts[batch], offsets[row_indices[batch] + 1]
            )
            yield row_indices[batch], positions, self.network.label(windows)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return positions, np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PAD)
    )


def fit_language_model(
    docs: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    hidden: int = 16,
    steps: int = 400,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``sample_docs`` rows, stratified evenly by language, and takes ``EXCERPT_BYTES``
    from a random offset in each. If no rows qualify, the model always predicts ``und``.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it can hardly be a language."
        )

    content = F.col("text").cast("binary")
    n_start_positions = F.greatest(F.length(content) - EXCERPT_BYTES + 1, F.lit(1))
    start = F.pmod(F.xxhash64(content), n_start_positions).cast("int") + 1
    excerpts = labelled.filter(F.col("text").rlike(_LETTER_PATTERN)).select(
        "lang", F.substring(content, start, EXCERPT_BYTES).alias("excerpt")
    )
    count_map = F.create_map(
        *(F.lit(part) for pair in ({"": 0} | lang_counts).items() for part in pair)
    )
    population = count_map[F.col("lang")] * float(len(lang_counts))
    sample = sample_by_hash(excerpts, sample_docs, population).collect()
    if not sample:
        return LanguageModel([UNDETERMINED], ByteGru(1, 1))

    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    data, offsets = unpack(pa.array([bytes(row.excerpt) for row in sample]))
    rng = np.random.default_rng(seed)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        row_indices = rng.integers(len(sample), size=_TRAINING_WINDOWS)
        starts = rng.integers(offsets[row_indices], offsets[row_indices + 1])
        return (
            _extract_windows(data, starts, offsets[row_indices + 1])[1],
            labels[row_indices],
        )

    network = ByteGru(len(languages), hidden, seed)
    network.fit(next_batch, steps, learning_rate)
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its mean per-byte probability as ``score`` for each row.

    A text that is null or has no letters gets ``und`` with score 0. Ties go to the first language.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = map_texts(
        docs,
        lambda texts: broadcast_model.value.identify(texts),
        "lang_pred string, score double",
    )
    return predictions.select("row.doc_id", "lang_pred", "score")


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and single-language ``spans``, as UTF-8 byte offsets."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, lambda texts: broadcast_model.value.segment(texts), _SPANS_SCHEMA
    ).select("row.doc_id", "spans")
