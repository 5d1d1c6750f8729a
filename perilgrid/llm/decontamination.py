"""Benchmark contamination detection using an Aho-Corasick automaton.

Words are runs of digits, letters a-z (A-Z are lowercased) and non-ASCII characters. The automaton
contains every window of consecutive words from every benchmark item, padded with a space on each
side, so a single scan of a normalised text finds all matches on word boundaries.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.llm.rows import pack_columns, text_or_empty
from perilgrid.llm.tasks import Batches, map_batches, slice_batches
from perilgrid.scratch import materialize

WINDOW_WORDS = 10

# Benchmark text per automaton. The automaton uses about 500x this much memory per Python worker.
AUTOMATON_TEXT_BYTES = 512 << 10

# Byte translation table that lowercases ASCII letters and maps word separators to spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)

# DuckDB reference query for the tests. Computes the same counts by looking up every window.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT is_item, id, row_no, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item,
           unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (row_no) WHERE NOT is_item
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``item_ids`` and ``spans`` for each row.

    A word counts as a hit if it falls inside any matched window. Spans are maximal runs of such
    words, given as word indices and as code point offsets into the original text (end-exclusive).
    Item ids are sorted as strings. An item with a null id produces hits but is not listed.

    Args:
        docs: The documents to scan. A null or empty text has no words.
        benchmark: Items with ``item_id`` and the ``fields`` columns. If empty, nothing matches.
        fields: Benchmark text columns, such as question and answer. Windows never span columns.
        window: Words per window. A shorter text forms a single window, unless it has no words.
        automaton_bytes: Approximate limit on the benchmark text broadcast per automaton. A larger
            benchmark is split into chunks of this size, one scan each, with the same result.
    """
    scanned = _scan(
        docs, ["doc_id"], _build_matchers(benchmark, fields, window, automaton_bytes)
    )
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    return scanned.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    scanned = _scan(
        docs, docs.columns, _build_matchers(benchmark, fields, window, automaton_bytes)
    )
    return scanned.filter(F.size("spans") == 0).select("row.*")


@dataclass
class _BenchmarkMatcher:
    """Matcher for a set of benchmark items. The automaton is built lazily, once per worker."""

    items: list[tuple[str | None, bytes]]
    window: int

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in self.items:
            words = text.translate(_NORMALISATION_TABLE).split()
            size = min(self.window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                item_ids_by_pattern[
                    _join_and_pad_words(words[start : start + size])
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            automaton.add_word(
                pattern, (pattern.count(" ") - 1, tuple(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def occurrences(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """Yield the start word index, exclusive end word index and item ids of each match."""
        if not len(self.automaton):
            return
        text = _join_and_pad_words(words)
        prev_offset = 0
        end_word = 0
        for end_offset, (size, item_ids) in self.automaton.iter(text):
            end_word += text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield end_word - size, end_word, item_ids


def _join_and_pad_words(words: list[bytes]) -> str:
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _build_matchers(
    benchmark: DataFrame, fields: Sequence[str], window: int, automaton_bytes: int
) -> Iterator[_BenchmarkMatcher]:
    texts = F.explode(
        F.array(*(text_or_empty(field).cast("binary") for field in fields))
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_chunks = math.ceil(total_bytes / automaton_bytes)
    for chunk_id in range(n_chunks):
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_chunks) == chunk_id
        ).collect()
        yield _BenchmarkMatcher(
            [(row.item_id, bytes(row.text)) for row in rows], window
        )


def _scan(
    docs: DataFrame,
    passthrough_columns: Sequence[str],
    matchers: Iterator[_BenchmarkMatcher],
) -> DataFrame:
    """Scan the texts with each matcher in turn, accumulating matches across passes."""
    df = docs.select(
        pack_columns(passthrough_columns).alias("row"),
        F.lit(None).cast("long").alias("n_words"),
        F.lit(None).cast("array<string>").alias("item_ids"),
        F.lit(None).cast(_SPANS_SCHEMA).alias("spans"),
        text_or_empty().cast("binary").alias("text"),
    )
    matcher = next(matchers)
    while matcher:
        broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)
        matcher = next(matchers, None)
        schema = (df if matcher else df.drop("text")).schema
        df = map_batches(
            df, partial(_scan_batches, broadcast_matcher, len(schema)), schema
        )
        df = materialize(df) if matcher else df
    return df


def _scan_batches(
    matcher: Broadcast, n_columns: int, batches: Batches
) -> Iterator[list]:
    for batch in slice_batches(batches, "text"):
        previous_matches = zip(
            batch["item_ids"].to_pylist(), batch["spans"].to_pylist()
        )
        results = []
        for text, (item_ids, spans) in zip(batch["text"].to_pylist(), previous_matches):
            normalised = text.translate(_NORMALISATION_TABLE)
            words = normalised.split()
            matched_ids = set(item_ids or ())
            word_ranges = [
                (span["first_word"], span["end_word"]) for span in spans or ()
            ]
            for start, end, window_item_ids in matcher.value.occurrences(words):
                word_ranges.append((start, end))
                matched_ids.update(window_item_ids)
            results.append(
                (
                    len(words),
                    sorted(matched_ids),
                    _merge_and_locate_spans(normalised, word_ranges),
                )
            )
        yield [batch["row"], *zip(*results), batch["text"]][:n_columns]


def _merge_and_locate_spans(
    normalised: bytes, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add code point offsets in the original text."""
    if not word_ranges:
        return []
    starts, ends = np.array(sorted(word_ranges)).T
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.r_[True, has_gap]]
    ends = ends[np.r_[has_gap, True]]

    # Normalisation preserves byte offsets, and each UTF-8 code point has one non-continuation byte.
    data = np.frombuffer(normalised, np.uint8)
    in_word = data[data & 0xC0 != 0x80] != ord(" ")
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return list(
        zip(starts, ends, word_boundaries[2 * starts], word_boundaries[2 * ends - 1])
    )
