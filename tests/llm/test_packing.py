"""Test bucket widths against brute force and batch packing with a round trip."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perilgrid.llm.packing import collate, compute_optimal_widths, pack_sequences
from perilgrid.scratch import materialize
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.rows import create_df, values


def count_padded_tokens(histogram: dict[int, int], widths) -> int:
    return sum(
        n * min(w for w in widths if w >= length) for length, n in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9
    ),
    buckets=st.integers(1, 5),
)
def test_optimal_widths_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    widths = compute_optimal_widths(histogram, buckets)
    assert len(widths) <= buckets
    assert count_padded_tokens(histogram, widths) == min(
        count_padded_tokens(histogram, [*c, max_length]) for c in candidates
    )


def test_batches_respect_token_budget_and_contain_each_token_once(spark):
    lengths = [*range(40), *[7] * 150, 1_000]
    rows = [(n, n_tokens, list(range(n_tokens))) for n, n_tokens in enumerate(lengths)]
    rows += [rows[9], (None, 3, [0, 1, 2]), (900, None, None)]
    encoded = spark.createDataFrame(rows, "doc_id long, n_tokens int, ids array<int>")
    packed = materialize(
        pack_sequences(with_conflicting_columns(encoded), 32, 4, token_budget=64)
    )

    expected_chunks = [
        (doc_id, (ids or [])[start : start + 32])
        for doc_id, n_tokens, ids in rows
        for start in range(0, n_tokens or 1, 32)
    ]
    histogram = Counter(max(1, len(ids)) for _, ids in expected_chunks)
    batches = collate(packed, pad_id=-1).sort("batch_id").collect()
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    assert sorted({batch.padded_length for batch in batches}) == compute_optimal_widths(
        histogram, 4
    )
    for batch, next_batch in zip(batches, [*batches[1:], None]):
        assert {len(row) for row in batch.input_ids} == {batch.padded_length}
        assert len(batch.input_ids) * batch.padded_length <= 64
        if next_batch and next_batch.bucket == batch.bucket:
            assert len(batch.input_ids) == 64 // batch.padded_length
    unpacked = (
        (doc_id, ids[:length])
        for batch in batches
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids)
    )
    assert sort_rows(unpacked) == sort_rows(expected_chunks)
    assert sum(values(packed, "padded_length")) == count_padded_tokens(
        histogram, compute_optimal_widths(histogram, 4)
    )
    assert len(set(values(packed, "batch_id", "slot"))) == len(expected_chunks)


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    empty_df = create_df(spark, "doc_id bigint, n_tokens bigint", [])
    assert pack_sequences(empty_df).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        pack_sequences(empty_df, max_length=100, token_budget=99)
