"""Tests for the Jaccard similarity join, verified by comparing all pairs of shingle sets."""

import random
from itertools import combinations

import pytest

from perilgrid.llm import jaccard_join
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.rows import values


def get_shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - size + 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


def links(rows: list[tuple], shingle_size: int, threshold_pct: int) -> list[tuple]:
    shingles = [get_shingles(text, shingle_size) for _, text in rows]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    candidates = (
        (a, b, n, len(shingles[a]) + len(shingles[b]) - n) for a, b, n in overlaps if n
    )
    return [pair for pair in candidates if 100 * pair[2] >= threshold_pct * pair[3]]


def find_connected_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    labels = list(range(len(rows)))
    for a, b, _, _ in links(rows, shingle_size, threshold_pct):
        labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(label: int) -> int | None:
        ids = (
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        )
        return min(ids, default=None)

    return [
        (row[0], len(get_shingles(row[1], shingle_size)), get_min_doc_id(label))
        for row, label in zip(rows, labels)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate distinct near-duplicates of varying length, with many pairs near any threshold."""
    rng, texts = random.Random(seed), set()
    shared_prefix = generate_text(rng, 40)
    for length in (1, 2, 3, 5, 8, 13, 20, 30, 45, 70, 120, 300):
        words = generate_text(rng, length, 30).split()
        for _ in range(12):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = generate_text(
                rng, rng.randrange(3), 30
            ).split()
            texts.add(" ".join(words))
        texts.add(" \t".join(words).upper())
        texts.add(f"{shared_prefix} {generate_text(rng, length)}")
    return list(enumerate(sorted(texts, key=lambda text: random.Random(text).random())))


@pytest.mark.parametrize(
    ("size", "percent", "boundary"),
    [(4, 85, None), (2, 80, 0), (3, 70, 25), (1, 50, 1_000)],
)
def test_pairs_match_brute_force_for_any_boundary(spark, size, percent, boundary):
    rows = generate_near_duplicates(percent)
    pairs_df = jaccard_join.find_similar_pairs(
        create_documents_df(spark, rows), size, percent, boundary
    )
    expected = links(rows, size, percent)
    assert len(expected) > 100
    assert values(pairs_df, *pairs_df.columns) == expected


def test_groups_match_brute_force_with_edge_cases_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 4)
    rows = generate_near_duplicates(1) + make_edge_case_rows()
    groups_df = jaccard_join.find_near_duplicate_groups(
        create_documents_df(spark, rows), 4, 85, boundary=30
    )
    assert values(groups_df, *groups_df.columns) == sort_rows(
        find_connected_components(rows, 4, 85)
    )


@pytest.mark.parametrize("decoys", [0, 20])
def test_comparison_count_is_linear_for_near_duplicates(spark, monkeypatch, decoys):
    original_verify = jaccard_join._verify
    comparison_counts = []

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    words = generate_text(random.Random(2), 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 :]]))
        for n in range(1_000)
    ]
    # Excerpts have no unique shingles, so they rank as the best pivots but match no near-duplicate.
    excerpts = [(-1 - n, " ".join(words[10 * n : 10 * n + 15])) for n in range(decoys)]
    excerpts += [(-100 - n, " ".join(words[n : n + 5])) for n in range(10 * decoys)]
    groups_df = jaccard_join.find_near_duplicate_groups(
        create_documents_df(spark, rows + excerpts), boundary=0
    )
    assert values(groups_df.filter("doc_id >= 0"), "component_id") == [0] * 1_000
    assert sum(comparison_counts) < 3_000


def test_keeps_one_row_per_group_and_all_blank_texts(spark):
    text = generate_text(random.Random(3), 100)
    docs_df = create_documents_df(
        spark, [(None, text), (5, text + " more"), (7, text), *make_edge_case_rows()]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(
        {(5, text + " more"), *make_edge_case_rows()}
    )


def test_handles_empty_input(spark):
    assert jaccard_join.find_near_duplicate_groups(
        create_documents_df(spark, [])
    ).isEmpty()


def test_boundary_minimises_total_cost():
    assert jaccard_join.cheapest_boundary([]) == 0
    assert jaccard_join.cheapest_boundary([(5, 9, 1)]) == 0
    assert jaccard_join.cheapest_boundary([(50, 90, 9), (5, 3, 1), (9, 2, 8)]) == 10


@pytest.mark.parametrize("near_copies", [False, True])
def test_uses_subsets_only_when_they_shorten_posting_lists(
    spark, monkeypatch, near_copies
):
    class BoundarySelected(Exception):
        pass

    def capture_boundary(costs, select_boundary=jaccard_join.cheapest_boundary):
        raise BoundarySelected(select_boundary(costs))

    def make_text(seed: int) -> str:
        word_ids = range(9) if near_copies else random.Random(seed).sample(range(60), 9)
        return " ".join(f"w{word_id}" for word_id in word_ids)

    monkeypatch.setattr(jaccard_join, "cheapest_boundary", capture_boundary)
    rows = [(n, f"{make_text(n)} own{n}") for n in range(4_000)]
    with pytest.raises(BoundarySelected) as exc_info:
        jaccard_join.find_similar_pairs(create_documents_df(spark, rows), words=1)
    assert (exc_info.value.args[0] <= 10) == near_copies
