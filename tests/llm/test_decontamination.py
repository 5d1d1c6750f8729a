"""Tests for benchmark decontamination, verified against brute-force n-gram matching."""

import random
import re

import pytest

from perilgrid.llm import decontamination, jobs
from tests.compare import assert_same_rows, sample_dir
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    query_sample_corpus,
)
from tests.rows import create_df, values

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 60], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(1)
    items = [(n, generate_text(rng, rng.randrange(2, 9), 4)) for n in range(5, 13)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "comes three"),
        (22, "山"),
        (5, "Ünï CöDé"),
        items[0],
    ]
    rows = [
        (n, generate_text(rng, rng.randrange(40), 4).upper()) for n in range(60)
    ] + make_edge_case_rows()
    result_df = decontamination.find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        ["text"],
        4,
        automaton_bytes,
    )
    expected = sort_rows(
        (doc_id, *compute_expected_contamination(text, items, 4))
        for doc_id, text in rows
    )
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_spans_use_original_offsets_and_cover_questions_and_answers(spark):
    text = "𝒳 naïve…  so: WHAT is,\n the  Çapital? (Paris city) but not Paris cityscape"
    items = [(1, "what is the Çapital", "paris city")]
    benchmark_df = create_df(
        spark, "item_id int, question string, answer string", items
    )
    result_df = decontamination.find_contamination(
        create_documents_df(spark, [(1, text + " paris-city")]),
        benchmark_df,
        ["question", "answer"],
    )
    passages = [
        (text + " paris-city")[span.start : span.end]
        for span in result_df.first().spans
    ]
    assert passages == ["WHAT is,\n the  Çapital? (Paris city", "paris-city"]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = create_documents_df(
        spark, [(1, "it says: Forty Two!"), *make_edge_case_rows()]
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(1, "forty two")])
    )
    assert_same_rows(clean_df, docs_df.filter("doc_id IS DISTINCT FROM 1"))


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert decontamination.find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    result_df = decontamination.find_contamination(docs_df, benchmark_df.limit(0))
    assert values(result_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]


def test_job_matches_reference_sql(spark):
    expected = query_sample_corpus(decontamination.CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir("sf0.001")), expected)
