"""Tests for exact deduplication, verified against a dictionary keyed by normalised text."""

import pytest
from pyspark.sql import functions as F

from perilgrid.llm import exact_dedup, jobs
from tests.compare import assert_same_rows, sample_dir
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    query_sample_corpus,
)
from tests.rows import values

ROWS = [
    *((n, "Hot Text" if n % 2 else "hot tEXT") for n in range(300)),
    *enumerate(["Été", "été", "éTé", "İ", "i̇", "a b", "a  b", "b a"], start=400),
    *make_edge_case_rows(),
]


def group_duplicates(rows: list[tuple]) -> dict[bytes, list]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    return ids_by_text


def get_max_doc_id(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, F.length], ids=["sound", "colliding"]
)
def test_groups_by_full_text_despite_hash_collisions(spark, digest):
    result_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, ROWS), salts=2, digest=digest
    )
    assert values(result_df, "doc_id", "keep_id", "group_size", "kept") == sort_rows(
        (doc_id, get_max_doc_id(ids), len(ids), doc_id == get_max_doc_id(ids))
        for ids in group_duplicates(ROWS).values()
        for doc_id in ids
    )


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = values(deduplicated_df, "doc_id", "text")
    assert set(actual) <= set(ROWS)
    assert group_duplicates(actual) == {
        text: [get_max_doc_id(ids)] for text, ids in group_duplicates(ROWS).items()
    }


def test_handles_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, plans):
    result_df = jobs.exact_copies(spark, sample_dir("sf0.001"))
    assert_same_rows(result_df, query_sample_corpus(exact_dedup.DUPLICATE_GROUPS_SQL))
    physical_plans = plans(result_df)
    assert not [
        node for node in ("Python", "Arrow", "Pandas") if node in physical_plans
    ]
