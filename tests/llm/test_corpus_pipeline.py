"""Tests that each corpus pipeline stage removes only the documents it targets."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from perilgrid.scratch import materialize
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.rows import create_arrow_table, values


def write_tables(
    output_dir, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    tables = {
        "documents": ({"doc_id": "bigint", "text": "string"}, docs),
        "labels": ({"doc_id": "bigint", "toxic": "int"}, labels),
        "benchmark": ({"item_id": "bigint", "text": "string"}, items),
    }
    for name, (schema, rows) in tables.items():
        table = create_arrow_table(schema, [dict(zip(schema, row)) for row in rows])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(10)
    clean_texts = [generate_text(rng, 80) for _ in range(100)]
    question = generate_text(rng, 14)
    # "grobnak" is a made-up placeholder for a toxic term.
    toxic_rows = [
        (n, f"{generate_text(rng, 50)} grobnak grobnak") for n in range(100, 130)
    ]
    injected_rows = [
        (200, clean_texts[0].upper()),
        (201, clean_texts[1] + " more"),
        (202, f"so {question}?"),
    ]
    rows = [
        *enumerate(clean_texts),
        *toxic_rows,
        *injected_rows,
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n >= 100)) for n in range(20, 120)]
    input_dir = write_tables(tmp_path, rows, labels, [(1, question)])

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    docs_df = create_documents_df(spark, rows)
    for (name, stage), removed_ids in zip(
        filter_stages, [set(range(100, 130)), {0, 9_000}, {201}, {202}]
    ):
        filtered_df = materialize(stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            set(values(docs_df, "doc_id")) - set(values(filtered_df, "doc_id"))
            == removed_ids
        ), name
        docs_df = filtered_df
    assert docs_df.count() == 100 + 8
    assert values(
        pack(spark, docs_df, input_dir).filter("piece = 0"), "doc_id"
    ) == values(docs_df, "doc_id")


def test_empty_input_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()
