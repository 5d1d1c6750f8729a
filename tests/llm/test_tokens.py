"""Test token ids against the reference tokenizer and token files with an exact round trip."""

import hashlib
import random
import struct
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from perilgrid.llm import tokens
from perilgrid.llm.jobs import default_tokenizer
from perilgrid.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    query_sample_corpus,
)
from tests.rows import values

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u2003\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, *"'.,-1é山𝒳…sA", "  ", "'ll", "word", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)

load = cache(Tokenizer.from_file)
get_encoder = cache(tokens.Encoder)


def plain_ids(text: str | None, file: str | None = None) -> list[int]:
    return (
        load(file or default_tokenizer())
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def encode_texts(texts: list[str], file: str | None = None) -> list[list[int]]:
    ids, offsets = get_encoder(file or default_tokenizer()).encode(
        pa.array(texts, pa.string())
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXTS, max_size=6))
def test_pretokenization_preserves_token_ids(texts):
    assert encode_texts(texts) == list(map(plain_ids, texts))


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 300)
    for text in query_sample_corpus("SELECT text FROM documents")["text"].to_pylist():
        assert encode_texts([text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    file = str(Path(default_tokenizer()).with_name("word_bpe_49k.json"))
    texts = ["It's A  test.\nOr two", ""]
    assert encode_texts(texts, file) == [plain_ids(text, file) for text in texts]


def test_tokenizes_edge_case_rows(spark):
    tokenized = tokens.tokenize(
        create_documents_df(spark, make_edge_case_rows()), default_tokenizer()
    )
    expected = ((doc_id, plain_ids(text)) for doc_id, text in make_edge_case_rows())
    assert values(tokenized, "doc_id", "n_tokens", "ids") == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    boilerplate = (
        "Every one of these made-up documents begins with the very same long notice. "
    )
    return [
        (n * 37 % 400 - 50, boilerplate + generate_text(rng, 8, 50)) for n in range(400)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    write_token_files(
        create_documents_df(spark, rows), path, default_tokenizer(), 2, file_docs=40
    )
    return path


def test_documents_round_trip_in_order_with_offsets_and_checksums(spark, rows, store):
    actual = read_token_files(spark, store).sort("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        (doc_id, [*plain_ids(text), 2]) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids[:3] == [None] * 3 and doc_ids[3:] == sorted(doc_ids[3:])
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    for row in actual:
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))


def test_index_lookup_matches_filtered_full_scan(spark, store):
    doc_ids = [-50, 7, 8, 300, 123_456]
    all_docs = read_token_files(spark, store)
    assert values(read_token_files(spark, store, doc_ids), *all_docs.columns) == values(
        all_docs.filter(all_docs.doc_id.isin(doc_ids)), *all_docs.columns
    )


def test_compression_dictionary_reduces_size_and_is_validated_on_read(
    spark, rows, tmp_path
):
    def write_and_get_size(name: str, **options) -> int:
        docs = create_documents_df(spark, rows[:400])
        write_token_files(docs, str(tmp_path / name), default_tokenizer(), 2, **options)
        return sum(file.stat().st_size for file in (tmp_path / name).glob("*.tok"))

    assert write_and_get_size("trained") < 0.8 * write_and_get_size(
        "untrained", sample_docs=0
    )
    dictionary_path = tmp_path / "trained" / "dictionary.zdict"
    manifest = spark.read.parquet(str(tmp_path / "trained" / "manifest"))
    assert (
        manifest.first().dictionary_sha256
        == hashlib.sha256(dictionary_path.read_bytes()).hexdigest()
    )
    dictionary_path.write_bytes(b"")
    with pytest.raises(PythonException, match="dictionary"):
        read_token_files(spark, str(tmp_path / "trained")).collect()


@pytest.mark.parametrize("few", [[], [(1, "a")]], ids=["no rows", "one row"])
def test_handles_small_inputs_and_token_ids_over_16_bits(spark, tmp_path, few):
    write_token_files(
        create_documents_df(spark, few),
        str(tmp_path / "s"),
        default_tokenizer(),
        70_000,
    )
    actual = values(read_token_files(spark, str(tmp_path / "s")), "ids")
    assert actual == [[*plain_ids(text), 70_000] for _, text in few]
