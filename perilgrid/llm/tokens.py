"""Tokenization with a ``tokenizers`` file, caching the token ids of each distinct text piece.

A byte-level tokenizer never merges across certain boundaries, such as the end of a word. Splitting
there yields highly repetitive pieces, so only a small fraction of the bytes is encoded, and the ids
are identical to those of the full texts. Other tokenizers fall back to encoding the full texts.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from perilgrid.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from perilgrid.llm.tasks import map_texts

ENCODE_BYTES = 4 << 20

# Maximum cached pieces per worker. Above it, the newer half (the rarer pieces) is evicted.
KNOWN_PIECES = 1_000_000

# Size limit for the cached pieces, so that long pieces trigger eviction sooner.
CACHE_BYTES = 32 << 20

_PIECES_PER_CALL = 200

_BYTES = np.arange(256)
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in _BYTES])
_OTHER_ASCII = (_BYTES < 128) & ~_LETTER
_VISIBLE_ASCII = (_BYTES > 32) & (_BYTES < 127)
# All non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
_BEGINS_VISIBLE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """A broadcastable tokenizer with a per-worker cache of encoded pieces."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _can_cut(self) -> bool:
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        return is_byte_level and not (
            pre_tokenizer["add_prefix_space"] or config["normalizer"]
        )

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets. No special tokens are added."""
        if not self._can_cut:
            encode = self._tokenizer.encode
            rows = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            flat_ids = np.fromiter((token for row in rows for token in row), np.int32)
            return flat_ids, lengths_to_offsets(list(map(len, rows)))
        data, offsets = unpack(texts)
        split_offsets = self._cuts(texts, data, offsets)
        cache_indices = self._learn(pack(data, split_offsets))
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(split_offsets, offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets where the byte-level regex always splits, regardless of context."""
        is_split = np.zeros(len(data) + 1, bool)
        is_visible = _BEGINS_VISIBLE[data]
        is_split[1:-1] = _LETTER[data[:-1]] & _OTHER_ASCII[data[1:]]
        is_split[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
        single_newlines = np.flatnonzero((data[1:-1] == ord("\n")) & is_visible[2:])
        is_split[single_newlines[_VISIBLE_ASCII[data[single_newlines]]] + 2] = True
        for token in self._added_tokens:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                is_split[offsets[row] : offsets[row + 1]] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of every piece."""
        while len(self._pieces) > KNOWN_PIECES or self._pieces.nbytes > CACHE_BYTES:
            self._pieces = self._pieces[: len(self._pieces) // 2]
        # Hashing the batch's few distinct pieces is much cheaper than hashing the whole cache.
        dict_encoded = pieces.dictionary_encode()
        cache_size = len(self._pieces)
        dict_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = cache_size + np.arange(len(misses))
        self._add(dict_encoded.dictionary.take(misses))
        return cache_indices[dict_encoded.indices]

    def _add(self, pieces: pa.Array) -> None:
        offsets = self._bounds[: len(self._pieces) + 1]
        ids = [self._ids[: offsets[-1]]]
        lengths = [np.diff(offsets)]
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(texts), _PIECES_PER_CALL):
            words = texts[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )


def tokenize(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``n_tokens`` and optionally ``ids``."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts)
        return [
            np.diff(offsets),
            *([pa.ListArray.from_arrays(offsets, ids)] if with_ids else []),
        ]

    schema = "n_tokens long" + (", ids array<int>" if with_ids else "")
    encoded = map_texts(docs, encode_batch, schema, slice_bytes=ENCODE_BYTES)
    return encoded.select("row.doc_id", *encoded.columns[1:])
