"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.batches import chunk_batches, lengths_to_offsets, pack_arrays
from orderloom.llm.columns import null_to_empty

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 * 2**20
_CACHED_WORDS = 2_000_000
_CACHED_BYTES = 128 * 2**20

# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?")*#$%&'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: all its token ids followed by ``eos_token_id``, packed as ``ID_TYPE``.

    Use ``word_by_word`` only with tokenizers that discard whitespace between words. It produces the same ids several
    times faster by caching each distinct word's encoding on the worker. Null text is treated as empty.
    """
    # Broadcast values live as long as the worker, so later tasks reuse the encoder cached in this dictionary.
    worker_cache = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = (
                _WordEncoder if word_by_word else _TextEncoder
            )(worker_cache.value["definition"])
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            ids, offsets = worker_cache.value["encoder"].encode(chunk["text"])
            ids_with_eos = np.insert(
                ids.astype(ID_TYPE, copy=False), offsets[1:], eos_token_id
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": pack_arrays(ids_with_eos, offsets + np.arange(len(offsets))),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(encode, "doc_id long, ids binary")


class _TextEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _WordEncoder(_TextEncoder):
    """Caches words and their token ids in two Arrow arrays, which use far less memory than a dictionary."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._spellings = self._plain_spellings()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            words.offsets.to_numpy()
        ].astype(np.int64)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > _CACHED_WORDS
            or self._words.nbytes + self._ids.nbytes > _CACHED_BYTES
        ):
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        hits = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_ids = self._encode_words(new_words.to_pylist())
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words. Plain words skip normalisation and pre-tokenization, which cost more than subword merging."""
        ids = []
        model_tokenize = self._tokenizer.model.tokenize
        for word in words:
            if self._spellings and (match := _PLAIN_WORD.fullmatch(word)):
                ids.append(
                    [
                        token.id
                        for part in match.groups()
                        for token in model_tokenize(part.translate(self._spellings))
                    ]
                )
            else:
                ids.append(self._tokenizer.encode(word, add_special_tokens=False).ids)
        return pa.array(ids, self._ids.type)

    def _plain_spellings(self) -> dict[int, str]:
        """Build a translation table from plain-word characters to their normalised, pre-tokenized forms.

        The table is empty unless the tokenizer splits a plain word into exactly two parts: letters and punctuation.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(character): "".join(pre_tokenize(character))
            for character in _LETTERS + _PUNCTUATION
        }
        expected = [_LETTERS.translate(char_map), _PUNCTUATION.translate(char_map)]
        return char_map if pre_tokenize(_LETTERS + _PUNCTUATION) == expected else {}
