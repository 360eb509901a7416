"""Tokenize texts without truncation, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, filterfalse, islice
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from trowel.llm.arrays import slice_by_bytes, lengths_to_offsets
from trowel.llm.characters import utf8_texts

ID_TYPE = np.dtype("<u4")
END_ID = 1

_REMEMBERED_WORDS = 600_000
_WORD_BATCH_SIZE = 500
_PROBE_TEXT = " The  CAT's\that,\n\n12 34 \r\n(naïve) \v- x\f'll " + " ".join(
    ascii_letters + mark for mark in punctuation
)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes documents in tasks. The tokenizer file is read once and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int = END_ID):
        self._definition = spark.sparkContext.broadcast(
            _TokenizerDefinition(Path(tokenizer_path).read_text(encoding="utf-8"))
        )
        self._end_id = end_id

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(rows, token ids, offsets)`` for each chunk of rows, appending the end token to each ``text``."""
        tokenizer = self._definition.value.tokenizer
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                ids, offsets = tokenizer.encode(batch["text"][chunk])
                yield batch[chunk], np.insert(
                    ids, offsets[1:], self._end_id
                ), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class _TokenizerDefinition:
    """Tokenizer JSON to broadcast. A worker reuses the tokenizer and its word cache while it holds the broadcast."""

    content: str

    @cached_property
    def tokenizer(self) -> _TextTokenizer | _WordTokenizer:
        return _load_tokenizer(self.content)


class _TextTokenizer:
    """Passes each text to the ``tokenizers`` library without preprocessing."""

    def __init__(self, definition: str):
        self.library = _parse_tokenizer(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [_encode_text(self.library, text) for text in utf8_texts(texts)]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class _WordTokenizer:
    """Caches token ids per word. Requires a tokenizer that drops whitespace, ignores case and splits off punctuation.

    A word of ASCII letters and trailing punctuation is looked up as those two parts. Once lowercased, the letters
    can go straight to the tokenizer's model, skipping the expensive normalization and pre-tokenization steps.
    """

    def __init__(self, definition: str):
        self._whole = _parse_tokenizer(definition)
        self._model_only = Tokenizer(self._whole.model)
        for tokenizer in (self._whole, self._model_only):
            # Words never contain a newline, so a newline token can delimit the words encoded in a single call.
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_array = word_lists.flatten().dictionary_encode()
        words = dict_array.dictionary
        stems = pc.ascii_rtrim(dict_array.dictionary, punctuation)
        is_alpha = pc.ascii_is_alpha(stems)
        stem_ids = self._lookup(pc.if_else(is_alpha, pc.ascii_lower(stems), words))
        suffix_ids = self._lookup(
            pc.if_else(is_alpha, pc.ascii_ltrim(words, ascii_letters), "")
        )
        _, byte_offsets, values = (
            pc.binary_join_element_wise(stem_ids, suffix_ids, b"")
            .take(dict_array.indices)
            .buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int32)[word_lists.offsets.to_numpy()].astype(
                np.int64
            )
            // ID_TYPE.itemsize
        )
        return np.frombuffer(values or b"", ID_TYPE, offsets[-1]), offsets

    def _lookup(self, word_parts: pa.Array) -> pa.Array:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS * 3 // 4))
        dict_array = word_parts.dictionary_encode()
        words = utf8_texts(dict_array.dictionary)
        cache_misses = list(filterfalse(self._known.__contains__, words))
        self._learn(self._model_only, filter(bytes.isalpha, cache_misses))
        self._learn(self._whole, filterfalse(bytes.isalpha, cache_misses))
        return pa.array(list(map(self._known.get, words)), pa.binary()).take(
            dict_array.indices
        )

    def _learn(self, tokenizer: Tokenizer, words: Iterator[bytes]) -> None:
        for batch in batched(words, _WORD_BATCH_SIZE):
            ids = _encode_text(tokenizer, b"\n".join(batch))
            id_bytes = ids.tobytes()
            sep_offsets = (
                np.flatnonzero(ids == tokenizer.token_to_id("\n")) * ID_TYPE.itemsize
            )
            spans = map(
                slice,
                [0, *(sep_offsets + ID_TYPE.itemsize).tolist()],
                [*sep_offsets.tolist(), None],
            )
            self._known.update(
                zip(batch, map(id_bytes.__getitem__, spans), strict=True)
            )


def _parse_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, ID_TYPE)


def _load_tokenizer(definition: str) -> _TextTokenizer | _WordTokenizer:
    """Load the word-caching tokenizer, or the full-text one if their ids differ on the probe text or added tokens."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    by_text = _TextTokenizer(definition)
    by_word = _WordTokenizer(definition)
    probes = pa.array(
        [
            _PROBE_TEXT,
            *(
                token.content
                for token in by_text.library.get_added_tokens_decoder().values()
            ),
        ]
    )
    return (
        by_word
        if np.array_equal(by_word.encode(probes)[0], by_text.encode(probes)[0])
        else by_text
    )
