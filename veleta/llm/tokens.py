"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from veleta.llm.arrays import (
    RaggedArray,
    to_binary_array,
    sizes_to_bounds,
    hash_spans,
    get_text_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# An encoder stops caching new words at this size, which holds about a million words.
MAX_CACHE_BYTES = 2**25

_SLOT_BITS = 22
_ENCODE_BATCH_SIZE = 2_000
_IS_LETTER = bytes(bytes([b]).isalpha() for b in range(256))
# Lookup table of UTF-8 leading bytes that cannot start a whitespace character.
_IS_NON_SPACE = bytes(
    b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)
)


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a vocabulary file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across words, so with it each distinct word is encoded only once.
    Broadcast the encoder so that executors need no copy of the file and each worker reuses its word
    cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = self._slots = None
        self._known_words = self._known_ids = pa.array([b""])

    def encode(self, utf8: pa.Array) -> RaggedArray:
        """Return the token ids of each text as little-endian 32-bit integers."""
        if self._tokenizer is None:
            self._load()
        texts = get_text_bytes(utf8)
        word_bounds = self._word_bounds(texts, utf8)
        words = to_binary_array(texts.values, word_bounds).dictionary_encode()
        ids = get_text_bytes(self._ids_of(words.dictionary).take(words.indices))
        return RaggedArray(
            ids.values.view("<u4"),
            ids.bounds[np.searchsorted(word_bounds, texts.bounds)] // 4,
        )

    def _word_bounds(self, texts: RaggedArray, utf8: pa.Array) -> np.ndarray:
        """Return the byte offsets where the byte-level regex splits regardless of context."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            raw = bytearray(data)
            is_letter, is_non_space = (
                np.frombuffer(raw.translate(table), bool)
                for table in (_IS_LETTER, _IS_NON_SPACE)
            )
            # The lookahead from a text's trailing whitespace must not cross into the next text.
            is_non_space[texts.bounds[texts.bounds < len(data)]] = False
            is_last_newline = (data[:-1] == ord("\n")) & is_non_space[1:]
            is_boundary[1:-1] = is_last_newline | (
                is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            )
            is_boundary[:-2] |= is_last_newline | (
                (data[:-1] == ord(" ")) & is_non_space[1:]
            )
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(utf8, token)
                ).to_pylist():
                    is_boundary[texts.bounds[row] : texts.bounds[row + 1]] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up distinct words by hash and tokenize cache misses. Entries are never evicted."""
        word_bytes = get_text_bytes(words)
        hashes = hash_spans(word_bytes.values, word_bytes.bounds[:-1], word_bytes.sizes)
        slots = hashes >> np.uint64(64 - _SLOT_BITS)
        cache_rows = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._known_words.take(cache_rows), words))
        ids = pa.concat_arrays(
            [self._known_ids.take(cache_rows), self._tokenize(words.take(misses))]
        )
        indices = np.arange(len(words))
        indices[misses] = np.arange(len(words), len(ids))
        ids = ids.take(indices)
        if self._known_words.nbytes + self._known_ids.nbytes < MAX_CACHE_BYTES:
            to_cache = misses[cache_rows[misses] == 0]
            self._slots[slots[to_cache]] = len(self._known_words) + np.arange(
                len(to_cache)
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])
            # Otherwise Arrow retains the memory of the replaced arrays for the worker's lifetime.
            pa.default_memory_pool().release_unused()
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids, sizes = array("I"), []
        for offset in range(0, len(words), _ENCODE_BATCH_SIZE):
            batch = words.slice(offset, _ENCODE_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            decoded = [word.decode(errors="replace") for word in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                sizes.append(len(encoding))
        return to_binary_array(np.array(ids, "<u4"), sizes_to_bounds(sizes))
