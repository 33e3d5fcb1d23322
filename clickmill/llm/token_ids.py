"""Encode texts as token ids using a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from clickmill.llm.batches import EncodedWords, map_texts, broadcast_with_code

ID_TYPE = np.dtype("<u4")
# To bound memory, a worker shrinks its word cache to half this size whenever the cache exceeds it.
MAX_REMEMBERED_WORDS = 1_500_000
# Each lookup scans the whole word cache, so use large slices to amortize the cost.
SLICE_BYTES = 4 << 20

# Pre-tokenizer pattern used by tokenizers that drop whitespace and split letters from punctuation.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION_PATTERN = "[!-&(-/:;?@]+"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str, end_id: int
) -> Column:
    """Tokenize the full text without adding special tokens, append ``end_id``, and pack as little-endian uint32.

    Null texts are treated as empty. The tokenizer file (a few megabytes) is read on the driver and broadcast.
    """
    encoder = broadcast_with_code(
        spark, CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )
    return map_texts(
        lambda texts: encoder.value.encode(texts), "binary", text, SLICE_BYTES
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so is guaranteed to give the same ids.

    Caching applies to tokenizers that lowercase their input, split on :data:`_WORD_SPLIT_PATTERN` and use an
    end-of-word suffix, and makes them about ten times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self.goes_by_word = _supports_word_caching(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.goes_by_word:
            words = EncodedWords.of(texts)
            normalized = EncodedWords.of(
                _normalize_words(words.vocabulary.cast(pa.string()))
            )
            ids = words.joined(
                normalized.joined(self._remembered_ids(normalized.vocabulary))
            )
        else:
            ids = self._ids(texts.to_pylist())
        return pc.binary_join_element_wise(ids, self._end, b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _ids(self, texts: list[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _stem_ids(self, alpha_words: pa.Array, batch_size: int = 500) -> pa.Array:
        """Encode alphabetic words in batches, then split the ids back into words at end-of-word tokens."""
        words = alpha_words.to_numpy(zero_copy_only=False)
        texts = [
            " ".join(words[start : start + batch_size])
            for start in range(0, len(words), batch_size)
        ]
        ids = b"".join(self._ids(texts).to_pylist())
        word_ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        if len(word_ends) != len(words):
            return self._ids(words.tolist())
        offsets = np.append(0, word_ends * ID_TYPE.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = MAX_REMEMBERED_WORDS // 2
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.match_substring_regex(
            words.take(misses), f"^{_LETTERS_PATTERN}$"
        ).to_numpy(zero_copy_only=False)
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._known
        ) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._stem_ids(alpha_words),
                self._ids(other_words.to_pylist()),
            ]
        )
        self._known = pa.concat_arrays([self._known, alpha_words, other_words])
        return self._known_ids.take(cache_indices)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off trailing punctuation; leave other words unchanged.

    For example, ``Word,`` becomes ``word ,``, which has the same token ids.
    """
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words, _PUNCTUATION_PATTERN, r" \0")
    )
    return pc.if_else(
        pc.match_substring_regex(
            words, f"^{_LETTERS_PATTERN}(?:{_PUNCTUATION_PATTERN})?$"
        ),
        normalized,
        words,
    )


def _supports_word_caching(config: dict[str, Any]) -> bool:
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    first_step, *remaining_steps = (config.get("pre_tokenizer") or {}).get(
        "pretokenizers"
    ) or [None]
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return (
        normalizers == [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
        and first_step
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
