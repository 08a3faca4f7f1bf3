"""Tokenize text in Spark tasks with a ``tokenizers`` JSON file, caching token ids per word."""

from __future__ import annotations

import json
import os
import re
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from tickgrove.llm.rank_bpe import build_tiktoken_encoding, flag_unsupported_texts

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# A full cache uses about 170 MB per Python worker.
MAX_CACHED_WORDS = 1_000_000

# A space preceded by non-whitespace is a safe split point. The second pattern (RE2) matches all other preceded spaces.
_SAFE_SPLIT_PATTERN = re.compile(r" (?<=[^\s\u180e] )")
_CONSECUTIVE_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}\x{180e}] "

# Normalizers and pre-tokenizers that process the two sides of a safe split point independently.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WHITESPACE_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class BroadcastTokenizer:
    """Broadcasts a tokenizer file to the executors. Each Python worker reuses its `Encoder` across tasks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._state: Broadcast = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encoder(self) -> Encoder:
        state = self._state.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


class Encoder:
    """Encodes texts to the same ids as ``tokenizers``, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, cache_words: int = MAX_CACHED_WORDS) -> None:
        config = json.loads(definition)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_rank = build_tiktoken_encoding(config, self._library)
        self._restarts_at_spaces = _restarts_at_spaces(config)
        self._after_space = _WordCache(self._library, cache_words)
        self.longest_added_token = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )

    def ids(self, texts: pa.Array) -> list[bytes]:
        if not self._by_rank:
            return self._word_by_word(texts)
        unsupported_mask = flag_unsupported_texts(texts)
        fallback_ids = iter(self._word_by_word(texts.filter(unsupported_mask)))
        return [
            (
                next(fallback_ids)
                if is_unsupported
                else self._by_rank.encode_to_numpy(
                    text, allowed_special="all"
                ).tobytes()
            )
            for text, is_unsupported in zip(texts.to_pylist(), unsupported_mask)
        ]

    def head(self, text: str, min_chars: int) -> Encoding:
        """Encode at least the first ``min_chars`` characters of ``text``, with offsets."""
        split_match = (
            _SAFE_SPLIT_PATTERN.search(text, min_chars)
            if self._restarts_at_spaces
            else None
        )
        return self._library.encode(
            text[: split_match.start()] if split_match else text,
            add_special_tokens=False,
        )

    def tail(self, text: str, min_chars: int) -> tuple[Encoding, int]:
        """Encode at least the last ``min_chars`` characters of ``text``. Return the encoding and its base offset."""
        end = max(len(text) - min_chars, 0)
        split_match = (
            _SAFE_SPLIT_PATTERN.search(text, max(end - min_chars, 0), end)
            if self._restarts_at_spaces
            else None
        )
        base_offset = split_match.start() if split_match else 0
        return (
            self._library.encode(text[base_offset:], add_special_tokens=False),
            base_offset,
        )

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        if not self._restarts_at_spaces:
            return [_encode_packed(self._library, text) for text in texts.to_pylist()]
        regex_mask = pc.match_substring_regex(
            texts, _CONSECUTIVE_WHITESPACE_PATTERN
        ).to_pylist()
        word_lists = (
            _SAFE_SPLIT_PATTERN.split(text) if needs_regex else text.split(" ")
            for text, needs_regex in zip(texts.to_pylist(), regex_mask)
        )
        return [
            _encode_packed(self._library, words[0])
            + b"".join(map(self._after_space.__getitem__, words[1:]))
            for words in word_lists
        ]


class _WordCache(dict):
    """Caches token ids of space-prefixed words. When full, evicts the newest entries, which tend to be the rarest."""

    _LONGEST_WORD = 64

    def __init__(self, tokenizer: Tokenizer, capacity: int) -> None:
        self._library = tokenizer
        self._capacity = capacity

    def __missing__(self, word: str) -> bytes:
        ids = _encode_packed(self._library, " " + word)
        if len(word) <= self._LONGEST_WORD:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = ids
        return ids


def _encode_packed(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    )


def _restarts_at_spaces(config: dict) -> bool:
    """Return whether the config guarantees that splitting a text at safe split points preserves its token ids."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    def matches_any(step: dict, allowed_steps: list[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in entry.items())
            for entry in allowed_steps
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WHITESPACE_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
