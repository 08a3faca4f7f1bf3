"""Byte-level BPE via ``tiktoken``: several times faster, and used when its ids provably match ``tokenizers``."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Split pattern of the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that regex engines may classify differently, and long whitespace runs that cause heavy backtracking.
_UNSUPPORTED_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}]|[\p{Z}\p{Cc}]{100}"

# In a byte-level vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
_PRINTABLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_BY_CODE_POINT = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=256)
)


def build_tiktoken_encoding(
    config: dict, tokenizer: Tokenizer
) -> tiktoken.Encoding | None:
    """Build an encoding with the same token ids as ``tokenizer``, or return None if ``config`` is incompatible.

    ``tiktoken`` merges the adjacent pair that forms the lowest token id, whereas ``tokenizers`` follows a merge list.
    The two agree if ids increase in merge order and ``tokenizer`` encodes every token as itself. The guarantee does
    not cover texts flagged by `flag_unsupported_texts`.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and len(added_tokens) <= 1
        and not any(
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        return None
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *_BYTE_BY_CODE_POINT]), *merged_tokens]
    vocab = model["vocab"]
    if not all(
        token in vocab and len(tokenizer.model.tokenize(token)) == 1 for token in tokens
    ):
        return None
    if any(
        vocab[prev_token] >= vocab[next_token]
        for prev_token, next_token in zip(merged_tokens, merged_tokens[1:])
    ):
        return None
    ranks = {
        token.translate(_BYTE_BY_CODE_POINT).encode("latin-1"): vocab[token]
        for token in tokens
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "ranks",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def flag_unsupported_texts(texts: pa.Array) -> list[bool]:
    return pc.match_substring_regex(texts, _UNSUPPORTED_PATTERN).to_pylist()
