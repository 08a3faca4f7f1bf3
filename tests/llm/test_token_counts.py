import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, multiset, make_random_text
from tickgrove.llm.token_counts import count_tokens
from tickgrove.llm.tokenizer import Encoder, pack_ids, get_tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Fragments whose tokenization depends on the adjacent text.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u180e",
    "\x1c",
    "\x85",
    "'",
    "'ll",
    "s",
    "the",
    "ΟΔΟΣ",
    "İ",
    "e",
    "\u0301",
    "\u0323",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "!!",
    "7",
    "2025",
    "😀",
    "漢字",
    "\u1100",
    "\u1161",
    "\u11a8",
    "ﬁ",
    "\u212b",
    "\0",
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"), cache_words=50)


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=3)),
        max_size=30,
    ).map("".join)
)
def test_encoder_matches_tokenizers_library(name, text):
    assert encoder(name).ids(pa.array([text])) == [
        pack_ids(reference_token_ids(name, text))
    ]


def test_unsupported_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(TOKENIZER_FILES[1])).read_text("utf-8")
    )
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    assert Encoder(json.dumps(tokenizer_config)).ids(pa.array(["a b"])) == [
        pack_ids(reference_token_ids(TOKENIZER_FILES[1], "c"))
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_whole_text_counts(spark, name):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(250))))
        for doc_id in range(600)
    ] + EDGE_CASE_ROWS
    counts = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(name),
        chunk_chars=80,
        overlap_chars=32,
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    assert multiset(row[:3] for row in counts) == multiset(expected)
    assert sum(row.n_chunks > 2 and row.overlap_chars == 32 for row in counts) > 200


def test_overlap_grows_only_for_documents_with_misaligned_chunks(
    spark, nothing_is_small
):
    filler_text = make_random_text("around", 1500)
    rows = [
        (1, filler_text),
        (2, f"{filler_text} {'ab' * 150} {filler_text}"),
        (3, "ab" * 1500),
        (4, "e" + "\u0301" * 2000 + "\u0323 end"),
    ]
    counts = sorted(
        count_tokens(
            documents(spark, rows), get_tokenizer_path(TOKENIZER_FILES[0]), 128, 32
        ).collect()
    )
    assert [row.n_tokens for row in counts] == [
        len(reference_token_ids(TOKENIZER_FILES[0], text)) for _, text in rows
    ]
    assert [(row.overlap_chars, row.n_chunks > 1) for row in counts[:3]] == [
        (32, True),
        (256, True),
        (2048, False),
    ]
