"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import os
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.invented_texts import EDGE_CASE_TEXTS, generate_prose
from tickloom.llm import bpe, queries

RNG = random.Random(1)
TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    "It's 2024: we'll pay $12.50, THEY'VE said... isn't",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    *("a" * size for size in (2, 3, 47, 48, 49, 50, 3000)),
    "".join(RNG.choices("abcdehinorst", k=20_000)),
    "=" * 500 + "é" * 300,
    *(generate_prose(RNG, 200, lang) for lang in ("aa", "bb", "cc")),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request, tokenizer_dir):
    path = os.path.join(tokenizer_dir, request.param)
    return bpe.Vocabulary.from_file(path), Tokenizer.from_file(path)


def assert_matches_reference(pair, texts):
    vocabulary, reference = pair
    ids, offsets = vocabulary.encode(texts)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        reference.decode(text_ids, skip_special_tokens=False) for text_ids in expected
    ]


def test_encode_and_decode_match_reference(pair):
    assert_matches_reference(pair, TEXTS)
    assert_matches_reference(pair, [""])


def test_unicode_code_points_match_reference(pair):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 997),
    ]
    assert_matches_reference(
        pair,
        [
            " ".join(f"a{chr(cp)}̣!" for cp in code_points[i : i + 64])
            for i in range(0, len(code_points), 64)
        ],
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("aeinst '")),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference(pair, texts):
    assert_matches_reference(pair, texts)


def test_dataframe_round_trip_with_edge_case_and_duplicate_rows(
    documents, tokenizer_dir
):
    vocabulary = bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "no id"),
        (99, generate_prose(RNG, 500_000)),
    ]
    decoded = bpe.decode(bpe.encode(documents(rows), vocabulary), vocabulary).collect()
    assert sorted(map(tuple, decoded), key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )
    assert bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(1, None), (2, [0, None, -5, 10**6, 1])], "doc_id bigint, token_ids array<int>"
    )
    assert dict(bpe.decode(df, vocabulary).collect()) == {1: "", 2: '! "'}


def test_rejects_unsupported_tokenizer_config(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, queries.WORD_VOCABULARY_FILE)) as file:
        config = json.load(file)
    with pytest.raises(ValueError, match="StripAccents"):
        bpe.Vocabulary(config | {"normalizer": {"type": "StripAccents"}})


def test_token_digests_match_reference(spark, sample_dir, tokenizer_dir):
    reference = Tokenizer.from_file(
        os.path.join(tokenizer_dir, queries.WORD_VOCABULARY_FILE)
    )
    expected = set()
    for doc_id, text in (
        queries.load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        set(map(tuple, queries.token_digests(spark, sample_dir).collect())) == expected
    )
