"""Test token alignment against a reference that tokenizes whole texts and links tokens byte by byte.

All texts are synthetic.
"""

import hashlib
import pickle
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.invented_texts import EDGE_CASE_TEXTS, generate_prose
from tickloom.llm import alignment, perfect_hash, queries
from tickloom.llm.perfect_hash import PerfectHash
from tickloom.llm.tokenizer_pair import TokenizerPair

AWKWARD = [
    " ",
    "a ",
    "  a  b   ",
    "a\n b    c   d",
    "it 's we're",
    "<s>x</s> <|endoftext|> <0x41>",
    "a▁b",
]


@pytest.fixture(scope="module")
def pair(tokenizer_dir):
    return queries.load_tokenizer_pair(tokenizer_dir)


@pytest.fixture(scope="module")
def whole_tokens(tokenizer_dir):
    """Return a function that encodes a whole text into ``(token id, byte length)`` pairs with each tokenizer."""
    a_path, b_path = (
        f"{tokenizer_dir}/{name}" for name in queries.ALIGNMENT_VOCABULARY_FILES
    )
    a = Tokenizer.from_file(a_path)
    b = SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True

    def decode_piece(token_id):
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text):
        b_ids = b.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return [], []
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids
        return [(a_id, len(a.id_to_token(a_id))) for a_id in a_ids], [
            (b_id, len(decode_piece(b_id))) for b_id in b_ids
        ]

    return tokenize


def brute_force(rows, whole_tokens):
    aligned = []
    for doc_id, text in rows:
        a, b = encodings = whole_tokens(text)
        byte_to_token = (
            [index for index, (_, length) in enumerate(tokens) for _ in range(length)]
            for tokens in encodings
        )
        links = [
            (a[a_index][0], b[b_index][0])
            for a_index, b_index in set(zip(*byte_to_token, strict=True))
        ]
        end_offsets = [
            list(accumulate(length for _, length in tokens)) for tokens in encodings
        ]
        shared_ends = set(end_offsets[0]) & set(end_offsets[1])
        id_groups = (
            "".join(
                f"{token_id}{' ' if end in shared_ends else ','}"
                for (token_id, _), end in zip(tokens, ends, strict=True)
            ).split()
            for tokens, ends in zip(encodings, end_offsets, strict=True)
        )
        groups = ";".join(map("|".join, zip(*id_groups, strict=True)))
        aligned.append(((doc_id, len(a), len(b), len(shared_ends)), links, groups))
    counts = Counter(link for _, links, _ in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_stats, links, groups in aligned:
        num_best_links = sum(counts[link] == max_counts[link[1]] for link in links)
        yield *doc_stats, len(links), num_best_links, sum(
            counts[link] for link in links
        ), groups


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=60), st.integers(0, 3000))
@settings(deadline=None, max_examples=40)
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(
    random_keys, num_sequential_keys
):
    keys = np.array(sorted(random_keys | set(range(num_sequential_keys))), np.int64)
    index = PerfectHash.build(np.concatenate([keys[::-1], keys]))
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert (index.slots(np.setdiff1d(np.arange(-50, 4000), keys)) == -1).all()


def test_deep_tree_aggregation_sums_counts_across_blocks(spark):
    size = perfect_hash.BLOCK_SLOTS + 10
    counts_df = spark.range(0, 3 * (size + 5), numPartitions=7).selectExpr(
        f"id % {size + 5} AS key", "id AS count"
    )
    index = PerfectHash.build(np.arange(size))
    assert (
        perfect_hash.tree_aggregate_counts(counts_df, index, fan_in=2)
        == 3 * index.keys + 3 * (size + 5)
    ).all()


@given(
    st.lists(
        st.text(" \t\n\r\x1c\x85  　▁'sa1.à日") | st.text(), min_size=1, max_size=8
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_whole_text_encoding(pair, whole_tokens, texts):
    for text, *encodings in zip(texts, *pair.encode(pa.array(texts)), strict=True):
        actual = [
            np.frombuffer(encoding.as_py(), pair.id_type).tolist()
            for encoding in encodings
        ]
        assert actual == [
            [token_id for token_id, _ in tokens] for tokens in whole_tokens(text)
        ]


@pytest.mark.parametrize("table_pairs", [alignment.TABLE_PAIRS, 700])
def test_edge_cases_match_brute_force_with_one_or_multiple_tables(
    documents, pair, whole_tokens, table_pairs
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *AWKWARD,
        *(generate_prose(rng, 60, lang) for lang in ("aa", "bb", "cc")),
        generate_prose(rng, 90_000),
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (3, "x"), (3, "same id"), (None, "no id")]
    assert_same_rows(
        alignment.align(documents(rows), pair, table_pairs),
        brute_force(rows, whole_tokens),
    )


def test_only_rare_links_are_looked_up_in_later_tables(
    spark, pair, whole_tokens, monkeypatch, tight_limits
):
    # Every task sees the filler. Its "7" ends a word in every text, but one text has far more standalone "7" tokens.
    filler = "the cat sat on the mat " * 200 + "1997"
    suffixes = [
        "7 " * 50,
        "red green blue",
        "north south east",
        "one two six",
        "sun moon star",
        "oak elm ash",
    ]
    rows = [(None, f"{filler} {suffix}") for suffix in [*suffixes, "", ""]]
    corpus_df = (
        spark.createDataFrame(rows, "doc_id bigint, text string")
        .coalesce(1)
        .repartition(4)
    )
    materialized = []
    original_materialize = alignment.materialize
    monkeypatch.setattr(
        alignment,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )

    expected = list(brute_force(rows, whole_tokens))
    assert_same_rows(alignment.align(corpus_df, pair, table_pairs=12), expected)
    pending_counts = [
        df.selectExpr("sum(length(keys)) / 8").first()[0]
        for df in materialized
        if "keys" in df.columns
    ]
    assert (
        len(pending_counts) > 1
        and pending_counts[-1] == 0
        and pending_counts[0] < sum(row[4] for row in expected) / 50
    )
    assert sum("a_ids" in df.columns for df in materialized) == 1


def test_handles_empty_first_table_when_all_pairs_are_equally_rare(
    documents, pair, whole_tokens
):
    rows = [(1, "seven unremarkable words in 1 lonely text")]
    assert_same_rows(
        alignment.align(documents(rows), pair, table_pairs=6),
        brute_force(rows, whole_tokens),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_corpus_without_tokens_returns_zero_counts(documents, pair, rows):
    assert_same_rows(
        alignment.align(documents(rows), pair),
        [(row[0], 0, 0, 0, 0, 0, 0, "") for row in rows],
    )


def test_rejects_tokenizer_that_normalizes_text(tokenizer_dir):
    with pytest.raises(ValueError, match="plain byte-level"):
        file_names = queries.WORD_VOCABULARY_FILE, queries.ALIGNMENT_VOCABULARY_FILES[1]
        TokenizerPair.from_files(*(f"{tokenizer_dir}/{name}" for name in file_names))


def test_token_alignments_match_brute_force_on_sample_data(
    spark, sample_dir, whole_tokens
):
    rows = collect_rows(
        queries.load(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = brute_force(rows, whole_tokens)
    expected_hashed = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    ]
    assert_same_rows(queries.token_alignments(spark, sample_dir), expected_hashed)


def test_broadcasts_deserialize_without_package_on_executors(
    spark, documents, pair, monkeypatch
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    alignment.align(documents([(1, "a b")]), pair)
    tables = [value for value in broadcast_values if not isinstance(value, bytes)]
    assert len(tables) == 3 and b"tickloom.llm" not in pickle.dumps(tables)
