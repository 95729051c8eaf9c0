"""Test BPE encoding against the tokenizers package, and merging against a naive reference implementation."""

import json
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.tables import collect_rows
from tillwork.llm.batches import lengths_to_offsets
from tillwork.llm.bpe import Vocabulary, detokenize, tokenize
from tillwork.llm.merge_tree import MergeRules, merge_words
from tillwork.llm.queries import VOCABULARY_FILE, token_digests

MERGE_RULES = [
    (0, 0, 3),
    (1, 2, 4),
    (3, 3, 5),
    (0, 1, 6),
    (3, 0, 7),
    (4, 4, 8),
    (2, 6, 9),
]
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "\0",
    "ΑΣ",
    "İ",
    "ß",
    "é",
    "̸",
    "'S",
    "'ll",
    "a",
]
EDGE_CASE_STRINGS += [
    "12",
    "<",
    "\U0001f600",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
]


def merged_plainly(word: list[int]) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGE_RULES)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], MERGE_RULES[rank][2], *word[index + 2 :]]
    return word


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=8))
def test_merges_leftmost_lowest_rank_pair_first(words):
    symbols, offsets = np.array(sum(words, []), np.int32), lengths_to_offsets(
        list(map(len, words))
    )
    tokens, offsets = merge_words(symbols, offsets, MergeRules(MERGE_RULES))
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(merged_plainly, words)
    )


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_package(tokenizer_dir, name):
    rng = Random(1)

    def random_piece() -> str:
        random_char = chr(
            rng.choice([rng.randrange(0x3000), rng.randrange(0xE000, 0x20000)])
        )
        return rng.choice(EDGE_CASE_STRINGS) if rng.random() < 0.6 else random_char

    texts = [
        "a" * 3001,
        "the" * 500,
        *(
            "".join(random_piece() for _ in range(rng.randrange(12)))
            for _ in range(4000)
        ),
    ]
    vocabulary = Vocabulary(tokenizer_dir / name)
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


def test_edge_case_rows_round_trip(spark, odd_docs, no_docs, tokenizer_dir):
    vocabulary = Vocabulary(tokenizer_dir / "byte_bpe_50k.json")
    encoded_df = tokenize(odd_docs.withColumn("token_ids", odd_docs.source), vocabulary)
    decoded_df = encoded_df.withColumn(
        "text", detokenize("token_ids", vocabulary)
    ).drop("token_ids")
    assert collect_rows(decoded_df) == [
        (doc_id, text or "", source, *CONFLICTING_COLUMNS)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    invalid_ids_df = spark.sql(
        "VALUES array(64, -1, NULL, 9999999), NULL AS stray (ids)"
    )
    assert collect_rows(invalid_ids_df.select(detokenize("ids", vocabulary))) == [
        ("a",),
        ("",),
    ]
    assert tokenize(no_docs, vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    config = json.loads((tokenizer_dir / VOCABULARY_FILE).read_text("utf-8"))
    for override in (
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": None},
        {"decoder": {"type": "Fuse"}},
    ):
        (tmp_path / "changed.json").write_text(json.dumps(config | override))
        with pytest.raises(ValueError):
            Vocabulary(tmp_path / "changed.json")


def test_sample_digests_match_reference_tokenizer(
    spark, sample, sample_docs, tokenizer_dir
):
    reference = Tokenizer.from_file(str(tokenizer_dir / VOCABULARY_FILE))
    expected = set()
    for row in sample_docs:
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.add(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert set(collect_rows(token_digests(spark, sample, tokenizer_dir))) == expected
