"""Compare token counts with each reference tokenizer's output on unsplit text."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.tables import collect_row_counts
from tillwork.llm.queries import token_lengths
from tillwork.llm.token_counts import (
    Encoder,
    TokenCounter,
    count_tokens,
    split_at_token_boundaries,
    with_token_counts,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
# Synthetic fragments whose tokenization could change if the text is split next to them.
FRAGMENTS = [
    *" \n\t,.!?'▁。，é́ \x1cΣ7字\U0001f372\0",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "</s>",
]


@cache
def library(path: Path):
    """Return a function that encodes text to token IDs using the tokenizer file's reference library."""
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(path: Path) -> Encoder:
    return TokenCounter(path).open()


def test_sample_token_counts_match_reference(spark, sample, sample_docs, tokenizer_dir):
    encode = library(tokenizer_dir / TOKENIZER_FILES[0])
    expected = {}
    for row in sample_docs:
        token_count = len(encode(row["text"] or ""))
        expected[
            row["doc_id"],
            len((row["text"] or "").encode()),
            token_count,
            token_count > 512,
        ] = 1
    assert collect_row_counts(token_lengths(spark, sample)) == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows_preserve_columns_and_match_reference_counts(
    spark, tokenizer_dir, name
):
    docs_df = documents(
        spark, EDGE_CASE_ROWS, (*CONFLICTING_COLUMNS, "n_tokens", "n_bytes")
    )
    counts_df = with_token_counts(
        docs_df, TokenCounter(tokenizer_dir / name), piece_chars=500, batch_bytes=4000
    )
    assert counts_df.columns == docs_df.columns
    rows = counts_df.collect()
    assert [row[:3] for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        assert row.n_tokens == len(library(tokenizer_dir / name)(row.text or ""))
        assert row.n_bytes == len((row.text or "").encode()) and row["key"] == "key"


def test_empty_input_returns_empty_result_with_count_columns(no_docs, tokenizer_dir):
    counts_df = with_token_counts(
        no_docs, TokenCounter(tokenizer_dir / TOKENIZER_FILES[0])
    )
    assert counts_df.collect() == [] and counts_df.columns[-2:] == [
        "n_bytes",
        "n_tokens",
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    fragments=st.lists(st.sampled_from(FRAGMENTS), max_size=60),
    piece_chars=st.integers(1, 9),
)
def test_chunked_encoding_matches_full_text_encoding(
    tokenizer_dir, name, fragments, piece_chars
):
    text = "".join(fragments)
    encode = encoder(tokenizer_dir / name)
    encoded_chunks = encode(list(split_at_token_boundaries(text, encode, piece_chars)))
    assert [token for chunk in encoded_chunks for token in chunk] == library(
        tokenizer_dir / name
    )(text)


def test_rank_based_bpe_matches_reference_across_unicode(tokenizer_dir):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]
    for start in range(0, len(code_points), 4096):
        text = "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 4096]
        )
        assert list(encoder(tokenizer_dir / TOKENIZER_FILES[0])([text])[0]) == library(
            tokenizer_dir / TOKENIZER_FILES[0]
        )(text)


@pytest.mark.parametrize(
    ("name", "script"),
    [*((name, "spaced") for name in TOKENIZER_FILES), (TOKENIZER_FILES[0], "unspaced")],
)
def test_batch_byte_size_is_bounded_for_skewed_text_lengths(
    tokenizer_dir, name, script
):
    text = LONG_TEXT if script == "spaced" else "今天天气很好，" * 9000
    batch_sizes = []
    texts = [text, *(f"short text {i}" for i in range(3000)), ""]

    def encode_and_record_size(batch: list[str]):
        batch_sizes.append(sum(len(chunk.encode()) for chunk in batch))
        return encoder(tokenizer_dir / name)(batch)

    counts = count_tokens(
        pa.array(texts), encode_and_record_size, piece_chars=300, batch_bytes=8000
    )
    assert counts.to_pylist() == [
        len(library(tokenizer_dir / name)(text)) for text in texts
    ]
    assert 8000 <= max(batch_sizes) < 9000


@pytest.mark.parametrize(
    "text", ["a" * 100_000, " " * 1_100_000 + "end"], ids=["letters", "spaces"]
)
def test_text_without_safe_split_point_matches_reference_count(tokenizer_dir, text):
    counts = count_tokens(
        pa.array([text]),
        encoder(tokenizer_dir / TOKENIZER_FILES[0]),
        piece_chars=100,
        batch_bytes=1000,
    )
    assert counts.to_pylist() == [
        len(library(tokenizer_dir / TOKENIZER_FILES[0])(text))
    ]


def test_rejects_unsupported_tokenizer_format(tokenizer_dir):
    with pytest.raises(ValueError, match="expected a .json or .model"):
        TokenCounter(tokenizer_dir / "byte_bpe_50k.tiktoken")
