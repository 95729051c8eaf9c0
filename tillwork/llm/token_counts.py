"""Counting tokens without keeping them. Each task encodes its own texts in batches, and only lengths leave it.

A batch is filled by bytes, not by rows, and a long text joins it in pieces, so an encoder's memory does not
depend on how long or uneven the texts are.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillwork.llm.batches import iter_slices
from tillwork.llm.rows import text_or_empty
from tillwork.llm.word_rules import CHAR_TO_BYTE
from tillwork.operators.tasks import pickle_by_value

Encoder = Callable[[list[str]], list[Sequence[int]]]

PIECE_CHARS = 16 << 10
BATCH_BYTES = 256 << 10

# Where a word ends: a letter or digit is followed by a space, a line end, or Western or East Asian punctuation.
_WORD_END = re.compile(r"(?<=[^\W_])[ \n,.;:!?、。，]")
# The pattern by which byte-level vocabularies divide a text into words.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTEXT_CHARS = 128
_RETRY_CHARS = 1024
# The rank encoder's pattern matcher can run out of stack on a longer stretch of white space.
_MAX_RANK_ENCODER_PIECE_SIZE = 1 << 18


class TokenCounter:
    """A vocabulary to count with: a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model).

    The file is read where the application starts, and travels with the tasks.
    """

    def __init__(self, path: str | PathLike):
        content = Path(path).read_bytes()
        kind = Path(path).suffix
        if kind == ".model":
            self.open = partial(_build_sentencepiece_encoder, content)
        elif kind == ".json":
            self.open = partial(
                (
                    _build_rank_encoder
                    if _merges_follow_ranks(content)
                    else _build_tokenizers_encoder
                ),
                content,
            )
        else:
            raise ValueError(f"expected a .json or .model file, not {path}")


def with_token_counts(
    docs: DataFrame,
    counter: TokenCounter,
    piece_chars: int = PIECE_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of the whole text, with nothing added, cut or padded. Nothing is shuffled.

    A null text has 0 of both. The string of a special token inside a text counts as the vocabulary's own
    library counts it by default. ``piece_chars`` and ``batch_bytes`` bound memory and change no count.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = counter.open()
        for batch in batches:
            yield from (
                count_tokens(texts, encode, piece_chars, batch_bytes)
                for texts in iter_slices(batch)
            )

    n_tokens = F.arrow_udf(pickle_by_value(count), "bigint")(text_or_empty())
    return docs.withColumns(
        {"n_bytes": F.octet_length(text_or_empty()).cast("long"), "n_tokens": n_tokens}
    )


def count_tokens(
    texts: pa.Array, encode: Encoder, piece_chars: int, batch_bytes: int
) -> pa.Array:
    """The number of tokens in each text. Equal pieces are encoded once."""
    is_long = pc.utf8_length(texts).to_numpy() > piece_chars
    cut = [
        list(split_at_token_boundaries(text, encode, piece_chars))
        for text in texts.filter(is_long).to_pylist()
    ]
    cut = pa.array(cut, pa.list_(texts.type))
    owners = np.concatenate(
        [
            np.flatnonzero(~is_long),
            np.flatnonzero(is_long)[cut.value_parent_indices().to_numpy()],
        ]
    )
    pieces = pa.concat_arrays([texts.filter(~is_long), cut.values]).dictionary_encode()
    batches = iter_slices(pieces.dictionary, batch_bytes)
    lengths = np.fromiter(
        (len(ids) for batch in batches for ids in encode(batch.to_pylist())), np.int64
    )
    counts = np.zeros(len(texts), np.int64)
    np.add.at(counts, owners, lengths[pieces.indices.to_numpy()])
    return pa.array(counts)


def split_at_token_boundaries(
    text: str, encode: Encoder, piece_chars: int
) -> Iterator[str]:
    """``text`` in pieces of ``piece_chars`` or a little more, which together encode as the whole does.

    A cut is made where a word ends, and only if the encoder gives the text around it the same ids with and
    without it. A stretch that has no such place stays whole, however long it is.
    """
    start, position = 0, piece_chars
    while word_end := _WORD_END.search(text, position):
        end = word_end.start()
        before = text[max(end - _CONTEXT_CHARS, start) : end]
        after = text[end : end + _CONTEXT_CHARS]
        # An encoder that puts a space in front of every text gives back one that is left out here.
        whole, left, *rights = map(
            list, encode([before + after, before, after, after.removeprefix(" ")])
        )
        joined = [left + right for right in rights]
        if whole in joined:
            yield text[start:end]
            start = end + joined.index(whole)
            position = start + piece_chars
        else:
            position = end + min(piece_chars, _RETRY_CHARS)
    yield text[start:]


def _build_sentencepiece_encoder(content: bytes) -> Encoder:
    return partial(SentencePieceProcessor(model_proto=content).encode, num_threads=1)


def _build_tokenizers_encoder(content: bytes) -> Encoder:
    # A task has one core, while the library would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _build_rank_encoder(content: bytes) -> Encoder:
    """The ids of ``_pipeline_encoder``, several times as fast, for a vocabulary whose merges follow its ranks."""
    declared = json.loads(content)
    specials = {token["content"]: token["id"] for token in declared["added_tokens"]}
    ids = declared["model"]["vocab"]
    ranks = {
        bytes(map(CHAR_TO_BYTE.get, token)): id_
        for token, id_ in ids.items()
        if token not in specials
    }
    encoding = Encoding(
        "ranks",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=specials,
    )
    pipeline = cache(partial(_build_tokenizers_encoder, content))

    def encode(text: str) -> Sequence[int]:
        if len(text) > _MAX_RANK_ENCODER_PIECE_SIZE:
            return pipeline()([text])[0]
        return encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    return lambda texts: list(map(encode, texts))


def _merges_follow_ranks(content: bytes) -> bool:
    """Whether this is plain byte-level BPE in which every token has one merge, in id order, and encodes to itself.

    Then two neighbours spell a token only if they are its merge, so merging by token rank takes the same steps.
    """
    declared = json.loads(content)
    model = declared["model"]
    splitter = declared["pre_tokenizer"] or {}
    added = declared["added_tokens"]
    extras = (
        declared["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        *(
            one is not other and one["content"].startswith(other["content"])
            for one in added
            for other in added
        ),
    )
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or any(extras):
        return False
    ids = model["vocab"]
    merge = Tokenizer.from_buffer(content).model.tokenize
    merged = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    ordinary = ids.keys() - {token["content"] for token in added}
    in_id_order = CHAR_TO_BYTE.keys() <= ordinary and merged == sorted(
        ordinary - CHAR_TO_BYTE.keys(), key=ids.get
    )
    return in_id_order and all(len(merge(token)) == 1 for token in merged)
