"""Byte-level BPE encoding and decoding. Each task processes its own partition, with no shuffle."""

import json
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillwork.llm.batches import (
    apply_in_slices,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    utf8_bytes,
)
from tillwork.llm.merge_tree import MergeRules, merge_words
from tillwork.llm.word_rules import CHAR_TO_BYTE, PreTokenizer, split_into_chunks

_BATCH_BYTES = 8 << 20
_BATCH_TOKEN_IDS = 1 << 18


class Vocabulary:
    """A byte-level BPE vocabulary loaded from ``tokenizer.json``, with an optional end-of-word suffix.

    The file is read on the driver, and its lookup tables are serialized with the tasks.
    """

    def __init__(self, path: str | PathLike):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = config["decoder"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError("the decoder must be the byte-level one, or none")
        self._rules = PreTokenizer(config)

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_words = pa.array(
            map(self._rules.special_words.get, special_tokens), pa.string()
        )
        self._special_ids = pa.array(
            [[id_] for id_ in special_tokens.values()], pa.list_(pa.int32())
        )

        id_to_bytes = {
            id_: bytes(map(CHAR_TO_BYTE.get, token)) if decoder else token.encode()
            for token, id_ in vocab.items()
        }
        id_to_bytes |= {
            id_: content.encode() for content, id_ in special_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Chunks are deduplicated before splitting, and words before merging."""
        chunks = split_into_chunks(texts)
        distinct_chunks = chunks.values.dictionary_encode()
        words = self._rules.split(distinct_chunks.dictionary)
        distinct_words = words.values.dictionary_encode()
        ids_by_word = self._merge(distinct_words.dictionary).take(
            distinct_words.indices
        )
        ids_by_chunk = _concatenate(ids_by_word, words.offsets).take(
            distinct_chunks.indices
        )
        return _concatenate(ids_by_chunk, chunks.offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        known_tokens = to_list_array(
            tokens.drop_null(),
            lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
        )
        joined = pc.binary_join(known_tokens, self._separator).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        merged = to_list_array(*merge_words(symbols, offsets, self._merges))
        special_indices = (
            pc.index_in(words, self._special_words).fill_null(-1).to_numpy()
        )
        indices = np.where(
            special_indices < 0, np.arange(len(words)), len(words) + special_indices
        )
        return pa.concat_arrays([merged, self._special_ids]).take(indices)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for the full text, with no inserted tokens or truncation. Null text yields no tokens.

    A special token's string appearing in the text is encoded as that token.
    """
    ids = apply_in_slices(
        "text", lambda texts: vocabulary.encode(texts), "array<int>", _BATCH_BYTES
    )
    return docs.withColumn("token_ids", ids)


def detokenize(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ``token_ids`` to text, including special tokens and skipping null or unknown ids.

    A null list decodes to an empty string. If the vocabulary has no decoder, the raw tokens are joined with spaces.
    """
    return apply_in_slices(
        token_ids, lambda ids: vocabulary.decode(ids), "string", _BATCH_TOKEN_IDS
    )


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        decoded = pa.concat_arrays(
            list(map(vocabulary.decode, iter_slices(ids, _BATCH_TOKEN_IDS)))
        )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return apply_in_slices(
        text,
        encode_and_decode,
        "struct<token_ids: array<int>, decoded: string>",
        _BATCH_BYTES,
    )


def _concatenate(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
