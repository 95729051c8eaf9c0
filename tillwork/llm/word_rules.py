"""Text normalisation and pre-tokenisation, as configured by a ``tokenizer.json`` file."""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillwork.llm.batches import (
    Words,
    to_list_array,
    code_points,
    map_characters,
    totals,
)

# In a byte-level vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(codepoint): byte
    for codepoint, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
}
# Default split pattern for byte-level vocabularies that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_CHUNK_SEPARATOR = "\0"


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text at the start of each whitespace run. No supported rule matches across these boundaries."""
    words = Words(texts)
    is_boundary = np.zeros(len(words.data) + 1, bool)
    is_boundary[words.ends] = ~np.isin(
        words.data[np.maximum(words.ends - 2, 0)], _UNICODE_SPACE_BYTES
    )
    is_boundary[words.text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        words.between(boundaries), np.searchsorted(boundaries, words.text_bounds)
    )


class PreTokenizer:
    """Splits chunks into words. Each special token becomes a separate word, listed in ``special_words``.

    Unicode tables differ between versions for recent characters. The few chunks that contain one fall back to
    the normaliser and pre-tokeniser of the ``tokenizers`` package, the format's reference implementation.
    """

    def __init__(self, config: dict):
        normalizer = config["normalizer"] or {"normalizers": []}
        self._steps = normalizer.get("normalizers", [normalizer])
        if any(
            step not in ({"type": "NFC"}, {"type": "Lowercase"}, _WHITESPACE_NORMALIZER)
            for step in self._steps
        ):
            raise ValueError(
                "the only supported normalisers are NFC, lower case and single spaces"
            )
        self._word = regex.compile(
            _word_pattern(config["pre_tokenizer"] or {"type": None})
        )
        fallback_config = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._package = Tokenizer.from_str(json.dumps(fallback_config))

        added_tokens = config["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            any(map(token.get, flags)) or regex.search(r"\s", token["content"])
            for token in added_tokens
        ):
            raise ValueError(
                "added tokens must be matched literally and hold no white space"
            )
        # Mark special tokens with a trailing space: no ordinary word has whitespace after other characters.
        self.special_words = {
            token["content"]: token["content"] + " " for token in added_tokens
        }
        longest_first = sorted(self.special_words, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        codepoints, offsets = code_points(chunks)
        fallback_mask = totals(map_characters(codepoints, _needs_fallback), offsets) > 0
        for special_token in self.special_words:
            fallback_mask |= pc.match_substring(chunks, special_token).to_numpy(False)
        joined_text = _CHUNK_SEPARATOR.join(
            pc.if_else(fallback_mask, "", chunks).to_numpy(False)
        )
        fallback_words = map(
            self._split_unusual, chunks.filter(fallback_mask).to_pylist()
        )
        tagged_chunks = zip(
            fallback_mask.tolist(),
            self._normalised(joined_text).split(_CHUNK_SEPARATOR),
        )
        words = (
            next(fallback_words) if use_fallback else self._word.findall(chunk)
            for use_fallback, chunk in tagged_chunks
        )
        return pa.array(words, pa.list_(pa.string()))

    def _normalised(self, text: str) -> str:
        for step in self._steps:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Lowercase":
                # The format lowercases each character independently, so sigma never takes its word-final form.
                text = text.replace("Σ", "σ").lower()
            else:
                text = regex.sub(r"\s+", " ", text)
        return text

    def _split_unusual(self, chunk: str) -> list[str]:
        words = []
        for part in self._special.split(chunk):
            if part in self.special_words:
                words.append(self.special_words[part])
            else:
                normalized = (
                    self._package.normalizer.normalize_str(part)
                    if self._steps
                    else part
                )
                pre_tokens = self._package.pre_tokenizer.pre_tokenize_str(normalized)
                words += [
                    bytes(map(CHAR_TO_BYTE.get, word)).decode()
                    for word, _ in pre_tokens
                ]
        return words


def _needs_fallback(character: str) -> bool:
    legacy_category = unicodedata.ucd_3_2_0.category(character)
    return (
        legacy_category == "Cn"
        or legacy_category != unicodedata.category(character)
        or character == _CHUNK_SEPARATOR
    )


def _word_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not any(
            regex.search(r"\s", word)
            for word in regex.findall(pattern, "a a\n1 1\n! !\n\n a")
        ):
            return pattern
    raise ValueError(
        "words must be the byte-level ones, or those of one pattern that leaves out white space"
    )
