"""Whole-array text handling inside tasks.

Ragged data is held flat, with ``bounds``: item ``i`` owns ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.operators.tasks import pickle_by_value

SLICE_SIZE = 4 << 20

# The bytes that end a sentence when white space follows, and those that may stand between the two.
_ASCII_TERMINATORS = list(b".!?")
_ASCII_CLOSING_MARKS = list(b"\"')]")
# The same for other scripts, where no space need follow: Armenian, Arabic, Indic, Burmese, Ethiopic, Khmer and CJK.
_UNICODE_TERMINATORS = list(map(ord, "։؟۔।॥။።។。！？｡"))
_UNICODE_CLOSING_MARKS = list(map(ord, "’”」』）"))
# Where the blocks of scripts without spaces begin and end: Thai and Lao, Burmese, Khmer, kana, and ideographs.
_UNSPACED_BLOCKS = [
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
]


def apply_in_slices(
    column: Column | str,
    step: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = SLICE_SIZE,
) -> Column:
    """``step`` as a column expression. To bound its memory, it sees about ``size`` bytes or items at a time."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(step, iter_slices(batch, size))

    return F.arrow_udf(pickle_by_value(over_slices), returns)(column)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Cut strings or lists into consecutive runs of about ``size``. No value is ever cut."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    runs = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(runs, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the item that owns it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def totals(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each item's values, along the first axis; 0 where it has none."""
    filled = np.diff(bounds) > 0
    sums = np.zeros((len(filled), *values.shape[1:]), dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, and their bounds. A null string is empty."""
    strings = strings.cast(pa.large_string()).fill_null("")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all strings, and their bounds."""
    data, _ = utf8_bytes(strings)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def map_characters(points: np.ndarray, value_of: Callable[[str], int]) -> np.ndarray:
    """``value_of`` for every code point, called once per distinct character."""
    table = np.bincount(points).astype(np.uint32)
    present = np.flatnonzero(table)
    table[present] = [value_of(chr(point)) for point in present]
    return table[points]


def is_unspaced(points: np.ndarray) -> np.ndarray:
    """Whether each code point belongs to a script that puts no spaces between words."""
    return np.searchsorted(_UNSPACED_BLOCKS, points, side="right") % 2 == 1


def decode_multibyte_chars(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points from U+0580 to U+FFFF in UTF-8 ``data``, and the bytes at which they start and end."""
    starts = np.flatnonzero((data >= 0xD6) & (data < 0xF0))
    lead, second, third = (
        data.take(starts + offset, mode="clip").astype(np.int32) for offset in range(3)
    )
    points = (lead & 0x1F) << 6 | second & 0x3F
    has_third = lead >= 0xE0
    return (
        np.where(has_third, points << 6 | third & 0x3F, points),
        starts,
        starts + 2 + has_third,
    )


def _find_unicode_sentence_ends(
    data: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """The byte positions after each run of wide stops and closing marks that has a stop in it."""
    points, starts, ends = decode_multibyte_chars(data)
    is_mark = np.isin(points, _UNICODE_TERMINATORS + _UNICODE_CLOSING_MARKS)
    points = points[is_mark]
    starts = starts[is_mark]
    ends = ends[is_mark]
    is_last = (ends != np.append(starts, -1)[1:]) | np.isin(ends, text_bounds)
    stops_so_far = np.isin(points, _UNICODE_TERMINATORS).cumsum()[is_last]
    return ends[is_last][np.diff(stops_so_far, prepend=0) > 0]


class Words:
    """The runs between ASCII white space in some texts, as byte ranges ``starts`` to ``ends`` of ``data``.

    ``bounds`` divides the words among the texts, and ``text_bounds`` the bytes. With ``all_scripts``, a word
    and its sentence also end at ``stops``: after a sentence stop of a script other than Latin, Greek or Cyrillic.
    """

    def __init__(self, texts: pa.Array, all_scripts: bool = False):
        self.data, self.text_bounds = utf8_bytes(texts)
        self.stops = (
            _find_unicode_sentence_ends(self.data, self.text_bounds)
            if all_scripts
            else np.empty(0, int)
        )
        solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_edge = np.zeros(len(solid) + 1, bool)
        is_edge[1:-1] = solid[1:] != solid[:-1]
        is_edge[self.text_bounds] = is_edge[self.stops] = True
        self._edges = np.flatnonzero(is_edge)
        self._is_word = solid[self._edges[:-1]]
        self.starts, self.ends = (
            self._edges[:-1][self._is_word],
            self._edges[1:][self._is_word],
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def between(self, cuts: np.ndarray) -> pa.Array:
        """The strings from each byte position in ``cuts`` to the next."""
        return pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(self.data)
        )

    def strings(self) -> pa.Array:
        return self.between(self._edges).filter(self._is_word)

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the words with nothing between them, and their bounds."""
        return utf8_bytes(self.strings())

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's place among them. Most words repeat, so this saves most work."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class Sentences:
    """Runs of words that end in a full stop, question or exclamation mark, or with their line.

    ``word_bounds`` divides the words among the sentences, and ``bounds`` the sentences among the texts.
    The bytes from ``starts`` to ``ends`` include the white space that follows a sentence.
    """

    def __init__(self, words: Words):
        last = words.data[words.ends - 1]
        before_last = words.data[np.maximum(words.ends - 2, words.starts)]
        opens = np.zeros(len(last) + 1, bool)
        opens[1:] = np.isin(last, _ASCII_TERMINATORS) | (
            np.isin(last, _ASCII_CLOSING_MARKS)
            & np.isin(before_last, _ASCII_TERMINATORS)
        )
        opens[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        opens[words.bounds] = opens[np.searchsorted(words.starts, words.stops)] = True
        self.word_bounds = np.flatnonzero(opens)
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.texts = offsets_to_parent_indices(self.bounds)
        cuts = np.append(words.starts, len(words.data))[self.word_bounds]
        self.starts, self.ends = cuts[:-1], np.minimum(
            cuts[1:], words.text_bounds[self.texts + 1]
        )
