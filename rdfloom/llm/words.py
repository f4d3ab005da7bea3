"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Functions here run inside Arrow UDFs.  They work on the raw UTF-8 bytes of a
column of texts, so cost grows with bytes, not with Python objects.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_WORDS_AT_ONCE = 1 << 16
_BYTES_AT_ONCE = 1 << 21

_byte = np.arange(256)
_folded = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_is_space = (_byte == 32) | ((_byte >= 9) & (_byte <= 13))
_is_alnum = ((_byte >= 48) & (_byte <= 57)) | ((_folded >= 97) & (_folded <= 122)) | (_byte >= 128)


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the byte each one counts as."""

    inside: np.ndarray
    folded: np.ndarray


#: Words between ASCII white space, unchanged.
EXACT = Alphabet(~_is_space, _byte)
#: Words between ASCII white space; A-Z count as a-z.
SPACED = Alphabet(~_is_space, _folded)
#: Runs of letters, digits and non-ASCII characters; A-Z count as a-z.
ALNUM = Alphabet(_is_alnum, _folded)


class Words(NamedTuple):
    """The words of several texts, one after another.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte places in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def place(self) -> np.ndarray:
        """For each word, its place in its text, from 0."""
        return np.arange(len(self.hashes)) - np.repeat(self.first[:-1], np.diff(self.first))


@np.errstate(over="ignore")
def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of ``x`` spread over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_byte_value = mixed((_byte.astype(np.uint64) + np.uint64(1)) * np.uint64(_ODD))
_inverse = pow(_BASE, -1, 1 << 64)


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give memory that is free back to the system: Python workers live on between stages, beside their executor."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(texts: pa.Array, at_once: int = _BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """The column in slices of about ``at_once`` bytes; a longer text is a slice of its own."""
    release_memory()
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + at_once, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


def words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Find and hash the words of every text; a null has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.concatenate([alphabet.inside[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    value = _byte_value[alphabet.folded]
    hashes = np.empty(len(start), np.uint64)
    for i in range(0, len(start), _WORDS_AT_ONCE):
        s, e = start[i:i + _WORDS_AT_ONCE], end[i:i + _WORDS_AT_ONCE]
        low, n = s[0], e[-1] - s[0]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(value[data[low:e[-1]]] * _power(_BASE, n), out=total[1:])
        hashes[i:i + _WORDS_AT_ONCE] = (total[e - low] - total[s - low]) * _power(_inverse, n)[s - low]
    return Words(mixed(hashes), np.searchsorted(start, offsets), start, end, data)


_kept_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if len(_kept_powers.get(base, ())) < n:
        _kept_powers[base] = _powers(base, max(n, 1 << 19))
    return _kept_powers[base][:n]


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by its first word.

    Runs are built by doubling: two runs of n words give one of 2n.
    """

    def joined(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
        n = max(0, min(len(a), len(b) - shift))
        return mixed(a[:n] * np.uint64(_ODD) + b[shift:shift + n])

    out, done, block, length = None, 0, hashes, 1
    while True:
        if size & length:
            out = block if out is None else joined(out, block, done)
            done += length
        if done == size:
            return out
        block = joined(block, block, length)
        length *= 2


def whole(w: Words, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that lie within one text."""
    text = w.text_of_word()
    last = len(text) - size + 1
    return np.flatnonzero(text[:last] == text[size - 1:]) if last > 0 else np.empty(0, np.int64)


def each_text(w: Words) -> np.ndarray:
    """A hash of each text's word sequence; texts with equal words have equal hashes."""
    place = w.place().astype(np.uint64)
    terms = mixed(w.hashes + (place + np.uint64(1)) * np.uint64(_ODD))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mixed(total[w.first[1:]] - total[w.first[:-1]] + np.diff(w.first).astype(np.uint64))


def spans_of(covered: np.ndarray, w: Words) -> pa.Array:
    """Marked words as lists of [first word, word after the last, ...] of each text."""
    text = w.text_of_word()
    same = np.zeros(len(text) + 1, bool)
    same[1:-1] = text[1:] == text[:-1]
    left = np.concatenate([[False], covered])
    right = np.concatenate([covered, [False]])
    begin = np.flatnonzero(right & ~(left & same))
    end = np.flatnonzero(left & ~(right & same))
    place = w.place()
    bounds = np.empty(2 * len(begin), np.int32)
    bounds[::2] = place[begin]
    bounds[1::2] = place[end - 1] + 1
    return pa.ListArray.from_arrays(
        pa.array(2 * np.searchsorted(begin, w.first), pa.int32()), pa.array(bounds))


def marked(spans: pa.Array, w: Words) -> np.ndarray:
    """The words that lie within the spans (the reverse of ``spans_of``)."""
    change = np.zeros(len(w.hashes) + 1, np.int64)
    n = np.asarray(pc.fill_null(pc.list_value_length(spans), 0), np.int64)
    places = np.asarray(spans.flatten(), np.int64) + np.repeat(w.first[:-1], n)
    np.add.at(change, places[::2], 1)
    np.add.at(change, places[1::2], -1)
    return np.cumsum(change)[:-1] > 0


def without(texts: pa.Array, spans: pa.Array, alphabet: Alphabet) -> pa.Array:
    """Each text with its spans of words cut out, from a span's first character to its last.

    What stays around a cut keeps its own white space and punctuation.  A text
    without spans is returned as it is.
    """
    out = []
    for part in slices(texts):
        rows = spans.slice(len(out), len(part))
        if rows.null_count == len(rows) or not len(rows.flatten()):
            out += part.to_pylist()
            continue
        w = words(part, alphabet)
        for i, (text, cuts) in enumerate(zip(part.to_pylist(), rows.to_pylist(), strict=True)):
            if cuts:
                raw, first = text.encode(), w.first[i]
                origin = _text_start(w, part, i)
                kept, at = [], 0
                for b, e in zip(cuts[::2], cuts[1::2], strict=True):
                    kept.append(raw[at:w.start[first + b] - origin])
                    at = w.end[first + e - 1] - origin
                text = b"".join([*kept, raw[at:]]).decode()
            out.append(text)
    return pa.array(out, pa.string())


def _text_start(w: Words, part: pa.Array, i: int) -> int:
    """Where text ``i`` starts in the bytes of its slice."""
    return int(pc.sum(pc.fill_null(pc.binary_length(part.slice(0, i)), 0)).as_py() or 0)


def stretches(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``begin`` up to ``end``, wherever they stand."""
    n = len(hashes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, n), out=total[1:])
    return mixed((total[end] - total[begin]) * _power(_inverse, max(n, 1))[begin] + (end - begin).astype(np.uint64))


def least_place(values: np.ndarray, size: int) -> np.ndarray:
    """For every run of ``size`` values, the place of the least one, the first of equals."""
    packed = (values & ~np.uint64(0xFFFFFFFF)) | np.arange(len(values), dtype=np.uint64)
    length = 1
    while length < size:
        step = min(length, size - length)
        packed = np.minimum(packed[:len(packed) - step], packed[step:])
        length += step
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)
