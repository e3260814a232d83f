"""Hashed words and word shingles of whole texts, computed on Arrow buffers with numpy.

A text column arrives as one UTF-8 buffer and row offsets. Words are runs of
bytes of a given class; each gets a 64-bit polynomial hash taken from prefix
sums, so no Python string is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; only a single longer text makes a larger block.
BLOCK_BYTES = 1_000_000
#: Bytes hashed at once, as hashing takes some fifty times their size; only a single longer word makes a larger piece.
PIECE_BYTES = 100_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = np.uint64


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Table over the 256 byte values: True where a byte belongs to a word."""
    table = np.ones(256, dtype=bool)
    for first, last in excluded:
        table[first:last + 1] = False
    return table


#: Everything but ASCII white space.
NOT_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


#: Random odd value per byte; for words compared without regard to case, A-Z share those of a-z.
_EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * _WORD(2) + _WORD(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n > PIECE_BYTES:
            return table[:n]
        _powers[kind] = table
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> _WORD(33))
    x = x * _WORD(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _WORD(33))
    x = x * _WORD(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _WORD(33))


def text_blocks(texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks of about ``size`` bytes (default :data:`BLOCK_BYTES`).

    Yields (first row, bytes, row offsets within the bytes); null texts are
    empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + (size or BLOCK_BYTES), side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _pieces(data: np.ndarray, members: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes between words into pieces of about PIECE_BYTES: (first, end) of each."""
    first = 0
    while first < len(data):
        end = first + PIECE_BYTES
        if end < len(data):
            gaps = np.flatnonzero(~members[data[first:end]])
            while not len(gaps) and end < len(data):  # inside a very long word
                gaps = np.flatnonzero(~members[data[end:end + PIECE_BYTES]]) + end - first
                end += PIECE_BYTES
            end = first + int(gaps[-1]) + 1 if len(gaps) else len(data)
        end = min(end, len(data))
        yield first, end
        first = end


def hashed_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray,
                 exact_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (word hashes, first word of each row plus the total, first bytes, ends).

    ``members`` is a table of :func:`byte_class`. Words are compared with A-Z
    lower-cased, unless ``exact_case`` is set, and never reach over a row's end.
    """
    hashes, starts, ends = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for first, end in _pieces(data, members):
        cuts = offsets[np.searchsorted(offsets, first, side="right"):np.searchsorted(offsets, end)] - first
        own, begun, ended = _hashed_piece(data[first:end], cuts, members, _EXACT if exact_case else _FOLDED)
        hashes.append(own)
        starts.append(begun + first)
        ends.append(ended + first)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, offsets), starts, np.concatenate(ends)


def _hashed_piece(data: np.ndarray, cuts: np.ndarray, members: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, first bytes, ends) of whole words; ``cuts`` are the row ends inside the piece."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=np.int8)
    inside[1:-1] = members[data]
    starting = np.diff(inside[:-1]) == 1
    ending = np.diff(inside[1:]) == -1
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word runs up to the next row's word
    starting[cuts] = True
    ending[cuts - 1] = True
    starts = np.flatnonzero(starting)
    ends = np.flatnonzero(ending) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_table("up", _BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, n)[starts]), starts, ends


def binary_arrays(column: pa.Array, kind: type) -> list[np.ndarray]:
    """The values of a binary column as numpy arrays on the column's own memory."""
    column = column.cast(pa.large_binary())
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1].tolist()
    size = np.dtype(kind).itemsize
    return [np.frombuffer(raw, kind, (b - a) // size, a) if b > a else np.zeros(0, kind) for a, b in zip(offsets, offsets[1:])]


def shingle_sets(texts: pa.Array, size: int, members: np.ndarray = NOT_SPACE) -> Iterator[np.ndarray]:
    """Yield each row's sorted distinct hashes of ``size``-word shingles.

    A text of fewer words, but not none, is one shingle; no words: empty.
    """
    factors = [_WORD(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(size)]
    for _, data, offsets in text_blocks(texts):
        hashes, bounds, _, _ = hashed_words(data, offsets, members)
        windows = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
        for k, factor in enumerate(factors):
            windows += hashes[k:k + len(windows)] * factor
        windows = mix(windows)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= size:
                own = np.sort(windows[first:last - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif last > first:
                short = (hashes[first:last] * np.array(factors[:last - first])).sum(dtype=np.uint64)
                yield mix(np.array([short + _WORD(last - first)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


#: What tasks of one kind leave for later ones in the same worker; see :func:`kept`.
_kept: dict[tuple, object] = {}


def kept(make: Callable, *args):
    """``make(*args)``, or what it returned to an earlier task of this worker, if only tasks that keep it ran since."""
    key = (make.__module__, make.__qualname__, *args)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*args)
    return _kept[key]


def release_memory(keep: bool = False) -> None:
    """Give back what a Python worker no longer uses; workers live on from task to task.

    What :func:`kept` holds goes too, unless ``keep`` is set.
    """
    if not keep:
        _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(function: Callable, keep: bool = False) -> Callable:
    """Wrap a pass over Arrow batches so that it gives unused memory back at its start, after each batch of results and at its end."""
    def run(batches):
        release_memory(keep)
        try:
            for result in function(batches):
                yield result
                del result
                release_memory(keep)
        finally:
            release_memory(keep)
    return run
