"""Words and hashes of whole Arrow text columns, computed with numpy.

Texts are handled as UTF-8 bytes in pieces of a quarter megabyte (a longer text
is a piece of its own), so memory does not depend on the batch size.
Substring hashes are polynomials modulo 2**64 over random byte codes, read in
constant time from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes of ``[^\x20\x09-\x0D]+``: all but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of ``[0-9a-zA-Z]`` and of all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[0x41:0x5B] = BYTE_CODES[0x61:0x7B]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * PIECE_BYTES:
            _powers[base] = have
    return have[:n]


def running(codes: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hash` reads the hash of any span."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal spans have equal hashes."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Piece:
    """Some rows of a batch: their bytes end to end, row ``i`` at
    ``data[offsets[i]:offsets[i + 1]]``; ``first`` is the batch's row number of row 0."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self.offsets) - 1)

    def words(self, word_bytes: np.ndarray) -> "Words":
        """Maximal runs of ``word_bytes`` in each row."""
        inside = word_bytes[self.data]
        after, before = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        after[1:], before[:-1] = inside[:-1], inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        after[self.offsets[:-1][filled]] = False
        before[self.offsets[1:][filled] - 1] = False
        starts, ends = np.flatnonzero(inside & ~after), np.flatnonzero(inside & ~before) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of a piece; those of row ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, k: int) -> np.ndarray:
        """Indexes of words at which ``k`` consecutive words of one row start."""
        i = np.arange(len(self.starts))
        return i[i + k <= np.repeat(self.bounds[1:], np.diff(self.bounds))]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a column (null counts as empty) in pieces of ``size`` bytes, in order."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield Piece(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i)
        i = j


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a span of ``length`` from one of ``starts``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def windows_minimum(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each start, the place of the smallest of ``width`` hashes from there on.

    Equal windows get the same place relative to their start, wherever they
    are: the first of the smallest ones.
    """
    bits = max(1, int(len(hashes)).bit_length())
    ranked = (hashes >> np.uint64(bits) << np.uint64(bits)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(hashes) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(hashes)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    least = np.minimum(ahead[starts], behind[starts + width - 1])
    return (least & np.uint64((1 << bits) - 1)).astype(np.int64)


def deal(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> dict[int, dict[str, bytes]]:
    """Values dealt out to buckets, as bytes: many small values travel in few rows."""
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    ordered = {k: v[order] for k, v in columns.items()}
    return {int(b): {k: v[i:j].tobytes() for k, v in ordered.items()} for b, i, j in zip(found, cuts, cuts[1:])}


def gathered(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The values that `deal` wrote to a column, one bucket's rows end to end."""
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)
