"""A wavelet matrix over token ids: one compressed bit-plane per bit of an id.

The planes answer which id stands at a place, how often an id occurs before a
place, and where its k-th occurrence is, without unpacking the sequence.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

MAGIC = b"WAVELET1"
_HEAD = struct.Struct("<8sQQII")
# Counts of ones are kept for every so many bits.
_RANK_BITS = 512


class _Plane:
    """Bits with counts of ones before every ``_RANK_BITS`` of them."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed, self.size = packed, size
        ones = np.bitwise_count(packed).astype(np.int64)
        pad = -len(ones) % (_RANK_BITS // 8)
        blocks = np.pad(ones, (0, pad)).reshape(-1, _RANK_BITS // 8).sum(axis=1)
        self.before = np.concatenate([[0], np.cumsum(blocks)])

    def bit(self, i: int) -> int:
        return int(self.packed[i >> 3] >> (7 - (i & 7))) & 1

    def ones(self, i: int) -> int:
        """Ones among the first ``i`` bits."""
        block = i // _RANK_BITS
        part = self.packed[block * _RANK_BITS // 8: i >> 3]
        rest = int(self.packed[i >> 3]) >> (8 - (i & 7)) if i & 7 else 0
        return int(self.before[block]) + int(np.bitwise_count(part).sum()) + rest.bit_count()

    def select(self, bit: int, k: int) -> int:
        """Place of the ``k``-th (from 0) bit of this value."""
        starts = np.minimum(np.arange(len(self.before)) * _RANK_BITS, self.size)
        before = self.before if bit else starts - self.before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.packed[block * _RANK_BITS // 8: (block + 1) * _RANK_BITS // 8])
        return block * _RANK_BITS + int(np.flatnonzero(bits == bit)[k - int(before[block])])


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], size: int) -> None:
        self.size = size
        self._packed = planes
        self._planes: list[_Plane] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """From the highest bit down, store the bit of every id and move ids with a zero bit to the front."""
        bits = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        now, planes = ids.astype(np.uint16 if bits <= 16 else np.uint32), []
        for b in range(bits - 1, -1, -1):
            ones = (now & now.dtype.type(1 << b)) != 0
            planes.append(np.packbits(ones))
            if b:
                now = np.concatenate([np.compress(~ones, now), np.compress(ones, now)])
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest bit up."""
        wide = np.uint16 if len(self._packed) <= 16 else np.uint32
        now = np.zeros(self.size, dtype=wide)
        for b, packed in enumerate(reversed(self._packed)):
            ones = np.unpackbits(packed, count=self.size).view(bool)
            if b:
                back, zeros = np.empty_like(now), self.size - int(np.count_nonzero(ones))
                back[~ones], back[ones] = now[:zeros], now[zeros:]
                now = back
            now |= ones.astype(wide) << wide(b)
        return now.astype(np.uint32)

    @property
    def planes(self) -> list[_Plane]:
        if self._planes is None:
            self._planes = [_Plane(p, self.size) for p in self._packed]
        return self._planes

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for plane in self.planes:
            bit, ones = plane.bit(i), plane.ones(i)
            i = self.size - int(plane.before[-1]) + ones if bit else i - ones
            value = 2 * value + bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last plane."""
        start = 0
        for b, plane in zip(range(len(self.planes) - 1, -1, -1), self.planes):
            ones = plane.ones(start), plane.ones(end)
            if token >> b & 1:
                zeros = self.size - int(plane.before[-1])
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id among the first ``end`` places."""
        if token >> len(self._packed):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, k: int = 0) -> int:
        """Place of the ``k``-th (from 0) occurrence of an id, or -1."""
        if k < 0 or k >= self.count(token):
            return -1
        i = self._range(token, self.size)[0] + k
        for b, plane in enumerate(reversed(self.planes)):
            bit = token >> b & 1
            i = plane.select(bit, i - (self.size - int(plane.before[-1])) if bit else i)
        return i


def write_shard(ids: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray) -> bytes:
    """One shard: a header, the documents' ids and token counts, and the compressed planes."""
    codec = pa.Codec("zstd", compression_level=1)
    parts = [doc_ids.astype("<i8").tobytes(), counts.astype("<i8").tobytes()]
    matrix = WaveletMatrix.build(ids)
    parts += [p.tobytes() for p in matrix._packed]
    packed = [codec.compress(p, asbytes=True) for p in parts]
    head = _HEAD.pack(MAGIC, len(ids), len(doc_ids), len(packed) - 2, 0)
    return head + np.array([len(p) for p in packed], dtype="<u8").tobytes() + b"".join(packed)


def read_shard(data: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The matrix, document ids and token counts of a shard; bytes after its end are ignored."""
    magic, size, docs, planes, _ = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token shard")
    codec = pa.Codec("zstd")
    lengths = np.frombuffer(data, dtype="<u8", count=planes + 2, offset=_HEAD.size).astype(int)
    ends = _HEAD.size + 8 * len(lengths) + np.cumsum(lengths)
    full = [8 * docs, 8 * docs] + [(size + 7) // 8] * planes
    parts = [np.frombuffer(codec.decompress(memoryview(data)[e - n: e], f, asbytes=True), dtype=np.uint8)
             for e, n, f in zip(ends.tolist(), lengths.tolist(), full)]
    return WaveletMatrix(parts[2:], size), parts[0].view("<i8"), parts[1].view("<i8")
