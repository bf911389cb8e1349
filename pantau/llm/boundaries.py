"""Elias-Fano coding of ascending numbers, here the ends of documents in a long run of tokens.

Each number is cut in two. The low bits are stored as they are; the high part
is a bit vector with a one for each number, placed at (high bits + its rank).
That takes about 2 + log2(largest / count) bits a number, and any number can
be read on its own: every 64th one's place is noted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 64


@dataclass
class Boundaries:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, numbers: np.ndarray) -> Boundaries:
        """Encode numbers from 0 that don't fall; repeats (empty documents) are fine."""
        numbers = np.asarray(numbers, np.int64)
        n = len(numbers)
        bits = max(0, (int(numbers[-1]) // n).bit_length() - 1) if n else 0
        low = (numbers[:, None] >> np.arange(bits)) & 1
        places = (numbers >> bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, bool)
        high[places] = True
        pack = lambda x: np.packbits(x.astype(bool).ravel(), bitorder="little").tobytes()
        return cls(n, bits, pack(low), pack(high), places[::STEP].astype("<u4").tobytes())

    def values(self) -> np.ndarray:
        """All numbers."""
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) | low

    def select(self, i: int) -> int:
        """The i-th number, from the few bytes that hold it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4", 1, i // STEP * 4)[0])
        left, byte = i % STEP, place // 8
        window = self.high[byte] >> place % 8 << place % 8
        while left >= window.bit_count():
            left -= window.bit_count()
            byte += 1
            window = self.high[byte]
        for _ in range(left):
            window &= window - 1
        place = byte * 8 + (window & -window).bit_length() - 1
        start = i * self.low_bits
        own = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8], "little") >> start % 8
        return (place - i << self.low_bits) | (own & (1 << self.low_bits) - 1)
