"""Interleaved range asymmetric numeral coding of integer sequences, in numpy.

All sequences share one static table of symbol frequencies. A block deals its
symbols in turn to ``LANES`` coder states, so that one numpy step codes one
symbol in every lane. Each checkpoint of a block holds the states and the
place in the code words from which the symbols up to the next checkpoint can
be decoded without the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 4096
PRECISION = 20  # frequencies add up to two to this power
_LOW = np.uint64(1 << 31)
_WORD, _P = np.uint64(32), np.uint64(PRECISION)
_ROOM = np.uint64(63 - PRECISION)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**PRECISION, at least 1 for each symbol that occurs."""
    total = 1 << PRECISION
    seen = counts > 0
    if seen.sum() > total:
        raise ValueError(f"more than {total} different symbols")
    spare = total - int(seen.sum())
    out = np.where(seen, 1 + np.floor(counts / max(counts.sum(), 1) * spare), 0).astype(np.int64)
    out[int(np.argmax(counts))] += total - int(out.sum())
    return out


@dataclass(frozen=True)
class Block:
    """Coded symbols: ``words`` of 32 bits, and per checkpoint its states and the end of its words."""

    n: int
    states: np.ndarray  # uint64, checkpoints x LANES
    ends: np.ndarray  # int64, words used up to the end of each checkpoint's symbols
    words: np.ndarray  # uint32


class RangeCoder:
    """Codes blocks with the frequencies of symbols 0, 1, ..."""

    def __init__(self, frequencies: np.ndarray, spacing: int = 1 << 18):
        self._f = frequencies.astype(np.uint64)
        self._start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self._symbol = np.repeat(np.arange(len(frequencies)), frequencies).astype(np.uint32)
        self._spacing = max(LANES, spacing // LANES * LANES)

    def encode(self, symbols: np.ndarray) -> Block:
        parts = [self._encode_part(symbols[i : i + self._spacing]) for i in range(0, len(symbols), self._spacing)]
        return Block(
            len(symbols),
            np.array([p[0] for p in parts], np.uint64).reshape(-1, LANES),
            np.cumsum([len(p[1]) for p in parts], dtype=np.int64),
            np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.uint32),
        )

    def _encode_part(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state, out = np.full(LANES, _LOW), []
        f, start = self._f[symbols], self._start[symbols]
        for i in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
            fi, x = f[i : i + LANES], state[: len(f) - i]
            full = x >= fi << _ROOM
            out.append(x[full].astype(np.uint32)[::-1])
            x = np.where(full, x >> _WORD, x)
            q = x // fi
            state[: len(fi)] = (q << _P) + (x - q * fi) + start[i : i + LANES]
        return state, np.concatenate(out)[::-1]

    def decode(self, block: Block, checkpoint: int | None = None) -> np.ndarray:
        """All symbols of a block, or those from one checkpoint to the next."""
        which = range(len(block.ends)) if checkpoint is None else [checkpoint]
        parts = [self._decode_part(block, k) for k in which]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def _decode_part(self, block: Block, k: int) -> np.ndarray:
        n = min(self._spacing, block.n - k * self._spacing)
        at = int(block.ends[k - 1]) if k else 0
        state, out, low = block.states[k].copy(), np.empty(n, np.uint32), np.uint64((1 << PRECISION) - 1)
        for i in range(0, n, LANES):
            x = state[: n - i]
            slot = x & low
            s = self._symbol[slot]
            out[i : i + LANES] = s
            x = self._f[s] * (x >> _P) + slot - self._start[s]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _WORD) | block.words[at : at + len(short)]
            at += len(short)
            state[: len(x)] = x
        return out
