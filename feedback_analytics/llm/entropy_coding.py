"""A static range asymmetric numeral system (rANS) for token ids, vectorised over interleaved lanes.

All blocks of a segment share one frequency table. Token i of a block belongs to
lane i % LANES, and numpy advances all lanes together. A block starts with a
checkpoint (the lanes' states and their place in the words), and has more of
them at regular steps, from each of which decoding can start by itself.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
#: Frequencies of a table sum to 2^SCALE.
SCALE = 20
#: Steps of all lanes between checkpoints, and in a block.
CHECKPOINT, BLOCK = 512, 1024
_LOW = np.uint64(1 << 31)
_32, _M = np.uint64(32), np.uint64(SCALE)


@dataclass
class Table:
    """Scaled frequencies of the ids that occur; `starts` are their running sums."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> Table:
        """Every id that occurs gets at least 1; the most frequent ids balance the sum."""
        found = np.bincount(tokens)
        ids = np.flatnonzero(found)
        counts = np.maximum(1, found[ids] * ((1 << SCALE) - len(ids)) // max(1, len(tokens))).astype(np.int64)
        counts[np.argmax(counts)] += (1 << SCALE) - counts.sum()
        return cls(ids.astype(np.uint32), counts.astype(np.uint32))

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate((np.diff(self.ids, prepend=np.uint32(0)), self.counts)).astype("<u4").tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        steps, counts = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps, dtype=np.uint32), counts)

    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Frequency and start of each id, as look-up tables."""
        size = int(self.ids[-1]) + 1 if len(self.ids) else 0
        counts, starts = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        counts[self.ids] = self.counts
        starts[self.ids] = np.cumsum(self.counts, dtype=np.uint64) - self.counts
        return counts, starts

    def by_slot(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each of 2^SCALE slots: the place of its id; then frequency and start by place."""
        places = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.counts)
        return places, self.counts.astype(np.uint64), np.cumsum(self.counts, dtype=np.uint64) - self.counts


@dataclass
class Block:
    """`words` holds what the lanes pushed out; `states` and `places` have one row for each checkpoint."""

    n_tokens: int
    words: bytes
    states: bytes
    places: bytes
    checksum: int


def encode_block(tokens: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> Block:
    """Encode up to LANES * BLOCK tokens with the look-up tables of `Table.by_id`."""
    state = np.full(LANES, _LOW, np.uint64)
    steps = range(0, len(tokens), LANES)
    pushed, states, places, total = [], [], [], 0
    for step in reversed(steps):
        row = tokens[step : step + LANES]
        lane = state[: len(row)]
        count = counts[row]
        full = lane >= count << np.uint64(63 - SCALE)
        words = lane[full].astype(np.uint32)
        pushed.append(words)
        total += len(words)
        lane = np.where(full, lane >> _32, lane)
        high = lane // count
        state[: len(row)] = (high << _M) + (lane - high * count) + starts[row]
        if step // LANES % CHECKPOINT == 0:
            states.append(state.copy())
            places.append(total)
    words = np.concatenate(pushed[::-1] or [np.empty(0, np.uint32)]).astype("<u4").tobytes()
    starts_at = total - np.array(places[::-1], "<u8")
    held = np.concatenate(states[::-1] or [np.empty(0, np.uint64)]).astype("<u8").tobytes()
    return Block(len(tokens), words, held, starts_at.tobytes(), zlib.crc32(held, zlib.crc32(words)))


def decode_block(block: Block, table: Table, slots: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The tokens of a block; an error if the block is damaged."""
    if zlib.crc32(block.states, zlib.crc32(block.words)) != block.checksum:
        raise ValueError("a token block doesn't match its checksum")
    parts = [decode_from(block, k, table, slots) for k in range(len(block.places) // 8)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def decode_from(block: Block, checkpoint: int, table: Table, slots: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The tokens from one checkpoint to the next. No other part of the block is needed."""
    by_slot, counts, starts = slots
    words = np.frombuffer(block.words, "<u4").astype(np.uint64)
    state = np.frombuffer(block.states, "<u8").reshape(-1, LANES)[checkpoint].astype(np.uint64)
    at = int(np.frombuffer(block.places, "<u8")[checkpoint])
    first = checkpoint * CHECKPOINT * LANES
    out = np.empty(min(block.n_tokens - first, CHECKPOINT * LANES), np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for step in range(0, len(out), LANES):
        lane = state[: min(LANES, len(out) - step)]
        slot = lane & mask
        place = by_slot[slot]
        out[step : step + len(lane)] = place
        lane = counts[place] * (lane >> _M) + slot - starts[place]
        short = np.flatnonzero(lane < _LOW)
        lane[short] = lane[short] << _32 | words[at : at + len(short)]
        at += len(short)
        state[: len(lane)] = lane
    return table.ids[out]
