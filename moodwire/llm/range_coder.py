"""Compress blocks of token ids with an adaptive range coder.

Three predictions are mixed into one distribution for each id: the id that last followed the two
ids before it, the one that last followed the id before it, and how often each id occurred in the
block. How far each is trusted is learnt on the way from how often it was right. The ids of a
block lie in up to 4096 lanes that are coded side by side, so that numpy handles a whole row of
ids at a time; all lanes share one model. A block starts without any knowledge, so it is decoded
by itself, and carries a checksum.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

HEADER = struct.Struct("<4sIIIII")
"""Mark, bytes after the header, checksum of what follows it, ids, lanes, and the largest id plus 1."""
MARK = b"idb1"
LANES, LANE_IDS = 4096, 256
BLOCK_IDS = LANES * LANE_IDS
COUNT_BITS = 18
"""Order-0 frequencies add up to 2 ** COUNT_BITS; each id has at least 1."""
TOTAL_BITS = 25
"""The mixed distribution adds up to 2 ** TOTAL_BITS."""
PAIR_BITS = 18
TRUST = 7
"""Most times in a row that a prediction's success is remembered."""
RELEARN = 16
"""Most rows coded before the model learns from them."""
ALL = (1 << 48) - 1
"""Intervals have 48 bits, so that floating-point division of them is exact. 16 bits are written at a time."""
TOP, BOTTOM = 1 << 32, 1 << 30


class Model:
    """Predicts rows of ids from the rows before them. Coding and decoding call it alike."""

    def __init__(self, alphabet: int):
        self.alphabet = alphabet
        self.after_one = np.zeros(alphabet, np.int64)  # predicted id * 8 + trust
        self.after_two = np.zeros(1 << PAIR_BITS, np.int64)
        self.counts = np.zeros(alphabet, np.int64)
        self.seen, self.right_two, self.right_one = np.zeros((3, 4 * (TRUST + 1) ** 2))
        self.rescale()

    def rescale(self) -> None:
        """Turn what was counted so far into frequencies and weights."""
        ends, room = np.cumsum(self.counts + 1), (1 << COUNT_BITS) - self.alphabet
        self.starts = np.zeros(self.alphabet + 1, np.int64)
        self.starts[1:] = ends * room // ends[-1] + np.arange(1, self.alphabet + 1)
        missed = self.seen - self.right_two - self.right_one
        rest = np.clip(np.round((missed + 0.5) / (self.seen + 1) * (1 << TOTAL_BITS - COUNT_BITS)), 1, (1 << TOTAL_BITS - COUNT_BITS) - 1).astype(np.int64)
        left = (1 << TOTAL_BITS) - (rest << COUNT_BITS)
        lower = (left * (self.right_two + 0.1) / (self.right_two + self.right_one + 0.2)).astype(np.int64)
        lower[1::4] = left[1::4]  # both predict the same id
        lower[2::4] = left[2::4] - lower[2::4]  # the shorter context predicts the lower id
        self.weights = rest, lower, left - lower

    def predict(self, before_two: np.ndarray, before_one: np.ndarray) -> tuple[np.ndarray, ...]:
        """Place in the table of pairs, both predictions, and the state that decides their weights:
        how far each is trusted, and which is lower."""
        pair = (before_two * 40503 + before_one * 30011) & ((1 << PAIR_BITS) - 1)
        two, one = self.after_two[pair], self.after_one[before_one]
        guess_two, guess_one = two >> 3, one >> 3
        order = (guess_two >= guess_one).view(np.int8) + (guess_two > guess_one).view(np.int8)
        return pair, guess_two, guess_one, ((two & TRUST) << 5) + ((one & TRUST) << 2) + order

    def interval(self, ids: np.ndarray, guess_two: np.ndarray, guess_one: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids in the mixed distribution."""
        rest, lower, upper = (w[state] for w in self.weights)
        low, high, start = np.minimum(guess_two, guess_one), np.maximum(guess_two, guess_one), self.starts[ids]
        return (rest * start + lower * (ids > low) + upper * (ids > high),
                rest * (self.starts[ids + 1] - start) + lower * (ids == low) + upper * (ids == high))

    def find(self, value: np.ndarray, ids: np.ndarray, guess_two: np.ndarray, guess_one: np.ndarray, state: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold `value`; `ids` lists them by order-0 frequency."""
        rest, lower, upper = (w[state] for w in self.weights)
        # Take off the weight of the lower guess, then that of the higher, to leave the order-0 part.
        for guess, weight in ((np.minimum(guess_two, guess_one), lower), (np.maximum(guess_two, guess_one), upper)):
            value = np.maximum(np.minimum(value, rest * self.starts[guess]), value - weight)
        return ids[(value / rest).astype(np.int64)]

    def learn(self, ids: np.ndarray, before_one: np.ndarray, pair: np.ndarray, guess_two: np.ndarray, guess_one: np.ndarray, state: np.ndarray) -> None:
        """Take in coded ids, in coding order."""
        hit_two, hit_one = guess_two == ids, guess_one == ids
        for table, place, hit, trust in ((self.after_two, pair, hit_two, state >> 5), (self.after_one, before_one, hit_one, state >> 2 & TRUST)):
            table[place] = (ids << 3) + np.minimum(trust + 1, TRUST) * hit
        self.counts += np.bincount(ids, minlength=self.alphabet)
        told = np.bincount((state << 2) + (hit_two.view(np.int8) << 1) + hit_one, minlength=4 * len(self.seen)).reshape(-1, 4)
        self.seen += told.sum(1)
        self.right_two += told[:, 2] + told[:, 3]
        self.right_one += told[:, 1]
        self.rescale()


def _steps(rows: int) -> list[tuple[int, int]]:
    """The rows coded between two rounds of learning: few at first."""
    found = [(0, 1)]
    while found[-1][1] < rows:
        start = found[-1][1]
        found.append((start, min(rows, start + min(start, RELEARN))))
    return found


def _settled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """16 where an interval's first 16 bits are settled, else 0. An interval that grows too narrow
    before that is cut at the border it straddles, which settles them."""
    settled = (low ^ (low + span - 1)) < TOP
    tight = np.flatnonzero((span < BOTTOM) & ~settled)
    if len(tight):
        span[tight] = -low[tight] & (BOTTOM - 1)
        settled[tight] = True
    return settled.astype(np.int64) << 4


def encode_block(ids: np.ndarray) -> bytes:
    """1 to BLOCK_IDS ids from 0 to 131071 as bytes."""
    if not 0 < len(ids) <= BLOCK_IDS or ids.min() < 0 or ids.max() >= 1 << COUNT_BITS - 1:
        raise ValueError("a block holds 1 to BLOCK_IDS ids from 0 to 131071")
    lanes = min(LANES, -(-len(ids) // LANE_IDS))
    rows, alphabet = -(-len(ids) // lanes), int(ids.max()) + 1
    table = np.zeros(lanes * rows, np.int64)
    table[:len(ids)] = ids
    table = np.vstack([np.zeros((2, lanes), np.int64), table.reshape(lanes, rows).T])
    model, low, span = Model(alphabet), np.zeros(lanes, np.int64), np.full(lanes, ALL)
    room = 2 * rows + 8
    out, first = np.zeros(lanes * room, np.uint16), np.arange(lanes) * room
    at = first.copy()
    for start, end in _steps(rows):
        before_two, before_one, x = (table[start + k:end + k].ravel() for k in range(3))
        told = model.predict(before_two, before_one)
        begins, widths = model.interval(x, *told[1:])
        for begin, width in zip(begins.reshape(-1, lanes), widths.reshape(-1, lanes)):
            span >>= TOTAL_BITS
            low += span * begin
            span *= width
            while (bits := _settled(low, span)).any():
                out[at] = low >> 32
                at += bits >> 4
                low = (low << bits) & ALL
                span <<= bits
        model.learn(x, before_one, *told)
    out[at] = (low >> 32) + 1  # with zeros after it, this lies in what is left of the interval
    tail = np.flatnonzero(low + span <= ((low >> 32) + 1) << 32)
    out[at[tail]] = low[tail] >> 32
    out[at[tail] + 1] = ((low[tail] >> 16) & 0xFFFF) + 1
    filled = at - first + 1
    filled[tail] += 1
    body = filled.astype("<u4").tobytes() + out.reshape(lanes, room)[np.arange(room) < filled[:, None]].astype("<u2").tobytes()
    return HEADER.pack(MARK, len(body), crc32(body), len(ids), lanes, alphabet) + body


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block. Raises ValueError if it is damaged."""
    mark, size, check, n, lanes, alphabet = HEADER.unpack_from(data)
    body = data[HEADER.size:HEADER.size + size]
    if mark != MARK or len(body) != size or crc32(body) != check:
        raise ValueError("damaged block of token ids")
    filled, rows = np.frombuffer(body, "<u4", lanes).astype(np.int64), -(-n // lanes)
    room = int(filled.max()) + 8
    words = np.zeros((lanes, room), np.int64)
    words[np.arange(room) < filled[:, None]] = np.frombuffer(body, "<u2", offset=4 * lanes)
    code, at, words = (words[:, 0] << 32) + (words[:, 1] << 16) + words[:, 2], np.arange(lanes) * room + 3, words.ravel()
    table = np.zeros((rows + 2, lanes), np.int64)
    model, low, span = Model(alphabet), np.zeros(lanes, np.int64), np.full(lanes, ALL)
    for start, end in _steps(rows):
        ids, told = np.repeat(np.arange(alphabet), np.diff(model.starts)), []
        for row in range(start, end):
            told.append(model.predict(table[row], table[row + 1]))
            span >>= TOTAL_BITS
            value = np.minimum(((code - low) / span).astype(np.int64), (1 << TOTAL_BITS) - 1)
            table[row + 2] = x = model.find(value, ids, *told[-1][1:])
            begin, width = model.interval(x, *told[-1][1:])
            low += span * begin
            span *= width
            while (bits := _settled(low, span)).any():
                low = (low << bits) & ALL
                span <<= bits
                code = ((code << bits) & ALL) + (words[at] >> 16 - bits)
                at += bits >> 4
        model.learn(table[start + 2:end + 2].ravel(), table[start + 1:end + 1].ravel(), *map(np.concatenate, zip(*told)))
    return table[2:].T.ravel()[:n]
