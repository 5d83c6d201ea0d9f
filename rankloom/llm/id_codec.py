"""A lossless code for blocks of token ids: context mixing and an adaptive range coder.

A block's ids are dealt over parallel *lanes* (stretches of the block) that advance
together, one id each per step, so every step is a handful of numpy operations.  All
lanes share one model, which learns from what has been coded so far in the block:

* order 0: how often each id has occurred,
* order 1 and order 2: the id last seen after the same one and the same two ids.

The three predictions are mixed by how often each was right lately in contexts with the
same record of hits, and the mixed distribution drives a range coder.  The decoder makes
the same predictions from the ids it has already decoded.  Every block starts afresh and
carries a checksum, so blocks can be read alone, in any order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RLID1"
HEADER = struct.Struct("<5sIIIII")  # magic, ids, lanes, alphabet, coded words, crc32 of the words

TOTAL_BITS = 26  # the mixed distribution sums to 2**26
ORDER0_BITS = 20  # order-0 frequencies sum to 2**20
LEAST_ORDER0 = 1 << (TOTAL_BITS - 6)  # so every id can always be coded
PAIR_SLOTS = 1 << 18
MOST_LANES = 8192
IDS_PER_LANE = 128
MOST_TRUST = 7
HALF = np.uint64(1 << 32)
LOW_HALF = np.uint64((1 << 32) - 1)
SHIFT = np.uint64(32)
BITS = np.uint64(TOTAL_BITS)


class _Model:
    """Predictions for the next id of every lane, learned from all earlier steps."""

    def __init__(self, alphabet: int, lanes: int, decoding: bool):
        self.decoding = decoding
        self.counts = np.zeros(alphabet, np.int64)
        self.guess1, self.trust1 = np.zeros(alphabet, np.int64), np.zeros(alphabet, np.int64)
        self.guess2, self.trust2 = np.zeros(PAIR_SLOTS, np.int64), np.zeros(PAIR_SLOTS, np.int64)
        # By the trust in both guesses: how often neither, the first, the second was right.
        self.outcomes = np.tile(np.array([4.0, 0.5, 0.5]), ((MOST_TRUST + 1) ** 2, 1))
        # The trust in a guess after a miss and after a hit, by the trust before.
        self.next_trust = np.array([[t >> 1, min(t + 1, MOST_TRUST)] for t in range(MOST_TRUST + 1)]).reshape(-1)
        self.last, self.context2 = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step, self.next_refresh = 0, 0
        self.seen: list[np.ndarray] = []

    def _refresh(self) -> None:
        """Bring the order-0 distribution and the mixing weights up to date."""
        for ids in self.seen:
            self.counts += np.bincount(ids, minlength=len(self.counts))
        self.seen = []
        spare = (1 << ORDER0_BITS) - len(self.counts)
        share = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        share[int(np.argmax(share))] += (1 << ORDER0_BITS) - int(share.sum())
        self.ends = np.concatenate([[0], np.cumsum(share)])
        if self.decoding:
            self.id_at = np.repeat(np.arange(len(share)), share)
        odds = self.outcomes / self.outcomes.sum(axis=1, keepdims=True)
        room = (1 << TOTAL_BITS) - LEAST_ORDER0
        self.mass1, self.mass2 = (odds[:, 1] * room).astype(np.int64), (odds[:, 2] * room).astype(np.int64)
        self.mass0 = (1 << TOTAL_BITS) - self.mass1 - self.mass2
        self.next_refresh = min(2 * self.step + 1, self.step + 32)

    def predict(self) -> None:
        if self.step == self.next_refresh:
            self._refresh()
        self.first, self.second = self.guess1[self.last], self.guess2[self.context2]
        self.t1, self.t2 = self.trust1[self.last], self.trust2[self.context2]
        self.state = self.t1 * (MOST_TRUST + 1) + self.t2
        self.m0, self.m1, self.m2 = self.mass0[self.state], self.mass1[self.state], self.mass2[self.state]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, width)`` of each lane's id in the mixed distribution."""
        below = self.m0 * self.ends[ids] >> ORDER0_BITS
        width = (self.m0 * self.ends[ids + 1] >> ORDER0_BITS) - below
        start = below + self.m1 * (self.first < ids) + self.m2 * (self.second < ids)
        return start, width + self.m1 * (self.first == ids) + self.m2 * (self.second == ids)

    def ids_at(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's ``value``: :meth:`interval` undone."""
        past1, in1 = self._placed(value, self.first, self.m1, self.second, self.m2)
        past2, in2 = self._placed(value, self.second, self.m2, self.first, self.m1)
        rest = value - self.m1 * past1 - self.m2 * past2
        # Largest id whose order-0 interval begins at or before what is left.  The
        # numbers are below 2**53, so dividing them as doubles is exact, and fast.
        slot = ((((rest + 1) << ORDER0_BITS) - 1) / self.m0).astype(np.int64)
        ids = self.id_at[np.clip(slot, 0, (1 << ORDER0_BITS) - 1)]
        ids += (self.first - ids) * in1
        ids += (self.second - ids) * in2
        return ids

    def _placed(
        self, value: np.ndarray, guess: np.ndarray, mass: np.ndarray, other: np.ndarray, other_mass: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Whether ``value`` lies behind the interval of ``guess``, and whether it lies in it."""
        start = (self.m0 * self.ends[guess] >> ORDER0_BITS) + other_mass * (other < guess)
        end = (self.m0 * self.ends[guess + 1] >> ORDER0_BITS) + mass + other_mass * (other <= guess)
        past = value >= end
        return past, (value >= start) & ~past

    def learn(self, ids: np.ndarray) -> None:
        hit1, hit2 = self.first == ids, self.second == ids
        outcome = np.maximum(hit1, 2 * hit2)
        self.outcomes += np.bincount(3 * self.state + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        for guess, trust, at, old, t, hit in (
            (self.guess1, self.trust1, self.last, self.first, self.t1, hit1),
            (self.guess2, self.trust2, self.context2, self.second, self.t2, hit2),
        ):
            guess[at] = ids + (old - ids) * (hit | (t > 1))
            trust[at] = self.next_trust[2 * t + hit]
        self.context2 = (self.last * 40503 + ids * 2654435761 >> 7) & (PAIR_SLOTS - 1)
        self.last = ids
        self.seen.append(ids)
        self.step += 1


def encode_ids(ids: np.ndarray) -> bytes:
    """One block holding ``ids`` (whole numbers from 0 to 2**19 - 1; none is fine too)."""
    count = len(ids)
    if not count:
        return HEADER.pack(MAGIC, 0, 0, 0, 0, 0)
    alphabet = int(ids.max()) + 1
    if alphabet > 1 << (ORDER0_BITS - 1):
        raise ValueError(f"ids must be below {1 << (ORDER0_BITS - 1)}, not {alphabet - 1}")
    lanes = min(MOST_LANES, -(-count // IDS_PER_LANE))
    steps = -(-count // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:count] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(alphabet, lanes, decoding=False)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    written: list[np.ndarray] = []
    by: list[np.ndarray] = []
    for row in table:
        model.predict()
        start, width = model.interval(row)
        unit = span >> BITS
        low = low + unit * start.astype(np.uint64)
        span = unit * width.astype(np.uint64)
        full = np.flatnonzero(span < HALF)
        if len(full):
            at = low[full]
            written.append((at >> SHIFT).astype(np.uint32))
            by.append(full.astype(np.uint16))
            # A span across a border of the upper half is cut there, so that half is final.
            span[full] = np.minimum(span[full], HALF - (at & LOW_HALF)) << SHIFT
            low[full] = at << SHIFT
        model.learn(row)
    words = _in_reading_order(written, by, low)
    return HEADER.pack(MAGIC, count, lanes, alphabet, len(words), zlib.crc32(words)) + words.tobytes()


def _in_reading_order(written: list[np.ndarray], by: list[np.ndarray], low: np.ndarray) -> np.ndarray:
    """The coded words as the decoder asks for them: it is two words ahead in each lane."""
    lanes = len(low)
    events = np.concatenate([*by, np.zeros(0, np.uint16)])
    everyone = np.arange(lanes, dtype=np.uint16)
    words = np.concatenate([*written, (low >> SHIFT).astype(np.uint32), (low & LOW_HALF).astype(np.uint32)])
    words = words[np.argsort(np.concatenate([events, everyone, everyone]), kind="stable")]
    order = np.argsort(events, kind="stable")
    firsts = np.searchsorted(events[order], everyone) + 2 * np.arange(lanes)
    out = np.empty(len(words), "<u4")
    out[:lanes], out[lanes : 2 * lanes] = words[firsts], words[firsts + 1]
    out[2 * lanes + order] = words[np.arange(len(events)) + 2 * events[order].astype(np.int64) + 2]
    return out


def _quotient(number: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """``number // unit`` for quotients of at most 26 bits: divided as doubles, then put right."""
    quotient = (number.astype(np.float64) / unit.astype(np.float64)).astype(np.int64)
    rest = (number - quotient.astype(np.uint64) * unit).view(np.int64)
    return quotient - (rest < 0) + (rest >= unit.view(np.int64))


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ``ValueError``."""
    if len(block) < HEADER.size or block[:5] != MAGIC:
        raise ValueError("not a block of token ids")
    _, count, lanes, alphabet, size, crc = HEADER.unpack_from(block)
    words = np.frombuffer(block, "<u4", offset=HEADER.size) if len(block) == HEADER.size + 4 * size else None
    if words is None or zlib.crc32(words) != crc:
        raise ValueError("a block of token ids is damaged")
    if not count:
        return np.zeros(0, np.uint32)
    steps = -(-count // lanes)
    table = np.empty((steps, lanes), np.uint32)
    model = _Model(alphabet, lanes, decoding=True)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    code = words[:lanes].astype(np.uint64) << SHIFT | words[lanes : 2 * lanes]
    read = 2 * lanes
    for row in table:
        model.predict()
        unit = span >> BITS
        ids = model.ids_at(_quotient(code - low, unit))
        row[:] = ids
        start, width = model.interval(ids)
        low = low + unit * start.astype(np.uint64)
        span = unit * width.astype(np.uint64)
        full = np.flatnonzero(span < HALF)
        if len(full):
            at = low[full]
            span[full] = np.minimum(span[full], HALF - (at & LOW_HALF)) << SHIFT
            low[full] = at << SHIFT
            code[full] = code[full] << SHIFT | words[read : read + len(full)]
            read += len(full)
        model.learn(ids)
    return np.ascontiguousarray(table.T).reshape(-1)[:count]
