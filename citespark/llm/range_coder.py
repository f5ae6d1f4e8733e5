"""Adaptive context-mixing range coder for blocks of token ids.

A block is cut into lanes that are coded side by side, so that every step of
the coder is a few array operations.  All lanes share one model, which starts
empty in each block and learns from the ids that both coder and decoder have
seen: the share of each id (order 0), and the id last seen after one and after
two given ids (orders 1 and 2).  The three predictions are mixed by weights
that follow how often each has been right at its present confidence, and the
mixture drives a range coder.  A checksum over the ids ends the header.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<4sIIIII")
MAGIC = b"TCM1"
LANES, LEAST_STEPS = 8192, 64
WEIGHT_BITS, SHARE_BITS = 12, 20
PAIR_SLOTS = 1 << 18
#: Ids between refreshed order-0 shares, in steps of all lanes.
REFRESH = 16
U = np.uint64


class _Model:
    """What coder and decoder know after the same ids."""

    def __init__(self, size: int, lanes: int, invert: bool):
        self.size, self.invert, self.step = size, invert, 0
        self.counts, self.fresh = np.ones(size, np.int64), []
        # The id last seen after one and after two ids, times four, plus how sure it is.
        self.after1, self.after2 = np.zeros(size, np.int32), np.zeros(PAIR_SLOTS, np.int32)
        # How often each kind of guess was made, was right after two ids, or only after one.
        self.seen, self.right1, self.right2 = np.full(32, 16), np.full(32, 1), np.full(32, 1)
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)

    def predict(self) -> None:
        if self.step % REFRESH == 0 or self.step in (1, 2, 4, 8):
            if self.fresh:
                self.counts += 32 * np.bincount(np.concatenate(self.fresh), minlength=self.size)
                self.fresh = []
            room = (1 << SHARE_BITS) - self.size
            share = 1 + self.counts * room // self.counts.sum()
            share[0] += (1 << SHARE_BITS) - share.sum()
            self.share = share.astype(np.uint32)
            self.below = np.append(0, np.cumsum(share)).astype(np.uint32)
            if self.invert:
                self.owner = np.repeat(np.arange(self.size, dtype=np.int32), share)
        self.s1, self.s2 = self.after1.take(self.last), self.after2.take(self.pair)
        self.p1, self.p2 = self.s1 >> 2, self.s2 >> 2
        self.kind = ((self.s2 & 3) << 3) + ((self.s1 & 3) << 1) + (self.p1 == self.p2)
        whole = (1 << WEIGHT_BITS) - 64
        weight2 = whole * self.right2 // self.seen
        weight1 = np.minimum(whole * self.right1 // self.seen, whole - weight2)
        self.w0 = ((1 << WEIGHT_BITS) - weight1 - weight2).astype(U).take(self.kind)
        self.w1, self.w2 = (weight1 << SHARE_BITS).astype(U).take(self.kind), (weight2 << SHARE_BITS).astype(U).take(self.kind)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id in the mixture, out of 2 ** 32."""
        self.hit1, self.hit2 = self.p1 == ids, self.p2 == ids
        width = self.w0 * self.share.take(ids) + self.w1 * self.hit1 + self.w2 * self.hit2
        return self.w0 * self.below.take(ids) + self.w1 * (self.p1 < ids) + self.w2 * (self.p2 < ids), width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``at`` in each lane."""
        swap = self.p1 > self.p2
        near, far = np.minimum(self.p1, self.p2), np.maximum(self.p1, self.p2)
        w_near = np.where(swap, self.w2, self.w1)
        w_both = self.w1 + self.w2
        near_start, far_start = self.w0 * self.below.take(near), self.w0 * self.below.take(far) + w_near
        past_near = at >= near_start + self.w0 * self.share.take(near) + w_near
        past_far = at >= far_start + self.w0 * self.share.take(far) + w_both - w_near
        rest = at - np.where(past_far, w_both, w_near * past_near)
        found = self.owner.take((rest // self.w0).astype(np.int64), mode="clip")
        found = np.where(past_near | (at < near_start), found, near)
        return np.where(past_near & ~past_far & (at >= far_start), far, found)

    def learn(self, ids: np.ndarray) -> None:
        hit1, hit2 = self.hit1, self.hit2
        found = np.bincount((self.kind << 2) + (hit2 * np.int32(2)) + hit1, minlength=128).reshape(32, 4)
        self.seen += found.sum(axis=1)
        self.right2 += found[:, 2] + found[:, 3]
        self.right1 += found[:, 1]
        fresh = (ids << 2).astype(np.int32)
        for after, place, state, hit in ((self.after1, self.last, self.s1, hit1), (self.after2, self.pair, self.s2, hit2)):
            trust = state & 3
            after[place] = np.where(hit, state + (trust < 3), np.where(trust > 0, state - 1, fresh))
        self.pair = (self.last * 40503 + ids * 10007) & (PAIR_SLOTS - 1)
        self.last = ids
        self.fresh.append(ids)
        self.step += 1


def encode_block(ids: np.ndarray) -> bytes:
    """Code one block of ids of 0 to 2 ** 19; it can be decoded without any other."""
    n = len(ids)
    lanes = max(1, min(LANES, n // LEAST_STEPS))
    steps = -(-n // lanes)
    size = int(ids.max()) + 1 if n else 1
    head = HEADER.pack(MAGIC, n, lanes, size, zlib.crc32(ids.astype("<u4").tobytes()), 0)
    if not n:
        return head
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(size, lanes, invert=False)
    words = np.zeros((lanes, 2 * steps + 2), np.uint32)
    used = np.ones(lanes, np.int64)
    low, span = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)
    for row in grid:
        model.predict()
        start, width = model.interval(row)
        part = span >> U(32)
        moved = low + part * start
        if len(over := np.flatnonzero(moved < low)):
            words[over, used[over] - 1] += 1
        low, span = moved, part * width
        while len(short := np.flatnonzero(span < U(1 << 48))):
            words[short, used[short]] = low[short] >> U(48)
            used[short] += 1
            low[short] <<= U(16)
            span[short] <<= U(16)
        model.learn(row)
    final = low + U((1 << 48) - 1)
    over = np.flatnonzero(final < low)
    words[over, used[over] - 1] += 1
    words[np.arange(lanes), used] = final >> U(48)
    used += 1
    for i in range(int(used.max()) - 1, 0, -1):
        words[:, i - 1] += words[:, i] >> 16
        words[:, i] &= 0xFFFF
    kept = np.arange(words.shape[1])[None, :] < used[:, None]
    kept[:, 0] = False
    return head + (used - 1).astype("<u4").tobytes() + words[kept].astype("<u2").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of one block; a damaged block raises ``ValueError``."""
    magic, n, lanes, size, checksum, _ = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    if not n:
        return np.empty(0, np.int64)
    steps = -(-n // lanes)
    used = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    stream = np.append(np.frombuffer(block, "<u2", offset=HEADER.size + 4 * lanes), np.zeros(4, "<u2")).astype(U)
    ends = np.cumsum(used)
    if ends[-1] + 4 != len(stream):
        raise ValueError("a block of token ids is cut short")
    place = ends - used
    model = _Model(size, lanes, invert=True)
    code, span = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)

    def take(which: np.ndarray) -> None:
        at = place[which]
        code[which] = (code[which] << U(16)) | np.where(at < ends[which], stream[np.minimum(at, ends[-1])], U(0))
        place[which] = at + 1

    for _ in range(4):
        take(np.arange(lanes))
    grid = np.empty((steps, lanes), np.int64)
    for row in grid:
        model.predict()
        part = span >> U(32)
        row[:] = model.find(np.minimum(code // part, U((1 << 32) - 1)))
        start, width = model.interval(row)
        code -= part * start
        span = part * width
        while len(short := np.flatnonzero(span < U(1 << 48))):
            take(short)
            span[short] <<= U(16)
        model.learn(row)
    ids = np.ascontiguousarray(grid.T).ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids doesn't match its checksum")
    return ids
