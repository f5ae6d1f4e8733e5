"""Pre-token boundaries of the byte-level BPE split pattern, found with arrays.

The pattern takes, from left to right: an English contraction (``'s 't 're 've
'm 'll 'd``); letters, digits or other marks, each run with one blank before
it; white space, which leaves its last character to what follows.  It is a
small automaton over codepoint classes.  Every text position is a function
from state to state; such functions compose associatively, so a batch of texts
is scanned as many chunks side by side, and each chunk then gets the state in
which its predecessors leave it.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

# Codepoint classes.
LETTER, NUMBER, OTHER, BLANK, SPACE = range(5)
# Symbols that the automaton reads: the classes, white space that is the last
# before a visible character, an apostrophe with a one- or two-letter
# contraction ending, and the start of a new text.
LAST_BLANK, LAST_SPACE, SHORT, LONG, RESET = range(5, 10)
# States: nothing open, an open run of each kind, a blank waiting for a run,
# and the letters of a contraction that are still to come.
IDLE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, WAITING, ONE_LEFT, TWO_LEFT = range(8)

#: Codepoints with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CHUNK = 256


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a pre-token starts at this symbol."""
    if symbol == RESET:
        return IDLE, True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return IDLE, False
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, WAITING):
            return IN_OTHER, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol in (BLANK, SPACE):
        return IN_SPACE, state != IN_SPACE
    if symbol == LAST_BLANK:
        return WAITING, True
    if symbol == LAST_SPACE:
        return IDLE, True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[symbol]
    return run, state not in (run, WAITING)


@functools.cache
def _tables() -> tuple[np.ndarray, list[tuple[int, ...]], np.ndarray]:
    """The functions that texts can amount to, numbered f from 0.

    ``compose[10 f + symbol]`` is ten times the number of f followed by the
    symbol; ``functions[f][state]`` the state after f; ``starts[80 f + 10 state
    + symbol]`` whether a pre-token starts at a symbol after f from that state.
    """
    numbers = {tuple(range(8)): 0}
    functions, compose = list(numbers), []
    for f in functions:
        for symbol in range(10):
            g = tuple(_step(state, symbol)[0] for state in f)
            if g not in numbers:
                numbers[g] = len(numbers)
                functions.append(g)
            compose.append(10 * numbers[g])
    starts = [_step(state, symbol)[1] for f in functions for state in f for symbol in range(10)]
    return np.array(compose), functions, np.array(starts)


@functools.cache
def _classes() -> np.ndarray:
    """Class of every codepoint."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    table[0x20] = BLANK
    return table


def boundaries(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Mark where pre-tokens start.

    ``points`` holds the codepoints of several texts.  Each text begins with one
    extra separator, whose positions are ``text_starts``; a separator is a
    pre-token of its own and belongs to no text.
    """
    n = len(points)
    symbols = _classes()[points]
    symbols[text_starts] = RESET
    following = np.append(symbols[1:], RESET)
    last = (following <= OTHER) & ((symbols == BLANK) | (symbols == SPACE))
    symbols[last] += LAST_BLANK - BLANK
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[symbols[quotes] == OTHER]
    padded = np.append(points, [0, 0])
    first, second = padded[quotes + 1], padded[quotes + 2]
    pair = (first << 8) | second
    symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    symbols[quotes[np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (first < 128) & (second < 128)]] = LONG

    compose, apply, starts = _tables()
    rows = -(-n // CHUNK)
    grid = np.full(rows * CHUNK, RESET, np.uint8)
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, CHUNK).T)
    before = np.empty((CHUNK, rows), np.int32)
    current, place = np.zeros(rows, np.int64), np.empty(rows, np.int64)
    for i in range(CHUNK):
        before[i] = current
        np.add(current, grid[i], out=place)
        np.take(compose, place, out=current, mode="clip")
    entry, state = np.empty(rows, np.int32), IDLE
    for i, f in enumerate((current // 10).tolist()):
        entry[i] = state * 10
        state = apply[f][state]
    found = np.empty((CHUNK, rows), bool)
    for i in range(CHUNK):
        np.add(before[i] * 8 + entry, grid[i], out=place)
        np.take(starts, place, out=found[i], mode="clip")
    return np.ascontiguousarray(found.T).ravel()[:n]
