"""Splitting texts into the pre-tokens of byte-level BPE vocabularies, a block at a time.

The pattern, in the usual notation:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Merges never cross a pre-token, and most pre-tokens recur, so each distinct one
needs its tokens only once.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np

from staylens.llm.ragged import U64, Block, SliceHasher

OTHER, LETTER, NUMBER, WHITE = 0, 1, 2, 3
# Code points with the Unicode property White_Space.
WHITE_POINTS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    by_first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((by_first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), dtype=np.uint8, count=0x110000)
    table[WHITE_POINTS] = WHITE
    return table


def special_strings(tokenizer_file: str) -> dict[str, int]:
    """Strings that the tokenizer takes out of a text before splitting it, with their ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f).get("added_tokens", [])}


def code_points(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the block and the edges of its texts among them."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    if len(points) == len(block.data):
        return points, block.bounds
    leads = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=leads[1:])
    return points, leads[block.bounds]


def split(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of all pre-tokens; each ends where the next one or its text ends."""
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kind = kinds()[points]
    fresh = np.zeros(n + 1, dtype=bool)  # where a text begins
    fresh[bounds] = True
    start = fresh[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]

    # The last white-space character before a word stands alone, and a blank joins the word.
    white = kind == WHITE
    last = np.flatnonzero(white[:-1] & ~white[1:] & ~fresh[1:-1])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False

    # An apostrophe that begins a pre-token takes a contraction's letters with it.
    for at in np.flatnonzero((points == 0x27) & start).tolist():
        for letters in CONTRACTIONS:
            stop = at + 1 + len(letters)
            if stop <= n and not fresh[at + 1 : stop].any() and points[at + 1 : stop].tolist() == [ord(c) for c in letters]:
                start[at + 1 : stop] = False
                if stop < n:
                    start[stop] = start[stop] or kind[stop] == LETTER
                break
    return np.flatnonzero(start)


def pre_tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, pre-token starts and ends, their 64-bit hashes, and the row each lies in."""
    points, bounds = code_points(block)
    starts = split(points, bounds)
    ends = np.append(starts[1:], len(points)).astype(np.int64)
    values = (points.astype(U64) + U64(1)) * U64(0xBF58476D1CE4E5B9)
    values ^= values >> U64(31)
    hashes = SliceHasher(values * U64(0x94D049BB133111EB))(starts, ends)
    return points, starts, ends, hashes, np.searchsorted(bounds, starts, side="right") - 1
