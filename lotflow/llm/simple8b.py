"""Simple-8b: as many ids as fit are packed into each 64-bit word.

The top 4 bits of a word, its selector, say how many ids it holds and how wide
they are.  Ids too wide for any packing go to a list of escapes, and the word
holds their place there.  Every ``BLOCK`` ids a new word is begun and its place
noted, so any block can be decoded on its own and all words at once.
"""

from __future__ import annotations

import numpy as np

#: Per selector: ids in a word, bits of each.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
            (3, 20), (2, 30), (1, 60))
ESCAPE = 14
BLOCK = 1024

_COUNTS = np.array([n for n, _ in PACKINGS] + [1, 0])
_LIMITS = np.array([1 << bits for _, bits in PACKINGS], np.uint64)


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of several documents, which lie in a row.

    Returns the words, the first word of each block, the escaped ids, and the
    number of blocks of each document.  Each document begins a new block.
    """
    ids = ids.astype(np.uint64)
    if not len(ids):
        return ids, np.zeros(0, np.int64), ids, np.zeros(len(lengths), np.int64)
    blocks = -(-lengths // BLOCK)
    begins = np.repeat(np.cumsum(lengths) - lengths, blocks)
    begins = begins + (np.arange(len(begins)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    ends = np.append(begins[1:], len(ids))
    narrowest = np.searchsorted(_LIMITS, ids, side="right").astype(np.int8)
    left = np.repeat(ends, ends - begins) - np.arange(len(ids))
    best = narrowest.copy()
    for selector in range(ESCAPE - 1, -1, -1):  # from one id in a word to sixty; the last that fits is best
        n = PACKINGS[selector][0]
        wide = narrowest > selector
        if n > len(ids) or wide.all():
            continue
        before = np.concatenate([[0], np.cumsum(wide, dtype=np.int32)])
        fits = (before[n:] == before[:-n]) & (left[:len(ids) - n + 1] >= n)
        best[:len(fits)][fits] = selector
    takes, begun = _COUNTS[best], np.zeros(len(ids), bool)
    at, until = begins, ends
    while len(at):  # all blocks in step, a word each
        begun[at] = True
        at = at + takes[at]
        at, until = at[at < until], until[at < until]
    places = np.flatnonzero(begun)
    selectors = best[places]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            escapes = ids[places[mine]]
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        n, bits = PACKINGS[selector]
        packed = ids[places[mine][:, None] + np.arange(n)] << (np.arange(n, dtype=np.uint64) * np.uint64(bits))
        words[mine] |= np.bitwise_or.reduce(packed, axis=1)
    if not (selectors == ESCAPE).any():
        escapes = np.zeros(0, np.uint64)
    return words, np.searchsorted(places, begins), escapes, blocks


def decode(words: np.ndarray, escapes: np.ndarray | None = None) -> np.ndarray:
    """The ids of any run of words that starts and ends at word boundaries."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    at = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    payload = words & np.uint64((1 << 60) - 1)
    for selector in np.unique(selectors):
        mine = selectors == selector
        if selector == ESCAPE:
            ids[at[mine]] = escapes[payload[mine].astype(np.int64)]
            continue
        n, bits = PACKINGS[selector]
        shifts = np.arange(n, dtype=np.uint64) * np.uint64(bits)
        ids[at[mine][:, None] + np.arange(n)] = payload[mine][:, None] >> shifts & np.uint64((1 << bits) - 1)
    return ids
