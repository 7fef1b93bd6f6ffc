"""Simple-8b: several small numbers in each 64-bit word.

The upper 4 bits of a word select how many numbers it holds and their width; the
lower 60 bits hold them, the first in the lowest bits. Numbers are coded in
blocks of ``BLOCK``; a word never spans two blocks, so any block decodes by
itself. A number of more than 60 bits is an escape: its word is a bare selector
and the number follows the block's words, in order.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Numbers in a word and their width in bits, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
_COUNTS = np.array([n for n, _ in LAYOUTS] + [0, 1])


def _best_layouts(rows: np.ndarray) -> np.ndarray:
    """For each place, the layout that holds most of the numbers ahead; ``rows`` has a block in each row and room for 60 more."""
    ahead = LAYOUTS[0][0]
    best = np.full((len(rows), rows.shape[1] - ahead), ESCAPE, np.uint8)
    widest = int(rows.max()).bit_length()
    for s, (n, b) in reversed(list(enumerate(LAYOUTS))):
        if b >= widest:
            best[:] = s
            continue
        too_wide = np.zeros((len(rows), rows.shape[1] + 1), np.int16)
        np.cumsum(rows >= np.uint64(1 << b), axis=1, out=too_wide[:, 1:], dtype=np.int16)
        best[too_wide[:, n : n + best.shape[1]] == too_wide[:, : best.shape[1]]] = s
    return best


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code numbers; returns the words and how many words each block takes.

    All blocks advance side by side, a word at a time. Beyond a block's end there
    are zeros, which fit any layout; the block's length tells how many are real.
    """
    total = len(numbers)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blocks = -(-total // BLOCK)
    rows = np.zeros((blocks, BLOCK + LAYOUTS[0][0]), np.uint64)
    whole = total // BLOCK
    rows[:whole, :BLOCK] = numbers[: whole * BLOCK].reshape(whole, BLOCK)
    rows[whole:, : total - whole * BLOCK] = numbers[whole * BLOCK :]
    best, numbers, width = _best_layouts(rows).ravel(), rows.ravel(), rows.shape[1]
    lanes, held, starts = np.arange(blocks), np.zeros(blocks, np.int64), []
    size = np.minimum(BLOCK, total - lanes * BLOCK)
    while len(lanes):
        place = lanes * BLOCK + held
        starts.append(place)
        held = held + _COUNTS[best[place]]
        lanes, held = lanes[held < size[lanes]], held[held < size[lanes]]
    starts = np.sort(np.concatenate(starts))
    selector, block = best[starts], starts // BLOCK
    source = block * width + starts % BLOCK
    words = selector.astype(np.uint64) << np.uint64(60)
    for s, (n, b) in enumerate(LAYOUTS):
        own = np.flatnonzero(selector == s)
        if len(own):
            value = numbers[source[own]]
            for i in range(1, n):
                value |= numbers[source[own] + i] << np.uint64(b * i)
            words[own] |= value
    escapes = source[selector == ESCAPE]
    if len(escapes):
        words, block = np.append(words, numbers[escapes]), np.append(block, escapes // width)
        words, block = words[np.argsort(block, kind="stable")], np.sort(block)
    return words, np.bincount(block, minlength=blocks)


def unpack(words: np.ndarray, block_words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` numbers of whole blocks. All words of a layout are decoded at once."""
    numbers = np.zeros(total, np.uint64)
    if not total:
        return numbers
    block = np.repeat(np.arange(len(block_words)), block_words)
    selector = (words >> np.uint64(60)).astype(np.int64)
    sizes = np.minimum(BLOCK, total - np.arange(len(block_words)) * BLOCK)
    first = np.cumsum(block_words) - block_words
    raw = np.zeros(len(words), bool)
    if (selector == ESCAPE).any() or (selector == 14).any():
        # Only blocks with escapes are walked word by word.
        for k in np.unique(block[(selector == ESCAPE) | (selector == 14)]):
            i, held, escaped = first[k], 0, 0
            while held < sizes[k]:
                held += _COUNTS[selector[i]]
                escaped += selector[i] == ESCAPE
                i += 1
            raw[i : i + escaped] = True
    counts = np.where(raw, 0, _COUNTS[selector])
    place = np.cumsum(counts) - counts
    place = place - place[first][block] + block * BLOCK
    counts = np.minimum(counts, (np.arange(len(block_words)) * BLOCK + sizes)[block] - place)
    for s, (n, b) in enumerate(LAYOUTS):
        own = np.flatnonzero((selector == s) & ~raw)
        for i in range(n if len(own) else 0):
            own = own[counts[own] > i] if i else own
            numbers[place[own] + i] = (words[own] >> np.uint64(b * i)) & np.uint64((1 << b) - 1)
    numbers[place[(selector == ESCAPE) & ~raw]] = words[raw]
    return numbers
