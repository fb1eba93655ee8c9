"""Words of whole texts as numpy arrays, hashed many documents at a time.

A word is a run of bytes other than space, tab and the line-break controls (0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LETTERS = bytes(32 if c < 128 and not chr(c).isalnum() else low for c, low in enumerate(_LOWER))
IS_SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])


class WordBlock(NamedTuple):
    """The words of some documents, in text order."""

    doc: np.ndarray  # position of the word's document in the input list
    hash: np.ndarray  # 64-bit hash of the lower-cased word
    start: np.ndarray  # first byte in ``text``
    end: np.ndarray
    text: np.ndarray  # the lower-cased bytes


def word_blocks(texts: Sequence[str | None], punctuation: bool = True,
                block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """All words of ``texts`` in blocks of about ``block_bytes``; a document never spans two blocks.

    Nulls and empty texts have no words. Without ``punctuation`` ASCII signs separate words too.
    """
    fold = _LOWER if punctuation else _LETTERS
    docs: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8", "replace")
        if parts and size + len(raw) > block_bytes:
            yield _block(docs, parts, fold)
            docs, parts, size = [], [], 0
        docs.append(i)
        parts.append(raw)
        size += len(raw) + 1
    if parts:
        yield _block(docs, parts, fold)


def _block(docs: list[int], parts: list[bytes], fold: bytes) -> WordBlock:
    text = np.frombuffer(b"\n".join(parts).translate(fold) + b"\n", dtype=np.uint8)
    start, end = spans(text)
    ends_of_docs = np.cumsum([len(p) + 1 for p in parts])
    doc = np.asarray(docs, dtype=np.int64)[np.searchsorted(ends_of_docs, start, side="right")]
    return WordBlock(doc, span_hashes(text, start, end), start, end, text)


def spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in ``text``, whose last byte is white space."""
    space = IS_SPACE[text]
    if space.all():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    return edges[0::2], edges[1::2]


def span_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Equal byte strings get equal hashes wherever they stand.

    Prefix sums of ``byte * m**position`` (mod 2**64) give each span's polynomial; multiplying by
    the inverse power of its start removes the position.
    """
    powers, inverses = _powers(1 << max(16, int(len(text)).bit_length()))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[: len(text)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up_to(_MULTIPLIER), up_to(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any few of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
