"""Hashes of words and of runs of words, computed with NumPy over whole byte buffers.

A word is a run of bytes without ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import re

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GAP = re.compile(rb"[ \t-\r]")
#: Bytes hashed in one go; longer texts are cut at white space.
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: similar inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 12), _powers(pow(_BASE, -1, 1 << 64), 1 << 12)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if len(_UP) < n:
        size = 1 << (n - 1).bit_length()
        _UP, _DOWN = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _UP, _DOWN


def _hash_buffer(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a buffer, and the byte at which each starts."""
    buf = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(buf) + 2, np.int8)
    inside[1:-1] = ~_SPACE[buf]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _tables(len(buf) + 1)
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * up[: len(buf)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * down[starts]
    return mix(value + (ends - starts).astype(np.uint64) * GOLDEN), starts


def _pieces(text: bytes) -> list[bytes]:
    """A long text cut at white space into pieces of about CHUNK bytes."""
    out, at = [], 0
    while len(text) - at > CHUNK:
        gap = _GAP.search(text, at + CHUNK)
        end = gap.end() if gap else len(text)
        out.append(text[at:end])
        at = end
    return [*out, text[at:]]


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """For each text the 64-bit hashes of its words, in order."""
    out: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0

    def flush() -> None:
        if group:
            hashes, starts = _hash_buffer(b" ".join(group))
            firsts = np.cumsum([0, *(len(t) + 1 for t in group[:-1])])
            out.extend(np.split(hashes, np.searchsorted(starts, firsts[1:])))
            group.clear()

    for text in texts:
        if size + len(text) > CHUNK:
            flush()
            size = 0
        if len(text) > CHUNK:
            out.append(np.concatenate([_hash_buffer(p)[0] for p in _pieces(text)]))
        else:
            group.append(text)
            size += len(text) + 1
    flush()
    return out


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each `width` consecutive words.

    Runs double in length; the last step joins two runs that overlap.
    """
    if len(words) < width:
        return np.empty(0, np.uint64)
    out, have = words, 1
    while have < width:
        add = min(have, width - have)
        out = mix(out[:-add] + GOLDEN) + out[add:]
        have += add
    return mix(out + np.uint64(width))


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for a null."""
    return text.encode("utf-8", "surrogatepass") if text else b""
