"""Word shingles and their SuperMinHash signatures, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS_PER_SHINGLE = 5
EMPTY_SLOT = np.uint32(0xFFFFFFFF)

_GOLDEN = 0x9E3779B97F4A7C15
_PLACES = np.array([(_GOLDEN * (2 * i + 1) ** 3 | 1) & (2**64 - 1) for i in range(WORDS_PER_SHINGLE)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text of one to four words is one shingle; a text without
    words has none.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - WORDS_PER_SHINGLE + 1)
    total = np.full(n, min(len(words), WORDS_PER_SHINGLE), dtype=np.uint64)
    for i in range(min(len(words), WORDS_PER_SHINGLE)):
        total += hashes[i : i + n] * _PLACES[i]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` unsigned ints per non-empty set.

    Every element visits all slots in a random order of its own; on its j-th
    visit it offers j plus a random fraction, and each slot keeps the least
    offer. As offers of visit j are all below those of visit j + 1, visits are
    made for all elements at once, and a set stops as soon as its slots are
    full. The visit number takes the upper 8 bits of an offer, so there can
    be at most 255 slots.
    """
    if not 0 < slots < 256:
        raise ValueError("slots must lie in 1..255")
    signature = np.full((len(sets), slots), EMPTY_SLOT, dtype=np.uint32)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    start = 0
    while start < len(sets):
        # as many sets together as keep the visiting orders in 10 MB
        end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), 50_000, side="right")))
        _fill(signature[start:end], np.concatenate(sets[start:end]), np.repeat(np.arange(end - start), sizes[start:end]))
        start = end
    return signature


def _fill(signature: np.ndarray, elements: np.ndarray, owner: np.ndarray) -> None:
    slots = signature.shape[1]
    flat = signature.reshape(-1)
    order = None
    for visit in range(slots):
        random = mix(elements + np.uint64((visit + 1) * _GOLDEN & (2**64 - 1)))
        offer = (random & np.uint64(0xFFFFFF)).astype(np.uint32) | np.uint32(visit << 24)
        swap = (((random >> np.uint64(32)) * np.uint64(slots - visit)) >> np.uint64(32)).astype(np.int64) + visit
        if order is None:
            slot, first = swap, swap
        else:
            rows = np.arange(len(elements))
            slot = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[:, visit]
        np.minimum.at(flat, owner * slots + slot, offer)
        open_sets = (signature == EMPTY_SLOT).any(axis=1)
        if not open_sets.any():
            return
        keep = open_sets[owner]
        elements, owner = elements[keep], owner[keep]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), first[keep]] = 0
        else:
            order = order[keep]


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; keys of different bands never meet by design of the seed."""
    bands = signature.shape[1] // rows
    parts = signature[:, : bands * rows].reshape(len(signature), bands, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(_GOLDEN), (len(signature), bands)).copy()
    for i in range(rows):
        key = mix(key ^ parts[:, :, i])
    return key.view(np.int64)
