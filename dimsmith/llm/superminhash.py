"""SuperMinHash signatures of sets of 64-bit hashes, computed for many sets at once.

Each element ranks all signature components by a permutation of its own, and
offers component ``i`` the value ``rank(i) + u`` with ``u`` uniform in [0, 1).
A component keeps the smallest offer.  Two sets agree in a component with
probability equal to their Jaccard similarity; because an element's ranks are
all different, the agreements vary less than with independent hashes.

Offers are made rank by rank.  As soon as all components of a set hold a
value below the next rank no later offer can win, so the work stops early: a
set much larger than the signature needs one or two ranks.

The permutation of an element is ``rank -> a + rank * b`` modulo a prime
signature length, with ``a`` and ``b`` drawn from the element's hash, which
makes every pair of components equally likely for every pair of ranks.
"""

from __future__ import annotations

import math

import numpy as np

from dimsmith.llm.words import combine, mix

_GOLDEN = 0x9E3779B97F4A7C15
_RANK_SHIFT = np.uint64(48)  # a value is the rank above 48 random bits
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signature_length(at_least: int) -> int:
    """Smallest prime that is not below ``at_least``."""
    n = max(2, at_least)
    while any(n % k == 0 for k in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def band_count(similarity: float, rows: int, miss: float) -> int:
    """Bands of ``rows`` components needed so that a pair at ``similarity``
    shares no band with a probability of at most ``miss``."""
    shared = similarity ** rows
    return 1 if shared >= 1 else math.ceil(math.log(miss) / math.log1p(-shared))


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, length: int) -> np.ndarray:
    """Signature matrix (``sets`` x ``length``) of the sets whose members are
    ``elements``, ``owner`` giving the set of each.  ``length`` must be prime.
    A set without elements keeps the largest value everywhere."""
    best = np.full((sets, length), _EMPTY)
    flat = best.reshape(-1)
    live = np.unique(owner)
    step = (mix(elements ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(length - 1)).astype(np.int64) + 1
    place = (mix(elements ^ np.uint64(0x14057B7EF767814F)) % np.uint64(length)).astype(np.int64)
    for rank in range(length):
        if rank:
            open_ = np.zeros(sets, bool)
            live = live[best[live].max(axis=1) >= np.uint64(rank << 48)]
            if not len(live):
                break
            open_[live] = True
            keep = open_[owner]
            if not keep.all():
                elements, owner, step, place = elements[keep], owner[keep], step[keep], place[keep]
            place = place + step
            place[place >= length] -= length
        salt = np.uint64((rank + 1) * _GOLDEN & 0xFFFFFFFFFFFFFFFF)
        offer = (mix(elements + salt) >> np.uint64(16)) | (np.uint64(rank) << _RANK_SHIFT)
        np.minimum.at(flat, owner * length + place, offer)
    return best


def bands(signature: np.ndarray, rows: int, count: int) -> np.ndarray:
    """One hash per band of ``rows`` components (``sets`` x ``count``)."""
    parts = signature[:, :rows * count].reshape(len(signature), count, rows)
    number = np.broadcast_to(np.arange(count, dtype=np.uint64), parts.shape[:2])
    return combine([number.reshape(-1), *(parts[:, :, i].reshape(-1) for i in range(rows))]).reshape(-1, count)
