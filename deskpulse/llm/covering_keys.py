"""Keys at which similar word sets meet, whatever words they have in common.

Most texts draw on the same words, and many share whole phrases, so one rare
word, or a few, say little about the similarity of two texts. Here a key is a
hash of about half of a set's words. Which words count is chosen in so many
ways that two sets with few differences agree in one of them for certain
(R. Pagh, "Locality-sensitive hashing without false negatives", 2016), while
others, which differ in many words, hardly ever do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from deskpulse.llm.byte_text import mix

# Differences that one family of keys covers; for more, words are dealt to parts.
_RADIUS = 3


def _size_limits(largest: int, percent: int) -> np.ndarray:
    """Least sizes of the size classes. Similar sets are in the same class or
    in neighbouring ones."""
    limits = [1, 2]
    while limits[-2] <= largest:
        limits.append(max(limits[-1] + 1, 100 * (limits[-1] - 1) // percent + 1))
    return np.array(limits)


def covering_keys(sets: list[np.ndarray], percent: int) -> pa.ListArray:
    """Keys of each set of word hashes: different sets with a Jaccard similarity
    of ``percent`` or more have one in common. Their number grows with the set."""
    sizes = np.array([len(s) for s in sets], np.int64)
    limits = _size_limits(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(limits, sizes, "right") - 1
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    # Two sets meet in the class of the larger one.
    for size_class in np.union1d(own, own + 1):
        members = np.flatnonzero((sizes > 0) & ((own == size_class) | ((own == size_class - 1) & (100 * sizes // percent >= limits[size_class]))))
        differences = 2 * int(limits[size_class + 1] - 1) * (100 - percent) // (100 + percent)
        if not differences or not len(members):
            continue
        # One of the parts holds no more than ``_RADIUS`` of the differences.
        parts = differences // (_RADIUS + 1) + 1
        vectors = 2 << (differences // parts)
        # Each word has a part and a bit vector. A key takes the words whose
        # vector has an odd product with its own; some key takes no difference.
        words = np.concatenate([sets[i] for i in members])
        spread = mix(words + np.uint64(size_class))
        place = np.repeat(np.arange(len(members)), sizes[members]) * parts + (spread % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(len(members) * parts * vectors, np.uint64)
        np.add.at(sums, place * vectors + 1 + ((spread >> np.uint64(32)) % np.uint64(vectors - 1)).astype(np.int64), mix(words))
        every = np.arange(vectors)
        odd = np.bitwise_count(every[:, None] & every[None, 1:]).astype(np.uint64) & np.uint64(1)
        names = mix(np.arange(parts * (vectors - 1), dtype=np.uint64) + np.uint64((int(size_class) + 1) << 32))
        found.append(mix((sums.reshape(-1, vectors) @ odd).reshape(len(members), -1) ^ names).ravel())
        owners.append(np.repeat(members, len(names)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    offsets = np.searchsorted(owner[order], np.arange(len(sets) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)[order].view(np.int64)))
