"""Word shingle bags, BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.functions.arrow import iter_slices
from citeloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    hash_columns,
    enumerate_lists,
    mix64,
    reduce_lists,
    run_offsets,
    to_offsets,
    window_hashes,
)
from citeloom.llm.kernels.words import Words

_SHINGLE_BITS = 52
_TEXTS_PER_SORT = 1 << (64 - _SHINGLE_BITS)
_SLOT_BITS = 20
_TICKS = float(1 << 44)
_MAX_ARRIVAL_TIME = np.iinfo(np.int64).max
_POINTS_PER_STEP = 1 << 18
_COLUMNS_PER_PRODUCT = 1 << 10


class WeightedBags(NamedTuple):
    """Multisets; bag ``b`` spans ``offsets[b]:offsets[b + 1]`` of ``elements`` and ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> WeightedBags:
        """Count the lower-cased word shingles in each text.

        A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
        """
        words = Words.of(pc.utf8_lower(texts))
        padding = shingle_size * np.arange(len(texts) + 1)
        padded = np.zeros(len(words) + padding[-1], np.uint64)
        padded[np.arange(len(words)) + padding[words.owners]] = words.hashes
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        bag_ids, positions = enumerate_lists(counts)
        keys = window_hashes(padded, shingle_size)[
            (words.offsets + padding)[bag_ids] + positions
        ]

        keys >>= 64 - _SHINGLE_BITS
        keys |= bag_ids.view(np.uint64) << _SHINGLE_BITS
        shingle_offsets = to_offsets(counts)
        for chunk in np.split(keys, shingle_offsets[_TEXTS_PER_SORT::_TEXTS_PER_SORT]):
            chunk.sort()
        runs = run_offsets(keys, bag_ids)
        elements = keys[runs[:-1]] & ((1 << _SHINGLE_BITS) - 1)
        return cls(elements, np.diff(runs), np.searchsorted(runs, shingle_offsets))

    def owners(self) -> np.ndarray:
        """Return the bag index of each element."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return reduce_lists(np.add, self.weights, self.offsets)

    def digests(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit words per bag, for detecting identical bags."""
        hashes = hash_columns(self.elements, self.weights)
        return reduce_lists(
            np.add, np.column_stack([hashes, mix64(hashes)]), self.offsets
        )

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags to sets with one member per unit of weight; return bag indices and hashes."""
        element_ids, levels = enumerate_lists(self.weights)
        return self.owners()[element_ids], hash_columns(
            self.elements[element_ids], levels
        )


def compute_signatures(bags: WeightedBags, n_slots: int) -> np.ndarray:
    """Compute one BagMinHash signature row per bag.

    Two signatures match in a slot with probability equal to the bags' weighted Jaccard similarity.

    Each element has a rate-1 Poisson process for every integer level up to its weight. Each point
    is assigned to a random slot, and each slot keeps its minimum arrival time. The levels form a
    binary hierarchy with the subtrees {1}, {2}, {3, 4}, {5..8} and so on. A subtree is simulated as
    one process whose points are assigned to levels by a random bit at each split, so a weight of w
    needs only log w processes. A process stops once it passes the maximum of its bag's signature.

    Times are integer ticks, so results do not depend on how many points are drawn per step.
    """
    element_ids, subtrees = enumerate_lists(np.frexp(bags.weights - 1)[1] + 1)
    depths = np.maximum(subtrees - 1, 0)
    level_limits = bags.weights[element_ids] - (1 << subtrees >> 1)
    seeds = hash_columns(bags.elements[element_ids], subtrees)
    bag_ids = bags.owners()[element_ids]
    last_times = np.zeros(len(seeds), np.int64)
    signatures = np.full((len(bags.offsets) - 1, n_slots), _MAX_ARRIVAL_TIME)
    stop_times = np.full(len(signatures), _MAX_ARRIVAL_TIME)
    n_drawn = 0

    while len(seeds):
        n_points = max(1, min(n_drawn // 2, _POINTS_PER_STEP // len(seeds)))
        counters = np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64)
        draws = mix64(seeds + GOLDEN_GAMMA * counters[:, None])
        uniform = ((draws >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (
            _SLOT_BITS - 64
        )
        times = (np.log(uniform) * -_TICKS).astype(np.int64) >> depths
        times[0] += last_times
        for point in range(1, n_points):
            times[point] += times[point - 1]
        last_times = times[-1].copy()

        split = np.flatnonzero(depths)
        levels = mix64(draws[:, split]).view(np.int64) & ((1 << depths[split]) - 1)
        times[:, split] = np.where(
            levels < level_limits[split], times[:, split], _MAX_ARRIVAL_TIME
        )
        slots = (draws.view(np.int64) & ((1 << _SLOT_BITS) - 1)) * n_slots >> _SLOT_BITS
        np.minimum.at(
            signatures.ravel(), (bag_ids * n_slots + slots).ravel(), times.ravel()
        )

        active_bags = bag_ids[run_offsets(bag_ids)[:-1]]
        stop_times[active_bags] = signatures[active_bags].max(axis=1)
        active = np.flatnonzero(last_times < stop_times[bag_ids])
        seeds = seeds[active]
        bag_ids = bag_ids[active]
        last_times = last_times[active]
        depths = depths[active]
        level_limits = level_limits[active]
        n_drawn += n_points
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature together with its band index."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    band_ids = np.broadcast_to(np.arange(n_bands), bands.shape[:2])
    return hash_columns(*np.moveaxis(bands, 2, 0), band_ids)


def paired_jaccard(left: WeightedBags, right: WeightedBags) -> np.ndarray:
    """Return the weighted Jaccard similarity of the left and right bags at each index."""
    bag_ids = left.owners()
    left_keys = hash_columns(left.elements, bag_ids)
    right_keys = hash_columns(right.elements, right.owners())
    _, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weights[left_idx], right.weights[right_idx])
    intersection = np.bincount(bag_ids[left_idx], min_weights, len(left.offsets) - 1)
    return intersection / np.maximum(left.sizes() + right.sizes() - intersection, 1)


def cross_group_jaccard(bags: WeightedBags, groups: np.ndarray) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarity matrix, with 0 for bags in the same group."""
    bag_ids, hashes = bags.units()
    order = np.argsort(hashes)
    bag_ids = bag_ids[order]
    runs = run_offsets(hashes[order])
    group_ids = groups[bag_ids]
    spans_groups = reduce_lists(np.minimum, group_ids, runs) != reduce_lists(
        np.maximum, group_ids, runs
    )
    run_starts = runs[:-1][spans_groups]
    run_lengths = np.diff(runs)[spans_groups]

    intersection = np.zeros((len(groups), len(groups)))
    for batch in iter_slices(len(run_starts), _COLUMNS_PER_PRODUCT):
        columns, positions = enumerate_lists(run_lengths[batch])
        incidence = np.zeros((len(groups), columns[-1] + 1), np.float32)
        incidence[bag_ids[run_starts[batch][columns] + positions], columns] = 1
        intersection += incidence @ incidence.T
    intersection[groups[:, None] == groups] = 0
    sizes = bags.sizes()
    return intersection / np.maximum(sizes[:, None] + sizes - intersection, 1)
