"""Bootstrap sampling, split finding and voting for random forest trees (Breiman, 2001).

All randomness comes from hashing the seed with a row or a node's path. A tree is therefore
independent of row order, and tighter growth limits produce a pruned version of the same tree.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scoremill.models.blocks import NUM_CLASSES
from scoremill.models.gradient_trees import NO_SPLIT, take_unchecked
from scoremill.models.settings import MAX_SAMPLE_SIZE

# A node's children are at relative offsets ``left`` and ``left + 1``; ``left`` is 0 for a leaf.
# ``size`` is its sample count. ``votes`` holds fixed-point class proportions, so sums are exact.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("threshold", "u1"),
        ("left", "<i4"),
        ("size", "<i4"),
        ("votes", "<u2", (NUM_CLASSES,)),
    ]
)
_VOTE_SCALE = 60_000
_COUNT_BITS = MAX_SAMPLE_SIZE.bit_length()
_NORMAL_APPROX_THRESHOLD = 100
_PATHS_PER_BATCH = 16_000
_LEVELS_PER_PASS = 4


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


def derive_tree_key(seed: int, tree_idx: int) -> np.ndarray:
    """Derive the key that seeds all random choices for a tree."""
    return splitmix64(
        splitmix64(np.array([seed % 2**64], np.uint64)) + np.uint64(tree_idx)
    )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each packed row's bins and label."""
    multipliers = splitmix64(np.arange(rows["bins"].shape[1], dtype=np.uint64))
    return np.einsum("rf,f->r", rows["bins"], multipliers) + rows["label"]


def draw(keys: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Sample a Poisson bootstrap count for each row, given its mean and seeded by its key."""
    hashes = splitmix64(keys)
    residual = (hashes >> 11) / 2.0**53
    pmf = np.exp(-means)
    counts = np.zeros(len(keys), np.int64)
    active_idx = np.flatnonzero((residual >= pmf) & (means < _NORMAL_APPROX_THRESHOLD))
    while len(active_idx):
        residual[active_idx] -= pmf[active_idx]
        counts[active_idx] += 1
        pmf[active_idx] *= means[active_idx] / counts[active_idx]
        active_idx = active_idx[
            (residual[active_idx] >= pmf[active_idx]) & (pmf[active_idx] > 0)
        ]
    approx_idx = np.flatnonzero(means >= _NORMAL_APPROX_THRESHOLD)
    angle = splitmix64(hashes[approx_idx]) / 2.0**63 * math.pi
    deviation = np.sqrt(
        -2 * np.log1p(-residual[approx_idx]) * means[approx_idx]
    ) * np.cos(angle)
    counts[approx_idx] = np.rint(means[approx_idx] + deviation)
    return counts


def grow(
    rows: np.ndarray,
    sample_counts: np.ndarray,
    class_weights: np.ndarray,
    max_depth: float,
    min_samples_split: int,
    tree_key: np.ndarray,
) -> np.ndarray:
    """Grow a tree using Gini impurity and return its nodes. All sample counts must be positive."""
    sample = _BootstrapSample(rows, sample_counts, class_weights)
    row_idx = np.arange(len(rows))
    node_idx = np.zeros(len(rows), np.intp)
    keys = tree_key
    levels = []
    while len(keys):
        class_counts = sample.class_sizes(row_idx, node_idx, len(keys))
        weighted = class_counts * class_weights[:, None]
        level = np.zeros(len(keys), NODE_DTYPE)
        level["size"] = class_counts.sum(axis=0)
        level["votes"] = np.rint(
            _VOTE_SCALE * weighted / weighted.sum(axis=0).clip(1e-300)
        ).T
        is_impure = np.count_nonzero(class_counts, axis=0) > 1
        is_eligible = (
            is_impure & (level["size"] >= min_samples_split) & (len(levels) < max_depth)
        )
        is_split, feature, threshold = _choose_splits(
            sample, is_eligible, keys, row_idx, node_idx
        )

        left_child = 2 * (np.cumsum(is_split) - 1)
        level["feature"], level["threshold"] = feature, threshold
        level["left"] = is_split * (left_child + len(keys) - np.arange(len(keys)))
        levels.append(level)
        row_idx, node_idx = _filter_rows_by_node(is_split, row_idx, node_idx)
        node_idx = left_child[node_idx] + (
            sample.values(row_idx, feature[node_idx]) > threshold[node_idx]
        )
        keys = splitmix64(~keys[is_split, None] + np.arange(2, dtype=np.uint64)).ravel()
    return np.concatenate(levels)


class _BootstrapSample:
    """A tree's sampled rows. Rows with the same label and sample count share a ``kind``."""

    def __init__(
        self, rows: np.ndarray, sample_counts: np.ndarray, class_weights: np.ndarray
    ):
        self.bins = np.ascontiguousarray(rows["bins"])
        self.labels = rows["label"].astype(np.intp)
        self.draws = sample_counts.astype(float)
        self.weights = class_weights[:, None]
        # Bit-pack the class counts into one integer so a single cumulative sum covers all classes.
        self.tallies, self.kind = np.unique(
            sample_counts << _COUNT_BITS * self.labels, return_inverse=True
        )

    def values(self, row_idx: np.ndarray, features: np.ndarray) -> np.ndarray:
        return self.bins.take(features + row_idx * self.bins.shape[1])

    def class_sizes(
        self, row_idx: np.ndarray, node_idx: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        flat_idx = self.labels[row_idx] * num_nodes + node_idx
        return np.bincount(
            flat_idx, self.draws[row_idx], NUM_CLASSES * num_nodes
        ).reshape(NUM_CLASSES, num_nodes)

    def best_cuts(
        self, features: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
    ) -> tuple:
        """Return the splittable nodes, each with its best split's ``features`` index and threshold."""
        group_ids, values, cum_counts = self._line_up(features, row_idx, node_idx)
        is_last = np.diff(group_ids, append=-1) != 0
        splits = np.flatnonzero(~is_last)
        bounds = np.append(0, cum_counts[is_last])
        split_groups = np.cumsum(is_last)[splits]
        purity = self._purity(cum_counts[splits] - bounds[split_groups])
        purity += self._purity(bounds[split_groups + 1] - cum_counts[splits])

        split_nodes = group_ids[splits] // len(features)
        best_purity = np.zeros(features.shape[1])
        np.maximum.at(best_purity, split_nodes, purity)
        best_idx = np.flatnonzero(purity == best_purity[split_nodes])
        splits = splits[best_idx[np.diff(split_nodes[best_idx], prepend=-1) != 0]]
        return (
            *np.divmod(group_ids[splits], len(features)),
            (values[splits] + values[splits + 1]) // 2,
        )

    def _line_up(
        self, features: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
    ) -> tuple:
        """Return (node, feature) group IDs, bin values and cumulative packed counts using one sort."""
        radix = 1 << len(self.tallies).bit_length()
        key_dtype = np.int32 if features.size * 256 * radix < 2**31 else np.int64
        sort_keys = self.values(row_idx, features.take(node_idx, axis=1)).astype(
            key_dtype
        )
        sort_keys += np.arange(len(features), dtype=key_dtype)[:, None] * 256
        sort_keys *= radix
        sort_keys += (
            node_idx * (len(features) * 256 * radix) + self.kind[row_idx]
        ).astype(key_dtype)
        sort_keys = np.sort(sort_keys, axis=None)
        run_ends = np.flatnonzero(
            np.append(sort_keys[1:] ^ sort_keys[:-1] >= radix, True)
        )
        bin_keys = sort_keys[run_ends].astype(np.intp) // radix
        return (
            bin_keys >> 8,
            bin_keys & 255,
            self.tallies.take(sort_keys & radix - 1).cumsum()[run_ends],
        )

    def _purity(self, packed_counts: np.ndarray) -> np.ndarray:
        counts = (
            packed_counts >> _COUNT_BITS * np.arange(NUM_CLASSES)[:, None]
            & (1 << _COUNT_BITS) - 1
        )
        weighted = counts * self.weights
        return (weighted**2).sum(axis=0) / weighted.sum(axis=0)


def _choose_splits(
    sample: _BootstrapSample,
    is_eligible: np.ndarray,
    keys: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the eligible nodes that can be split, with their best features and thresholds.

    Each node evaluates sqrt(num_features) random features, and samples more while all are constant.
    """
    num_features = sample.bins.shape[1]
    is_pending = is_eligible.copy()
    feature, threshold = np.zeros((2, len(keys)), np.intp)
    feature_order = np.zeros((num_features, len(keys)), np.intp)
    sort_keys = splitmix64(
        keys[is_eligible, None] + np.arange(num_features, dtype=np.uint64)
    )
    feature_order[:, is_eligible] = np.argsort(sort_keys).T
    for start in range(0, num_features, math.isqrt(num_features)):
        row_idx, node_idx = _filter_rows_by_node(is_pending, row_idx, node_idx)
        if not len(row_idx):
            break
        candidates = feature_order[start : start + math.isqrt(num_features)]
        split_nodes, candidate_idx, thresholds = sample.best_cuts(
            candidates, row_idx, node_idx
        )
        feature[split_nodes], threshold[split_nodes] = (
            candidates[candidate_idx, split_nodes],
            thresholds,
        )
        is_pending[split_nodes] = False
    return is_eligible & ~is_pending, feature, threshold


def _filter_rows_by_node(
    node_mask: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
) -> tuple:
    selected_idx = np.flatnonzero(node_mask[node_idx])
    return row_idx[selected_idx], node_idx[selected_idx]


def compress_tree(tree: bytes) -> bytes:
    """Encode a tree as its negated byte length followed by byte-shuffled, zstd-compressed nodes.

    Nodes are stored in level order, so child offsets can be rebuilt from a split flag. The last
    class's vote is replaced by the vote total, which is nearly constant and compresses well.
    """
    nodes = np.frombuffer(tree, NODE_DTYPE).copy()
    nodes["left"], nodes["votes"][:, -1] = nodes["left"] > 0, nodes["votes"].sum(axis=1)
    shuffled_bytes = nodes.view(np.uint8).reshape(-1, NODE_DTYPE.itemsize).T.tobytes()
    return (-len(tree)).to_bytes(4, "little", signed=True) + pa.compress(
        shuffled_bytes, "zstd", True
    )


@dataclass(frozen=True)
class LazyTrees:
    """A sequence of stored trees, each decompressed on access."""

    stored: list[bytes]

    def __len__(self) -> int:
        return len(self.stored)

    def __getitem__(self, index: int | slice) -> "bytes | Trees":
        if isinstance(index, slice):
            return LazyTrees(self.stored[index])
        tree = self.stored[index]
        # An uncompressed tree starts with a non-negative feature index instead of a negated length.
        if (length := -int.from_bytes(tree[:4], "little", signed=True)) <= 0:
            return tree
        shuffled_bytes = np.frombuffer(
            pa.decompress(tree[4:], length, "zstd"), np.uint8
        )
        nodes = (
            shuffled_bytes.reshape(NODE_DTYPE.itemsize, -1).T.flatten().view(NODE_DTYPE)
        )
        nodes["left"] *= 2 * nodes["left"].cumsum() - 1 - np.arange(len(nodes))
        nodes["votes"][:, -1] -= sum(nodes["votes"].T[:-1])
        return nodes.tobytes()


def compute_votes(
    trees: Sequence[bytes], bins: np.ndarray, max_depth: float, min_samples_split: int
) -> np.ndarray:
    """Sum the trees' votes per row and class, as if they had been grown with the given limits."""
    votes = np.zeros((len(bins), NUM_CLASSES), np.int64)
    trees_per_batch = min(math.ceil(_PATHS_PER_BATCH / max(len(bins), 1)), 32)
    for tree_start in range(0, len(trees), trees_per_batch):
        batch = list(trees[tree_start : tree_start + trees_per_batch])
        nodes = np.frombuffer(b"".join(batch), NODE_DTYPE)
        roots = np.cumsum([0, *map(len, batch[:-1])]) // NODE_DTYPE.itemsize
        left = nodes["left"] * (nodes["size"] >= min_samples_split)
        # Leaves point to themselves, so finished paths need not be filtered out at every level.
        threshold = np.where(left, nodes["threshold"], NO_SPLIT)
        left_child = left + np.arange(len(left))
        splits = (nodes["feature"].astype(np.intp), threshold, left_child)
        node_votes = nodes["votes"].copy()
        for row_start in range(0, len(bins), _PATHS_PER_BATCH):
            rows = slice(row_start, row_start + _PATHS_PER_BATCH)
            leaf_votes = node_votes.take(
                _traverse_trees(*splits, roots, bins[rows], max_depth), axis=0
            )
            for tree_votes in leaf_votes.reshape(len(batch), -1, NUM_CLASSES):
                votes[rows] += tree_votes
    return votes


def _traverse_trees(
    feature: np.ndarray,
    threshold: np.ndarray,
    left_child: np.ndarray,
    roots: np.ndarray,
    bins: np.ndarray,
    max_depth: float,
) -> np.ndarray:
    """Return the node reached within ``max_depth`` steps for each root and row, as a flat array."""
    (num_rows, num_features), flat_bins = bins.shape, bins.ravel()
    leaf_idx = np.repeat(roots, num_rows)
    row_offsets = np.tile(np.arange(num_rows) * num_features, len(roots))
    path_idx = np.arange(len(leaf_idx))
    node_idx = leaf_idx.copy()
    level = 0
    while len(path_idx) and level < max_depth:
        for _ in range(min(_LEVELS_PER_PASS, max_depth - level)):
            goes_right = take_unchecked(
                flat_bins, row_offsets + take_unchecked(feature, node_idx)
            ) > take_unchecked(threshold, node_idx)
            node_idx = take_unchecked(left_child, node_idx) + goes_right
            level = level + 1
        leaf_idx[path_idx] = node_idx
        active_idx = np.flatnonzero(take_unchecked(left_child, node_idx) != node_idx)
        path_idx = take_unchecked(path_idx, active_idx)
        node_idx = take_unchecked(node_idx, active_idx)
        row_offsets = take_unchecked(row_offsets, active_idx)
    return leaf_idx
