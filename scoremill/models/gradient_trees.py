"""One gradient boosting round (Friedman, 2001): a tree fitted to the residuals of all classes.

Each node takes the best split across all features, evaluated on gradient histograms. Here,
*gradients* are the residuals of all classes but the last, which is implied by the others, followed
by the mean Hessian. They are quantized to integers, so sums are exact and order-independent.
"""

import numpy as np

from scoremill.models.blocks import NUM_CLASSES

LEAF_L2_PENALTY = 3.0
GRADIENT_UNIT = 2.0**-16
# No bin exceeds this threshold, so an unsplit node routes all its rows to the left child.
NO_SPLIT = 255
_CELLS_PER_BATCH = 1 << 15
_MAX_COLUMN_SCAN_LEVELS = 6
_MAX_LINEAR_SEARCH_NODES = 8
_ROWS_PER_BATCH = 1 << 15


def build_tree_dtype(depth: int) -> np.dtype:
    """Return the dtype of a complete binary tree whose leaves hold per-class margin updates.

    The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.
    """
    size = 1 << depth
    return np.dtype(
        [
            ("feature", "<i4", size),
            ("threshold", "u1", size),
            ("leaves", "<f4", (NUM_CLASSES, size)),
        ]
    )


def find_nodes_at_level(
    tree: np.ndarray, level: int, columns: np.ndarray
) -> np.ndarray:
    """Return each row's node offset within ``level``. ``columns`` holds the bins by feature.

    Near the root, it is far cheaper to evaluate every node's split on a whole byte column than to
    look up the split for each row.
    """
    features = tree["feature"]
    thresholds = tree["threshold"]
    num_rows = columns.shape[1]
    if not level:
        return np.zeros(num_rows, np.uint8)
    nodes = _traverse_subtree(
        1, min(level, _MAX_COLUMN_SCAN_LEVELS), features, thresholds, columns
    )
    for level_start in (
        1 << parent_level for parent_level in range(_MAX_COLUMN_SCAN_LEVELS, level)
    ):
        level_slice = slice(level_start, 2 * level_start)
        nodes = nodes.astype(np.intp, copy=False)
        flat_indices = take_unchecked(
            features[level_slice].astype(np.intp) * num_rows, nodes
        ) + np.arange(num_rows)
        nodes = 2 * nodes + (
            take_unchecked(columns.ravel(), flat_indices)
            > take_unchecked(thresholds[level_slice], nodes)
        )
    return nodes


def _traverse_subtree(node: int, levels: int, *split_arrays: np.ndarray) -> np.ndarray:
    """Return each row's node offset in the subtree after descending ``levels`` from ``node``."""
    features, thresholds, columns = split_arrays
    goes_right = (columns[features[node]] > thresholds[node]).view(np.uint8)
    if levels == 1:
        return goes_right
    left = _traverse_subtree(2 * node, levels - 1, *split_arrays)
    right = _traverse_subtree(2 * node + 1, levels - 1, *split_arrays)
    right += 1 << levels - 1
    right *= goes_right
    return np.maximum(left, right, out=left)


def find_node_positions(
    target_nodes: np.ndarray, tree: np.ndarray, level: int, columns: np.ndarray
) -> np.ndarray:
    """Return the index of each row's node in ``target_nodes``, or ``len(target_nodes)`` if absent."""
    nodes = find_nodes_at_level(tree, level, columns)
    target_nodes = target_nodes - (1 << level)
    if len(target_nodes) > _MAX_LINEAR_SEARCH_NODES:
        positions = np.full(1 << level, len(target_nodes))
        positions[target_nodes] = np.arange(len(target_nodes))
        return take_unchecked(positions, nodes)
    positions = np.full(len(nodes), len(target_nodes), np.uint8)
    for position, node in enumerate(target_nodes.tolist()):
        positions -= (nodes == node).view(np.uint8) * (len(target_nodes) - position)
    return positions


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take valid ``indices`` along the last axis; the usual bounds check would double the cost."""
    return values.take(indices, axis=-1, mode="wrap")


def find_leaves(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index."""
    return find_nodes_at_level(tree, len(tree["feature"]).bit_length() - 1, columns)


def compute_margins(
    trees: np.ndarray, bins: np.ndarray, base_margins: np.ndarray | int = 0
) -> np.ndarray:
    """Return the margins per class and row after adding the trees' outputs to ``base_margins``."""
    margins = base_margins + np.zeros((NUM_CLASSES, len(bins)), np.float32)
    for start in range(0, len(bins), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        columns = np.ascontiguousarray(bins[batch].T)
        for tree in trees:
            margins[:, batch] += take_unchecked(
                tree["leaves"], find_leaves(tree, columns)
            )
    return margins


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities per class and row."""
    exp_margins = margins - margins.max(axis=0)
    np.exp(exp_margins, out=exp_margins)
    return np.divide(exp_margins, exp_margins.sum(axis=0), out=exp_margins)


def compute_gradients(
    margins: np.ndarray,
    labels: np.ndarray,
    class_weights: np.ndarray,
    row_counts: np.ndarray,
) -> np.ndarray:
    """Return the weighted gradients per component and row, in units of ``GRADIENT_UNIT``."""
    gradients = softmax(margins)
    scales = class_weights / GRADIENT_UNIT
    gradients[-1] = (1 - np.square(gradients).sum(axis=0)) / (NUM_CLASSES - 1)
    for label, probabilities in enumerate(gradients[:-1]):
        np.subtract((labels == label).view(np.uint8), probabilities, out=probabilities)
    gradients = gradients.astype(float)
    gradients *= take_unchecked(scales, labels) if np.ptp(scales) else scales[0]
    np.rint(gradients, out=gradients)
    weighted_rows = np.flatnonzero(row_counts != 1)
    for component in gradients:
        component[weighted_rows] *= row_counts[weighted_rows]
    return gradients


class TreeGrower:
    """Grows a tree one level at a time from the histograms of the nodes in ``wanted``.

    Only the sibling with the smaller Hessian sum needs a histogram. The other is derived by
    histogram subtraction from their parent.
    """

    def __init__(self, depth: int, learning_rate: float, feature_offsets: np.ndarray):
        self.tree = np.zeros((), build_tree_dtype(depth))
        self.tree["threshold"] = NO_SPLIT
        self.wanted = np.array([1])
        self._rate = learning_rate
        self._starts = feature_offsets
        self._levels_left = depth
        self._parents = None

    def grow(self, histograms: np.ndarray) -> None:
        """Split each node on the deepest level that has positive gain. Overwrites ``histograms``."""
        # Subtracting the node total at each feature offset resets the cumulative sum there.
        totals = histograms[..., : self._starts[1]].sum(axis=2, keepdims=True)
        histograms[..., self._starts[1:-1]] -= totals
        nodes = self.wanted
        left_sums = histograms.cumsum(axis=2, out=histograms)
        if self._parents is not None:
            nodes = np.concatenate([nodes, nodes ^ 1])
            left_sums = np.concatenate([left_sums, self._parents - left_sums], axis=1)
        split_bins, gains = _find_best_splits(left_sums)
        self._set_leaves(nodes, left_sums[..., -1])
        self._levels_left -= 1

        to_split = np.flatnonzero(gains > 0)
        nodes, split_bins, left = (
            nodes[to_split],
            split_bins[to_split],
            left_sums[:, to_split, split_bins[to_split]],
        )
        right = left_sums[:, to_split, -1] - left
        features = np.searchsorted(self._starts, split_bins, "right") - 1
        self.tree["feature"][nodes] = features
        self.tree["threshold"][nodes] = split_bins - self._starts[features]
        self._set_leaves(2 * nodes, left)
        self._set_leaves(2 * nodes + 1, right)
        self.wanted = 2 * nodes + (right[-1] < left[-1])
        self._parents = left_sums[:, to_split] if self._levels_left else None

    def _set_leaves(self, nodes: np.ndarray, sums: np.ndarray) -> None:
        """Set all leaves under each node to that node's Newton step."""
        residuals = np.vstack([sums[:-1], -sums[:-1].sum(axis=0)])
        steps = self._rate * residuals / (sums[-1] + LEAF_L2_PENALTY / GRADIENT_UNIT)
        leaves_by_node = self.tree["leaves"].reshape(
            NUM_CLASSES, -1, 1 << self._levels_left
        )
        leaves_by_node[:, nodes - leaves_by_node.shape[1]] = steps[..., None]


def _find_best_splits(left_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best bin to split after, and its gain. Ties go to the first bin."""
    _, num_nodes, num_bins = left_sums.shape
    split_bins = np.zeros(num_nodes, np.intp)
    gains = np.zeros(num_nodes)
    batch_size = max(_CELLS_PER_BATCH // num_bins, 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, num_nodes, batch_size)
    ):
        scores = _compute_loss_reduction(left_sums[:, batch]) + _compute_loss_reduction(
            left_sums[:, batch, -1:] - left_sums[:, batch]
        )
        split_bins[batch], gains[batch] = (
            scores.argmax(axis=1),
            scores.max(axis=1) - scores[:, -1],
        )
    return split_bins, gains


def _compute_loss_reduction(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction of a Newton step for the given gradient sums."""
    grad_0, grad_1, hessian = sums
    return (grad_0 * (grad_0 + grad_1) + grad_1 * grad_1) / (
        hessian + LEAF_L2_PENALTY / GRADIENT_UNIT
    )
