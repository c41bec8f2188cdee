"""Compact columnar encoding of a block's bins for histogram aggregation.

Features with at most 256 distinct value combinations in the block, such as a set of flags, are
dictionary-encoded into one byte: a *bundle*. Each row is accumulated once per bundle, and the
per-feature histograms are derived from the bundle sums.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from scoremill.models.gradient_trees import take_unchecked

_MAX_CODES = 256
_LOW_PART_BASE = 256
_EXACT_INTEGER_LIMIT = 2.0**53
# Gradients for this many rows usually pack into one complex lane; a full block would need two.
_ROWS_PER_BATCH = 36_000


class FeatureBundles(NamedTuple):
    """The bundled features of one block.

    Attributes:
        codes: Dictionary code of the row's value combination, per bundle and row.
        bundle_of: Bundle index of each feature.
        bins: Lookup table from feature and bundle code to bin.
        sources: Global code indices for the histogram cells that aggregate multiple codes.
        firsts: Start offset in ``sources`` of each multi-code cell.
        origins: Index of each histogram cell's sum in a buffer holding the per-code sums, a zero,
            and the multi-code cell sums.
    """

    codes: np.ndarray
    bundle_of: np.ndarray
    bins: np.ndarray
    sources: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, starts: np.ndarray) -> Self:
        """Build bundles from binned rows. Feature ``f``'s histogram cells begin at ``starts[f]``."""
        columns = np.ascontiguousarray(rows.T)
        bundle_of = np.full(len(columns), -1)
        bins = np.zeros((len(columns), _MAX_CODES), np.uint8)
        codes = [np.zeros(len(rows), np.uint8)]
        sizes = [1]
        cardinalities = [np.count_nonzero(np.bincount(column)) for column in columns]
        for feature in np.argsort(cardinalities, kind="stable"):
            joint_codes = codes[-1].astype(np.intp) * _MAX_CODES + columns[feature]
            if np.count_nonzero(np.bincount(joint_codes)) > _MAX_CODES:
                joint_codes = columns[feature]
            else:
                del codes[-1], sizes[-1]
            is_present = np.bincount(joint_codes) > 0
            prev_codes, feature_bins = np.divmod(np.flatnonzero(is_present), _MAX_CODES)
            in_bundle = bundle_of == len(codes)
            bins[in_bundle, : len(feature_bins)] = bins[in_bundle][:, prev_codes]
            bins[feature, : len(feature_bins)], bundle_of[feature] = feature_bins, len(
                codes
            )
            codes.append((is_present.cumsum() - 1).astype(np.uint8).take(joint_codes))
            sizes.append(len(feature_bins))
        # Single-feature bundles use their bins as codes, so they need no decoding.
        for feature in np.flatnonzero(np.bincount(bundle_of)[bundle_of] == 1):
            bundle, column = bundle_of[feature], columns[feature]
            codes[bundle], sizes[bundle] = column, int(column.max()) + 1
            bins[feature] = np.arange(_MAX_CODES)

        feature, code = np.nonzero(
            np.arange(_MAX_CODES) < np.take(sizes, bundle_of)[:, None]
        )
        targets = starts[feature] + bins[feature, code]
        order = np.argsort(targets, kind="stable")
        sources = (bundle_of[feature] * _MAX_CODES + code)[order]
        targets = targets[order]
        is_shared = np.bincount(targets)[targets] > 1
        zero_idx = len(codes) * _MAX_CODES
        shared_cells, source_offsets = np.unique(targets[is_shared], return_index=True)
        sum_idx = np.full(starts[-1], zero_idx, np.int32)
        sum_idx[targets] = sources
        sum_idx[shared_cells] = zero_idx + 1 + np.arange(len(shared_cells))
        sources = sources[is_shared].astype(np.min_scalar_type(zero_idx))
        return cls(np.stack(codes), bundle_of, bins, sources, source_offsets, sum_idx)

    def columns(self, features: Iterable[int]) -> np.ndarray:
        """Decode ``features`` into a (feature, row) bin array, leaving the others uninitialised."""
        columns = np.empty((len(self.bins), self.codes.shape[1]), np.uint8)
        features_per_bundle = np.bincount(self.bundle_of)
        for feature in features:
            codes = self.codes[self.bundle_of[feature]].data
            if features_per_bundle[self.bundle_of[feature]] > 1:
                codes = bytearray(codes).translate(self.bins[feature].data)
            columns[feature] = np.frombuffer(codes, np.uint8)
        return columns

    def add_up(
        self,
        histograms: np.ndarray,
        rows: np.ndarray,
        places: np.ndarray,
        slopes: np.ndarray,
    ) -> None:
        """Sum the three gradient statistics of ``rows`` into zeroed ``histograms`` (stat, node, cell)."""
        is_full_block = len(rows) == self.codes.shape[1]
        num_batches = math.ceil(len(rows) / _ROWS_PER_BATCH)
        for i in range(num_batches):
            batch = slice(
                len(rows) * i // num_batches, len(rows) * (i + 1) // num_batches
            )
            codes = (
                self.codes[:, batch]
                if is_full_block
                else take_unchecked(self.codes, rows[batch])
            )
            sums = self._cell_sums(
                codes, places[batch], histograms.shape[1], slopes[:, batch]
            )
            for histogram, batch_sums in zip(histograms, sums):
                histogram += batch_sums

    def _cell_sums(
        self, codes: np.ndarray, places: np.ndarray, num_nodes: int, slopes: np.ndarray
    ) -> tuple:
        shared_start = len(codes) * _MAX_CODES + 1
        stride = shared_start + len(self.firsts)
        lanes, scale = _into_lanes(slopes)
        offsets = places.astype(np.min_scalar_type(num_nodes * stride)) * stride
        sums = np.zeros((len(lanes), num_nodes * stride), complex)
        indices = np.empty(len(places), np.intp)
        for bundle, bundle_codes in enumerate(codes):
            indices[:] = offsets + bundle_codes if num_nodes > 1 else bundle_codes
            for lane_sums, lane in zip(sums, lanes):
                np.add.at(lane_sums[bundle * _MAX_CODES :], indices, lane)
        sums = sums.reshape(len(lanes), num_nodes, stride)
        sums[..., shared_start:] = np.add.reduceat(
            take_unchecked(sums, self.sources), self.firsts, 2
        )
        return _unpack_lanes(take_unchecked(sums, self.origins), scale)


def _into_lanes(slopes: np.ndarray) -> tuple[np.ndarray, float]:
    """Pack three integers per row into complex arrays (lanes), which sum about as fast as doubles.

    If all sums stay exact, one lane suffices: the high and low parts of the third integer are
    multiplied by ``scale`` and added to the other two.
    """
    high = np.rint(slopes[2] * (1 / _LOW_PART_BASE))
    low = slopes[2] - high * _LOW_PART_BASE
    scale = 2 * np.abs(slopes[:2]).sum(axis=1).max() + 2
    if scale * (max(np.abs(high).sum(), np.abs(low).sum()) + 1) < _EXACT_INTEGER_LIMIT:
        lanes = np.empty((1, len(high)), complex)
        for component, stat, part in zip(
            (lanes[0].real, lanes[0].imag), slopes, (high, low)
        ):
            np.add(stat, np.multiply(part, scale, out=part), out=component)
    else:
        lanes = np.zeros((2, len(high)), complex)
        lanes[0].real, lanes[0].imag, lanes[1].real = slopes
    return lanes, scale


def _unpack_lanes(sums: np.ndarray, scale: float) -> tuple:
    first, second = sums[0].real, sums[0].imag
    if len(sums) > 1:
        return first, second, sums[1].real
    high = np.rint(first / scale)
    low = np.rint(second / scale)
    return first - high * scale, second - low * scale, high * _LOW_PART_BASE + low
