"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Identically packed bins are stored as one pattern with a count, so time and memory scale with the
capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A bin layout as ``runs`` of (length, item count), and the number of ``bins`` that use it."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack exactly ``counts[length]`` items of each length from 1 to ``capacity`` into patterns."""
    fixed, remaining = reduce_with_dominance_rule(counts, capacity)
    return fixed + pack_best_fit_decreasing(remaining, capacity)


def reduce_with_dominance_rule(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter]:
    """Fix bins that belong to some optimal packing, and return them with the remaining items.

    Uses the reduction of Martello and Toth (1990). A set of up to three items is dominant if any
    other items that could share a bin with its first item fit into the slots of its other items.
    Removing items only eliminates alternatives, so every available copy of the set is fixed.
    """
    remaining, fixed = +Counter(counts), []
    # Dominance checks inspect at most an item and three others of the same length.
    items = [
        length for length in sorted(remaining) for _ in range(min(remaining[length], 4))
    ]
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            del items[bisect_left(items, length)]
            dominant_set = _find_dominant_set(items, capacity - length)
            insort(items, length)
            if dominant_set is None:
                break
            bin_contents = Counter([length, *dominant_set])
            num_bins = min(remaining[item] // n for item, n in bin_contents.items())
            fixed.append(Pattern(tuple(bin_contents.items()), num_bins))
            for item, n in bin_contents.items():
                remaining[item] -= n * num_bins
                equal_range = slice(bisect_left(items, item), bisect_right(items, item))
                items[equal_range] = [item] * min(remaining[item], 4)
    return fixed, +remaining


def _find_dominant_set(items: list[int], free_space: int) -> list[int] | None:
    """Return a dominant feasible subset of ``items`` (ascending), or None if inconclusive."""
    num_feasible = bisect_right(items, free_space)
    if not num_feasible:
        return []
    largest = items[num_feasible - 1]
    if largest == free_space or num_feasible == 1 or sum(items[:2]) > free_space:
        return [largest]
    if num_feasible > 2 and sum(items[:3]) <= free_space:
        return None
    # At most two items fit. Pair each smaller item with the largest item that still fits.
    pairs = [
        (items[large_index], small)
        for small_index, small in enumerate(
            items[: bisect_right(items, free_space // 2)]
        )
        if (large_index := bisect_right(items, free_space - small) - 1) > small_index
    ]
    candidate_pairs = [pair for pair in pairs if sum(pair) > largest]
    if not candidate_pairs:
        return [largest]
    best_pair = largest, max(small for _, small in candidate_pairs)
    return list(best_pair) if best_pair in candidate_pairs else None


def pack_best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack each item, longest first, into the fullest bin with enough remaining capacity."""
    # Sorted by remaining capacity. The last entry holds enough empty bins for the worst case.
    patterns = [(capacity, Pattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (runs, num_bins) = patterns.pop(
                bisect_left(patterns, length, key=_get_remaining_capacity)
            )
            # The selected bin remains the best fit until no more items of this length fit.
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            remaining -= items_per_bin * bins_used
            new_pattern = Pattern((*runs, (length, items_per_bin)), bins_used)
            insort(
                patterns,
                (free_space - items_per_bin * length, new_pattern),
                key=_get_remaining_capacity,
            )
            if bins_used < num_bins:
                insort(
                    patterns,
                    (free_space, Pattern(runs, num_bins - bins_used)),
                    key=_get_remaining_capacity,
                )
    return [pattern for _, pattern in patterns if pattern.runs]


def _get_remaining_capacity(entry: tuple[int, Pattern]) -> int:
    return entry[0]
