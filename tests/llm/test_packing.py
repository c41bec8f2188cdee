"""Test dominance reduction against exhaustive search, and packed sequences against their documents."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from scoremill.llm import queries
from scoremill.llm.bin_patterns import (
    pack_best_fit_decreasing,
    pack_histogram,
    reduce_with_dominance_rule,
)
from scoremill.llm.packing import tokenize_and_split, pack, assemble_sequences
from scoremill.llm.tokenizer import load_tokenizer
from scoremill.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, sort_null_safe
from tests.llm.test_token_counts import library_encoder

VOCABULARY = "word_bpe_49k.json"


@cache
def fewest_bins(items: tuple[int, ...], capacity: int, room: int = 0) -> int:
    candidates = [
        (item, items[:n] + items[n + 1 :])
        for n, item in enumerate(items)
        if item <= room
    ]
    if candidates:
        return min(
            fewest_bins(remaining, capacity, room - item)
            for item, remaining in candidates
        )
    return 1 + fewest_bins(items[:-1], capacity, capacity - items[-1]) if items else 0


def get_bin_loads(patterns) -> list[int]:
    return sorted(
        sum(length * n for length, n in runs)
        for runs, num_bins in patterns
        for _ in range(num_bins)
    )


def reference_chunks(rows, capacity: int):
    for doc_id, text in rows:
        token_ids = np.array([*library_encoder(VOCABULARY)(text or ""), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, token_ids[
                start : start + capacity
            ].tobytes()


def assert_contiguous(rows, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, pattern_sizes = random.Random(0), Counter()
    for _ in range(1500):
        items = sorted(rng.randint(rng.choice([2, 7]), 24) for _ in range(9))
        fixed_patterns, remaining = reduce_with_dominance_rule(Counter(items), 36)
        pattern_sizes.update(
            sum(n for _, n in pattern.runs) for pattern in fixed_patterns
        )
        num_bins = len(get_bin_loads(fixed_patterns)) + fewest_bins(
            tuple(sorted(remaining.elements())), 36
        )
        assert num_bins == fewest_bins(tuple(items), 36)
    assert min(pattern_sizes[1], pattern_sizes[2], pattern_sizes[3]) > 20


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        counts = Counter({rng.randint(1, 50): rng.randint(1, 30) for _ in range(8)})
        bin_loads = []
        for item in sorted(counts.elements(), reverse=True):
            best_load = max(
                (load for load in bin_loads if load + item <= 50), default=0
            )
            if best_load:
                bin_loads.remove(best_load)
            bin_loads.append(best_load + item)
        assert get_bin_loads(pack_best_fit_decreasing(counts, 50)) == sorted(bin_loads)
        patterns = pack_histogram(counts, 50)
        packed_counts = Counter(
            length
            for runs, num_bins in patterns
            for length, n in runs
            for _ in range(n * num_bins)
        )
        assert packed_counts == counts and get_bin_loads(patterns)[-1] <= 50


def test_pattern_count_stays_bounded_for_a_trillion_chunks():
    counts = {length: 10**12 // (length + 500) for length in range(1, 4097)}
    patterns = pack_histogram(counts, 4096)
    assert len(patterns) < 4 * 4096
    assert (
        sum(p.bins for p in patterns)
        < 1.001 * sum(length * n for length, n in counts.items()) / 4096
    )


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, "a " * n) for n in (62, 63, 64, 127)),
        *[(7, "b c")] * 99,
    ]
    chunks_df = tokenize_and_split(
        documents(spark, rows), load_tokenizer(VOCABULARY), 64, 1
    )
    packed_df = pack(
        chunks_df.selectExpr("*", "1 AS offset", "2 AS row", "3 AS before"), 64
    )
    packed_rows = packed_df.collect()
    ids_by_sequence = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert_contiguous(packed_rows, 64)
    expected = sort_null_safe(reference_chunks(rows, 64))
    assert (
        sort_null_safe((r.doc_id, r.piece, r.start, r.ids) for r in packed_rows)
        == expected
    )
    assert all(
        ids_by_sequence[r.sequence_id][4 * r.offset :].startswith(r.ids)
        for r in packed_rows
    )


def test_handles_empty_input_and_raises_on_invalid_chunk_lengths(spark):
    assert queries.build_default_packing(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            create_small_dataframe(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id int, piece int, length int"
            ),
            8,
        )


def test_query_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*chunk_key, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *chunk_key, token_bytes in reference_chunks(rows, 4096)
    ]
    assert sort_null_safe(row[:5] for row in packed_rows) == sort_null_safe(expected)
    assert (
        assert_contiguous(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )
