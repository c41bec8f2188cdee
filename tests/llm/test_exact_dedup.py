"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import operator
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from scoremill.llm.exact_dedup import (
    find_exact_duplicates,
    rows_and_claims,
    rows_and_verdicts,
)
from scoremill.llm.radix_trie import RadixTrie, SpillingTrie
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    generate_text,
    collect_sorted_tuples,
)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized_text = re.sub("[ \t-\r]", "", text or "")
        groups[normalized_text].append((-len(text or ""), doc_id is None, doc_id))
    return sort_null_safe(
        (
            doc_id,
            min(group)[2],
            len(group),
            not rank,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    )


def generate_random_keys() -> list[bytes]:
    rng = random.Random(0)
    keys = [bytes(rng.choices(b"abc", k=rng.randint(0, 9))) for _ in range(4000)]
    return (
        keys
        + [b"shared" * 900 + key for key in keys[:200]]
        + [b"a" * n for n in range(150)]
    )


def test_trie_stores_unique_keys_with_bounded_node_count():
    trie = RadixTrie()
    for key in generate_random_keys():
        node = trie.terminal(key)
        node.value = (node.value or 0) + 1
    assert dict(trie.items()) == Counter(generate_random_keys())
    assert len(list(trie.root.walk())) <= 2 * len(set(generate_random_keys()))


@pytest.mark.parametrize("memory_bytes", [4000, 100_000])
def test_spilled_subtrees_are_fully_restored(tmp_path, memory_bytes):
    trie = SpillingTrie(operator.add, memory_bytes, str(tmp_path))
    for key in generate_random_keys():
        trie.add(key, [key])
    assert list(tmp_path.iterdir())
    assert trie.trie.root.weight < 10_000 + 2 * memory_bytes
    key_counts = [(*set(keys), len(keys)) for keys in trie.drain()]
    assert sorted(key_counts) == sorted(Counter(generate_random_keys()).items())
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("memory_bytes", [20_000, 64 << 20])
def test_duplicate_groups_match_reference_regardless_of_memory_limit(
    spark, memory_bytes
):
    duplicates = [
        (100 + n, generate_text(n % 3 and n % 400, 20) + " " * (n % 7 == 2))
        for n in range(1500)
    ]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        (50, "Two\twords"),
        (51, "Two\u00a0words"),
        (None, "a"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows), memory_bytes=memory_bytes)
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert collect_sorted_tuples(result_df, *columns) == expected_groups(rows)


def test_task_retry_output_is_independent_of_row_order(tmp_path):
    def run_attempt(doc_ids: range) -> list[dict]:
        rows = [
            dict(doc_id=n, row_hash=-n, task=0, text=generate_text(n % 40, 20))
            for n in doc_ids
        ]
        batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=7)
        candidate_batches = rows_and_claims(batches, b" ", memory_bytes=5000)
        resolved_batches = rows_and_verdicts(candidate_batches, 5000, str(tmp_path))
        return sort_null_safe(
            row for batch in resolved_batches for row in batch.to_pylist()
        )

    first_result = run_attempt(range(300))
    assert len(first_result) == 300 + 40
    assert first_result == run_attempt(range(299, -1, -1))


def test_row_duplicated_across_partitions_is_kept_once(spark):
    duplicates_df = spark.range(0, 60, 1, 6).selectExpr(
        "7L AS doc_id", "'one text' AS text"
    )
    actual = collect_sorted_tuples(
        find_exact_duplicates(duplicates_df), "keep_id", "group_size", "kept"
    )
    assert Counter(actual) == {(7, 60, True): 1, (7, 60, False): 59}


def test_supports_whitespace_sensitive_matching(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a b"), (2, "ab"), (3, "ab")]), ignored=b""
    )
    assert collect_sorted_tuples(result_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
