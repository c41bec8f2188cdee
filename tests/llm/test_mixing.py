"""Test per-source targets, shard quota allocation and source mixing."""

import math
import re
from collections import Counter

import pytest

from scoremill.llm import queries
from scoremill.llm.mixing import mix_sources, allocate_shard_quotas
from scoremill.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    generate_text,
    collect_sorted_tuples,
)


def size(text: str | None) -> int:
    return len(re.findall("[^ \t-\r]+", text or ""))


def compute_redistributed_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(result, rows: list[tuple]) -> None:
    source_by_doc_id = {row[0]: row[2] for row in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    targets, result = compute_redistributed_targets(sizes), result.collect()
    assert sort_null_safe((r.doc_id, r.size) for r in result) == sort_null_safe(
        (r[0], size(r[1])) for r in rows
    )
    for row in result:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    sources = ["hot", "hot", "B", "a", "é", None]
    return [(100 + n, generate_text(n, 5 + n % 90), sources[n % 6]) for n in range(900)]


def test_meets_targets_with_edge_case_rows(spark, rows):
    rows = [
        *rows,
        *((*row, "odd") for row in make_edge_case_rows()),
        (99, " ", "wordless"),
    ]
    assert_meets_targets(
        queries.build_default_mix(documents(spark, rows)).per_document(), rows
    )


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    rows = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    assert_meets_targets(result_df, rows)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )


def test_meets_targets_with_more_sources_than_buckets(spark, no_broadcast):
    rows = [
        (n, generate_text(n, 1 + n % 7 * 9), f"host{n % 5000}" if n % 3 else None)
        for n in range(9000)
    ]
    mix = queries.build_default_mix(documents(spark, rows))
    assert_meets_targets(mix.per_document(), rows)
    assert mix.sources.select("lot").distinct().count() == 1024 < mix.sources.count()


def test_sources_sharing_a_bucket_keep_word_counts_and_span_all_shards(spark, rows):
    docs_df = documents(spark, rows)
    separate_buckets_df, shared_buckets_df = (
        mix_sources(
            docs_df, (3, 1), 1.2, 2, shards=4, block_words=100, lots=num_buckets
        ).placements
        for num_buckets in (5, 2)
    )
    assert collect_sorted_tuples(
        shared_buckets_df, "doc_id", "words"
    ) == collect_sorted_tuples(separate_buckets_df, "doc_id", "words")
    assert shared_buckets_df.select("source", "shard").distinct().count() == 5 * 4


def test_shard_allocation_assigns_each_block_once_and_is_hypergeometric(spark):
    quotas = {"a": 9000, "b": 2997, "c": 18_000, "d": 3, "e": 0}
    num_shards = 3000
    quotas_df = create_small_dataframe(spark, quotas.items(), "lot string, blocks long")
    allocations_pdf = allocate_shard_quotas(quotas_df, num_shards, 1).toPandas()
    assert allocations_pdf.groupby("shard")["blocks"].sum().to_dict() == dict.fromkeys(
        range(num_shards), 10
    )
    for bucket, bucket_pdf in allocations_pdf.sort_values("first").groupby("lot"):
        assert [*bucket_pdf["first"], quotas[bucket]] == [
            0,
            *bucket_pdf["blocks"].cumsum(),
        ]
    observed_counts = allocations_pdf[allocations_pdf["lot"] == "a"][
        "blocks"
    ].value_counts()
    for k in range(1, 8):
        probability = (
            math.comb(9000, k) * math.comb(21_000, 10 - k) / math.comb(30_000, 10)
        )
        assert abs(observed_counts[k] - num_shards * probability) < 4 * math.sqrt(
            num_shards * probability
        )


def test_placements_depend_on_seed_but_not_on_partitioning(spark, rows):
    def collect_placements(num_partitions: int, seed: int) -> list[tuple]:
        docs_df = documents(spark, rows).repartition(num_partitions, "doc_id")
        mix = mix_sources(docs_df, (1,), 1.2, 2, shards=5, block_words=200, seed=seed)
        return collect_sorted_tuples(
            mix.placements, "shard", "position", "doc_id", "words"
        )

    baseline = collect_placements(1, 7)
    assert baseline == collect_placements(5, 7) != collect_placements(1, 8)
    for shard in range(5):
        shard_rows = [row for row in baseline if row[0] == shard]
        assert sorted(row[1] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row[3] for row in shard_rows) == pytest.approx(
            sum(r[3] for r in baseline) / 5, rel=0.1
        )


def test_mixed_documents_are_complete_rows_from_weighted_sources(spark, rows):
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(
        docs_df, {"a": 1, None: 1}, volume=9, max_epochs=3
    ).documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected = [row for row in rows if row[2] in ("a", None)]
    assert collect_sorted_tuples(
        mixed_df, "doc_id", "text", "source"
    ) == sort_null_safe(expected * 3)


def test_each_partition_holds_one_shard_sorted_by_position(spark, rows):
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, (1,), volume=9, shards=5, block_words=200)
    actual = (
        mix.documents(docs_df).selectExpr("spark_partition_id()", "doc_id").collect()
    )
    assert (
        actual
        == mix.placements.orderBy("shard", "position")
        .select("shard", "doc_id")
        .collect()
    )


def test_consecutive_shards_share_a_partition_above_max_partitions(spark, rows):
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, (1,), volume=9, shards=5, block_words=200)
    mixed_df = mix.documents(docs_df, max_partitions=2).selectExpr(
        "spark_partition_id()", "doc_id"
    )
    sorted_df = mix.placements.orderBy("shard", "position")
    assert (
        mixed_df.collect() == sorted_df.selectExpr("int(shard > 2)", "doc_id").collect()
    )


@pytest.mark.parametrize("weights, volume", [({}, 1), ((1, -1), 1), ((1,), 0)])
def test_raises_on_invalid_weights_or_volume(spark, weights, volume):
    with pytest.raises(ValueError, match="weight"):
        mix_sources(documents(spark, []), weights, volume)


def test_handles_empty_input_and_null_text(spark):
    assert queries.build_default_mix(documents(spark, [])).per_document().isEmpty()
    result_df = queries.build_default_mix(documents(spark, [(1, None)])).per_document()
    assert collect_sorted_tuples(result_df, "doc_id", "size", "target", "taken") == [
        (1, 0, 0.0, 0)
    ]
