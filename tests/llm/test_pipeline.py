"""Test each pipeline stage on a corpus seeded with low-quality and duplicate documents."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from scoremill.sources.scratch import stage_as_parquet
from scoremill.sources.tables import create_small_dataframe
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.test_packing import assert_contiguous

CLEAN_DOCS = [(n, generate_text(n, 300), f"source {n % 3}") for n in range(100, 160)]
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).upper().replace(" ", "!! "), "source 0")
    for n in range(200, 240)
]
LONG_TEXT = generate_text(7, 5000)
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1] + "\n", "source 1"),
    (301, LONG_TEXT, None),
    (302, f"{LONG_TEXT} more", None),
]


def write_labels(spark, data_dir, rows) -> str:
    create_small_dataframe(spark, rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_labels(
        spark,
        tmp_path,
        [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + LOW_QUALITY_DOCS],
    )
    input_df = docs_df = documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CLEAN_DOCS[-1:]
    )
    id_counts = []
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        assert {row[-len(CONFLICTING_COLUMNS) :] for row in docs_df.collect()} == {
            ("extra",) * len(CONFLICTING_COLUMNS)
        }
        docs_df = stage_as_parquet(stage_fn(spark, docs_df, data_dir), name)
        id_counts.append(
            Counter(
                row.doc_id for row in docs_df.collect() if not getattr(row, "piece", 0)
            )
        )
    clean_ids = {row[0] for row in CLEAN_DOCS}
    assert id_counts[0] == Counter([*clean_ids, 159, 300, 301, 302])
    assert id_counts[1] == Counter(clean_ids - {100} | {300, 301, 302})
    assert id_counts[2] == Counter(clean_ids - {100} | {300, 301})
    assert id_counts[3].keys() < id_counts[2].keys() and set(id_counts[3].values()) == {
        1,
        2,
    }
    assert id_counts[4] == id_counts[3]


def test_pipeline_handles_edge_case_rows_without_labels(spark, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, write_labels(spark, tmp_path, []))
    assert {doc_id for (doc_id,) in collect_sorted_tuples(packed_df, "doc_id")} == {
        None,
        *range(4, 11),
    }
    assert_contiguous(packed_df.collect(), 4096)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_filter", [*range(11), 4, 5, None]),
        ("exact_dedup", [2, *range(4, 11), 4, None]),
        ("near_dedup", [0, *range(4, 11), 4, None]),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(spark, tmp_path, name, ids):
    docs_df = documents(spark, make_edge_case_rows())
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    output_rows = stage_fn(spark, docs_df, write_labels(spark, tmp_path, [])).collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(ids)
    assert set(output_rows) <= set(docs_df.collect())


def test_written_sequences_contain_packed_chunks(spark, tiny_dir, tmp_path):
    corpus_pipeline.write_sequences(spark, tiny_dir, f"{tmp_path}/sequences")
    sequences_by_id = collect_by_key(
        spark.read.parquet(f"{tmp_path}/sequences"), "sequence_id"
    )
    packed_rows = corpus_pipeline.run(spark, tiny_dir).collect()
    assert assert_contiguous(packed_rows, 4096) == len(sequences_by_id)
    for chunk in packed_rows:
        token_bytes = sequences_by_id[chunk.sequence_id]["ids"][4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert zlib.crc32(token_bytes) == chunk.ids_crc32


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, write_labels(spark, tmp_path, [(1, 1)])).isEmpty()
