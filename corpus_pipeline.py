"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names or null values. Every stage processes texts of any length
without truncation and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoremill.llm import packing, queries
from scoremill.llm.exact_dedup import find_exact_duplicates
from scoremill.llm.groups import join_selected_documents
from scoremill.llm.simhash import find_near_duplicates
from scoremill.session import start_session
from scoremill.sources.scratch import removing_staged, stage_as_parquet
from scoremill.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with the quality classifier, keeping all rows if there are no usable labels.

    The score depends only on the text, with null treated as an empty string, so ids are optional
    and duplicate rows get the same result. A score of exactly 0.5 passes.
    """
    classifier = queries.fit_default_classifier(
        docs, read_table(spark, sf_dir, "labels")
    )
    return classifier.passing(docs, queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null, empty and blank texts form one group. Null ids sort last; identical rows are kept once.
    """
    selected_keys = (
        find_exact_duplicates(docs).filter("kept").select("doc_id", "row_hash")
    )
    return join_selected_documents(docs, selected_keys).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the lowest id per SimHash cluster.

    Null, empty and blank texts share the fingerprint 0. Null ids sort last, and a hash of the
    text breaks ties between equal ids.
    """
    clusters = find_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    selected_keys = clusters.filter("is_first").select("doc_id", "row_hash").distinct()
    return join_selected_documents(docs, selected_keys).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each at most twice with its original id.

    Null, empty and blank texts contain no words and are dropped. A null source is treated as its
    own source. Duplicate rows and rows without an id each count as a separate document.
    """
    return queries.build_default_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences; a document sampled twice is packed twice.

    A null or empty text yields only the end token, and only texts longer than a sequence are split.
    Rows without an id are packed normally, and chunks of equal length are assigned by hash.
    """
    return queries.build_default_packing(docs)


STAGES = [
    ("quality_filter", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    return _apply(STAGES, spark, sf_dir)


@removing_staged()
def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write the sequences with their token ids as a new table."""
    chunks = queries.build_default_pieces(_apply(STAGES[:-1], spark, sf_dir))
    packing.assemble_sequences(
        packing.pack(chunks, queries.SEQUENCE_TOKENS)
    ).write.parquet(output)


def _apply(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in stages:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    options = parser.parse_args()
    write_sequences(start_session(), options.data_dir, options.output)
