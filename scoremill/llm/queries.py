"""Predefined queries that run the corpus operators on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import literal, select
from scoremill.llm import packing, top_k
from scoremill.llm.exact_dedup import find_exact_duplicates
from scoremill.llm.language import fit_identifier, detect_languages
from scoremill.llm.mixing import Mix, mix_sources
from scoremill.llm.page_archive import archive_pages, list_pages
from scoremill.llm.quality import QualityClassifier
from scoremill.llm.secret_scan import (
    KINDS,
    LEARNED_KIND,
    RULES,
    find_secrets,
    fit_scanner,
)
from scoremill.llm.simhash import find_near_duplicates
from scoremill.llm.token_counts import count_tokens
from scoremill.llm.tokenizer import load_tokenizer
from scoremill.sources.scratch import new_scratch_path, stage_as_parquet
from scoremill.sources.tables import read_table

SEQUENCE_TOKENS, END_ID = 4096, 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
QUALITY_THRESHOLD = 0.5
# Hold out a third of the documents from model training for evaluation.
IS_HELD_OUT = "(crc32(string(doc_id)) % 3 <=> 1)"


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's credentials, with a digest of the rule-based matches.

    A rule-based span covers the full match, so an assignment's span starts at the keyword.
    """

    def format_spans_sql(spans: str) -> str:
        entry = f"""struct(s.match_start, array_position({literal(KINDS)}, s.kind) AS kind_no,
                           concat_ws(':', s.kind, s.match_start, s.end) AS label)"""
        return f"array_join(sort_array(transform({spans}, s -> {entry})).label, ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"

    documents = read_table(spark, data_dir, "documents")
    rule_spans = f"filter(spans, s -> s.kind != '{LEARNED_KIND}')"
    return select(
        find_secrets(documents, fit_scanner(documents)),
        "doc_id",
        **{f"n_{kind}": count_spans_sql(kind) for kind in RULES},
        base_sha256=f"sha2({format_spans_sql(rule_spans)}, 256)",
        spans=format_spans_sql("spans"),
        n_format=count_spans_sql(LEARNED_KIND),
    )


def archive_and_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, then read them back and list the records."""
    archive_dir = new_scratch_path(spark, "page-archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_pages(spark, archive_dir)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the sequence length."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, load_tokenizer("piece_bpe_32k.model")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_TOKENS} AS over_limit",
        "n_whole",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = stage_as_parquet(
        top_k.quantize(read_table(spark, data_dir, "embeddings"), 256), "vectors"
    )
    return top_k.search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    return build_default_mix(read_table(spark, data_dir, "documents")).per_document()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on two thirds of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    identifier = fit_identifier(documents.filter(f"NOT {IS_HELD_OUT}"))
    return detect_languages(documents, identifier).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "language AS lang_pred",
        "score",
        "rejected",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on labels from two thirds of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return select(
        fit_default_classifier(documents, read_table(spark, data_dir, "labels")).score(
            documents
        ),
        "doc_id",
        held_out=IS_HELD_OUT,
        score="score",
        predicted=f"int(score >= {QUALITY_THRESHOLD})",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_default_packing(read_table(spark, data_dir, "documents"))


def fit_default_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Fit a quality classifier, excluding the labels of held-out documents."""
    return QualityClassifier.fit(documents, labels.filter(f"NOT {IS_HELD_OUT}"))


def build_default_mix(documents: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus size, cycling source weights 3, 1, 2, capped at two epochs."""
    return mix_sources(documents, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def build_default_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize each document, append ``END_ID``, and split it into pieces that fit a sequence."""
    tokenizer = load_tokenizer("word_bpe_49k.json")
    return packing.tokenize_and_split(documents, tokenizer, SEQUENCE_TOKENS, END_ID)


def build_default_packing(documents: DataFrame) -> DataFrame:
    """Pack all pieces and return their positions, replacing the token IDs with a checksum."""
    pieces = build_default_pieces(documents)
    checksummed = select(
        pieces, "doc_id", "piece", "start", "length", ids_crc32="crc32(ids)"
    )
    return packing.pack(checksummed, SEQUENCE_TOKENS)
