"""Tests that encoding by pre-token matches the reference libraries' full-text encoding."""

import json
import os
import random
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import expr

from scoremill.llm import queries
from scoremill.llm.token_counts import count_tokens, find_single_token_strings
from scoremill.llm.tokenizer import JsonTokenizer, load_tokenizer
from scoremill.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    sort_null_safe,
    collect_sorted_tuples,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \t\n\r▁.,!'\"|<>#1aAeéÉßÿ×sſİΣ日😀\u0301\u00a0\u0085\u2028\x1c",
    *("  ", "the", "The", "ing", "aaaa", "'s", "'LL", "<s>", "<|endoftext|>", "<0x0A>"),
]


@cache
def library_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_library(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=n % 25)) for n in range(6000)
    ] + EDGE_CASE_TEXTS[1:]
    tokenizer = load_tokenizer(name)
    assert type(tokenizer) is not JsonTokenizer
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == library_encoder(name)(text), repr(text[:99])
    assert tokenizer.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_rows(spark, name):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), load_tokenizer(name)
    )
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (n, len(text.encode()), len(library_encoder(name)(text))) for n, text in texts
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_null_safe(expected)


def test_common_words_are_counted_without_bpe_merges(spark):
    df = documents(spark, [(1, "the house of xqzvjk")])
    assert count_tokens(df, load_tokenizer(TOKENIZER_FILES[0])).first().n_whole == 3
    assert count_tokens(df.limit(0), load_tokenizer(TOKENIZER_FILES[0])).isEmpty()


def test_outputs_override_passthrough_columns_and_invalid_utf8_is_replaced(spark):
    df = documents(spark, [(1, "")]).withColumn("text", expr("string(X'61FF')"))
    counts_df = count_tokens(
        df,
        load_tokenizer(TOKENIZER_FILES[0]),
        keep=["n_tokens", CONFLICTING_COLUMNS[-1]],
    )
    assert counts_df.columns == [
        CONFLICTING_COLUMNS[-1],
        "n_bytes",
        "n_tokens",
        "n_whole",
    ]
    assert counts_df.first()[:3] == (
        "extra",
        4,
        len(library_encoder(TOKENIZER_FILES[0])("a\ufffd")),
    )


def test_single_token_strings_exclude_entries_unreachable_by_merges(tmp_path):
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    model = {"type": "BPE", "vocab": vocabulary, "merges": ["a b", "b c", "a bc"]}
    config = {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": None,
        "model": model,
    }
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    single_token_strings = find_single_token_strings(
        load_tokenizer("tiny.json", str(tmp_path))
    )
    assert set(single_token_strings.to_pylist()) == vocabulary.keys() - {"abc"}


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").collect()
    counts = [
        (row.doc_id, len(library_encoder(TOKENIZER_FILES[0])(row.text))) for row in rows
    ]
    actual = collect_sorted_tuples(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sort_null_safe((doc_id, n, n > 4096) for doc_id, n in counts)
