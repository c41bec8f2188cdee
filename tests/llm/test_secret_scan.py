"""Tests for rule-based and learned-format secret detection. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest

from scoremill.llm import queries
from scoremill.llm.automata import learn_automaton
from scoremill.llm.credential_examples import generate_credential_examples
from scoremill.llm.secret_scan import find_secrets, fit_scanner
from scoremill.sources.tables import read_table, create_small_dataframe
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    generate_text,
    collect_sorted_tuples,
)

ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_REGEX, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_rule_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def ticket(seed: int) -> str:
    rng = random.Random(seed)
    digits = rng.choices(string.digits, k=6)
    letters = rng.choices("GHJKMNPQRS", k=8)
    return f"acme-{''.join(digits)}-{''.join(letters)}"


def collect_spans(spark, scanner, texts) -> list[list]:
    rows_by_id = collect_by_key(
        find_secrets(documents(spark, list(enumerate(texts))), scanner), "doc_id"
    )
    return [rows_by_id[doc_id]["spans"] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_scanner(
        documents(
            spark,
            [(n, generate_text(n, 300)) for n in range(30)] + make_edge_case_rows(),
        )
    )


def test_state_merging_learns_format_from_prefix_tree():
    automaton = learn_automaton(map(ticket, range(300)))
    assert len(automaton.steps) == len(ticket(0)) + 1
    assert automaton.bits(ticket(1000)) == pytest.approx(
        6 * math.log2(10) + 8 * math.log2(20)
    )
    for invalid_ticket in (
        "acme-12345-GHJKMNPQR",
        "acne-123456-GHJKMNPQ",
        ticket(1) + "G",
    ):
        assert automaton.bits(invalid_ticket) == math.inf


def test_variable_length_body_is_learned_as_loop():
    automaton = learn_automaton(generate_credential_examples()["lower_hex_key"])
    assert len(automaton.steps) <= 3
    assert automaton.bits("0123456789abcdef" * 20) == pytest.approx(4 * 320, rel=0.02)


def test_rule_spans_match_reference_regex_search(spark, scanner):
    texts = [
        f'😀é Token = "{"ab12" * 8}" and API_KEY:\'short\' apikey=abc.def',
        "token=token:longvalue passwd : password=hidden1 ſecret=notmatched toKen=\tabcdefg",
        f"AKIA{'A' * 15} xAKIA{'B7' * 8}AKIA{'C' * 16} {'f' * 23} g{'0' * 24}g",
    ]
    for text, spans in zip(texts, collect_spans(spark, scanner, texts)):
        rule_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "format"
        ]
        assert rule_spans == reference_rule_spans(text) != []


def test_rule_spans_are_kept_regardless_of_likelihood(spark, scanner):
    key = generate_credential_examples(1, seed=3)["code_host_token"][0]
    (weak_span,), (strong_span, _) = collect_spans(
        spark, scanner, ["password=another", f"token: {key}"]
    )
    assert (weak_span["kind"], weak_span["format"], weak_span["evidence"]) == (
        "assign",
        None,
        -math.inf,
    )
    assert (strong_span["kind"], strong_span["format"]) == ("assign", "code_host_token")


def test_detects_unseen_credentials_at_code_point_offsets(spark, scanner):
    secrets = [
        value
        for values in generate_credential_examples(20, seed=7).values()
        for value in values
    ]
    texts = [f"é😀 {secret} 日本 ({secret})" for secret in secrets]
    detected = [
        [text[s["start"] : s["end"]] for s in spans if s["kind"] == "format"]
        == [secret] * 2
        for text, secret, spans in zip(
            texts, secrets, collect_spans(spark, scanner, texts)
        )
    ]
    assert sum(detected) >= 0.98 * len(detected)


def test_ordinary_long_tokens_are_not_flagged(spark, scanner):
    texts = [
        generate_text(99, 2000),
        "Donaudampfschifffahrtsgesellschaftskapitaen AbstractSingletonProxyFactoryBeanDefinition",
        f"4111111111111111 31415926535897932384626 {'-' * 60} {'xY' * 40}",
    ]
    assert collect_spans(spark, scanner, texts) == [[], [], []]


def test_learns_format_from_rule_matches(spark, scanner):
    rows = [(n, f"{generate_text(n, 2000)} secret: {ticket(n)}") for n in range(60)]
    fitted_scanner = fit_scanner(documents(spark, rows))
    ((span,),) = collect_spans(spark, fitted_scanner, [f"use {ticket(500)} here"])
    assert (span["kind"], span["format"], span["start"]) == ("format", "assign", 4)
    assert collect_spans(spark, scanner, [f"use {ticket(500)} here"]) == [[]]


def collect_format_matches(spark, scanner, texts) -> list[list[str]]:
    return [
        [text[s["start"] : s["end"]] for s in spans if s["kind"] == "format"]
        for text, spans in zip(texts, collect_spans(spark, scanner, texts))
    ]


def test_detects_credential_inside_path(spark, scanner):
    key = generate_credential_examples(1, seed=3)["code_host_token"][0]
    texts = [
        f"é host/hook/{key}",
        f"a.example/{key}/{key}.json",
        f"{'a/' * 20_000}{key}/b",
    ]
    assert collect_format_matches(spark, scanner, texts) == [[key], [key, key], [key]]


@pytest.mark.parametrize(
    "shape", ["k-{}-{:.4}", "acme.{}={}", "acme/{}.{}==", "clé§{}.{}"]
)
def test_short_and_delimited_formats_match_in_full(spark, shape):
    *known, unseen = (shape.format(*ticket(n).split("-")[1:]) for n in range(301))
    credentials_df = create_small_dataframe(
        spark, [("own", v) for v in known], "kind string, value string"
    )
    fitted_scanner = fit_scanner(
        documents(spark, [(n, generate_text(n, 300)) for n in range(30)]),
        credentials_df,
    )
    texts = [f"😀 use {unseen} here", f"It is {unseen}.", f"host.example/a={unseen}/b"]
    assert collect_format_matches(spark, fitted_scanner, texts) == [[unseen]] * 3


def test_fit_scanner_handles_null_and_duplicate_credentials(spark):
    rows = [("ticket", ticket(n % 80)) for n in range(99)] + [
        (None, "x"),
        ("a", None),
        ("b", ""),
    ]
    credentials_df = create_small_dataframe(spark, rows, "kind string, value string")
    fitted_scanner = fit_scanner(documents(spark, []), credentials_df)
    assert fitted_scanner.judge(ticket(500))[0] == "ticket"
    assert not {"a", "b", None} & fitted_scanner.formats.keys()


def test_edge_case_rows_and_empty_input(spark, scanner):
    result_df = find_secrets(documents(spark, make_edge_case_rows()), scanner)
    assert collect_sorted_tuples(result_df, "doc_id", "spans") == sort_null_safe(
        (row[0], []) for row in make_edge_case_rows()
    )
    assert find_secrets(documents(spark, []), scanner).isEmpty()


def test_query_lists_and_hashes_spans(spark, sample_dir):
    rows_by_id = collect_by_key(queries.scan_secrets(spark, sample_dir), "doc_id")
    for document in read_table(spark, sample_dir, "documents").collect():
        spans, row = (
            reference_rule_spans(document.text, whole_match=True),
            rows_by_id[document.doc_id],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert bool(row["n_format"]) == bool(spans)


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    text = f'😀 AKIA{"B7" * 8}TOKEN = "{"0f" * 12}" secret=short'
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.scan_secrets(spark, str(tmp_path)).collect()
    expected = ["access:2:27", "assign:22:55", "hex:31:55"]
    assert [span for span in row.spans.split(",") if "format" not in span] == expected
    assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)
