"""Detect credentials in text using regex rules and formats learned from labeled examples.

The formats determine the alphabet and minimum length of a candidate. Candidates are runs of those
characters, plus their substrings between separators such as '/', '.' and '='. A candidate is
reported if it is far more likely under some format's automaton than under a background model of
ordinary text fitted on the whole corpus.
"""

import math
import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scoremill.llm.automata import Automaton, learn_automaton
from scoremill.llm.credential_examples import generate_credential_examples
from scoremill.llm.groups import hash_to_uniform
from scoremill.llm.texts import (
    build_byte_mask,
    iter_text_chunks,
    translate_bytes,
    map_texts,
    runs,
    text_or_empty,
    utf8_bytes,
)
from scoremill.operators.lookup import LookupTable
from scoremill.sources.scratch import removing_staged, stage_as_parquet

# Span kind -> (regex whose last group captures the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "format"
KINDS = [*RULES, LEARNED_KIND]
TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
MAX_EXAMPLE_LENGTH = 256

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+|.", re.DOTALL)
_TOKEN = re.compile(f"[{re.escape(TOKEN_CHARACTERS)}]+")
_SEPARATOR = re.compile("[^A-Za-z0-9+_-]")
_SPANS_SCHEMA = """spans array<struct<kind string, start long, end long, format string, evidence double,
                              match_start long>>"""
# Token characters are numbered from 1; all other bytes map to 0.
_BYTE_TO_SYMBOL = np.array(
    [TOKEN_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)
_NUM_SYMBOLS = len(TOKEN_CHARACTERS) + 1


@dataclass
class _BackgroundCosts:
    """Encoding costs of text spans under the non-secret models. Spans must not end mid-word."""

    text: str
    pair_bits: np.ndarray

    def bits(self, start: int, end: int) -> float:
        """Return the span's lowest cost in bits as prose, a compound identifier, or a repetition."""
        symbols, prose_costs, name_costs, characters = self._running_totals
        boundary_bits = (
            self.pair_bits[0, symbols[start]] + self.pair_bits[symbols[end - 1], 0]
        )
        prose_bits = float(prose_costs[end - 1] - prose_costs[start] + boundary_bits)
        n_distinct = sum(
            self.text.find(character, start, end) >= 0 for character in characters
        )
        repeat_bits = n_distinct * math.log2(_NUM_SYMBOLS) + (end - start) * math.log2(
            n_distinct
        )
        return min(prose_bits, name_costs[end] - name_costs[start], repeat_bits)

    @cached_property
    def _running_totals(self) -> tuple:
        symbols = _BYTE_TO_SYMBOL[
            np.frombuffer(self.text.encode("ascii", "replace"), np.uint8)
        ]
        prose_costs = np.append(0, self.pair_bits[symbols[:-1], symbols[1:]].cumsum())
        name_costs = {0: 0.0}
        for part in _NAME_PART.finditer(self.text):
            bits = math.log2(_NUM_SYMBOLS) + len(part[0]) * math.log2(
                10 if part[0].isdigit() else 26
            )
            name_costs[part.end()] = name_costs[part.start()] + bits
        return symbols, prose_costs, name_costs, set(self.text)


@dataclass(frozen=True)
class SecretScanner:
    """A credential detector with one automaton per format and background bigram costs in bits."""

    formats: dict[str, Automaton]
    pair_bits: np.ndarray
    least_evidence: float = 24.0

    def judge(self, candidate: str) -> tuple[str | None, float]:
        """Return a token's most likely format and its log2 likelihood ratio to the background."""
        bits, name = min(
            (model.bits(candidate), name) for name, model in self.formats.items()
        )
        if math.isinf(bits):
            return None, -math.inf
        return (
            name,
            _BackgroundCosts(candidate, self.pair_bits).bits(0, len(candidate)) - bits,
        )

    def spans(self, texts: pa.Array) -> dict:
        """Compute the ``spans`` column for a batch of texts."""
        spans = [[] for _ in range(len(texts))]
        for row, kind, match_start, start, value in _find_rule_matches(texts):
            spans[row].append(
                (kind, start, start + len(value), *self.judge(value), match_start)
            )
        for row, start, end, name, evidence in self._format_matches(texts):
            spans[row].append((LEARNED_KIND, start, end, name, evidence, start))
        return {
            "spans": [sorted(s, key=lambda x: (x[1], KINDS.index(x[0]))) for s in spans]
        }

    @cached_property
    def _alphabet(self) -> np.ndarray:
        """Mask of candidate bytes. Includes all non-ASCII bytes or none, so no character is split."""
        learned_chars = {
            c for model in self.formats.values() for step in model.steps for c in step
        }
        allowed = "".join(learned_chars.union(TOKEN_CHARACTERS)).encode()
        return build_byte_mask(
            allowed if allowed.isascii() else allowed + bytes(range(128, 256))
        )

    def _format_matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, int, str, float]]:
        data, offsets = utf8_bytes(texts)
        starts, ends = runs(translate_bytes(self._alphabet, data), offsets)
        is_long_enough = ends - starts >= min(
            model.shortest for model in self.formats.values()
        )
        content = data.tobytes()
        cached_search = cache(self._search)
        last_row, byte_pos, char_pos = -1, 0, 0
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            for span_start, span_end, name, evidence in cached_search(
                content[start:end].decode()
            ):
                row = int(np.searchsorted(offsets, start, "right")) - 1
                if row != last_row:
                    last_row = row
                    byte_pos = offsets[row]
                    char_pos = 0
                byte_pos, char_pos = start, char_pos + len(
                    content[byte_pos:start].decode()
                )
                yield row, char_pos + span_start, char_pos + span_end, name, evidence

    def _search(self, run: str) -> list[tuple[int, int, str, float]]:
        """Find credentials in a run, resolving nested spans by score without splitting tokens."""
        formats = {
            name: m for name, m in self.formats.items() if m.shortest <= len(run)
        }
        scored_tokens = (
            (*token.span(), *self.judge(token[0])) for token in _TOKEN.finditer(run)
        )
        spans = [span for span in scored_tokens if span[3] >= self.least_evidence]
        if not (separators := [match.start() for match in _SEPARATOR.finditer(run)]):
            return spans
        token_ends = [0] * len(run)
        for start, end, *_ in spans:
            token_ends[start:end] = [end] * (end - start)
        if token_ends[0] == len(run):
            return spans
        parts = list(
            zip([0, *(pos + 1 for pos in separators)], [*separators, len(run)])
        )
        background_bits = _BackgroundCosts(run, self.pair_bits).bits
        for name, model in formats.items():
            for start, end, bits in model.matches(run, parts, background_bits):
                if end > token_ends[start]:
                    if (
                        evidence := background_bits(start, end) - bits
                    ) >= self.least_evidence:
                        spans.append((start, end, name, evidence))
        return _suppress_nested_spans(spans)


def fit_scanner(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    text_column: str = "text",
    examples_per_kind: int = 500,
) -> SecretScanner:
    """Fit formats on ``credentials`` (kind, value) and the background model on all documents.

    If ``credentials`` is omitted, examples are extracted from the documents using the rules. Common
    formats are always learned too. Each kind is fitted on a hash-based sample of at most
    ``examples_per_kind`` distinct values of 1 to ``MAX_EXAMPLE_LENGTH`` characters.
    """
    if credentials is None:
        credentials = extract_credentials_by_rules(documents, text_column)
    is_valid = f"kind IS NOT NULL AND length(value) BETWEEN 1 AND {MAX_EXAMPLE_LENGTH}"
    distinct_credentials = (
        credentials.select("kind", "value").filter(is_valid).distinct()
    )
    examples = defaultdict(list, generate_credential_examples())
    for kind, values in _sample_credentials(
        distinct_credentials, examples_per_kind
    ).items():
        examples[kind] += values
    formats = {kind: learn_automaton(examples[kind]) for kind in sorted(examples)}
    return SecretScanner(
        formats, _compute_bigram_costs(documents.select(text_or_empty(text_column)))
    )


def find_secrets(
    documents: DataFrame,
    scanner: SecretScanner,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``spans`` (kind, start, end, format, evidence), sorted by start and kind.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap. Each
    span has its most likely format and that format's log-likelihood ratio to the background, in
    bits. These are null and negative infinity for a rule-based span that fits no format.

    Texts are never truncated, and null or empty texts have no spans. Duplicate rows are scanned
    independently, and empty input produces empty output. Columns in ``keep`` are passed through
    unless an output column has the same name.

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of the full match,
    which for an assignment starts at the keyword.
    """
    return map_texts(documents, scanner.spans, _SPANS_SCHEMA, text_column, keep)


def extract_credentials_by_rules(
    documents: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Return the ``kind`` and ``value`` of every credential matched by ``RULES``."""

    def extract_batch(texts: pa.Array) -> dict:
        matches = [[] for _ in range(len(texts))]
        for row, kind, *_, value in _find_rule_matches(texts):
            matches[row].append((kind, value))
        return {"found": matches}

    schema = "found array<struct<kind string, value string>>"
    return map_texts(documents, extract_batch, schema, text_column, keep=()).selectExpr(
        "inline(found)"
    )


@removing_staged()
def _sample_credentials(credentials: DataFrame, size: int) -> dict[str, list[str]]:
    """Sample up to ``size`` values per kind by lowest hash, prefiltering to about twice as many."""
    credentials = stage_as_parquet(credentials, "credentials")
    counts = LookupTable(credentials.groupBy("kind").count(), ["kind"])
    hashed = counts.attach(credentials, is_stored=True).withColumn(
        "draw", expr(hash_to_uniform("value"))
    )
    samples = defaultdict(list)
    for row in sorted(
        hashed.filter(f"draw * count < {2 * size}").collect(), key=itemgetter("draw")
    ):
        samples[row.kind].append(row.value)
    return {kind: values[:size] for kind, values in samples.items()}


def _suppress_nested_spans(spans: list[tuple]) -> list[tuple]:
    """Drop spans that contain or lie within a higher-scoring selected span, and sort by start."""
    selected = []
    for span in sorted(spans, key=itemgetter(3), reverse=True):
        index = bisect_left(selected, span)
        neighbors = selected[max(index - 1, 0) : index + 1]
        if all((span[0] - start) * (span[1] - end) > 0 for start, end, *_ in neighbors):
            selected.insert(index, span)
    return selected


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, int, int, str]]:
    for kind, (pattern, min_length) in RULES.items():
        regex = re.compile(pattern, re.ASCII)
        has_match = pc.match_substring_regex(texts, pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match):
            for match in regex.finditer(texts[row].as_py()):
                if len(match[regex.groups]) >= min_length:
                    yield row, kind, match.start(), match.start(regex.groups), match[
                        regex.groups
                    ]


def _compute_bigram_costs(texts: DataFrame) -> np.ndarray:
    """Estimate each symbol's cost in bits given the previous symbol, from corpus bigram counts."""

    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**2, np.int64)
        for chunk in iter_text_chunks(batches):
            data, offsets = utf8_bytes(chunk.column(0))
            symbols = np.insert(
                translate_bytes(_BYTE_TO_SYMBOL, data), offsets, 0
            ).astype(np.uint16)
            counts += np.bincount(
                symbols[:-1] * _NUM_SYMBOLS + symbols[1:], minlength=len(counts)
            )
        bigrams = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"pair": bigrams, "n": counts[bigrams]})

    counts = np.zeros((_NUM_SYMBOLS, _NUM_SYMBOLS))
    for bigram, n in (
        texts.mapInArrow(count_bigrams, "pair long, n long")
        .groupBy("pair")
        .sum("n")
        .collect()
    ):
        counts.flat[bigram] += n
    counts += (counts.sum(axis=0) + 1) / (counts.sum() + _NUM_SYMBOLS)
    # Apply 10% uniform smoothing so a few rare bigrams don't flag an identifier as a secret.
    return -np.log2(
        0.9 * counts / counts.sum(axis=1, keepdims=True) + 0.1 / _NUM_SYMBOLS
    )
