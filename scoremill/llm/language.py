"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Texts are normalised to lowercase letters with single spaces between words. Spark counts the 4-grams
of all labelled texts and derives continuation counts for the lower orders. Each language model is
a few sorted hash arrays. A text is assigned the language with the lowest cross-entropy in bits per
character, and is rejected if that exceeds the value for nearly all held-out texts of the language.

Models too large for a task's memory are stored in a table. Each chunk of texts is then joined to
the entries for its own n-grams, which gives the same results as using the full models.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from scoremill.functions.sql import aggregate, assign, literal, select
from scoremill.llm.texts import (
    lengths_to_offsets,
    iter_text_chunks,
    column,
    map_texts,
    text_or_empty,
)
from scoremill.sources.scratch import checkpoint, removing_staged, stage_as_parquet

UNDETERMINED = "und"
ORDER = 4
# N-grams are packed into 64 bits: 16 per symbol, last symbol lowest, zero-padded at the text start.
_SYMBOL_BITS, _SPACE = 16, ord(" ")
_IS_HELD_OUT = "pmod(xxhash64(text), 10) = 0"
_SHORT_TEXT_LENGTH = 200
# Each model has two arrays per order: discounted n-gram probabilities, then context backoff weights.
_SLOTS = 2 * ORDER
_RESULT_SCHEMA = (
    "language string, score double, bits double, letters long, rejected boolean"
)


@dataclass(frozen=True)
class HashArray:
    """An array-backed lookup table, sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = _hash(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Discounted n-gram probabilities and context backoff weights for each language and order.

    ``usual`` and ``allowed`` hold each language's mean bits per character and maximum excess.
    Large models use the ``stored`` table instead of ``models``; ``detect_languages`` supports both.
    """

    languages: list[str]
    models: list[list[tuple[HashArray, HashArray]]]
    usual: np.ndarray
    allowed: np.ndarray
    symbols: np.ndarray
    stored: DataFrame | None = None

    def holding(self, entries: pa.Table) -> "LanguageIdentifier":
        """Return a copy with some or all rows of the model table loaded into memory."""
        entries = entries.sort_by("slot")
        slots, keys, values = (
            entries[name].to_numpy() for name in ("slot", "key", "value")
        )
        bounds = np.searchsorted(slots, np.arange(len(self.languages) * _SLOTS + 1))
        arrays = [
            HashArray.of(keys[low:high], values[low:high])
            for low, high in pairwise(bounds)
        ]
        models = [
            list(batched(model_arrays, 2)) for model_arrays in batched(arrays, _SLOTS)
        ]
        return replace(self, models=models, stored=None)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last symbol | context) for each language and n-gram."""
        if self.stored is not None:
            raise ValueError(
                "These models are in a table; score texts with identify()."
            )
        probs = np.full((len(self.models), len(ngrams)), 2.0**-_SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            suffixes = _suffixes(ngrams, order)
            ngram_hashes, ngram_idx = np.unique(_hash(suffixes), return_inverse=True)
            contexts = suffixes >> _SYMBOL_BITS
            context_hashes, context_idx = np.unique(
                _hash(contexts), return_inverse=True
            )
            for model_probs, model in zip(probs, self.models):
                discounted_probs, backoff_weights = model[order - 1]
                model_probs *= backoff_weights.get(context_hashes, 1.0)[context_idx]
                model_probs += discounted_probs.get(ngram_hashes, 0.0)[ngram_idx]
        return probs

    def verdicts(self, texts: pa.Array) -> dict:
        """Classify a batch of texts and return the result columns."""
        ngrams, lengths = extract_ngrams(texts, self.symbols)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_known = has_letter & bool(self.languages)
        # The last column is a sentinel for "undetermined" that costs more than any real language.
        bits = np.full((len(texts), len(self.languages) + 1), 1e6)
        encoded = pa.array(ngrams).dictionary_encode()
        costs = -np.log2(self.probabilities(encoded.dictionary.to_numpy())).astype(
            np.float32
        )
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        nonempty = np.flatnonzero(lengths)
        for language_idx, cost in enumerate(costs):
            totals = np.add.reduceat(
                cost[ngram_idx], lengths_to_offsets(lengths)[nonempty]
            )
            bits[nonempty, language_idx] = totals / lengths[nonempty]
        best = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        # Characters are strongly correlated, so scale the log-odds by sqrt(length), not length.
        odds = np.exp2((min_bits[:, None] - bits) * np.sqrt(lengths)[:, None])
        mean_bits = np.append(self.usual, 0)[best]
        max_excess = np.append(self.allowed, 0)[best]
        excess = (min_bits - mean_bits) / np.sqrt(
            1 + _SHORT_TEXT_LENGTH / np.maximum(lengths, 1)
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return {
            "language": names.take(np.where(is_known, best, len(self.languages))),
            "score": np.where(is_known, 1 / odds.sum(axis=1), 0.0),
            "bits": pa.array(min_bits, mask=~is_known),
            "letters": lengths,
            "rejected": ~is_known | (excess > max_excess),
        }


@removing_staged()
def fit_identifier(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    rejection_rate: float = 0.005,
    max_ngrams: int = 1_000_000,
    max_languages: int = 2048,
) -> LanguageIdentifier:
    """Fit a language identifier on all labelled rows, including duplicates.

    A second set of models holds out 10% of the texts by hash. Their scores on the held-out set give
    each language a threshold that at most ``rejection_rate`` of its unseen texts exceed. Languages
    with too few held-out texts get no threshold. N-grams are never pruned: models with up to
    ``max_ngrams`` are sent to each task, and larger ones are stored in a table, with identical
    results. More than ``max_languages`` distinct labels raise ``ValueError`` before any text is
    read, since every text is scored against every language.
    """
    rows = documents.select(
        column(language_column).cast("string"), text_or_empty(text_column)
    )
    rows = rows.toDF("label", "text").where("label IS NOT NULL")
    languages = sorted(
        row.label for row in rows.select("label").distinct().take(max_languages + 1)
    )
    if (count := len(languages)) > max_languages:
        raise ValueError(
            f"{language_column} names more than {max_languages} languages."
        )
    base = LanguageIdentifier(
        languages, [], np.zeros(count), np.zeros(count), _build_symbol_table()
    )
    if not languages:
        return base
    counts = stage_as_parquet(_count_ngrams(rows, languages), "n-gram-counts")
    full_counts = counts.where(f"model < {count}")
    train_counts = assign(counts.where(f"model >= {count}"), model=f"model - {count}")
    if full_counts.count() <= max_ngrams:
        final, calibration = (
            base.holding(_build_model_table(df).toArrow())
            for df in (full_counts, train_counts)
        )
    else:
        final = replace(base, stored=checkpoint(_build_model_table(full_counts)))
        calibration = replace(base, stored=_build_model_table(train_counts))
    mean_bits, max_excess = _calibrate_rejection_thresholds(
        calibration, rows.where(_IS_HELD_OUT), rejection_rate
    )
    return replace(final, usual=mean_bits, allowed=max_excess)


def detect_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's predicted ``language``, a ``score`` from 0 to 1, and a ``rejected`` flag.

    ``bits`` is that language's cross-entropy per character, over ``letters`` characters. Ties are
    broken by language name. A text that is null or has no letters is ``und``, rejected and scored
    0, as is every text if the identifier has no languages. Texts are never truncated, duplicate
    rows get identical results, and empty input gives empty output. Columns in ``keep`` are passed
    through unless a result column has the same name. With table-backed models, the texts are first
    staged in the shared scratch directory.
    """
    if identifier.stored is not None:
        return _detect_languages_by_join(documents, identifier, text_column, keep)
    return map_texts(documents, identifier.verdicts, _RESULT_SCHEMA, text_column, keep)


def extract_ngrams(
    texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and the number of symbols in each text."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    symbols = symbol_table.take(code_points, mode="clip")
    keep_mask = (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE)
    starts = lengths_to_offsets(np.array([len(text) + 1 for text in strings]))[:-1]
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    # In the reversed array, each four-symbol window is already a packed little-endian n-gram.
    reversed_symbols = np.concatenate(
        [symbols[1:][keep_mask][::-1], np.full(ORDER, _SPACE, np.uint16)]
    )
    ngrams = np.ndarray(lengths.sum(), "<u8", reversed_symbols, strides=(2,))[
        ::-1
    ].copy()
    text_offsets = lengths_to_offsets(lengths)[:-1][lengths > 0]
    for position in range(ORDER - 2):
        ngrams[text_offsets + position] &= np.uint64(
            (1 << _SYMBOL_BITS * (position + 2)) - 1
        )
    return ngrams, lengths


@cache
def _build_symbol_table() -> np.ndarray:
    """Map code points to 16-bit symbols. Letters above U+FFFF are hashed to the surrogate range."""
    table = np.full(0x33500, _SPACE, np.uint16)
    for code_point in range(len(table) - 1):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = lower if lower <= 0xFFFF else 0xD800 + lower % 0x800
    return table


def _hash(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys by multiplication. The multiplier is odd, so there are no collisions."""
    return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * order) - 1)


def _detect_languages_by_join(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    text_column: str,
    keep: Sequence[str],
) -> DataFrame:
    """Score texts by joining the model table. Keys are deduplicated per chunk to avoid skew."""
    base = replace(identifier, stored=None)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    keep_columns = [name for name in keep if name.lower() not in result_schema.names]
    source = documents.select(*map(column, keep_columns), text_or_empty(text_column))
    source = source.toDF(*(f"_{i}" for i in range(len(keep_columns))), "text")
    output_schema = StructType(
        source.schema.fields[:-1] + result_schema.fields
    ).toNullable()
    arrow_schema = to_arrow_schema(result_schema)
    names = output_schema.names

    def add_chunk_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            iter_text_chunks(batches), TaskContext.get().partitionId() << 32
        ):
            yield chunk.add_column(0, "chunk", pa.repeat(chunk_id, len(chunk)))

    def extract_join_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id in batch["chunk"].unique():
                texts = batch["text"].filter(pc.equal(batch["chunk"], chunk_id))
                ngrams = pc.unique(extract_ngrams(texts, base.symbols)[0]).to_numpy()
                suffixes = np.concatenate(
                    [_suffixes(ngrams, n) for n in range(1, ORDER + 1)]
                )
                keys = pc.unique(
                    np.append(suffixes, suffixes >> _SYMBOL_BITS).view(np.int64)
                )
                yield pa.record_batch(
                    {"chunk": pa.repeat(chunk_id, len(keys)), "key": keys}
                )

    def score_chunk(rows: pa.Table, entries: pa.Table) -> pa.Table:
        _, *passthrough, texts = rows.columns
        predictions = base.holding(entries).verdicts(texts.combine_chunks())
        return pa.table(
            passthrough + pa.table(predictions, schema=arrow_schema).columns, names
        )

    # Materialise the chunks, since recomputing them could produce different chunk boundaries.
    schema = StructType([StructField("chunk", LongType()), *source.schema])
    chunks = stage_as_parquet(
        source.mapInArrow(add_chunk_ids, schema), "chunks-of-texts"
    )
    join_keys = chunks.select("chunk", "text").mapInArrow(
        extract_join_keys, "chunk long, key long"
    )
    model_entries = join_keys.join(identifier.stored.hint("merge"), "key")
    cogrouped = chunks.groupBy("chunk").cogroup(model_entries.groupBy("chunk"))
    return cogrouped.applyInArrow(score_chunk, output_schema).toDF(
        *keep_columns, *result_schema.names
    )


def _calibrate_rejection_thresholds(
    identifier: LanguageIdentifier, held_out: DataFrame, rejection_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's mean cross-entropy and the conformal quantile of the excess over it."""
    scored = detect_languages(held_out, identifier, keep=["label"]).where(
        "language = label AND letters > 0"
    )
    scored = stage_as_parquet(
        scored.select("language", "bits", "letters"), "held-back-texts"
    )
    means = aggregate(scored.groupBy("language"), usual="round(avg(bits), 6)")
    excess = (
        f"ceil((bits - usual) / sqrt(1 + {_SHORT_TEXT_LENGTH} / letters) * 100) / 100"
    )
    binned = select(
        scored.join(broadcast(means), "language"), "language", "usual", excess=excess
    )
    histogram = (
        binned.groupBy(binned.columns).count().toArrow().sort_by("excess").to_pandas()
    )
    mean_bits = np.zeros(len(identifier.languages))
    max_excess = np.full(len(identifier.languages), np.inf)
    for language, bins in histogram.groupby("language"):
        meets_quantile = bins["count"].cumsum() >= (bins["count"].sum() + 1) * (
            1 - rejection_rate
        )
        language_idx = identifier.languages.index(language)
        mean_bits[language_idx] = bins["usual"].iloc[0]
        max_excess[language_idx] = min(bins["excess"][meets_quantile], default=np.inf)
    return mean_bits, max_excess


def _count_ngrams(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Compute raw counts for the highest-order n-grams and continuation counts for lower orders.

    Each language has two ``model`` ids: the first covers all texts, the second omits held-out ones.
    """
    symbol_table = _build_symbol_table()
    num_languages = len(languages)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id in batch["model"].unique():
                for chunk in iter_text_chunks(
                    [batch.filter(pc.equal(batch["model"], model_id))]
                ):
                    ngrams, counts = np.unique(
                        extract_ngrams(chunk["text"], symbol_table)[0],
                        return_counts=True,
                    )
                    columns = [
                        pa.repeat(model_id, len(counts)),
                        ngrams.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["model", "gram", "n"])

    model_id = f"array_position({literal(languages)}, label) - 1 + IF({_IS_HELD_OUT}, 0, {num_languages})"
    model_texts = select(rows, model=model_id, text="text")
    partial_counts = model_texts.mapInArrow(
        count_partition, "model long, gram long, n long"
    )
    partial_counts = assign(
        partial_counts,
        model=f"explode(array_distinct(array(model, model % {num_languages})))",
    )
    raw_counts = stage_as_parquet(
        aggregate(partial_counts.groupBy("model", "gram"), n="sum(n)"), "n-grams"
    )
    levels = [assign(raw_counts, order=str(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        suffixes = select(
            levels[-1], "model", gram=f"gram & {(1 << _SYMBOL_BITS * order) - 1}L"
        )
        continuation_counts = aggregate(suffixes.groupBy("model", "gram"), n="count(*)")
        levels.append(assign(continuation_counts, order=str(order)))
    context = f"shiftrightunsigned(gram, {_SYMBOL_BITS})"
    context_window = "OVER (PARTITION BY model, order, context)"
    return assign(
        assign(reduce(DataFrame.union, levels), context=context),
        total=f"sum(n) {context_window}",
        followers=f"count(*) {context_window}",
        is_first=f"gram = min(gram) {context_window}",
    )


def _build_model_table(counts: DataFrame) -> DataFrame:
    """Build the model table, with one ``value`` per ``key`` and ``slot`` (the array index)."""
    n1 = "double(count_if(n = 1) + 1)"
    n2 = "double(count_if(n = 2) + 1)"
    by_order = counts.groupBy("model", "order")
    discounts = aggregate(by_order, discount=f"{n1} / ({n1} + 2 * {n2})")
    rows = counts.join(broadcast(discounts), ["model", "order"])
    slot = f"int(model * {_SLOTS} + 2 * (order - 1))"
    discounted_probs = select(
        rows, slot=slot, key="gram", value="float((n - discount) / total)"
    )
    backoff_weights = select(
        rows.where("is_first"),
        slot=f"{slot} + 1",
        key="context",
        value="float(discount * followers / total)",
    )
    return discounted_probs.union(backoff_weights)
