"""Exact token counts, with a fast path for pre-tokens known to encode to a single token."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scoremill.llm.texts import lengths_to_offsets, map_texts
from scoremill.llm.tokenizer import Tokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not enough: merging an entry's text may not reproduce that entry.
    """
    vocab = pa.array(tokenizer.spellings(), pa.string())
    return vocab.filter(pc.equal(tokenizer.merge(vocab).value_lengths(), 1))


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``n_bytes``, ``n_tokens`` and ``n_whole`` (tokens counted without merging).

    Single-token strings are computed once before the scan, and no shuffle is needed. Texts are
    never truncated, and null or empty texts have zero bytes and tokens. Duplicate rows are counted
    independently, and empty input produces empty output. Columns in ``keep`` are passed through
    unless an output column has the same name.
    """
    single_token_strings = find_single_token_strings(tokenizer)

    def count_batch(texts: pa.Array) -> dict:
        pre_tokens, offsets = tokenizer.pre_tokenize(texts)
        distinct = pre_tokens.dictionary
        indices = pre_tokens.indices.to_numpy()
        is_whole = pc.is_in(distinct, single_token_strings).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(distinct), np.int32)
        counts[~is_whole] = (
            tokenizer.merge(distinct.filter(~is_whole)).value_lengths().to_numpy()
        )
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": np.diff(lengths_to_offsets(counts[indices])[offsets]),
            "n_whole": np.diff(lengths_to_offsets(is_whole[indices])[offsets]),
        }

    schema = "n_bytes long, n_tokens long, n_whole long"
    return map_texts(
        documents, count_batch, schema, text_column, keep, chunk_bytes=4 << 20
    )
