"""Vectorized byte-pair encoding (BPE) for batches of short words."""

import numpy as np
import pandas as pd
import pyarrow as pa

from scoremill.llm.texts import lengths_to_offsets, utf8_bytes

# A matching word is a single pre-token, and normalization only lowercases it.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]{1,40}$"


class WordMerges:
    """Ranked merge rules of a byte-level BPE model with an end-of-word suffix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.inner = np.array(
            [vocab[symbol] for symbol in _build_byte_alphabet()], np.int32
        )
        self.final = np.array(
            [vocab[symbol + suffix] for symbol in _build_byte_alphabet()], np.int32
        )
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self.merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    @staticmethod
    def fits(config: dict) -> bool:
        """Return whether a tokenizer config defines this model type with no unsupported options."""
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        unsupported = ("dropout", "continuing_subword_prefix")
        if not suffix or model.get("ignore_merges") or any(map(model.get, unsupported)):
            return False
        return all(
            s in model["vocab"] and s + suffix in model["vocab"]
            for s in _build_byte_alphabet()
        )

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word. Words must be non-empty.

        Words with the same symbol count are processed as one matrix. Each word merges its
        highest-priority pair and moves to the next shorter group, until no mergeable pair remains.
        """
        data, offsets = utf8_bytes(words)
        ids, lengths = self.inner[data], np.diff(offsets)
        ids[offsets[1:] - 1] = self.final[data[offsets[1:] - 1]]
        initial_ranks = np.append(self._ranks(ids[:-1], ids[1:]), np.uint32(0))
        is_output = np.zeros(len(ids), bool)
        max_length = lengths.max(initial=1)
        active_rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            indices = offsets[new_rows, None] + np.arange(width)
            active_rows = np.concatenate([active_rows, new_rows])
            symbols = np.vstack([symbols, ids[indices]])
            ranks = np.vstack([ranks, initial_ranks[indices[:, :-1]]])
            can_merge = (ranks < len(self.merged)).any(axis=1)
            finished_rows = active_rows[~can_merge]
            indices = offsets[finished_rows, None] + np.arange(width)
            ids[indices], is_output[indices], lengths[finished_rows] = (
                symbols[~can_merge],
                True,
                width,
            )
            if width > 1:
                active_rows = active_rows[can_merge]
                symbols, ranks = self._merge_best(symbols[can_merge], ranks[can_merge])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), ids[is_output]
        )

    def _merge_best(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_words, num_pairs = ranks.shape
        rows = np.arange(num_words)
        best_index = ranks.argmin(axis=1)
        symbols[rows, best_index] = self.merged[ranks[rows, best_index]]
        symbols = np.delete(symbols, rows * (num_pairs + 1) + best_index + 1).reshape(
            num_words, num_pairs
        )
        ranks = np.delete(ranks, rows * num_pairs + best_index).reshape(
            num_words, num_pairs - 1
        )
        for neighbor_index in (best_index - 1, best_index):
            valid_rows = np.flatnonzero(
                (neighbor_index >= 0) & (neighbor_index < num_pairs - 1)
            )
            cols = neighbor_index[valid_rows]
            ranks[valid_rows, cols] = self._ranks(
                symbols[valid_rows, cols], symbols[valid_rows, cols + 1]
            )
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
