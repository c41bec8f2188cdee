"""Public BPE tokenizers that encode each distinct pre-token in a batch once, instead of each text.

Texts are split only at boundaries the tokenizer never merges across, so encoding the pre-tokens
gives the same tokens as encoding the full text. If the tokenizer config is not recognized, each
text is treated as a single pre-token.
"""

import json
import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from scoremill.llm.texts import (
    WHITE_SPACE,
    lengths_to_offsets,
    build_byte_mask,
    translate_bytes,
    utf8_bytes,
)
from scoremill.llm.word_merges import PLAIN_WORD_PATTERN, WordMerges

_SPACE_MARK = "▁"
_IS_SPACE = build_byte_mask(WHITE_SPACE)
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_IS_VISIBLE = build_byte_mask(bytes(range(0x21, 0x7F)))
_IS_PUNCTUATION = build_byte_mask(b'.,;:!?)"#$%&*')
# Config of tokenizers that lowercase text, drop whitespace and add an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def load_tokenizer(name: str, directory: str | None = None) -> "Tokenizer":
    """Load a ``.model`` or ``.json`` tokenizer from ``directory`` (default: ``$TOKENIZER_DIR``).

    The file is only needed on the driver; its content is serialized with the tasks.
    """
    content = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name).read_bytes()
    if name.endswith(".model"):
        return SentencePieceTokenizer(content)
    config = json.loads(content)
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if all(map(_is_unsplittable, added_tokens)):
        if (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS:
            if pre_tokenizer.get(
                "pretokenizers"
            ) == _WORD_SPLITTERS and WordMerges.fits(config):
                return WordTokenizer(content)
        elif not config["normalizer"] and pre_tokenizer.get("type") == "ByteLevel":
            if (
                pre_tokenizer.get("use_regex", True)
                and not pre_tokenizer["add_prefix_space"]
            ):
                return ByteTokenizer(content)
    return JsonTokenizer(content)


class Tokenizer(ABC):
    """Base tokenizer backed by a vocabulary file, with no BOS/EOS tokens, truncation or padding."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @abstractmethod
    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token IDs for each pre-token."""

    @abstractmethod
    def spellings(self) -> list[str]:
        """Return the vocabulary entries in pre-token form."""

    @abstractmethod
    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[1:]`` marking the bytes that start a pre-token."""

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offsets into them."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pre_tokens.dictionary_encode(), np.searchsorted(
            offsets, text_offsets.astype(np.int32)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offsets into them."""
        pre_tokens, text_offsets = self.pre_tokenize(texts)
        ids = self.merge(pre_tokens.dictionary).take(pre_tokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )


class SentencePieceTokenizer(Tokenizer):
    """SentencePiece tokenizer. Pre-tokens start with a space, matching the model's dummy prefix."""

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def splits_at_spaces(self) -> bool:
        """Whether the model only prepends a space, and no piece has a space after a non-space."""
        probe = " a  \t\n\u00a0ﬁ A\u030a "
        preserves_text = self.library.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        return preserves_text and not any(
            " " in piece.lstrip(" ") for piece in self._pieces()
        )

    def spellings(self) -> list[str]:
        return [piece for piece in self._pieces() if piece.startswith(" ")]

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
        if self.splits_at_spaces:
            prefixed = pc.replace_substring(prefixed, _SPACE_MARK, " ")
        return super().pre_tokenize(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        # Strip the leading space: SentencePiece adds it back, unless the input is empty.
        stripped = pc.utf8_slice_codeunits(pre_tokens, 1).to_pylist()
        space_ids = [self.library.piece_to_id(_SPACE_MARK)]
        encoded = self.library.encode(stripped, num_threads=1) if stripped else []
        return _to_id_list_array(
            [ids if text else space_ids for text, ids in zip(stripped, encoded)]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space[1:] & ~is_space[:-1] & self.splits_at_spaces

    def _pieces(self) -> list[str]:
        pieces = self.library.id_to_piece(list(range(self.library.get_piece_size())))
        return [piece.replace(_SPACE_MARK, " ") for piece in pieces]


class JsonTokenizer(Tokenizer):
    """Tokenizer for any ``tokenizers`` JSON file. Special token strings encode as those tokens."""

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        # Disable multithreading because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def spellings(self) -> list[str]:
        decode = tokenizers.decoders.ByteLevel().decode
        return sorted({decode([token]) for token in self.library.get_vocab()})

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        encode = self.library.encode
        return _to_id_list_array(
            [encode(x, add_special_tokens=False).ids for x in pre_tokens.to_pylist()]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return np.zeros_like(data[1:], bool)


class ByteTokenizer(JsonTokenizer):
    """Byte-level BPE tokenizer that attaches a space to the following token."""

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return translate_bytes(_IS_SPACE, data[1:]) & translate_bytes(
            _IS_VISIBLE, data[:-1]
        )


class WordTokenizer(JsonTokenizer):
    """BPE tokenizer with an end-of-word suffix. Merges are vectorized for Latin-letter words."""

    @cached_property
    def word_merges(self) -> WordMerges:
        return WordMerges(json.loads(self.content)["model"])

    def spellings(self) -> list[str]:
        suffix = self.library.model.end_of_word_suffix
        words = [
            token.removesuffix(suffix)
            for token in super().spellings()
            if token.endswith(suffix)
        ]
        return words + [f" {word}" for word in words]

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        words = pc.ascii_ltrim_whitespace(pre_tokens)
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self.word_merges.apply(pc.utf8_lower(words.filter(is_plain)))
        fallback_ids = super().merge(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_word_end = translate_bytes(_IS_PUNCTUATION, data[1:]) & translate_bytes(
            _IS_LETTER, data[:-1]
        )
        return translate_bytes(_IS_SPACE, data[1:]) | is_word_end


def _is_unsplittable(added_token: dict) -> bool:
    content = np.frombuffer(added_token["content"].encode(), np.uint8)
    options = ("single_word", "lstrip", "rstrip")
    is_bracketed = added_token["content"].startswith("<") and not any(
        map(added_token.get, options)
    )
    return is_bracketed and not (_IS_SPACE | _IS_PUNCTUATION)[content].any()


def _to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.int32)
    )
