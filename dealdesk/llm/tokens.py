"""Batch tokenization that produces the same token ids as the ``tokenizers`` library at a fraction of the cost.

A byte-level BPE tokenizer never merges across the space before a word, and a batch has far fewer distinct words
than total words. Each distinct word is therefore tokenized once, by ``tiktoken`` with the same vocabulary, and its
ids are reused for every occurrence. Other tokenizer types fall back to encoding one text at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

_WORDS_PER_STRING = 200
# tiktoken slows down on very long words and can overflow the stack, so longer strings fall back to tokenizers.
_MAX_FAST_PATH_LENGTH = 8192

# The byte-level pre-tokenization regex, and the bytes that map to themselves in byte-level vocabularies.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = dict(enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 256))

# UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether the tokenizer only splits on the standard pattern and applies byte merges in token id order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    for token in definition["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            " " in token["content"],
        ]
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return not any(unsupported) and all(
        prev_id < next_id for prev_id, next_id in pairwise([-1, *merged_ids])
    )


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's data buffer and zero-based value offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the spaces that are followed by a visible character in the same value."""
    mask = np.zeros(len(data) + 1, bool)
    mask[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[
        data[1:]
    ]
    mask[offsets - 1] = False
    return mask


class BatchTokenizer:
    """Batch encoder for a ``tokenizers`` JSON definition. Applies no special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._definition = definition
        self._general = None
        self._quick = None
        if _is_plain_byte_bpe(config := json.loads(definition)):
            added_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            base_vocab = (
                (token, rank)
                for token, rank in config["model"]["vocab"].items()
                if token not in added_tokens
            )
            ranks = {
                token.translate(_NON_PRINTABLE_BYTES).encode("latin-1"): rank
                for token, rank in base_vocab
            }
            self._quick = tiktoken.Encoding(
                "",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )
            full_vocab = ranks | {
                token.encode(): rank for token, rank in added_tokens.items()
            }
            self._token_bytes = np.bincount(
                list(full_vocab.values()), list(map(len, full_vocab))
            ).astype(np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text. Texts must be non-null, valid UTF-8."""
        if not self._quick:
            return (self._encode_generally(text.as_py()) for text in texts)
        data, offsets = _get_data_and_offsets(texts.cast(pa.large_binary()))
        is_boundary = _word_start_mask(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy()
        return (
            ids[start:end]
            for start, end in pairwise(
                ids_per_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
            )
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Tokenize words as concatenated strings to reduce overhead, then split the ids per word by byte offset."""
        data, offsets = _get_data_and_offsets(words)
        is_string_start = ~_word_start_mask(data, offsets)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        strings = (
            str(data[start:end], "utf-8")
            for start, end in pairwise(offsets[is_string_start])
        )
        ids = np.concatenate(
            [np.empty(0, np.uint32), *map(self._encode_string, strings)]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def _encode_string(self, text: str) -> np.ndarray:
        if len(text) > _MAX_FAST_PATH_LENGTH:
            return self._encode_generally(text)
        return self._quick.encode_to_numpy(text, allowed_special="all")

    def _encode_generally(self, text: str) -> np.ndarray:
        if not self._general:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_padding()
            self._general.no_truncation()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )
