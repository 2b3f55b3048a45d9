"""Batch text encoding with the Hugging Face `tokenizers` library."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardlens.llm.arrays import numpy_to_lists, binary_to_numpy
from wardlens.llm.chunks import (
    ID_LISTS,
    ChunkCache,
    split_before_spaces,
    gather_chunk_ids,
)
from wardlens.llm.texts import is_whitespace

# Tokenizer steps that process each word independently of any trailing whitespace or punctuation.
WORDWISE_NORMALIZERS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLITTERS = (
    *({"type": name} for name in ("Whitespace", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# A rare delimiter inserted between words so they can all be encoded in one call.
SEPARATOR = " \x01 "


class TextEncoder:
    """Encode texts to the same token ids as the underlying tokenizer, without special tokens.

    If the tokenizer config shows that no token depends on more than one word, each distinct word
    is encoded once and cached. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self.separator_ids = self._segment([SEPARATOR])[0]
        use_word_cache = is_wordwise(json.loads(tokenizer_json))
        self.words = ChunkCache(self._segment_words) if use_word_cache else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if self.words is None:
            return pa.array(
                (self._segment([text])[0] for text in texts.to_pylist()), ID_LISTS
            )
        data, offsets = binary_to_numpy(texts)
        data = np.where(is_whitespace(data), np.uint8(ord(" ")), data)
        punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        after_letter = (data[punct_indices - 1] >= ord("a")) & (
            data[punct_indices - 1] <= ord("z")
        )
        chunks = split_before_spaces(data, offsets, punct_indices[after_letter])
        return gather_chunk_ids(
            self.words.look_up(chunks.distinct), chunks.codes, chunks.offsets
        )

    def _segment_words(self, words: list[str]) -> pa.Array | list[list[int]]:
        """Encode words as one delimited string, or individually if the separator is ambiguous."""
        if len(self.separator_ids) == 1:
            ids = np.array(
                self._segment([SEPARATOR.join(["", *words, ""])])[0], np.int32
            )
            sep_indices = np.flatnonzero(ids == self.separator_ids[0])
            if len(sep_indices) == len(words) + 1:
                return numpy_to_lists(
                    np.delete(ids, sep_indices),
                    sep_indices - np.arange(len(sep_indices)),
                )
        return self._segment(words)

    def _segment(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def is_wordwise(config: dict) -> bool:
    """Check if splitting before whitespace or a word-final period or comma preserves token ids."""
    added_token_text = "".join(token["content"] for token in config["added_tokens"])
    normalizers = _component_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _component_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(step in WORDWISE_NORMALIZERS for step in normalizers)
        and any(step in WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in pre_tokenizers[1:]
        )
        and not re.search(r"[\s.,]", added_token_text)
        and not config["model"].get("dropout")
    )


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    if component is None:
        return []
    return component[steps_key] if component["type"] == "Sequence" else [component]
