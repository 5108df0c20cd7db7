"""Fast encoding with a byte-level BPE vocabulary in the JSON format of the `tokenizers` library.

Produces the same token ids as `tokenizers`, but runs several times faster by encoding each distinct word in
a batch only once and using `tiktoken` to apply the merges.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from kithgraph.llm.tasks import offsets_within_runs

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in the vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Much longer whitespace runs cause a stack overflow in tiktoken's regex engine.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")


class ByteTokenizer:
    """Batch text encoder. Special token strings in the input are encoded as their special token ids."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE without normalizer or prefix space"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._definition = definition
        self._encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

        vocab = ranks | {token.encode(): rank for token, rank in special_tokens.items()}
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        # A space always starts a new token unless it is followed by whitespace or a special token.
        unsafe_prefixes = [
            *filter(str.isspace, map(chr, range(0x3001))),
            *special_tokens,
        ]
        self._opens_word = ~np.isin(
            np.arange(256), [prefix.encode()[0] for prefix in unsafe_prefixes]
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return a uint32 array of token ids per text. Expects a non-empty list of valid UTF-8 texts."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = self._word_starts(data)
        is_boundary[[0, *text_ends]] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        ids, token_offsets = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(token_offsets)[word_indices]
        ordered_ids = ids[
            np.repeat(token_offsets[word_indices], token_counts)
            + offsets_within_runs(token_counts)
        ]
        return np.split(
            ordered_ids,
            np.r_[0, np.cumsum(token_counts)][
                np.searchsorted(word_offsets, text_ends[:-1])
            ],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 to ``len(data)`` marking where a split leaves the tokenization unchanged."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        return is_start

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in contiguous chunks and return the concatenated token ids and per-word offsets into them."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        chunk_offsets = offsets[
            ~self._word_starts(data)[offsets]
            | (np.diff(offsets, append=0) < 2)
            | (offsets == 0)
        ]
        chunks = [
            self._encode_text(data[start:end].tobytes().decode())
            for start, end in pairwise(chunk_offsets)
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *chunks])
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )

    def _encode_text(self, text: str) -> np.ndarray:
        if len(text) >= _MAX_WHITESPACE_RUN and _LONG_WHITESPACE_PATTERN.search(text):
            return np.array(
                Tokenizer.from_str(self._definition)
                .encode(text, add_special_tokens=False)
                .ids,
                np.uint32,
            )
        return self._encoding.encode_to_numpy(text, allowed_special="all")
