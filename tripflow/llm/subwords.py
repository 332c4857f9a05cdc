"""Byte-level BPE encoding with a pretrained vocabulary. This module does not train tokenizers."""

import base64
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tripflow.llm.texts import (
    sizes_to_bounds,
    pack_binary_array,
    concat_ranges,
    get_offsets_and_bytes,
)

# Pre-tokenization regex for byte-level BPE. Long whitespace runs are consumed in fixed-size chunks,
# which gives the same splits but avoids a stack overflow in the regex engine.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"""
# True for bytes that cannot start a whitespace character in UTF-8.
_NON_SPACE_LEAD_BYTE_MASK = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_WORDS_PER_BATCH = 1 << 16


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory`` (default: ``TOKENIZER_DIR``). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairs:
    """A BPE vocabulary whose token ids are merge ranks. Special token strings are encoded as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "own", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.size = max(ranks.values()) + 1
        self._lengths, self.begins_word = np.zeros(self.size, np.uint16), np.zeros(
            self.size, bool
        )
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.begins_word[list(ranks.values())] = [
            token.startswith(b" ") for token in ranks
        ]

    @classmethod
    def from_ranks(cls, path: str | Path) -> "BytePairs":
        """Read a ``.tiktoken`` file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_json(cls, path: str | Path) -> "BytePairs":
        """Read a ``tokenizers`` JSON file. Encoding produces the same ids as that library, but much faster."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # This format stores visible bytes as is and remaps the rest to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        special_ids = {token["id"] for token in config["added_tokens"]}
        tokens = config["model"]["vocab"].items()
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in tokens
                if rank not in special_ids
            }
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return len(self._encoding.encode_ordinary(text))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(bounds, ids)``, where ``ids[bounds[i]:bounds[i + 1]]`` are the token ids of text ``i``.

        Each distinct word is encoded only once.
        """
        offsets, data = get_offsets_and_bytes(texts)
        is_boundary = _find_word_starts(offsets, data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_array(word_offsets, data).dictionary_encode()
        return self.encode_words(
            np.searchsorted(word_offsets, offsets),
            words.indices.to_numpy(),
            words.dictionary,
        )

    def encode_words(
        self, bounds: np.ndarray, codes: np.ndarray, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for dictionary-encoded input where text ``i`` is ``words[codes[bounds[i]:bounds[i + 1]]]``."""
        word_bounds, word_token_ids = self._encode_each(words)
        token_counts = np.diff(word_bounds).astype(np.int32)[codes]
        token_offsets = sizes_to_bounds(token_counts)
        ids = np.empty(token_offsets[-1], np.uint32)
        for start in range(0, len(codes), _WORDS_PER_BATCH):
            end = min(start + _WORDS_PER_BATCH, len(codes))
            ids[token_offsets[start] : token_offsets[end]] = word_token_ids[
                concat_ranges(word_bounds[codes[start:end]], token_counts[start:end])
            ]
        return token_offsets[bounds], ids

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word and return ``(bounds, ids)``.

        Adjacent words are batched into one tokenizer call when no token can span their boundary.
        Per-word bounds are then recovered from the token byte lengths.
        """
        offsets, data = get_offsets_and_bytes(words)
        is_batch_start = ~_find_word_starts(offsets, data)[offsets]
        is_batch_start[::_WORDS_PER_BATCH] = True
        batches = pack_binary_array(offsets[is_batch_start], data).view(pa.string())
        encoded = (
            self._encoding.encode_to_numpy(batch.as_py(), disallowed_special=())
            for batch in batches
        )
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return np.searchsorted(sizes_to_bounds(self._lengths[ids]), offsets), ids


def _find_word_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a visible character. Splitting before them preserves tokenization."""
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[space_indices] = _NON_SPACE_LEAD_BYTE_MASK[data[1:][space_indices]]
    is_word_start[offsets - 1] = False
    return is_word_start
