"""Vocabulary, merge and special token handling shared by byte-pair encoding (BPE) tokenizers."""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimforge.llm.merges import MergeTable
from claimforge.llm.words import list_array, sizes_to_offsets, utf8_bytes


class Bpe(ABC):
    """Base class for BPE tokenizers built from a JSON spec in the `tokenizers` library format.

    Instances are serialized with each task. Their size is that of the vocabulary, about 2 MB.
    """

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self.merges = MergeTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.inner_ids = np.array([vocab[char] for char in byte_alphabet()], np.int32)
        self.final_ids = np.array(
            [vocab[char + word_suffix] for char in byte_alphabet()], np.int32
        )

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        self.special = "|".join(longest_first) or r"[^\s\S]"
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Special tokens map to their own ids."""

    @abstractmethod
    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text, skipping null and unknown ids. Null lists count as empty."""

    @abstractmethod
    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """Pre-tokenize a text that has no special tokens into (piece, span) pairs."""

    def _cut(self, text: str) -> Iterator[str]:
        for part in re.split(f"({self.special})", text):
            if part in self.special_ids:
                yield part
            else:
                yield from (piece for piece, _ in self._split(part))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(pieces)
        symbols = self.inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self.final_ids[data[last_indices]]
        merged = self.merges.apply(symbols, offsets)

        special_encodings = pa.array(
            [[token_id] for token_id in self.special_ids.values()], merged.type
        )
        special_indices = pc.index_in(
            pieces, pa.array(self.special_ids.keys(), pa.string())
        )
        merged_indices = pa.array(
            np.arange(len(pieces), dtype=np.int32) + len(special_encodings)
        )
        return pa.concat_arrays([special_encodings, merged]).take(
            pc.coalesce(special_indices, merged_indices)
        )


def read_spec(path: str | None, default_name: str) -> dict:
    """Load and validate the tokenizer spec at `path`, or `default_name` in ``$TOKENIZER_DIR``."""
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
    )
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        spec["model"]["type"] != "BPE"
        or any(spec["model"].get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain BPE with verbatim special tokens is supported")
    return spec


def ids_to_tokens(ids: pa.ListArray, id_to_token: pa.Array) -> pa.ListArray:
    """Convert each list of ids to token strings, dropping null and unknown ids."""
    ids = ids.fill_null([])
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(id_to_token))
    tokens = id_to_token.take(pa.array(flat_ids, mask=is_unknown))
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return list_array(offsets, tokens.drop_null())


def byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 and up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]
