"""Byte-pair encoding (BPE) and decoding of full texts.

A word's tokens do not depend on its context. Each task therefore applies BPE merges only to the
distinct words in a batch of texts and reuses the tokens for each occurrence. No shuffle is needed.
"""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from tokenizers import Regex, normalizers, pre_tokenizers

from claimforge.llm.vocabulary import Bpe, byte_alphabet, read_spec, ids_to_tokens
from claimforge.llm.words import (
    list_array,
    sizes_to_offsets,
    split_words,
    make_text_udf,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
DEFAULT_BYTE_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern for tokenizers that preserve whitespace.
BYTE_PRETOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Normalization and pre-tokenization settings for tokenizers with an end-of-word suffix.
WORD_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PRETOKEN_PATTERN},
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
# Printable characters in the Latin blocks, which behave the same across Unicode versions.
_LATIN_WORD = r"^[\x{21}-\x{7E}\x{A1}-\x{24F}]+$"
_LATIN_TEXT = r"^[\t\n\r\x{20}-\x{7E}\x{A1}-\x{24F}]*$"


class WordBpe(Bpe):
    """BPE tokenizer that lowercases text, drops whitespace and adds an end-of-word suffix."""

    def __init__(self, path: str | None = None):
        """Load the tokenizer at `path`, defaulting to the word vocabulary in ``$TOKENIZER_DIR``."""
        spec = read_spec(path, DEFAULT_VOCABULARY)
        if not _is_word_bpe_spec(spec):
            raise ValueError(
                "the file is no lower-casing byte-level BPE with marked word ends"
            )
        super().__init__(spec)
        steps = (
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        )
        self.normalizer = normalizers.Sequence(list(steps))
        self.splitter = pre_tokenizers.Split(
            Regex(WORD_PRETOKEN_PATTERN), "removed", invert=True
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return _gather_and_concat(
            self._encode_words(words.vocabulary), words.codes, words.offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Join tokens with spaces, the default for a tokenizer file that has no decoder."""
        return pc.binary_join(ids_to_tokens(ids, self.spellings), " ")

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids.

        Latin words are pre-tokenized in one pass; all others use the tokenizer's Unicode tables.
        """
        is_plain = _is_plain_latin(words, _LATIN_WORD, self.special)
        words_np = words.to_numpy(zero_copy_only=False)
        pretokens = regex.findall(
            f"\n|{WORD_PRETOKEN_PATTERN}", "\n".join([*words_np[is_plain], ""]).lower()
        )
        for word in words_np[~is_plain]:
            pretokens += [*self._cut(word), "\n"]

        dict_array = pa.array(pretokens, pa.string()).dictionary_encode()
        indices = dict_array.indices.to_numpy()
        is_separator = indices == pc.index(dict_array.dictionary, "\n").as_py()
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        tokens = _gather_and_concat(
            self._encode_pieces(dict_array.dictionary), indices[~is_separator], offsets
        )
        return tokens.take(
            np.argsort(np.argsort(~is_plain, kind="stable"), kind="stable")
        )


class ByteBpe(Bpe):
    """Lossless byte-level BPE tokenizer: decoding reproduces the original text exactly."""

    def __init__(self, path: str | None = None):
        """Load the tokenizer at `path`, defaulting to the byte vocabulary in ``$TOKENIZER_DIR``."""
        spec = read_spec(path, DEFAULT_BYTE_VOCABULARY)
        if not _is_byte_bpe_spec(spec):
            raise ValueError(
                "the file is no byte-level BPE that leaves texts unchanged"
            )
        super().__init__(spec)
        self.splitter = pre_tokenizers.Split(Regex(BYTE_PRETOKEN_PATTERN), "isolated")
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        self.token_bytes = pa.array(
            (
                token.encode()
                if token in self.special_ids
                else token and bytes(map(char_to_byte.get, token))
            )
            for token in self.spellings.to_pylist()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids.

        Latin texts are pre-tokenized with one regex; all others use the tokenizer's Unicode tables.
        """
        plain_mask = _is_plain_latin(texts, _LATIN_TEXT, self.special)
        pretokens = [
            (
                regex.findall(BYTE_PRETOKEN_PATTERN, text)
                if is_plain
                else list(self._cut(text))
            )
            for text, is_plain in zip(texts.to_pylist(), plain_mask)
        ]
        dict_array = pa.array(
            chain.from_iterable(pretokens), pa.string()
        ).dictionary_encode()
        tokens = self._encode_pieces(dict_array.dictionary)
        offsets = sizes_to_offsets([*map(len, pretokens)])
        return _gather_and_concat(tokens, dict_array.indices.to_numpy(), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token bytes as UTF-8, replacing incomplete characters with U+FFFD."""
        joined = pc.binary_join(ids_to_tokens(ids, self.token_bytes), b"")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.splitter.pre_tokenize_str(text)


def encode(text: Column, tokenizer: Bpe) -> Column:
    """Encode a full text as token ids. Null, empty or blank text yields an empty array."""
    return make_text_udf(tokenizer.encode, "array<int>")(text)


def decode(ids: Column, tokenizer: Bpe) -> Column:
    """Decode token ids to text; see `Bpe.decode`."""

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return arrow_udf(decode_ids, "string")(ids)


def token_count(text: Column, tokenizer: Bpe) -> Column:
    """Count the tokens `encode` would return, without sending the ids back to the JVM."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts).value_lengths().cast(pa.int64())

    return make_text_udf(count_tokens, "long")(text)


def encode_and_decode(docs_df: DataFrame, tokenizer: Bpe) -> DataFrame:
    """Encode and decode each row of `docs_df` (doc_id, text), preserving row order.

    Returns doc_id, n_tokens, ids and decoded. Null or empty text has no ids and decodes to an empty
    string. Rows are encoded independently, so null doc_ids and duplicate rows pass through.
    """

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    result = make_text_udf(round_trip, "ids array<int>, decoded string")(col("text"))
    return docs_df.select("doc_id", result.alias("coded")).select(
        "doc_id", size("coded.ids").cast("long").alias("n_tokens"), "coded.*"
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather `lists` at `indices` and concatenate the results between consecutive `offsets`."""
    gathered = lists.take(indices)
    return list_array(gathered.offsets.to_numpy()[offsets], gathered.values)


def _is_plain_latin(strings: pa.Array, latin_re: str, special_re: str) -> np.ndarray:
    is_latin, has_special = (
        pc.match_substring_regex(strings, pattern) for pattern in (latin_re, special_re)
    )
    return pc.and_not(is_latin, has_special).to_numpy(zero_copy_only=False)


def _is_word_bpe_spec(spec: dict) -> bool:
    return (
        bool(spec["model"].get("end_of_word_suffix"))
        and (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and spec["decoder"] is None
        and all(
            re.fullmatch(r"<\S*[a-z]\S*>", token["content"])
            for token in spec["added_tokens"]
        )
    )


def _is_byte_bpe_spec(spec: dict) -> bool:
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        not spec["model"].get("end_of_word_suffix")
        and spec["normalizer"] is None
        and expected_pre_tokenizer.items() <= (spec["pre_tokenizer"] or {}).items()
        and (spec["decoder"] or {}).get("type") == "ByteLevel"
    )
