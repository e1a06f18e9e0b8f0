"""Byte-pair encoding and decoding of text columns, matching the output of the tokenizers library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that
trainers read. Spark can slice, concatenate and hash these values without unpacking them.
"""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from curbside.llm import arrays
from curbside.llm.merges import NO_TOKEN, MergeRules
from curbside.llm.tables import sanitize_text
from curbside.llm.tasks import make_arrow_udf
from curbside.llm.words import pretokenize

ID_TYPE = np.dtype("<u4")

# The two supported preprocessing pipelines, in tokenizer file format: whitespace-preserving and lowercasing.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_LOWER_CASE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _LOWER_CASE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Latin letters and common punctuation are already in NFC, and lowercase identically in all Unicode versions.
_NEEDS_NORMALIZER = re.compile(r"[^\x00-\u02ff\u2010-\u205e]")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class BytePairCodec:
    """Column functions for a tokenizer loaded from a local JSON file. The vocabulary is broadcast; no shuffle is needed."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._vocabulary = spark.sparkContext.broadcast(
                parse_vocabulary(file.read())
            )

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as token ids. Special tokens are recognized but never added; null is treated as empty."""
        vocabulary = self._vocabulary
        return make_arrow_udf(lambda texts: vocabulary.value.encode(texts), "binary")(
            sanitize_text(text)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null is treated as empty, and unknown ids are skipped.

        Invalid UTF-8 becomes U+FFFD, and a lowercasing tokenizer's end-of-word suffix becomes a space.
        """
        vocabulary = self._vocabulary
        return make_arrow_udf(lambda ids: vocabulary.value.decode(ids), "string")(
            F.coalesce(token_ids, F.lit(b""))
        )


class Vocabulary:
    """A byte-level tokenizer that works on whole batches."""

    def __init__(self, description: dict):
        model = description["model"]
        self._keeps_spaces = _keeps_spaces(description)
        self._special = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        byte_chars = _bytes_to_unicode()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._symbols = np.array(
            [
                [vocab[char + suffix] for char in byte_chars]
                for suffix in ("", word_suffix)
            ]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        self.rules = MergeRules(merges.reshape(-1, 3), np.unique(self._symbols))

        # Reserve one extra, empty entry at the end for unknown ids.
        token_bytes = [b""] * (max(*vocab.values(), *self._special.values()) + 2)
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        for token, token_id in vocab.items():
            token_text = (
                token.removesuffix(word_suffix) + " "
                if word_suffix and token.endswith(word_suffix)
                else token
            )
            token_bytes[token_id] = (
                b""
                if token in self._special
                else token_text.translate(byte_decoder).encode("latin-1")
            )
        for token, token_id in self._special.items():
            token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        parts = [self._special_pattern.split(text) for text in texts.to_pylist()]
        ids, offsets = self._encode_ordinary(
            [self._normalized(part) for split in parts for part in split[::2]]
        )
        next_special_ids = np.array(
            [
                self._special.get(part, -1)
                for split in parts
                for part in (*split[1::2], None)
            ],
            int,
        )
        has_special = next_special_ids >= 0
        ends = (offsets[1:] + np.cumsum(has_special))[~has_special]
        return arrays.pack_binary(
            np.insert(ids, offsets[1:][has_special], next_special_ids[has_special]),
            np.append(0, ends),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to text."""
        ids, offsets = arrays.unpack_binary(token_ids, ID_TYPE)
        data, byte_offsets = arrays.unpack_binary(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        texts = arrays.pack_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of each byte, and the word offsets. Words must be non-empty."""
        data, offsets = arrays.unpack_binary(words)
        symbols = self._symbols[0][data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._symbols[1][data[last_positions]]
        return symbols, offsets

    def _normalized(self, text: str) -> str:
        if self._keeps_spaces:
            return text
        if text.isascii() or not _NEEDS_NORMALIZER.search(text):
            return text.lower()
        return normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str(text)

    def _encode_ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word once and reuse its token ids for every occurrence."""
        words, word_offsets = pretokenize(
            pa.array(texts, pa.large_string()), self._keeps_spaces
        )
        symbols, offsets = self.symbols(words.dictionary)
        merged_ids = self.rules.encode(symbols, offsets)
        positions = np.flatnonzero(merged_ids != NO_TOKEN)
        encoded_words = arrays.pack_binary(
            merged_ids[positions].astype(ID_TYPE), np.searchsorted(positions, offsets)
        )
        ids, token_offsets = arrays.unpack_binary(
            encoded_words.take(words.indices), ID_TYPE
        )
        return ids, token_offsets[word_offsets]


@lru_cache(maxsize=2)
def parse_vocabulary(content: str) -> Vocabulary:
    """Parse the JSON content of a tokenizer file. Reject tokenizers whose output cannot be reproduced exactly."""
    return Vocabulary(json.loads(content))


def _keeps_spaces(description: dict) -> bool:
    """Return True for a whitespace-preserving tokenizer and False for a lowercasing one. Raise for any other kind."""
    model = description["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in description["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] and description["normalizer"]
        for token in description["added_tokens"]
    ]
    stages = filter(None, (description["normalizer"], description["pre_tokenizer"]))
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    if model["type"] == "BPE" and not any(unsupported_options):
        for supported in (_BYTE_LEVEL_STEPS, _LOWER_CASE_STEPS):
            if len(steps) == len(supported) and all(
                expected.items() <= step.items()
                for step, expected in zip(steps, supported)
            ):
                return supported is _BYTE_LEVEL_STEPS
    raise ValueError(
        "Only byte-level BPE with the standard split, spaced or in lower case, is supported"
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in vocabulary files: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
