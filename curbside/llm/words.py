"""Vectorized word tokenization for batches of text, without creating a Python object per word.

Words are returned as a dictionary-encoded array, so downstream work runs once per distinct word,
along with the offsets at which each text's words begin.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Regex, normalizers

from curbside.llm import arrays

OTHER, SPACE, LETTER, NUMBER = range(4)

# Contraction suffixes that BPE tokenizers keep attached to the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pretokenize(
    texts: pa.Array, keep_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into contractions and runs of letters, numbers or symbols, like a BPE pre-tokenizer.

    With ``keep_spaces``, a word includes its leading space and other whitespace forms separate
    tokens. Otherwise, whitespace is dropped and each numeric character is its own token.
    """
    data, offsets = arrays.unpack_binary(texts)
    char_classes = _classify_characters(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[:-1] |= arrays.run_start_mask(char_classes)
    if keep_spaces:
        leading_spaces = np.flatnonzero(
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_text_boundary[1:-1]
        )
        is_word_start[leading_spaces[data[leading_spaces] == ord(" ")] + 1] = False
        while (is_continuation := is_continuation_byte(data[leading_spaces])).any():
            leading_spaces -= is_continuation
        is_word_start[leading_spaces] = True
    else:
        is_word_start[:-1] |= (char_classes == NUMBER) & ~is_continuation_byte(data)

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + shift]]
            matches = matches[data[matches + shift] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_word_start)
    words = arrays.pack_binary(data, boundaries)
    starts = boundaries[:-1]
    if not keep_spaces:
        non_space_mask = char_classes[starts] != SPACE
        words = words.filter(non_space_mask)
        starts = starts[non_space_mask]
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return lowercased alphanumeric words, per-text offsets, and each word's byte span within its text."""
    data, offsets = arrays.unpack_binary(texts)
    raw_words, starts, ends = _extract_masked_words(
        data, offsets, _classify_characters(data) >= LETTER
    )
    words = (
        pc.utf8_lower(raw_words.dictionary.cast(pa.string()))
        .dictionary_encode()
        .take(raw_words.indices)
    )
    word_offsets = np.searchsorted(starts, offsets)
    return (
        words,
        word_offsets,
        np.array([starts, ends]) - np.repeat(offsets[:-1], np.diff(word_offsets)),
    )


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words; a null text or one with no words yields none.
    """
    data, offsets = arrays.unpack_binary(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    words, starts, _ = _extract_masked_words(
        data, offsets, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that short texts still produce a full shingle.
    padded_offsets = arrays.lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    padded[arrays.expand_ranges(padded_offsets[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    weights = arrays.mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    window_hashes = sum(
        padded[shift : shift - shingle_size] * weight
        for shift, weight in enumerate(weights)
    )
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    hashes = window_hashes[arrays.expand_ranges(padded_offsets[:-1], shingle_counts)]
    shingle_offsets = arrays.lengths_to_offsets(shingle_counts)

    for start, end in zip(
        shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist(), strict=True
    ):
        hashes[start:end].sort()
    unique_idx = np.flatnonzero(
        arrays.run_start_mask(hashes, arrays.offsets_to_parent_indices(shingle_offsets))
    )
    return hashes[unique_idx], np.searchsorted(unique_idx, shingle_offsets)


def is_continuation_byte(data):
    """Return whether each byte is a UTF-8 continuation byte."""
    return data & 0xC0 == 0x80


def _extract_masked_words(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray):
    """Return the byte runs selected by ``mask`` in each text as a dictionary array, with start and end offsets."""
    starts, ends = arrays.find_masked_runs(mask, offsets)
    gaps_and_words = arrays.pack_binary(
        data, np.append(0, np.column_stack([starts, ends]))
    )
    return (
        gaps_and_words.take(2 * np.arange(len(starts)) + 1).dictionary_encode(),
        starts,
        ends,
    )


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte. ``data`` must be valid UTF-8."""
    table = _character_class_table()
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:256].tobytes()), np.uint8
    )
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = _to_code_points(data[non_ascii_idx].tobytes().decode())
    char_classes[non_ascii_idx] = table[code_points][
        np.cumsum(~is_continuation_byte(data[non_ascii_idx])) - 1
    ]
    return char_classes


@cache
def _character_class_table() -> np.ndarray:
    """Map code points to character classes using ``tokenizers``, whose Unicode version may differ from Python's."""
    table = np.full(0x110000, OTHER, np.uint8)
    assigned_planes = (
        np.r_[:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    for char_class, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        table[
            _to_code_points(
                normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                    assigned_planes
                )
            )
        ] = char_class
    return table


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
