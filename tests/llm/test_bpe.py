"""Tests BPE encoding and decoding against the tokenizers library, and verification against exact merging."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbside.llm import arrays, queries
from curbside.llm.bpe import (
    ID_TYPE,
    BytePairCodec,
    Vocabulary,
    parse_vocabulary,
    tokenizer_path,
)
from curbside.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.comparing import assert_same_rows
from tests.llm import corpus

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'stmdeAΣİß09٣½.!é́日🙂\x00",
    "re",
    "ll",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=8
)


@cache
def _load(name: str) -> tuple[Vocabulary, Tokenizer]:
    content = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return parse_vocabulary(content), Tokenizer.from_str(content)


def _assert_same_ids(name: str, texts: list[str]) -> None:
    vocabulary, reference = _load(name)
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=200, deadline=None)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer(name, texts):
    _assert_same_ids(name, texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_handles_long_words_and_unicode(name):
    rng = random.Random(1)
    characters = [
        chr(code)
        for code in (
            *range(0x2100),
            *range(0x2100, 0xD800, 7),
            *range(0xE000, 0x32400, 23),
        )
    ]
    long_words = [
        char * count for char in "a= é" for count in (95, 96, 97, 193, 20_000)
    ]
    long_words += ["".join(rng.choices("aehnrst", k=count)) for count in (100, 30_000)]
    _assert_same_ids(
        name,
        long_words + [f"A{char}1{char}!{char} {char}{char}'s" for char in characters],
    )


def test_verification_flags_exactly_the_incorrect_proposals():
    vocabulary = _load(BYTE_TOKENIZER)[0]
    rng = random.Random(2)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12)))
        for alphabet in ("aehnrst", "-=", "0") * 3000
    ]
    symbols, offsets = vocabulary.symbols(pa.array(words))
    proposed = vocabulary.rules.propose(symbols, offsets)
    exact = vocabulary.rules.merge(symbols, offsets)
    mismatched_indices = np.unique(
        arrays.offsets_to_parent_indices(offsets)[proposed != exact]
    )
    assert 0 < len(mismatched_indices) < len(words)
    assert (
        vocabulary.rules.failing_words(proposed, offsets).tolist()
        == mismatched_indices.tolist()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 50_255)
        | st.sampled_from([50_256, 50_257, 2**32 - 1])
    )
)
def test_decode_matches_reference_tokenizer(ids):
    vocabulary, reference = _load(BYTE_TOKENIZER)
    decoded = vocabulary.decode(pa.array([np.array(ids, ID_TYPE).tobytes(), None]))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False), ""]


def test_stored_documents_round_trip(spark, data_dir):
    expected = []
    for doc_id, text in corpus.stored(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            _load(BYTE_TOKENIZER)[1].encode(text, add_special_tokens=False).ids, ID_TYPE
        )
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("any_rows", [False, True])
def test_edge_case_texts_round_trip(spark, any_rows):
    texts = (
        [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(random.Random(3), 700_000)]
        if any_rows
        else []
    )
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    documents_df = corpus.make_documents_df(
        spark, [(None, text) for text in texts], clashing=True
    )
    assert_same_rows(
        documents_df.select(codec.decode(codec.encode("text"))),
        [(text or "",) for text in texts],
    )


def test_rejects_unsupported_pre_tokenizer():
    config = json.loads(_load(BYTE_TOKENIZER)[1].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(config)
