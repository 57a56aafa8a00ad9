"""Test the trie-based BPE encoder against the ``tokenizers`` library."""

import json
import os
import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
)
from tillway.llm import bpe
from tillway.llm.bpe import (
    TrieCodec,
    Vocabulary,
    build_trie,
    decode_documents,
    encode_documents,
)
from tillway.llm.pretokenizer import split_words
from tillway.llm.queries import VOCABULARY_FILE

TEXT_FRAGMENTS = [
    *"'stdmve aA1.é中½😀\n\t\0\x1c ",
    "re",
    "ll",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary(path)


@pytest.fixture(scope="module")
def codec(vocabulary) -> TrieCodec:
    return TrieCodec(vocabulary)


def packed(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> bytes:
    return packed(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    encodings = codec.encode(texts)
    assert encodings == [encode_with_reference(library, text) for text in texts]
    assert codec.decode(encodings) == texts


def test_merge_order_matches_reference_for_repeated_and_concatenated_tokens(
    codec, library, vocabulary
):
    rng = random.Random(0)
    tokens = [
        token.decode().strip() for token in vocabulary.spellings if token.isascii()
    ]
    texts = ["".join(rng.choices(tokens, k=4)) for _ in range(20_000)]
    texts += [
        pattern * count for pattern in (*"a-=0—", "ab", "ha") for count in range(140)
    ]
    assert codec.encode(texts) == [
        encode_with_reference(library, text) for text in texts
    ]


def test_pretokenizer_matches_reference_across_unicode_scripts(library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x40000, 7)]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}." for code_point in code_points
    )
    expected = [
        end - start for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        len(word.decode()) for word in split_words([text])[0].to_pylist()[:-1]
    ] == expected


def test_shared_prefix_is_traversed_once(vocabulary):
    trie = build_trie([b"ab", b"abc", b"x"])
    assert trie == {b"a": {b"b": {b"": b"ab", b"c": b"abc"}}, b"x": b"x"}
    codec = TrieCodec(vocabulary)
    codec.encode([""])
    with patch.object(codec, "_extend", wraps=codec._extend) as extend_spy:
        codec.encode(["international", "internationally", "internet", "internet"])
    assert sum(len(call.args[1]) for call in extend_spy.call_args_list) == len(
        "internationally" + "et"
    )


def test_cache_eviction_does_not_change_encoding(vocabulary, library):
    codec = TrieCodec(vocabulary)
    rng = random.Random(1)
    with patch.object(bpe, "_MAX_REMEMBERED", 10):
        for text in (generate_prose(rng, 20) for _ in range(5)):
            assert codec.encode([text]) == [encode_with_reference(library, text)]


def test_documents_round_trip_without_truncation(spark, vocabulary, library):
    corpus = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "one<|endoftext|> two",
            generate_prose(random.Random(2), 5000),
        ]
    )
    encoded_df = encode_documents(create_documents_df(spark, corpus), vocabulary).drop(
        "text"
    )
    token_ids = {
        doc_id: encode_with_reference(library, text) for doc_id, text in corpus.items()
    }
    assert_rows(
        decode_documents(encoded_df, vocabulary),
        [
            (doc_id, token_ids[doc_id], len(token_ids[doc_id]) // 4, text or "")
            for doc_id, text in corpus.items()
        ],
    )


def test_decoding_arbitrary_token_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(3)
    candidate_ids = [*range(300), 50256, 50257, 2**32 - 1, *range(1000, 50_000, 499)]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 12)) for _ in range(500)]
    encoded_df = create_df(
        spark, [(None,), *((packed(ids),) for ids in sequences)], "token_ids binary"
    )
    expected = [
        (packed(ids), library.decode(ids, skip_special_tokens=False))
        for ids in sequences
    ]
    assert_rows(
        decode_documents(encoded_df.coalesce(1), vocabulary), [(None, ""), *expected]
    )


def test_rejects_unsupported_tokenizer(path, tmp_path):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.named("lower.json", str(tmp_path))
