import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from riskloom.llm import arrays
from riskloom.llm.bpe import BytePairCodec, decode_ids, encode_texts
from riskloom.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    bpe_round_trip,
)
from tests.helpers import read_table_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, create_df, in_order, collect_tuples

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "'",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|",
    "aa",
    "0",
    "é",
    "😀",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_STRINGS), st.text(max_size=4))
).map("".join)


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_file(tokenizer_dir / BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / BYTE_LEVEL_TOKENIZER))


def assert_matches_library(codec, library, texts):
    encoded = list(codec.encode(pa.array(texts, pa.string())))
    assert [ids.tolist() for ids in encoded] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert list(map(codec.decode, encoded)) == texts


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6))
def test_encoding_matches_library_for_arbitrary_text(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_character_classes_match_library(codec):
    characters = "".join(
        chr(codepoint)
        for codepoint in range(0x80, 0x110000)
        if not 0xD800 <= codepoint < 0xE000
    )
    char_classes = characters.translate(codec.stand_ins)
    for pattern, placeholder in ((r"\p{L}+", "x"), (r"\p{N}+", "0"), (r"\s+", "\t")):
        splits = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters)
        assert [span for _, span in splits] == [
            match.span() for match in re.finditer(f"{placeholder}+", char_classes)
        ]


def test_blockwise_merging_of_long_words_matches_library(codec, library):
    rng = random.Random(0)
    runs = "".join(char * rng.randrange(1, 400) for char in rng.choices("-=.*", k=200))
    assert_matches_library(
        codec,
        library,
        ["".join(rng.choices("aeths", k=100_000)), " " + "a" * 1001, runs],
    )


def test_full_word_cache_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(arrays, "MAX_CACHED_WORDS", 8)
    for iteration in range(5):
        assert_matches_library(
            codec, library, [f"the {n * iteration} of {'x' * 9 * n}" for n in range(20)]
        )


def test_edge_case_rows_round_trip(spark, codec):
    docs = [
        (1, None),
        (2, ""),
        (None, "same"),
        (None, "same"),
        (3, "long text " * 300_000),
    ]
    decoded_df = decode_ids(
        encode_texts(create_df(spark, docs), codec, ids_col="words"),
        codec,
        ids_col="words",
    )
    assert decoded_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_tuples(decoded_df, "doc_id", "text") == in_order(
        (doc_id, text or "") for doc_id, text in docs
    )
    assert encode_texts(create_df(spark, []), codec).collect() == []


def test_decoding_edge_case_ids_matches_library(spark, codec, library):
    malformed_ids = library.encode("😀").ids[:1] + [10**6, 50256]
    ids_df = create_df(
        spark,
        [(1, None), (2, [None, -1, 64]), (3, malformed_ids)],
        "doc_id long, token_ids array<int>",
    )
    actual = collect_tuples(decode_ids(ids_df, codec), "doc_id", "text")
    assert actual == [
        (1, ""),
        (2, "a"),
        (3, library.decode(malformed_ids, skip_special_tokens=False)),
    ]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(tokenizer_dir / WORD_LEVEL_TOKENIZER)


def test_query_matches_library_and_encodes_once(spark, small_data, library, capsys):
    expected = []
    for row in read_table_rows(small_data, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = bpe_round_trip(spark, small_data)
    result_df.explain()
    assert capsys.readouterr().out.count("encode(") == 1
    assert collect_tuples(result_df, "*") == in_order(expected)
