import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.queries import BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER, token_files
from riskloom.llm.token_files import (
    TokenFileLayout,
    TextEncoder,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.helpers import read_table_rows
from tests.llm.corpora import create_df, random_text

LAYOUT = TokenFileLayout(
    end_id=2, sequence_length=64, pad_id=7, sequences_per_batch=3, tokens_per_file=1
)
EDGE_CASE_DOCS = [
    (None, "nameless"),
    (-4, None),
    (0, ""),
    (1, "## ΟΔΟΣ é ́\x1c it's <|endoftext|>x"),
    (2, "a"),
]
EDGE_CASE_DOCS += [
    (2, "b"),
    (2, "b"),
    (3, random_text(0, 5000)),
    *((doc_id, random_text(doc_id, doc_id)) for doc_id in range(4, 40)),
]


def tokenize_with_library(tokenizer_path, docs):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    offset = 0
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, token_ids
        offset += len(token_ids)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_LEVEL_TOKENIZER, True), (BYTE_LEVEL_TOKENIZER, False)]
)
def test_edge_cases_round_trip_with_sequential_and_random_access(
    spark, many_tasks, tokenizer_dir, tmp_path, name, by_word
):
    output_dir = str(tmp_path / "with space")
    manifest = write_token_files(
        create_df(spark, EDGE_CASE_DOCS[::-1]),
        output_dir,
        TextEncoder(tokenizer_dir / name, by_word),
        LAYOUT,
    )
    # Simulate a partial file left by a task whose executor was lost.
    (tmp_path / "with space" / "tokens-000000-0000-lost.arrows").write_bytes(b"cut off")
    expected = list(tokenize_with_library(tokenizer_dir / name, EDGE_CASE_DOCS))
    assert manifest.count() > 1
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )

    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(sequence["input_ids"]) for sequence in reversed_sequences} == {64}
    unmasked_ids = pa.concat_arrays(
        [
            sequence["input_ids"].filter(sequence["attention_mask"])
            for sequence in reversed_sequences[::-1]
        ]
    )
    assert unmasked_ids.to_pylist() == [
        token_id for *_, token_ids in expected for token_id in token_ids
    ]


def test_empty_table(spark, tokenizer_dir, tmp_path):
    write_token_files(
        create_df(spark, []),
        str(tmp_path),
        TextEncoder(tokenizer_dir / WORD_LEVEL_TOKENIZER),
        LAYOUT,
    )
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == len(TokenSequences(str(tmp_path)))
        == 0
    )


def test_by_word_rejects_tokenizer_that_encodes_whitespace(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer_dir / BYTE_LEVEL_TOKENIZER, by_word=True)


def test_query_matches_tokenizers_library(spark, tiny_data, tokenizer_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_data, "documents")
    )
    assert sorted(map(tuple, token_files(spark, tiny_data).collect())) == [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, offset, token_ids in tokenize_with_library(
            tokenizer_dir / WORD_LEVEL_TOKENIZER, docs
        )
    ]
