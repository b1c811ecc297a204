"""Queries that run each corpus operator on a full table in a data directory and return one verifiable row per input.

Texts and token ids are reported as digests here; the operators themselves return them in full.
"""

import hashlib
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.frames import aggregate_by, union_all
from riskloom.llm.arrays import Ragged
from riskloom.llm.bpe import BytePairCodec, encode_and_decode
from riskloom.llm.chat import parse_windows, windows_by_conversation_size
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.embeddings import group_similar_embeddings
from riskloom.llm.language import fit_language_model, identify_languages
from riskloom.llm.lines import drop_repeated_lines
from riskloom.llm.page_text import extract_main_text
from riskloom.llm.simhash import group_by_simhash
from riskloom.llm.substrings import drop_repeated_substrings
from riskloom.llm.token_files import (
    TokenFileLayout,
    TextEncoder,
    read_token_files,
    write_token_files,
)
from riskloom.sources.storage import resolve_output_dir
from riskloom.sources.tables import read_table, ensure_parallelism

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(directory) / name


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from model training."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    docs = docs.withColumn(
        "held_out", F.expr("crc32(cast(doc_id AS string)) % 3 <=> 1")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.95, and keep the first of each group."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document, and report counts and a digest of the remaining words."""
    deduplicated = drop_repeated_substrings(
        ensure_parallelism(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    normalized_text = (
        r"trim(regexp_replace(coalesce(text, ''), r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles are connected within Hamming distance 4."""
    return group_by_simhash(
        ensure_parallelism(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least 80% of the five-word shingles of a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse their windows back, and report digests of each one's turns and loss targets.

    SHA-256 needs its whole input in one row, so unlike the operator, this query aggregates each conversation.
    """
    return union_all(map(_conversation_digests, windows_by_conversation_size(turns)))


def _conversation_digests(formatted: DataFrame) -> DataFrame:
    windows = parse_windows(formatted).selectExpr(
        "conv_id",
        "window_no",
        "size(new_turns) AS n_turns",
        r"array_join(transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS said",
        "array_join(targets, '') AS learned",
        "length(text) AS n_chars",
    )

    def build_digest_expr(column: str) -> str:
        return f"sha2(array_join(sort_array(collect_list(struct(window_no, {column}))).{column}, ''), 256)"

    return aggregate_by(
        windows,
        ["conv_id"],
        n_turns="sum(n_turns)",
        turns_sha256=build_digest_expr("said"),
        loss_chars="sum(length(learned))",
        loss_sha256=build_digest_expr("learned"),
        formatted_chars="sum(n_chars)",
        n_windows="count(*)",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and the decoded text."""
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir))
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(tokens: pa.Array) -> pa.Array:
        token_ids = Ragged.from_lists(tokens.field("ids"))
        columns = {
            "n_tokens": token_ids.lengths,
            "ids_sha256": _sha256(ids.astype("<u4") for ids in token_ids),
            "decoded_sha256": _sha256(Ragged.from_strings(tokens.field("text"))),
        }
        return pa.record_batch(columns).to_struct_array()

    return (
        encode_and_decode(docs, codec)
        .withColumn("digests", compute_digests("tokens"))
        .select("doc_id", "digests.*")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and report each document's offset, length and checksum."""
    encoder = TextEncoder(
        tokenizer_file(WORD_LEVEL_TOKENIZER, tokenizer_dir), by_word=True
    )
    output_path = resolve_output_dir(spark, out_dir).path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        encoder,
        TokenFileLayout(END_OF_DOCUMENT),
    )
    return read_token_files(spark, output_path, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def _sha256(buffers: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
