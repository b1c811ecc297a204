"""Corpus pipeline from raw documents to token IDs: language filter, line dedup, near-dedup, decontamination and BPE.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve their input columns. Intermediate results are materialized as Parquet tables, so losing an executor
recomputes at most part of one stage. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.frames import add_non_inlined_column
from riskloom.llm.bpe import BytePairCodec, encode_and_decode
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.frames import ROW_COL, unwrap_rows, wrap_rows
from riskloom.llm.language import fit_language_model, identify_languages
from riskloom.llm.lines import drop_repeated_lines
from riskloom.llm.queries import BYTE_LEVEL_TOKENIZER, tokenizer_file
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.sources.storage import resolve_output_dir
from riskloom.sources.tables import read_table, ensure_parallelism


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and filter out documents that match no known language.

    Texts that are null or contain no letters are rejected. If no document is labelled, all are rejected. A null
    ``lang`` is filled with the prediction; existing labels are preserved.
    """
    wrapped_df = wrap_rows(
        ensure_parallelism(docs), text=F.col("text"), lang=F.col("lang")
    )
    accepted_df = identify_languages(wrapped_df, fit_language_model(wrapped_df)).filter(
        "NOT rejected"
    )
    return unwrap_rows(accepted_df, lang=F.coalesce("lang", "lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences (keeping the first), drop documents that become blank, and update ``n_chars``."""
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduped_df = drop_repeated_lines(
        wrapped_df.withColumn(ROW_COL, F.col(ROW_COL).withField("text", F.lit("")))
    )
    filtered_df = add_non_inlined_column(deduped_df, "text", "text").filter(
        r"n_lines_removed = 0 OR text RLIKE r'\S'"
    )
    return unwrap_rows(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any ``benchmark`` item."""
    return drop_contaminated(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        shingle_words=5,
        min_containment=0.8,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip check flag. Null text is treated as empty."""
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_LEVEL_TOKENIZER))
    return encode_and_decode(docs.select("doc_id", "text"), codec).selectExpr(
        "doc_id",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.text = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, write each output under its stage name, and return the final one."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (output_root / name).write_table(stage(spark, docs, sf_dir))
    return docs
