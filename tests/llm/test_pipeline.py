import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.queries import BYTE_LEVEL_TOKENIZER
from tests.helpers import add_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, create_df, in_order
from tests.llm.test_language import generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def line(seed, n_words=80):
    return generate_text("ka lo mi tu ren sa vo", seed, n_words)


def run(spark, data_dir, texts, items):
    docs = [
        (doc_id, text, None if doc_id == 2 else "aa", None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    create_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    add_rows(
        data_dir,
        "benchmark",
        ({"item_id": 0, "text": item} for item in items),
        "item_id long, text string",
    )
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out")).collect()


def test_each_stage_drops_expected_documents(spark, tokenizer_dir, tmp_path):
    clean_docs = {
        **{doc_id: line(doc_id) for doc_id in range(20)},
        20: line(20, 20_000),
        None: line(21),
    }
    dropped_by_stage = {
        "language_id": {30: None, 31: "", 32: "1 2 3"},
        "line_dedup": {40: clean_docs[1]},
        "simhash_near_dedup": {50: f"{clean_docs[20]} ka"},
        "decontamination": {60: f"{line(60)} {line(99, 20)} {line(61)}"},
    }
    texts = [
        *clean_docs.items(),
        (3, clean_docs[3]),
        (41, f"{line(41)}\n{clean_docs[0]}"),
    ]
    texts += [doc for docs in dropped_by_stage.values() for doc in docs.items()]
    encoded_rows = run(spark, tmp_path, texts, [line(99, 20)])

    remaining_ids = {doc_id for doc_id, _ in texts}
    for stage, dropped_docs in dropped_by_stage.items():
        stage_output = pq.read_table(tmp_path / "out" / stage)
        remaining_ids -= set(dropped_docs)
        assert set(stage_output["doc_id"].to_pylist()) == remaining_ids
        assert stage_output.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        for row in stage_output.to_pylist():
            assert (row["n_chars"], row["lang"], row["key"]) == (
                len(row["text"]),
                "aa",
                "key",
            )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / BYTE_LEVEL_TOKENIZER))
    assert all(row.round_trips for row in encoded_rows)
    assert in_order(row[:2] for row in encoded_rows) == in_order(
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text in {**clean_docs, 41: line(41)}.items()
    )


def test_empty_tables(spark, tokenizer_dir, tmp_path):
    assert run(spark, tmp_path, [], []) == []


def test_tokenize_stage_encodes_each_text_once(spark, tokenizer_dir, capsys):
    corpus_pipeline.tokenize(spark, create_df(spark, [(1, "a")]), "no tables").explain()
    assert capsys.readouterr().out.count("encode(") == 1
