import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import language
from riskloom.llm.language import count_ngrams, fit_language_model, identify_languages
from riskloom.llm.queries import language_id
from tests.helpers import read_table_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, create_df, in_order, collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for two synthetic languages. The second language uses two scripts.
SYLLABLES = [
    ("aa", "ka lo mi tu ren"),
    ("bb", "sch ung ei ber zt"),
    ("bb", "жа до ли ст вы"),
]


def generate_text(syllables, seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(syllables, seed), label)
        for label, syllables in SYLLABLES
        for seed in range(60)
    ]
    rows += [
        (None, None, "cc"),
        (1, "123", "cc"),
        (2, "unlabelled", None),
        *[rows[0]] * 100,
    ]
    return fit_language_model(
        create_df(spark, rows, LABELLED_SCHEMA), max_texts_per_language=80
    )


def test_edge_case_rows_and_unknown_languages(spark, model):
    known_cases = [
        (generate_text(syllables, 999, n), label, False)
        for label, syllables in SYLLABLES
        for n in (3, 60)
    ]
    known_cases += [
        (generate_text(SYLLABLES[0][1], 1, 200_000).upper(), "aa", False),
        known_cases[0],
    ]
    non_alpha_cases = [(text, "und", True) for text in (None, "", "12 ?! _")]
    docs = [(None, text, "zz") for text, *_ in known_cases + non_alpha_cases]
    result_df = identify_languages(
        create_df(spark, docs, "doc_id long, text string, score string"), model
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "score",
        *CONFLICTING_COLUMNS,
        "lang_pred",
        "rejected",
    ]
    assert collect_tuples(result_df, "text", "lang_pred", "rejected") == in_order(
        known_cases + non_alpha_cases
    )
    unknown_df = identify_languages(
        create_df(
            spark,
            [(1, generate_text("πα νο θε", 0)), (2, generate_text("qua pix wy", 0))],
        ),
        model,
    )
    assert all(
        row.rejected and row.lang_pred in ("aa", "bb") and row.score < 0.2
        for row in unknown_df.collect()
    )


def test_each_script_of_a_language_gets_its_own_centroid(model):
    assert set(model.labels) == {"aa", "bb"}
    texts = pa.array(
        [generate_text(syllables, 999, 500) for _, syllables in SYLLABLES[1:]]
    )
    assert all(model.predict(ngrams, 0.5)[1] > 0.95 for ngrams in count_ngrams(texts))


def test_chunking_preserves_ngram_counts(monkeypatch):
    texts = pa.array([generate_text(SYLLABLES[1][1], 0, 300)])
    (unchunked_counts,) = count_ngrams(texts)
    monkeypatch.setattr(language, "_PIECE_CHARS", 7)
    assert all(map(np.array_equal, unchunked_counts, *count_ngrams(texts)))


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(create_df(spark, [(1, "words")]), model)
    assert collect_tuples(result_df, "lang_pred", "score", "rejected") == [
        ("und", 0, True)
    ]


def test_held_out_accuracy(spark, small_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_data, "documents")
    }
    rows = language_id(spark, small_data).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.04


def test_learns_languages_from_heavily_duplicated_texts(spark):
    texts = [
        ("der hund und die katze", "de"),
        ("the dog and the cat", "en"),
        ("le chien et le chat", "fr"),
    ]
    model = fit_language_model(
        create_df(spark, texts * 500, "text string, lang string"),
        max_texts_per_language=5,
    )
    assert model.labels == ("de", "en", "fr")
