"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over its hashed character n-grams. Spherical k-means fits
several centroids per language, so different scripts, styles and lengths need not share one. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is far below what is
typical for its length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import unwrap_rows, wrap_rows
from riskloom.session import share

UNDETERMINED = "und"
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS
LONGEST_GRAM = 4
MAX_LANGUAGES = 256
CLUSTERING_ROUNDS = 8
_PIECE_CHARS = 1 << 20
_MIXER = np.uint32(0x9E3779B1)
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class NgramCounts(NamedTuple):
    """A text's sparse n-gram counts by hash bucket, and its number of letters."""

    buckets: np.ndarray
    counts: np.ndarray
    n_letters: int

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return L2-normalized TF-IDF weights. Square-root scaling keeps a few frequent n-grams from dominating."""
        weights = np.sqrt(self.counts, dtype=np.float32) * idf[self.buckets]
        return weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier. ``centroids`` has one column per entry of ``labels``.

    ``usual`` maps each language to its baseline: square roots of text lengths and the median cosine similarity at each.
    """

    idf: np.ndarray
    centroids: np.ndarray
    labels: tuple[str, ...]
    usual: dict[str, tuple[list[float], list[float]]]

    def predict(self, ngrams: NgramCounts, tolerance: float) -> tuple[str, float, bool]:
        """Return the nearest language, the cosine similarity to its centroid, and whether the text is rejected."""
        if not ngrams.n_letters or not self.labels:
            return UNDETERMINED, 0.0, True
        similarities = ngrams.weights(self.idf) @ self.centroids.take(
            ngrams.buckets, axis=0
        )
        label = self.labels[similarities.argmax()]
        similarity = min(float(similarities.max()), 1.0)
        max_distance = 1 - (1 - tolerance) * np.interp(
            ngrams.n_letters**0.5, *self.usual[label]
        )
        return label, similarity, bool(1 - similarity > max_distance)


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 2000,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows that have a label and a text containing a letter. No other column is read.

    Document frequencies are computed over all these rows. Centroids and baseline similarities are fitted on at most
    ``max_texts_per_language`` distinct full texts per language, sampled by hash, so duplicate rows count once and
    row order does not matter. If no rows qualify, the model has no languages. To bound the model's size, more than
    ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    columns = F.col(label_col).cast("string").alias("label"), F.col(text_col).cast(
        "string"
    ).alias("text")
    labelled_df = docs.select(*columns).filter(
        r"label IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    counts_df = labelled_df.groupBy("label").agg(F.approx_count_distinct("text"))
    distinct_counts = dict(
        counts_df.orderBy("label").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    idf = _inverse_document_frequencies(labelled_df)

    def fit_language(texts: pa.Table) -> pa.Table:
        return _fit_language(texts.sort_by("draw"), idf, centroids_per_language)

    by_language = _sample_per_language(
        labelled_df, distinct_counts, max_texts_per_language
    ).groupBy("label")
    schema = (
        "label string, centroids binary, lengths array<double>, cosines array<double>"
    )
    fitted_rows = sorted(by_language.applyInArrow(fit_language, schema).collect())
    centroids = [
        np.frombuffer(row.centroids, np.float32).reshape(N_BUCKETS, -1)
        for row in fitted_rows
    ]
    return LanguageModel(
        idf=idf,
        centroids=np.hstack([np.empty((N_BUCKETS, 0), np.float32), *centroids]),
        labels=tuple(
            row.label
            for row, lang_centroids in zip(fitted_rows, centroids)
            for _ in lang_centroids.T
        ),
        usual={row.label: (row.lengths, row.cosines) for row in fitted_rows},
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and ``rejected``, based only on each row's full text.

    A text is rejected if its score falls below the baseline for its language and length by more than the fraction
    ``tolerance``; the nearest language is still reported. Ties go to the first language by name. Null texts, texts
    without letters, and all texts under a model with no languages are labelled ``und``, score 0 and are rejected.
    All rows are kept, including duplicates. Other columns pass through, and existing columns with these three names
    are overwritten.
    """
    broadcast_model = share(docs.sparkSession.sparkContext, model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.predict(ngrams, tolerance)
                for ngrams in count_ngrams(texts)
            ],
            _PREDICTION,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    predict_udf = predict.asNondeterministic()
    predictions_df = wrap_rows(docs, found=predict_udf(F.col(text_col).cast("string")))
    return unwrap_rows(
        predictions_df, **{name: F.col("found")[name] for name in _PREDICTION.names}
    )


def count_ngrams(texts: pa.Array) -> Iterator[NgramCounts]:
    """Yield the hashed n-gram counts of each lowercased text, collapsing each run of non-letters to one separator."""
    is_letter = np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))
    for text in texts:
        code_points = np.frombuffer(
            f" {text.as_py() or ''} ".lower().encode("utf-32-le"), "<u4"
        )
        letter_mask = is_letter.take(code_points)
        symbols = (code_points * letter_mask)[
            letter_mask | np.concatenate([[True], letter_mask[:-1]])
        ]
        if len(symbols) <= _PIECE_CHARS:
            buckets, counts = np.unique(_hash_ngrams(symbols, 0), return_counts=True)
        else:
            chunks = (
                _hash_ngrams(symbols, start)
                for start in range(0, len(symbols), _PIECE_CHARS)
            )
            totals = sum(np.bincount(chunk, minlength=N_BUCKETS) for chunk in chunks)
            buckets = np.flatnonzero(totals)
            counts = totals[totals > 0]
        yield NgramCounts(
            buckets.astype(np.uint16),
            counts.astype(np.float32),
            int(np.count_nonzero(letter_mask)),
        )


def _hash_ngrams(symbols: np.ndarray, start: int) -> np.ndarray:
    """Return the hash buckets of the n-grams of two or more symbols that begin in the chunk at ``start``."""
    chunk = symbols[start : start + _PIECE_CHARS + LONGEST_GRAM - 1]
    hashes = [(chunk + 1) * _MIXER]
    for offset in range(1, LONGEST_GRAM):
        hashes.append((hashes[-1][:-1] ^ chunk[offset:]) * _MIXER)
    return np.concatenate(
        [ngram_hashes[:_PIECE_CHARS] for ngram_hashes in hashes[1:]]
    ) >> (32 - BUCKET_BITS)


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed IDF from per-partition counts. An extra bucket holds the total document count."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_freqs[N_BUCKETS] += len(batch)
            for ngrams in count_ngrams(batch["text"]):
                doc_freqs[ngrams.buckets.astype(np.intp)] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "n_texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_document_frequencies, "bucket long, n_texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(N_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language, downsampling large languages before any shuffle.

    Duplicate texts have the same sampling hash, so ``distinct_counts`` must count distinct texts rather than rows.
    """
    fractions = F.create_map(
        *(
            F.lit(entry)
            for label, count in distinct_counts.items()
            for entry in (label, 1.5 * limit / count)
        )
    )
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    sampled_df = hashed_df.filter(
        F.col("draw") <= fractions.cast("map<string, double>")[F.col("label")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return sampled_df.withColumn("place", row_number).filter(F.col("place") <= limit)


def _fit_language(texts: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    ngram_counts = list(count_ngrams(texts["text"]))
    centroids, similarities = _spherical_k_means(
        [(ngrams.buckets, ngrams.weights(idf)) for ngrams in ngram_counts], n_centroids
    )
    sqrt_lengths = np.sqrt([ngrams.n_letters for ngrams in ngram_counts])
    # Bin texts by length. Each text contributes to its own centroid, so a small bin would overestimate similarity.
    length_bins = np.array_split(
        np.argsort(sqrt_lengths, kind="stable"), max(len(ngram_counts) // 50, 1)
    )
    return pa.table(
        {
            "label": texts["label"][:1],
            "centroids": [centroids.tobytes()],
            "lengths": [
                [
                    0.0,
                    *(
                        float(np.median(sqrt_lengths[indices]))
                        for indices in length_bins
                    ),
                ]
            ],
            "cosines": [
                [
                    0.0,
                    *(
                        float(np.median(similarities[indices]))
                        for indices in length_bins
                    ),
                ]
            ],
        }
    )


def _spherical_k_means(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]], n_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors. Return unit centroids as columns, and each vector's highest cosine similarity."""
    assignments = np.arange(len(vectors)) % n_centroids
    for _ in range(CLUSTERING_ROUNDS):
        nonempty_clusters, assignments = np.unique(assignments, return_inverse=True)
        sums = np.zeros((len(nonempty_clusters), N_BUCKETS), np.float32)
        for cluster_id, (buckets, weights) in zip(assignments, vectors):
            sums[cluster_id][buckets] += weights
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        similarities = np.array(
            [weights @ centroids.take(buckets, axis=0) for buckets, weights in vectors]
        )
        if np.array_equal(similarities.argmax(axis=1), assignments):
            break
        assignments = similarities.argmax(axis=1)
    return centroids, similarities.max(axis=1)
