"""Text quality learnt from labels: logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_words import SPACES, byte_table, find_words, mixed, slices

# Labelled documents that the model is fitted on at most, taken in the order of a hash of their ids.
SAMPLE_DOCUMENTS = 8000
HASH_BITS = 20
LEAST_SCORE = 0.3
EPOCHS = 10

CASED_WORDS = byte_table(SPACES, lower=False)
SIGNS = byte_table(SPACES + bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum()), lower=False)
SAME_WORD = np.uint64(0x51ED270B7F4A7C15)


def features(texts: pa.Array, hash_bits: int = HASH_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and value of every n-gram of some texts; the values of a text have length one.

    N-grams are single words, pairs of neighbours and runs of signs. A word
    that follows itself also counts as a pair of its own kind, whichever word
    it is. Values grow with the logarithm of the count.
    """
    words, signs = find_words(texts, CASED_WORDS), find_words(texts, SIGNS)
    neighbours = words.rows[1:] == words.rows[:-1]
    left, right = words.hashes[:-1][neighbours], words.hashes[1:][neighbours]
    pair_rows = words.rows[1:][neighbours]
    same = left == right
    grams = np.concatenate((words.hashes, mixed(left * np.uint64(3) + right), np.full(same.sum(), SAME_WORD), ~signs.hashes))
    rows = np.concatenate((words.rows, pair_rows, pair_rows[same], signs.rows)).astype(np.uint64)
    keys, counts = np.unique(rows << np.uint64(hash_bits) | grams >> np.uint64(64 - hash_bits), return_counts=True)
    rows = (keys >> np.uint64(hash_bits)).astype(np.int64)
    values = np.log1p(counts)
    values /= np.sqrt(np.bincount(rows, values**2, len(texts)))[rows]
    return rows, (keys & np.uint64((1 << hash_bits) - 1)).astype(np.int64), values


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    hash_bits: int = HASH_BITS,
    epochs: int = EPOCHS,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates, one example ``(indices, values, label)`` at a time.

    The last weight belongs to a constant feature.
    """
    lead, squares = np.zeros((1 << hash_bits) + 1), np.zeros((1 << hash_bits) + 1)

    def weights(at):
        z = lead[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(epochs):
        for indices, values, label in examples:
            at, x = np.append(indices, 1 << hash_bits), np.append(values, 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            lead[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * w
            squares[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def held_out(folds: int, fold: int):
    """Whether a document belongs to the part that nothing is learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Weights learnt from ``labels.quality`` of at most ``sample`` documents outside the held-out fifth.

    Labels without a value are left out; a document with several labels has
    the lowest. Without any labels all weights are zero, and every score 0.5.
    """
    chosen = (
        labels.where(~held_out(5, 0) & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                rows, indices, values = features(batch.column("text")[first:last])
                ends = pa.array(np.searchsorted(rows, np.arange(last - first + 1)).astype(np.int32))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()), part.column("quality").cast(pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(indices.astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(values.astype(np.float32))),
                    ],
                    ["doc_id", "quality", "indices", "values"],
                )

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.mapInArrow(run, "doc_id long, quality long, indices array<int>, values array<float>").toArrow()
    # Views into the table, in an order of their own: the features themselves are held once and never copied.
    rows = [(doc.as_py(), i.values.to_numpy(), v.values.to_numpy(), int(q.as_py() > 0)) for doc, q, i, v in zip(*found.columns)]
    rows.sort(key=lambda row: row[0])
    return fit_ftrl([rows[i][1:] for i in np.random.default_rng(5).permutation(len(rows))])


def quality_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """How likely each text is of good quality: the dot product of its features and the weights, from 0 to 1."""
    out = np.full(len(texts), float(weights[-1]))
    for first, last in slices(texts):
        rows, indices, values = features(texts[first:last])
        out[first:last] += np.bincount(rows, values * weights[indices], last - first)
    return 1 / (1 + np.exp(-out))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` of every document; texts without words (null, empty) get the score of a constant."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(quality_scores(batch.column(1), model.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents that score ``least`` or more under a model learnt from ``labels``, with all columns."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(quality_scores(texts, model.value) >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and the class it falls in."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))
    predicted = (F.col("score") >= LEAST_SCORE).cast("int")
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", predicted.alias("predicted"))
