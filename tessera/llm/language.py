"""The language of texts, from known words first and from ever shorter character n-grams of unknown words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table
from .byte_words import BYTE_VALUES, STEP, STEP_BACK, Words, byte_table, find_words, mixed, powers, slices

# Documents of each language that the word lists are learnt from, about; all documents if there are fewer.
DOCUMENTS_PER_LANGUAGE = 2000
# Most frequent words and n-grams that the model keeps of each language.
ENTRIES_PER_LANGUAGE = 1 << 16
LONGEST_GRAM = 5
# Languages of single words that are added up at once, about.
ENTRIES_AT_ONCE = 1 << 20
UNKNOWN = "und"

LETTER_WORDS = byte_table(bytes(b for b in range(0x80) if not chr(b).isalpha()))


class Model(NamedTuple):
    """How much words and n-grams speak for each language.

    ``keys`` are their sorted hashes, ``lengths`` their characters (0 for whole
    words). The languages that have key ``i`` are those of the entries from
    ``starts[i]`` to ``starts[i + 1]``; ``gains`` are their log frequencies
    beside those of a language without it. The latter are in ``without``, with
    a row for each length, so memory grows with the entries and not with
    keys times languages.
    """

    languages: list[str]
    keys: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    gains: np.ndarray
    without: np.ndarray


def gram_hashes(words: Words, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``length``-character n-grams of the ``chosen`` words, and the place of each one's word in ``chosen``."""
    letters = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    first = np.searchsorted(letters, words.starts[chosen])
    grams = np.maximum(np.searchsorted(letters, words.ends[chosen]) - first - length + 1, 0)
    owner = np.repeat(np.arange(len(chosen)), grams)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams) + first[owner]
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[words.data] * powers(STEP, len(words.data)), dtype=np.uint64))
    begin, end = letters[at], letters[at + length]
    return mixed((sums[end] - sums[begin]) * powers(STEP_BACK, len(words.data) + 1)[begin] + np.uint64(length)), owner


def unit_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length (0 for whole words) and count of every word and n-gram of some texts."""
    words = find_words(texts, LETTER_WORDS)
    _, place, times = np.unique(words.hashes, return_index=True, return_counts=True)
    parts = [(words.hashes[place], np.zeros(len(place), np.int64), times)]
    for length in range(1, LONGEST_GRAM + 1):
        grams, owner = gram_hashes(words, place, length)
        keys, at = np.unique(grams, return_inverse=True)
        parts.append((keys, np.full(len(keys), length), np.bincount(at, times[owner], len(keys)).astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*parts))


def fit_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, entries: int = ENTRIES_PER_LANGUAGE) -> Model:
    """Word and n-gram frequencies of each ``lang``, from about ``per_language`` documents with text.

    Each language starts from the frequencies in all languages, as if it had
    been seen with as many of those as the largest vocabulary has units. So a
    language with little text has hardly an opinion of its own. There may be
    any number of languages; the model has room for the ``entries`` most
    frequent units of each one, however many others there are.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # One row a language, so far smaller than the model that every task gets.
    share = F.broadcast(known.groupBy("lang").agg((per_language / F.count(F.lit(1))).alias("share")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.select("doc_id", "lang", "text").join(share, "lang").where(F.coalesce(draw, F.lit(0)) < F.col("share")).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                texts = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for first, last in slices(texts):
                    keys, lengths, counts = unit_counts(texts[first:last])
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(lengths), pa.array(counts)], ["lang", "key", "length", "n"])

    counted = sample.mapInArrow(run, "lang string, key long, length long, n long").groupBy("key", "length", "lang").agg(F.sum("n").alias("n"))
    units = stored(counted, "language_units")
    sizes = units.groupBy("lang", "length").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).collect()
    languages = sorted({r.lang for r in sizes})
    totals, vocabulary = np.zeros((LONGEST_GRAM + 1, len(languages))), np.zeros((LONGEST_GRAM + 1, 1))
    for r in sizes:
        totals[r.length, languages.index(r.lang)] = r.total
        vocabulary[r.length] = max(vocabulary[r.length, 0], r.distinct)

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "length", "key")
    frequent = units.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= entries).select("key", "length").distinct()
    kept = units.join(frequent, ["key", "length"], "left_semi").select("key", "length", "lang", "n").toArrow()
    column = pc.index_in(kept["lang"], pa.array(languages, pa.string())).to_numpy()
    keys, row = np.unique(kept["key"].to_numpy().view(np.uint64), return_inverse=True)
    lengths, n = np.zeros(len(keys), np.int8), kept["n"].to_numpy()
    lengths[row] = kept["length"].to_numpy()
    order = np.argsort(row, kind="stable")
    starts = np.searchsorted(row[order], np.arange(len(keys) + 1))
    anywhere = np.bincount(row, n, len(keys)) / totals.sum(axis=1)[lengths]
    gains = np.log1p(n / (vocabulary[lengths, 0] * anywhere)[row])
    without = -np.log(np.maximum(totals + vocabulary, 1))
    return Model(languages, keys, lengths, starts, column[order].astype(np.int32), gains[order].astype(np.float32), without)


def look_up(model: Model, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the model, or -1."""
    at = np.minimum(np.searchsorted(model.keys, hashes), max(len(model.keys) - 1, 0))
    return np.where(model.keys[at] == hashes, at, -1) if len(model.keys) else np.full(len(hashes), -1)


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some ranges in turn, each with the number of its range."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner]


def word_units(model: Model, words: Words, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the words at ``place`` are judged by: place of the word, place in the model, and weight.

    A known word stands for itself. An unknown one has the mean of its longest
    n-grams that are known; if not one is, it favours no language.
    """
    at = look_up(model, words.hashes[place])
    known, unknown = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
    parts = [(known, at[known], np.ones(len(known)))]
    for length in range(LONGEST_GRAM, 0, -1):
        if not len(unknown):
            break
        grams, owner = gram_hashes(words, place[unknown], length)
        at = look_up(model, grams)
        owner, at = owner[at >= 0], at[at >= 0]
        grams_known = np.bincount(owner, minlength=len(unknown))
        parts.append((unknown[owner], at, 1 / grams_known[owner]))
        unknown = unknown[grams_known == 0]
    return tuple(np.concatenate(column) for column in zip(*parts))


def log_frequencies(model: Model, words: Words, texts: int) -> np.ndarray:
    """Sum of the log frequencies of each text's words, one column a language; what all languages share is left out."""
    _, place, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    owner, unit, weight = word_units(model, words, place)
    order = np.argsort(owner, kind="stable")
    first = np.searchsorted(owner[order], np.arange(len(place) + 1))
    pairs, times = np.unique(words.rows * max(len(place), 1) + word, return_counts=True)
    text, word = np.divmod(pairs, max(len(place), 1))
    pair, part = spread(first[word], np.diff(first)[word])
    text, unit, amount = text[pair], unit[order][part], times[pair] * weight[order][part]

    kinds, languages = len(model.without), len(model.languages)
    sums = np.bincount(text * kinds + model.lengths[unit], amount, texts * kinds).reshape(texts, kinds) @ model.without
    sizes = np.diff(model.starts)[unit]
    blocks = (np.cumsum(sizes) - sizes) // ENTRIES_AT_ONCE
    for some in np.split(np.arange(len(unit)), np.flatnonzero(np.diff(blocks)) + 1):
        owner, entry = spread(model.starts[unit[some]], sizes[some])
        cell = text[some][owner] * languages + model.columns[entry]
        sums += np.bincount(cell, amount[some][owner] * model.gains[entry], texts * languages).reshape(texts, languages)
    return sums


def text_languages(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text as a place in the model's list, and its probability."""
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for first, last in slices(texts) if model.languages else ():
        sums = log_frequencies(model, find_words(texts[first:last], LETTER_WORDS), last - first)
        chances = np.exp(sums - sums.max(axis=1, keepdims=True))
        best[first:last] = sums.argmax(axis=1)
        score[first:last] = 1 / chances.sum(axis=1)
    return best, score


def detect_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document; ``und`` with score 0 for texts without a letter (null, empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = text_languages(batch.column(1), shared.value)
            named = pa.array(np.array([*shared.value.languages, UNKNOWN])[best], pa.string())
            spoken = batch.column(2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.if_else(spoken, named, UNKNOWN), pc.if_else(spoken, pa.array(score), 0.0)],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the languages stated for three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = detect_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
