"""Probability of texts under a model that mixes the bit predictions of several contexts.

A text is a sequence of words and an end. Each word is spelled bit by bit,
closed by a space; every bit is predicted from how often it followed the last
letters of the word, and the whole word so far, in the training texts. As a
word's probability depends on nothing outside it, it is computed once for each
distinct word of the corpus, and texts add up those of their words.

The counts of all contexts stay in Spark, however many there are. The distinct
words are dealt into blocks in alphabetical order, and each block gets the
counts of the contexts that its words have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_words import BYTE_VALUES, SLICE_BYTES, STEP, STEP_BACK, find_words, mixed, powers, slices, text_bytes, word_texts
from ..session import stored

END = b"\n"
END_KEY = 10

# Numbers of letters before a bit that predict it; the whole word so far is one more context.
LETTERS = (2, 3, 5)
CONTEXTS = len(LETTERS) + 1
# Words that get their context counts at once, as a power of two.
BLOCK_BITS = 13
# Rows of context counts added up at once, about.
ROWS_AT_ONCE = 1 << 17
# Frequent words whose values every task has at hand; the others are joined.
MOST_WORDS = 1 << 18

# The mixing weights depend on how often the two longest contexts have been seen, at these levels.
LEVELS = np.array([1, 2, 4, 8, 32, 512])
GATES = (len(LEVELS) + 1) ** 2
# Steps of a mixed chance, each of which gets the chance that it had in truth.
REFINED = 64
# Added to the counts of either bit.
PRIOR = 0.2
# The mixing weight that every context starts with, how firmly, and the Newton steps from there.
FIRST_WEIGHT = 0.3
FIRMNESS = 50.0
STEPS = 4


class Model(NamedTuple):
    """Mixing weights by gate, and refined chances by gate and mixed chance."""

    weights: np.ndarray
    refined: np.ndarray


class Spelling(NamedTuple):
    """The letters of some words, closing spaces included.

    Beginnings that a word shares with the one before it appear once, so
    sorted words take few letters. ``contexts`` has a row for each kind of
    context; ``places`` are the letters of all words in turn, from ``starts``.
    """

    contexts: np.ndarray
    letters: np.ndarray
    places: np.ndarray
    starts: np.ndarray

    def codes(self) -> np.ndarray:
        """Each context with the letter that follows it in its last eight bits."""
        return self.contexts | self.letters

    def mass(self, times: np.ndarray) -> np.ndarray:
        """How often each letter is written if each word is written ``times``."""
        sizes = np.diff(np.append(self.starts, len(self.places)))
        return np.bincount(self.places, np.repeat(times, sizes), len(self.letters))


def spell(words: pa.Array) -> Spelling:
    data, offsets = text_bytes(words)
    starts = offsets[:-1] + np.arange(len(words))
    sizes = np.diff(offsets) + 1
    owner = np.repeat(np.arange(len(words)), sizes)
    letters = np.full(len(owner), 32, np.uint8)
    inner = np.ones(len(owner), bool)
    inner[starts + sizes - 1] = False
    letters[inner] = data
    place = np.arange(len(owner)) - starts[owner]

    above = np.where((owner > 0) & (place < sizes[owner - 1]), starts[owner - 1] + place, -1)
    differs = np.cumsum((above < 0) | (letters[above] != letters))
    new = differs > np.append(0, differs)[starts][owner]
    same_as = np.where(new, np.arange(len(owner)), above)
    while not new[same_as].all():
        same_as = same_as[same_as]
    kept = np.flatnonzero(new)

    contexts = np.zeros((CONTEXTS, len(kept)), np.uint64)
    last = np.zeros(len(kept), np.uint64)
    for back in range(1, max(LETTERS) + 1):
        last |= np.where(place[kept] >= back, letters[np.maximum(kept - back, 0)], 0).astype(np.uint64) << np.uint64(8 * (back - 1))
        if back in LETTERS:
            contexts[LETTERS.index(back)] = last << np.uint64(3) | np.uint64(back)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[letters] * powers(STEP, len(letters)), dtype=np.uint64))
    begin = starts[owner[kept]]
    contexts[-1] = (sums[kept] - sums[begin]) * powers(STEP_BACK, len(letters))[begin]
    return Spelling(mixed(contexts) & ~np.uint64(255), letters[kept], (np.cumsum(new) - 1)[same_as], starts)


def followers(codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each code's context was followed by any letter, and by letters with the same first one to eight bits.

    Equal contexts must stand side by side, with their letters in order.
    """
    seen = np.zeros((len(codes), 9), np.int64)
    for bits in range(9):
        nodes = codes >> np.uint64(8 - bits)
        starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        seen[:, bits] = np.repeat(np.add.reduceat(n, starts), np.diff(np.append(starts, len(codes))))
    return seen


def packed(counts: np.ndarray) -> pa.Array:
    """Each row of a table of counts as one binary value."""
    width = counts[:1].nbytes or 1
    offsets = np.arange(len(counts) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(counts))])


def unpacked(values: pa.Array, *shape: int) -> np.ndarray:
    return text_bytes(values)[0].view(np.int64).reshape(len(values), *shape)


def whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``code``, dealt anew so that no context is split."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= ROWS_AT_ONCE:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            contexts = rows["code"].to_numpy().view(np.uint64) >> np.uint64(8)
            end = len(rows) - int(np.argmax(contexts[::-1] != contexts[-1])) if contexts[0] != contexts[-1] else 0
            if end:
                yield rows.slice(0, end)
            waiting = rows.slice(end).to_batches()
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def context_counts(words: DataFrame) -> DataFrame:
    """``(block, code, seen)``: the ``followers`` of every context and letter in a block's words, if training texts have the context."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).unique():
                part = batch.filter(pc.equal(batch.column(0), block))
                spelling = spell(part.column(1))
                codes, at = np.unique(spelling.codes(), return_inverse=True)
                times = np.bincount(at.ravel(), np.tile(spelling.mass(part.column(2).to_numpy()), CONTEXTS), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), block.as_py())), pa.array(codes.view(np.int64)), pa.array(times)], ["block", "code", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_contexts(batches):
            seen = followers(rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy())
            known = np.flatnonzero(seen[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(rows["block"].to_numpy()[known]), pa.array(rows["code"].to_numpy()[known]), packed(seen[known])], ["block", "code", "seen"])

    rows = words.select("block", "word", "n").mapInArrow(spelled, "block long, code long, n long")
    by_context = rows.repartition(F.shiftrightunsigned("code", 8)).sortWithinPartitions("code")
    return by_context.mapInArrow(counted, "block long, code long, seen binary")


def seen_before(spelling: Spelling, counts: pa.Table) -> np.ndarray:
    """The ``followers`` of each context and letter of a spelling; zeros for contexts that aren't in ``counts``."""
    wanted = spelling.codes()
    if not len(counts):
        return np.zeros((*wanted.shape, 9), np.int64)
    codes = counts["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    at = order[np.minimum(np.searchsorted(codes, wanted, sorter=order), len(codes) - 1)]
    seen = np.concatenate([unpacked(part, 9) for part in counts["seen"].chunks])
    return seen[at] * (codes[at] == wanted)[..., None]


def letter_counts(words: DataFrame) -> DataFrame:
    """``(block, place, letter, mass, seen)``: each letter of a block's spelling, how often it is written, and its ``followers`` in every context."""

    def looked_up(words: pa.Table, counts: pa.Table) -> pa.Table:
        words = words.sort_by("word")
        spelling = spell(words["word"].combine_chunks()) if len(words) else Spelling(np.zeros((CONTEXTS, 0), np.uint64), *np.zeros((3, 0), np.uint8))
        n = len(spelling.letters)
        mass = spelling.mass(words["n"].to_numpy()) if n else np.zeros(0)
        seen = packed(seen_before(spelling, counts).transpose(1, 0, 2).reshape(n, CONTEXTS * 9))
        block = np.full(n, words["block"][0].as_py() if n else 0)
        return pa.table({"block": block, "place": np.arange(n, dtype=np.int32), "letter": spelling.letters.astype(np.int32), "mass": mass.astype(float), "seen": seen})

    pairs = words.select("block", "word", "n").groupBy("block").cogroup(context_counts(words).groupBy("block"))
    return pairs.applyInArrow(looked_up, "block long, place int, letter int, mass double, seen binary")


def bit_inputs(seen: np.ndarray, letters: np.ndarray, bit: int, leave_out: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log odds that each context gives to a one at place ``bit`` of the letters, the gate, and the bit itself.

    ``leave_out`` takes the predicted occurrence itself out of the counts.
    """
    one = letters >> (7 - bit) & 1
    same, other = seen[..., bit + 1], seen[..., bit] - seen[..., bit + 1]
    if leave_out:
        same = np.maximum(same - 1, 0)
    level = [np.searchsorted(LEVELS, same[k] + other[k], "right") for k in (-2, -1)]
    odds = np.log(((same + PRIOR) / (other + PRIOR)).astype(np.float32))
    return np.where(one, odds, -odds), level[0] * (len(LEVELS) + 1) + level[1], one.astype(np.float32)


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


def mixed_odds(weights: np.ndarray, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.clip(sum(x * w[gate] for x, w in zip(inputs, weights.T.astype(np.float32))), -15.9, 15.9)


def refined_place(odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return gate * REFINED + ((odds + 16) * (REFINED / 32)).astype(np.int64)


def mixing_sums(weights: np.ndarray, letters: np.ndarray, seen: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What some letters, each written ``mass`` times, say about the mixing weights and refined chances.

    Returns curvature and slope of their log probability at ``weights``, and
    the ones and all bits for each refined chance; all add up over letters.
    """
    curves, slopes, hits = np.zeros((GATES, CONTEXTS, CONTEXTS)), np.zeros((GATES, CONTEXTS)), np.zeros((2, GATES * REFINED))
    for bit in range(8):
        inputs, gate, ones = bit_inputs(seen, letters, bit, True)
        odds = mixed_odds(weights, inputs, gate)
        p = chance(odds)
        place = refined_place(odds, gate)
        hits += [np.bincount(place, mass * ones, GATES * REFINED), np.bincount(place, mass, GATES * REFINED)]
        order = np.argsort(gate, kind="stable")
        inputs, bend, slope = inputs[:, order], (mass * p * (1 - p))[order], (mass * (ones - p))[order]
        ends = np.searchsorted(gate[order], np.arange(GATES + 1))
        for g in np.unique(gate):
            part = slice(ends[g], ends[g + 1])
            curves[g] += (inputs[:, part] * bend[part]) @ inputs[:, part].T
            slopes[g] += inputs[:, part] @ slope[part]
    return curves, slopes, hits


def letter_log10(model: Model, letters: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The log10 probability of each letter, from all its bits."""
    cost = np.zeros(len(letters))
    for bit in range(8):
        inputs, gate, ones = bit_inputs(seen, letters, bit, False)
        odds = mixed_odds(model.weights, inputs, gate)
        p = (chance(odds) + model.refined[refined_place(odds, gate)]) / 2
        cost += np.log10(np.where(ones, p, 1 - p))
    return cost


def count_words(docs: DataFrame) -> DataFrame:
    """``(key, word, n, uses)``: how often each distinct word and the end occur in training texts, and in all texts.

    ``key`` is a 64-bit hash of the word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, training = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            for first, last in slices(texts, 4 * SLICE_BYTES):
                words = find_words(texts[first:last])
                keys, place, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                n = np.bincount(word, training[first:last][words.rows], len(keys)).astype(np.int64)
                columns = [pa.array(keys.view(np.int64)), word_texts(words, place), pa.array(n), pa.array(np.bincount(word, minlength=len(keys)))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n", "uses"])
            ends = [[END_KEY], [END], [int(training.sum())], [len(batch)]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in ends], ["key", "word", "n", "uses"])

    rows = docs.select("text", "training").mapInArrow(run, "key long, word binary, n long, uses long")
    return rows.groupBy("key", "word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def most_frequent(rows: DataFrame, count: str, at_most: int) -> DataFrame:
    """The rows whose count reaches the least value that at most ``at_most`` rows reach."""
    falling = Window.orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, 0)
    least = (
        rows.groupBy(count).agg(F.count(F.lit(1)).alias("rows")).withColumn("upto", F.sum("rows").over(falling))
        .where(F.col("upto") <= at_most).agg(F.min(count)).first()[0]
    )
    return rows.where(F.col(count) >= least) if least is not None else rows.limit(0)


def letter_columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The letters of a batch, and their counts with a row for each context."""
    return batch.column("letter").to_numpy().astype(np.uint8), unpacked(batch.column("seen"), CONTEXTS, 9).transpose(1, 0, 2)


def fit_model(letters: DataFrame) -> Model:
    """Mixing weights and refined chances, learnt from the letters of training texts.

    Newton's method finds the weights that suit all letters best. Tasks add up
    what each step needs, so the result doesn't depend on how rows are dealt.
    """
    shapes = ((GATES, CONTEXTS, CONTEXTS), (GATES, CONTEXTS), (2, GATES * REFINED))
    size = sum(map(np.prod, shapes))
    written = letters.where("mass > 0").select("letter", "mass", "seen")

    def sums_at(weights: np.ndarray) -> list[np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                sums += np.concatenate([part.ravel() for part in mixing_sums(weights, *letter_columns(batch), batch.column("mass").to_numpy())])
            yield pa.RecordBatch.from_arrays([pa.array([sums])], ["sums"])

        parts = written.mapInArrow(add_up, "sums array<double>").toArrow()["sums"].chunks
        sums = sum((part.flatten().to_numpy().reshape(-1, size).sum(axis=0) for part in parts), np.zeros(size))
        return [part.reshape(shape) for part, shape in zip(np.split(sums, np.cumsum([np.prod(shape) for shape in shapes])[:-1]), shapes)]

    weights = np.full((GATES, CONTEXTS), FIRST_WEIGHT)
    for _ in range(STEPS):
        curves, slopes, _ = sums_at(weights)
        pull = slopes + FIRMNESS * (FIRST_WEIGHT - weights)
        weights = weights + np.linalg.solve(curves + FIRMNESS * np.eye(CONTEXTS), pull[..., None])[..., 0]
    ones, total = sums_at(weights)[2]
    middle = chance(np.tile((np.arange(REFINED) + 0.5) * (32 / REFINED) - 16, GATES))
    return Model(weights, (ones + 4 * middle) / (total + 4))


def score_words(words: DataFrame) -> DataFrame:
    """``(key, word, n, uses, score)``: the log10 probability of distinct words, learnt from those with a training count ``n``."""
    ordered = words.select("key", "word", "n", "uses").repartitionByRange("word").sortWithinPartitions("word")
    blocks = stored(ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "word_blocks")
    letters = stored(letter_counts(blocks), "letter_counts")
    model = words.sparkSession.sparkContext.broadcast(fit_model(letters))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("place"), pa.array(letter_log10(model.value, *letter_columns(batch)))], ["block", "place", "cost"])

    def add_up(words: pa.Table, costs: pa.Table) -> pa.Table:
        words, scores = words.sort_by("word"), np.zeros(0)
        if len(words):
            spelling, by_place = spell(words["word"].combine_chunks()), np.zeros(len(costs))
            by_place[costs["place"].to_numpy()] = costs["cost"].to_numpy()
            scores = np.add.reduceat(by_place[spelling.places], spelling.starts)
        return words.drop_columns("block").append_column("score", pa.array(scores))

    costs = letters.select("block", "place", "letter", "seen").mapInArrow(cost, "block long, place int, cost double")
    return blocks.groupBy("block").cogroup(costs.groupBy("block")).applyInArrow(add_up, "key long, word binary, n long, uses long, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """The probability of every text, learnt from those whose ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and the end),
    ``n_known`` (of them in training texts), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word frequencies), ``score`` (log10
    probability under the mixed contexts) and ``bits_per_byte``, the same as
    code length for each byte of the text and its end. Words are lower-cased (A-Z). Null
    and empty texts are just an end. Repeated rows each get their result.
    """
    spark = docs.sparkSession
    counted = stored(count_words(docs), "word_counts")
    total, distinct = counted.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    base = F.log10(F.col("n") + 1) - F.log10(F.lit(float((total or 0) + distinct + 1)))
    words = stored(
        score_words(counted).select("key", "score", base.alias("base"), (F.col("n") > 0).cast("long").alias("known"), "uses"),
        "word_scores",
    )
    frequent = most_frequent(words, "uses", MOST_WORDS).select("key", "score", "base", "known").toArrow().sort_by("key")
    at_hand = spark.sparkContext.broadcast([frequent.column(c).to_numpy() for c in ("key", "score", "base", "known")])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *values = at_hand.value
        for batch in batches:
            for first, last in slices(batch.column("text")):
                found = find_words(batch.column("text")[first:last])
                rows = np.concatenate((found.rows, np.arange(last - first)))
                unique, word = np.unique(np.concatenate((found.hashes.view(np.int64), np.full(last - first, END_KEY))), return_inverse=True)
                at = np.minimum(np.searchsorted(keys, unique), max(len(keys) - 1, 0))
                known = keys[at] == unique if len(keys) else np.zeros(len(unique), bool)
                sums = [np.bincount(rows, np.where(known, v[at], 0)[word] if len(keys) else None, last - first) * bool(len(keys)) for v in values]
                rare = np.flatnonzero(~known[word])
                rare = rare[np.argsort(rows[rare], kind="stable")]
                ends = np.searchsorted(rows[rare], np.arange(last - first + 1)).astype(np.int32)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("training"), part.column("n_bytes"), pa.array(np.bincount(rows, minlength=last - first)), *map(pa.array, sums), pa.ListArray.from_arrays(ends, pa.array(unique[word[rare]]))],
                    ["row", "doc_id", "training", "n_bytes", "n_tokens", "score", "base", "known", "rare"],
                )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "training", "text", n_bytes.alias("n_bytes"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    partly = stored(
        rows.mapInArrow(add_up, f"row long, doc_id {id_type}, training boolean, n_bytes int, n_tokens long, score double, base double, known double, rare array<long>"), "text_scores"
    )
    rest = (
        partly.select("row", F.explode("rare").alias("key")).join(words, "key")
        .groupBy("row").agg(*[F.sum(c).alias(f"{c}_rest") for c in ("score", "base", "known")])
    )
    whole = lambda c: F.col(c) + F.coalesce(f"{c}_rest", F.lit(0))
    return partly.join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", whole("known").cast("long").alias("n_known"), F.lit(total or 0).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"), whole("score").alias("score"),
        (-whole("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a context-mixing model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, sf_dir, "documents").select("doc_id", (~held_out).alias("training"), "text")
    scores = score_texts(docs)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *[c for c in scores.columns if c not in ("doc_id", "training")])
