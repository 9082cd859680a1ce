"""Phrases whose words occur together far more often than chance would have it, for each language."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import global_positions
from ..session import stored
from ..sources.tables import read_table
from .phrase_filters import PARTS, Phrases, filters, merged

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000

# Words coded together, phrase starts counted together, words whose phrases are merged in one task, and bytes split at once.
BLOCK_WORDS = 1 << 22
STRETCH_WORDS = 1 << 20
SHARD_WORDS = 1 << 21
PART_BYTES = 1 << 22

# Frequent words that are looked up at once; a table of them takes 64 MB.
WORDS_AT_ONCE = 1 << 22

# Bytes after which a batch of rows goes to Python. Blocks of text are large, and the usual batch would hold all those of a task.
BATCH_BYTES = 1 << 22
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bits that tell which pairs of words are frequent (16 MB), and how far apart the bits of neighbouring first words are.
PAIR_SLOTS = 1 << 27
PAIR_STEP = 1_640_531_527

# Ends a piece of text. UTF-8 never has this byte.
BREAK = b"\xff"
_TABLE = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b + 32 if 65 <= b <= 90 else b for b in range(256))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python gets its rows in batches of about ``BATCH_BYTES`` while this lasts; then the session's own setting is back."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def piece_words(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased (A-Z) words and a ``BREAK`` for each end of a piece, in lists of bounded size."""
    text = text.translate(_TABLE).replace(BREAK, b" \xff ")
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES)
        end = end if end >= 0 else len(text)
        yield text[at:end].split()
        at = end


def coded_blocks(docs: DataFrame) -> DataFrame:
    """``(lang, text)`` rows as blocks of one language: its different words, their counts, and all words by number.

    Number 0 is the end of a piece. Every text is coded whole and in one block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def new() -> tuple[defaultdict, array]:
            codes: defaultdict = defaultdict()
            codes.default_factory = codes.__len__
            return codes, array("i", [codes[BREAK]])

        def packed() -> pa.RecordBatch:
            rows = []
            for lang, (codes, tokens) in blocks.items():
                counts = np.bincount(np.frombuffer(tokens, np.int32), minlength=len(codes))
                rows.append({"lang": lang, "words": list(codes)[1:], "counts": counts[1:].tolist(), "tokens": tokens.tobytes()})
            blocks.clear()
            return pa.RecordBatch.from_pylist(rows, schema)

        schema = pa.schema({"lang": pa.string(), "words": pa.list_(pa.binary()), "counts": pa.list_(pa.int64()), "tokens": pa.binary()})
        blocks: defaultdict = defaultdict(new)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                codes, tokens = blocks[lang]
                before = len(tokens)
                for words in piece_words(text.as_py() or b""):
                    tokens.extend(map(codes.__getitem__, words))
                tokens.append(0)
                size += len(tokens) - before
                if size >= BLOCK_WORDS:
                    yield packed()
                    size = 0
        if blocks:
            yield packed()

    return docs.mapInArrow(run, "lang string, words array<binary>, counts array<long>, tokens binary")


def word_key(seed: int, lang: Column, word: Column) -> Column:
    """A negative number that stands for a word of a language."""
    return F.xxhash64(F.lit(seed), lang, word).bitwiseOR(F.lit(-(1 << 63)))


def clear_seed(words: DataFrame, frequent: DataFrame) -> int:
    """The first seed with which no word of ``words`` has the key of another word in ``frequent``."""
    total = frequent.count()
    for seed in count():
        key = word_key(seed, F.col("lang"), F.col("word")).alias("key")
        if words.select(key).join(frequent.select(key), "key").count() == total:
            return seed


def numbered_blocks(blocks: DataFrame, words: DataFrame, numbered: DataFrame) -> DataFrame:
    """``(tokens, numbers)`` of every block: the number of each of its different words, 0 for those not in ``numbered``.

    Blocks stay where they are and look their words up by key, in tables of
    bounded size, one after the other. ``words`` has all words of the blocks;
    keys are chosen so that none of them is taken for a numbered one.
    """
    seed, total = clear_seed(words, numbered), numbered.count()
    found = blocks.select("tokens", F.transform("words", lambda word: word_key(seed, F.col("lang"), word)).alias("numbers"))
    for first in range(0, max(1, total), WORDS_AT_ONCE):
        some = numbered.where(F.col("number").between(first + 1, first + WORDS_AT_ONCE))
        some = some.select(word_key(seed, F.col("lang"), F.col("word")).alias("key"), "number").toArrow().sort_by("key")
        # The zero at the end comes after all keys, so every search ends inside the table.
        table = blocks.sparkSession.sparkContext.broadcast(tuple(np.append(some.column(c).to_numpy(), 0) for c in ("key", "number")))
        last = first + WORDS_AT_ONCE >= total

        def look_up(batches: Iterator[pa.RecordBatch], table=table, last=last) -> Iterator[pa.RecordBatch]:
            keys, numbers = table.value
            for batch in batches:
                column, field = batch.column("numbers"), batch.schema.field("numbers")
                values = column.values.to_numpy().copy()
                unknown = np.flatnonzero(values < 0)
                wanted = values[unknown]
                at = np.searchsorted(keys, wanted)
                values[unknown] = np.where(keys[at] == wanted, numbers[at], 0 if last else wanted)
                yield batch.set_column(1, field, pa.ListArray.from_arrays(column.offsets, values).cast(field.type))

        found = stored(found.mapInArrow(look_up, found.schema), "numbered_words")
        table.destroy()
    return found


def pair_slot(left: np.ndarray | Column, right: np.ndarray | Column) -> np.ndarray | Column:
    """The bit that stands for a pair of word numbers; other pairs may share it."""
    return (left * PAIR_STEP + right) % PAIR_SLOTS


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all ``numbers`` in ``pairs``, built by the executors in parts."""
    slot = pair_slot(F.col("numbers")[0], F.col("numbers")[1]) + 1
    parts = pairs.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros(PAIR_SLOTS // 8, np.uint8)
    for part, bits in parts.collect():
        at = (part - 1) * len(bits)
        bitmap[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def count_phrases(numbers: np.ndarray, shortest: int, longest: int, pairs: np.ndarray | None = None) -> Iterator[Phrases]:
    """Phrases of ``shortest`` to ``longest`` words in ``numbers``; one result for each length and stretch.

    None reaches across a zero, nor across two words whose bit isn't set in ``pairs``.
    """
    for at in range(0, len(numbers), STRETCH_WORDS):
        run = np.append(numbers[at : at + STRETCH_WORDS + longest - 1], np.zeros(longest, numbers.dtype)).astype(np.int64)
        linked = (run[:-1] > 0) & (run[1:] > 0)
        if pairs is not None:
            slots = pair_slot(run[:-1], run[1:])
            linked &= (pairs[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
        starts = np.flatnonzero(linked[: min(STRETCH_WORDS, len(numbers) - at)])
        known, ranks = np.unique(run[starts], return_inverse=True)
        phrases = known[:, None]
        for length in range(2, longest + 1):
            whole = linked[starts + length - 2]
            starts, ranks = starts[whole], ranks[whole]
            keys, ranks, counts = np.unique(ranks << 32 | run[starts + length - 1], return_inverse=True, return_counts=True)
            phrases = np.column_stack([phrases[keys >> 32], keys & 0xFFFFFFFF])
            if len(keys) and length >= shortest:
                yield Phrases(phrases, counts)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, a)`` for every phrase of 1 to ``longest`` words that occurs ``least_count`` times, and ``(lang, n)``.

    A phrase can't be more frequent than its words, so only frequent words get
    a number and all others end a phrase. Every block of text looks up the
    numbers of its own words. Its phrases leave as quotient filters, one for
    each range of quotients, and each range is merged by a task of its own.
    Pairs are counted first. Longer phrases are counted only where all their
    pairs are frequent; a bitmap tells, and a pair that it wrongly takes for
    frequent costs time but changes no count.
    """
    blocks = stored(coded_blocks(docs), "coded_words")
    counted = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    words = stored(counted.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("a")), "word_counts")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    numbered = stored(global_positions(words.where(F.col("a") >= least_count), [F.desc("a"), F.col("lang"), F.col("word")], "number"), "word_numbers")
    word_bits = max(1, numbered.count().bit_length())
    total = words.agg(F.sum("a")).first()[0] or 0
    shard_bits = min(word_bits, (total // SHARD_WORDS).bit_length())

    def counted_phrases(shortest: int, longest: int, pairs: Broadcast | None = None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tokens, numbers in zip(batch.column("tokens"), batch.column("numbers")):
                    codes = np.frombuffer(tokens.as_buffer(), np.int32)
                    number = np.append(0, numbers.values.to_numpy()).astype(np.uint32)
                    for phrases in count_phrases(number[codes], shortest, longest, pairs and pairs.value):
                        # Numbers start from 1 here and from 0 in a filter.
                        found = filters(Phrases(phrases.words - 1, phrases.counts), word_bits, shard_bits)
                        rows = [{"shard": shard, "length": phrases.words.shape[1], **parts} for shard, parts in found]
                        yield pa.RecordBatch.from_pylist(rows, filter_schema)

        found = coded.mapInArrow(count, columns).groupBy("shard", "length").applyInArrow(merge, "numbers array<long>, a long")
        return stored(found, "phrase_counts")

    def merge(filters_of: pa.Table) -> pa.Table:
        shard, length = (filters_of.column(c)[0].as_py() for c in ("shard", "length"))
        phrases = merged(filters_of.select(PARTS).to_pylist(), shard, length, word_bits, shard_bits)
        often = phrases.counts >= least_count
        return pa.table({"numbers": pa.array(list(phrases.words[often] + 1), pa.list_(pa.int64())), "a": pa.array(phrases.counts[often], pa.int64())})

    filter_schema = pa.schema({"shard": pa.int64(), "length": pa.int64(), **{part: pa.binary() for part in PARTS}})
    coded = numbered_blocks(blocks, words, numbered)
    columns = ", ".join(["shard long", "length long", *[f"{part} binary" for part in PARTS]])
    counts = counted_phrases(2, 2)
    if longest > 2:
        frequent = blocks.sparkSession.sparkContext.broadcast(pair_bitmap(counts))
        counts = counts.unionByName(counted_phrases(3, longest, frequent))
    spelled = (
        counts.select("numbers", "a", F.posexplode("numbers").alias("place", "number"))
        .join(numbered.select("number", "lang", F.col("word").cast("string").alias("word")), "number")
        .groupBy("numbers", "a")
        .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("lang", F.col("words.word").alias("words"), "a")
    )
    return spelled.unionByName(numbered.select("lang", F.array(F.col("word").cast("string")).alias("words"), "a")), sizes


def rank_phrases(phrases: DataFrame, sizes: DataFrame, best: int = BEST, contained_percent: int = 100) -> DataFrame:
    """The ``best`` phrases of each language by how much more frequent they are than their parts suggest.

    Every way to cut a phrase in two is scored, and the lowest score counts. A
    phrase goes if a longer one holds it in ``contained_percent`` of its
    occurrences or more. Scores are whole numbers from exact arithmetic.
    """
    long = phrases.where(F.size("words") > 1)
    part = phrases.select("lang", F.col("words").alias("part"), F.col("a").alias("part_a"))
    cuts = long.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.size("words")).alias("rest")
    )
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in ("n", "l", "r")}
    scored = (
        cuts.join(part.select("lang", F.col("part").alias("first"), F.col("part_a").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("part").alias("rest"), F.col("part_a").alias("r")), ["lang", "rest"])
        .join(sizes, "lang")
        .withColumn("score", F.expr(f"CAST(1000 * a AS DECIMAL(19, 0)) * {wide['n']} DIV ({wide['l']} * {wide['r']})"))
        .groupBy("lang", "words", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")
    holders = (
        long.where(F.size("words") > 2)
        .select("lang", F.explode(inner).alias("words"), F.col("a").alias("held"))
        .groupBy("lang", "words")
        .agg(F.max("held").alias("held"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(holders, ["lang", "words"], "left")
        .where(F.col("held").isNull() | (100 * F.col("held") < contained_percent * F.col("a")))
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, best: int = BEST, contained_percent: int = 100) -> DataFrame:
    """Set phrases of the ``text`` of each ``lang`` in ``docs``, best first.

    Phrases don't reach across ``. , ; : ! ?`` or line ends. All occurrences
    count, repeated rows included. A null language is ``und``; null and empty
    texts have no words. Equal scores rank by count, then by phrase. Other
    columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    with small_batches(docs.sparkSession):
        phrases, sizes = frequent_phrases(texts, longest, least_count)
    return rank_phrases(stored(phrases, "phrases"), sizes, best, contained_percent)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best set phrases of each language in the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
