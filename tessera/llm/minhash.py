"""Near-duplicate documents by their word shingles: MinHash finds candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import stored
from ..sources.tables import read_table
from .simhash import shingle_hashes

SHINGLE_WORDS = 5
LEAST_PERCENT = 85

# 32 bands of 6 values: two sets that share 85 % miss each other in all bands once in four million times.
BANDS, BAND_VALUES = 32, 6
BINS = BANDS * BAND_VALUES

# Texts of one bucket, and shingles of likely duplicates, in a block; larger groups are compared two blocks at a time.
BUCKET_TEXTS = 4096
BLOCK_SHINGLES = 1 << 20

# Each bin's first hash; where an empty bin looks for a filled one; and what makes a borrowed value differ from bin to bin.
_BIN_STARTS = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_DRAW = np.random.default_rng(11)
_DETOURS = np.array([_DRAW.permutation(BINS) for _ in range(BINS)])
_MULTIPLIERS = _DRAW.integers(1, 1 << 63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(shingles: np.ndarray) -> bytes:
    """One byte for each bin, from the least of the sorted ``shingles`` that fall into it.

    All bins come from one pass over the hashes. An empty bin takes the value
    of the first filled one in an order of its own, so that every bin agrees
    between two sets as often as the sets are similar, short texts included.
    """
    starts = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.diff(starts, append=len(shingles)) > 0
    if not filled.all():
        starts = starts[_DETOURS[np.arange(BINS), filled[_DETOURS].argmax(axis=1)]]
    return (shingles[starts] * _MULTIPLIERS >> np.uint64(56)).astype(np.uint8).tobytes()


def least_agreement(percent: int) -> int:
    """Bins in which sets of this similarity agree, less five standard deviations."""
    share = percent / 100
    return int(BINS * share - 5 * (BINS * share * (1 - share)) ** 0.5)


def shingle_sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc, n, same, sketch)`` of every ``(doc, text)``: size, 128-bit hash and sketch of its shingle set, null if empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, found = [], [], []
            for text in batch.column("text"):
                shingles = np.unique(shingle_hashes(text.as_py(), shingle_words))
                sizes.append(len(shingles))
                same.append(xxhash.xxh128_digest(shingles.tobytes()) if len(shingles) else None)
                found.append(sketch(shingles) if len(shingles) else None)
            columns = [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "same", "sketch"])

    return docs.mapInArrow(run, "doc long, n long, same binary, sketch binary")


def meeting_blocks(rows: DataFrame, group: str, size: Column, limit: int) -> DataFrame:
    """The ``rows`` of each group with several ``doc``, in one or more ``cell``s where each pair of the group meets.

    A group whose ``size`` adds up to more than ``limit`` is cut into blocks,
    and every two blocks share a cell, so no task holds a whole large group.
    The rows of a cell follow one another.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.ceil(F.sum(size) / limit).alias("blocks")).where("rows > 1")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    cell = F.struct(F.col(group).alias("group"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    placed = rows.join(sizes.drop("rows"), group).withColumn("block", F.pmod(F.xxhash64("doc"), "blocks")).withColumn("other", F.explode(others))
    return placed.select(cell.alias("cell"), *rows.columns).repartition("cell").sortWithinPartitions("cell")


def sharing(shingles: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the ``others`` share ``percent`` of the union with ``shingles`` or more; all sets are sorted."""
    sizes = np.array([len(other) for other in others])
    every = np.concatenate(others)
    found = shingles[np.minimum(np.searchsorted(shingles, every), len(shingles) - 1)] == every
    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= percent * (len(shingles) + sizes - both)


def spanning_links(sketches: np.ndarray, sizes: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all texts of a cell which similar pairs connect; fewer links than texts.

    A text that has been reached is the centre of the next star: it is
    compared with the texts not reached yet. Sizes and sketches decide which
    pairs can be similar, and the ``sets``, if given, which are.
    """
    links, left = [], np.arange(len(sizes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = 100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at])
            near[near] = (sketches[left[near]] == sketches[at]).sum(axis=1) >= least_agreement(percent)
            if sets and near.any():
                near[near] = sharing(sets[at], [sets[i] for i in left[near]], percent)
            found, left = left[near], left[~near]
            links += [(at, other) for other in found]
            reached.extend(found)
    return links


def cell_links(cells: DataFrame, percent: int, full: bool) -> DataFrame:
    """``(a, b)`` links within each ``cell``; ``data`` holds the full shingle set of every ``doc``, or its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("cell", "doc", "n", "data"))))
        for _, texts in groupby(rows, lambda row: tuple(row[0].values())):
            _, docs, sizes, data = zip(*texts)
            sets = [np.frombuffer(shingles, np.uint64) for shingles in data] if full else None
            sketches = b"".join(map(sketch, sets) if sets else data)
            links = spanning_links(np.frombuffer(sketches, np.uint8).reshape(-1, BINS), np.array(sizes), percent, sets)
            ends = np.array(docs)[np.array(links, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return cells.select("cell", "doc", "n", "data").mapInArrow(run, "a long, b long")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc, component, n, data)`` of every ``(doc, component, text)``, with all shingles of the text in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(text.as_py(), shingle_words)) for text in batch.column("text")]
            columns = [*batch.select(["doc", "component"]).columns, pa.array(map(len, sets), pa.int64()), pa.array((s.tobytes() for s in sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "component", "n", "data"])

    return docs.select("doc", "component", "text").mapInArrow(run, "doc long, component long, n long, data binary")


def shingle_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents whose shingle sets share ``percent`` of their union or more are
    linked, and ``component_id`` is the least ``doc_id`` that can be reached
    over links. Texts with equal sets count as one text. The others meet in
    the buckets of their sketches, where star-shaped links join those that
    could be similar, one link a text. What these links connect is compared
    once more in the same way, now on the full sets.

    Texts without words (null, empty, only spaces) have no shingles and stay
    alone; texts with fewer words than a shingle have one. Rows without a
    ``doc_id`` get the component of documents with the same set, or null. Rows
    that share a ``doc_id`` count as one document. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    sketches = stored(shingle_sketches(texts, shingle_words), "sketches")
    distinct = sketches.where("same IS NOT NULL AND doc IS NOT NULL").groupBy("same")
    sets = stored(distinct.agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "shingle_sets")
    bands = F.array(*[F.xxhash64(F.lit(band), F.substring("sketch", BAND_VALUES * band + 1, BAND_VALUES)) for band in range(BANDS)])
    keyed = sets.select("doc", F.explode(bands).alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("key")
    members = stored(keyed.join(shared, "key"), "buckets").join(sets.select("doc", "n", F.col("sketch").alias("data")), "doc")
    likely = components(cell_links(meeting_blocks(members, "key", F.lit(1), BUCKET_TEXTS), percent, full=False), "a", "b")
    full = stored(shingle_sets(texts.join(likely, texts.doc == likely.node), shingle_words), "shingles")
    groups = components(cell_links(meeting_blocks(full, "component", F.col("n"), BLOCK_SHINGLES), percent, full=True), "a", "b")
    named = sets.join(groups, sets.doc == groups.node, "left").select("same", F.coalesce("component", "doc").alias("component"))
    return sketches.join(named, "same", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def shingle_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of the shingle set and near-duplicate group of every document; the first of each group is kept."""
    groups = shingle_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
