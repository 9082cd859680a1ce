"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..operators.components import components
from ..session import stored

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42

# Fingerprints of a bucket that are compared with one another at once; larger buckets are divided by further masks.
BUCKET_SIZE = 4096


def shingle_hashes(text: bytes | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``length`` words, lower-cased (A-Z); of all words if there are fewer."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    ends = list(accumulate([len(w) + 1 for w in words]))
    starts = [0, *ends]
    spans = zip(starts, ends[length - 1 :] or ends[-1:])
    hash_of = xxhash.xxh64_intdigest
    return np.array([hash_of(line[a : b - 1], HASH_SEED) for a, b in spans], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Sets a bit that more than half of the hashes have; zero if there are none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)``: the fingerprint of every document as a 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(shingle_hashes(x.as_py(), shingle_words)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """``2**(radius + 1) - 1`` masks over ``bits``: values that differ in at most ``radius`` bits agree under one.

    Each bit gets a code of ``radius + 1`` binary digits, and each mask is a
    non-zero vector that selects the bits whose code has an odd overlap with
    it. The codes of ``radius`` differing bits can't span the whole space, so
    some mask selects none of them.
    """
    vectors = range(1, 1 << (radius + 1))
    code = {bit: i % len(vectors) + 1 for i, bit in enumerate(bits)}
    return [sum(1 << bit for bit in bits if (code[bit] & v).bit_count() % 2) for v in vectors]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def spanning_links(prints: np.ndarray, docs: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all values reachable in steps of at most ``radius`` bits; fewer links than values."""
    links, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            found, left = left[near], left[~near]
            links += [(int(docs[at]), int(docs[other])) for other in found]
            reached.extend(found)
    return links


def near_links(prints: DataFrame, radius: int = MOST_BITS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints ``(doc, print)`` that connect all pairs within ``radius`` bits.

    Fingerprints meet in the buckets of each mask. Buckets of one are dropped
    before anything is gathered. A crowded bucket is divided by a second
    family of masks over the bits that the first mask left free; those fix so
    many bits that only some thousand different values remain possible.
    """
    bits = list(range(64))
    first = covering_masks(bits, radius)
    second = [[m | n for n in covering_masks([b for b in bits if not m >> b & 1], radius)] for m in first]
    masked = F.array(*[F.col("print").bitwiseAND(F.lit(signed(m)).cast("long")) for m in first])
    keyed = prints.select("doc", "print", F.posexplode(masked).alias("mask", "key"))
    shared = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    deeper = F.array(*[F.array(*[F.lit(signed(m)).cast("long") for m in ms]) for ms in second])
    parts = F.when(F.col("n") <= bucket_size, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.get(deeper, F.col("mask")), lambda m: F.col("print").bitwiseAND(m))
    )
    buckets = (
        keyed.join(shared, ["mask", "key"])
        .select("mask", "key", F.posexplode(parts).alias("part", "part_key"), "print", "doc")
        .groupBy("mask", "key", "part", "part_key")
        .agg(F.collect_list("print").alias("prints"), F.collect_list("doc").alias("docs"))
        .where(F.size("prints") > 1)
        .select("prints", "docs")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link
                for values, docs in zip(batch.column(0), batch.column(1))
                for link in spanning_links(values.values.to_numpy().view(np.uint64), docs.values.to_numpy(), radius)
            ]
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MOST_BITS,
) -> DataFrame:
    """``(doc_id, print, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the least ``doc_id`` that can be reached over
    links. Texts without words (null, empty, only spaces) have the fingerprint
    zero and are linked like any others. Equal rows give equal results. Rows
    without a ``doc_id`` get the component of documents with the same
    fingerprint, or null. Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_column, text, shingle_words), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("doc"))
    groups = components(near_links(distinct.where("doc IS NOT NULL"), radius), "a", "b")
    named = distinct.join(groups, distinct.doc == groups.node, "left").select(
        "print", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """The documents whose ``doc_id`` is the least of their group, with all columns.

    Rows that share a ``doc_id`` are the same document and stay or go
    together; rows without one always stay.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, radius=radius)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
