"""Benchmark passages in training documents, found by multi-pattern search with shift tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

WINDOW_WORDS = 10

# Windows that one search holds in memory; larger benchmarks are searched in several passes over the same rows.
WINDOWS_AT_ONCE = 400_000
# Passes that run side by side, each with its own windows in memory; the rows are written to disk between groups of them.
BLOCKS_AT_ONCE = 4

# Keeps digits, lower-cased letters and everything beyond ASCII; the rest separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WindowSearch:
    """Finds word windows of one length, skipping ahead by what the last words of the current place allow.

    The last ``block`` words under the window decide how far it can move: if
    they occur in no searched window it passes them all. Where they end some
    searched windows, only those are compared word by word.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str]]]] = {}
        for window, items in windows.items():
            for at in range(self.far):
                key = window[at : at + self.block]
                self.shift[key] = min(self.shift.get(key, self.far), self.far - 1 - at)
            self.ending.setdefault(window[-self.block :], []).append((list(window), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of each occurrence."""
        shift, far, end, block = self.shift.get, self.far, self.length, self.block
        while end <= len(words):
            key = tuple(words[end - block : end])
            if step := shift(key, far):
                end += step
                continue
            for window, items in self.ending[key]:
                if words[end - self.length : end] == window:
                    yield end - self.length, items
            end += 1


def searches(items: list[tuple[str | None, bytes | None]], window_words: int) -> list[WindowSearch]:
    """One search for each window length: full windows, and the whole of each shorter item."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = plain_words(text)
        length = min(window_words, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            windows.setdefault(length, {}).setdefault(tuple(words[at : at + length]), set()).update([item] if item is not None else [])
    return [WindowSearch(found, length) for length, found in sorted(windows.items())]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word spans as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _hits(text: bytes | None, tables: list[WindowSearch], before: dict | None) -> dict:
    """What ``tables`` have of a text, joined with what earlier passes found."""
    words = plain_words(text)
    spans = [(s["start"], s["end"]) for s in before["spans"]] if before else []
    names = set(before["items"]) if before else set()
    for search in tables:
        for start, items in search.find(words):
            spans.append((start, start + search.length))
            names |= items
    return {"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in joined(spans)], "items": sorted(names)}


def benchmark_blocks(benchmark: DataFrame, at_once: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The benchmark's items in blocks of bounded size, so that each fits on the driver and in a broadcast."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // (4 * at_once) + 1
    for block in range(blocks):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """``(row, hits)`` for every document: its columns as they are, and what the benchmark has of it.

    ``hits`` holds ``n_words``, the ``spans`` of words inside benchmark
    windows, and the ``items`` they come from. A window is ``window_words``
    consecutive words of an item, or the whole of a shorter item. Null texts
    have no words. Items without an id can be hit but not named; repeated
    items count once. Documents stay where they are: nothing is shuffled. A
    task's memory doesn't grow with the benchmark.
    """
    hits = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.from_json(F.lit(None).cast("string"), f"struct<{hits}>").alias("hits"),
    )
    for turn, items in enumerate(benchmark_blocks(benchmark, at_once)):
        if turn and turn % BLOCKS_AT_ONCE == 0:
            found = stored(found, "benchmark_hits")
        tables = docs.sparkSession.sparkContext.broadcast(searches(items, window_words))

        def run(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("row").field("text").cast(pa.binary())
                hits = [_hits(text.as_py(), tables.value, before) for text, before in zip(texts, batch.column("hits").to_pylist())]
                place = batch.schema.get_field_index("hits")
                yield batch.set_column(place, batch.schema.field(place), pa.array(hits, batch.schema.field(place).type))

        found = found.mapInArrow(run, found.schema)
    return found


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all columns."""
    return benchmark_hits(docs, benchmark).where(F.size("hits.spans") == 0).select("row.*")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies inside passages of the benchmark, and which items they come from."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return hits.select(
        "row.doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )
