"""Which books are alike: by vocabulary, and by how their authors use the most frequent words.

Both compare every book with all others. Books are dealt into blocks, and a
task compares two blocks at a time, so its memory doesn't grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Books (or authors) of a block, about, while there are few.
BOOKS_IN_BLOCK = 64
# More books make these blocks larger, up to so many books or words of books in each.
BLOCKS = 8
MOST_BOOKS = 1 << 12
MOST_WORDS = 1 << 23
# Products and cells worked on at once.
CELLS = 1 << 22
# Adding one product to its pair of books takes as long as so many cells of a matrix product.
PRODUCT_CELLS = 256


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def rounded(values: np.ndarray) -> np.ndarray:
    return np.floor(values * 1e6 + 0.5) / 1e6


def block_count(books: int, words: int, in_block: int = BOOKS_IN_BLOCK) -> int:
    """Into how many blocks to deal ``books`` with ``words`` different words each, summed up.

    Every book is sent once for each block, so their number only grows once blocks are as large as a task can hold.
    """
    return max(min(books // in_block + 1, BLOCKS), books // MOST_BOOKS + 1, words // MOST_WORDS + 1)


def word_weights(counts: DataFrame) -> DataFrame:
    """``(book_id, words, weights)`` from ``(book_id, token, n)``: tf-idf weights, scaled to length one in each book.

    ``words`` are numbers that stand for the tokens. Words of every book have
    no weight and are left out. Those of a single book count for its length
    only, as no other book can share them.
    """
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("books")).withColumn("word", F.monotonically_increasing_id())
    books = counts.select("book_id").distinct().count()
    rarity = F.log(F.lit(float(books)) / F.col("books"))
    known = stored(spread, "word_books").where(F.col("books") < books)
    weighted = counts.where(F.col("book_id").isNotNull()).join(known, "token").select("book_id", "word", "books", (F.col("n") * rarity).alias("weight"))
    shared = F.collect_list(F.when(F.col("books") > 1, F.struct("word", "weight")))
    own = weighted.groupBy("book_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), F.sort_array(shared).alias("own"))
    return own.select("book_id", F.col("own.word").alias("words"), F.transform("own.weight", lambda w: w / F.col("length")).alias("weights"))


def entries(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1``, ... of each word, ``n`` of them, one word after the other."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def cosines(left: pa.Table, right: pa.Table) -> np.ndarray:
    """The cosine of each book of ``left`` with each of ``right``.

    Words that many books use are multiplied as matrices. For all others only
    the pairs of books that share them are visited.
    """
    sides = []
    for table in (left, right):
        words, weights = (pc.list_flatten(table[c]).to_numpy() for c in ("words", "weights"))
        order = np.argsort(words, kind="stable")
        books = np.repeat(np.arange(len(table)), pc.list_value_length(table["words"]).to_numpy())
        sides.append((*np.unique(words[order], return_index=True, return_counts=True), books[order], weights[order]))
    _, *places = np.intersect1d(sides[0][0], sides[1][0], assume_unique=True, return_indices=True)
    (first, n, books, weights), (other_first, other_n, other_books, other_weights) = (
        (first[at], n[at], books, weights) for (_, first, n, books, weights), at in zip(sides, places)
    )
    found = np.zeros((len(left), len(right)))
    products = n * other_n
    often = products * PRODUCT_CELLS > found.size

    rare = np.flatnonzero(~often)
    for some in np.split(rare, np.flatnonzero(np.diff(np.cumsum(products[rare]) // CELLS)) + 1):
        word, nth = np.repeat(some, products[some]), entries(np.zeros(len(some), np.int64), products[some])
        ours, theirs = first[word] + nth // other_n[word], other_first[word] + nth % other_n[word]
        np.add.at(found.reshape(-1), books[ours] * len(right) + other_books[theirs], weights[ours] * other_weights[theirs])

    frequent, step = np.flatnonzero(often), CELLS // sum(found.shape) + 1
    for at in range(0, len(frequent), step):
        some, parts = frequent[at : at + step], []
        for size, (start, count, rows, values) in zip(found.shape, ((first, n, books, weights), (other_first, other_n, other_books, other_weights))):
            chosen = entries(start[some], count[some])
            parts.append(np.zeros((size, len(some))))
            parts[-1][rows[chosen], np.repeat(np.arange(len(some)), count[some])] = values[chosen]
        found += parts[0] @ parts[1].T
    return found


def similar_books(counts: DataFrame, k: int = 10, in_block: int = BOOKS_IN_BLOCK) -> DataFrame:
    """The ``k`` books whose vocabulary is most like each book's own, from ``(book_id, token, n)``.

    ``similarity`` is the cosine of tf-idf weights, to six decimals; pairs
    with none are left out, and equal ones rank by the other book's id.
    """
    weights = stored(word_weights(counts), "book_weights")
    books, words = weights.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    blocks = block_count(books, words, in_block)
    own, every = block_of("book_id", blocks), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Each pair of blocks meets once, at the lower and the higher number. A block meets itself without a second copy.
    lower = weights.select("*", own.alias("low"), every.alias("high")).where("low <= high")
    higher = weights.select("*", own.alias("high"), every.alias("low")).where("low < high")

    def best(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        same = key[0] == key[1]
        right = left if same else right
        if len(left) and len(right):
            books, others, found = left["book_id"].to_numpy(), right["book_id"].to_numpy(), cosines(left, right)
            found = rounded(np.maximum(found, found.T) if same else found)
            for ours, theirs, values in [(books, others, found), (others, books, found.T)][: 1 if same else 2]:
                for book, row in zip(ours, values):
                    near = np.flatnonzero((row > 0) & (theirs != book))
                    near = near[np.lexsort((theirs[near], -row[near]))][:k]
                    out.append((np.full(len(near), book), theirs[near], row[near]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("book_id", "other_id", "similarity"), columns)))

    pairs = lower.groupBy("low", "high").cogroup(higher.groupBy("low", "high"))
    found = pairs.applyInArrow(best, "book_id long, other_id long, similarity double")
    rank = F.row_number().over(Window.partitionBy("book_id").orderBy(F.desc("similarity"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("book_id", "rank", "other_id", "similarity")


def marker_scores(counts: DataFrame, k: int) -> DataFrame:
    """``(book_id, scores)``: how far each book's share of the ``k`` most frequent words is from the mean, in standard deviations."""
    top = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(k).collect()
    markers = counts.sparkSession.createDataFrame([(r.token, i) for i, r in enumerate(top)], "token string, marker int")
    seen = F.map_from_entries(F.collect_list(F.when(F.col("marker").isNotNull(), F.struct("marker", "n"))))
    books = counts.join(F.broadcast(markers), "token", "left").groupBy("book_id").agg(F.sum("n").alias("total"), seen.alias("seen"))
    places = F.array(*map(F.lit, range(len(top)))).cast("array<int>")
    shares = stored(books.select("book_id", F.transform(places, lambda i: F.coalesce(F.col("seen")[i], F.lit(0)) / F.col("total")).alias("shares")), "marker_shares")
    spread = shares.select(F.posexplode("shares").alias("marker", "share")).groupBy("marker").agg(
        F.avg("share").alias("mean"), F.when(F.max("share") > F.min("share"), F.stddev_pop("share")).alias("deviation")
    )
    by_marker = spread.orderBy("marker").collect()
    means, deviations = (F.array(*[F.lit(r[c]).cast("double") for r in by_marker]) for c in ("mean", "deviation"))
    score = lambda share, i: F.coalesce((share - F.get(means, i)) / F.get(deviations, i), F.lit(0.0))
    return shares.select("book_id", F.transform("shares", score).alias("scores"))


def likely_authors(counts: DataFrame, books: DataFrame, k: int = 100, in_block: int = 16 * BOOKS_IN_BLOCK) -> DataFrame:
    """The author whose other books use the ``k`` most frequent words most like each book does.

    ``counts`` has ``(book_id, token, n)`` and ``books`` ``(book_id, author)``.
    ``distance`` is the mean difference of the scores of :func:`marker_scores`
    from the mean scores of the author's books, the judged one left out. It is
    rounded to six decimals; of equal authors the first by name is taken. Both
    are null where no other book has an author.
    """
    judged = stored(marker_scores(counts, k).join(books.select("book_id", "author"), "book_id", "left"), "marker_scores")
    width = judged.select(F.max(F.size("scores"))).first()[0] or 0
    sums = F.array(*[F.sum(F.get("scores", F.lit(i))) for i in range(width)]).cast("array<double>")
    authors = stored(judged.where("author IS NOT NULL").groupBy("author").agg(F.count(F.lit(1)).alias("n"), sums.alias("sums")), "author_scores")
    book_blocks, author_blocks = (table.count() // in_block + 1 for table in (judged, authors))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = judged.withColumn("books", block_of("book_id", book_blocks)).withColumn("authors", every(author_blocks))
    right = authors.withColumn("authors", block_of("author", author_blocks)).withColumn("books", every(book_blocks))

    def nearest(books: pa.Table, authors: pa.Table) -> pa.Table:
        least, name = np.full(len(books), np.inf), np.full(len(books), None, object)
        if len(books):
            scores, own = np.stack(books["scores"].to_numpy()), books["author"].to_numpy()
            for author, n, total in sorted(zip(*(authors[c].to_pylist() for c in ("author", "n", "sums")))):
                rest, left_out = n - (own == author), np.where((own == author)[:, None], scores, 0)
                mean = (np.array(total) - left_out) / np.maximum(rest, 1)[:, None]
                distance = np.where(rest > 0, rounded(np.abs(scores - mean).mean(axis=1)), np.inf)
                name[distance < least] = author
                least = np.minimum(least, distance)
        known = np.isfinite(least)
        return pa.table({"book_id": books["book_id"].filter(pa.array(known)), "distance": least[known], "author": pa.array(name[known], pa.string())})

    found = left.groupBy("books", "authors").cogroup(right.groupBy("books", "authors")).applyInArrow(nearest, "book_id long, distance double, author string")
    best = found.groupBy("book_id").agg(F.min(F.struct("distance", "author")).alias("best"))
    return judged.join(best, "book_id", "left").select("book_id", "author", F.col("best.author").alias("likely_author"), "best.distance")
