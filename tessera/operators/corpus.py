"""Term rates per book, their extremes, and concordances of a word in context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import stored, work_dir
from .ordering import BLOCK_LINES, running_offsets

# Tokens of a book that lie together in a word index, and folders that its words and texts are spread over.
SEGMENT_TOKENS = 4096
SHELVES = 32
TEXT_SCHEMA = "book_id bigint, segment bigint, pos bigint, tokens array<string>, shelf int"
WORD_SCHEMA = "word string, book_id bigint, pos bigint, shelf int"


def lower_word_punct_rows(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per lower-cased word-or-punctuation token: the ``keep`` columns and ``token``."""
    return lines.select(*keep, F.explode(T.word_punct("text")).alias("t")).select(*keep, F.lower("t").alias("token"))


def corpus_frequency(lines: DataFrame) -> DataFrame:
    """``(token, n)`` over all lines for lower-cased word and punctuation tokens."""
    return lower_word_punct_rows(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def term_rates(lines: DataFrame, books: DataFrame, terms: Sequence[str] = T.MODAL_VERBS, by: str = "book_id") -> DataFrame:
    """Rate of each term among all tokens of each group, zeros included.

    One pass over the tokens: every group gets its token count and one
    conditional count per term (partial aggregates before the shuffle), then
    the per-term columns are unpivoted. ``books`` lists every group to report,
    including groups without tokens (their rate is null).
    """
    terms = list(dict.fromkeys(t.lower() for t in terms))
    tokens = lower_word_punct_rows(lines, [by])
    aggs = [F.count(F.lit(1)).alias("n_tokens")] + [
        F.count_if(F.col("token") == t).alias(f"t{i}") for i, t in enumerate(terms)
    ]
    per_book = books.select(by).distinct().join(tokens.groupBy(by).agg(*aggs), by, "left")
    stacked = per_book.select(
        by,
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.explode(F.array(*[
            F.struct(F.lit(t).alias("term"), F.coalesce(F.col(f"t{i}"), F.lit(0)).alias("n_term"))
            for i, t in enumerate(terms)
        ])).alias("x"),
    )
    return stacked.select(
        by,
        F.col("x.term").alias("term"),
        F.col("x.n_term").cast("bigint").alias("n_term"),
        F.col("n_tokens").cast("bigint").alias("n_tokens"),
        F.try_divide(F.col("x.n_term").cast("double"), F.nullif(F.col("n_tokens"), F.lit(0))).alias("rate"),
    )


def term_extremes(rates: DataFrame, by: str = "book_id") -> DataFrame:
    """Per term: highest and lowest rate and the group with each (smallest id on ties)."""
    valid = rates.where(F.col("rate").isNotNull())
    return valid.groupBy("term").agg(
        F.max("rate").alias("max_rate"),
        F.min_by(by, F.struct(-F.col("rate"), F.col(by))).alias(f"max_{by.removesuffix('_id')}"),
        F.min("rate").alias("min_rate"),
        F.min_by(by, F.struct(F.col("rate"), F.col(by))).alias(f"min_{by.removesuffix('_id')}"),
    )


def widest_span_terms(rates: DataFrame, k: int = 2, by: str = "book_id") -> DataFrame:
    """The ``k`` terms with the largest highest-minus-lowest rate (ties: term ascending)."""
    spans = term_extremes(rates, by).select("term", (F.col("max_rate") - F.col("min_rate")).alias("span"))
    best = spans.orderBy(F.col("span").desc(), "term").limit(k)
    order = Window.orderBy(F.col("span").desc(), "term")
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "term", "span")


def _shelf(*key: str | Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SHELVES)).cast("int")


def write_word_index(lines: DataFrame, path: str, words: Sequence[str] | None = None) -> None:
    """Index the tokens of every book under ``path``, for :func:`words_in_context`.

    ``lines`` needs ``book_id, line_no, line_id, text`` (one row per line) and
    is read once. ``<path>/text`` holds the tokens of each book by position,
    cut into segments; ``<path>/words`` holds the positions of every word in
    any case, or of the given ``words`` only. Both lie on shelves (folders) by
    the hash of what they are looked up by. Offsets are summed in blocks of
    lines, so no task holds a whole book.
    """
    tokens = lines.select("book_id", "line_no", "line_id", T.word_punct("text").alias("tokens")).withColumn("n", F.size("tokens")).where("n > 0")
    placed = running_offsets(tokens, "book_id", ["line_no", "line_id"], "n", F.floor((F.col("line_no") - 1) / BLOCK_LINES))
    segment_of = lambda pos: F.floor(pos / SEGMENT_TOKENS)
    segments = F.sequence(segment_of(F.col("offset")), segment_of(F.col("offset") + F.col("n") - 1))
    begin = F.greatest(F.col("offset"), F.col("segment") * SEGMENT_TOKENS)
    left = (F.col("segment") + 1) * SEGMENT_TOKENS - begin
    pieces = placed.withColumn("segment", F.explode(segments)).select(
        "book_id", "segment", begin.alias("pos"),
        F.slice("tokens", (begin - F.col("offset") + 1).cast("int"), left.cast("int")).alias("tokens"), _shelf("book_id", "segment").alias("shelf"),
    )
    pieces.hint("rebalance", "shelf").write.partitionBy("shelf").parquet(f"{path}/text")
    found = lines.sparkSession.read.schema(TEXT_SCHEMA).parquet(f"{path}/text").select("book_id", "pos", F.posexplode("tokens").alias("place", "token"))
    entries = found.select(F.lower("token").alias("word"), "book_id", (F.col("pos") + F.col("place")).alias("pos"), _shelf(F.lower("token")).alias("shelf"))
    if words is not None:
        entries = entries.where(F.col("word").isin([word.lower() for word in words]))
    entries.hint("rebalance", "shelf").sortWithinPartitions("shelf", "word").write.partitionBy("shelf").parquet(f"{path}/words")


def words_in_context(spark: SparkSession, path: str, term: str, context: int = 5, cap: int = 25) -> DataFrame:
    """The first ``cap`` hits of ``term`` (any case) per book, with ``context`` tokens either side, from an index.

    Only the shelf with the term's entries is read, and of the text the
    shelves with segments around the hits.
    """
    word = F.lower(F.lit(term))
    entries = spark.read.schema(WORD_SCHEMA).parquet(f"{path}/words").where((F.col("shelf") == _shelf(word)) & (F.col("word") == word))
    in_order = F.row_number().over(Window.partitionBy("book_id").orderBy("pos"))
    kept = entries.select("book_id", "pos", in_order.alias("r")).where(F.col("r") <= cap)
    reach = F.explode(F.sequence(F.greatest(F.col("pos") - context, F.lit(0)), F.col("pos") + context))
    wanted = kept.select("book_id", "pos", reach.alias("p")).withColumn("segment", F.floor(F.col("p") / SEGMENT_TOKENS))
    wanted = wanted.withColumn("shelf", _shelf("book_id", "segment"))
    pieces = spark.read.schema(TEXT_SCHEMA).parquet(f"{path}/text")
    near = pieces.join(wanted.select("shelf", "book_id", "segment").distinct(), ["shelf", "book_id", "segment"], "left_semi")
    tokens = near.select("book_id", F.col("pos").alias("start"), F.posexplode("tokens").alias("place", "token")).select(
        "book_id", (F.col("start") + F.col("place")).alias("p"), "token"
    )
    around = wanted.join(tokens, ["book_id", "p"]).groupBy("book_id", "pos").agg(F.array_sort(F.collect_list(F.struct("p", "token"))).alias("near"))
    side = lambda keep: F.array_join(F.transform(F.filter("near", keep), lambda t: t["token"]), " ")
    pos = F.col("pos")
    return around.select(
        "book_id", "pos", side(lambda t: t["p"] < pos).alias("left_context"), side(lambda t: t["p"] == pos).alias("hit"),
        side(lambda t: t["p"] > pos).alias("right_context"),
    )


def concordance(lines: DataFrame, term: str, context: int = 5, cap: int = 25) -> DataFrame:
    """Each hit of ``term`` (any case) per book, with ``context`` tokens either side, for a single search.

    The index made for it holds this term alone.
    """
    path = work_dir(lines.sparkSession, "concordance")
    write_word_index(lines, path, [term])
    return words_in_context(lines.sparkSession, path, term, context, cap)


def word_positions(lines: DataFrame) -> DataFrame:
    """``(book_id, pos, line_id, line_no, token)``: every token, numbered from 0 along its book.

    Lines are read by ``line_no``, then ``line_id``. Offsets are summed in
    blocks of lines, so no task holds a whole book.
    """
    tokens = lines.select("book_id", "line_no", "line_id", T.word_punct("text").alias("tokens"))
    counted = tokens.withColumn("n", F.size("tokens")).where("n > 0")
    block = F.floor((F.col("line_no") - 1) / BLOCK_LINES)
    placed = running_offsets(counted, "book_id", ["line_no", "line_id"], "n", block)
    return placed.select("book_id", "line_id", "line_no", "offset", F.posexplode("tokens").alias("place", "token")).select(
        "book_id", (F.col("offset") + F.col("place")).alias("pos"), "line_id", "line_no", "token"
    )


def keywords(counts: DataFrame, langs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart from the other books of its language, by log-likelihood.

    ``counts`` has ``(book_id, token, n)`` and ``langs`` ``(book_id, lang)``;
    books with a null language are compared with one another. Words that are
    no more frequent than elsewhere don't count, so a book without others to
    compare with has no keywords. Scores are rounded to four decimals; equal
    ones rank by token.
    """
    words = stored(counts.join(langs.withColumn("lang", F.struct("lang")), "book_id"), "book_words")
    in_book = words.groupBy("book_id").agg(F.sum("n").alias("book_total"))
    in_lang = words.groupBy("lang").agg(F.sum("n").alias("lang_total"))
    everywhere = words.groupBy("lang", "token").agg(F.sum("n").alias("all_n"))
    n, m = F.col("n"), F.col("n_others")
    of, of_others = F.col("book_total"), F.col("others_total")
    expected = (n + m) / (of + of_others)
    others = F.when(m > 0, m * F.log(m / (of_others * expected))).otherwise(0.0)
    scored = (
        words.join(everywhere, ["lang", "token"]).join(in_book, "book_id").join(in_lang, "lang")
        .select("book_id", "token", "n", "book_total", (F.col("all_n") - n).alias("n_others"), (F.col("lang_total") - of).alias("others_total"))
        .where(n / of > F.try_divide(m, of_others))
        .withColumn("keyness", F.round(2 * (n * F.log(n / (of * expected)) + others), 4))
    )
    order = Window.partitionBy("book_id").orderBy(F.desc("keyness"), "token")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "book_id", "rank", "token", "n", "n_others", "keyness"
    )


def word_history(words: DataFrame, books: DataFrame) -> DataFrame:
    """For every word: how many books and authors use it, and the years of its first and last use.

    ``words`` has ``(book_id, token)``, repeats allowed; ``books`` has
    ``(book_id, author, year)``. Books that aren't listed count as books only.
    """
    # A book that is listed several times counts once, by its first entry.
    entry = F.row_number().over(Window.partitionBy("book_id").orderBy("author", "year"))
    used = words.distinct().join(books.select("book_id", "author", "year", entry.alias("entry")), "book_id", "left")
    first = F.min(F.when(F.col("year").isNotNull(), F.struct("year", "book_id")))
    # Even a common word has few rows, one for each entry of its books, so they are brought together whole and only once.
    return used.repartition("token").groupBy("token").agg(
        F.count(F.when(F.coalesce("entry", F.lit(1)) == 1, F.col("book_id"))).alias("n_books"), F.count_distinct("author").alias("n_authors"),
        first["year"].alias("first_year"), F.max("year").alias("last_year"), first["book_id"].alias("first_book"),
    )
