"""Bigram and vocabulary jobs over the ``book_lines`` table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bigrams as B
from ..operators import vocabulary as V
from ..operators.words import ascii_word_rows
from ..session import stored, work_dir
from ..sources.tables import book_lines, read_table


# Bytes of text whose word pairs one task counts.
TEXT_IN_TASK = 1 << 22


def _counts_in_books(spark: SparkSession, root: str, rows: DataFrame, find: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``n`` of each different row of ``rows``, which are the word pairs of single books.

    Most pairs of a book are rare, so a count before the shuffle would fill
    memory and save little. With ``find``, ``rows`` are lines and it makes the
    pairs. These may be counted over many books, where some are very frequent,
    so each part of the text is counted before the shuffle. The number of
    tasks follows the size of the text, so that no task has more to count in a
    larger corpus.
    """
    size = read_table(spark, root, "book_lines").agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    tasks = size // TEXT_IN_TASK + 1
    pairs = find(rows.repartition(tasks, "line_id")) if find else rows.repartition(tasks, *rows.columns)
    return pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("n"))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return B.bigram_count(book_lines(spark, root))


def bigram_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bigram counts over all books, also written as ``(bigram,n)`` text lines."""
    out = out or work_dir(spark, "bigram_count")
    counts = _counts(spark, root)
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    written = spark.read.parquet(f"{out}/counts")
    B.write_text_lines(written, f"{out}/text")
    return written


def bigram_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct bigrams and of bigram occurrences."""
    return B.bigram_totals(_counts(spark, root))


def bigram_first_by_key(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The first ``k`` bigrams in ascending binary order, with counts."""
    return B.first_by_key(_counts(spark, root), k)


def collocations(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The set phrases of each language: the ``k`` word pairs that stand together far more often than chance would have it."""
    langs = read_table(spark, root, "book_lines").groupBy("book_id").agg(F.min("lang").alias("lang"))
    lines = book_lines(spark, root, "book_id").join(F.broadcast(langs), "book_id")
    counts = _counts_in_books(spark, root, lines, lambda part: B.spoken_pairs(part, ["lang"]))
    return B.strongest_pairs(stored(counts, "pair_counts"), "lang", k)


def bigram_search(spark: SparkSession, root: str, needle: str = "heaven") -> DataFrame:
    """Bigrams containing ``needle``, with counts.

    The substring test runs on single occurrences before the count, so only
    matching bigrams are shuffled.
    """
    hits = B.bigrams(book_lines(spark, root)).where(F.col("bigram").contains(needle))
    return hits.groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))


def bigram_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each bigram's share of all bigram occurrences of its book, for comparing the phrasing of books."""
    found = B.bigrams(book_lines(spark, root, "book_id"), ("book_id",))
    counts = stored(_counts_in_books(spark, root, found), "book_bigrams")
    totals = counts.groupBy("book_id").agg(F.sum("n").alias("n_total"))
    # One total for each book goes to all tasks, so the pairs of a huge book stay where they are.
    return counts.join(F.broadcast(totals), "book_id").withColumn("rate", F.col("n") / F.col("n_total")).select(
        "book_id", "bigram", "n", "n_total", "rate"
    )


def _book_words(spark: SparkSession, root: str, book: int) -> DataFrame:
    lines = book_lines(spark, root, where=F.col("book_id") == book)
    return ascii_word_rows(lines)


def book_vocabulary(spark: SparkSession, root: str, book: int = 1) -> DataFrame:
    """Distinct lower-cased ASCII words of one book."""
    return V.vocabulary(_book_words(spark, root, book))


def union_tokens(spark: SparkSession, root: str, book_a: int = 1, book_b: int = 2) -> DataFrame:
    """Every word occurrence of two books, duplicates kept."""
    return V.union_tokens(_book_words(spark, root, book_a), _book_words(spark, root, book_b))


def subtract_tokens(spark: SparkSession, root: str, book_a: int = 1, book_b: int = 2) -> DataFrame:
    """Occurrences of book A's words that never occur in book B."""
    return V.subtract_tokens(_book_words(spark, root, book_a), _book_words(spark, root, book_b))


def words_only_in(spark: SparkSession, root: str, book_a: int = 1, book_b: int = 2) -> DataFrame:
    """Distinct words of book A absent from book B."""
    return V.words_only_in(_book_words(spark, root, book_a), _book_words(spark, root, book_b))


def common_words(spark: SparkSession, root: str, book_a: int = 1, book_b: int = 2) -> DataFrame:
    """Distinct words present in both books."""
    return V.common_words(_book_words(spark, root, book_a), _book_words(spark, root, book_b))


def exclusive_words(spark: SparkSession, root: str, book_a: int = 1, book_b: int = 2, out: str | None = None) -> DataFrame:
    """Symmetric difference of two books' vocabularies.

    One aggregation tags every word of either book; the only-in-A, common and
    exclusive lists are written from it as text folders.
    """
    out = out or work_dir(spark, "exclusive_words")
    tagged = V.tagged_vocabularies(_book_words(spark, root, book_a), _book_words(spark, root, book_b))
    tagged.write.mode("overwrite").parquet(f"{out}/tagged")
    tagged = spark.read.parquet(f"{out}/tagged")
    tagged.where("in_a AND NOT in_b").select("token").write.mode("overwrite").text(f"{out}/only_in_a")
    tagged.where("in_a AND in_b").select("token").write.mode("overwrite").text(f"{out}/common")
    exclusive = tagged.where("in_a <> in_b").select("token", "in_a")
    exclusive.select(F.concat_ws("\t", "token", F.col("in_a").cast("string"))).write.mode("overwrite").text(
        f"{out}/exclusive"
    )
    return exclusive


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Per book: word occurrences and an estimate of distinct words."""
    return V.approx_distinct(ascii_word_rows(book_lines(spark, root, "book_id"), ["book_id"]), "book_id")


_CLEAN = "(SELECT DISTINCT ON (line_id) * FROM book_lines WHERE text IS NOT NULL)"
_SEP = "'[ \\t\\n\\x0B\\f\\r]+|[^A-Za-z0-9_.{}][ \\t\\n\\x0B\\f\\r]+'"
_BIGRAMS = f"""
(SELECT book_id, w[i] || '-' || w[i + 1] AS bigram
 FROM (SELECT book_id, list_filter(regexp_split_to_array(lower(text), {_SEP}), lambda x: x <> '') AS w FROM {_CLEAN}),
      LATERAL (SELECT unnest(generate_series(1, len(w) - 1)) AS i)
 WHERE len(w) >= 2 AND NOT ends_with(w[i], '.'))
"""

BIGRAM_COUNT_SQL = f"SELECT bigram, count(*)::BIGINT AS n FROM {_BIGRAMS} GROUP BY bigram"

BIGRAM_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS n_distinct, coalesce(sum(n), 0)::BIGINT AS n_total FROM ({BIGRAM_COUNT_SQL})
"""

BIGRAM_FIRST_BY_KEY_SQL = f"""
SELECT pos::INTEGER AS pos, bigram, n FROM (
  SELECT row_number() OVER (ORDER BY bigram COLLATE "C") AS pos, bigram, n FROM ({BIGRAM_COUNT_SQL}))
WHERE pos <= 20
"""

BIGRAM_SEARCH_SQL = f"SELECT * FROM ({BIGRAM_COUNT_SQL}) WHERE contains(bigram, 'heaven')"


BIGRAM_RATES_SQL = f"""
SELECT book_id, bigram, count(*)::BIGINT AS n, (sum(count(*)) OVER (PARTITION BY book_id))::BIGINT AS n_total,
       count(*) / sum(count(*)) OVER (PARTITION BY book_id) AS rate
FROM {_BIGRAMS} GROUP BY book_id, bigram
"""


def _words_sql(book: int) -> str:
    return (f"(SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS token "
            f"FROM {_CLEAN} WHERE book_id = {book})")


BOOK_VOCABULARY_SQL = f"SELECT DISTINCT token FROM {_words_sql(1)}"
UNION_TOKENS_SQL = f"SELECT token FROM {_words_sql(1)} UNION ALL SELECT token FROM {_words_sql(2)}"
SUBTRACT_TOKENS_SQL = f"SELECT token FROM {_words_sql(1)} WHERE token NOT IN (SELECT token FROM {_words_sql(2)})"
WORDS_ONLY_IN_SQL = f"SELECT token FROM {_words_sql(1)} EXCEPT SELECT token FROM {_words_sql(2)}"
COMMON_WORDS_SQL = f"SELECT token FROM {_words_sql(1)} INTERSECT SELECT token FROM {_words_sql(2)}"
EXCLUSIVE_WORDS_SQL = f"""
(SELECT token, true AS in_a FROM ({WORDS_ONLY_IN_SQL}))
UNION ALL
(SELECT token, false AS in_a FROM (SELECT token FROM {_words_sql(2)} EXCEPT SELECT token FROM {_words_sql(1)}))
"""

COLLOCATIONS_SQL = r"""
WITH lines AS (SELECT DISTINCT line_id, book_id, text FROM book_lines WHERE text IS NOT NULL),
langs AS (SELECT book_id, min(lang) AS lang FROM book_lines GROUP BY book_id),
parts AS (SELECT lang, regexp_extract_all(unnest(string_split(lower(text), '.')), '\p{L}+(?:''\p{L}+)*') AS w FROM lines JOIN langs USING (book_id)),
pairs AS (SELECT lang, w[i] AS first, w[i + 1] AS second FROM (SELECT lang, w, unnest(range(1, len(w))) AS i FROM parts)),
n AS (SELECT lang, first, second, count(*)::DOUBLE AS n FROM pairs GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY lang, first) AS r, sum(n) OVER (PARTITION BY lang, second) AS c, sum(n) OVER (PARTITION BY lang) AS p FROM n),
s AS (SELECT *, round(2 * (n * ln(n * p / (r * c)) + CASE WHEN r > n THEN (r - n) * ln((r - n) * p / (r * (p - c))) ELSE 0 END
        + CASE WHEN c > n THEN (c - n) * ln((c - n) * p / ((p - r) * c)) ELSE 0 END
        + CASE WHEN p - r - c + n > 0 THEN (p - r - c + n) * ln((p - r - c + n) * p / ((p - r) * (p - c))) ELSE 0 END), 4) AS score
      FROM t WHERE n * p > r * c)
SELECT lang, rank::INTEGER AS rank, first, second, n::BIGINT AS n, score
FROM (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, first COLLATE "C", second COLLATE "C") AS rank FROM s) WHERE rank <= 100
"""
