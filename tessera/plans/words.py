"""Word-statistics jobs over the ``book_lines`` table.

Each job takes the folder holding the raw tables and returns a DataFrame;
jobs with output files write them under a fresh folder in the shared
checkpoint folder (or ``out`` when given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import words as W
from ..session import work_dir
from ..sources.tables import book_lines, read_lines, read_table


def corpus_spectrum(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Book text to content-word counts to a frequency spectrum.

    Writes the ``(token, n)`` count table, then derives the ``(n, n_words)``
    spectrum from the written counts, writes it and returns it as read back.
    """
    out = out or work_dir(spark, "corpus_spectrum")
    counts = W.content_word_count(book_lines(spark, root))
    counts.write.mode("overwrite").parquet(f"{out}/token_counts")
    spectrum = W.frequency_spectrum(spark.read.parquet(f"{out}/token_counts"))
    spectrum.write.mode("overwrite").parquet(f"{out}/spectrum")
    return spark.read.parquet(f"{out}/spectrum")


def content_word_count(spark: SparkSession, root: str) -> DataFrame:
    """White-space tokens of all books, case kept, after exact stop-word removal."""
    return W.content_word_count(book_lines(spark, root))


def stop_word_share(spark: SparkSession, root: str) -> DataFrame:
    """Stop words among the white-space tokens of each book; null where a book has no tokens.

    Tokens are counted within each line before copies of a line are removed,
    so no text is shuffled.
    """
    tokens = F.coalesce(T.whitespace_split("text"), F.array().cast("array<string>"))
    lines = read_table(spark, root, "book_lines").select(
        "line_id", "book_id", F.size(tokens).alias("n_tokens"),
        F.size(F.filter(tokens, lambda t: t.isin(list(T.STOP_WORDS)))).alias("n_stop"),
    )
    books = lines.distinct().groupBy("book_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_stop").alias("n_stop"))
    return books.withColumn("share", F.try_divide("n_stop", "n_tokens"))


def book_text_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every book saved as plain text files, and the folder read back as lines.

    Lines are sorted by book and place over all tasks, so a long book takes
    several files, in reading order, and a task writes the files of few books.
    """
    out = out or work_dir(spark, "book_text_files")
    order = ["book_id", "line_no", "line_id"]
    lines = book_lines(spark, root, "book_id", "line_no").repartitionByRange(*order).sortWithinPartitions(*order)
    lines.select("book_id", "text").write.partitionBy("book_id").text(out, lineSep="\n")
    return read_lines(spark, out, "book_id").select(F.col("book_id").cast("bigint"), "text")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased ASCII words of all books and their counts."""
    return W.word_count(book_lines(spark, root))


def ranked_word_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All content words ranked by falling count, then token; written in rank order."""
    out = out or work_dir(spark, "ranked_word_counts")
    ranked = W.rank_by_frequency(W.content_word_count(book_lines(spark, root)))
    ranked.select("rank", "token", "n").sortWithinPartitions("rank").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def head_words(spark: SparkSession, root: str, book_id: int = 1, k: int = 10) -> DataFrame:
    """The first ``k`` words of one book in reading order."""
    lines = book_lines(spark, root, "line_no", where=F.col("book_id") == book_id)
    return W.head_words(lines, k)


def whitespace_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token table of all book lines, split on white space."""
    return W.whitespace_tokens(book_lines(spark, root, "book_id")).select(
        "line_id", "book_id", F.col("pos").cast("int"), "token"
    )


def word_tokens(spark: SparkSession, root: str, empties: str = "drop") -> DataFrame:
    """Lower-cased fields cut at single non-word characters."""
    return W.word_tokens(book_lines(spark, root), empties).select("line_id", F.col("pos").cast("int"), "token")


def sentence_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased words that keep their full stops."""
    return W.sentence_tokens(book_lines(spark, root)).select("line_id", F.col("pos").cast("int"), "token")


def character_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per lower-cased character of every line."""
    return W.character_tokens(book_lines(spark, root)).select("line_id", F.col("pos").cast("int"), "ch")


def word_punct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Runs of word characters and runs of punctuation."""
    return W.word_punct_tokens(book_lines(spark, root)).select("line_id", F.col("pos").cast("int"), "token")


# DuckDB statements stating the results of the jobs above over the raw tables
# registered as views under their names.
CLEAN_LINES_SQL = "(SELECT DISTINCT ON (line_id) * FROM book_lines WHERE text IS NOT NULL)"

_STOP_WORDS = """('(', ')', ',', '-', '--', '.', '{', '}', 'I', 'a', 'about', 'an', 'are', 'as', 'at',
  'be', 'by', 'com', 'for', 'from', 'how', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to',
  'was', 'what', 'when', 'where', 'who', 'will', 'with', 'www')"""

CONTENT_WORD_COUNT_SQL = f"""
SELECT token, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS token FROM {CLEAN_LINES_SQL})
WHERE token NOT IN {_STOP_WORDS}
GROUP BY token
"""

CORPUS_SPECTRUM_SQL = f"""
SELECT n, count(*)::BIGINT AS n_words FROM ({CONTENT_WORD_COUNT_SQL}) GROUP BY n
"""

RANKED_WORD_COUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, token COLLATE "C"))::BIGINT AS rank, token, n
FROM ({CONTENT_WORD_COUNT_SQL})
"""

WORD_COUNT_SQL = f"""
SELECT lower(w) AS token, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS w FROM {CLEAN_LINES_SQL})
GROUP BY 1
"""

HEAD_WORDS_SQL = f"""
WITH w AS (
  SELECT line_no, line_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS w,
         generate_subscripts(regexp_extract_all(text, '[A-Za-z0-9_]+'), 1) AS i
  FROM {CLEAN_LINES_SQL} WHERE book_id = 1)
SELECT pos::INTEGER AS pos, token FROM (
  SELECT row_number() OVER (ORDER BY line_no, line_id, i) AS pos, lower(w) AS token FROM w)
WHERE pos <= 10
"""

WHITESPACE_TOKENS_SQL = f"""
SELECT line_id, book_id, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM (SELECT line_id, book_id, regexp_extract_all(text, '[^ \\t\\n\\r\\f]+') AS toks FROM {CLEAN_LINES_SQL}),
     LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i)
"""

WORD_PUNCT_TOKENS_SQL = f"""
SELECT line_id, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM (SELECT line_id, regexp_extract_all(text, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+') AS toks
      FROM {CLEAN_LINES_SQL}),
     LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i)
"""

STOP_WORD_SHARE_SQL = f"""
WITH t AS (SELECT book_id, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS token FROM {CLEAN_LINES_SQL})
SELECT b.book_id, count(token)::BIGINT AS n_tokens, count_if(token IN {_STOP_WORDS})::BIGINT AS n_stop,
       count_if(token IN {_STOP_WORDS}) / nullif(count(token), 0) AS share
FROM (SELECT DISTINCT book_id FROM book_lines) b LEFT JOIN t USING (book_id) GROUP BY b.book_id
"""

BOOK_TEXT_FILES_SQL = f"SELECT book_id, unnest(string_split(text, chr(10))) AS text FROM {CLEAN_LINES_SQL}"

CHARACTER_TOKENS_SQL = f"""
SELECT line_id, (i - 1)::INTEGER AS pos, chars[i] AS ch
FROM (SELECT line_id, regexp_extract_all(lower(text), '(?s).') AS chars FROM {CLEAN_LINES_SQL}),
     LATERAL (SELECT unnest(generate_series(1, len(chars))) AS i)
"""
