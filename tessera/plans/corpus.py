"""Corpus-linguistics jobs: term rates, concordances, and lexicon expansions of frequent long words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import LETTER_RUN, MODAL_VERBS, WORD, extract_all
from ..operators import corpus as C
from ..operators import lexicon as L
from ..operators import likeness
from ..operators.words import top_slice
from ..session import materialize, stored, work_dir
from ..sources.files import folder_names
from ..sources.tables import book_lines, read_table


def _rates(spark: SparkSession, root: str, terms: Sequence[str]) -> DataFrame:
    books = read_table(spark, root, "book_lines").select("book_id")
    return C.term_rates(book_lines(spark, root, "book_id"), books, terms)


def term_rates(spark: SparkSession, root: str, terms: Sequence[str] = MODAL_VERBS) -> DataFrame:
    """Rate of each term among all tokens of each book, zeros included."""
    return _rates(spark, root, terms)


def term_extremes(spark: SparkSession, root: str, terms: Sequence[str] = MODAL_VERBS) -> DataFrame:
    """For each term, the books with the highest and the lowest rate."""
    return C.term_extremes(_rates(spark, root, terms))


def widest_span_terms(spark: SparkSession, root: str, terms: Sequence[str] = MODAL_VERBS, k: int = 2) -> DataFrame:
    """The ``k`` terms whose rates differ most between books."""
    return C.widest_span_terms(_rates(spark, root, terms), k)


def concordance(spark: SparkSession, root: str, term: str = "will", context: int = 5, cap: int = 25, index: str | None = None) -> DataFrame:
    """Every hit of ``term`` per book (first ``cap``) with ``context`` tokens either side.

    With a folder for the ``index``, the first search writes there where every
    word of the corpus stands, and later ones read only what they look for.
    """
    if index is None:
        return C.concordance(book_lines(spark, root, "book_id", "line_no"), term, context, cap)
    if "_SUCCESS" not in folder_names(spark, f"{index}/words"):
        C.write_word_index(book_lines(spark, root, "book_id", "line_no"), index)
    return C.words_in_context(spark, index, term, context, cap)


def contrast_concordance(
    spark: SparkSession, root: str, terms: Sequence[str] = MODAL_VERBS, context: int = 5, cap: int = 25
) -> DataFrame:
    """The term with the widest rate span, in context, in the books using it most and least.

    The choice is a one-row result (term and two book ids); it is read on the
    driver and one concordance pass then scans only those two books.
    """
    extremes = C.term_extremes(_rates(spark, root, terms))
    spans = extremes.withColumn("span", F.col("max_rate") - F.col("min_rate"))
    pick = spans.orderBy(F.col("span").desc(), "term").limit(1).collect()
    if not pick:
        schema = "role string, book_id bigint, term string, pos bigint, left_context string, hit string, right_context string"
        return spark.createDataFrame([], schema)
    term, most, least = pick[0]["term"], pick[0]["max_book"], pick[0]["min_book"]
    lines = book_lines(spark, root, "book_id", "line_no", where=F.col("book_id").isin(most, least))
    hits = materialize(C.concordance(lines, term, context, cap), "contrast_hits")
    parts = [
        hits.where(F.col("book_id") == book).select(
            F.lit(role).alias("role"), "book_id", F.lit(term).alias("term"), "pos", "left_context", "hit",
            "right_context",
        )
        for role, book in (("most", most), ("least", least))
    ]
    return parts[0].unionByName(parts[1])


def word_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every word and mark of every book with its position along the book, written as a table for other jobs."""
    out = out or work_dir(spark, "word_positions")
    C.word_positions(book_lines(spark, root, "book_id", "line_no")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def word_first_use(spark: SparkSession, root: str) -> DataFrame:
    """Years of first and last use, books and authors of every word, as for a historical dictionary."""
    found = F.array_distinct(F.transform(extract_all("text", WORD), F.lower))
    lines = read_table(spark, root, "book_lines").select("book_id", F.explode(found).alias("token"))
    return C.word_history(lines, read_table(spark, root, "books"))


def concept_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often the corpus speaks of each concept of the lexicon, narrower concepts included."""
    words = book_lines(spark, root).select(F.explode(extract_all("text", LETTER_RUN)).alias("word"))
    return L.concept_frequency(words.groupBy(F.lower("word").alias("token")).agg(F.count(F.lit(1)).alias("n")), *_lexicon(spark, root))


def _book_words(spark: SparkSession, root: str) -> DataFrame:
    words = book_lines(spark, root, "book_id").select("book_id", F.explode(extract_all("text", LETTER_RUN)).alias("word"))
    return words.groupBy("book_id", F.lower("word").alias("token")).agg(F.count(F.lit(1)).alias("n"))


def book_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart from the other books in its language."""
    langs = read_table(spark, root, "book_lines").groupBy("book_id").agg(F.min("lang").alias("lang"))
    return C.keywords(_book_words(spark, root), langs, k)


def similar_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` books whose vocabulary is most like each book's own, as reading suggestions."""
    return likeness.similar_books(stored(_book_words(spark, root), "book_words"), k)


def author_attribution(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The likely author of every book, by its use of the ``k`` most frequent words; known authors show how far to trust it."""
    return likeness.likely_authors(stored(_book_words(spark, root), "book_words"), read_table(spark, root, "books"), k)


def corpus_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Corpus-wide counts of lower-cased word and punctuation tokens."""
    return C.corpus_frequency(book_lines(spark, root))


def _top_long(spark: SparkSession, root: str, longer_than: int = 7, offset: int = 0, k: int = 10) -> DataFrame:
    counts = C.corpus_frequency(book_lines(spark, root)).where(F.length("token") > longer_than)
    return top_slice(counts, k, offset)


def top_long_words(spark: SparkSession, root: str, longer_than: int = 7, offset: int = 0, k: int = 10) -> DataFrame:
    """The most frequent words longer than ``longer_than`` characters, ranks ``offset+1`` to ``offset+k``."""
    return _top_long(spark, root, longer_than, offset, k).select(F.col("rank").cast("int"), "token", "n")


def _lexicon(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "lex_senses"),
        read_table(spark, root, "lex_synsets"),
        read_table(spark, root, "lex_hyponyms"),
    )


def _top_words(spark: SparkSession, root: str, offset: int = 0, k: int = 10) -> DataFrame:
    return _top_long(spark, root, 7, offset, k).withColumnRenamed("token", "word")


def synonyms(spark: SparkSession, root: str, skip_last_sense: bool = False) -> DataFrame:
    """Distinct lemmas over all senses of each top long word."""
    senses, synsets, _ = _lexicon(spark, root)
    return L.synonyms(_top_words(spark, root), senses, synsets, skip_last_sense)


def hyponyms(spark: SparkSession, root: str, skip_last_sense: bool = False) -> DataFrame:
    """Distinct lemmas of the direct hyponyms of each top long word's senses."""
    senses, synsets, links = _lexicon(spark, root)
    return L.hyponyms(_top_words(spark, root), senses, synsets, links, skip_last_sense)


def word_senses(spark: SparkSession, root: str) -> DataFrame:
    """Each sense of each top long word with definition and lemmas."""
    senses, synsets, _ = _lexicon(spark, root)
    return L.senses_with_definitions(_top_words(spark, root), senses, synsets)


def richest_word(spark: SparkSession, root: str) -> DataFrame:
    """The top long word with the most synonyms, and the one with the most hyponym lemmas."""
    senses, synsets, links = _lexicon(spark, root)
    words = materialize(_top_words(spark, root), "top_words")
    return L.richest_word(L.synonyms(words, senses, synsets), "synonyms", "n_synonyms").unionByName(
        L.richest_word(L.hyponyms(words, senses, synsets, links), "hyponyms", "n_hyponyms")
    )


def lexicon_report(
    spark: SparkSession, root: str, offset: int = 0, k: int = 10, skip_last_sense: bool = False, out: str | None = None
) -> DataFrame:
    """Whole lexicon job: top long words with synonym and hyponym counts.

    Writes each word's synonym and hyponym lists as text lines and a two-line
    file naming the richest words; returns the per-word report.
    """
    out = out or work_dir(spark, "lexicon_report")
    senses, synsets, links = _lexicon(spark, root)
    words = _top_words(spark, root, offset, k)
    words.write.mode("overwrite").parquet(f"{out}/top_words")
    words = spark.read.parquet(f"{out}/top_words")
    syn = L.synonyms(words, senses, synsets, skip_last_sense)
    hyp = L.hyponyms(words, senses, synsets, links, skip_last_sense)
    report = words.join(syn.select("word", "n_synonyms"), "word").join(hyp.select("word", "n_hyponyms"), "word")
    report = report.select(F.col("rank").cast("int"), "word", "n", "n_synonyms", "n_hyponyms")
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    syn.select(F.concat_ws("\t", "word", F.array_join("lemmas", ","))).write.mode("overwrite").text(f"{out}/synonyms")
    hyp.select(F.concat_ws("\t", "word", F.array_join("lemmas", ","))).write.mode("overwrite").text(f"{out}/hyponyms")
    richest = L.richest_word(report, "synonyms", "n_synonyms").unionByName(
        L.richest_word(report, "hyponyms", "n_hyponyms")
    )
    richest.select(F.concat_ws("\t", "measure", "word", F.col("n").cast("string"))).coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out}/richest")
    return report


_CLEAN = "(SELECT DISTINCT ON (line_id) * FROM book_lines WHERE text IS NOT NULL)"
_WP = "'[\\p{L}\\p{N}_]+|[^\\p{L}\\p{N}_\\s]+'"
_MODALS = "['can', 'could', 'may', 'might', 'must', 'will', 'would', 'should']"

CORPUS_FREQUENCY_SQL = f"""
SELECT token, count(*)::BIGINT AS n
FROM (SELECT lower(unnest(regexp_extract_all(text, {_WP}))) AS token FROM {_CLEAN})
GROUP BY token
"""

TERM_RATES_SQL = f"""
WITH books AS (SELECT DISTINCT book_id FROM book_lines),
toks AS (SELECT book_id, lower(unnest(regexp_extract_all(text, {_WP}))) AS token FROM {_CLEAN}),
tot AS (SELECT book_id, count(*) AS n_tokens FROM toks GROUP BY book_id),
terms AS (SELECT unnest({_MODALS}) AS term),
hits AS (SELECT book_id, token AS term, count(*) AS n_term FROM toks WHERE token IN (SELECT term FROM terms)
         GROUP BY ALL)
SELECT b.book_id, t.term, coalesce(h.n_term, 0)::BIGINT AS n_term, coalesce(tot.n_tokens, 0)::BIGINT AS n_tokens,
       CASE WHEN coalesce(tot.n_tokens, 0) = 0 THEN NULL ELSE coalesce(h.n_term, 0) / tot.n_tokens END AS rate
FROM books b CROSS JOIN terms t LEFT JOIN tot USING (book_id) LEFT JOIN hits h ON h.book_id = b.book_id AND h.term = t.term
"""

TERM_EXTREMES_SQL = f"""
SELECT term, max(rate) AS max_rate, arg_min(book_id, (-rate, book_id)) AS max_book,
       min(rate) AS min_rate, arg_min(book_id, (rate, book_id)) AS min_book
FROM ({TERM_RATES_SQL}) WHERE rate IS NOT NULL GROUP BY term
"""

WIDEST_SPAN_TERMS_SQL = f"""
SELECT rank::INTEGER AS rank, term, span FROM (
  SELECT row_number() OVER (ORDER BY max_rate - min_rate DESC, term) AS rank, term, max_rate - min_rate AS span
  FROM ({TERM_EXTREMES_SQL}))
WHERE rank <= 2
"""

_TOP_LONG = f"""
(SELECT rank, token AS word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, token COLLATE "C") AS rank, token, n
  FROM ({CORPUS_FREQUENCY_SQL}) WHERE length(token) > 7) WHERE rank <= 10)
"""

TOP_LONG_WORDS_SQL = f"SELECT rank::INTEGER AS rank, word AS token, n FROM {_TOP_LONG}"

_SENSES = f"(SELECT w.word, s.sense_rank, s.synset_id FROM {_TOP_LONG} w JOIN lex_senses s ON lower(s.word) = w.word)"

SYNONYMS_SQL = f"""
SELECT w.word, coalesce(l.lemmas, []::VARCHAR[]) AS lemmas, coalesce(len(l.lemmas), 0)::INTEGER AS n_synonyms
FROM {_TOP_LONG} w LEFT JOIN (
  SELECT word, list_sort(list_distinct(flatten(list(y.lemmas)))) AS lemmas
  FROM {_SENSES} s JOIN lex_synsets y USING (synset_id) GROUP BY word) l USING (word)
"""

HYPONYMS_SQL = f"""
SELECT w.word, coalesce(l.lemmas, []::VARCHAR[]) AS lemmas, coalesce(len(l.lemmas), 0)::INTEGER AS n_hyponyms
FROM {_TOP_LONG} w LEFT JOIN (
  SELECT word, list_sort(list_distinct(flatten(list(y.lemmas)))) AS lemmas
  FROM (SELECT DISTINCT s.word, h.child_id FROM {_SENSES} s JOIN lex_hyponyms h ON h.parent_id = s.synset_id) c
  JOIN lex_synsets y ON y.synset_id = c.child_id GROUP BY word) l USING (word)
"""

WORD_SENSES_SQL = f"""
SELECT s.word, s.sense_rank, s.synset_id, y.definition, y.lemmas
FROM {_SENSES} s LEFT JOIN lex_synsets y USING (synset_id)
"""

RICHEST_WORD_SQL = f"""
(SELECT 'synonyms' AS measure, word, n_synonyms AS n FROM ({SYNONYMS_SQL}) ORDER BY n_synonyms DESC, word COLLATE "C" LIMIT 1)
UNION ALL
(SELECT 'hyponyms' AS measure, word, n_hyponyms AS n FROM ({HYPONYMS_SQL}) ORDER BY n_hyponyms DESC, word COLLATE "C" LIMIT 1)
"""

LEXICON_REPORT_SQL = f"""
SELECT w.rank::INTEGER AS rank, w.word, w.n, s.n_synonyms, h.n_hyponyms
FROM {_TOP_LONG} w JOIN ({SYNONYMS_SQL}) s USING (word) JOIN ({HYPONYMS_SQL}) h USING (word)
"""

_TOKENS_AT = f"""
(SELECT book_id, token, row_number() OVER (PARTITION BY book_id ORDER BY line_no, line_id, i) - 1 AS pos
 FROM (SELECT book_id, line_no, line_id, unnest(regexp_extract_all(text, {_WP})) AS token,
              generate_subscripts(regexp_extract_all(text, {_WP}), 1) AS i FROM {_CLEAN}))
"""


def concordance_sql(term: str, books: str = "TRUE", context: int = 5, cap: int = 25) -> str:
    """DuckDB statement for the concordance of ``term`` over books matching ``books``."""
    return f"""
WITH g AS (SELECT * FROM {_TOKENS_AT} WHERE {books}),
h AS (SELECT book_id, pos, token AS hit FROM (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY pos) AS r FROM g WHERE lower(token) = '{term}')
      WHERE r <= {cap})
SELECT h.book_id, h.pos::BIGINT AS pos,
  coalesce((SELECT string_agg(token, ' ' ORDER BY pos) FROM g
            WHERE g.book_id = h.book_id AND g.pos BETWEEN h.pos - {context} AND h.pos - 1), '') AS left_context,
  h.hit,
  coalesce((SELECT string_agg(token, ' ' ORDER BY pos) FROM g
            WHERE g.book_id = h.book_id AND g.pos BETWEEN h.pos + 1 AND h.pos + {context}), '') AS right_context
FROM h
"""


CONCORDANCE_SQL = concordance_sql("will")

CONTRAST_CONCORDANCE_SQL = f"""
WITH pick AS (SELECT term, max_book, min_book FROM ({TERM_EXTREMES_SQL})
              ORDER BY max_rate - min_rate DESC, term LIMIT 1),
roles AS (SELECT 'most' AS role, max_book AS book_id, term FROM pick
          UNION ALL SELECT 'least', min_book, term FROM pick),
g AS (SELECT * FROM {_TOKENS_AT} WHERE book_id IN (SELECT book_id FROM roles)),
h AS (SELECT r.role, g.book_id, r.term, g.pos, g.token AS hit,
             row_number() OVER (PARTITION BY r.role ORDER BY g.pos) AS k
      FROM g JOIN roles r ON r.book_id = g.book_id WHERE lower(g.token) = r.term)
SELECT h.role, h.book_id, h.term, h.pos::BIGINT AS pos,
  coalesce((SELECT string_agg(token, ' ' ORDER BY pos) FROM g
            WHERE g.book_id = h.book_id AND g.pos BETWEEN h.pos - 5 AND h.pos - 1), '') AS left_context,
  h.hit,
  coalesce((SELECT string_agg(token, ' ' ORDER BY pos) FROM g
            WHERE g.book_id = h.book_id AND g.pos BETWEEN h.pos + 1 AND h.pos + 5), '') AS right_context
FROM h WHERE k <= 25
"""

WORD_POSITIONS_SQL = f"""
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY line_no, line_id, i) - 1)::BIGINT AS pos, line_id, line_no, token
FROM (SELECT book_id, line_no, line_id, unnest(regexp_extract_all(text, {_WP})) AS token,
             generate_subscripts(regexp_extract_all(text, {_WP}), 1) AS i FROM {_CLEAN})
"""

WORD_FIRST_USE_SQL = f"""
WITH w AS (SELECT DISTINCT book_id, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}_]+'))) AS token FROM {_CLEAN})
SELECT token, count(DISTINCT book_id)::BIGINT AS n_books, count(DISTINCT author)::BIGINT AS n_authors, min(year) AS first_year,
       max(year) AS last_year, arg_min(book_id, (year, book_id)) FILTER (year IS NOT NULL) AS first_book
FROM w LEFT JOIN books USING (book_id) GROUP BY token
"""

BOOK_KEYWORDS_SQL = f"""
WITH w AS (SELECT book_id, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS token FROM {_CLEAN}),
langs AS (SELECT book_id, coalesce(min(lang), '') AS lang FROM book_lines GROUP BY book_id),
c AS (SELECT book_id, lang, token, count(*) AS n FROM w JOIN langs USING (book_id) GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY lang, token) - n AS m, sum(n) OVER (PARTITION BY book_id) AS nn,
             sum(n) OVER (PARTITION BY lang) - sum(n) OVER (PARTITION BY book_id) AS mm FROM c),
k AS (SELECT *, round(2 * (n * ln(n / (nn * ((n + m) / (nn + mm))))
                       + CASE WHEN m > 0 THEN m * ln(m / (mm * ((n + m) / (nn + mm)))) ELSE 0 END), 4) AS keyness
      FROM t WHERE mm > 0 AND n / nn > m / mm)
SELECT book_id, rank::INTEGER AS rank, token, n::BIGINT AS n, m::BIGINT AS n_others, keyness
FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY keyness DESC, token COLLATE "C") AS rank FROM k) WHERE rank <= 10
"""

CONCEPT_FREQUENCY_SQL = f"""
WITH RECURSIVE ids AS (SELECT DISTINCT synset_id FROM lex_synsets WHERE synset_id IS NOT NULL),
w AS (SELECT lower(word) AS token, count(*) AS n FROM (SELECT unnest(regexp_extract_all(text, '\\p{{L}}+')) AS word FROM {_CLEAN}) GROUP BY ALL),
s AS (SELECT DISTINCT lower(word) AS token, synset_id FROM lex_senses SEMI JOIN ids USING (synset_id)),
own AS (SELECT synset_id, sum(n / m) AS n_own FROM w JOIN (SELECT *, count(*) OVER (PARTITION BY token) AS m FROM s) USING (token) GROUP BY ALL),
up AS (SELECT synset_id, synset_id AS above FROM ids
       UNION SELECT u.synset_id, parent_id FROM up u JOIN lex_hyponyms ON child_id = above WHERE parent_id IN (FROM ids)),
t AS (SELECT above AS synset_id, sum(n_own) AS n_total FROM up JOIN own USING (synset_id) GROUP BY ALL)
SELECT synset_id, coalesce(n_own, 0) AS n_own, coalesce(n_total, 0) AS n_total,
       round(ln((SELECT sum(n_own) FROM own) / n_total), 6) AS information
FROM ids LEFT JOIN own USING (synset_id) LEFT JOIN t USING (synset_id)
"""

_BOOK_WORDS = f"""
c AS (SELECT book_id, token, count(*) AS n
      FROM (SELECT book_id, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS token FROM {_CLEAN}) GROUP BY ALL)
"""

SIMILAR_BOOKS_SQL = f"""
WITH {_BOOK_WORDS},
w AS (SELECT book_id, token, n * ln((SELECT count(DISTINCT book_id) FROM c) / count(*) OVER (PARTITION BY token)) AS weight FROM c),
l AS (SELECT book_id, sqrt(sum(weight * weight)) AS length FROM w GROUP BY book_id HAVING length > 0),
s AS (SELECT a.book_id, b.book_id AS other_id, sum(a.weight * b.weight) AS product
      FROM w a JOIN w b ON a.token = b.token AND a.book_id <> b.book_id GROUP BY ALL),
r AS (SELECT s.book_id, other_id, round(product / (a.length * b.length), 6) AS similarity
      FROM s JOIN l a ON a.book_id = s.book_id JOIN l b ON b.book_id = other_id)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, other_id)::INTEGER AS rank, other_id, similarity
FROM r WHERE similarity > 0 QUALIFY rank <= 10
"""

AUTHOR_ATTRIBUTION_SQL = f"""
WITH {_BOOK_WORDS},
m AS (SELECT token FROM c GROUP BY token ORDER BY sum(n) DESC, token COLLATE "C" LIMIT 100),
b AS (SELECT book_id, author, sum(n) AS total FROM c LEFT JOIN books USING (book_id) GROUP BY ALL),
s AS (SELECT book_id, author, token, coalesce(n, 0) / total AS share FROM b CROSS JOIN m LEFT JOIN c USING (book_id, token)),
z AS (SELECT book_id, author, token,
             CASE WHEN max(share) OVER t > min(share) OVER t THEN (share - avg(share) OVER t) / stddev_pop(share) OVER t ELSE 0 END AS score
      FROM s WINDOW t AS (PARTITION BY token)),
p AS (SELECT b.book_id, z.author, token, avg(score) AS mean FROM b JOIN z ON z.book_id <> b.book_id WHERE z.author IS NOT NULL GROUP BY ALL),
d AS (SELECT p.book_id, p.author, round(avg(abs(score - mean)), 6) AS distance FROM p JOIN z ON z.book_id = p.book_id AND z.token = p.token GROUP BY ALL)
SELECT b.book_id, b.author, d.author AS likely_author, distance FROM b LEFT JOIN d ON d.book_id = b.book_id
QUALIFY row_number() OVER (PARTITION BY b.book_id ORDER BY distance, d.author COLLATE "C") = 1
"""
