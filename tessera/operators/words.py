"""Token tables, word counts, stop-word removal, ranking and frequency spectra."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from .ordering import global_positions


def explode_tokens(lines: DataFrame, tokens: Column, keep: Iterable[str] = ("line_id",), token: str = "token") -> DataFrame:
    """One row per token of each line: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(tokens).alias("pos", token))


def whitespace_tokens(lines: DataFrame, keep: Iterable[str] = ("line_id", "book_id")) -> DataFrame:
    """Tokens split on white space, case and punctuation kept."""
    return explode_tokens(lines, T.whitespace_split("text"), keep)


def word_tokens(lines: DataFrame, empties: str = "drop", keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Lower-cased fields cut at single non-word characters, with a rule for empty fields."""
    return explode_tokens(lines, T.non_word_split("text", empties), keep)


def sentence_tokens(lines: DataFrame, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Lower-cased words that keep full stops, for bigram work."""
    return explode_tokens(lines, T.sentence_words("text"), keep)


def character_tokens(lines: DataFrame, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """One row per lower-cased character (code point)."""
    return explode_tokens(lines, T.characters("text"), keep, token="ch")


def word_punct_tokens(lines: DataFrame, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Runs of word characters and runs of punctuation, case kept."""
    return explode_tokens(lines, T.word_punct("text"), keep)


def count_values(tokens: DataFrame, name: str = "token") -> DataFrame:
    """``(token, n)``: occurrences of each value (partial counts before the shuffle)."""
    return tokens.groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def ascii_word_rows(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per lower-cased ASCII word: the ``keep`` columns and ``token``."""
    return lines.select(*keep, F.explode(T.extract_all("text", T.ASCII_WORD)).alias("w")).select(
        *keep, F.lower("w").alias("token")
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Lower-cased ASCII words and their counts."""
    return count_values(ascii_word_rows(lines))


def remove_stop_words(tokens: DataFrame, stop_words: Iterable[str] = T.STOP_WORDS, column: str = "token") -> DataFrame:
    """Drop rows whose token exactly equals (case-sensitive) a stop entry (a hashed set test)."""
    return tokens.where(~F.col(column).isin(list(dict.fromkeys(stop_words))))


def content_word_count(lines: DataFrame, stop_words: Iterable[str] = T.STOP_WORDS) -> DataFrame:
    """White-space tokens, case and punctuation kept, counted after exact stop-word removal."""
    tokens = lines.select(F.explode(T.whitespace_split("text")).alias("token"))
    return count_values(remove_stop_words(tokens, stop_words))


def frequency_spectrum(counts: DataFrame, n: str = "n") -> DataFrame:
    """``(n, n_words)``: for each count, how many distinct tokens occur that often."""
    return counts.groupBy(F.col(n).alias("n")).agg(F.count(F.lit(1)).alias("n_words"))


def corpus_spectrum(lines: DataFrame, stop_words: Iterable[str] = T.STOP_WORDS) -> DataFrame:
    """Text to content-word counts to frequency spectrum, as one plan."""
    return frequency_spectrum(content_word_count(lines, stop_words))


def rank_by_frequency(counts: DataFrame, key: str = "token", n: str = "n") -> DataFrame:
    """Every row with its 1-based ``rank`` by falling ``n``, then ``key`` ascending.

    Distributed: a range-partitioned sort plus per-partition offsets (no
    single-task window over the vocabulary).
    """
    return global_positions(counts, [F.col(n).desc(), F.col(key).asc()]).select(
        F.col("rank").cast("bigint"), key, n
    )


def top_slice(counts: DataFrame, k: int, offset: int = 0, key: str = "token", n: str = "n") -> DataFrame:
    """Ranks ``offset + 1`` to ``offset + k`` of the ranking by falling ``n``, then ``key``.

    A bounded top-k: each task keeps its best ``offset + k`` rows and only those
    meet in the final step.
    """
    best = counts.orderBy(F.col(n).desc(), F.col(key).asc()).limit(offset + k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col(n).desc(), F.col(key).asc())))
    return ranked.where(F.col("rank") > offset).select("rank", key, n)


def head_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` words (lower-cased ASCII runs) of the given lines in reading order.

    Each line with words gives at least one, so only the first ``k`` such lines
    (a bounded top-k by ``line_no``, ``line_id``) are read further.
    """
    first = (
        lines.select("line_id", "line_no", T.ascii_words("text").alias("words"))
        .where(F.size("words") > 0)
        .orderBy("line_no", "line_id")
        .limit(k)
    )
    words = first.select("line_no", "line_id", F.posexplode("words").alias("wpos", "token"))
    numbered = words.withColumn("pos", F.row_number().over(Window.orderBy("line_no", "line_id", "wpos")))
    return numbered.where(F.col("pos") <= k).select(F.col("pos").cast("int"), "token")


def keep_terms(tokens: DataFrame, allowed: Iterable[str], column: str = "token") -> DataFrame:
    """Rows whose token is one of ``allowed`` (a hashed set test)."""
    return tokens.where(F.col(column).isin(list(dict.fromkeys(allowed))))


def long_words(counts: DataFrame, longer_than: int = 7, column: str = "token") -> DataFrame:
    """Rows whose token has more than ``longer_than`` characters (code points)."""
    return counts.where(F.length(column) > longer_than)


def sort_by_frequency(df: DataFrame, value: str = "n", key: str = "token", within_partitions: bool = False) -> DataFrame:
    """Rows by falling ``value``, then ``key``: a total, range-partitioned sort, or a sort inside each partition."""
    order = [F.col(value).desc(), F.col(key).asc()]
    return df.sortWithinPartitions(*order) if within_partitions else df.orderBy(*order)


def head_rows(df: DataFrame, n: int, order_by: Iterable[Column | str]) -> DataFrame:
    """The first ``n`` rows in the given total order (a bounded top-n, partial per task)."""
    return df.orderBy(*order_by).limit(n)
