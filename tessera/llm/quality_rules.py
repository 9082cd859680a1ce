"""Quality rules for web text: a table of thresholds that becomes one projection of Spark expressions."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Very common words of each language; running text has some of them, lists and word salad have few.
STOP_WORDS = {
    "en": ("the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "it", "for", "was", "on", "are", "as"),
    "de": ("der", "die", "das", "und", "ist", "in", "zu", "den", "mit", "von", "für", "auf", "nicht", "ein", "eine", "im"),
    "fr": ("le", "la", "les", "de", "des", "et", "est", "un", "une", "du", "en", "que", "qui", "dans", "pour", "pas", "au"),
    "es": ("el", "la", "los", "las", "de", "y", "que", "en", "un", "una", "es", "con", "por", "para", "se", "del", "al"),
}


class Rule(NamedTuple):
    """A text of ``from_words`` words or more must have from ``least`` to ``most`` of ``value``, for each of ``per`` if given."""

    name: str
    value: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# What every kept text must meet, and what else tells prose from junk. Values are SQL over the measures below.
BASE_RULES = (
    Rule("words", "n_words", least=10),
    Rule("repeated_words", "100 * n_repeat_words", "n_words", most=20),
)
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", least=2, most=14),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("listed_lines", "n_listed_lines", "n_lines", most=0.9),
    Rule("cut_lines", "n_cut_lines", "n_lines", most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
)


def with_value(value: Column, use) -> Column:
    """``use`` of a value that is computed once, though ``use`` may name it in every step of a loop."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text.

    Each place gets a hash of the run that begins there; the shorter runs at
    the end equal no other. Only if some hashes are equal are they sorted
    with their places, so that equal runs stand side by side; each repeated
    run then adds the words that the one before it hasn't covered.
    """
    run_at = lambda hs: F.transform(hs, lambda _, i: F.xxhash64(*[F.get(hs, i + k) for k in range(window)]))
    placed = lambda rs: F.sort_array(F.transform(rs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
    same = lambda rs, i, j: F.coalesce(F.get(rs, i)["run"] == F.get(rs, j)["run"], F.lit(False))
    repeated = lambda rs: F.sort_array(F.transform(F.filter(rs, lambda _, i: same(rs, i, i - 1) | same(rs, i, i + 1)), lambda r: r["at"]))
    covered = lambda at: F.aggregate(
        F.transform(at, lambda a, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - a, F.lit(window)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    count = lambda rs: F.when(F.size(F.array_distinct(rs)) == F.size(rs), F.lit(0).cast("long")).otherwise(
        with_value(with_value(placed(rs), repeated), covered)
    )
    return with_value(with_value(F.transform(words, lambda w: F.xxhash64(w)), run_at), count)


def text_measures() -> dict[str, Column]:
    """The words of a text, its lines that have a word, and counts over its characters."""
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(SPACES))
    return {
        "words": F.when(trimmed != "", F.split(trimmed, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>")),
        "lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
    }


def word_measures() -> dict[str, Column]:
    """Counts over the ``words`` and ``lines`` of a text."""
    words, lines = F.col("words"), F.col("lines")
    count = lambda items, test: F.size(F.filter(items, test)).cast("long")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_stop_words": count(words, lambda w: w.isin(sorted(set().union(*STOP_WORDS.values())))),
        "n_listed_lines": count(lines, lambda line: F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•")),
        "n_cut_lines": count(lines, lambda line: line.endswith("...") | line.endswith("…")),
    }


def passes(rule: Rule) -> Column:
    value = F.try_divide(F.expr(rule.value), F.col(rule.per)) if rule.per else F.expr(rule.value)
    tests = [value >= rule.least] if rule.least is not None else []
    tests += [value <= rule.most] if rule.most is not None else []
    return (F.col("n_words") < F.greatest(F.lit(rule.from_words), F.lit(1))) | reduce(lambda a, b: a & b, tests)


def all_pass(rules: tuple[Rule, ...]) -> Column:
    return reduce(lambda a, b: a & b, map(passes, rules), F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` of every document.

    Texts without words fail. Repeated rows are judged alike, and columns
    other than ``doc_id`` and ``text`` aren't read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measured = texts.select("doc_id", *[c.alias(name) for name, c in text_measures().items()])
    measured = measured.select("*", *[c.alias(name) for name, c in word_measures().items()]).drop("words", "lines")
    failed = (F.col("n_words") < 1) | ~all_pass(BASE_RULES)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & all_pass(rules))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length, symbol, line and repetition measures of every document, and whether the rules keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(read_table(spark, sf_dir, "documents")).select("doc_id", *measures, "base_failed", "kept")
