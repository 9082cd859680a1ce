"""Tokenizer expressions and word lists.

Each tokenizer is a Column expression producing an array of tokens for one
line, evaluated by the JVM regex engine inside whole-stage code generation.
The five rules give different answers on the same text and are kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of characters other than space, tab, line feed, carriage return and form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Maximal runs of ASCII letters, digits and underscore.
ASCII_WORD = r"[A-Za-z0-9_]+"
# One character that is not an ASCII letter, digit or underscore.
NON_WORD_CHAR = r"[^A-Za-z0-9_]"
# A run of white space, or one character other than a word character, full
# stop or brace that is followed by white space (earliest match is cut first).
SENTENCE_SEPARATOR = r"[ \t\n\x0B\f\r]+|[^A-Za-z0-9_.{}][ \t\n\x0B\f\r]+"
# Maximal runs of Unicode letters, and of Unicode letters, digits and underscore.
LETTER_RUN = r"\p{L}+"
APOSTROPHE_WORD = r"\p{L}+(?:'\p{L}+)*"
WORD = r"[\p{L}\p{N}_]+"
# Runs of Unicode letters, digits and underscore, or runs of other non-space characters.
WORD_OR_PUNCT = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{IsWhite_Space}]+"

# Stop entries removed (exactly, case-sensitive) before content-word counting:
# eight marks, then thirty-one words.
STOP_WORDS = (
    "(", ")", ",", "-", "--", ".", "{", "}",
    "I", "a", "about", "an", "are", "as", "at", "be", "by", "com", "for", "from", "how", "in",
    "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "what", "when", "where",
    "who", "will", "with", "www",
)

# Modal verbs whose rates the corpus jobs compare by default.
MODAL_VERBS = ("can", "could", "may", "might", "must", "will", "would", "should")

LETTERS = tuple("abcdefghijklmnopqrstuvwxyz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_all(text: str | Column, pattern: str) -> Column:
    """All matches of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def whitespace_split(text: str | Column) -> Column:
    """Tokens separated by white space; case and punctuation kept, no empty tokens."""
    return extract_all(text, WHITESPACE_TOKEN)


def ascii_words(text: str | Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscore ('café' gives 'caf')."""
    return F.transform(extract_all(text, ASCII_WORD), lambda w: F.lower(w))


def non_word_split(text: str | Column, empties: str = "drop") -> Column:
    """Lower-case and cut at every single non-word character.

    ``empties``: ``drop`` keeps non-empty fields; ``keep`` returns every field;
    ``jvm`` removes trailing empty fields, except that an empty line yields one
    empty field.
    """
    lowered = F.lower(_col(text))
    if empties == "drop":
        return F.filter(F.split(lowered, NON_WORD_CHAR), lambda t: t != "")
    if empties == "keep":
        return F.when(lowered == "", F.array(F.lit(""))).otherwise(F.split(lowered, NON_WORD_CHAR))
    if empties == "jvm":
        stripped = F.regexp_replace(lowered, NON_WORD_CHAR + "+$", "")
        return (
            F.when(lowered == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, NON_WORD_CHAR))
        )
    raise ValueError(f"empties must be drop, keep or jvm, not {empties!r}")


def sentence_words(text: str | Column) -> Column:
    """Lower-cased words that keep their full stops; empty fields dropped."""
    return F.filter(F.split(F.lower(_col(text)), SENTENCE_SEPARATOR), lambda t: t != "")


def characters(text: str | Column) -> Column:
    """Every code point of the lower-cased text (empty text gives none)."""
    return F.filter(F.split(F.lower(_col(text)), ""), lambda c: c != "")


def word_punct(text: str | Column) -> Column:
    """Runs of word characters and runs of punctuation, case kept."""
    return extract_all(text, WORD_OR_PUNCT)


def space_split(value: str | Column, empties: str = "drop") -> Column:
    """Cut at every single space (U+0020).

    ``drop`` keeps non-empty fields; ``jvm`` removes trailing empty fields and
    gives one empty token for an empty value.
    """
    v = _col(value)
    if empties == "drop":
        return F.filter(F.split(v, " "), lambda t: t != "")
    if empties == "jvm":
        stripped = F.rtrim(v)
        return (
            F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " "))
        )
    raise ValueError(f"empties must be drop or jvm, not {empties!r}")
