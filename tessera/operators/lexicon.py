"""Lexicon lookups: senses, synonyms and direct hyponyms of a list of words.

The lexicon tables (senses, synonym sets, hyponym links) are fixed reference
data that does not grow with the corpus, and the word list is a bounded
top-k, so every join here is between small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def _empty_strings():
    return F.array().cast("array<string>")


def word_senses(words: DataFrame, senses: DataFrame, skip_last_sense: bool = False) -> DataFrame:
    """``(word, sense_rank, synset_id)``: lexicon senses whose word equals ``word`` ignoring case.

    With ``skip_last_sense`` each word's sense of highest rank is left out.
    """
    matched = words.select("word").join(
        senses.select(F.lower("word").alias("word"), "sense_rank", "synset_id"), "word"
    )
    if skip_last_sense:
        top = F.max("sense_rank").over(Window.partitionBy("word"))
        matched = matched.withColumn("_top", top).where(F.col("sense_rank") < F.col("_top")).drop("_top")
    return matched


def senses_with_definitions(words: DataFrame, senses: DataFrame, synsets: DataFrame) -> DataFrame:
    """Each sense of each word with its definition and lemmas (null when the set is missing)."""
    return word_senses(words, senses).join(
        synsets.select("synset_id", "definition", "lemmas"), "synset_id", "left"
    ).select("word", "sense_rank", "synset_id", "definition", "lemmas")


def _lemma_sets(words: DataFrame, sets: DataFrame, synsets: DataFrame, count: str) -> DataFrame:
    lemmas = (
        sets.join(synsets.select("synset_id", "lemmas"), "synset_id")
        .select("word", F.explode("lemmas").alias("lemma"))
        .groupBy("word")
        .agg(F.array_sort(F.collect_set("lemma")).alias("lemmas"))
    )
    return words.select("word").join(lemmas, "word", "left").select(
        "word",
        F.coalesce("lemmas", _empty_strings()).alias("lemmas"),
        F.coalesce(F.size("lemmas"), F.lit(0)).cast("int").alias(count),
    )


def synonyms(words: DataFrame, senses: DataFrame, synsets: DataFrame, skip_last_sense: bool = False) -> DataFrame:
    """Distinct lemmas over all senses of each word (the word itself included), and their number."""
    sets = word_senses(words, senses, skip_last_sense).select("word", "synset_id")
    return _lemma_sets(words, sets, synsets, "n_synonyms")


def hyponyms(
    words: DataFrame, senses: DataFrame, synsets: DataFrame, links: DataFrame, skip_last_sense: bool = False
) -> DataFrame:
    """Distinct lemmas of the direct hyponyms of all senses of each word, and their number."""
    parents = word_senses(words, senses, skip_last_sense).select("word", F.col("synset_id").alias("parent_id"))
    children = (
        parents.join(links.select("parent_id", "child_id"), "parent_id")
        .select("word", F.col("child_id").alias("synset_id"))
        .distinct()
    )
    return _lemma_sets(words, children, synsets, "n_hyponyms")


def richest_word(expansions: DataFrame, measure: str, count: str) -> DataFrame:
    """The word with the largest ``count`` (ties: smallest word), as ``(measure, word, n)``."""
    best = expansions.orderBy(F.col(count).desc(), "word").limit(1)
    return best.select(F.lit(measure).alias("measure"), "word", F.col(count).cast("int").alias("n"))


def concept_counts(words: DataFrame, senses: DataFrame, synsets: DataFrame) -> DataFrame:
    """``(synset_id, n_own)``: occurrences of each concept, a word's ``n`` shared evenly among its senses.

    ``words`` has one row ``(token, n)`` for each lower-cased word. Words are
    found in the lexicon whatever their case there. Senses without an entry in
    ``synsets`` don't count.
    """
    meant = senses.select(F.lower("word").alias("token"), "synset_id").distinct().join(synsets, "synset_id", "left_semi")
    of_word = meant.groupBy("token").agg(F.collect_list("synset_id").alias("found"))
    shared = words.join(of_word, "token").select(F.explode("found").alias("synset_id"), (F.col("n") / F.size("found")).alias("share"))
    return shared.groupBy("synset_id").agg(F.sum("share").alias("n_own"))


def concepts_above(concepts: DataFrame, links: DataFrame) -> DataFrame:
    """``(synset_id, above)``: each of the ``concepts`` with itself and every concept that it is a kind of.

    One turn for each level of the lexicon. Pairs found before are left out of
    the next turn, so repeated links and circles do no harm.
    """
    up = links.where("parent_id <> child_id").select(F.col("child_id").alias("at"), F.col("parent_id").alias("next")).distinct()
    new = stored(concepts.select("synset_id", F.col("synset_id").alias("above")).distinct(), "concepts_above")
    found = new
    while new.head(1):
        higher = new.join(up, F.col("above") == F.col("at")).select("synset_id", F.col("next").alias("above")).distinct()
        new = stored(higher.join(found, ["synset_id", "above"], "left_anti"), "concepts_above")
        found = found.unionByName(new)
    return found


def concept_frequency(words: DataFrame, senses: DataFrame, synsets: DataFrame, links: DataFrame) -> DataFrame:
    """``(synset_id, n_own, n_total, information)`` of every concept.

    ``n_total`` adds the occurrences of all concepts below, each once however
    many ways lead there. ``information`` is ``-ln`` of its share of all
    occurrences: little for general concepts, null for those never spoken of.
    """
    known = synsets.where("synset_id IS NOT NULL").select("synset_id").distinct()
    own = stored(concept_counts(words, senses, known), "concept_counts")
    everything = own.agg(F.sum("n_own")).first()[0] or 0.0
    for end in ("parent_id", "child_id"):
        links = links.join(known.withColumnRenamed("synset_id", end), end, "left_semi")
    totals = concepts_above(own, links).join(own, "synset_id").groupBy("above").agg(F.sum("n_own").alias("n_total"))
    return (
        known.join(own, "synset_id", "left")
        .join(totals.withColumnRenamed("above", "synset_id"), "synset_id", "left")
        .fillna(0.0, ["n_own", "n_total"])
        .withColumn("information", F.round(F.log(F.try_divide(F.lit(everything), "n_total")), 6))
    )
