"""Words that differ by one letter, grouped under the spelling that the corpus prefers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

SHORTEST = 5
LEAST_COUNT = 3

LETTERS = re.compile("[a-zÀ-ÿ]+")

# Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 20


class Acceptor:
    """The smallest automaton that accepts exactly the given words; ``words`` must be sorted.

    A state is a number; ``states`` has for each whether a word ends there,
    and the next state for each letter.
    """

    def __init__(self, words: Iterable[str]):
        self.states: list[tuple[bool, dict[str, int]]] = []
        self._numbers: dict[tuple, int] = {}
        self._open: list[tuple[str, dict[str, int]]] = [("", {})]
        self._ends: list[bool] = [False]
        last = ""
        for word in words:
            shared = len(commonprefix([last, word]))
            self._close(shared)
            self._open += [(letter, {}) for letter in word[shared:]]
            self._ends += [False] * (len(word) - shared)
            self._ends[-1] = True
            last = word
        self._close(0)
        self.start = len(self.states)
        self.states.append((self._ends[0], self._open[0][1]))

    def _close(self, depth: int) -> None:
        """States further than ``depth`` letters from the start are complete: equal ones become one."""
        while len(self._open) > depth + 1:
            letter, arcs = self._open.pop()
            key = (self._ends.pop(), *arcs.items())
            if key not in self._numbers:
                self._numbers[key] = len(self.states)
                self.states.append((key[0], arcs))
            self._open[-1][1][letter] = self._numbers[key]

    def common_endings(self, a: int, b: int, not_first: str = "") -> Iterator[str]:
        """Everything that leads from both states to the end of a word, unless it begins with ``not_first``."""
        waiting = [(a, b, "")]
        while waiting:
            a, b, letters = waiting.pop()
            (a_ends, a_arcs), (b_ends, b_arcs) = self.states[a], self.states[b]
            if a_ends and b_ends:
                yield letters
            for letter in a_arcs.keys() & b_arcs.keys():
                if letters or letter != not_first:
                    waiting.append((a_arcs[letter], b_arcs[letter], letters + letter))

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words with one letter replaced or left out in the second, each pair once.

        The automaton is composed with a one-edit transducer and with itself:
        both copies read the same letters, take one edit, and then go on in
        step. A letter left out of a run of equal ones counts as its last.
        """
        waiting = [(self.start, "")]
        while waiting:
            state, before = waiting.pop()
            arcs = self.states[state][1]
            for (x, a), (y, b) in combinations(arcs.items(), 2):
                for ending in self.common_endings(a, b):
                    yield before + x + ending, before + y + ending
            for letter, following in arcs.items():
                for ending in self.common_endings(following, state, letter):
                    yield before + letter + ending, before + ending
                waiting.append((following, before + letter))


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(word, n)``: runs of Latin letters in ``text``, A-Z lower-cased, of ``shortest`` letters or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in LETTERS.findall((text.as_py() or b"").lower().decode()) if len(w) >= shortest)
                if len(counts) > COUNTED_AT_ONCE:
                    yield packed()
                    counts.clear()
        yield packed()

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each of the ``(word, n)`` that has words one edit away; ``best`` is the most frequent.

    Two words with one edit between them share their first half or the rest.
    So each word goes to the words with the same beginning and to those with
    the same ending, once for each length that the shorter of a pair can have.
    What follows the shared part makes an automaton for each such group.
    """
    size, length = F.length("word"), F.col("length")
    half = F.floor(length / 2).cast("int")
    groups = (
        words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
        .withColumn("shared", F.when(F.col("backward"), F.right("word", length - half)).otherwise(F.left("word", half)))
        .repartition("length", "backward", "shared")
        .sortWithinPartitions("length", "backward", "shared")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[str, int, int, str]] = []
        for (length, backward, shared), group in groupby(rows, lambda row: row[:3]):
            members = [(word, n) for *_, word, n in group]
            if len(members) < 2:
                continue
            at = len(shared)
            own = {(word[-at - 1 :: -1] if at < len(word) else "") if backward else word[at:]: (word, n) for word, n in members}
            near: dict[str, list] = {}
            for a, b in Acceptor(sorted(own)).one_edit_pairs():
                # Pairs of the longer length have a group of their own, and so have pairs that also share their first half.
                if min(len(a), len(b)) + at == length and not (backward and a[1:] == b):
                    for one, other in ((own[a], own[b]), (own[b], own[a])):
                        near.setdefault(one[0], []).append((-other[1], other[0]))
            found += [(word, len(others), *min(others)) for word, others in near.items()]
            if len(found) > 10_000:
                yield packed(found)
                found = []
        yield packed(found)

    def packed(found: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "minus_n", "form"])

    pairs = groups.select("length", "backward", "shared", "word", "n").mapInArrow(run, "word string, n_near long, minus_n long, form string")
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best"))


def roots(links: DataFrame) -> DataFrame:
    """``(word, root)``: where the ``(word, form)`` links lead in the end. Links must not form a circle.

    Each turn doubles the distance that every word has come.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of the texts.

    ``n_near`` other words differ from it by one letter more, less or
    replaced. The most frequent of these (the first in code-point order among
    equals) is its ``form`` if it occurs ``times`` as often or more; ``root``
    is the last of the forms that follow, or the word itself. Null and empty
    texts have no words, repeated rows count again, and columns other than
    ``text`` are not read.
    """
    words = stored(word_counts(docs, shortest).where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    preferred = F.col("form_n") >= times * F.col("n")
    variants = stored(
        near.select(
            "word", F.when(preferred, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(preferred, F.col("form_n")).alias("form_n")
        ),
        "variants",
    )
    ends = roots(variants.where("form IS NOT NULL"))
    return variants.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
