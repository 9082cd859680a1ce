"""Operators over documents: small made-up rows against brute force, with odd rows in every table."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import context_mixing, decontaminate, language, personal_data, quality_model, quality_rules, simhash, source_mix
from tessera.operators.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string, row string"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, text, "en", source(i), len(text or ""), "h", "r") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice("the of river stone walks under old bright green seven houses and in".split()) + draw.choice(["", "", ".", "\n"]) for _ in range(n))


ODD = [None, "", "  \n ", "one", "two words", "x\x00y é ß 中文", "long " * 30000, prose(1), prose(1), prose(1) + " more"]
TEXTS = [*ODD, *map(prose, range(2, 30))]


def test_masks_cover_every_small_difference():
    masks = simhash.covering_masks(list(range(64)), 3)
    draw = random.Random(3)
    for _ in range(2000):
        difference = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(not difference & mask for mask in masks)


@pytest.mark.parametrize("bucket_size", [4096, 2])
def test_near_links_connect_what_brute_force_connects(spark, bucket_size):
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(25)})
    rows = spark.createDataFrame([(i, simhash.signed(p)) for i, p in enumerate(prints)], "doc long, print long")
    found = {r.node: r.component for r in components(simhash.near_links(rows, bucket_size=bucket_size), "a", "b").collect()}
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_near_duplicates_keep_one_of_each_group(spark):
    kept = {r.doc_id for r in simhash.without_near_duplicates(documents(spark, TEXTS)).collect()}
    assert 0 in kept and 1 not in kept and 7 in kept and 8 not in kept
    assert simhash.near_duplicates(documents(spark, TEXTS).limit(0)).count() == 0


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (None, 5), (60, 61)], "a long, b long")
    assert {(r.node, r.component) for r in components(links, "a", "b").collect()} == {(i, 0) for i in range(41)} | {(60, 60), (61, 60)}


def test_quality_measures_match_brute_force(spark):
    for r in quality_rules.judge_quality(documents(spark, [*TEXTS, "a b c d e f a b c d e x", "* p\n* p\nq..."])).collect():
        text = [*TEXTS, "a b c d e f a b c d e x", "* p\n* p\nq..."][r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.kept and r.base_failed)


def test_benchmark_windows_match_brute_force(spark):
    items = [(1, " ".join(prose(5).split()[3:20])), (2, "Stone walks"), (3, None), (4, "..."), (1, "Stone walks"), (None, "seven houses")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for at_once in (400_000, 5):  # once in one pass, once in several
        for r in decontaminate.benchmark_hits(documents(spark, TEXTS), benchmark, at_once=at_once).collect():
            text, hit, names = words(TEXTS[r.row.doc_id]), set(), set()
            for item, passage in items:
                window = words(passage)
                n = min(10, len(window))
                for i in range(len(text) - n + 1 if n else 0):
                    if any(text[i : i + n] == window[j : j + n] for j in range(len(window) - n + 1)):
                        hit |= set(range(i, i + n))
                        names |= {str(item)} if item else set()
            assert sum(s.end - s.start for s in r.hits.spans) == len(hit) and set(r.hits["items"]) == names


def test_personal_data_is_found_and_replaced(spark):
    """All addresses and numbers here are made up for the test."""
    text = "Write a.b+c@mail.example.com or 10.0.0.255, not 10.0.0.256; +1 (555) 010-9999; 4111 1111 1111 1111; password=hunter2x é@"
    kinds = [kind for *_, kind in personal_data.personal_spans(text)]
    assert kinds == ["email", "ip", "phone", "card", "account"]
    rows = personal_data.redact_personal_data(documents(spark, [text, None, "", "No data, 12 people."])).collect()
    assert rows[0].text == "Write [EMAIL] or [IP], not 10.0.0.256; [PHONE]; [CARD]; password=[ACCOUNT] é@"
    assert [r.text for r in rows[1:]] == [None, "", "No data, 12 people."]


def test_spans_of_random_text_match_whole_text_patterns():
    draw = random.Random(8)
    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for letters in ("a1.@-+ 25 .9(", "0123456789 -", "00.1+"):
        for _ in range(3000):
            text = "".join(draw.choice(letters) for _ in range(40))
            expected = [(*m.span(), kind) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m[0])]
            assert sorted(expected) == sorted(s for s in personal_data.personal_spans(text) if s[2] in kinds)


def test_long_runs_are_read_once():
    started = time.process_time()
    for run in ("0" * 300_000 + ".1.1.1", "7" * 300_000, "a://" + "b:" * 150_000, "1." * 150_000, "+1" + " " * 300_000):
        personal_data.personal_spans(run)
    assert time.process_time() - started < 20
    assert [s[2] for s in personal_data.personal_spans("0" * 5000 + ".1.1.1")] == ["ip"]


def test_good_texts_may_have_any_length(spark):
    draw = random.Random(3)
    words = ["the", "of", "and", *(f"word{i}" for i in range(30))]
    lines = [" ".join(draw.choices(words, k=100)) + "." for _ in range(10_400)]
    text = "\n".join(lines)  # over a million words
    assert [r.kept for r in quality_rules.judge_quality(documents(spark, [text])).collect()] == [True]


def test_mix_meets_targets_and_copies_at_most_three_times(spark):
    docs = documents(spark, [*map(prose, range(900)), None, ""], lambda i: None if i % 50 == 0 else f"s{i % 7}")
    rows = source_mix.taken_words(docs).collect()
    assert len(rows) == 902 and all(r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.target] += r.taken
        target[r.target] = r.source_size
    assert sum(taken.values()) == pytest.approx(sum(r.size for r in rows), rel=0.01)
    again = source_mix.taken_words(docs.repartition(5)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_training_mix_returns_texts_and_copies(spark):
    docs = documents(spark, [*map(prose, range(90)), None, ""], lambda i: None if i % 9 == 0 else f"s{i % 4}").withColumn("size", F.lit("own"))
    docs = docs.union(docs.where("doc_id < 9"))
    mixed, plain = source_mix.training_mix(docs), source_mix.taken_words(docs)
    assert mixed.columns == [*[c for c in docs.columns if c != "size"], "size", "source_size", "target", "copies", "taken"]
    rows = mixed.collect()
    assert all(r.text == prose(r.doc_id) and r.copies > 0 and r.taken == r.copies * len(r.text.split()) for r in rows)
    assert Counter((r.doc_id, r.taken) for r in rows) == Counter((r.doc_id, r.taken) for r in plain.collect() if r.taken)
    assert source_mix.training_mix(docs.limit(0)).count() == 0


def test_rates_meet_targets_and_follow_the_size(spark):
    draw = random.Random(3)
    sizes = {"big": [draw.choice([0, 5, 80, 300, 40_000]) for _ in range(700)], None: [1, 1, 9, 200], "few": [draw.randint(1, 900) for _ in range(60)], "none": [0, 0]}
    groups = spark.createDataFrame([(s, n, c) for s, all_sizes in sizes.items() for n, c in Counter(all_sizes).items()], "source string, size long, n long")
    wanted = {"big": 0.3 * sum(sizes["big"]), None: 3.0 * 211, "few": 1.7 * sum(sizes["few"]), "none": 0.0}
    targets = spark.createDataFrame([(s, sum(sizes[s]), t) for s, t in wanted.items()], "source string, source_size long, target double")
    rates = {s: {} for s in sizes}
    for r in source_mix.document_rates(groups, targets).collect():
        rates[r.source][r.size] = r.rate / source_mix.RATE_UNIT
    for source, target in wanted.items():
        assert sum(n * rates[source][n] for n in sizes[source]) == pytest.approx(target, rel=1e-5)
        assert all(0 <= rate <= 3 for rate in rates[source].values())
    # One exponent for all documents of a source, up to the limit.
    assert math.log(rates["big"][300]) == pytest.approx(300 / 80 * math.log(rates["big"][80]), rel=1e-3)
    assert rates["few"][max(sizes["few"])] > rates["few"][min(sizes["few"])] >= 1


def test_capped_targets_share_the_rest_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, size long")
    targets = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 670})


def test_text_probability_counts_and_sums_to_one(spark):
    texts = [t for t in TEXTS if t is None or len(t) < 9999]
    docs = documents(spark, texts).withColumn("training", F.col("doc_id") % 3 > 0)
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    seen = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    total = sum(seen.values())
    for r in context_mixing.score_texts(docs).collect():
        words = tokens[r.doc_id] if "\x00" not in (texts[r.doc_id] or "") else None
        if words:
            base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
            assert r.base_score == pytest.approx(base) and r.score < 0
            size = len((texts[r.doc_id] or "").encode()) + 1
            assert 2 ** (-r.bits_per_byte * size) == pytest.approx(10**r.score)
    counts = {b"tea": 9, b"ten": 4, b"\n": 3}
    following = [b"te" + bytes([b]) for b in range(256)]
    words = [(i, bytearray(w), counts.get(w, 0), 1) for i, w in enumerate({*counts, *following, b"te"})]
    chance = {bytes(r.word): 10**r.score for r in context_mixing.score_words(spark.createDataFrame(words, "key long, word binary, n long, uses long")).collect()}
    assert sum(chance[w] for w in following) < 1 and chance[b"te"] < 1


def test_contexts_seen_once_count(spark):
    # Made-up words: each is a text of its own, and a third of them are in no training text.
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8)) for _ in range(600)]
    texts += texts[1::3]
    docs = documents(spark, texts).withColumn("training", (F.col("doc_id") >= 600) | (F.col("doc_id") % 3 < 2))
    rows = context_mixing.score_texts(docs).where("doc_id < 600").collect()
    once, never = ([r.score for r in rows if r.doc_id % 3 == k] for k in (0, 2))
    assert min(once) > max(never)


def test_quality_and_language_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scores = quality_model.document_quality(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id")
    assert scores.where("predicted = quality").count() > 0.93 * scores.count()
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.98 * found.count()


def test_a_language_of_one_short_document_takes_no_other_texts(spark):
    docs = documents(spark, ["hallo, alle", *map(prose, range(40))])  # made up
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == 0, "nl").otherwise("en"))
    found = {r.doc_id: r.lang_pred for r in language.detect_languages(docs, language.fit_languages(docs)).collect()}
    assert found == {i: "en" if i else "nl" for i in range(41)}


def test_hundreds_of_languages_are_told_apart(spark):
    # Made-up languages, each with its own few syllables.
    draw = random.Random(9)
    syllables = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)] for _ in range(300)]
    say = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(40))
    docs = documents(spark, [say(i % 300) for i in range(1200)]).withColumn("lang", F.format_string("x%03d", F.col("doc_id") % 300))
    model = language.fit_languages(docs.where("doc_id < 900"), entries=50)
    assert len(model.languages) == 300
    assert language.detect_languages(docs, model).join(docs, "doc_id").where("lang_pred = lang").count() > 1190


def test_word_frequencies_match_brute_force(spark):
    # Made up; no word of the texts is unknown, so n-grams don't matter.
    texts = {"en": "the cat and the dog", "nl": "de kat en de hond and", "fr": "le chat et le chien"}
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    seen = {lang: Counter(t.split()) for lang, t in texts.items()}
    everywhere, most = sum(seen.values(), Counter()), max(map(len, seen.values()))
    for r in language.detect_languages(docs, model).collect():
        chance = {
            lang: math.prod((n[w] + most * everywhere[w] / everywhere.total()) / (n.total() + most) for w in texts[list(texts)[r.doc_id]].split())
            for lang, n in seen.items()
        }
        assert r.lang_pred == max(chance, key=chance.get) and r.score == pytest.approx(max(chance.values()) / sum(chance.values()), rel=1e-4)


def test_models_take_odd_and_missing_rows(spark):
    docs = documents(spark, TEXTS)
    labels = spark.createDataFrame([(8, 1), (9, None), (99, 0)], "doc_id long, quality int")
    for table in (docs, docs.limit(0)):
        model = language.fit_languages(table)
        found = {r.doc_id: r.lang_pred for r in language.detect_languages(docs, model).collect()}
        assert found[0] == found[1] == found[2] == "und" and len(found) == len(TEXTS)
        scores = quality_model.score_quality(docs, quality_model.fit_quality(table, labels)).collect()
        assert len(scores) == len(TEXTS) and all(0 <= r.score <= 1 for r in scores)


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir)
        assert docs.columns == columns
    mixed = corpus_pipeline.run(spark, sf_dir)
    assert 0.5 * before < mixed.agg(F.sum("copies")).first()[0] and mixed.where("text IS NULL OR copies < 1").count() == 0
