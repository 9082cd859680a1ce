"""Personal data in texts: cues found by an Aho-Corasick automaton, then widened to whole spans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

Span = tuple[int, int]

# The kinds in the order that breaks ties between spans with the same start.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_DIGITS = re.compile(r"[0-9.]*")
# Possessive, and only from the start of a run of digits: each digit is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
SPACED_DIGITS = re.compile(r"[0-9 -]*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Words before a value that belongs to one person or account, and key prefixes that are part of the value.
ACCOUNT_CUES = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "account", "iban", "ssn", "username", "user_id")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_")
ACCOUNT_VALUE = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([^\s"'<>,;]{4,})""")
KEY_VALUE = re.compile(r"[A-Za-z0-9_]{16,}")
WEB_USER = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
WEB_LOGIN = re.compile(r"[^\s/?#@\"'<>][^\s/?#@\"'<>:]*+:[^\s/?#@\"'<>]*+@[^\s\"'<>]+")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid_ip(match: str) -> bool:
    return all(len(part) <= 3 and int(part or "0") <= 255 for part in (part.lstrip("0") for part in match.split(".")))


def valid_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def valid_phone(match: str) -> bool:
    return 9 <= sum(c.isdigit() for c in match) <= 15


def email_at(text: str, at: int, free: int) -> Span | None:
    """The address around an at-sign, not reaching back before ``free``."""
    start = at
    while start > free and LOCAL_PART.match(text, start - 1):
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def in_run(run: re.Pattern, pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str, int, int], tuple[list[Span], int]]:
    """A parser of all matches in the run of characters from a place on, which no match of ``pattern`` can leave."""

    def parse(text: str, at: int, free: int) -> tuple[list[Span], int]:
        end = run.match(text, at).end()
        return [m.span() for m in pattern.finditer(text, at, end) if valid(m[0])], end

    return parse


ips_from = in_run(DOTTED_DIGITS, IP, valid_ip)
cards_from = in_run(SPACED_DIGITS, CARD, valid_card)


def web_login_at(text: str, at: int) -> Span | None:
    """A web address that carries a user name and password, around its ``://``."""
    scheme = WEB_USER.search(text, max(0, at - 20), at)
    login = WEB_LOGIN.match(text, at + 3)
    return (scheme.start(), login.end()) if scheme and login else None


@cache
def automaton() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for digit in "0123456789":
        cues.add_word(digit, ("digit", 1))
        cues.add_word("+" + digit, ("phone", 2))
    cues.add_word("@", ("email", 1))
    cues.add_word("://", ("url", 3))
    for cue in ACCOUNT_CUES:
        for word in {cue, cue.upper(), cue.capitalize()}:
            cues.add_word(word, ("cue", len(word)))
    for prefix in KEY_PREFIXES:
        cues.add_word(prefix, ("key", len(prefix)))
    cues.make_automaton()
    return cues


def personal_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all personal data in a text, by start and then by the order of ``KINDS``.

    Spans of one kind never overlap; the first one from the left wins. A
    match that fails its check is dropped as a whole.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for last, (cue, size) in automaton().iter(text or ""):
        at = last + 1 - size
        if cue == "digit":
            for kind, parse in (("ip", ips_from), ("card", cards_from)):
                if at >= free[kind]:
                    spans, free[kind] = parse(text, at, free[kind])
                    found[kind] += spans
        elif cue == "phone" and at >= free["phone"]:
            if match := PHONE.match(text, at):
                free["phone"] = match.end()
                found["phone"] += [match.span()] * valid_phone(match[0])
        elif cue in ("email", "url"):
            span = email_at(text, at, free["email"]) if cue == "email" else web_login_at(text, at)
            if span and span[0] >= free[cue]:
                free[cue] = span[1]
                found[cue].append(span)
        elif cue in ("cue", "key") and at >= free["account"]:
            match = KEY_VALUE.match(text, at) if cue == "key" else ACCOUNT_VALUE.match(text, last + 1)
            if match:
                span = match.span(match.re.groups)
                free["account"] = span[1]
                found["account"].append(span)
    return sorted(((*span, kind) for kind, spans in found.items() for span in spans), key=lambda s: (s[0], KINDS.index(s[2])))


def redacted(text: str | None) -> str | None:
    """The text with each personal span replaced by its kind in brackets; overlapping spans by that of the first."""
    if text is None:
        return None
    parts, done = [], 0
    for start, end, kind in personal_spans(text):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` of every document: ``start`` and ``end`` in code points (end exclusive), and ``kind``.

    Null and empty texts have no spans. Repeated rows give repeated results,
    and columns other than ``doc_id`` and ``text`` aren't read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in personal_spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans array<struct<start:long,end:long,kind:string>>")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders; other columns and all rows stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redacted(text.as_py()) for text in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)


def span_text(spans, kinds: tuple[str, ...] = KINDS):
    """``kind:start:end`` of the spans of some kinds, joined by commas."""
    listed = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of e-mail addresses, IP addresses, card and phone numbers in each document, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind))
    counts = [of_kind(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.col("spans"), BASE_KINDS), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
