"""Typed records from raw delimited lines, with bad lines set aside and a reason for each.

Fields are picked by position; every check is a column expression, so a
line is parsed once inside the scan stage and valid and rejected rows come
from the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole numbers and plain decimals (no exponent, no 'nan' or 'inf').
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_TYPES = {"long": "bigint", "int": "int", "double": "double", "text": "string"}


@dataclass(frozen=True)
class Field:
    """One field of a delimited record: output name, kind (long, int, double or text) and position."""

    name: str
    kind: str
    position: int


BID_FIELDS = (
    Field("auctionid", "long", 0),
    Field("bid", "double", 1),
    Field("bidtime", "double", 2),
    Field("bidder", "text", 3),
    Field("bidderrate", "int", 4),
    Field("openbid", "double", 5),
    Field("price", "double", 6),
    Field("item", "text", 7),
    Field("daystolive", "int", 8),
)

STAFF_FIELDS = (Field("name", "text", 0), Field("age", "int", 1), Field("salary", "double", 2))


def _typed(raw: Column, kind: str) -> Column:
    return raw.try_cast(_TYPES[kind]) if kind != "text" else raw


def _problem(raw: Column, f: Field) -> Column:
    if f.kind == "text":
        return F.when(raw == "", F.lit(f"empty {f.name}"))
    pattern = INTEGER_TEXT if f.kind in ("long", "int") else DECIMAL_TEXT
    value = _typed(raw, f.kind)
    bad = ~raw.rlike(pattern) | value.isNull() | (F.abs(value) == float("inf"))
    return F.when(bad, F.lit(f"bad {f.name}"))


def parse_records(
    lines: DataFrame,
    fields: Sequence[Field],
    n_fields: int,
    line: str = "line",
    sep: str = ",",
    lowercase: bool = True,
    keep: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Split each line on ``sep`` (a regex; no quoting), check and type the fields.

    Returns the ``keep`` columns, one column per field (trimmed of spaces) and
    ``reason``: null for a valid line, else the first problem found. A valid
    line has exactly ``n_fields`` fields, whole numbers where ``long`` or
    ``int`` is expected, plain finite decimals for ``double`` and non-empty
    ``text``.
    """
    text = F.lower(F.col(line)) if lowercase else F.col(line)
    parts = lines.select(*keep, F.split(text, sep, -1).alias("_f"))
    raw = {f.name: F.trim(F.get(F.col("_f"), f.position)) for f in fields}
    reason = F.coalesce(
        F.when(F.size("_f") != n_fields, F.format_string("expected %d fields, found %d", F.lit(n_fields), F.size("_f"))),
        *[_problem(raw[f.name], f) for f in fields],
    )
    return parts.select(
        *keep,
        *[_typed(raw[f.name], f.kind).alias(f.name) for f in fields],
        reason.alias("reason"),
    )


def valid(parsed: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Rows without a problem, without ``reason`` and the ``drop`` columns."""
    return parsed.where(F.col("reason").isNull()).drop("reason", *drop)


def rejected(parsed: DataFrame, keep: Sequence[str] = ("line_id", "line")) -> DataFrame:
    """Rows with a problem: the ``keep`` columns and ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")
