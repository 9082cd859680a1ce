"""Jobs over the writes to the people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import version_history
from ..sources.tables import read_table

CONTACT_VALUES = ("last_name", "city", "phone1", "phone2", "phone3")


def contact_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that each contact has had, and from when until when it was valid."""
    return version_history(read_table(spark, root, "contact_writes"), "first_name", CONTACT_VALUES, "written_at", "write_id")


CONTACT_HISTORY_SQL = """
WITH w AS (SELECT *, (last_name, city, phone1, phone2, phone3) AS v FROM contact_writes),
c AS (SELECT *, lag(v) OVER k AS before, row_number() OVER k AS r FROM w WINDOW k AS (PARTITION BY first_name ORDER BY written_at, write_id))
SELECT first_name, row_number() OVER k AS version, last_name, city, phone1, phone2, phone3, written_at AS valid_from,
       lead(written_at) OVER k AS valid_to
FROM c WHERE r = 1 OR v IS DISTINCT FROM before WINDOW k AS (PARTITION BY first_name ORDER BY written_at, write_id)
"""
