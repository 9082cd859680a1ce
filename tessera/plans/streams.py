"""Streaming and keyed-table jobs: message feeds, incremental line loads and contact upserts.

Each job streams its table, checkpoints under ``out`` (a fresh folder in the
shared checkpoint folder unless given), and returns the sink's contents as a
batch DataFrame once the available input is processed. Running a job again
with the same ``out`` resumes from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keyed import create_keyed_table, latest_per_key, scan_keyed_table, upsert
from ..session import work_dir
from ..sources.tables import read_table
from ..streaming import messages as M

CONTACT_SCHEMA = ("first_name string, last_name string, city string, phone1 int, phone2 int, phone3 int, "
                  "written_at timestamp, write_id bigint")
CONTACT_ORDER = ("written_at", "write_id")
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, token string, n bigint"
PUBLISHED_SCHEMA = "msg_id bigint, topic string, msg_key string, value string, ts timestamp"
LINE_SCHEMA = "line_id bigint, book_id bigint, title string, lang string, line_no int, text string"


def read_messages(spark: SparkSession, root: str, topics: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """Land the messages of the listed topics in a Parquet table, exactly once."""
    out = out or work_dir(spark, "read_messages")
    stream = M.select_topics(M.table_stream(spark, root, "msg_feed"), topics)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint").option(
        "path", f"{out}/messages"
    )
    M.run(writer)
    return spark.read.parquet(f"{out}/messages")


def message_tokens(spark: SparkSession, root: str, empties: str = "drop", out: str | None = None) -> DataFrame:
    """Tokens of every message value, split at single spaces."""
    out = out or work_dir(spark, "message_tokens")
    stream = M.message_tokens(M.table_stream(spark, root, "msg_feed"), empties)
    writer = stream.select("msg_id", "topic", "ts", F.col("pos").cast("int"), "token").writeStream.format(
        "parquet"
    ).option("checkpointLocation", f"{out}/checkpoint").option("path", f"{out}/tokens")
    M.run(writer)
    return spark.read.parquet(f"{out}/tokens")


def rolling_token_count(spark: SparkSession, root: str, size: str = "30 seconds", slide: str = "5 seconds",
                        topics: Sequence[str] | None = None, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every ``slide``, each token's count over the last ``size`` of event time; late rows still count.

    While the job runs, a batch of new messages is counted every ``slide`` and
    the counts that it has changed are written. The job ends when it has
    caught up with its input, and returns all counts. ``max_files`` limits the
    files of a batch.
    """
    out = out or work_dir(spark, "rolling_token_count")
    messages = M.select_topics(M.table_stream(spark, root, "msg_feed", max_files), topics)
    M.catch_up(M.follow_token_counts(messages, out, size, slide, every=slide))
    return M.total_counts(spark, out, WINDOW_SCHEMA)


def tumbling_token_count(spark: SparkSession, root: str, size: str = "1 hour", out: str | None = None) -> DataFrame:
    """Token counts per topic in fixed, non-overlapping event-time windows."""
    out = out or work_dir(spark, "tumbling_token_count")
    tokens = M.message_tokens(M.table_stream(spark, root, "msg_feed"))
    add = M.add_counts(out, ["topic", "window_start", "window_end", "token"], lambda batch: M.window_counts(batch, size, None, ["topic"]))
    M.run(tokens.writeStream.foreachBatch(add).option("checkpointLocation", f"{out}/checkpoint"))
    return M.total_counts(spark, out, f"topic string, {WINDOW_SCHEMA}")


def live_token_counts(spark: SparkSession, root: str, size: str = "30 seconds", every: str = "5 seconds",
                      out: str | None = None, max_files: int | None = None) -> DataFrame:
    """The log of a live display: every ``every``, the token counts of the last windows that have changed since.

    The job delivers results while it runs and ends when it has caught up with
    its input. What a message changes is logged at the time when it was due
    after its arrival, whatever the order of the files.
    """
    out = out or work_dir(spark, "live_token_counts")
    M.catch_up(M.follow_live_counts(M.table_stream(spark, root, "msg_feed", max_files), out, size, every))
    return M.running_counts(M.total_counts(spark, out, M.CHANGE_SCHEMA), size, every).drop("changed")


def publish_messages(spark: SparkSession, root: str, out_topic: str = "digits-clean", out: str | None = None) -> DataFrame:
    """Publish each valid number message once to the output topic (a folder sink here).

    Redelivered copies are told by the messages already published, so a
    restart publishes nothing twice and no stream state grows.
    """
    out = out or work_dir(spark, "publish_messages")
    topic = f"{out}/topic={out_topic}"
    stream = M.publishable(M.table_stream(spark, root, "msg_feed"), out_topic)
    M.run(stream.writeStream.foreachBatch(M.append_new(topic, "msg_id")).option("checkpointLocation", f"{out}/checkpoint"))
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(topic).drop("batch")


def ingest_book_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load book lines incrementally: null lines to quarantine, one row per line id, partitioned by book.

    Copies of a line can arrive at any time; the lines loaded so far tell them.
    """
    out = out or work_dir(spark, "ingest_book_lines")
    cols = ["line_id", "book_id", "title", "lang", "line_no", "text"]
    add = M.append_new(f"{out}/lines", "line_id", ["book_id"])

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("text").isNull()).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        add(batch.where(F.col("text").isNotNull()).select(*cols), batch_id)

    stream = M.table_stream(spark, root, "book_lines")
    M.run(stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{out}/checkpoint"))
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines").select(*cols)


def own_table(out: str) -> str:
    """A table name that belongs to the folder ``out``."""
    return f"people.contacts_{sha256(out.encode()).hexdigest()[:16]}"


def upsert_contacts(spark: SparkSession, root: str, table: str | None = None, out: str | None = None) -> DataFrame:
    """Create the people table if missing and apply all contact writes; each first name keeps its latest write.

    Without a ``table`` name, the run has a table of its own.
    """
    out = out or work_dir(spark, "upsert_contacts")
    table = table or own_table(out)
    create_keyed_table(spark, table, CONTACT_SCHEMA, "first_name", f"{out}/table")
    writes = read_table(spark, root, "contact_writes")
    changes = latest_per_key(writes.select(*[c.split()[0] for c in CONTACT_SCHEMA.split(", ")]), "first_name",
                             CONTACT_ORDER)
    upsert(spark, table, changes, "first_name", CONTACT_ORDER, f"{out}/table")
    return scan_keyed_table(spark, table)


def stream_upsert_contacts(spark: SparkSession, root: str, table: str | None = None,
                           out: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Merge contact writes into the keyed table batch by batch as they arrive.

    A late, older write never replaces a newer one, and a replayed batch
    changes nothing, because the merge keeps the largest (written_at,
    write_id) per key. Without a ``table`` name, ``out`` has a table of its own.
    """
    out = out or work_dir(spark, "stream_upsert_contacts")
    table = table or own_table(out)
    columns = [c.split()[0] for c in CONTACT_SCHEMA.split(", ")]
    stream = M.table_stream(spark, root, "contact_writes", max_files).select(*columns)
    merge = M.keyed_batch_upsert(spark, table, "first_name", CONTACT_ORDER, f"{out}/table", CONTACT_SCHEMA)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/checkpoint")
    M.run(writer)
    create_keyed_table(spark, table, CONTACT_SCHEMA, "first_name", f"{out}/table")
    return scan_keyed_table(spark, table)


_TOKENS = """
(SELECT msg_id, topic, ts, unnest(list_filter(string_split(value, ' '), lambda t: t <> '')) AS token FROM msg_feed)
"""

READ_MESSAGES_SQL = "SELECT msg_id, topic, partition_no, msg_offset, msg_key, value, ts FROM msg_feed"

MESSAGE_TOKENS_SQL = """
SELECT msg_id, topic, ts, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM (SELECT msg_id, topic, ts, list_filter(string_split(value, ' '), lambda t: t <> '') AS toks
      FROM msg_feed WHERE value IS NOT NULL),
     LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i)
"""

ROLLING_TOKEN_COUNT_SQL = f"""
WITH t AS (SELECT token, epoch_us(ts) AS us FROM {_TOKENS}),
w AS (SELECT token, (us // 5000000 - k) * 5000000 AS start FROM t, range(0, 6) r(k))
SELECT make_timestamp(start) AS window_start, make_timestamp(start + 30000000) AS window_end, token,
       count(*)::BIGINT AS n
FROM w GROUP BY ALL
"""

LIVE_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT unnest(list_filter(string_split(value, ' '), lambda t: t <> '')) AS token, epoch_us(ts) AS us,
                  (epoch_us(arrived_at) // 5000000 + 1) * 5000000 AS due FROM msg_feed),
c AS (SELECT due, (us // 5000000 - k) * 5000000 AS start, token, count(*) AS n FROM t, range(0, 6) r(k) GROUP BY ALL)
SELECT make_timestamp(due) AS emitted_at, make_timestamp(start) AS window_start, make_timestamp(start + 30000000) AS window_end, token,
       (sum(n) OVER (PARTITION BY start, token ORDER BY due))::BIGINT AS n
FROM c
"""

TUMBLING_TOKEN_COUNT_SQL = f"""
SELECT topic, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       token, count(*)::BIGINT AS n
FROM {_TOKENS} GROUP BY ALL
"""

PUBLISH_MESSAGES_SQL = """
SELECT DISTINCT msg_id, 'digits-clean' AS topic, NULL::VARCHAR AS msg_key, trim(value, ' ')::INTEGER::VARCHAR AS value, ts
FROM msg_feed WHERE regexp_full_match(trim(value, ' '), '[0-9]+') AND trim(value, ' ')::INTEGER BETWEEN 0 AND 10
"""

INGEST_BOOK_LINES_SQL = """
SELECT DISTINCT line_id, book_id, title, lang, line_no, text FROM book_lines WHERE text IS NOT NULL
"""

UPSERT_CONTACTS_SQL = """
SELECT first_name, arg_max_null(last_name, (written_at, write_id)) AS last_name, arg_max_null(city, (written_at, write_id)) AS city,
       arg_max_null(phone1, (written_at, write_id)) AS phone1, arg_max_null(phone2, (written_at, write_id)) AS phone2,
       arg_max_null(phone3, (written_at, write_id)) AS phone3, max(written_at) AS written_at,
       arg_max(write_id, (written_at, write_id)) AS write_id
FROM contact_writes GROUP BY first_name
"""
