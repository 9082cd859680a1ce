"""Message streams: subscribe, tokenize, windowed counts, publishing, incremental loads and keyed upserts.

Every job reads its table folder as a Structured Streaming file source, keeps
its progress in a checkpoint folder, and writes through an exactly-once sink:
the file sink (with its commit log) or ``foreachBatch`` writes keyed by batch
id, which a replayed batch overwrites instead of duplicating. With
``run`` a job processes what is available and stops; the ``follow_`` jobs keep
running and deliver results every few seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import gcd
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions.text import space_split
from ..operators.keyed import create_keyed_table, upsert
from ..operators.versions import Version, newest_version, publish_version
from ..session import stored
from ..sources.files import is_folder

# The changes of a live log, kept by the hour in which windows start (``window_start``) and by the ``slot`` of time that messages fall in.
CHANGE_SCHEMA = "emitted_at timestamp, slot timestamp, window_start timestamp, window_end timestamp, token string, n bigint, changed boolean"
HOUR = 3_600_000_000
# Changes that one task spreads over their windows.
CHANGES_IN_TASK = 25_000


def table_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table of the folder ``root``, with the files that arrive later.

    A table that is a folder of part files is streamed as such. For a single
    file ``<table>.parquet``, later files are named ``<table>-<anything>.parquet``.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}{{,-*}}.parquet").parquet(root)


def run(writer) -> None:
    """Process all input that is available now, and wait for the end."""
    writer.trigger(availableNow=True).start().awaitTermination()


def select_topics(messages: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Messages of the listed topics (all when None), with the feed's columns."""
    cols = ["msg_id", "topic", "partition_no", "msg_offset", "msg_key", "value", "ts"]
    out = messages if topics is None else messages.where(F.col("topic").isin(list(topics)))
    return out.select(*cols)


def message_tokens(messages: DataFrame, empties: str = "drop") -> DataFrame:
    """Tokens of each message value split at single spaces, the key dropped."""
    return messages.select("msg_id", "topic", "ts", F.posexplode(space_split("value", empties)).alias("pos", "token"))


def window_counts(tokens: DataFrame, size: str, slide: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., window_start, window_end, token, n)`` over half-open event-time windows."""
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = tokens.groupBy(*by, w.alias("w"), "token").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*by, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "token", "n")


def publishable(messages: DataFrame, out_topic: str) -> DataFrame:
    """Messages whose value (spaces trimmed) is a whole number 0 to 10, rewritten for the output topic."""
    v = F.trim(F.col("value"))
    number = v.try_cast("int")
    ok = v.rlike(r"\A[0-9]+\z") & number.between(0, 10)
    return messages.where(ok).select(
        "msg_id", F.lit(out_topic).alias("topic"), F.lit(None).cast("string").alias("msg_key"),
        number.cast("string").alias("value"), "ts",
    )


def append_new(folder: str, key: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding the rows whose ``key`` isn't in ``folder`` yet, each key once.

    The table itself says which keys are known, so copies of any age are
    dropped and no state grows in the stream. Only known keys between the
    least and the greatest of the batch are read. A batch that is run again
    replaces what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates([key])
        if is_folder(spark, folder):
            ends = batch.agg(F.min(key), F.max(key)).first()
            known = spark.read.parquet(folder).where((F.col("batch") != batch_id) & F.col(key).between(*ends)).select(key)
            rows = rows.join(known, key, "left_anti")
        if partition_by:  # one task for each partition, and several for a large one
            rows = rows.hint("rebalance", *partition_by)
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/batch={batch_id}")

    return write


def add_counts(out: str, keys: Sequence[str], compute: Callable[[DataFrame], DataFrame],
               show: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding the counts ``compute(batch)`` to all counts so far, kept in ``<out>/totals``.

    Counts are kept apart by the day on which their window starts, and only
    the days that a batch touches are read and written again, however many
    came before. After each batch, the counts that it has changed stand in
    ``<out>/counts/batch=<id>``, as ``show`` makes them from the whole days
    (with their ``changed`` column). A batch that is run again counts once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, root = batch.sparkSession, f"{out}/totals"
        before = newest_version(spark, root)
        if batch_id <= before.mark:
            return
        day = F.floor(F.unix_micros("window_start") / 86_400_000_000).alias("day")
        new = stored(compute(batch).select(day, *keys, "n", F.lit(True).alias("changed")), "counts")
        touched = [row["day"] for row in new.select("day").distinct().collect()]
        old = [before.folders[part] for part in touched if part in before.folders]
        if old:
            kept = spark.read.schema(new.drop("day").schema).parquet(*old).select(day, *keys, "n", F.lit(False).alias("changed"))
            new = kept.unionByName(new).groupBy("day", *keys).agg(F.sum("n").alias("n"), F.max("changed").alias("changed"))
        folder = f"{root}/data/{uuid4().hex}"
        new.repartition("day").write.partitionBy("day").parquet(folder)
        total = spark.read.schema(new.schema).parquet(folder)
        show(total).where("changed").drop("day", "changed").write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        folders = before.folders | {part: f"{folder}/day={part}" for part in touched}
        publish_version(spark, root, Version(before.number + 1, folders, batch_id))

    return write


def total_counts(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All counts that :func:`add_counts` keeps under ``out``."""
    folders = newest_version(spark, f"{out}/totals").folders.values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def follow_token_counts(messages: DataFrame, out: str, size: str = "30 seconds", slide: str | None = "5 seconds",
                        by: Sequence[str] = (), every: str = "5 seconds") -> StreamingQuery:
    """Keep counting the tokens of any message stream, and return the running query.

    A batch starts every ``every``, and then the counts that it has changed
    stand in ``<out>/counts/batch=<id>``. Starting again with the same ``out``
    goes on from its checkpoint.
    """
    add = add_counts(out, [*by, "window_start", "window_end", "token"], lambda batch: window_counts(batch, size, slide, by))
    return follow(message_tokens(messages).writeStream.foreachBatch(add), out, every)


def follow_live_counts(messages: DataFrame, out: str, size: str = "30 seconds", every: str = "5 seconds") -> StreamingQuery:
    """Log every change of the token counts of sliding windows at the time when it is due, and return the running query.

    Results are due at each multiple of ``every``; a message (with
    ``arrived_at``) counts from the first one after its arrival, and in all
    windows of ``size`` that hold its time.
    """
    length, step = (microseconds(messages.sparkSession, x) for x in (size, every))

    def changes(batch: DataFrame) -> DataFrame:
        due = F.window("arrived_at", every)["end"].alias("emitted_at")
        tokens = batch.select("ts", due, F.explode(space_split("value")).alias("token"))
        slots = tokens.withColumn("slot", F.window("ts", f"{gcd(length, step)} microseconds")["start"])
        # A slot belongs to each hour in which a window that holds it may start.
        return window_counts(slots, f"{HOUR + length} microseconds", "1 hour", ["emitted_at", "slot"])

    keys = ["emitted_at", "slot", "window_start", "window_end", "token"]
    add = add_counts(out, keys, changes, lambda total: running_counts(total, size, every))
    return follow(messages.writeStream.foreachBatch(add), out, every)


def running_counts(changes: DataFrame, size: str, every: str) -> DataFrame:
    """What each window's count of a token had come to at each ``emitted_at``, from how much it rose by then.

    ``changes`` are as in ``CHANGE_SCHEMA``. They are shuffled by hour and
    token, and only then does each slot count in all windows that hold it. As
    this makes many rows of one, the number of tasks follows that of the
    changes. Changes without a ``slot`` are those of a whole window.
    """
    length, step = (microseconds(changes.sparkSession, x) for x in (size, every))
    slot, window, start = F.unix_micros("slot"), F.unix_micros("window_start"), F.col("start")
    begin = lambda time, span: time - F.pmod(time, F.lit(span))
    starts = F.sequence(begin(slot - length, step) + step, begin(slot, step), F.lit(step))
    near = changes.withColumn("hour", begin(window, HOUR)).repartition(changes.count() // CHANGES_IN_TASK + 1, "hour", "token")
    spread = near.select("hour", "token", "emitted_at", "n", "changed", F.explode(F.when(F.col("slot").isNull(), F.array(window)).otherwise(starts)).alias("start"))
    rises = spread.where(begin(start, HOUR) == F.col("hour")).groupBy("hour", "token", "start", "emitted_at").agg(F.sum("n").alias("n"), F.max("changed").alias("changed"))
    so_far = Window.partitionBy("hour", "token", "start").orderBy("emitted_at")
    ends = F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(start + length).alias("window_end")
    return rises.select("emitted_at", *ends, "token", F.sum("n").over(so_far).alias("n"), "changed")


def microseconds(spark: SparkSession, duration: str) -> int:
    """The length of a duration such as ``5 seconds``."""
    window = spark.range(1).select(F.window(F.timestamp_micros(F.lit(0)), duration).alias("w"))
    return window.select(F.unix_micros("w.end") - F.unix_micros("w.start")).first()[0]


def follow(writer: DataStreamWriter, out: str, every: str) -> StreamingQuery:
    """Start a stream that works on new input every ``every`` and keeps its progress under ``out``."""
    return writer.option("checkpointLocation", f"{out}/checkpoint").trigger(processingTime=every).start()


def catch_up(query: StreamingQuery) -> None:
    """Let a running stream work on all input that is there, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def keyed_batch_upsert(spark: SparkSession, table: str, key: str, order: Sequence[str], root: str,
                       schema: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch into a keyed table (latest write per key wins).

    Folders that its own batches have written and later ones replaced are deleted on the way.
    """
    made: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        create_keyed_table(spark, table, schema, key, root)
        upsert(spark, table, batch, key, order, root, made)

    return merge


def kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str]) -> DataFrame:
    """Subscribe to Kafka topics, normalised to the feed's columns (needs the Kafka connector on the classpath)."""
    return kafka_messages(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                          .option("subscribe", ",".join(topics)).load())


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka records with the feed's columns; topic, partition and offset make the message id."""
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"), "topic", F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"),
    )


def kafka_writer(messages: DataFrame, servers: str, checkpoint: str):
    """A stream writer publishing ``(msg_key, value, topic)`` rows to Kafka (needs the Kafka connector)."""
    return (messages.select(F.col("msg_key").alias("key"), "value", "topic").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint))
