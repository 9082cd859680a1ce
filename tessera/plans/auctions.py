"""Auction-bid and employee jobs over raw CSV lines."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tabular as TB
from ..session import stored, work_dir
from ..sources import records as R
from ..sources.tables import read_table


def _parsed_bids(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_records(read_table(spark, root, "bid_lines"), R.BID_FIELDS, 9, keep=("line_id", "src_file", "line"))


def bids(spark: SparkSession, root: str) -> DataFrame:
    """The valid bids: ``line_id`` and the nine typed fields."""
    return R.valid(_parsed_bids(spark, root), drop=("src_file", "line"))


def load_bid_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse raw bid lines into a typed table (written as Parquet); bad lines go to a quarantine table."""
    out = out or work_dir(spark, "load_bid_records")
    parsed = _parsed_bids(spark, root)
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    R.rejected(parsed, ("line_id", "src_file", "line")).write.mode("overwrite").parquet(f"{out}/quarantine")
    R.valid(parsed, drop=("src_file", "line")).write.mode("overwrite").parquet(f"{out}/bids")
    return spark.read.parquet(f"{out}/bids")


def auction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of valid bid rows and of distinct auctions."""
    return TB.record_count(bids(spark, root), "auctionid").select(
        F.col("n_rows").alias("n_bids"), F.col("n_distinct").alias("n_auctions")
    )


def item_bid_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bids per item and the minimum, maximum and mean closing price over its bid rows."""
    stats = TB.group_stats(bids(spark, root), "item", "price")
    return stats.select(
        "item", F.col("n").alias("n_bids"), F.col("min").alias("min_price"), F.col("max").alias("max_price"),
        F.col("avg").alias("avg_price"),
    )


def item_bid_count_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of the number of bids per item."""
    stats = TB.group_size_stats(bids(spark, root), "item")
    return stats.select(
        F.col("n_groups").alias("n_items"), F.col("min").alias("min_bids"), F.col("max").alias("max_bids"),
        F.col("avg").alias("avg_bids"), F.col("stddev").alias("stddev_bids"),
    )


def bids_over_price(spark: SparkSession, root: str, threshold: float = 100) -> DataFrame:
    """Bids whose auction closed strictly above ``threshold``."""
    return TB.select_where(bids(spark, root), F.col("price") > threshold, ["line_id", "bid", "price", "item"])


def bid_snapshot(spark: SparkSession, root: str, threshold: float = 200, out: str | None = None,
                 view: str = "bid_snapshot") -> DataFrame:
    """Write the bids of auctions closing above ``threshold`` as Parquet, read them back as a named view."""
    out = out or work_dir(spark, "bid_snapshot")
    chosen = TB.select_where(bids(spark, root), F.col("price") > threshold,
                             ["line_id", "auctionid", "bid", "price", "item"])
    chosen.write.mode("overwrite").parquet(out)
    spark.read.parquet(out).createOrReplaceTempView(view)
    return spark.table(view)


# The item report stated in SQL over a view named ``bids``.
ITEM_REPORT_SPARK_SQL = """
SELECT item, count(*) AS n_bids, count(DISTINCT auctionid) AS n_auctions, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, count_if(price > 100) AS n_bids_over_100
FROM bids GROUP BY item
"""


def item_report(valid_bids: DataFrame) -> DataFrame:
    """Per item: bids, distinct auctions, price range and mean, and bids above 100, in one aggregation."""
    return valid_bids.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_bids"),
        F.count_distinct("auctionid").alias("n_auctions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("price") > 100).alias("n_bids_over_100"),
    )


def same_rows(left: DataFrame, right: DataFrame, key: str, tolerance: float = 1e-9) -> bool:
    """Whether two tables agree row by row; fractional numbers may differ in their last digits, as sums in another order do."""
    def agree(column: str, kind: str):
        a, b = F.col(f"l.{column}"), F.col(f"r.{column}")
        close = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)) if kind in ("double", "float") else F.lit(False)
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    pairs = left.alias("l").join(right.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full")
    same = reduce(and_, [agree(c, kind) for c, kind in left.dtypes])
    return pairs.where(~same).isEmpty() and left.count() == right.count()


def auction_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole auction job.

    Parses the bid files once (bad lines to quarantine, typed bids to Parquet),
    answers the item questions through DataFrame calls and through SQL on a
    named view, fails if the two disagree, and writes the bids of auctions
    closing above 200 as a Parquet snapshot.
    """
    out = out or work_dir(spark, "auction_report")
    loaded = load_bid_records(spark, root, f"{out}/load")
    loaded.createOrReplaceTempView("bids")
    by_calls = item_report(loaded)
    by_sql = spark.sql(ITEM_REPORT_SPARK_SQL)
    by_calls.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    if not same_rows(report, by_sql, "item"):
        raise RuntimeError("table calls and SQL disagree on the item report")
    loaded.where(F.col("price") > 200).write.mode("overwrite").parquet(f"{out}/over_200")
    return report


def approx_bid_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of bid amounts per item."""
    q = TB.approx_quantiles(bids(spark, root), "item", "bid", [0.5, 0.9])
    return q.select("item", F.col("n").alias("n_bids"), F.col("q0").alias("p50"), F.col("q1").alias("p90"))


def _bidders(spark: SparkSession, root: str) -> DataFrame:
    """``(auctionid, bidder, n, best)``: how often each bidder bid in an auction, and their best bid with its place in the order."""
    order = F.struct("bid", -F.col("bidtime"), -F.col("line_id"))
    line = F.struct("bidder", "bid", "bidtime", "price", "item")
    return bids(spark, root).groupBy("auctionid", "bidder").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(order.alias("order"), line.alias("line"))).alias("best")
    )


def auction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Winner, winning bid and number of bids and bidders of every auction.

    The highest bid wins; of equal bids the earliest, then the one of the
    smallest ``line_id``. ``price`` is the closing price that the winning line
    states. Each bidder's bids are summed up first, so an auction with very
    many bids is spread over many tasks.
    """
    auctions = _bidders(spark, root).groupBy("auctionid").agg(
        F.sum("n").alias("n_bids"), F.count(F.lit(1)).alias("n_bidders"), F.max("best")["line"].alias("won")
    )
    return auctions.select(
        "auctionid", "won.item", "n_bids", "n_bidders", F.col("won.bidder").alias("winner"),
        F.col("won.bid").alias("winning_bid"), F.col("won.bidtime").alias("won_at"), "won.price",
    )


def bidder_report(spark: SparkSession, root: str) -> DataFrame:
    """What every bidder did: bids placed, auctions entered and won, and money spent on the auctions won."""
    entries = stored(_bidders(spark, root), "bidders")
    wins = entries.groupBy("auctionid").agg(F.max("best")["line"].alias("won")).groupBy(F.col("won.bidder").alias("bidder")).agg(
        F.count(F.lit(1)).alias("n_won"), F.sum("won.bid").alias("spent")
    )
    placed = entries.groupBy("bidder").agg(F.sum("n").alias("n_bids"), F.count(F.lit(1)).alias("n_auctions"))
    return placed.join(wins, "bidder", "left").fillna(0, ["n_won", "spent"])


def staff_high_earners(spark: SparkSession, root: str, threshold: float = 3500, out: str | None = None) -> DataFrame:
    """Whole employee job: parse, quarantine bad lines, write records as text, list salaries above 3500."""
    out = out or work_dir(spark, "staff_high_earners")
    parsed = R.parse_records(read_table(spark, root, "staff_lines"), R.STAFF_FIELDS, 3, keep=("line_id", "line"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    R.rejected(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    staff = R.valid(parsed, drop=("line",))
    staff.select(F.concat_ws(",", "name", F.col("age").cast("string"), F.col("salary").cast("string"))).write.mode(
        "overwrite"
    ).text(f"{out}/records")
    return staff.where(F.col("salary") > threshold).select("line_id", "name", "salary")


_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
_INT = "'^[+-]?[0-9]+$'"
BIDS_SQL = f"""
(SELECT line_id, trim(f[1])::BIGINT AS auctionid, trim(f[2])::DOUBLE AS bid, trim(f[3])::DOUBLE AS bidtime,
        trim(f[4]) AS bidder, trim(f[5])::INTEGER AS bidderrate, trim(f[6])::DOUBLE AS openbid,
        trim(f[7])::DOUBLE AS price, trim(f[8]) AS item, trim(f[9])::INTEGER AS daystolive
 FROM (SELECT line_id, string_split(lower(line), ',') AS f FROM bid_lines)
 WHERE len(f) = 9 AND regexp_full_match(trim(f[1]), {_INT}) AND regexp_full_match(trim(f[5]), {_INT})
   AND regexp_full_match(trim(f[9]), {_INT}) AND regexp_full_match(trim(f[2]), {_NUM})
   AND regexp_full_match(trim(f[3]), {_NUM}) AND regexp_full_match(trim(f[6]), {_NUM})
   AND regexp_full_match(trim(f[7]), {_NUM}) AND trim(f[4]) <> '' AND trim(f[8]) <> '')
"""

LOAD_BID_RECORDS_SQL = f"SELECT * FROM {BIDS_SQL}"
AUCTION_COUNTS_SQL = f"SELECT count(*)::BIGINT AS n_bids, count(DISTINCT auctionid)::BIGINT AS n_auctions FROM {BIDS_SQL}"
ITEM_BID_STATS_SQL = f"""
SELECT item, count(*)::BIGINT AS n_bids, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM {BIDS_SQL} GROUP BY item
"""
ITEM_BID_COUNT_STATS_SQL = f"""
SELECT count(*)::BIGINT AS n_items, min(n)::BIGINT AS min_bids, max(n)::BIGINT AS max_bids, avg(n) AS avg_bids,
       stddev_samp(n) AS stddev_bids
FROM (SELECT item, count(*) AS n FROM {BIDS_SQL} GROUP BY item)
"""
BIDS_OVER_PRICE_SQL = f"SELECT line_id, bid, price, item FROM {BIDS_SQL} WHERE price > 100"
BID_SNAPSHOT_SQL = f"SELECT line_id, auctionid, bid, price, item FROM {BIDS_SQL} WHERE price > 200"
AUCTION_REPORT_SQL = f"""
SELECT item, count(*)::BIGINT AS n_bids, count(DISTINCT auctionid)::BIGINT AS n_auctions, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, count_if(price > 100)::BIGINT AS n_bids_over_100
FROM {BIDS_SQL} GROUP BY item
"""
STAFF_HIGH_EARNERS_SQL = f"""
SELECT line_id, trim(f[1]) AS name, trim(f[3])::DOUBLE AS salary
FROM (SELECT line_id, string_split(lower(line), ',') AS f FROM staff_lines)
WHERE len(f) = 3 AND trim(f[1]) <> '' AND regexp_full_match(trim(f[2]), {_INT})
  AND regexp_full_match(trim(f[3]), {_NUM}) AND trim(f[3])::DOUBLE > 3500
"""
AUCTION_OUTCOMES_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY auctionid ORDER BY bid DESC, bidtime, line_id) AS place FROM {BIDS_SQL})
SELECT auctionid, max(item) FILTER (place = 1) AS item, count(*)::BIGINT AS n_bids, count(DISTINCT bidder)::BIGINT AS n_bidders,
       max(bidder) FILTER (place = 1) AS winner, max(bid) FILTER (place = 1) AS winning_bid,
       max(bidtime) FILTER (place = 1) AS won_at, max(price) FILTER (place = 1) AS price
FROM ranked GROUP BY auctionid
"""

BIDDER_REPORT_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY auctionid ORDER BY bid DESC, bidtime, line_id) AS place FROM {BIDS_SQL})
SELECT bidder, count(*)::BIGINT AS n_bids, count(DISTINCT auctionid)::BIGINT AS n_auctions, count_if(place = 1)::BIGINT AS n_won,
       coalesce(sum(bid) FILTER (place = 1), 0) AS spent
FROM ranked GROUP BY bidder
"""
