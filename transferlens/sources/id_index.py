"""Finding the daily files that hold given conversations without reading the whole store.

The index is one Bloom filter per file, stored across the files: a row holds,
for one filter position, the files in which it is set, as a bit per day.  A
search reads a few positions for each id, keeps the days on which all of them
are set, and opens only those days' files.  A file that holds an id is never
ruled out; about one in a hundred others is opened in vain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.session import checkpoint_root
from transferlens.sources.daily_files import day_of_path

PROBES = 7
BITS_PER_ID = 10


def read_ids(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(conversation_id, day) of every row of daily files; no other column is read."""
    rows = spark.read.parquet(*paths).select(S.CONVERSATION_ID, day_of_path(F.col("_metadata.file_path")).alias("day"))
    return rows.filter(F.col(S.CONVERSATION_ID).isNotNull())


def positions(column: str, size: Column) -> Column:
    """The filter positions of an id."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(k), column), size) for k in range(PROBES)])


def write_index(held: DataFrame, index_path: str) -> None:
    """Write the index of ids (conversation_id, day) to ``index_path``, which must not exist yet.

    Filters are sized for the day with most ids, to within a few percent.  Ids
    that repeat set the same bits again, so they are not sorted out first.
    """
    ids = held.groupBy("day").agg(F.approx_count_distinct(S.CONVERSATION_ID, 0.02).alias("ids"))
    size = max(64, BITS_PER_ID * ids.agg(F.coalesce(F.max("ids"), F.lit(0))).first()[0])
    place = F.explode(positions(S.CONVERSATION_ID, F.lit(size))).alias("position")
    (
        held.select(place, F.expr("unix_date(day) div 64").alias("block"), F.expr("int(pmod(unix_date(day), 64))").alias("bit"))
        .groupBy("position", "block")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("days"))
        .withColumn("size", F.lit(size).cast("long"))
        .write.parquet(index_path)
    )


def index_daily_files(spark: SparkSession, paths: Sequence[str], index_path: str) -> None:
    """Write the index of daily files to ``index_path``, which must not exist yet."""
    write_index(read_ids(spark, paths), index_path)


def possible_days(index: DataFrame, ids: DataFrame) -> DataFrame:
    """(conversation_id, day): the days whose files may hold the ids; no day that does is missing."""
    sizes = index.agg(F.max("size").alias("size"))  # one row
    sought = ids.select(S.CONVERSATION_ID).filter(F.col(S.CONVERSATION_ID).isNotNull()).distinct()
    probes = sought.crossJoin(F.broadcast(sizes)).select(S.CONVERSATION_ID, F.explode(F.array_distinct(positions(S.CONVERSATION_ID, F.col("size")))).alias("position"))
    needed = probes.groupBy(S.CONVERSATION_ID).count()
    found = probes.join(index.drop("size"), "position").groupBy(S.CONVERSATION_ID, "block").agg(F.bit_and("days").alias("days"), F.count(F.lit(1)).alias("hits"))
    found = found.join(needed, S.CONVERSATION_ID).filter("hits = count")
    bits = F.explode(F.expr("filter(sequence(0, 63), b -> (shiftright(days, b) & 1L) = 1L)"))
    return found.select(S.CONVERSATION_ID, "block", bits.alias("bit")).select(S.CONVERSATION_ID, F.expr("date_from_unix_date(int(block * 64 + bit))").alias("day"))


def find_conversation_files(spark: SparkSession, index_path: str, paths: Sequence[str], ids: DataFrame) -> DataFrame:
    """(conversation_id, day, rows): the daily files among ``paths`` that hold the sought ids, and how often.

    ``ids`` has a column conversation_id; nulls are ignored and repeated ids
    count once.  Only files that the index doesn't rule out are opened.
    """
    checkpoint_root(spark)
    possible = possible_days(spark.read.parquet(index_path), ids).checkpoint()  # read twice
    days = {str(r.day) for r in possible.select("day").distinct().collect()}  # at most one per file
    opened = [p for p in paths if p.rsplit("/", 1)[-1][:10] in days]
    if not opened:
        return spark.createDataFrame([], f"{S.CONVERSATION_ID} string, day date, rows long")
    return read_ids(spark, opened).join(possible, [S.CONVERSATION_ID, "day"], "left_semi").groupBy(S.CONVERSATION_ID, "day").agg(F.count(F.lit(1)).alias("rows"))
