"""Per-conversation views: repeated deliveries and the latest state of each transfer.

The transfer feed re-delivers conversations: exact copies, and newer
classifications of the same conversation.  Rows with a null id are left out
before any shuffle, and every aggregate is combined map-side, so a hot id
costs one partial row per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens import schema as S

DELIVERIES = "deliveries"


def row_digest() -> F.Column:
    """SHA-256 of all 21 columns, written so that only equal rows read the same."""
    times = (S.DATE_REQUESTED, S.LAST_SENDER_MESSAGE_TIMESTAMP)  # as text they keep their microseconds
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) if c in times else F.col(c) for c in S.TRANSFER_COLUMNS])), 256))


def duplicate_conversations(df: DataFrame) -> DataFrame:
    """Conversation ids held by more than one row: rows, distinct variants and statuses.

    Variants compare all 21 columns (nulls equal, error lists element by
    element); a null status counts as a status value.  A row travels as its
    SHA-256, not whole.  Both levels combine map-side before their shuffle: the
    first is keyed by (id, row), so even an id holding a large share of rows
    spreads its variants over many tasks, and the second sees at most one
    partial row per task and id.
    """
    keyed = df.where(F.col(S.CONVERSATION_ID).isNotNull())
    variants = keyed.groupBy(S.CONVERSATION_ID, S.STATUS, row_digest().alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy(S.CONVERSATION_ID)
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("variants"),
            F.size(F.collect_set(F.struct(S.STATUS))).cast("bigint").alias("statuses"),
        )
        .where(F.col("rows") > 1)
    )


def latest_key() -> F.Column:
    """Ordering of deliveries: last sender message (nulls lowest), then table order."""
    return F.struct(
        F.col(S.LAST_SENDER_MESSAGE_TIMESTAMP).isNotNull().alias("has_ts"),
        F.col(S.LAST_SENDER_MESSAGE_TIMESTAMP).alias("ts"),
        F.col(S.ORDER_FILE).alias("file"),
        F.col(S.ORDER_ROW).alias("row"),
    )


def latest_transfer_state(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current row per non-null conversation id, with its number of deliveries.

    The kept row has the latest last sender message; among ties, the one
    latest in table order.  ``df`` must carry the table-order columns.
    ``max_by`` over a struct keeps all columns from that one row and is
    combined map-side before the shuffle.  With ``columns`` only these are
    shuffled and returned.
    """
    before, after = (columns, []) if columns else (S.TRANSFER_COLUMNS, S.ORDER_COLUMNS)
    keyed = df.where(F.col(S.CONVERSATION_ID).isNotNull())
    state = keyed.groupBy(S.CONVERSATION_ID).agg(
        F.max_by(F.struct(*before, *after), latest_key()).alias("_latest"),
        F.count(F.lit(1)).alias(DELIVERIES),
    )
    return state.select(
        *[F.col(f"_latest.{c}").alias(c) for c in before],
        DELIVERIES,
        *[F.col(f"_latest.{c}").alias(c) for c in after],
    )


BATCHES = "merged_batches"  # what each conversation's state is made of: first and last row and number of rows of every batch
PLACE = "struct<file: string, row: bigint>"
BATCH = f"struct<first: {PLACE}, last: {PLACE}, rows: bigint>"


def as_single_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries as :func:`combine_states` takes them: each the first, last and only one of its conversation."""
    place = F.struct(*S.ORDER_COLUMNS).cast(PLACE)
    keyed = deliveries.where(F.col(S.CONVERSATION_ID).isNotNull())
    return keyed.withColumns({"_first": place, "_last": place, "_rows": F.lit(1).cast("bigint"), BATCHES: F.lit(None).cast(f"array<{BATCH}>")})


def combine_states(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per conversation: its latest, with the extent of its new deliveries and its earlier batches.

    ``keys`` are columns that follow from the conversation id; rows that are
    already partitioned by them stay where they are.
    """
    whole = (*S.TRANSFER_COLUMNS, *S.ORDER_COLUMNS)
    combined = rows.groupBy(*keys, S.CONVERSATION_ID).agg(
        F.max_by(F.struct(*whole), latest_key()).alias("_latest"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_rows").alias("_rows"),
        F.max(BATCHES).alias(BATCHES),
    )
    return combined.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in whole], "_first", "_last", "_rows", BATCHES)


def merge_latest_state(current: DataFrame | None, fresh: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fold new deliveries into a current state table (the columns of :func:`latest_transfer_state` and :data:`BATCHES`).

    The newer row replaces the older one.  A conversation remembers the batches
    it was delivered in, so that merging the same batch again changes nothing.
    ``fresh`` comes from :func:`as_single_deliveries`; the result is partitioned by ``keys``, if given.
    """
    rows = fresh
    if current is not None:
        if BATCHES not in current.columns:  # a table from before batches were remembered
            earlier = F.struct(F.lit(None).cast(PLACE), F.lit(None).cast(PLACE), F.col(DELIVERIES)).cast(BATCH)
            current = current.withColumn(BATCHES, F.array(earlier))
        rows = fresh.unionByName(current.drop(DELIVERIES), allowMissingColumns=True)
    if keys:
        rows = rows.repartition(*keys)
    batch = F.array(F.struct("_first", "_last", "_rows").cast(BATCH))
    known = F.coalesce(BATCHES, F.array().cast(f"array<{BATCH}>"))
    batches = F.when(F.col("_rows").isNull(), known).otherwise(F.array_union(known, batch))
    merged = combine_states(rows, keys).withColumn(BATCHES, batches)
    delivered = F.aggregate(BATCHES, F.lit(0).cast("bigint"), lambda total, one: total + one["rows"])
    return merged.select(*S.TRANSFER_COLUMNS, delivered.alias(DELIVERIES), *S.ORDER_COLUMNS, BATCHES, *keys)


STATE_BUCKET = "state_bucket"
STATE_PART = "_part"
PART_ROWS = 1_000_000  # deliveries to a bucket for which one more task writes it
CELLS = 256  # of a bucket; a cell with more than PART_ROWS deliveries holds a conversation with very many


def state_bucket(buckets: int) -> F.Column:
    """The state-table partition a conversation id belongs to."""
    return F.pmod(F.xxhash64(F.col(S.CONVERSATION_ID)), F.lit(buckets)).cast("int")


def upsert_latest_state(
    spark: SparkSession, deliveries: DataFrame, table_path: str, buckets: int = 64
) -> DataFrame:
    """Merge ``deliveries`` into the state table at ``table_path``, replacing changed rows.

    The state table is partitioned by a hash bucket of ``conversation_id``.
    A merge reads only the buckets the new deliveries touch (partition
    pruning), folds the deliveries in, and rewrites just those buckets
    (dynamic partition overwrite); untouched buckets are not read or
    written.  A batch that is merged again, say after a restart, changes
    nothing.
    """
    fresh = as_single_deliveries(deliveries)
    hashed = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), S.CONVERSATION_ID), F.lit(n)).cast("int")
    cells = fresh.groupBy(state_bucket(buckets).alias("bucket"), hashed(2, CELLS).alias("cell")).count().collect()
    touched: Counter[int] = Counter()
    for r in cells:
        touched[r.bucket] += r["count"]
    if not touched:
        return spark.read.parquet(table_path) if _exists(spark, table_path) else merge_latest_state(None, fresh)
    current = None
    if _exists(spark, table_path):
        current = (
            spark.read.parquet(table_path)
            .where(F.col(STATE_BUCKET).isin(list(touched)))
            .drop(STATE_BUCKET)
        )
    if crowded := [r.bucket * CELLS + r.cell for r in cells if r["count"] > PART_ROWS]:
        # Their deliveries are combined where they are read, so that no task gets all those of one conversation.
        is_crowded = (state_bucket(buckets) * CELLS + hashed(2, CELLS)).isin(crowded)
        fresh = fresh.where(~is_crowded).unionByName(combine_states(fresh.where(is_crowded)))
    place = {STATE_BUCKET: state_bucket(buckets), STATE_PART: hashed(1, -(-max(touched.values()) // PART_ROWS))}
    fresh, current = fresh.withColumns(place), None if current is None else current.withColumns(place)
    merged = merge_latest_state(current, fresh, (STATE_BUCKET, STATE_PART))
    if current is not None:
        # Materialise (in the checkpoint folder) before overwriting the
        # buckets the merge reads from.
        merged = merged.checkpoint()
    (
        merged.sortWithinPartitions(STATE_BUCKET, STATE_PART, S.CONVERSATION_ID)
        .drop(STATE_PART)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(STATE_BUCKET)
        .parquet(table_path)
    )
    return spark.read.parquet(table_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


# ----------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_CONVERSATIONS_SQL = """
SELECT conversation_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (conversation_id, date_requested, last_sender_message_timestamp,
            requesting_practice_asid, requesting_practice_name, requesting_supplier,
            requesting_practice_ods_code, requesting_practice_sicbl_ods_code, requesting_practice_sicbl_name,
            sending_practice_asid, sending_practice_name, sending_supplier, sending_practice_ods_code,
            sending_practice_sicbl_ods_code, sending_practice_sicbl_name, sla_duration, status,
            failure_reason, final_error_codes, sender_error_codes, intermediate_error_codes)) AS BIGINT)
           AS variants,
       CAST(count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS statuses
FROM transfers WHERE conversation_id IS NOT NULL
GROUP BY conversation_id HAVING count(*) > 1
"""
