"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all documents that the
stage before it kept, and returns a DataFrame.  :func:`run` writes each
stage's result as Parquet in the shared scratch folder and reads it back as
the next one's documents.

Texts stay where they are: a stage finds the keys of the documents to leave
out, and only those keys travel.  Null and empty texts are clean, copies of
one another as exact copies, near copies of nothing, and packed as an end mark
each.  Documents without an id, or with one that others have too, are judged by
their own text.  Extra columns pass through all stages but the last, whatever
their names.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.llm.exact_dedup import exact_duplicates
from transferlens.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, read, with_domain
from transferlens.llm.mixing import mix_to_weights
from transferlens.llm.near_dedup import near_duplicate_groups
from transferlens.llm.packing import pack_documents
from transferlens.llm.staging import discard, select_keys, stage, stage_result
from transferlens.llm.toxicity import with_toxicity


def free_name(name: str, docs: DataFrame) -> str:
    """``name``, or the first of name_, name__, ... that is no column of ``docs`` (case is ignored, as in SQL)."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column ``key`` that no two rows share.

    That is doc_id, if every row has one of its own.  Otherwise rows are
    numbered, and written so that they keep their numbers.
    """
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id").cast("long"))
    return stage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")


def texts_by(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, trained on the labels, rejects."""
    found = free_name("toxicity", docs)
    return with_toxicity(docs, read(spark, data_dir, "labels"), found).filter(F.col(f"{found}.predicted") == 0).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the smallest doc_id, or the first row where ids are missing or shared."""
    key = free_name("row_key", docs)
    rows = keyed(docs, key)
    copies = stage_result(lambda: exact_duplicates(texts_by(rows, key)).filter("NOT kept").select(F.col("doc_id").alias(key)), "copies")
    return select_keys(rows, copies, key, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, chosen as among exact copies."""
    key = free_name("row_key", docs)
    rows = keyed(docs, key)
    copies = stage_result(lambda: near_duplicate_groups(texts_by(rows, key)).filter("NOT kept").select(F.col("doc_id").alias(key)), "copies")
    return select_keys(rows, copies, key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use documents as often as the target weights ask for; one that is used twice is there twice."""
    key, times = free_name("row_key", docs), free_name("times_used", docs)
    rows = keyed(docs, key)
    named = with_domain(rows.select(F.col(key).alias("doc_id"), "text", "lang", "source"))
    chosen = lambda: mix_to_weights(named, MIX_LEVELS, MIX_WEIGHTS).filter("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").alias(times))
    used = stage_result(chosen, "mix")
    return rows.join(used, key).withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences of at most 1024 subword ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for number, (_, step) in enumerate(STAGES[:-1]):
        before, docs = docs, stage_result(lambda step=step, docs=docs: step(spark, docs, data_dir), "documents")
        if number:
            discard(before)
    return STAGES[-1][1](spark, docs, data_dir)
