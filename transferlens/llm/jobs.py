"""Ready-made corpus jobs of (spark, data_dir) over folders of Parquet tables.

Each job reads its whole table and applies one operator with the settings
meant for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.llm.clustering import cluster_vectors
from transferlens.llm.embedding_dedup import similar_embeddings
from transferlens.llm.exact_dedup import exact_duplicates
from transferlens.llm.language_id import identify_languages
from transferlens.llm.language_model import score_texts
from transferlens.llm.mixing import mix_to_weights
from transferlens.llm.near_dedup import near_duplicate_groups
from transferlens.llm.packing import pack_documents
from transferlens.llm.pseudonyms import pseudonymise
from transferlens.llm.quality import score_quality
from transferlens.llm.toxicity import score_toxicity
from transferlens.llm.url_reputation import judge_urls

# The mix of the corpus.  No document is used more than four times over, so a small domain can't be given a large
# weight; the result says for each document which share its leaf was meant to have and which it got.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {
    "domain": {"crawl": 0.15, "collections": 0.85},
    "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15},
}
CRAWL_SOURCES = ("src0",)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def with_domain(documents: DataFrame) -> DataFrame:
    """Add ``domain``, the top level of the mix: crawl or collections."""
    return documents.withColumn("domain", F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("collections"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms.

    The key is the session setting ``spark.transferlens.pseudonymKey``; without
    it a public key is used, which links values but protects nothing.
    """
    return pseudonymise(read(spark, data_dir, "documents"), spark.conf.get("spark.transferlens.pseudonymKey", "public"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 subword ids."""
    return pack_documents(read(spark, data_dir, "documents"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation."""
    return judge_urls(read(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), words=3, percent=85)


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that all are used and the mix comes as near to the target weights as four uses allow."""
    return mix_to_weights(with_domain(read(spark, data_dir, "documents")), MIX_LEVELS, MIX_WEIGHTS)


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return identify_languages(read(spark, data_dir, "documents"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    return score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of same-label embeddings with a cosine of at least 0.93."""
    return similar_embeddings(read(spark, data_dir, "embeddings"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of every document, learned from nine tenths of them."""
    return score_texts(read(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings clustered around eight centroids."""
    return cluster_vectors(read(spark, data_dir, "embeddings"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
