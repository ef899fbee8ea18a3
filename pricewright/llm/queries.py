"""The corpus jobs on the tables of a data folder; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .embeddings import group_vectors
from .exact_search import find_best
from .host_rules import judge_documents
from .licences import find_licences
from .mixing import mix
from .near_duplicates import group_documents
from .packing import pack
from .quality_network import score_texts, train_network
from .surrogates import replace_personal_data
from .urls import judge_urls
from .vectors import whole_numbers


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The ranked byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: where each piece went, with
    a checksum of its ids."""
    packed = pack(_table(spark, data_dir, "documents"), vocabulary_file())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by ``URL_RULES``: which rule decided, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def judge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, rule failures and the verdict for every document and its source."""
    return judge_documents(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates: five-word shingles, similarity 0.75."""
    return group_documents(_table(spark, data_dir, "documents"))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of links and its group at cosine 0.98."""
    return group_vectors(_table(spark, data_dir, "embeddings"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of the id, that no model learns labels from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and prediction, from a network trained on the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return score_texts(docs, train_network(docs, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def replace_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return replace_personal_data(_table(spark, data_dir, "documents"), "corpus")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice, with its family."""
    return find_licences(_table(spark, data_dir, "documents"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by exact inner product, of every fiftieth vector among all vectors."""
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return find_best(vectors, vectors.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")
