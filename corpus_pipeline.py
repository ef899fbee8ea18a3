"""From raw documents to packed training sequences.

Each stage takes a session, the documents its predecessor kept and the folder of the tables,
and returns the documents that it keeps, with the same columns; the last one returns the packed
pieces with their token ids.  Every stage's result is written before the next one starts, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.mixing import mixed_documents
from pricewright.llm.near_duplicates import group_documents
from pricewright.llm.packing import pack
from pricewright.llm.quality_network import score_texts, train_network
from pricewright.llm.queries import is_held_out, vocabulary_file
from pricewright.llm.surrogates import replace_personal_data
from pricewright.session import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    row = F.struct(*docs.columns).alias("row")
    scored = score_texts(docs.select(row, F.col("text")), train_network(docs, labels))
    return scored.where("score >= 0.3").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, also where ids are missing or repeated."""
    # Such an id does not name a document; a hash of id and text does, up to equal documents.
    shared = stored(docs.groupBy(F.col("doc_id").alias("shared_id_")).count().where("count > 1 or shared_id_ is null")
                    .select("shared_id_", F.lit(True).alias("shared_")), "shared-ids")
    keyed = (docs.join(shared, docs.doc_id.eqNullSafe(shared.shared_id_), "left")
             .withColumn("key_", F.when(F.col("shared_"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))))
    later = (group_documents(keyed.select(F.col("key_").alias("doc_id"), "text")).where("doc_id != component_id")
             .select(F.col("doc_id").alias("key_")))
    kept = keyed.join(later, "key_", "left_anti")
    # Texts without words are no copies of each other.
    equal = F.coalesce(F.col("shared_") & F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    first = F.row_number().over(Window.partitionBy("key_").orderBy(*(others or ["key_"])))
    once = kept.where(equal).withColumn("first_", first).where("first_ = 1")
    return kept.where(~equal).select(docs.columns).unionByName(once.select(docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    hidden = replace_personal_data(docs, "corpus")
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the mix into sequences of 1,024 tokens."""
    return pack(docs, vocabulary_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
