"""The package's operations applied to a folder of tables.

Each function takes ``(spark, base)``, the session and the folder that holds the
tables, works on whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe,
    contact_data,
    copied_runs,
    embeddings,
    lexical,
    mixing,
    passages,
    pivots,
    pseudonyms,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tessera.llm.labelled import held_out
from tessera.llm.vectors import is_sound
from tessera.plans.storage import new_work_dir
from tessera.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document gives to a mix of the sources by weight."""
    mixed = mixing.mix(read_table(spark, base, "documents"))
    return mixed.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("times")).cast("long").alias("taken"),
        "source",
    )


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document encoded and decoded again."""
    coded = bpe.round_trip(spark, F.col("text"), bpe.read_ranks())
    return read_table(spark, base, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance of being toxic, learned from the labelled ones."""
    docs = read_table(spark, base, "documents")
    model = toxicity.fit(docs, read_table(spark, base, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance of being of good quality, learned from the labelled ones."""
    docs = read_table(spark, base, "documents")
    model = quality.fit(docs, read_table(spark, base, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format, under the session's key."""
    new = pseudonyms.pseudonymised(F.col("text"), pseudonyms.secret_key(spark)).alias("new")
    return read_table(spark, base, "documents").select("doc_id", new).select("doc_id", "new.*")


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's number of near-duplicates and its group of them."""
    found = embeddings.near_duplicates(read_table(spark, base, "embeddings"))
    return found.select(
        "vec_id",
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("vec_id") == F.col("component")).alias("kept"),
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best partners, by whole-number inner product, of every twentieth vector id."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    sound = F.when(is_sound(F.col("embedding")), scaled)
    vectors = read_table(spark, base, "embeddings").select("vec_id", sound.alias("vector"))
    return pivots.top_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal size."""
    placed = sharding.shard(read_table(spark, base, "documents"))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("crc32").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """The documents that share passages with others, where, and which copies to remove."""
    return passages.repeated_passages(read_table(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def copied_passages(spark: SparkSession, base: str) -> DataFrame:
    """The runs of 50 or more words that stand word for word at an earlier place, to be removed."""
    found = copied_runs.copied_runs(read_table(spark, base, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def documents_without_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its addresses, card and phone numbers replaced in their layout, under the session's key."""
    new = contact_data.contacts_replaced(F.col("text"), pseudonyms.secret_key(spark)).alias("new")
    documents = read_table(spark, base, "documents").select("doc_id", new)
    return documents.select("doc_id", "new.text", F.col("new.replaced").alias("n_replaced"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical.rank(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """How every page stands in web archives that were written and read back."""
    folder = new_work_dir(spark, "archives")
    index = warc.write_archives(read_table(spark, base, "pages"), folder)
    return warc.read_records(index, folder).select(
        F.col("id").alias("page_id"),
        F.col("size").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
