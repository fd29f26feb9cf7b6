"""From raw documents to token ids: the stages of a training corpus in order.

``STAGES`` lists (name, function) pairs.  Each function takes the session, the
documents that the stage before it kept and the folder of tables, and returns a
DataFrame, which is written as Parquet and read again for the next stage.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, pseudonyms, simhash, toxicity
from tessera.plans.storage import new_work_dir
from tessera.sources.tables import read_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not reject."""
    model = toxicity.fit(docs, read_table(spark, base, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one of its rows if repeated.

    Rows that share an id but not a text are documents of their own, as are rows
    without an id, which come after all others.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    groups = simhash.near_duplicates(keyed, "key")
    others = groups.filter("id != component").select(F.col("id").alias("key")).distinct().checkpoint()
    return keyed.join(others, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document with personal data replaced; ``n_chars`` follows the new text."""
    new = pseudonyms.pseudonymised(F.col("text"), pseudonyms.secret_key(spark))
    changed = docs.withColumn("text", new["text"])
    return changed.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources by weight uses them, some twice and some not at all.

    Repeated rows are used alike.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", "text").alias("key"), "source", "text")
    mixed = mixing.mix(keyed, "key").filter("times > 0")
    times = mixed.groupBy(F.col("id").alias("key")).agg(F.max("times").alias("times")).checkpoint()
    copies = keyed.join(times, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return copies.select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one wrote."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(table_path(folder, name))
        docs = read_table(spark, folder, name)
    return docs
