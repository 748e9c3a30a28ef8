"""From raw documents to packed training sequences, one stored stage after another.

Toxic documents go first, then poor ones, then all but one of each group of near-duplicates.
Secrets in what remains are masked, and the clean texts are packed into sequences.

Every stage takes the session, the documents that the stage before it kept, and the folder of
tables, and returns a DataFrame. All but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import near_duplicates, packing, quality, queries, secrets, toxicity
from estatelens.session import new_output_dir
from estatelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold; null texts stay."""
    model = toxicity.fit(queries.labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", queries.TOXICITY_SAMPLE))
    return docs.filter(toxicity.score("text", model) < queries.TOXICITY_THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines read like those of good documents."""
    model = quality.fit(queries.labelled_sample(docs, read_table(spark, folder, "labels"), "quality", queries.QUALITY_SAMPLE))
    return docs.filter(quality.score("text", model) >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group; documents without an id stay, and equal rows become one.

    Different texts that share an id cannot be told apart in the groups, so all of them stay.
    """
    text = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most")).filter("least != most")
    groups = near_duplicates.group_documents(docs, queries.LEAST_SIMILARITY)
    ids = groups.filter("kept").select("doc_id").union(shared.select("doc_id"))
    kept = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).union(docs.filter("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by its kind."""
    return secrets.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in fixed-length training sequences."""
    ranks = queries.vocabulary("byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(docs, ranks, queries.SEQUENCE_TOKENS), queries.SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each result under the shared folder."""
    docs, out = read_table(spark, folder, "documents"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
