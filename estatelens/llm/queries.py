"""Jobs over a folder of tables: each applies one operator with production settings to a whole table.

Each job takes the session and the folder, and returns its result as a DataFrame.
Vocabulary files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (
    byte_bpe,
    chunk_fingerprints,
    collocations,
    fill_in_middle,
    main_text,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_counts,
    toxicity,
    vector_duplicates,
    vector_search,
)
from estatelens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 4096
#: Labelled documents that a model is fitted to, at most.
QUALITY_SAMPLE, TOXICITY_SAMPLE = 4000, 12_000
LEAST_COSINE = 0.93
LEAST_SIMILARITY = 0.8
#: Documents are dealt into so many parts, of which the one with this number is never learnt from.
QUALITY_HELD_OUT, QUALITY_THRESHOLD = (3, 1), 0.5
TOXICITY_HELD_OUT, TOXICITY_THRESHOLD = (4, 2), 0.3


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per base rule, a digest of the base spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    counts = [secrets.count_of(r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES]
    base_digest = secrets.digest(F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_RULES)))
    return found.select(
        "doc_id", *counts, F.sha2(base_digest, 256).alias("base_sha256"), secrets.digest(F.col("secrets")).alias("spans")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into as few fixed-length sequences as best fit decreasing gives."""
    pieces = packing.token_pieces(
        read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS
    )
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the model's context."""
    tokens = token_counts.count_tokens("text", vocabulary("piece_bpe_32k.model"))
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    digests = byte_bpe.round_trip("text", ranks).alias("digests")
    return read_table(spark, folder, "documents").select("doc_id", digests).select("doc_id", "digests.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, mark: str, rows: int) -> DataFrame:
    """text and label of at most `rows` labelled documents, chosen by hash; their ids are few enough to broadcast."""
    chosen = labels.filter(F.col(mark).isNotNull()).select("doc_id", F.col(mark).alias("label"))
    few = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "label")


def in_part(parts: int, part: int) -> Column:
    """Whether a document lies in one of `parts` parts, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def scored(docs: DataFrame, score: Column, parts: int, held_out: int, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted for all documents."""
    return docs.select("doc_id", in_part(parts, held_out).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def quality_model(spark: SparkSession, folder: str) -> quality.LineField:
    """The line model, fitted to the labelled documents that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality.fit(labelled_sample(docs, labels.filter(~in_part(*QUALITY_HELD_OUT)), "quality", QUALITY_SAMPLE))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: the higher the score, the more it reads like text marked as good."""
    score = quality.score("text", quality_model(spark, folder))
    return scored(read_table(spark, folder, "documents"), score, *QUALITY_HELD_OUT, QUALITY_THRESHOLD)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """The lexicon, learnt from the labelled documents that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.fit(labelled_sample(docs, labels.filter(~in_part(*TOXICITY_HELD_OUT)), "toxic", TOXICITY_SAMPLE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    score = toxicity.score("text", toxicity_model(spark, folder))
    return scored(read_table(spark, folder, "documents"), score, *TOXICITY_HELD_OUT, TOXICITY_THRESHOLD)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text.extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other vectors for every fiftieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vector_duplicates.group_vectors(read_table(spark, folder, "embeddings"), LEAST_COSINE)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.group_documents(read_table(spark, folder, "documents"), LEAST_SIMILARITY)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle: where it was cut, digests of the result and of the text rebuilt from it."""
    docs = read_table(spark, folder, "documents")
    key = F.concat(F.lit("1:"), F.col("doc_id").cast("string"))
    done = docs.select("doc_id", fill_in_middle.rearrange("text", key).alias("done")).select("doc_id", "done.*")
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore("output", "form"), 256).alias("restored_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, against those of its half replaced text and of the next document."""
    return chunk_fingerprints.compare_edits(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that stand together most beyond chance."""
    return collocations.mine(read_table(spark, folder, "documents"))
