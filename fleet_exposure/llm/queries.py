"""The operators applied to a folder of tables.

Each function takes (spark, data folder) and returns its result for every row
of its table: ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html) or ``embeddings`` (vec_id, embedding).
Vocabulary files are looked for in the folder that the environment variable
TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.llm import (
    bpe, cap_filters, merkle, mixing, nearest, simhash, style_tree, token_counts, token_store, toxicity,
    whitening,
)
from fleet_exposure.llm.url_rules import HOST_WORDS, host_word_rule, judge_urls, site_rule
from fleet_exposure.session import work_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# Longest document in tokens that a model reads at once.
TOKEN_LIMIT = 2048

SITE_RULES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file, which goes to the executors with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links at cosine 0.9 or more between embeddings, and the one kept of each connected group."""
    return cap_filters.near_duplicates(read(spark, data_dir, "embeddings"), cosine=0.9)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as a compressed store; list what it holds per document."""
    path = work_dir(spark, "token-store")
    token_store.write_tokens(read(spark, data_dir, "documents"), vocabulary(BYTE_VOCABULARY), path, end_id=0)
    return token_store.read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return style_tree.main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL."""
    return judge_urls(read(spark, data_dir, "pages"), [*SITE_RULES, *map(host_word_rule, HOST_WORDS)])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both for comparison."""
    coded = bpe.round_trip_column(F.col("text"), vocabulary(BYTE_VOCABULARY))
    coded = read(spark, data_dir, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model from labelled documents, but for the fifth of them that is held out.

    The labels are picked before the texts are read: at most
    ``toxicity.MOST_TEXTS`` of them, by the hash of their document's id.
    """
    learnt = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = learnt.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MOST_TEXTS)
    return toxicity.train_toxicity(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"))


def held_out() -> Column:
    """Documents that no model learns from, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from training."""
    docs = read(spark, data_dir, "documents")
    model = train_on_labels(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """As much text as there is, with the sources in proportion to the square roots of their sizes."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds what a model reads at once."""
    docs = read(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_column(F.col("text"), vocabulary(WORD_VOCABULARY)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, and what it says when rows have been altered.

    As a drill, the texts of a fifth of the documents are lower-cased after
    the manifest was made; only where that changes a text must its proof fail.
    """
    docs = read(spark, data_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    drilled = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    altered = F.when(drilled, merkle.row_digest(*others, F.translate("text", UPPER, LOWER)))
    leaves = docs.select("doc_id", "source", merkle.row_digest(*others, F.col("text")).alias("leaf"), altered.alias("altered"))
    proved = merkle.with_proofs(leaves, ["altered"])
    checked = proved.select(
        "doc_id", "leaf", "subroot", "root",
        merkle.siblings_digest(F.col("path")).alias("proof_sha256"),
        merkle.folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one per row."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"), components=4)
    rows = found.select("*", F.posexplode(F.arrays_zip("scores", "explained")).alias("place", "c"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
        F.col("c.scores").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error",
    )
