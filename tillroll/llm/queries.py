"""The corpus operators as jobs: each reads whole tables from a folder and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (byte_bpe, centroids, fingerprints, line_dedup, main_text, mixing, neighbours, ngram_join, packing, repeats, secret_scan,
                          source_audit, toxicity)
from tillroll.llm.shared import word_count
from tillroll.session import new_work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the last fifth measures the model."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_from_labels(docs, _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, into="score").select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of the basic kinds, and the spans of all kinds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, new_work_folder(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in basic),
                        F.sha2(secret_scan.span_text("spans", basic).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_text("spans").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mixing.mix(docs, F.col("words")).select("row.doc_id", "mixed.size", "mixed.source_size", "mixed.target",
                                   (F.col("mixed.size") * F.col("mixed.copies")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences; one row per sequence."""
    return packing.pack(_table(spark, folder, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike neighbours are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, among all vectors."""
    return neighbours.nearest(_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), n=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with only the first occurrence of every line left."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when all passages of 400 bytes that occur elsewhere are removed, also as text."""
    left = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", byte_bpe.readable(F.col("kept")).alias("text"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_audit.audit_sources(_table(spark, folder, "documents").select("text", "lang", "source"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and the text that they decode to, as digests."""
    vocabulary = byte_bpe.read_vocabulary()
    docs = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = byte_bpe.decode(docs.select("doc_id", "tokens.ids"), vocabulary)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector among sixteen, with each cluster's and the total inertia."""
    found, centres = centroids.cluster(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    sums = {r["cluster"]: r["sum"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
