"""The operators of this package, applied to the stored tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page or vector unless it
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.llm import (
    centroid_clusters,
    decontamination,
    html_text,
    infilling,
    language_id,
    ngram_join,
    packing,
    pii,
    sharding,
    suffix_arrays,
    vector_copies,
    word_graph,
)
from cityblotter.session import path_join


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their four-word shingles."""
    return ngram_join.shingle_components(_table(spark, data_dir, "documents"), size=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the three quarters of labelled rows that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = language_id.learn_dictionaries(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    docs = pii.with_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [k.name for k in pii.BASE_KINDS]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{k}") for k in base]
    digest = F.sha2(pii.span_text(F.filter("spans", lambda s: s["kind"].isin(base))), 256)
    return docs.select("doc_id", *counts, digest.alias("base_sha256"), pii.span_text(F.col("spans")).alias("spans"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    kept = suffix_arrays.without_repeated_bytes(_table(spark, data_dir, "documents"), size=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    kept = word_graph.without_repeated_words(_table(spark, data_dir, "documents"), k=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vectors with their near copies of the same label."""
    return vector_copies.vector_components(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding vector's cluster among 16, with exact distances."""
    vectors, centroids = centroid_clusters.centroid_clusters(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    facts = centroids.select("cluster", "cluster_inertia", "inertia", digest)
    return vectors.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 16 that hold equally many documents."""
    dealt = sharding.with_shards(_table(spark, data_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, with checksums of the sample and of the text rebuilt from it."""
    # The sample takes the place of the text, which then goes to Python and back only once.
    docs = infilling.with_infilling(_table(spark, data_dir, "documents").select("doc_id", "text"), output_column="text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("text")).alias("output_sha256"),
        digest(infilling.restored(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
