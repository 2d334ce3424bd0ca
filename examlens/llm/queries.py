"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm import (
    centroids,
    decontamination,
    impact_search,
    line_dedup,
    mixing,
    passage_automata,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from examlens.session import scratch_path, ship_package
from examlens.sources.tables import read_table

#: Sites that the page crawl leaves out or takes in; the longest fitting one decides.
URL_RULES = (
    url_filter.UrlRule("net/", "block"),
    url_filter.UrlRule("example.net/en/", "allow"),
    url_filter.UrlRule("example.com/de/", "block"),
    url_filter.UrlRule("org/fr/", "allow"),
)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


#: Score from which a text counts as toxic.
TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the documents, by a checksum
    of the id, is held out of the training."""
    ship_package(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.train(documents, read_table(spark, base_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    ship_package(spark)
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), impact_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = impact_search.top_k(vectors, vectors.where(F.col("id") % 100 == 0), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and the
    output shards they go to."""
    ship_package(spark)
    mix = mixing.draw_mix(read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                      F.col("draws.shard").alias("shards"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the part of it they cover."""
    ship_package(spark)
    found = decontamination.benchmark_passages(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when lines found in ten documents or more go."""
    ship_package(spark)
    kept = line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when passages of earlier documents go."""
    ship_package(spark)
    kept = suffix_dedup.drop_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    ship_package(spark)
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and list each document as read
    back from them: its place, length and checksum."""
    ship_package(spark)
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_tokens(read_table(spark, base_dir, "documents"), path, tokenizer, END_OF_DOCUMENT)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, arc_path: str) -> DataFrame:
    """Convert archived pages to WARC and list the records as read back.

    Pages are archived under `urn:page:<page id>`. Of equal pages that with
    the largest id keeps its payload.
    """
    ship_package(spark)

    def page_id(uri: str):
        return F.regexp_extract(uri, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    path = scratch_path(spark, "warc")
    warc.convert_arc(spark, arc_path, path, preference=page_id("target_uri"))
    return warc.read_warc(spark, path, payloads=False).select(
        page_id("target_uri").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to_uri").alias("refers_to"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    ship_package(spark)
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def first_vectors(vectors: DataFrame, count: int, size: int, *order) -> np.ndarray:
    """The first vectors in an order, as the rows of a matrix."""
    rows = vectors.orderBy(*order, "vector").limit(count).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(-1, size)


def vector_clusters(spark: SparkSession, base_dir: str, clusters: int = 8, size: int = 64, rounds: int = 10) -> DataFrame:
    """Cluster of every vector of 64 components, with the sums of squared
    distances over its cluster and over all, and a digest of its centroid."""
    ship_package(spark)
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", impact_search.whole_numbers(F.col("embedding")).alias("vector")).where(F.size("vector") == size)
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    found, final = centroids.cluster_vectors(vectors, first_vectors(vectors, clusters, size, drawn), rounds)
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    totals = [(i, sums[i], sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
              for i, c in enumerate(final.tolist()) if i in sums]
    told = spark.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(told), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def compressed_vectors(spark: SparkSession, base_dir: str, entries: int = 64, parts: int = 16, rounds: int = 2) -> DataFrame:
    """Code of every vector, with its error, the error of all vectors with its
    label, and a digest of the codebooks."""
    ship_package(spark)
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", "label", impact_search.whole_numbers(F.col("embedding"), 256).alias("vector")).where("vector IS NOT NULL")
    smallest = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    size = smallest[0] if smallest else parts
    first = first_vectors(vectors.where(F.size("vector") == size), entries, size, F.col("vec_id").asc_nulls_last())
    found, books = vector_codes.encode_vectors(vectors, first, parts, rounds)
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when runs of 50 words of earlier documents go."""
    ship_package(spark)
    kept = passage_automata.drop_repeated_words(read_table(spark, base_dir, "documents").select("doc_id", "text"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
