"""Queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.llm import quality, toxicity
from shelfloom.llm.decontamination import find_benchmark_items
from shelfloom.llm.neighbours import nearest_neighbours
from shelfloom.llm.segmentation import sample_pieces
from shelfloom.llm.sharding import HashRing, assign_shards
from shelfloom.llm.simhash import near_duplicate_groups
from shelfloom.llm.substring_dedup import cut_repeated_passages
from shelfloom.llm.tasks import utf8
from shelfloom.llm.token_counts import count_tokens
from shelfloom.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls

QUERY_ID_MODULUS = 20
NEIGHBOURS = 20
SHARDS = 16
QUALITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return docs.repartition(cores) if docs.rdd.getNumPartitions() < cores else docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs sharing at least 80% of the item's 5-word shingles."""
    items = read_table(spark, data_dir, "benchmark")
    return find_benchmark_items(read_documents(spark, data_dir), items)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation for each document, with a round-trip check."""
    return segment(read_documents(spark, data_dir))


def segment(docs: DataFrame) -> DataFrame:
    """Return each document's ``piece_ids``, piece count and round-trip check result."""
    n_pieces = (
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("bigint").alias("n_pieces")
    )
    return sample_pieces(docs).select("doc_id", n_pieces, "piece_ids", "round_trip")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(queries, vectors, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out 20% of the labels."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        *_prediction("toxicity_score", toxicity.THRESHOLD),
        "evidence",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding the holdout labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.fit_toxicity_model(read_documents(spark, data_dir), train_labels)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_n_bytes() + 1).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
    )
    return assign_shards(digests, HashRing(SHARDS)).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 25% of the labels."""
    docs = read_documents(spark, data_dir)
    is_holdout = _fold(4) == 2
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        *_prediction("quality_score", QUALITY_THRESHOLD),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the deciding rule or terms."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 4,096-token context limit."""
    return count_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_shortcut_tokens",
    )


def _n_bytes() -> Column:
    return F.length(utf8("text")).cast("bigint")


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold(5) == 0


def _prediction(score_col: str, threshold: float) -> list[Column]:
    return [
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    ]
