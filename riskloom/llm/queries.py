"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe_codec import decode_ids, encode_texts
from riskloom.llm.centroid_clusters import cluster_vectors
from riskloom.llm.context_tree import score_texts
from riskloom.llm.embedding_dedup import link_similar_vectors
from riskloom.llm.html_extraction import extract_articles
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality_classifier import score_quality
from riskloom.llm.quality_rules import judge_documents
from riskloom.llm.simhash_dedup import near_duplicate_groups
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.toxicity import score_toxicity
from riskloom.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many repeat an earlier document's passages, and a digest of the rest."""
    kept = remove_repeated_passages(_documents(spark, data_dir))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of each document, whether it exceeds 1,024 tokens, and how much of it would fit."""
    return count_tokens(_documents(spark, data_dir), limit=1024)


def encoded_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    decoded = decode_ids(encode_texts(_documents(spark, data_dir)))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and placed into training sequences of 2,048 tokens."""
    packed = pack_documents(_documents(spark, data_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the quality rules and the rules' verdict on each document."""
    return judge_documents(_documents(spark, data_dir))


def _held_out() -> Column:
    """A quarter of all documents, by id, whose labels no classifier sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that classifiers may learn from."""
    return read_table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", F.col(name).alias("label"))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic; from 0.3 on it is predicted toxic."""
    return _scored(score_toxicity(_documents(spark, data_dir), training_labels(spark, data_dir, "toxic")), 0.3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being of good quality; from 0.7 on it is predicted good."""
    return _scored(score_quality(_documents(spark, data_dir), training_labels(spark, data_dir, "quality")), 0.7)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of four fifths of the corpus, by id; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(_documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each vector to others of cosine 0.9 or more, and the group they form; its first vector is kept."""
    linked = link_similar_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 16 centroids for each vector, its distance, the sums of distances and a digest of the centroid."""
    clustered = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, and its length."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
