"""Queries that run each corpus operator on its full table in a data directory, with production settings."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlist.llm import tables
from guestlist.llm.decontamination import find_contamination
from guestlist.llm.jaccard import cluster_near_duplicates
from guestlist.llm.language import fit_languages, identify_languages
from guestlist.llm.license_templates import FAMILY_NAMES, LICENSE_TEMPLATES
from guestlist.llm.licenses import scan_licenses
from guestlist.llm.likelihood import score_likelihood
from guestlist.llm.neighbours import build_index, find_nearest_neighbours
from guestlist.llm.packing import chunk_documents, pack_chunks
from guestlist.llm.pseudonyms import pseudonymize
from guestlist.llm.sharding import (
    assign_shards,
    assign_slots,
    expanded,
    build_uniform_tree,
)
from guestlist.llm.subwords import BpeTokenizer
from guestlist.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

PSEUDONYM_SECRET_CONF_KEY = "spark.guestlist.pseudonymSecret"
NUM_SHARDS = 40

_ROW_OVERHEAD_BYTES = 16


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and which benchmark items it matches."""
    report = find_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, among all other vectors."""
    vectors = tables.embeddings(spark, data_dir)
    return find_nearest_neighbours(
        build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of a quarter of the documents are held out for evaluation."""
    scored_df = score_toxicity(
        tables.documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        tables.in_fold(2, 4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. A quarter of the documents are held out for evaluation."""
    docs = tables.documents(spark, data_dir)
    is_held_out = tables.in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot (40 shards, four regions), and its shard with a 41st in a new region."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES
    docs = tables.documents(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded_df = assign_slots(
        assign_shards(docs, build_uniform_tree(NUM_SHARDS)), ["doc_id", "text_crc32"]
    )
    resharded_df = assign_shards(
        sharded_df, expanded(build_uniform_tree(NUM_SHARDS)), shard_col="grown_shard"
    )
    return resharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number of replacements and the PII types replaced."""
    pseudonymized_df = pseudonymize(
        tables.documents(spark, data_dir), get_pseudonym_secret(spark)
    )
    pii_types = F.array_join(
        F.sort_array(F.array_distinct("replaced.kind")), ","
    ).alias("kinds")
    return pseudonymized_df.select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced"), pii_types
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 1,024-token training sequences, with a checksum of its token ids."""
    chunks = chunk_documents(tables.documents(spark, data_dir), BpeTokenizer())
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree, at 75% Jaccard similarity of five-word shingles."""
    return cluster_near_duplicates(tables.documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes. The *base* columns cover only family name matches."""
    scanned_df = scan_licenses(
        tables.documents(spark, data_dir), FAMILY_NAMES + LICENSE_TEMPLATES
    )
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["first_word"]).alias("first_word"),
        F.array_max(family_matches["first_word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(family_matches["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under self-attention and word-count models. A tenth are held out."""
    return score_likelihood(
        tables.documents(spark, data_dir), BpeTokenizer(), tables.in_fold(0, 10)
    )


QUERIES = (
    benchmark_contamination,
    embedding_neighbours,
    toxicity_scores,
    document_languages,
    document_shards,
    pseudonymized_documents,
    packed_pieces,
    near_duplicate_components,
    license_labels,
    language_model_scores,
)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding the labels `toxicity_scores` holds out."""
    return fit_toxicity(
        tables.documents(spark, data_dir),
        tables.labels(spark, data_dir).where(~tables.in_fold(2, 4)),
    )


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Return ``spark.guestlist.pseudonymSecret``, or warn and fall back to a public default meant only for testing."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF_KEY, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF_KEY} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (secret or "for trials only").encode()
