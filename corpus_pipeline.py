"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory with the labelled examples and the benchmark. All stages but the last return only the five ``documents``
columns. Rows with nulls or empty text pass through, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlist.llm import tables
from guestlist.llm.decontamination import drop_contaminated_documents
from guestlist.llm.jaccard import drop_near_duplicates
from guestlist.llm.packing import chunk_documents, pack_chunks
from guestlist.llm.pseudonyms import pseudonymize
from guestlist.llm.queries import get_pseudonym_secret, train_toxicity_model
from guestlist.llm.subwords import BpeTokenizer
from guestlist.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from guestlist.session import shared_checkpoint_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``."""
    scored = score_toxicity(docs, train_toxicity_model(spark, sf_dir))
    return scored.where(F.col("score") < TOXICITY_THRESHOLD).select(DOCUMENT_COLUMNS)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated_documents(
        docs.select(DOCUMENT_COLUMNS), tables.benchmark(spark, sf_dir)
    )


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for the modified documents."""
    n_chars = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        pseudonymize(docs, get_pseudonym_secret(spark))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 1,024-token sequence."""
    chunks = pack_chunks(chunk_documents(docs, BpeTokenizer())).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("pii", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to a new folder in ``spark.checkpoint.dir``."""
    output_dir = f"{shared_checkpoint_dir(spark)}/corpus_{uuid.uuid4().hex}"
    docs = tables.documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
