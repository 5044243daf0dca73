"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Filter stages preserve the input schema.
Null text is treated as an empty string, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from lateclock.llm.jobs import (
    default_encoder,
    add_sequence_metadata,
    read_labels,
    read_table,
)
from lateclock.llm.packing import pack_documents
from lateclock.llm.quality import drop_poor, fit_quality
from lateclock.llm.simhash import drop_near_duplicates
from lateclock.llm.toxicity import drop_toxic, fit_toxicity
from lateclock.workspace import materialize, drop_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by nearest neighbors. No-op without toxic examples."""
    return drop_toxic(docs, fit_toxicity(docs, read_labels(spark, sf_dir, "toxic")))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression-based classifier. No-op without labels."""
    return drop_poor(docs, fit_quality(docs, read_labels(spark, sf_dir, "quality")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into power-of-two-length sequences, one per row, with their ids."""
    return add_sequence_metadata(pack_documents(docs, default_encoder()))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
