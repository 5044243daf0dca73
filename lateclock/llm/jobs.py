"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, size

from lateclock.llm.neighbours import nearest_neighbours
from lateclock.llm.packing import pack_documents
from lateclock.llm.pieces import PieceModel, encode_pieces
from lateclock.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from lateclock.llm.range_join import embedding_groups
from lateclock.llm.shards import read_index, write_shards
from lateclock.llm.simhash import near_duplicate_groups
from lateclock.llm.tokens import Encoder, tokenizer_file
from lateclock.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from lateclock.llm.training import is_held_out, training_labels
from lateclock.sources import paths
from lateclock.workspace import new_folder

TOKENIZER, END_ID = "byte_bpe_50k.json", 1
PIECE_MODEL = "piece_bpe_32k.model"
QUERY_ONE_IN = 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` and lower the session's Arrow batch size.

    Each task holds several copies of a text batch, so Spark's 64 MB default causes memory pressure
    on small executors. A batch size already set by the caller is left unchanged.
    """
    if not spark.conf.get(BATCH_BYTES_CONF, None):
        spark.conf.set(BATCH_BYTES_CONF, "7m")
    return spark.read.parquet(paths.join(data_dir, f"{name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column from the `labels` table, excluding held-out documents."""
    return training_labels(read_table(spark, data_dir, "labels"), label_col)


def default_encoder() -> Encoder:
    return Encoder.from_file(tokenizer_file(TOKENIZER), END_ID)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, including the contributing terms and examples."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, read_labels(spark, data_dir, "toxic"))
    )
    prediction_cols = _prediction_columns(col("toxicity.score"), TOXICITY_THRESHOLD)
    return scored_df.select(*prediction_cols, "toxicity.terms", "toxicity.neighbours")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, read_labels(spark, data_dir, "quality"))
    )
    return scored_df.select(
        _prediction_columns(col("quality_score"), QUALITY_THRESHOLD)
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences of power-of-two length, with token id checksums."""
    sequences_df = pack_documents(
        read_table(spark, data_dir, "documents"), default_encoder()
    )
    return add_sequence_metadata(sequences_df).drop("ids")


def add_sequence_metadata(sequences_df: DataFrame) -> DataFrame:
    """Add each chunk's checksum and `offset` (always 0, since a chunk fills its sequence)."""
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    chunk_cols = ["doc_id", "start", "length", checksum, "doc_tokens"]
    return sequences_df.select(
        *chunk_cols, "sequence_id", offset, "bucket_index", "ids"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of close neighbours and its near-duplicate group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbours among all embeddings, using every twentieth one as a query."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df.filter(col("vec_id") % QUERY_ONE_IN == 0), vectors_df
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-best segmentations and whether they round-trip to the text."""
    model = PieceModel.from_file(tokenizer_file(PIECE_MODEL))
    encoded_df = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return encoded_df.withColumn("n_pieces", size("ids"))


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents' token ids to shards in training order and return the shard index."""
    output = output or new_folder(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), default_encoder(), output)
    return read_index(spark, output)


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        col("doc_id"),
        is_held_out(),
        score.alias("score"),
        predicted.alias("predicted"),
    ]
