"""Test the jobs and the pipeline on empty, edge-case and sample corpora."""

from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from lateclock.llm import jobs
from lateclock.llm.simhash import fingerprint
from lateclock.llm.training import is_held_out
from lateclock.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_row_tuples

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
SEGMENT_SCHEMA = (
    "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint"
)
LEADING_COLUMNS = {
    jobs.toxicity_scores: PREDICTION_SCHEMA,
    jobs.quality_scores: PREDICTION_SCHEMA,
    jobs.document_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.packed_sequences: SEGMENT_SCHEMA,
    jobs.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    jobs.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.piece_segmentations: "doc_id:bigint,rank:int,score:double,ids:array<int>",
    jobs.training_shards: "slot:bigint,sequence_id:bigint,file_name:string",
    corpus_pipeline.run: SEGMENT_SCHEMA,
}


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, data_root, data_dir, job
):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        schema = pq.read_schema(data_root / "sf0.001" / name)
        pq.write_table(schema.empty_table(), Path(data_dir, name))
    result = job(spark, data_dir)
    assert result.collect() == []
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[job]}")


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, data_root, data_dir, job
):
    sample_dir = str(data_root / "sf0.001")
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = {
        name: F.abs(col(name) - is_held_out().cast("int"))
        for name in labels.columns[1:]
    }
    labels.withColumns(flipped).write.parquet(f"{data_dir}/labels.parquet")
    with_conflicting_columns(docs["doc_id", "text"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    expected = to_row_tuples(job(spark, sample_dir)["doc_id", "score"])
    assert_rows_equal(job(spark, data_dir)["doc_id", "score"], expected, tolerance=0)


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{data_dir}/documents.parquet")
    expected = [
        f"{fingerprint((text or '').encode()) % 2**64:016x}" for text in EDGE_CASE_TEXTS
    ]
    actual = jobs.document_duplicates(spark, data_dir)
    assert_rows_equal(actual["doc_id", "fingerprint"], enumerate(expected))


def test_pipeline_filters_at_each_stage_and_packs_remaining_documents(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    docs = jobs.read_table(spark, sample_dir, "documents")
    labels = {
        row.doc_id: row
        for row in jobs.read_table(spark, sample_dir, "labels").collect()
    }
    stage_rows = [set(to_row_tuples(docs))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        stage_rows.append(set(to_row_tuples(docs)))
        assert stage_rows[-1] < stage_rows[-2]
    toxic, low_quality = (
        [labels[r[0]] for r in stage_rows[i] - stage_rows[i + 1] if r[0] in labels]
        for i in (0, 1)
    )
    assert sum(row.toxic for row in toxic) >= 0.9 * len(toxic) > 25
    assert sum(1 - row.quality for row in low_quality) >= 0.9 * len(low_quality) > 25

    ids, texts = zip(*(row[:2] for row in stage_rows[-1]), strict=True)
    fingerprints = [fingerprint(text.encode()) % 2**64 for text in texts]
    assert all((a ^ b).bit_count() > 2 for a, b in combinations(fingerprints, 2))
    packed = corpus_pipeline.run(spark, sample_dir).groupBy("doc_id").sum("length")
    assert_rows_equal(
        packed, zip(ids, map(len, reference_token_ids(texts)), strict=True)
    )


def test_pipeline_handles_unlabelled_edge_case_and_duplicate_rows(spark, data_dir):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    docs.union(docs).write.parquet(f"{data_dir}/documents.parquet")
    null_labels = pa.array([None], pa.int32())
    labels = pa.table({"doc_id": [0], "quality": null_labels, "toxic": null_labels})
    pq.write_table(labels, f"{data_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    lengths = list(enumerate(map(len, reference_token_ids(EDGE_CASE_TEXTS))))
    assert_rows_equal(packed, lengths[:1] + lengths[4:])
