"""Test the built-in corpus queries and the pipeline on sample and empty tables."""

import math
import re
import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from guestlist.llm import queries, tables
from guestlist.llm.__main__ import main
from guestlist.plans.expected_sql import load_expected_sql
from tests.comparing import assert_same_rows, duckdb_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES = {query.__name__: query for query in queries.QUERIES}


def write_tables(output_dir, sample_dir, **rows_by_table):
    for name in TABLES:
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), pq.read_schema(f"{sample_dir}/{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_expected_sql(query)]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = QUERIES[name](spark, sample_dir)
    expected = duckdb_rows(sample_dir, load_expected_sql(QUERIES[name]), TABLES)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=[*QUERIES, "pipeline"]
)
def test_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    assert query(spark, write_tables(tmp_path, sample_dir)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.document_shards]
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(tables.labels(spark, data_dir), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.97 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        tables.documents(spark, sample_dir), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )


def test_cli_packing_produces_near_optimal_sequence_count(spark, sample_dir, tmp_path):
    main(["packed_pieces", "--data-dir", sample_dir, "--output", str(tmp_path / "out")])
    chunks = spark.read.parquet(str(tmp_path / "out"))
    num_sequences, num_tokens = chunks.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert num_sequences <= 1.005 * math.ceil(num_tokens / 1024)


def test_sample_sizes_checksums_and_license_names_match_reference(spark, sample_dir):
    expected_shards, expected_licenses = [], []
    labels = {
        (b"mit", b"license"): "mit",
        (b"apache", b"license"): "apache",
        (b"general", b"public", b"license"): "gpl",
    }
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        text_bytes = row["text"].encode()
        words = tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text_bytes.lower()))
        matches = {
            i: labels[phrase]
            for i in range(len(words))
            for phrase in labels
            if words[i : i + len(phrase)] == phrase
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected_shards.append(
            (row["doc_id"], len(text_bytes) + 16, zlib.crc32(text_bytes), True)
        )
        expected_licenses.append(
            (
                row["doc_id"],
                len(words),
                len(matches),
                *match_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    sharded = queries.document_shards(spark, sample_dir)
    assert_same_rows(
        sharded.selectExpr(
            "doc_id", "size", "text_crc32", "grown_shard IN (shard, 40)"
        ),
        expected_shards,
    )
    assert_same_rows(
        queries.license_labels(spark, sample_dir).drop("labels", "score"),
        expected_licenses,
    )


def test_each_stage_removes_only_expected_documents(
    spark, sample_dir, tmp_path, plain_ids
):
    # The insults and the email address are synthetic test data.
    rng, email = Random(1), "sam@example.com"
    texts = [
        generate_text(rng, 80) + " stupid idiot" * (doc_id < 30)
        for doc_id in range(120)
    ]
    benchmark_text = generate_text(rng, 20)
    texts += [
        texts[50],
        texts[51] + " more",
        f"{generate_text(rng, 80)} {benchmark_text}",
        f"{generate_text(rng, 80)} {email}",
        None,
        "",
    ]
    data_dir = write_tables(
        tmp_path,
        sample_dir,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id < 30)} for doc_id in range(5, 100)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    expected_dtypes = tables.documents(spark, data_dir).dtypes
    docs, remaining_ids = with_conflicting_columns(
        tables.documents(spark, data_dir)
    ), set(range(len(texts)))
    for (name, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [range(30), [120, 121], [122], [], []],
        strict=True,
    ):
        assert name == "toxicity" or docs.dtypes == expected_dtypes
        stage_input = dict(docs.select("doc_id", "text").collect())
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs, remaining_ids = spark.read.parquet(
            str(tmp_path / name)
        ), remaining_ids - set(removed_ids)
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    assert [
        doc_id for doc_id, text in stage_input.items() if text != texts[doc_id]
    ] == [123]
    assert email not in stage_input[123]
    assert all(
        row.length == len(plain_ids(stage_input[row.doc_id])) + 1
        for row in docs.collect()
    )
