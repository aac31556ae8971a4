import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodmill.llm import jobs, jobs_sql
from tests.llm.test_personal_data import find_reference_spans
from tests.sql_check import run_sql


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings", "pages", "conversations"):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(
    spark, medium_dir, documents, labels, tmp_path
):
    edge_case_docs = [
        {"doc_id": 5000},
        {"doc_id": 5001, "text": ""},
        documents[1] | {"doc_id": None},
    ]
    long_doc = {
        "doc_id": 5002,
        "text": " ".join(doc["text"] for doc in documents[:200]),
    }
    extra_columns = dict.fromkeys(
        ("score", "spans", "key", "repeats", "n_tokens"), "kept"
    )
    rows = [
        row | extra_columns
        for row in (*documents, documents[2], *edge_case_docs, long_doc)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "raw.parquet")

    docs_df = spark.read.parquet(f"{tmp_path}/raw.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, medium_dir)
        assert name == "tokens" or result_df.dtypes == docs_df.dtypes
        (tmp_path / name).mkdir()
        pq.write_table(
            table := result_df.toArrow(), tmp_path / name / "documents.parquet"
        )
        docs_df = spark.read.parquet(f"{tmp_path}/{name}/documents.parquet")
        stage_outputs.append(
            [row for row in table.to_pylist() if row["doc_id"] is not None]
        )
    filtered, deduplicated, redacted, mixed, tokenized = stage_outputs

    filtered_ids = {row["doc_id"] for row in filtered}
    assert sum(
        (doc_id in filtered_ids) == row["quality"] for doc_id, row in labels.items()
    ) > 0.95 * len(labels)
    component_ids = run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, f"{tmp_path}/quality")[
        "component_id"
    ]
    assert (
        {row["doc_id"] for row in deduplicated}
        == set(component_ids.to_pylist())
        < filtered_ids
    )

    redacted_texts = {row["doc_id"]: row["text"] for row in redacted}
    assert len(redacted) == len(deduplicated)
    for row in deduplicated:
        assert (redacted_texts[row["doc_id"]] != row["text"]) == bool(
            find_reference_spans(row["text"] or "")
        )
    assert not any(find_reference_spans(text or "") for text in redacted_texts.values())
    assert all(row["n_chars"] == len(row["text"]) for row in redacted if row["text"])

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts) < set(redacted_texts) and {1, 2, 3} <= set(
        copy_counts.values()
    )
    assert all(row.items() >= extra_columns.items() for row in mixed)
    assert Counter(row["doc_id"] for row in tokenized) == copy_counts
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    for row in tokenized:
        assert (
            row["token_ids"]
            == reference_tokenizer.encode(redacted_texts[row["doc_id"]] or "").ids
        )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.source_mix,
        jobs.chat_perspectives,
        jobs.top_inner_products,
        jobs.token_digests,
        jobs.personal_data_spans,
        jobs.toxicity_scores,
        jobs.nearest_vectors,
        jobs.archived_pages,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
