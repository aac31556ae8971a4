from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from moodmill.cluster import create_small_df
from moodmill.config import StudySettings
from moodmill.plans.workspace import Workspace
from moodmill.sources.store import KeyedTable, StoredTable
from tests.helpers import collect_sorted_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(spark.range(3))
    failing_df = spark.range(10).select(
        expr("if(id = 9, raise_error('stopped'), id) AS id")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).read().count() == 5


def test_files_without_commit_marker_are_ignored(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "00000001-full"))
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_build(lambda: spark.range(7)).count() == 7
    assert table.read_or_build(lambda: pytest.fail("built twice")).count() == 7


def test_upsert_is_idempotent_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        tmp_path,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    for batch_id in (0, 1, 1, 2, 0, 10):
        table.upsert(
            create_small_df(
                spark, [("all", 1), (str(batch_id), 1)], "key string, n bigint"
            ),
            batch_id,
        )
    assert dict(collect_sorted_rows(table.read())) == {
        "all": 4,
        "0": 1,
        "1": 1,
        "2": 1,
        "10": 1,
    }
    assert len(table.stored.current_folders()) == 2


def test_small_batches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        tmp_path,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    batch_sizes = [20_000, 1, 2, 3, 4, 30_000]
    for batch_id, size in enumerate(batch_sizes):
        table.upsert(spark.range(size).selectExpr("id", "1L AS n"), batch_id)
        oldest, *newer = table.stored.current_folders()
        assert (
            oldest.endswith("-full" if size == 30_000 else "-added-0")
            and len(newer) <= 1
        )
        written_sizes = batch_sizes[: batch_id + 1]
        assert table.read().selectExpr("count(*)", "sum(n)").first() == (
            max(written_sizes),
            sum(written_sizes),
        )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_values_and_empty_table_schema(
    spark, tmp_path, file_format
):
    df = create_small_df(
        spark, [(' {"a": 1},\n', 0.1 + 0.2, None)], "text string, x double, n int"
    )
    table = StoredTable(spark, tmp_path, file_format)
    assert collect_sorted_rows(table.replace(df).read()) == collect_sorted_rows(df)
    assert table.replace(df.limit(0)).read().dtypes == df.dtypes


def test_same_size_rewrite_of_nested_file_invalidates_cache(spark, tmp_path):
    part_file = tmp_path / "reviews.parquet" / "day=1" / "part-0.parquet"
    part_file.parent.mkdir(parents=True)
    file_sizes = set()
    for stars, label in ((5, "positive"), (1, "negative")):
        review = pa.table({"row_id": [1], "content": ["text"], "score": [stars]})
        pq.write_table(review, part_file, compression="none")
        file_sizes.add(part_file.stat().st_size)
        for _ in range(2):
            corpus_df = Workspace(spark, str(tmp_path), str(tmp_path)).labelled_corpus
            assert collect_sorted_rows(corpus_df, "label") == [(label,)]
    assert (
        len(file_sizes) == 1
        and len(list(tmp_path.glob("shared/labelled_corpus/*/*-full"))) == 2
    )


def test_published_tables_reflect_latest_run_settings(spark, tmp_path):
    executed_seeds = []

    def run_and_read_result(seed: int, interrupt: bool = False) -> list[tuple]:
        workspace = Workspace(
            spark, str(tmp_path), str(tmp_path), StudySettings(seed=seed)
        )

        def run_study():
            executed_seeds.append(seed)
            workspace.reports.write_table("result", spark.range(seed, seed + 1))
            if interrupt:
                raise InterruptedError
            return spark.range(1)

        with suppress(InterruptedError):
            workspace.once("study", run_study)
        return collect_sorted_rows(
            spark.read.csv(f"{tmp_path}/tables/result.csv", header=True)
        )

    for seed, interrupt in ((1, True), (1, False), (1, False), (2, True), (1, False)):
        assert run_and_read_result(seed, interrupt) == [(str(seed),)]
    assert executed_seeds == [1, 1, 2, 1]
