import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(medium_dir) -> list[dict]:
    return pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def labels(medium_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate large tables."""
    monkeypatch.setattr("moodmill.cluster.BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
