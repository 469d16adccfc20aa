import pytest

from escheat.scratch import materialize
from escheat.session import temporary_settings
from tests.llm.corpus import make_edge_case_documents, make_edge_case_tables, table


@pytest.fixture(scope="session")
def odd(spark):
    return materialize(table(spark, make_edge_case_documents()))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    """Parametrize a test over the sample, edge-case and empty corpus folders."""
    if request.param == "sample":
        return request.getfixturevalue("sample")
    folder = tmp_path_factory.mktemp(request.param)
    for name, (rows, schema) in make_edge_case_tables().items():
        table(spark, rows if request.param == "odd" else [], schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with temporary_settings(spark, settings):
        yield
