import pytest

from stockflow.databases.jdbc import JdbcDatabase
from stockflow.databases.sqlite import SqliteDatabase
from stockflow.session import build_session
from stockflow.warehouse.store import Warehouse
from tests import awkward
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, so favor fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={scratch_dir}/derby.log"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Reduce bookkeeping overhead that dominates small jobs and that no test relies on.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(params=["derby", "sqlite"])
def database_location(request, tmp_path):
    """Return the JDBC URL or file path for a new embedded database."""
    return (
        f"jdbc:derby:{tmp_path}/target;create=true"
        if request.param == "derby"
        else f"{tmp_path}/target.sqlite"
    )


@pytest.fixture
def database(spark, database_location):
    """Return an empty database that is read in partitions of ten rows."""
    if database_location.startswith("jdbc:"):
        return JdbcDatabase(spark, database_location, rows_per_task=10)
    return SqliteDatabase(
        spark, database_location, rows_per_task=10, max_connections=32, create=True
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
