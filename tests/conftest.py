import os

import pytest

from tests import builders
from transferlens.runtime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            # Skip checksum files, which double the time spent on the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results are defined in UTC, so a non-UTC session time zone must not affect them.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


def get_dataset_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return builders.write_dataset(
        tmp_path_factory.mktemp("awkward"), builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return builders.write_dataset(tmp_path_factory.mktemp("empty"), {})
