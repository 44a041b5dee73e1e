import os

import pytest

from claimbook.session import build_session


def data_dir(name: str) -> str:
    """A data set below TEST_DATA_DIR (the folder holding sf0.001, sf0.01, sf0.1 and odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(
        master="local[4]",
        app_name="claimbook-tests",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": checkpoints, "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("wh"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()
