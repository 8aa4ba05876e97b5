import tempfile

import pytest

from defecta.session import build_session, work_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "defecta-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch(spark):
    """A fresh folder for one test's tables, under the session's checkpoint root."""
    return work_folder(spark, "test")
