import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from keyedflow.session import build_session
    ckpt = tempfile.mkdtemp(prefix="keyedflow-test-ckpt-")
    s = build_session("local[4]", app_name="keyedflow-tests", shuffle_partitions=4,
                      conf={"spark.ui.showConsoleProgress": "false",
                            "spark.checkpoint.dir": ckpt,
                            "spark.sql.streaming.checkpointLocation": os.path.join(ckpt, "streams")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
