"""Checkpoint folders of local sessions."""

import os
import subprocess
import sys

from tests.conftest import ROOT

SCRIPT = """
from keyedflow.session import build_session, checkpoint_root
spark = build_session("local[1]")
assert checkpoint_root(spark) and checkpoint_root(spark)
assert spark.range(3).checkpoint().count() == 3
print("done")
"""


def test_a_local_session_may_leave_the_checkpoint_folder_unset():
    found = subprocess.run([sys.executable, "-c", SCRIPT], cwd=ROOT, env={**os.environ, "PYTHONPATH": ROOT},
                           capture_output=True, text=True, timeout=300)
    assert found.stdout.strip().endswith("done"), found.stderr[-2000:]
