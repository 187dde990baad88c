"""The work folder of sessions started with and without a checkpoint folder."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
from pyspark.sql import SparkSession
from cohortkit.session import local_session, materialize, work_dir
{start}
assert materialize(spark.range(3)).count() == 3
print("FOLDER", work_dir(spark))
"""


def _folder(start: str) -> str:
    no_defaults = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="cohortkit-conf-")}
    script = [sys.executable, "-c", SCRIPT.format(start=start)]
    run = subprocess.run(script, capture_output=True, text=True, timeout=300, env=no_defaults)
    assert run.returncode == 0, run.stderr[-2000:]
    return run.stdout.split("FOLDER")[1].strip()


def test_local_session_needs_no_settings():
    assert "cohortkit-" in _folder("spark = local_session(cores=2)")


def test_folder_set_on_the_context_is_used(tmp_path):
    start = (
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"spark.sparkContext.setCheckpointDir('{tmp_path}')"
    )
    assert str(tmp_path) in _folder(start)
