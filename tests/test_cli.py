"""The command-line runner finds every job and runs one end to end."""

import os
import uuid

from streamfold.__main__ import main
from streamfold.session import new_work_dir


def test_runs_a_job_into_a_new_folder(spark, data_root):
    out = new_work_dir(spark, f"cli_{uuid.uuid4().hex}")
    assert main(["views_per_user", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
