"""Tests for cluster requirements: a shared folder and self-contained task code."""

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

import tallyfold
from tallyfold.storage.folders import (
    materialize,
    make_scratch_folder,
    get_shared_folder,
)

# Together, these queries cover all the Python code that runs on executors.
PYTHON_TASKS_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from tallyfold.plans.catalog import named_queries
from tallyfold.session import build_session

spark = build_session({"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
for name in ("dump_keyword_lines", "powers_per_sourcebook", "cross_validation_folds"):
    assert named_queries()[name](spark, sys.argv[2]).collect()
"""


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_intermediate_data_is_written_to_shared_folder(spark):
    assert make_scratch_folder(spark, "test") != make_scratch_folder(spark, "test")
    files = materialize(spark.range(10), "test").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_only_local_session_falls_back_to_temp_folder():
    local, cluster = map(session_without_shared_folder, ("local[8]", "yarn"))
    get_shared_folder(local)
    local.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)


def test_executors_do_not_need_package_installed(odd_dir, tmp_path):
    package_root = str(Path(tallyfold.__file__).parents[1])
    command = [sys.executable, "-c", PYTHON_TASKS_SCRIPT, package_root, odd_dir]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
