"""Session configuration: library defaults never override explicit settings."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from jobtally.session import default_settings

SKEW = "spark.sql.adaptive.forceOptimizeSkewedJoin"
PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
PRINT_SETTINGS_SCRIPT = f"""
from jobtally.session import build_session

spark = build_session(master="local[1]", settings={{"{SKEW}": "false"}})
print(spark.conf.get("{SKEW}"), spark.conf.get("{PARTITION_SIZE}"), spark.sparkContext.uiWebUrl)
"""


def test_new_session_preserves_caller_and_cluster_settings():
    submit_env = {
        **os.environ,
        "PYSPARK_SUBMIT_ARGS": f"--conf {PARTITION_SIZE}=3m pyspark-shell",
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", PRINT_SETTINGS_SCRIPT],
        cwd=Path(__file__).parents[1],
        env=submit_env,
        text=True,
        timeout=180,
    )
    assert stdout.splitlines()[-1] == "false 3m None"


def test_temporary_defaults_apply_only_to_unset_keys_and_revert_on_exit(spark):
    session = spark.newSession()
    session.conf.set("example.chosen", "own")
    with default_settings(
        session, {"example.chosen": "default", "example.open": "default"}
    ):
        assert session.conf.get("example.chosen") == "own"
        assert session.conf.get("example.open") == "default"
    assert session.conf.get("example.chosen") == "own"
    assert session.conf.get("example.open", None) is None
