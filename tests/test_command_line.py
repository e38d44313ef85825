"""The documented command runs on a plain Spark installation and leaves only results behind."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.support import trace_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_full_run_from_the_command_line(tmp_path):
    out = tmp_path / "out"
    env = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"} | {
        "SPARK_CONF_DIR": str(tmp_path), "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    command = [sys.executable, "-m", "tracewise", trace_dir("sf0.001"), str(out), "--master", "local[4]",
               "--work-dir", str(tmp_path / "work")]
    run = subprocess.run(command, cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "maintenance_loss" in run.stdout
    assert {"catalog_check", "overcommitment_frequency", "first_attempt_success"} <= set(os.listdir(out))
    left = [f for f in (tmp_path / "work").rglob("*.parquet") if "segmented-input" in str(f) or "value-counts" in str(f)]
    assert left == []
