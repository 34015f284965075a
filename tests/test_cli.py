"""The command line lists and runs batch jobs."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args, cwd):
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run([sys.executable, "-m", "riverbed", *args], cwd=cwd, env=env,
                          capture_output=True, text=True, timeout=600)


def test_list_names_every_job(scratch):
    out = run_cli("list", cwd=scratch)
    assert out.returncode == 0
    names = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert {"local_spend_by_gender", "staff_search_filtered", "verse_tokens"} <= names


def test_run_writes_parquet(small_dir, scratch, spark):
    target = os.path.join(scratch, "spend")
    out = run_cli("run", "local_spend_by_gender", "--data", small_dir, "--out", target, "--master", "local[2]",
                  cwd=scratch)
    assert out.returncode == 0, out.stderr[-2000:]
    assert {r.gender for r in spark.read.parquet(target).collect()} == {"male", "female"}


def test_unknown_job(scratch):
    assert run_cli("run", "no_such_job", "--data", scratch, cwd=scratch).returncode == 2
