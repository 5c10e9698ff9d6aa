"""The command line, run as a separate process."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "lodestar", *args], capture_output=True, text=True, env=env,
                          cwd=REPO, timeout=600)


def test_report_and_validate(sf001):
    out = _run("report", "kpis", "--raw-dir", sf001, "--start", "2017-01-01", "--end", "2017-12-31",
               "--states", "SP,RJ")
    assert out.returncode == 0, out.stderr[-2000:]
    assert "total_revenue" in out.stdout and "134651.4" in out.stdout
    bad = _run("validate", "--raw-dir", sf001)
    assert bad.returncode == 1
    assert "validation failed for suites" in bad.stderr
