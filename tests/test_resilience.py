"""Writes survive failed task attempts: readers see each row exactly once."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_publish_survives_failed_task_attempts(tmp_path):
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    result = subprocess.run(
        [sys.executable, str(ROOT / "tests" / "scripts" / "retried_publish.py"), str(tmp_path / "lake")],
        capture_output=True, text=True, timeout=600, env=env)
    assert result.returncode == 0, result.stderr[-2000:]
    seen = json.loads(result.stdout.strip().splitlines()[-1])
    assert seen["rows"] == seen["distinct"] == seen["observed"] == 10_000
    assert seen["sum"] == sum(range(10_000))
    assert seen["by_date"] == seen["by_date_read"] == [5_000, 5_000]
