"""Tests for jobs whose Python workers crash mid-task, as happens on executor loss.

A local session retries tasks only if configured to at startup, so this runs in a separate process.
"""

import multiprocessing
import os
import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from tests.services import EchoService

REPO_ROOT = str(Path(__file__).resolve().parent.parent)
VIDEO_IDS = [f"v{number:02d}" for number in range(60)]


def test_workers_do_not_import_test_dependencies():
    code = "import sys; sys.path.insert(0, '.'); import tests.services; print(*sys.modules)"
    loaded_modules = subprocess.check_output(
        [sys.executable, "-c", code], cwd=REPO_ROOT, text=True
    ).split()
    assert "tests.services" in loaded_modules
    assert not {"duckdb", "pytest", "hypothesis"} & set(loaded_modules)
