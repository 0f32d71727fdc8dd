"""Shared-folder handling and the per-folder writer lock."""

from __future__ import annotations

import os
import subprocess
import sys
import time

from tallyhouse.session import shared_dir, state_dir, state_lock

HOLDER = """
import sys, time
from tallyhouse.session import state_lock
with state_lock(sys.argv[1]):
    open(sys.argv[2], "w").close()
    time.sleep(2)
"""


def test_state_folders_are_stable_per_input(spark):
    a = state_dir(spark, "job", "/data/in")
    assert a == state_dir(spark, "job", "/data/in/")
    assert a != state_dir(spark, "job", "/data/other") and a.startswith(shared_dir(spark))


def test_lock_keeps_other_processes_out(scratch):
    folder = os.path.join(scratch, "state")
    ready = os.path.join(scratch, "ready")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    holder = subprocess.Popen([sys.executable, "-c", HOLDER, folder, ready], env=env)
    try:
        deadline = time.time() + 60
        while not os.path.exists(ready) and time.time() < deadline:
            time.sleep(0.05)
        assert os.path.exists(ready)
        start = time.time()
        with state_lock(folder):
            waited = time.time() - start
        assert waited > 1.0
    finally:
        holder.wait(timeout=60)


def test_lock_is_reentrant_in_one_process(scratch):
    folder = os.path.join(scratch, "state")
    with state_lock(folder):
        with state_lock(folder + "-other"):
            pass
