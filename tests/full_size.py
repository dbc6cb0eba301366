"""Run jobs with their full tree counts in a subprocess, in parallel with the other tests.

Training a boosted model on such a small dataset takes minutes but uses less than one core.
"""

import logging
import subprocess
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pandas as pd


@contextmanager
def running_apart(
    names: Sequence[str], feeds: str, folder: Path
) -> Iterator[Callable[[], SimpleNamespace]]:
    """Yield a function that waits for the jobs and returns their results by name, plus ``log``."""

    def wait() -> SimpleNamespace:
        exit_code = process.wait()
        log = (folder / "log").read_text()
        assert exit_code == 0, log
        results = {name: pd.read_parquet(folder / f"{name}.parquet") for name in names}
        return SimpleNamespace(**results, log=log, shared_folder=folder / "shared")

    command = [sys.executable, "-m", __name__, feeds, str(folder), *names]
    with (folder / "log").open("w") as log_file:
        process = subprocess.Popen(
            command, cwd=Path(__file__).parents[1], stdout=log_file, stderr=log_file
        )
    try:
        yield wait
    finally:
        process.kill()
        process.wait()
