"""The library stands alone: no imports of the entry module or check scripts, no fixed data folders."""

from __future__ import annotations

import os
import re

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _sources(folder: str):
    for dirpath, _, files in os.walk(os.path.join(ROOT, folder)):
        for f in files:
            if f.endswith(".py"):
                path = os.path.join(dirpath, f)
                with open(path) as handle:
                    yield path, handle.read()


def test_library_and_tests_do_not_import_entry_or_checks():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.MULTILINE)
    offenders = [p for folder in ("tracewise", "tests") for p, src in _sources(folder) if pattern.search(src)]
    assert offenders == []


def test_library_names_no_data_folder():
    offenders = [p for p, src in _sources("tracewise") if "testdata" in src or "/root/" in src]
    assert offenders == []
