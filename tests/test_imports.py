"""Imports of raw files; all lines here are made up for the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from tracewise.sources import imports

CATALOG = [("machine_events/*.gz", i, "x", "INTEGER", "YES" if i < 4 else "NO") for i in range(1, 7)] + [
    ("machine_attributes/*.gz", i, "x", "INTEGER", "YES" if i in (1, 2, 3, 5) else "NO") for i in range(1, 6)]


def _folders(scratch):
    for name in ("events", "attributes", "jobs"):
        os.makedirs(os.path.join(scratch, name, "deeper"))
    with open(os.path.join(scratch, "events", "one.csv"), "w") as f:
        f.write("0,1,0,p,0.5,0.25\n\n0,1,0,p,0.5,0.25\n5,,0,p,0.5,0.5\nx,2,0\n7,3,1\n8,4,2,q,half,1,extra,fields\n")
    with gzip.open(os.path.join(scratch, "events", "deeper", "two.csv.gz"), "wt") as f:
        f.write("9,9223372036854775807,0,,,\n10,9223372036854775808,0,,,\n")
    with open(os.path.join(scratch, "attributes", "a.csv"), "w") as f:
        f.write("when,machine,name,value,deleted\n1,1,kernel,7,0\n2,1,flag,,0\n")
    return {"machine_events": f"{scratch}/events", "machine_attributes": f"{scratch}/attributes", "job_events": f"{scratch}/jobs"}


def _import(spark, folders, target):
    catalog = spark.createDataFrame(CATALOG, "file_pattern string, field_number int, content string, format string, mandatory string")
    report = {r[0]: tuple(r)[1:] for r in imports.import_trace(spark, folders, catalog, target).collect()}
    rows = sorted(map(tuple, imports.imported_table(spark, target, "machine_events").collect()), key=repr)
    return report, rows


def test_lines_are_typed_or_set_aside_and_imports_repeat(spark, scratch):
    folders, target = _folders(scratch), f"{scratch}/library"
    report, rows = _import(spark, folders, target)
    assert report == {"machine_events": (8, 3, 5), "machine_attributes": (2, 0, 2), "job_events": (0, 0, 0),
                      "task_events": (0, 0, 0), "task_usage": (0, 0, 0)}
    assert rows == sorted([(0, 1, 0, "p", 0.5, 0.25), (0, 1, 0, "p", 0.5, 0.25), (7, 3, 1, None, None, None),
                           (8, 4, 2, "q", None, 1.0), (9, 2**63 - 1, 0, None, None, None)], key=repr)
    aside = {r.time_us: (r.reason, r.cpus) for r in imports.rejected_lines(spark, target, "machine_events").collect()}
    assert aside == {"5": ("machine_id is missing", "0.5"), "x": ("time_us is not of type bigint", None),
                     "10": ("machine_id is not of type bigint", None)}
    values = imports.imported_table(spark, target, "machine_attributes").collect()
    assert sorted((r.time_us, r.attribute_value) for r in values) == [(1, "7"), (2, None)]
    assert _import(spark, folders, target) == (report, rows)

    # A later import adds new files only, and one that broke off before its log line leaves no trace.
    with open(os.path.join(scratch, "events", "three.csv"), "w") as f:
        f.write("11,5,0,p,1,1\n")
    spark.createDataFrame([(1, 1)], "time_us long, machine_id long").write.parquet(f"{target}/machine_events/unfinished")
    report, later = _import(spark, folders, target)
    assert report["machine_events"] == (9, 3, 6) and len(later) == len(rows) + 1


def test_changed_files_are_not_imported_again(spark, scratch):
    folders, target = _folders(scratch), f"{scratch}/library"
    _, rows = _import(spark, folders, target)
    with open(os.path.join(scratch, "events", "one.csv"), "a") as f:
        f.write("11,5,0,p,1,1\n")
    with pytest.raises(ValueError, match="one.csv"):
        _import(spark, folders, target)
    assert len(imports.imported_table(spark, target, "machine_events").collect()) == len(rows)
