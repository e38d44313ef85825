"""Raw CSV readers: positional binding, NULLs, malformed fields, short lines, gzip and globs."""

from __future__ import annotations

import gzip
import os

from tracewise.sources import csv


def _write(path: str, lines: list[str], compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode()
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_machine_events_malformed_short_and_gzip(spark, scratch):
    # Made-up rows: an empty field, a non-numeric token, a short line, an extra field.
    _write(f"{scratch}/a/part-0.csv", ["0,1,0,p1,0.5,0.25", "100,1,1,,,", "abc,2,0,p2,x,0.5"])
    _write(f"{scratch}/a/part-1.csv.gz", ["200,3,2", "300,4,0,p3,1.0,1.0,extra"], compress=True)
    rows = {tuple(r) for r in csv.read_machine_events(spark, f"{scratch}/a/*").collect()}
    assert rows == {
        (0, 1, 0, "p1", 0.5, 0.25),
        (100, 1, 1, None, None, None),
        (None, 2, 0, "p2", None, 0.5),
        (200, 3, 2, None, None, None),
        (300, 4, 0, "p3", 1.0, 1.0),
    }


def test_repeated_lines_stay_repeated(spark, scratch):
    _write(f"{scratch}/j/part-0.csv", ["5,,7,0,u,2,j,l", "5,,7,0,u,2,j,l"])
    rows = csv.read_job_events(spark, f"{scratch}/j").collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert tuple(rows[0]) == (5, None, 7, 0, "u", 2, "j", "l")


def test_raw_mode_keeps_exact_text(spark, scratch):
    # Made-up task event line with spaces and mixed case kept verbatim.
    _write(f"{scratch}/t/part-0.csv", ["010,, 7,1,,0,Ab C,2,9,0.50,1e-3,,1", "1,0"])
    rows = csv.read_trace_raw(spark, f"{scratch}/t").collect()
    got = sorted(tuple(r) for r in rows)
    assert got[0] == ("010", None, " 7", "1", None, "0", "Ab C", "2", "9", "0.50", "1e-3", None, "1")
    assert got[1] == ("1", "0") + (None,) * 11


def test_task_usage_binds_all_twenty_positions(spark, scratch):
    values = [str(i) for i in range(20)]
    values[18] = "agg"
    _write(f"{scratch}/u/part-0.csv", [",".join(values)])
    row = csv.read_task_usage(spark, f"{scratch}/u").collect()[0]
    assert row.start_us == 0 and row.end_us == 1 and row.machine_id == 4
    assert row.cpu_rate == 5.0 and row.max_cpu_rate == 13.0 and row.aggregation_type == "agg"
    assert row.sampled_cpu_usage == 19.0


def test_headed_files_infer_types(spark, scratch):
    _write(f"{scratch}/m/part-0.csv", [
        "time_us,machine_id,attribute_name,attribute_value,deleted",
        "0,5,a,1,0", "10,5,a,,1", "20,6,b,xyz,0",
    ])
    df = csv.read_machine_attributes(spark, f"{scratch}/m")
    types = dict(df.dtypes)
    assert types == {"time_us": "bigint", "machine_id": "bigint", "attribute_name": "string",
                     "attribute_value": "string", "deleted": "int"}
    assert sorted(tuple(r) for r in df.collect()) == [(0, 5, "a", "1", 0), (10, 5, "a", None, 1), (20, 6, "b", "xyz", 0)]


def test_attribute_values_stay_text(spark, scratch):
    with open(f"{scratch}/attributes.csv", "w") as f:  # made-up attributes, all whole numbers
        f.write("time_us,machine_id,attribute_name,attribute_value,deleted\n0,1,12,007,0\n5,2,12,,1\n")
    table = csv.read_machine_attributes(spark, f"{scratch}/attributes.csv")
    assert sorted(map(tuple, table.collect())) == [(0, 1, "12", "007", 0), (5, 2, "12", None, 1)]
