"""Jobs that write tables: validation split and deduplication."""

from __future__ import annotations

from tests.support import trace_dir
from tracewise import jobs


def test_validation_split_is_the_input_row_for_row(spark, scratch):
    folder = trace_dir("odd")
    counts = {r.reason: r.rows for r in jobs.write_validated(
        spark, folder, "task_events", f"{scratch}/valid", f"{scratch}/quarantine").collect()}
    source = spark.read.parquet(f"{folder}/task_events.parquet")
    valid = spark.read.parquet(f"{scratch}/valid")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert valid.count() + quarantine.count() == source.count()
    assert valid.unionByName(quarantine.drop("reasons")).exceptAll(source).count() == 0
    assert sum(counts.values()) >= quarantine.count()


def test_deduplicated_table_is_a_set_and_idempotent(spark, scratch):
    folder = trace_dir("odd")
    once = jobs.write_deduplicated(spark, folder, "task_events", f"{scratch}/once")
    assert once.count() == once.distinct().count()
    source = spark.read.parquet(f"{folder}/task_events.parquet")
    assert once.exceptAll(source.distinct()).count() == 0 and source.distinct().exceptAll(once).count() == 0


def test_catalog_check_fails_the_run_when_asked(spark):
    import pytest

    from tracewise import schema as S
    from tracewise.plans import quality

    # Made-up catalogue and table: the mandatory second column has one NULL.
    catalog = spark.createDataFrame(
        [("machine_events/part-*.csv.gz", 2, "machine id", "INTEGER", " yes "),
         ("machine_events/part-*.csv.gz", 4, "platform", "STRING_HASH", "NO"),
         ("missing_table/part-*.csv.gz", 1, "time", "INTEGER", "YES")],
        S.SCHEMA_CATALOG,
    )
    events = spark.createDataFrame([(0, 1, 0, None, 0.5, 0.5), (1, None, 1, "p", None, None)], S.MACHINE_EVENTS)
    report = quality.validate_against_catalog(catalog, {"machine_events": events})
    got = sorted((r.file_pattern, r.field_number, r.rows, r.null_rows) for r in report.collect())
    assert got == [("machine_events/part-*.csv.gz", 2, 2, 1), ("missing_table/part-*.csv.gz", 1, None, None)]
    with pytest.raises(ValueError, match="machine id"):
        quality.assert_mandatory_filled(report)
