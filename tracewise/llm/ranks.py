"""Numbering the rows of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 2000


def number_rows(df: DataFrame, group: list[str], scatter: Column, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps within each group of rows.

    Rows are dealt into cells by ``scatter``, a whole number that should differ
    from row to row.  Cells are counted, each one starts where the ones before
    it in its group end, and only the rows of one cell are ordered together.
    So a group that holds most rows is spread like any other.  Rows alike in
    every column may swap numbers between runs, which changes nothing.
    """
    cells = max(1, -(-df.count() // ROWS_PER_CELL))
    dealt = df.withColumn("_scatter", F.coalesce(scatter, F.lit(0))).withColumn("_cell", F.pmod("_scatter", F.lit(cells)))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(group)], F.col("_cell").alias("_of"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    same = (dealt["_cell"] == starts["_of"])
    for i, c in enumerate(group):
        same = same & dealt[c].eqNullSafe(starts[f"_{i}"])
    place = Window.partitionBy(*group, "_cell").orderBy("_scatter", *[c for c in df.columns if c not in group])
    return dealt.join(starts, same).select(
        *df.columns, (F.col("_start") + F.row_number().over(place) - 1).alias(name)
    )
