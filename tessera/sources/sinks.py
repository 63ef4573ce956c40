"""Writers for job output.

All writers are single Spark jobs that write part files in parallel; nothing is
gathered on the driver.  No writer deletes anything by default: the mode is
``errorifexists``, and a caller who wants a re-run to replace its earlier output
passes ``mode='overwrite'`` explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(cols: Sequence[Column | str], sep: str = "\t") -> Column:
    """One text line of the given columns joined by ``sep``; null fields become empty text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write every row as one ``sep``-separated text line (no header, no quoting)."""
    df.select(delimited_line(df.columns, sep).alias("value")).write.mode(mode).text(path)


def write_lines_in_order(df: DataFrame, line_col: str, order: Sequence[Column], path: str,
                         mode: str = "errorifexists") -> None:
    """Write a bounded report as ONE text file in ``order``.

    Only for outputs whose size is fixed by the job (a top-k report); larger outputs
    use ``write_delimited``, which writes one part file per task.
    """
    (df.orderBy(*order).select(F.col(line_col).alias("value"))
       .coalesce(1).write.mode(mode).text(path))


def write_sorted(df: DataFrame, order: Sequence[Column], path: str, sep: str = "\t",
                 mode: str = "errorifexists") -> None:
    """Write rows as delimited lines in a total order: part files are range partitions, so
    reading them in name order gives the sorted sequence."""
    write_delimited(df.orderBy(*order), path, sep, mode)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write a typed Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_split(df: DataFrame, problem_col: str, clean_path: str, quarantine_path: str,
                mode: str = "errorifexists") -> None:
    """Write rows without a problem to ``clean_path`` and the others, with their problem,
    to ``quarantine_path``.  The input is persisted once so both writes read one pass."""
    cached = df.persist()
    try:
        write_table(cached.where(F.col(problem_col).isNull()).drop(problem_col), clean_path, mode)
        write_table(cached.where(F.col(problem_col).isNotNull()), quarantine_path, mode)
    finally:
        cached.unpersist()
