"""File sinks: text-line folders, Parquet tables, ordered reports.

Writers refuse to replace an existing folder unless ``overwrite`` is given,
and return the written data read back, so a caller sees what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.mixtures import render_mixture_line


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_lines(lines: DataFrame, path: str, overwrite: bool = False, single_file: bool = False) -> DataFrame:
    """Write a one-column DataFrame of strings as a folder of text files; return the lines read back."""
    out = lines.select(F.col(lines.columns[0]).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(_mode(overwrite)).text(path)
    return lines.sparkSession.read.text(path).select(F.col("value").alias("line"))


def corpus_line(doc_id, text, keyed: bool = True):
    """``id,text`` (or ``text`` alone) for one corpus document."""
    if keyed:
        return F.concat(doc_id.cast("string"), F.lit(","), text)
    return text


def write_corpus(docs: DataFrame, path: str, keyed: bool = True, id_col: str = "doc_id", overwrite: bool = False) -> DataFrame:
    """Write a corpus as text lines, ``id,text`` or ``text``; return the lines read back."""
    line = corpus_line(F.col(id_col), F.col("text"), keyed) if keyed else F.col("text")
    return write_lines(docs.select(line.alias("line")), path, overwrite)


def write_parquet(df: DataFrame, path: str, overwrite: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode(_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Append rejected lines to a quarantine table (Parquet) and return this run's rows."""
    rejected.write.mode("append").parquet(path)
    return rejected


def export_mixture_lines(
    mixtures: DataFrame, path: str, id_col: str = "articleid", single_file: bool = False, overwrite: bool = False
) -> DataFrame:
    """Write ``(ID,[V0,...])`` lines; values use the JVM's round-trip double rendering."""
    lines = mixtures.select(render_mixture_line(F.col(id_col), F.col("theta")).alias("line"))
    return write_lines(lines, path, overwrite, single_file)


def write_report(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write (``line_no``, ``line``) rows as one text file in ``line_no`` order."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode(_mode(overwrite)).text(path)
