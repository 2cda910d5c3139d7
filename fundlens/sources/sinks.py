"""CSV export of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None,
               headers: dict[str, str] | None = None, partitions: int | None = None) -> bool:
    """Write ``df`` as UTF-8 CSV with a header row, in ``columns`` order,
    optionally renaming columns to display ``headers``.  Writes nothing and
    returns False when there are no rows (checked with a one-row probe).

    Part files are written in parallel; ``partitions`` sets their number
    (1 gives a single file, meant for small reports)."""
    out = df.select(*(columns or df.columns))
    if headers:
        out = out.select(*[out[c].alias(headers.get(c, c)) for c in out.columns])
    if out.isEmpty():
        return False
    if partitions:
        out = out.coalesce(partitions)
    out.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
    return True
