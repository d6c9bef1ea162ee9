"""Writers for cleaned tables and published results.

Writers never trim.  CSV output quotes a field when it holds the separator, a
quote or outer spaces (``quoteAll`` is not needed), doubling inner quotes, so
reading it back with :func:`cityblotter.sources.csv.read_positional_csv` gives
the same text.  NULL is written as an empty field.  A folder that exists already
is an error, never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Files whose fields may hold line breaks can't be split when they are read, so each
# is kept small enough for one task.
RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """A folder of comma-separated part files, one column per field.

    Line breaks inside a field stay as they are; read them with ``multi_line=True``.
    """
    (
        df.write.option("header", "true" if header else "false")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_text_column(df: DataFrame, column: str, path: str) -> None:
    """One line per row holding the column's text; duplicates kept, NULL as ''."""
    df.select(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("value")).write.text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines part files; NULL fields are omitted and read back as NULL."""
    df.write.json(path)


def write_table(df: DataFrame, path: str) -> None:
    """A Parquet table, the format for cleaned and quarantined rows."""
    df.write.parquet(path)
