"""Job output metrics for JSON and Markdown reports."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallymill.sources import files


def write_with_metrics(
    df: DataFrame, path: str, write: Callable[..., None], **options: Any
) -> dict[str, Any]:
    """Call ``write(df, path, **options)`` and return path, rows, columns and bytes. Rows are counted while writing."""
    observation = Observation()
    write(df.observe(observation, count("*").alias("rows")), path, **options)
    n_bytes = files.size_bytes(df.sparkSession, path)
    return {
        "path": path,
        "rows": observation.get["rows"],
        "columns": len(df.columns),
        "bytes": n_bytes,
    }


def format_markdown_table(records: Sequence[Mapping[str, Any]]) -> str:
    """Format a small set of records with identical keys as a Markdown table."""

    def format_cell(value: Any) -> str:
        text = (
            f"{value:.6g}"
            if isinstance(value, float)
            else "" if value is None else str(value)
        )
        return " ".join(text.replace("|", r"\|").splitlines())

    if not records:
        return "(none)\n"
    headers = list(records[0])
    rows = [
        headers,
        ["---"] * len(headers),
        *([format_cell(record[name]) for name in headers] for record in records),
    ]
    return "".join(f"| {' | '.join(row)} |\n" for row in rows)


def write_markdown(
    spark: SparkSession, path: str, sections: Mapping[str, Sequence[Mapping[str, Any]]]
) -> None:
    """Write a Markdown report with a heading and a table for each section."""
    text = "\n".join(
        f"# {title}\n\n{format_markdown_table(records)}"
        for title, records in sections.items()
    )
    files.write_text(spark, path, text)
