"""Read and write feed responses as JSON Lines: one response per line, with the body kept as raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, trim, when

from retail_star.sources.tables import SCHEMAS

_REQUIRED_COLUMNS = ["crawl_id", "feed", "page", "fetched_at"]


def save_page_files(pages: DataFrame, path: str) -> None:
    """Append ``pages`` to the JSON Lines directory at ``path``, with microsecond-precision timestamps."""
    pages.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        path, mode="append"
    )


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-blank line, with the ``landed_pages`` columns, ``source_file`` and ``unreadable``.

    ``unreadable`` is null for a valid line. It holds the raw text of a line that is malformed JSON, has a value
    of the wrong type, or is missing a required column.
    """
    schema = f"{SCHEMAS['landed_pages']}, unreadable string"
    lines = spark.read.text(path).filter(trim("value") != "")
    parsed = lines.select(
        "value",
        col("_metadata.file_name").alias("source_file"),
        from_json("value", schema, {"columnNameOfCorruptRecord": "unreadable"}).alias(
            "response"
        ),
    ).select("response.*", "source_file", "value")
    is_invalid = expr(
        " OR ".join(
            [
                "unreadable IS NOT NULL",
                *(f"{column} IS NULL" for column in _REQUIRED_COLUMNS),
            ]
        )
    )
    return parsed.withColumn("unreadable", when(is_invalid, col("value"))).drop("value")
