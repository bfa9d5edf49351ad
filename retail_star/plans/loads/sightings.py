"""Per-crawl dimension snapshots, persisted so that a page is reparsed only when its crawl gains pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from retail_star.operators.arrivals import prefilter_by_keys
from retail_star.operators.feeds import PAGE_KEY
from retail_star.operators.joins import semi_join, anti_join
from retail_star.sources.stored import StoredTable, partition_by_id_range
from retail_star.sources.tables import column_names
from retail_star.sources.workspace import materialize_with_count, release

CRAWLS_PER_RANGE = 1024


def count_pages_per_crawl(pages: DataFrame) -> DataFrame:
    """Count distinct pages (``n_pages``) per ``crawl_id`` without reading page bodies."""
    return (
        pages.select(*PAGE_KEY)
        .distinct()
        .groupBy("crawl_id")
        .agg(count("*").alias("n_pages"))
    )


class CrawlObservations:
    """A table of parsed records with ``crawl_id`` and the columns of ``schema``, the first of which is the record id.

    Each record carries the number of the load that wrote it. A late-arriving page can remove a record from its crawl;
    the record is then kept as a tombstone with ``listed`` false, so incremental consumers see the deletion. Separate
    metadata rows store each crawl's page count at the time it was parsed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.columns = ["crawl_id", *column_names(schema)]
        table_schema = (
            f"crawl_id bigint, {schema}, listed boolean, load_no bigint, n_pages bigint"
        )
        self.table = StoredTable(
            spark,
            path,
            table_schema,
            by=partition_by_id_range("crawl_id", CRAWLS_PER_RANGE),
        )

    def refresh(
        self,
        pages: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        known_crawls: DataFrame | None = None,
    ) -> None:
        """Parse and store new and changed crawls. If ``known_crawls`` is given, defer crawls that are not in it."""
        page_counts = (
            count_pages_per_crawl(pages)
            if known_crawls is None
            else semi_join(count_pages_per_crawl(pages), known_crawls, "crawl_id")
        )
        if not self.table.exists():
            self._restate(
                page_counts,
                (
                    parse(pages)
                    if known_crawls is None
                    else semi_join(parse(pages), known_crawls, "crawl_id")
                ),
                ranges=[],
            )
            return
        stored_counts = self.table.read().filter("n_pages IS NOT NULL")
        changed_crawls, n_changed = materialize_with_count(
            anti_join(page_counts, stored_counts, ["crawl_id", "n_pages"]),
            "grown-crawls",
        )
        if n_changed:
            parsed = parse(prefilter_by_keys(pages, changed_crawls, "crawl_id"))
            self._restate(
                changed_crawls,
                semi_join(parsed, changed_crawls, "crawl_id"),
                self.table.partitions_of(changed_crawls),
            )
        release(changed_crawls)

    def listed(self) -> DataFrame:
        return self.table.read().filter("listed").select(*self.columns)

    def changes_after(self, load_no: int) -> DataFrame:
        """Return the records written after load ``load_no``. Tombstones (``listed`` false) contain only their keys."""
        return (
            self.table.read()
            .filter(col("load_no") > load_no)
            .select(*self.columns, "listed")
        )

    def _restate(
        self, changed_crawls: DataFrame, parsed: DataFrame, ranges: list[str]
    ) -> None:
        existing = self.table.read(ranges)
        keys = self.columns[:2]
        tombstones = anti_join(
            semi_join(
                existing.filter("n_pages IS NULL").select(*keys),
                changed_crawls,
                "crawl_id",
            ),
            parsed,
            keys,
        )
        changes = parsed.withColumn("listed", lit(True)).unionByName(
            tombstones, allowMissingColumns=True
        )
        versioned = changes.fillna(False, ["listed"]).withColumn(
            "load_no", lit(self.table.version() + 1)
        )
        merged = (
            anti_join(existing, changed_crawls, "crawl_id")
            .unionByName(versioned, True)
            .unionByName(changed_crawls, True)
        )
        self.table.replace(merged, ranges)
