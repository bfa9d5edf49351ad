"""Incremental loading of ticket lines and merging of later corrections."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit

from retail_star.functions.clock import day_of
from retail_star.functions.numbers import line_amount
from retail_star.operators.arrivals import (
    changed_dates,
    count_by_date,
    prefilter_by_keys,
)
from retail_star.operators.joins import lookup_join, semi_join, anti_join
from retail_star.operators.ordering import number_rows
from retail_star.operators.periods import Period, split_days
from retail_star.operators.receipts import (
    KNOWN_OPS,
    LINE_KEY,
    get_latest_edits,
    distinct_tickets,
    sum_lines,
)
from retail_star.operators.spreading import distinct_rows
from retail_star.sources.stored import StoredTable, partition_by_id_range
from retail_star.sources.tables import SCHEMAS, append_new_rows, read_tables
from retail_star.sources.workspace import materialize, output_folder, release

LOADED_LINE_SCHEMA = (
    "ticket_item_id bigint, load_date date, ticket_id bigint, line_no int, customer_id bigint, "
    "sold_at timestamp_ntz, product_id string, line_amount decimal(29,2)"
)
EDITED_LINE_SCHEMA = (
    f"{SCHEMAS['ticket_lines']}, op string, edited_at timestamp_ntz, edit_id bigint"
)

TICKETS_PER_RANGE = 1 << 16


class ClosedDateError(RuntimeError):
    """Raised when late rows arrive for a closed date, since loading them would change existing line ids."""


def incremental_line_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = 2,
    complete_before: date | None = None,
) -> DataFrame:
    """Load the line fact table over several runs, assigning gap-free surrogate keys, and return it.

    Dates before ``complete_before`` (by default, the latest arrival date) are closed permanently. Later dates are
    also loaded, but stay open and are reloaded if more rows arrive.
    """
    tickets, lines = read_tables(spark, data_dir, "tickets", "ticket_lines")
    loader = LineLoader(spark, output_folder(spark, output_dir))
    if arrival_dates := [
        *map(date.fromisoformat, loader.open_arrivals(tickets, lines))
    ]:
        end = complete_before or max(arrival_dates)
        for period in (
            split_days(min(arrival_dates), end - timedelta(days=1), runs - 1)
            if min(arrival_dates) < end
            else []
        ):
            loader.load(tickets, lines, before=period.end or end)
    loader.load_open_dates(tickets, lines)
    return loader.fact.read()


class LineLoader:
    """Incremental loader for a line fact table whose closed date partitions are immutable.

    A line's load date is the later of its own and its header's arrival dates. A run reads only new and pending lines
    and their candidate headers. The fact rows and the checkpoint are committed atomically as the last step. The
    previous pending lines are retained until then, so an interrupted run is safe to retry. Every run first checks the
    last closed date for late arrivals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.fact = StoredTable(
            spark, f"{folder}/loaded_lines", LOADED_LINE_SCHEMA, by_date="load_date"
        )
        self.waiting = StoredTable(
            spark,
            f"{folder}/waiting_lines",
            f"{SCHEMAS['ticket_lines']}, waiting_on date",
            by_date="waiting_on",
        )

    def closed_before(self) -> date | None:
        watermark = self.fact.progress().get("loaded_before")
        return watermark and date.fromisoformat(watermark)

    def open_arrivals(self, tickets: DataFrame, lines: DataFrame) -> dict[str, int]:
        """Count the rows that arrived on each open date."""
        arrivals = tickets.select("loaded_at").union(lines.select("loaded_at"))
        return count_by_date(
            arrivals.filter(Period(self.closed_before()).holds("loaded_at")),
            "loaded_at",
        )

    def load(self, tickets: DataFrame, lines: DataFrame, before: date) -> None:
        """Load and close the dates earlier than ``before``. The caller guarantees that they are complete."""
        self._check_last_closed(tickets, lines)
        watermark = self.closed_before()
        if watermark is not None and before <= watermark:
            return
        joined_lines = self._with_headers(tickets, lines, Period(watermark, before))
        pending_lines = joined_lines.filter("headed_at IS NULL").withColumn(
            "waiting_on", lit(before)
        )
        self.waiting.replace(
            pending_lines, set(self.waiting.partitions()) - {str(watermark)}
        )
        fact_rows, next_id = self._number(joined_lines)
        checkpoint = {
            "loaded_before": str(before),
            "next_id": next_id,
            "n_last": _count_arrivals(tickets, lines, before),
        }
        self.fact.replace(fact_rows, self._open_dates(), open_arrivals={}, **checkpoint)

    def load_open_dates(self, tickets: DataFrame, lines: DataFrame) -> None:
        """Reload all open dates without closing them. Skip the load if their arrival counts are unchanged."""
        self._check_last_closed(tickets, lines)
        counts = self.open_arrivals(tickets, lines)
        if counts != self.fact.progress().get("open_arrivals", {}):
            fact_rows, _ = self._number(
                self._with_headers(tickets, lines, Period(self.closed_before()))
            )
            self.fact.replace(fact_rows, self._open_dates(), open_arrivals=counts)

    def _open_dates(self) -> list[str]:
        return [
            day
            for day in self.fact.partitions()
            if day >= str(self.closed_before() or "")
        ]

    def _check_last_closed(self, tickets: DataFrame, lines: DataFrame) -> None:
        watermark = self.closed_before()
        if (
            watermark
            and _count_arrivals(tickets, lines, watermark)
            != self.fact.progress()["n_last"]
        ):
            raise ClosedDateError(
                f"The arrivals of {watermark - timedelta(days=1)} have changed since it was closed."
            )

    def _with_headers(
        self, tickets: DataFrame, lines: DataFrame, period: Period
    ) -> DataFrame:
        """Left join new and pending lines to their headers. Only new lines can match a header from an earlier period."""
        new_lines = lines.filter(period.holds("loaded_at"))
        headers = tickets.filter(period.holds("loaded_at"))
        if period.start is not None:
            earlier_headers = tickets.filter(
                Period(end=period.start).holds("loaded_at")
            )
            headers = headers.unionByName(
                prefilter_by_keys(earlier_headers, new_lines, "ticket_id")
            )
        pending_lines = self.waiting.read([str(period.start)]).drop("waiting_on")
        candidates = distinct_rows(new_lines.unionByName(pending_lines), "ticket_id")
        unique_headers = distinct_tickets(
            headers, "customer_id", "sold_at", "loaded_at"
        )
        joined_lines = candidates.join(
            unique_headers.withColumnRenamed("loaded_at", "headed_at"),
            "ticket_id",
            "left",
        )
        return materialize(joined_lines, "arrived-lines")

    def _number(self, joined_lines: DataFrame) -> tuple[DataFrame, int]:
        """Assign ids to the lines that have a header, and return them with the next id. Releases ``joined_lines``."""
        matched_lines = joined_lines.filter("headed_at IS NOT NULL").select(
            greatest("loaded_at", "headed_at").cast("date").alias("load_date"),
            *LINE_KEY,
            "customer_id",
            "sold_at",
            "product_id",
            line_amount().alias("line_amount"),
        )
        first_id = self.fact.progress().get("next_id", 1)
        fact_rows, n_lines = number_rows(
            matched_lines, ["load_date", *LINE_KEY], "ticket_item_id", start=first_id
        )
        release(joined_lines)
        return fact_rows, first_id + n_lines


def _count_arrivals(tickets: DataFrame, lines: DataFrame, before: date) -> int:
    """Count the distinct headers and lines that arrived on the day preceding ``before``."""
    arrivals = tickets.unionByName(lines, allowMissingColumns=True)
    is_previous_day = Period(before - timedelta(days=1), before).holds("loaded_at")
    return arrivals.filter(is_previous_day).select(*LINE_KEY).distinct().count()


def apply_line_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections and cancellations into the stored lines, and return them with restated ticket totals."""
    lines, edits = read_tables(spark, data_dir, "ticket_lines", "line_edits")
    editable_lines = EditableLines(spark, output_folder(spark, output_dir))
    editable_lines.absorb(lines)
    counts = count_by_date(edits, "edited_at")
    if dates_to_merge := changed_dates(
        counts, editable_lines.table.progress().get("merged_edits", {})
    ):
        editable_lines.apply(
            edits.filter(day_of("edited_at").isin(dates_to_merge)), merged_edits=counts
        )
    current_lines = editable_lines.current()
    return lookup_join(
        current_lines,
        sum_lines(current_lines).select("ticket_id", "total_paid"),
        "ticket_id",
    )


class EditableLines:
    """A table of ticket lines that merges edits idempotently and in any order.

    Each row records the latest edit applied to it, and deleted lines are kept as tombstones, so a late-arriving
    older edit cannot overwrite a newer one. ``loaded_at`` is null for lines created only by edits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        partitioning = partition_by_id_range("ticket_id", TICKETS_PER_RANGE)
        self.table = StoredTable(
            spark,
            f"{folder}/edited_lines",
            EDITED_LINE_SCHEMA,
            by=partitioning,
            order=LINE_KEY,
        )

    def absorb(self, lines: DataFrame) -> None:
        """Upsert source lines, starting at the earliest arrival date whose row count changed since the last call."""
        counts = count_by_date(lines, "loaded_at")
        if not self.table.exists():
            unique_lines = distinct_rows(lines, "ticket_id")
            self.table.replace(
                unique_lines.unionByName(self.table.read(), True), absorbed_lines=counts
            )
        elif dates_to_merge := changed_dates(
            counts, self.table.progress().get("absorbed_lines", {})
        ):
            incoming = materialize(
                lines.filter(Period(dates_to_merge[0]).holds("loaded_at")).distinct(),
                "arrived-lines",
            )
            partitions = self.table.partitions_of(incoming)
            existing = self.table.read(partitions)
            # An edit takes precedence even if it arrived before its source line.
            edited = existing.filter("op IS NOT NULL").drop("loaded_at")
            merged = edited.join(incoming.select(*LINE_KEY, "loaded_at"), LINE_KEY)
            merged = merged.unionByName(anti_join(incoming, edited, LINE_KEY), True)
            self.table.replace(
                anti_join(existing, incoming, LINE_KEY).unionByName(merged),
                partitions,
                absorbed_lines=counts,
            )
            release(incoming)

    def apply(self, edits: DataFrame, **progress: Any) -> None:
        """Merge ``edits``; those with an unknown op go to ``rejected_edits``.

        Only partitions that the edits refer to are read, and only those with a changed line are rewritten.
        """
        append_new_rows(
            edits.filter(~col("op").isin(KNOWN_OPS)),
            self.folder,
            "rejected_edits",
            ["edit_id"],
        )
        latest_edits = materialize(get_latest_edits(edits), "latest-edits")
        target_lines = semi_join(
            self.table.read(self.table.partitions_of(latest_edits)),
            latest_edits,
            LINE_KEY,
        )
        existing = target_lines.selectExpr(
            *LINE_KEY, "loaded_at", "struct(edited_at, edit_id) AS decided"
        )
        newer_edits = latest_edits.join(existing, LINE_KEY, "left").filter(
            "decided IS NULL OR struct(edited_at, edit_id) > decided"
        )
        upserts = materialize(newer_edits.drop("decided"), "winning-edits")
        partitions = self.table.partitions_of(upserts)
        self.table.replace(
            anti_join(self.table.read(partitions), upserts, LINE_KEY).unionByName(
                upserts
            ),
            partitions,
            **progress,
        )
        release(latest_edits, upserts)

    def current(self) -> DataFrame:
        """Return non-deleted lines with their amount and ``origin``: ``original``, ``updated`` or ``inserted``."""
        origin = expr(
            "CASE WHEN op IS NULL THEN 'original' WHEN loaded_at IS NULL THEN 'inserted' ELSE 'updated' END"
        )
        active_lines = self.table.read().filter("NOT op <=> 'delete'")
        return active_lines.select(
            *LINE_KEY,
            "product_id",
            "quantity",
            "price",
            line_amount().alias("line_amount"),
            origin.alias("origin"),
        )
