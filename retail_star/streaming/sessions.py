"""Sessionization of each customer's tickets with a 30-minute inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    sequence,
)

from retail_star.functions.clock import (
    minute_interval,
    time_slot_index,
    time_slot_start,
)
from retail_star.operators.joins import lookup_join, semi_join, anti_join
from retail_star.sources.stored import StoredTable
from retail_star.sources.workspace import (
    materialize,
    materialize_with_metrics,
    output_folder,
    release,
)
from retail_star.streaming.runner import DEFAULT_BATCHES, StreamJob

GAP_MINUTES = 30


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Group each customer's tickets into sessions as they arrive, to identify orders that could share a delivery."""
    return SessionStream(spark, output_folder(spark, output_dir)).replay(
        data_dir, batches
    )


def sessionize(tickets: DataFrame) -> DataFrame:
    """Build sessions from deduplicated tickets with non-null ``customer_id`` and ``sold_at``.

    A customer's tickets in one 30-minute slot always share a session, so the window runs over slots instead of
    tickets. This limits skew: the window processes at most 48 rows per customer per day.
    """
    slot_key = ["customer_id", "slot"]
    with_slot = _add_time_slot(tickets)
    slot_bounds = with_slot.groupBy(*slot_key).agg(
        F.min("sold_at").alias("opens"), F.max("sold_at").alias("closes")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    exceeds_gap = col("opens") - lag("closes").over(customer_window) > minute_interval(
        GAP_MINUTES
    )
    slot_sessions = slot_bounds.withColumn("after_pause", exceeds_gap).select(
        *slot_key, count_if("after_pause").over(customer_window).alias("session_no")
    )
    sessions = lookup_join(with_slot, slot_sessions, slot_key).groupBy(
        "customer_id", "session_no"
    )
    return sessions.agg(
        F.min("sold_at").alias("session_start"),
        F.max("sold_at").alias("session_end"),
        count("*").alias("n_tickets"),
        count_distinct("store_id").alias("n_stores"),
    ).drop("session_no")


class SessionStream(StreamJob):
    """Rebuild the sessions within 30 minutes of each batch's tickets, rewriting only their date partitions.

    A late ticket can extend a session or merge two, and the superseded sessions are removed in the same commit.
    """

    inputs = ("tickets",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tickets = StoredTable(
            spark,
            f"{folder}/session_tickets",
            "ticket_id bigint, customer_id bigint, store_id string, sold_at timestamp_ntz",
            by_date="sold_at",
        )
        self.sessions = StoredTable(
            spark,
            f"{folder}/sessions",
            "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "n_tickets bigint, n_stores bigint",
            by_date="session_end",
        )

    def prepare(self, tickets: DataFrame) -> DataFrame:
        return tickets.filter("customer_id IS NOT NULL AND sold_at IS NOT NULL").drop(
            "loaded_at"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.tickets.append_unseen(batch, ["ticket_id"])
        slot_key = ["customer_id", "slot"]
        batch_slots = materialize(
            _add_time_slot(batch)
            .groupBy(*slot_key)
            .agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last")),
            "slots",
        )
        outdated = materialize(self._sessions_near(batch_slots), "outdated-sessions")
        # A slot's tickets all share a session, so filtering by slot selects exactly the tickets of the sessions to rebuild.
        slots = materialize(
            _explode_session_slots(outdated, 0)
            .select(*slot_key)
            .union(batch_slots.select(*slot_key))
            .distinct(),
            "slots",
        )
        ticket_partitions = self.tickets.partitions_of(
            slots.select(time_slot_start(col("slot"), GAP_MINUTES).alias("sold_at"))
        )
        rebuilt, metrics = materialize_with_metrics(
            sessionize(
                semi_join(
                    _add_time_slot(self.tickets.read(ticket_partitions)),
                    slots,
                    slot_key,
                )
            ),
            "sessions",
            nights=F.max(expr("date_diff(date(session_end), date(session_start))")),
        )
        session_partitions = self.sessions.partitions_of(outdated)
        unchanged = anti_join(
            self.sessions.read(session_partitions),
            outdated,
            ["customer_id", "session_start"],
        )
        max_span_days = max(metrics["nights"] or 0, self._most_nights())
        self.sessions.replace(
            unchanged.unionByName(rebuilt),
            session_partitions,
            most_nights=max_span_days,
        )
        release(batch_slots, outdated, slots, rebuilt)

    def _most_nights(self) -> int:
        """Return the most date boundaries any session has crossed, which bounds how long after a ticket its session ends."""
        return self.sessions.progress().get("most_nights", 0)

    def _sessions_near(self, batch_slots: DataFrame) -> DataFrame:
        lower_bound = col("first") - minute_interval(GAP_MINUTES)
        upper_bound = col("last") + minute_interval(GAP_MINUTES)
        end_dates = explode(
            sequence(
                lower_bound.cast("date"), upper_bound.cast("date") + self._most_nights()
            )
        )
        existing = self.sessions.read(
            self.sessions.partitions_of(
                batch_slots.select(end_dates.alias("session_end"))
            )
        )
        candidates = lookup_join(
            _explode_session_slots(existing, 1),
            batch_slots,
            ["customer_id", "slot"],
            "inner",
        )
        overlapping = candidates.filter(
            (col("session_start") <= upper_bound) & (col("session_end") >= lower_bound)
        )
        return overlapping.select(
            "customer_id", "session_start", "session_end"
        ).distinct()

    def result(self) -> DataFrame:
        return self.sessions.read()


def _add_time_slot(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("slot", time_slot_index("sold_at", GAP_MINUTES))


def _explode_session_slots(sessions: DataFrame, margin: int) -> DataFrame:
    """Explode each session into one row per slot it covers, plus ``margin`` slots on either side."""
    start_slot = time_slot_index("session_start", GAP_MINUTES) - margin
    end_slot = time_slot_index("session_end", GAP_MINUTES) + margin
    return sessions.withColumn("slot", explode(sequence(start_slot, end_slot)))
