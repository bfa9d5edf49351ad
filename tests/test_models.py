"""Models must be free of target leakage and independent of input ordering and partitioning."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest

from retail_star.operators import kmeans
from retail_star.plans.geo.depots import place_depots
from retail_star.plans.models.anomalies import score_tickets
from retail_star.sources.tables import read_tables
from tests.support import make_input_df, collect_sorted_rows, sample_dir

CUTOFF = date(2024, 3, 18)
PREDICTIVE_MODELS = {"forecast", "return", "recommendations"}


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    noon = "2024-03-01 12:00"
    night = "2024-03-01 03:00"
    tickets = [
        (ticket_id, 1, "s", night if ticket_id == 3 else noon, noon)
        for ticket_id in range(200)
    ]
    lines = [(ticket_id, 1, "milk", 1, 1000, noon) for ticket_id in range(200)]
    lines += [
        (
            ticket_id,
            2,
            "gum",
            20 if ticket_id == 1 else 1,
            0.1 if ticket_id == 0 else 0.01,
            noon,
        )
        for ticket_id in range(200)
    ]
    lines += [(2, line_no, "gum", 1, 0.01, noon) for line_no in range(3, 60)]
    tables = {"tickets": tickets, "ticket_lines": lines, "products": [], "stores": []}
    scored_df = score_tickets(
        *(make_input_df(spark, name, rows) for name, rows in tables.items())
    )
    assert collect_sorted_rows(
        scored_df.filter("rank_no <= 5").select("ticket_id", "main_reason")
    ) == list(enumerate(["price", "quantity", "size", "time", None]))


def test_depot_count_above_limit_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_CENTRES", 2)
    with pytest.raises(ValueError, match="centres"):
        place_depots(
            *read_tables(spark, sample_dir("sf0.001"), "stores", "tickets"), n_depots=3
        )
