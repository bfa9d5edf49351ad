"""Brute-force checks of the invariants of jobs that have no SQL definition.

Each check is named after its job and takes the job's result and a DuckDB connection to its inputs. The result is
also registered on that connection as the view ``result``.
"""

from __future__ import annotations

import csv
import io
import math
import re
import struct
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import xxhash

from retail_star.definitions import sql_definition
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    query_arrow,
    collect_sorted_rows,
)

ANCHOR = datetime(2024, 4, 1)
HAS_VALID_LOCATION = "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)"
PRODUCT_LINKS_SQL = f"""
    SELECT a.product_id, b.product_id, count(*)
    FROM ({sql_definition("basket_contents")}) a JOIN ({sql_definition("basket_contents")}) b USING (ticket_id)
    WHERE a.product_id != b.product_id GROUP BY ALL HAVING count(*) >= 2
"""


def fetch(db, sql):
    return db.sql(sql).fetchall()


def value(db, sql):
    return fetch(db, sql)[0][0]


def assert_no_rows(db, sql):
    assert fetch(db, f"{sql} LIMIT 3") == []


def assert_equal_queries(db, actual_sql, expected_sql):
    assert_same_rows(query_arrow(db, actual_sql), query_arrow(db, expected_sql))


def reference_draw(upper_bound, salt, ticket_id, line_no=None):
    """Recompute the pseudorandom integer in ``[0, upper_bound)`` for seed 42 with an independent xxHash64 library."""
    hash_value = 42
    key_parts = [struct.pack("<q", ticket_id)] + (
        [] if line_no is None else [struct.pack("<i", line_no)]
    )
    for part in [f"42/{salt}".encode(), *key_parts]:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return (hash_value - (hash_value >> 63 << 64)) % upper_bound


def ticket_count(db):
    return value(db, "SELECT count(DISTINCT ticket_id) FROM tickets")


def assert_rows(result, expected):
    records = [dict(zip(result.schema.names, row, strict=True)) for row in expected]
    assert_same_rows(result, pa.Table.from_pylist(records, result.schema))


def seed_facts(result, db):
    stores = fetch(
        db, "SELECT store_id, store_name, lat, lon FROM stores ORDER BY store_id"
    )
    products = fetch(db, "SELECT product_id, price FROM products ORDER BY product_id")
    _assert_seeded_from(result, db, stores, products)


def seed_skewed_facts(result, db):
    stores_sql = """
        SELECT store_id, store_name, lat, lon, 1 + count(DISTINCT ticket_id)
        FROM stores LEFT JOIN tickets USING (store_id) GROUP BY ALL ORDER BY store_id
    """
    products_sql = """
        SELECT product_id, p.price, 1 + count(line_no)
        FROM products p LEFT JOIN (SELECT DISTINCT * FROM ticket_lines) USING (product_id)
        GROUP BY ALL ORDER BY product_id
    """
    weighted_pools = (
        [row for *row, weight in fetch(db, sql) for _ in range(weight)]
        for sql in (stores_sql, products_sql)
    )
    _assert_seeded_from(result, db, *weighted_pools)


def _assert_seeded_from(result, db, stores, products):
    n_tickets, expected = ticket_count(db), []
    for ticket_id in range(1, n_tickets + 1):
        line_numbers = range(1, reference_draw(10, "lines", ticket_id) + 2)
        lines = [
            (
                *products[reference_draw(len(products), "product", ticket_id, n)],
                reference_draw(5, "quantity", ticket_id, n) + 1,
            )
            for n in line_numbers
        ]
        header = (
            ticket_id,
            reference_draw(math.ceil(n_tickets / 10), "customer", ticket_id) + 1,
            *stores[reference_draw(len(stores), "store", ticket_id)],
            ANCHOR - timedelta(minutes=reference_draw(86_400, "minutes", ticket_id)),
            len(lines),
            sum(price * quantity for _, price, quantity in lines),
        )
        for product_id, price, quantity in lines:
            expected.append(
                (
                    len(expected) + 1,
                    *header,
                    product_id,
                    quantity,
                    price,
                    price * quantity,
                )
            )
    assert_rows(result, expected)


def assign_stores(result, db):
    stores = fetch(
        db, "SELECT store_id, store_name, lat, lon FROM stores ORDER BY store_id"
    )
    tickets = fetch(db, "SELECT DISTINCT ticket_id, customer_id, sold_at FROM tickets")
    assert_rows(
        result,
        (row + stores[reference_draw(len(stores), "store", row[0])] for row in tickets),
    )


def assign_products(result, db):
    products = fetch(db, "SELECT product_id, price FROM products ORDER BY product_id")
    expected = []
    for ticket_id, line_no, quantity in fetch(
        db, "SELECT DISTINCT ticket_id, line_no, quantity FROM ticket_lines"
    ):
        product_id, price = products[
            reference_draw(len(products), "product", ticket_id, line_no)
        ]
        expected.append(
            (
                ticket_id,
                line_no,
                quantity,
                product_id,
                price,
                None if quantity is None else price * quantity,
            )
        )
    assert_rows(result, expected)


def assign_customers(result, db):
    tickets = fetch(db, "SELECT DISTINCT ticket_id, store_id, sold_at FROM tickets")
    assert_rows(
        result,
        (
            (*row, reference_draw(math.ceil(len(tickets) / 10), "customer", row[0]) + 1)
            for row in tickets
        ),
    )


def backdate_tickets(result, db):
    tickets = fetch(db, "SELECT DISTINCT ticket_id, customer_id, store_id FROM tickets")
    assert_rows(
        result,
        (
            (
                *row,
                ANCHOR - timedelta(minutes=reference_draw(86_400, "minutes", row[0])),
            )
            for row in tickets
        ),
    )


def draw_line_counts(result, db):
    tickets = fetch(db, "SELECT DISTINCT ticket_id, customer_id, sold_at FROM tickets")
    assert_rows(
        result, ((*row, reference_draw(10, "lines", row[0]) + 1) for row in tickets)
    )


def fan_out_lines(result, db):
    tickets = fetch(db, "SELECT DISTINCT ticket_id, customer_id, sold_at FROM tickets")
    assert_rows(
        result,
        (
            (ticket_id, n + 1, *rest)
            for ticket_id, *rest in tickets
            for n in range(reference_draw(10, "lines", ticket_id) + 1)
        ),
    )


def draw_quantities(result, db):
    lines = fetch(
        db, "SELECT DISTINCT ticket_id, line_no, product_id, price FROM ticket_lines"
    )
    assert_rows(
        result, ((*row, reference_draw(5, "quantity", *row[:2]) + 1) for row in lines)
    )


def run_seeded_star(result, db):
    n_stores = value(db, f"SELECT count(*) FROM ({sql_definition('dim_stores')})")
    ((n_products, price_sum),) = fetch(
        db, f"SELECT count(*), sum(price) FROM ({sql_definition('dim_products')})"
    )
    n_lines = sum(
        reference_draw(10, "lines", ticket_id) + 1
        for ticket_id in range(1, ticket_count(db) + 1)
    )
    assert_rows(
        result,
        (
            (name, n_stores, n_products, price_sum, ticket_count(db), n_lines, 0, 0)
            for name in ("main", "copy")
        ),
    )


def import_ticket_files(result, db):
    def make_parser(pattern, convert):
        return lambda text: convert(re.fullmatch(pattern, text, re.ASCII)[0])

    to_int = make_parser(r"-?\d{1,18}", int)
    to_float = make_parser(r"-?\d+(\.\d+)?", float)
    to_timestamp = make_parser(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat
    )
    to_decimal = make_parser(r"-?\d+(\.\d+)?", Decimal)
    expected = {}
    for file_name, body in fetch(db, "SELECT file_name, body FROM ticket_files"):
        records = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(body.removeprefix("\N{BYTE ORDER MARK}"), newline="")
                ),
            )
        )
        for record in records[1:]:
            fields = zip(
                [
                    to_int,
                    to_int,
                    str,
                    str,
                    to_float,
                    to_float,
                    to_timestamp,
                    to_int,
                    to_decimal,
                ],
                record,
                strict=True,
            )
            try:
                row = [convert(text) if text else None for convert, text in fields]
            except (TypeError, ValueError):
                continue
            if row[0] is not None:
                expected.setdefault((file_name, row[0]), (file_name, *row))
    assert_rows(result, expected.values())


def depot_locations(result, db):
    assert_equal_queries(
        db,
        "SELECT store_id, weight FROM result",
        f"SELECT store_id, 1 + count(DISTINCT ticket_id) AS weight FROM stores LEFT JOIN tickets USING (store_id) "
        f"WHERE {HAS_VALID_LOCATION} GROUP BY ALL",
    )
    if not result.num_rows:
        return
    rows = np.array(
        fetch(
            db,
            "SELECT lat, lon, depot_lat, depot_lon, weight, depot_no FROM result JOIN stores USING (store_id)",
        )
    )
    points = rows[:, :2]
    depots = rows[:, 2:4]
    weights = rows[:, 4]
    labels = rows[:, 5]
    points_by_weight = fetch(
        db,
        "SELECT lat, lon FROM result JOIN stores USING (store_id) GROUP BY ALL ORDER BY -sum(weight), 1, 2",
    )
    n_depots = math.ceil(math.sqrt(len(points_by_weight)))

    def compute_cost(centroids):
        return weights @ ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).min(
            axis=1
        )

    cluster_means = [
        np.average(points[labels == n], axis=0, weights=weights[labels == n])
        for n in set(labels)
    ]
    assert set(labels) <= set(range(1, n_depots + 1))
    assert len(np.unique(rows[:, [2, 3, 5]], axis=0)) == len(set(labels))
    assert math.isclose(
        weights @ ((points - depots) ** 2).sum(axis=1), compute_cost(depots)
    )
    assert compute_cost(cluster_means) >= 0.99 * compute_cost(depots)
    assert compute_cost(depots) <= compute_cost(points_by_weight[:n_depots])


def product_copurchase_rank(result, db):
    assert_equal_queries(
        db,
        "SELECT product_id, n_links, link_weight FROM result",
        "SELECT u AS product_id, count(*) AS n_links, sum(w)::BIGINT AS link_weight "
        f"FROM ({PRODUCT_LINKS_SQL}) t(u, v, w) GROUP BY u",
    )
    if not result.num_rows:
        return
    node_index = {
        product_id: i for i, product_id in enumerate(result["product_id"].to_pylist())
    }
    u, v, weight = np.array(
        [
            (node_index[u], node_index[v], weight)
            for u, v, weight in fetch(db, PRODUCT_LINKS_SQL)
        ]
    ).T
    pagerank = np.zeros(len(node_index))
    for _ in range(200):
        pagerank = 0.15 / len(node_index) + 0.85 * np.bincount(
            v, (pagerank / np.bincount(u, weight))[u] * weight
        )
    assert np.allclose(result["score"].to_numpy(), pagerank, rtol=0.01, atol=0)


def product_communities(result, db):
    edges = fetch(db, PRODUCT_LINKS_SQL)
    labels = {product_id: label for product_id, label, _ in collect_sorted_rows(result)}
    internal_edges = [
        (u, v, weight) for u, v, weight in edges if labels[u] == labels[v]
    ]
    components = reference_connected_components(
        {u for u, _, _ in edges}, [edge[:2] for edge in internal_edges]
    )
    assert_rows(
        result,
        (
            (product_id, min(component), len(component))
            for component in components
            for product_id in component
        ),
    )
    if len(labels) >= 1000:
        volumes = defaultdict(int)
        for u, _, weight in edges:
            volumes[labels[u]] += weight
        total_weight = sum(volumes.values())
        assert (
            sum(edge[2] for edge in internal_edges) / total_weight
            - sum((volume / total_weight) ** 2 for volume in volumes.values())
            > 0.42
        )


def approx_customer_reach(result, db):
    db.execute("""
        CREATE TABLE exact AS
        SELECT store_id, week_start, count(DISTINCT ticket_id) AS n_tickets, count(DISTINCT customer_id) AS n
        FROM (SELECT *, date_trunc('week', sold_at)::DATE AS week_start FROM tickets)
        WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sold_at IS NOT NULL
        GROUP BY CUBE (store_id, week_start) HAVING n > 0
    """)
    assert_equal_queries(
        db, "SELECT * EXCLUDE n_customers FROM result", "SELECT * EXCLUDE n FROM exact"
    )
    for (*_, estimate), (*_, exact) in zip(
        collect_sorted_rows(result), collect_sorted_rows(query_arrow(db, "FROM exact"))
    ):
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def approx_audience_overlap(result, db):
    sql = "SELECT vendor_type, list(customer_id) FROM tickets JOIN stores USING (store_id) "
    sql += "WHERE vendor_type IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"
    audiences = {
        vendor_type: set(customer_ids) for vendor_type, customer_ids in fetch(db, sql)
    }
    assert [row[:2] for row in collect_sorted_rows(result)] == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for type_a, type_b, n_a, n_b, n_shared in collect_sorted_rows(result):
        a, b = audiences[type_a], audiences[type_b]
        assert abs(n_a - len(a)) <= max(0.05 * len(a), 2) and abs(n_b - len(b)) <= max(
            0.05 * len(b), 2
        )
        assert abs(n_shared - len(a & b)) <= max(
            0.03 * len(a | b), 2
        ) and 0 <= n_shared <= min(n_a, n_b)


def approx_ticket_quantiles(result, db):
    sql = f"""
        SELECT vendor_type, date_trunc('week', sold_at)::DATE, list_sort(list(total_paid))
        FROM ({sql_definition("fact_tickets")}) LEFT JOIN stores USING (store_id) WHERE sold_at IS NOT NULL GROUP BY ALL
    """
    groups = {
        (vendor_type, week): totals for vendor_type, week, totals in fetch(db, sql)
    }
    assert result.num_rows == len(groups)
    for vendor_type, week, n, *estimates in collect_sorted_rows(result):
        assert n == len(groups[vendor_type, week]) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            ranks = [
                rank
                for rank, total in enumerate(groups[vendor_type, week], start=1)
                if total == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def approx_heavy_products(result, db):
    assert_no_rows(
        db,
        """
        FROM result FULL JOIN (
            SELECT week_start, product_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY week_start) AS total
            FROM (SELECT DISTINCT *, date_trunc('week', loaded_at)::DATE AS week_start FROM ticket_lines)
            WHERE product_id IS NOT NULL GROUP BY 1, 2
        ) USING (week_start, product_id)
        WHERE IF(est_lines IS NULL, n < 0.002 * total,
                 week_lines = total AND n >= 0.001 * total AND abs(est_lines - n) <= 0.001 * total) IS NOT TRUE
        """,
    )


def sample_tickets_per_store(result, db):
    strata = defaultdict(list)
    for row in fetch(
        db, "SELECT DISTINCT ticket_id, store_id, customer_id, sold_at FROM tickets"
    ):
        strata[row[1]].append(row)
    expected = []
    for tickets in strata.values():
        sample = sorted(
            tickets, key=lambda row: reference_draw(2**64, "audit", row[0]) ^ 2**63
        )[:20]
        expected += [(*row, len(tickets), len(tickets) / len(sample)) for row in sample]
    assert_rows(result, expected)


def classify_product_category(result, db):
    assert_equal_queries(
        db,
        "SELECT product_id, category FROM result",
        "SELECT product_id, category FROM products",
    )
    labelled_sql = "result SEMI JOIN categories USING (category)"
    is_valid_sql = f"predicted_category IN (SELECT category FROM {labelled_sql}) AND confidence BETWEEN 0 AND 1"
    assert_no_rows(db, f"FROM result WHERE ({is_valid_sql}) IS NOT TRUE")
    assert_no_rows(
        db,
        f"SELECT avg((predicted_category = category)::INT) AS a FROM {labelled_sql} HAVING count(*) >= 1000 AND a < 0.6",
    )


def forecast_store_demand(result, db):
    expected_sql = """
        SELECT store_id, sale_date, count(*) FILTER (sold_at::DATE = sale_date) AS n_actual,
               count(*) FILTER (sold_at::DATE = sale_date - 7) AS n_week_before
        FROM (SELECT DISTINCT * FROM tickets), (SELECT DATE '2024-03-25' + range::INT AS sale_date FROM range(7))
        WHERE store_id IS NOT NULL GROUP BY ALL HAVING min(sold_at) < '2024-03-25'
    """
    assert_equal_queries(db, "SELECT * EXCLUDE forecast FROM result", expected_sql)
    assert_no_rows(
        db, "FROM result WHERE (isfinite(forecast) AND forecast >= 0) IS NOT TRUE"
    )
    if result.num_rows >= 50 * 7:
        assert (
            value(
                db,
                "SELECT sum(abs(forecast - n_actual)) / sum(abs(n_week_before - n_actual)) FROM result",
            )
            < 0.9
        )


def predict_customer_return(result, db):
    expected_sql = """
        SELECT customer_id, count(DISTINCT ticket_id) FILTER (sold_at < '2024-03-18') AS n_tickets,
               bool_or(sold_at::DATE BETWEEN '2024-03-18' AND '2024-03-31') AS returned
        FROM tickets WHERE customer_id IS NOT NULL GROUP BY ALL HAVING n_tickets > 0
    """
    assert_equal_queries(db, "SELECT * EXCLUDE probability FROM result", expected_sql)
    assert_no_rows(db, "FROM result WHERE (probability BETWEEN 0 AND 1) IS NOT TRUE")
    if result.num_rows >= 500:
        probability = result["probability"].to_numpy()
        returned = result["returned"].to_numpy()
        assert (
            1 + np.sign(probability[returned, None] - probability[~returned]).mean()
        ) / 2 > 0.75
        assert np.mean((probability - returned) ** 2) < returned.var()


def recommend_products(result, db):
    history = defaultdict(set)
    holdout = defaultdict(set)
    buyer_counts = defaultdict(int)
    sql = "SELECT DISTINCT customer_id, product_id, sold_at < '2024-03-18' "
    sql += "FROM tickets JOIN ticket_lines USING (ticket_id)"
    for customer_id, product_id, before_cutoff in (
        row for row in fetch(db, sql) if None not in row
    ):
        (history if before_cutoff else holdout)[customer_id].add(product_id)
        buyer_counts[product_id] += before_cutoff
    popular_products = sorted(
        (product_id for product_id in buyer_counts if buyer_counts[product_id]),
        key=lambda product_id: (-buyer_counts[product_id], product_id),
    )
    recommendations = defaultdict(list)
    for customer_id, *recommendation in collect_sorted_rows(result):
        recommendations[customer_id].append(recommendation)
    assert recommendations.keys() <= history.keys()
    hits = baseline_hits = 0
    for customer_id, purchased in history.items():
        candidates = [
            product_id for product_id in popular_products if product_id not in purchased
        ]
        recommended_ids = {
            product_id for _, product_id, _ in recommendations[customer_id]
        }
        scores = [score for _, _, score in recommendations[customer_id]]
        assert [rank for rank, _, _ in recommendations[customer_id]] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended_ids) == len(scores) and recommended_ids <= set(
            candidates
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += bool(recommended_ids & holdout[customer_id])
        baseline_hits += bool(set(candidates[:10]) & holdout[customer_id])
    assert len(history) < 500 or hits > 1.25 * baseline_hits


def ticket_anomaly_scores(result, db):
    assert_equal_queries(
        db, "SELECT ticket_id FROM result", "SELECT DISTINCT ticket_id FROM tickets"
    )
    assert_no_rows(db, "FROM result WHERE (isfinite(score) AND score >= 0) IS NOT TRUE")
    assert_no_rows(
        db,
        "FROM result QUALIFY rank_no != row_number() OVER (ORDER BY score DESC, ticket_id)",
    )
    if result.num_rows >= 5000:
        for predicate in (
            "l.price > 8 * p.price AND p.price > 0",
            "quantity > 20",
            "quantity < 0",
        ):
            anomalies_sql = f"SELECT ticket_id FROM ticket_lines l JOIN products p USING (product_id) WHERE {predicate}"
            assert (
                value(
                    db,
                    f"SELECT median(rank_no) FROM result WHERE ticket_id IN ({anomalies_sql})",
                )
                < 0.1 * result.num_rows
            )
        audited_sql = "SELECT DISTINCT ticket_id, finding, score FROM ticket_audits JOIN result USING (ticket_id)"
        auc_sql = f"""
            SELECT avg((a.score > b.score)::INT) FROM ({audited_sql}) a, ({audited_sql}) b
            WHERE a.finding IN ('price', 'quantity', 'size', 'time') AND b.finding = 'clean'
        """
        assert value(db, auc_sql) > 0.75


def product_substitutes(result, db):
    """Evaluate against the substitutes customers accepted during stockouts, which are held out from the job."""
    assert_no_rows(db, "FROM result WHERE product_id = substitute_id OR rank_no > 5")
    assert_no_rows(
        db, "FROM result ANTI JOIN products ON substitute_id = products.product_id"
    )
    assert_no_rows(
        db,
        "FROM result QUALIFY count(*) OVER (PARTITION BY product_id, substitute_id) > 1",
    )
    expected_rank_sql = (
        "row_number() OVER (PARTITION BY product_id ORDER BY score DESC, substitute_id)"
    )
    assert_no_rows(db, f"FROM result QUALIFY rank_no != {expected_rank_sql}")
    substitutable_sql = "FROM products WHERE category IS NOT NULL QUALIFY count(*) OVER (PARTITION BY category) > 1"
    assert_no_rows(
        db, f"FROM ({substitutable_sql}) ANTI JOIN result USING (product_id)"
    )

    nearest_price_sql = """
        SELECT a.product_id, b.product_id AS substitute_id
        FROM products a JOIN products b ON a.category = b.category AND a.product_id != b.product_id
        QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY abs(a.price::DOUBLE - b.price), b.product_id) <= 5
    """
    accepted_sql = "SELECT DISTINCT stockout_id, product_id, accepted_id AS substitute_id FROM stockouts"
    hits, baseline_hits = (
        value(
            db,
            f"SELECT count(*) FROM ({accepted_sql}) JOIN ({substitutes_sql}) USING (product_id, substitute_id)",
        )
        for substitutes_sql in ("FROM result", nearest_price_sql)
    )
    assert hits >= 2 * baseline_hits
