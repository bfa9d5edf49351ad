"""Fact tables built from recorded or seeded data, and jobs that publish the full star schema."""

from retail_star.plans.star.completion import dim_customers, infer_missing_products
from retail_star.plans.star.facts import (
    control_totals,
    fact_ticket_items,
    fact_tickets,
    line_amounts,
    line_numbers,
    sale_times,
    ticket_totals,
)
from retail_star.plans.star.masking import (
    assign_customers,
    assign_products,
    assign_stores,
    backdate_tickets,
    draw_line_counts,
    draw_quantities,
    fan_out_lines,
    index_dimensions,
)

__all__ = [
    "assign_customers",
    "assign_products",
    "assign_stores",
    "backdate_tickets",
    "control_totals",
    "dim_customers",
    "draw_line_counts",
    "draw_quantities",
    "fact_ticket_items",
    "fact_tickets",
    "fan_out_lines",
    "index_dimensions",
    "infer_missing_products",
    "line_amounts",
    "line_numbers",
    "sale_times",
    "ticket_totals",
]
