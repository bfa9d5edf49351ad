"""Validation, integrity checks and duplicate detection."""

from retail_star.plans.quality.duplicates import (
    double_submitted_tickets,
    duplicate_product_listings,
)
from retail_star.plans.quality.realism import seed_realism_check
from retail_star.plans.quality.validation import (
    star_integrity_report,
    validate_ticket_lines,
)

__all__ = [
    "double_submitted_tickets",
    "duplicate_product_listings",
    "seed_realism_check",
    "star_integrity_report",
    "validate_ticket_lines",
]
