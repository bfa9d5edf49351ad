"""A Spark data warehouse for grocery delivery: builds a star schema and reports from saved feed pages and receipts."""

__version__ = "0.1.0"
