"""Batch jobs, grouped by subject area.

Each subpackage exports its jobs: functions of ``(spark, data_dir)`` that read the input tables from
``data_dir`` and return a DataFrame. Jobs that write tables also take ``output_dir``. The modules contain the
underlying DataFrame transformations, for callers that load their inputs from other sources.
"""
