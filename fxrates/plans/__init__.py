"""Jobs: ingest, forecast and verification over stores at given paths.

:mod:`fxrates.plans.tables` runs every job and report over a folder of input
tables (``<folder>/<table>.parquet``), writing any stores it needs under the
session's checkpoint folder.
"""
