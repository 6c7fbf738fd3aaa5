"""Composite jobs: ingest and rewrite of the history table, dashboard pages
with their side outputs, and the catalogue of runnable jobs over a folder of
tables (``swapyard.plans.jobs``)."""
