"""Readers and writers for the telemetry tables.

Every table is read with a declared schema (no inference) from
``{tables_dir}/{name}.parquet``, which may be a single Parquet file or a
folder of files, partitioned by ``event_date`` in the case of history.
"""
