"""Structured Streaming jobs: ingest with energy enrichment, live state,
ingest counters and the watchdog.

Per-station state is kept with ``applyInPandasWithState``: each station's
new packets in a micro-batch are folded in landing (``seq``) order into a
small fixed-size state.  The highest ``seq`` already seen identifies
redelivered copies, so de-duplication needs no state per packet.
"""
