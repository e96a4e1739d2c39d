"""Tables persisted across runs: incremental refreshes for late-arriving claims, and history tables.

Each batch or run is a single atomic, idempotent `TableStore` commit, so a failed job can be
resumed by rerunning it.
"""
