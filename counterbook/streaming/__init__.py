"""Structured Streaming forms of ingestion, running aggregates and audit logs.

Every job writes each micro-batch to its own folder named by batch id, so a batch
replayed after a restart overwrites its own output instead of adding a second
copy; together with the query checkpoint this gives exactly-once results.
"""
