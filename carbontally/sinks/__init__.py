"""Sinks: partitioned totals, per-batch idempotent folders, the topic folder
and the relational database."""
