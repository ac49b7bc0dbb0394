"""carbontally: per-organization emission events on Spark.

The library validates JSON submissions, decodes the message topic, keeps
running monthly totals per organization over batch or streaming input, and
answers the reporting, integrity and load-test queries that sit around them.
Every function is a DataFrame transformation or a Structured Streaming job;
nothing is collected to the driver.
"""

__all__ = ["schemas", "config"]
