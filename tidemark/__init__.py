"""tidemark: enrich JSON event feeds with the slowly changing record current for their key.

The library reads landed message feeds (one JSON document per message), derives a
normalised lookup key on each side, and attaches to every event the dimension
record that was current for its key at that moment, or a fixed default document.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs as a batch backfill and inside Structured
Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
