"""keyflow: keyed event-stream and changelog analytics on Apache Spark.

Every job is a plain function from DataFrames to a DataFrame, so the same
logic runs over a replayed log (batch) or, where noted, over a live stream
(Structured Streaming).  Logs carry three conventions:

* ``seq``  -- the record's arrival number; larger means later.
* ``ts``   -- the record's event time.
* ``deleted`` (changelogs) -- a tombstone; its payload is null.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
