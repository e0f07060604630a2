"""Structured Streaming forms of the jobs, log appends and message-topic adapters.

* ``jobs``        -- stream sources, exactly-once sinks and the streaming jobs.
* ``processors``  -- stateful processors for ordered folds (transformWithStateInPandas).
* ``logs``        -- appending records and tombstones to logs, publishing message records.
* ``topics``      -- converting between the message-topic record layout and logs.
"""
