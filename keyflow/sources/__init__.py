"""Reading and writing logs: fixed schemas, replay de-duplication, message-log layout."""

from keyflow.sources.logs import LOG_DDL, distinct_records, read_log

__all__ = ["LOG_DDL", "distinct_records", "read_log"]
