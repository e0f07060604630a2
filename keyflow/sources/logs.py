"""The eleven keyed logs, each bound to a fixed schema.

A log is a folder (or file) of Parquet holding the records of one topic as
they arrived.  Nothing is inferred: each log has one explicit schema, so a
malformed file fails fast instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

_ENVELOPE = "seq BIGINT, ts TIMESTAMP"
_CHANGELOG = _ENVELOPE + ", key STRING, deleted BOOLEAN"

LOG_DDL = {
    "web_hits": _ENVELOPE + ", page STRING, remote_address STRING",
    "heartbeats": _ENVELOPE + ", patient_id STRING",
    "patient_changes": _CHANGELOG + ", patient_id STRING, patient_name STRING, "
                                    "patient_age INT, sick_room_id STRING",
    "room_changes": _CHANGELOG + ", sick_room_id STRING, doctor_name STRING",
    "purchase_log": _ENVELOPE + ", first_name STRING, last_name STRING, customer_id STRING, "
                                "credit_card_number STRING, item_purchased STRING, "
                                "department STRING, quantity INT, price DOUBLE, "
                                "purchase_date TIMESTAMP, zip_code STRING",
    "seller_sales": _ENVELOPE + ", user_name STRING, department STRING, "
                                "sales_amount DOUBLE, total_sales_amount DOUBLE",
    "staff_changes": _CHANGELOG + ", emp_no STRING, name STRING, department STRING, age INT, "
                                  "salary DOUBLE, title STRING, total_salary DOUBLE",
    "shot_log": _ENVELOPE + ", key STRING, value STRING",
    "text_lines": _ENVELOPE + ", key STRING, value STRING",
    "user_info": _ENVELOPE + ", key STRING, value STRING",
    "user_address": _ENVELOPE + ", key STRING, value STRING",
}



def log_path(root: str, name: str) -> str:
    """Location of log ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read log ``name`` under ``root`` with its fixed schema."""
    return spark.read.schema(LOG_DDL[name]).parquet(log_path(root, name))


def distinct_records(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Drop replayed deliveries: copies share ``seq`` and are equal in every column.

    One shuffle on ``seq``; arrival numbers are spread evenly, so no task gets a
    hot group.  Map-side partial aggregation removes copies inside each input
    split before the exchange, and only the columns a job uses are shuffled
    (the optimizer prunes the others through the aggregate).
    """
    return df.dropDuplicates([seq])


def read_distinct(spark: SparkSession, root: str, name: str, where: Column | None = None) -> DataFrame:
    """Distinct records of log ``name`` that satisfy the row predicate ``where``.

    A predicate on a row's own columns gives the same answer for every copy of
    a record, so it is applied before de-duplication: the Parquet scan can use
    it, and only matching rows are shuffled.
    """
    df = read_log(spark, root, name)
    if where is not None:
        df = df.where(where)
    return distinct_records(df)
