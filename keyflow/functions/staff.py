"""Employee rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary bands: HIGH from 10,000, MEDIUM from 5,000, else LOW.
HIGH_FROM = 10000.0
MEDIUM_FROM = 5000.0


def salary_title(salary: Column) -> Column:
    """Salary band of an employee."""
    return (F.when(salary >= HIGH_FROM, F.lit("HIGH"))
            .when(salary >= MEDIUM_FROM, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
