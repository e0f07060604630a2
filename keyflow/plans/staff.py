"""Employee table jobs over the staff changelog.

Department aggregates are kept under updates, moves and deletes.  They are
computed from signed change rows (each change retracts the old row and adds
the new one), which is what makes a department that empties stay listed with
zero rather than vanish, and what a streaming job can maintain incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.staff import salary_title
from keyflow.operators.changelog import signed_regroup, table_snapshot
from keyflow.operators.ordered import Split, running
from keyflow.sources.logs import read_distinct

MONEY = "decimal(38,2)"
# Employees of this department (any case, no trimming) up to this age are titled.
TITLED_DEPARTMENT = "Data&Cloud"
MAX_TITLED_AGE = 65
RETIREMENT_AGE_ABOVE = 65
STAFF_COLUMNS = ["key", "emp_no", "name", "department", "age", "salary", "title", "total_salary"]
# Columns whose change makes a new version of an employee.
VERSION_COLUMNS = ["emp_no", "name", "department", "age", "salary"]


def staff_changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employee changelog records with a key (null keys are not part of the table)."""
    return read_distinct(spark, root, "staff_changes", F.col("key").isNotNull())


def snapshot(df: DataFrame) -> DataFrame:
    """Live employees: last row by seq per key, deletes removed afterwards."""
    return table_snapshot(df, F.col("deleted"))


def titled(df: DataFrame) -> DataFrame:
    """Data&Cloud employees aged 65 or less, each with a salary band."""
    live = snapshot(df)
    keep = (F.lower(F.col("department")) == TITLED_DEPARTMENT.lower()) & (F.col("age") <= MAX_TITLED_AGE)
    return (live.where(F.coalesce(keep, F.lit(False)))
            .select("key", "emp_no", "name", "department", "age", "salary",
                    salary_title(F.col("salary")).alias("title"), F.col("salary").alias("total_salary")))


def title_changes(df: DataFrame, split: Split | None = None) -> DataFrame:
    """The titled-employee table as a changelog keyed by employee key.

    Walking each key's changes in arrival order: a change that passes the
    filter is an upsert with its title; a change that fails it (or a delete)
    emits a delete only when the key was in the table just before.
    """
    rows = df.where(F.col("key").isNotNull())
    keep = (~F.col("deleted") & (F.lower(F.col("department")) == TITLED_DEPARTMENT.lower())
            & (F.col("age") <= MAX_TITLED_AGE))
    marked = rows.withColumn("_kept", F.coalesce(keep, F.lit(False)))
    walked = running(marked, ["key"], [F.col("seq")], previous=["_kept"], split=split)
    was_kept = F.coalesce(F.col("previous._kept"), F.lit(False))
    changes = walked.where(F.col("_kept") | was_kept)
    live = F.col("_kept")
    return changes.select(
        "seq", "key", (~live).alias("deleted"),
        *[F.when(live, F.col(c)).alias(c) for c in ["emp_no", "name", "department", "age", "salary"]],
        F.when(live, salary_title(F.col("salary"))).alias("title"),
        F.when(live, F.col("salary")).alias("total_salary"))


def versions(df: DataFrame, split: Split | None = None) -> DataFrame:
    """Every version of each employee, with the arrival numbers between which it was current.

    A live row that repeats the version before it continues that version; a
    delete ends it, and a return after a delete starts a new one.
    """
    rows = df.where(F.col("key").isNotNull()).select("seq", "ts", "key", "deleted", *VERSION_COLUMNS)
    walked = running(rows, ["key"], [F.col("seq")], previous=["deleted", *VERSION_COLUMNS], split=split)
    same = F.col("previous").isNotNull() & ~F.col("deleted") & ~F.col("previous.deleted")
    for name in VERSION_COLUMNS:
        same = same & F.col(name).eqNullSafe(F.col(f"previous.{name}"))
    bounds = walked.where(~F.coalesce(same, F.lit(False))).drop("previous")
    # Walked backwards, the row before is the one that replaced or ended the version.
    ended = running(bounds, ["key"], [-F.col("seq")], previous=["seq"], split=split)
    return ended.where(~F.col("deleted")).select(
        "key", F.col("seq").alias("valid_from_seq"), F.col("previous.seq").alias("valid_to_seq"),
        F.col("ts").alias("changed_at"), *VERSION_COLUMNS)


def headcount_changes(df: DataFrame, split: Split | None = None) -> DataFrame:
    """Headcount and salary total of a department after each signed change.

    A change that moves an employee emits two rows (the retraction from the
    old department, then the addition to the new); within one seq the
    retraction comes first.
    """
    changes = regroup(df, split)
    totals = running(changes, ["department"], [F.col("seq"), F.col("sign")],
                     aggs={"headcount": ("sum", F.col("sign").cast("long")),
                           "_total": ("sum", F.col("sign") * F.col("salary").cast(MONEY))}, split=split)
    return totals.select("seq", F.col("sign").cast("int").alias("sign"), "department", "headcount",
                         F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total_salary"))


def regroup(df: DataFrame, split: Split | None = None) -> DataFrame:
    """Signed change rows per department: seq, sign, key, department, salary."""
    return signed_regroup(df, F.col("deleted"), "department", ["salary"], split=split)


def department_totals(df: DataFrame, split: Split | None = None) -> DataFrame:
    """Headcount and salary total per department, from the signed changes.

    Every department that ever held a live row appears, with zero once emptied.
    """
    changes = regroup(df, split)
    return (changes.groupBy("department")
            .agg(F.sum("sign").cast("long").alias("headcount"),
                 F.sum(F.col("sign") * F.col("salary").cast(MONEY)).alias("_total"))
            .select("department", "headcount",
                    F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total_salary")))


def employee_titles(spark: SparkSession, root: str) -> DataFrame:
    """The table of Data&Cloud employees aged 65 or less, with salary bands."""
    return titled(staff_changes(spark, root))


def employee_title_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changelog of the titled-employee table: upserts and deletes of kept keys."""
    return title_changes(staff_changes(spark, root))


def department_headcount_changes(spark: SparkSession, root: str) -> DataFrame:
    """Running headcount and salary total per department after every change."""
    return headcount_changes(staff_changes(spark, root))


def staff_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The employee changelog read as a table."""
    return snapshot(staff_changes(spark, root)).select(
        "key", "emp_no", "name", "department", "age", "salary", "title", "total_salary", "seq", "ts")


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Live employees per department; emptied departments stay with zero."""
    return department_totals(staff_changes(spark, root)).select("department", "headcount")


def department_salary_totals(spark: SparkSession, root: str) -> DataFrame:
    """Salary total of live employees per department, as a statistics record."""
    return department_totals(staff_changes(spark, root)).select("department", "total_salary")


def department_salary_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Salary per department by a retractable reduce (adder and subtractor).

    The reduce adds each new row's salary to its department and subtracts the
    old row's: exactly a sum of signed salaries over the change rows.
    """
    changes = regroup(staff_changes(spark, root))
    return (changes.groupBy("department")
            .agg(F.sum(F.col("sign") * F.col("salary").cast(MONEY)).alias("_total"))
            .select("department", F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total_salary")))


def department_regroup_changes(spark: SparkSession, root: str) -> DataFrame:
    """The employee table regrouped by department as signed change rows."""
    return regroup(staff_changes(spark, root)).select(
        "seq", F.col("sign").cast("int").alias("sign"), "key", "department", "salary")


def retirement_tombstones(df: DataFrame) -> DataFrame:
    """One tombstone per live employee older than 65."""
    return (snapshot(df).where(F.col("age") > RETIREMENT_AGE_ABOVE)
            .select("key", F.lit(True).alias("deleted")))


def staff_retirement_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Tombstones that bulk-delete employees older than 65."""
    return retirement_tombstones(staff_changes(spark, root))


def staff_history(spark: SparkSession, root: str, split: Split | None = None) -> DataFrame:
    """The employee changelog as a history table."""
    return versions(staff_changes(spark, root), split)


# -- reference SQL (DuckDB) ----------------------------------------------------

_LAST = ("d AS (SELECT DISTINCT * FROM staff_changes), "
         "l AS (SELECT * FROM d WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1), "
         "s AS (SELECT * FROM l WHERE NOT deleted)")
_DEPTS = ("deps AS (SELECT DISTINCT department FROM d WHERE key IS NOT NULL AND NOT deleted "
          "AND department IS NOT NULL)")

EMPLOYEE_TITLES_SQL = (
    f"WITH {_LAST} SELECT key, emp_no, name, department, age, salary, "
    "CASE WHEN salary >= 10000 THEN 'HIGH' WHEN salary >= 5000 THEN 'MEDIUM' ELSE 'LOW' END AS title, "
    "salary AS total_salary FROM s WHERE lower(department) = 'data&cloud' AND age <= 65")
STAFF_SNAPSHOT_SQL = (f"WITH {_LAST} SELECT key, emp_no, name, department, age, salary, title, total_salary, "
                      "seq, ts FROM s")
DEPARTMENT_HEADCOUNT_SQL = (
    f"WITH {_LAST}, {_DEPTS} SELECT deps.department, count(s.key) AS headcount "
    "FROM deps LEFT JOIN s ON s.department = deps.department GROUP BY deps.department")
DEPARTMENT_SALARY_TOTALS_SQL = (
    f"WITH {_LAST}, {_DEPTS} SELECT deps.department, "
    "coalesce(sum(s.salary::DECIMAL(38,2)), 0)::DOUBLE AS total_salary "
    "FROM deps LEFT JOIN s ON s.department = deps.department GROUP BY deps.department")
DEPARTMENT_SALARY_REDUCE_SQL = DEPARTMENT_SALARY_TOTALS_SQL
DEPARTMENT_REGROUP_CHANGES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM staff_changes WHERE key IS NOT NULL), "
    "p AS (SELECT *, lag(deleted) OVER w AS p_deleted, lag(department) OVER w AS p_department, "
    "lag(salary) OVER w AS p_salary, lag(seq) OVER w AS p_seq FROM d WINDOW w AS (PARTITION BY key ORDER BY seq)) "
    "SELECT seq, -1 AS sign, key, p_department AS department, p_salary AS salary FROM p "
    "WHERE p_seq IS NOT NULL AND NOT p_deleted AND p_department IS NOT NULL "
    "UNION ALL SELECT seq, 1 AS sign, key, department, salary FROM p "
    "WHERE NOT deleted AND department IS NOT NULL")
STAFF_RETIREMENT_TOMBSTONES_SQL = f"WITH {_LAST} SELECT key, true AS deleted FROM s WHERE age > 65"
EMPLOYEE_TITLE_CHANGES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM staff_changes WHERE key IS NOT NULL), "
    "k AS (SELECT *, coalesce(NOT deleted AND lower(department) = 'data&cloud' AND age <= 65, false) AS kept FROM d), "
    "w AS (SELECT *, coalesce(lag(kept) OVER (PARTITION BY key ORDER BY seq), false) AS was FROM k) "
    "SELECT seq, key, NOT kept AS deleted, CASE WHEN kept THEN emp_no END AS emp_no, "
    "CASE WHEN kept THEN name END AS name, CASE WHEN kept THEN department END AS department, "
    "CASE WHEN kept THEN age END AS age, CASE WHEN kept THEN salary END AS salary, "
    "CASE WHEN kept THEN CASE WHEN salary >= 10000 THEN 'HIGH' WHEN salary >= 5000 THEN 'MEDIUM' ELSE 'LOW' END END "
    "AS title, CASE WHEN kept THEN salary END AS total_salary FROM w WHERE kept OR was")
DEPARTMENT_HEADCOUNT_CHANGES_SQL = (
    f"WITH c AS ({DEPARTMENT_REGROUP_CHANGES_SQL}) SELECT seq, sign, department, "
    "sum(sign) OVER w AS headcount, coalesce(sum(sign * salary::DECIMAL(38,2)) OVER w, 0)::DOUBLE AS total_salary "
    "FROM c WINDOW w AS (PARTITION BY department ORDER BY seq, sign ROWS UNBOUNDED PRECEDING)")
STAFF_HISTORY_SQL = (
    "WITH t AS (SELECT *, (emp_no, name, department, age, salary) AS v FROM (SELECT DISTINCT * FROM staff_changes) "
    "WHERE key IS NOT NULL), "
    "b AS (SELECT * FROM t WINDOW w AS (PARTITION BY key ORDER BY seq) "
    "QUALIFY deleted OR coalesce(lag(deleted) OVER w, true) OR lag(v) OVER w IS DISTINCT FROM v), "
    "e AS (SELECT *, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS valid_to_seq FROM b) "
    "SELECT key, seq AS valid_from_seq, valid_to_seq, ts AS changed_at, emp_no, name, department, age, salary "
    "FROM e WHERE NOT deleted")
