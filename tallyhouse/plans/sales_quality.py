"""Quality checks over every target table's current sales rows.

Each target gets a row-count check (at least one row), a schema check of the delivered columns
against the declared sales schema, a not-null check per sales column, and a freshness check of the
newest order date. Results stack into one report of ``(target_table, check_name, subject,
observed, expected, passed)`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.times import instant, micros_between
from tallyhouse.operators import quality
from tallyhouse.plans.current_sales import CURRENT_SALES_SQL, current_sales
from tallyhouse.sources.raw import column_specs, load_batches, read_table
from tallyhouse.sources.schemas import SALES_COLUMNS, declared_schema

FRESH_AS_OF = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
MAX_AGE = dt.timedelta(hours=72)


def delivered_sales_schema(spark: SparkSession, source_dir: str) -> T.StructType:
    """Columns of the delivered feed other than ``batch_id``; only the file footer is read."""
    schema = read_table(spark, source_dir, "order_feed").schema
    return T.StructType([f for f in schema.fields if f.name != "batch_id"])


def loaded_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The targets that have a current version, empty ones included."""
    return load_batches(spark, source_dir).where("committed_at is not null").select("target_table").distinct()


def run_check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_row_count(current_sales(spark, source_dir), min_rows=1, group="target_table",
                                   groups=loaded_targets(spark, source_dir))


def run_check_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    expected = declared_schema(column_specs(spark, source_dir), "sales")
    result = quality.check_schema(spark, delivered_sales_schema(spark, source_dir), expected)
    return result.select(F.lit("order_feed").alias("target_table"), *quality.RESULT_COLUMNS)


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(current_sales(spark, source_dir), SALES_COLUMNS, group="target_table",
                                  groups=loaded_targets(spark, source_dir))


def run_check_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime = FRESH_AS_OF,
                        max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    return quality.check_freshness(current_sales(spark, source_dir), "order_date", as_of, max_age,
                                   group="target_table", groups=loaded_targets(spark, source_dir))


def run_check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus exact copies among each target's current rows (the feed repeats some rows)."""
    return quality.check_duplicates(current_sales(spark, source_dir), SALES_COLUMNS, group="target_table")


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four checks for every target, one row per result, from a single pass over the current rows.

    One grouped aggregate gives each target's row count, null counts and newest order date; the
    schema check reads no data and is attached to every target as literal results.
    """
    rows = current_sales(spark, source_dir)
    expected = declared_schema(column_specs(spark, source_dir), "sales")
    schema_rows = quality.schema_results(delivered_sales_schema(spark, source_dir), expected)
    figures = quality.summarise(
        rows, "target_table", loaded_targets(spark, source_dir),
        F.count(F.lit(1)).alias("_rows"),
        F.max("order_date").alias("_newest"),
        *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(SALES_COLUMNS)])
    age_limit = MAX_AGE // dt.timedelta(microseconds=1)
    age = micros_between(instant(FRESH_AS_OF), F.col("_newest"))

    def result(check: str, subject, passed, observed):
        return F.struct(F.lit(check).alias("check_name"), subject.alias("subject"),
                        passed.alias("passed"), observed.alias("observed"))

    results = [result("row_count", F.col("target_table"), F.col("_rows") >= 1,
                      F.concat(F.col("_rows").cast("string"), F.lit(" rows")))]
    results += [result("schema", F.lit(s), F.lit(p), F.lit(f"{o} (declared {e})")) for s, o, e, p in schema_rows]
    results += [result("not_null", F.lit(c), F.col(f"_nulls_{i}") == 0,
                       F.concat(F.col(f"_nulls_{i}").cast("string"), F.lit(" nulls")))
                for i, c in enumerate(SALES_COLUMNS)]
    results.append(result("freshness", F.lit("order_date"), F.coalesce(age <= F.lit(age_limit), F.lit(False)),
                          F.concat(F.lit("newest "), F.coalesce(F.col("_newest").cast("string"), F.lit("none")))))
    return figures.select("target_table", F.inline(F.array(*results)))


CHECK_ROW_COUNT_SQL = CURRENT_SALES_SQL + """
SELECT target_table, 'row_count' AS check_name, target_table AS subject, CAST(count(*) AS VARCHAR) AS observed,
       '>= 1' AS expected, count(*) >= 1 AS passed
FROM current_sales GROUP BY target_table
"""

CHECK_NOT_NULL_SQL = CURRENT_SALES_SQL + """
SELECT target_table, 'not_null' AS check_name, subject, CAST(nulls AS VARCHAR) AS observed, '0' AS expected,
       nulls = 0 AS passed
FROM (
    SELECT target_table, 'order_id' AS subject, count(*) - count(order_id) AS nulls FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'customer_name', count(*) - count(customer_name) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'customer_email', count(*) - count(customer_email) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'customer_city', count(*) - count(customer_city) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'customer_country', count(*) - count(customer_country) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'product_name', count(*) - count(product_name) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'product_category', count(*) - count(product_category) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'amount', count(*) - count(amount) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'order_date', count(*) - count(order_date) FROM current_sales GROUP BY 1
    UNION ALL SELECT target_table, 'order_status', count(*) - count(order_status) FROM current_sales GROUP BY 1
)
"""

# Delivered columns (other than batch_id) against the declared sales columns, by name and type.
CHECK_SCHEMA_SQL = """
WITH observed AS (
    SELECT column_name AS subject,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END AS observed
    FROM (DESCRIBE order_feed) WHERE column_name <> 'batch_id'
), expected AS (
    SELECT column_name AS subject, data_type AS expected FROM column_specs WHERE table_name = 'sales'
)
SELECT 'order_feed' AS target_table, 'schema' AS check_name, coalesce(o.subject, e.subject) AS subject,
       coalesce(o.observed, 'missing') AS observed, coalesce(e.expected, 'extra') AS expected,
       coalesce(o.observed = e.expected, false) AS passed
FROM observed o FULL OUTER JOIN expected e ON o.subject = e.subject
"""

CHECK_DUPLICATES_SQL = CURRENT_SALES_SQL + """
SELECT target_table, 'duplicates' AS check_name, target_table AS subject,
       CAST(sum(copies - 1) AS VARCHAR) AS observed, '0' AS expected, sum(copies - 1) = 0 AS passed
FROM (
    SELECT target_table, count(*) AS copies FROM current_sales
    GROUP BY target_table, order_id, customer_name, customer_email, customer_city, customer_country,
             product_name, product_category, amount, order_date, order_status
) GROUP BY target_table
"""
