"""Reproducible mock sales and stand-in missing values.

Every generated value is a seeded draw of ``(seed, column, order_id)``
(``tallyhouse.functions.draws``), so rows are the same at any partition count and rows of one
id never depend on other rows. The ids come from ``spark.range``; nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.draws import DRAW_RANGE, draw, pick, uniform_int
from tallyhouse.functions.times import utc_midnight_after
from tallyhouse.sources.schemas import SALES_SCHEMA

# Product categories and their price bands in currency units, both ends included.
CATEGORY_BANDS = {
    "Electronics": (50, 2000),
    "Clothing": (20, 200),
    "Books": (10, 50),
    "Home": (30, 500),
    "Sports": (15, 300),
}
STATUSES = ["pending", "completed", "cancelled", "refunded"]
FIRST_DAY = dt.date(2025, 1, 1)
DAYS = 366  # 2025-01-01 to 2026-01-01, both included

# Invented name parts, places and product words for mock buyers and products.
FIRST_NAMES = ["Anna", "Piotr", "Maria", "Tomasz", "Ewa", "Jakub", "Zofia", "Marek", "Ola", "Adam",
               "Nina", "Igor", "Lena", "Olaf", "Kinga", "Borys"]
LAST_NAMES = ["Kowal", "Nowicki", "Lis", "Wrona", "Sowa", "Baran", "Dudek", "Zając", "Wilk", "Kruk",
              "Sikora", "Mazur", "Kos", "Czajka"]
MAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.com"]
CITIES = ["Lipowo", "Brzozów Mały", "Dębina", "Olszanka", "Jaworzyn", "Wierzbno", "Sosnowa Wola",
          "Grabówek", "Klonowice", "Modrzew"]
COUNTRIES = ["Poland", "Germany", "Czechia", "Slovakia", "Lithuania", "Austria", "France", "Spain",
             "Italy", "Netherlands", "Sweden", "Norway"]
PRODUCT_WORDS = ["Smart", "Compact", "Classic", "Portable", "Premium", "Eco", "Rapid", "Silent"]
PRODUCT_NOUNS = ["Lamp", "Kettle", "Backpack", "Novel", "Jacket", "Speaker", "Racket", "Blender",
                 "Notebook", "Headphones", "Sneakers", "Tent"]

_INT_MAX = (1 << 31) - 1


def generate_sales(spark: SparkSession, n: int = 1000, seed: int = 42, first_id: int = 1,
                   schema: T.StructType = SALES_SCHEMA, partitions: int | None = None) -> DataFrame:
    """``n`` mock sales rows with ids ``first_id`` to ``first_id + n - 1``, in ``schema``'s column order.

    Amounts are uniform in cents within the row's category band; dates are midnight UTC of one of
    366 days from 2025-01-01. An id range beyond the int range is an error.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if first_id < -(1 << 31) or first_id + n - 1 > _INT_MAX:
        raise ValueError(f"ids {first_id}..{first_id + n - 1} do not fit in an int")
    parts = partitions or max(1, min(n // 1_000_000 + 1, 10_000))
    key = F.col("id")
    category = pick(seed, "product_category", key, list(CATEGORY_BANDS))
    cents = None
    for name, (low, high) in CATEGORY_BANDS.items():
        band = uniform_int(seed, "amount", key, low * 100, high * 100)
        cents = F.when(category == name, band) if cents is None else cents.when(category == name, band)
    columns = {
        "order_id": key.cast("int"),
        "customer_name": F.concat_ws(" ", pick(seed, "customer_name:first", key, FIRST_NAMES),
                                     pick(seed, "customer_name:last", key, LAST_NAMES)),
        "customer_email": F.concat(F.lower(pick(seed, "customer_email:first", key, FIRST_NAMES)), F.lit("."),
                                   uniform_int(seed, "customer_email:number", key, 1, 9999).cast("string"),
                                   F.lit("@"), pick(seed, "customer_email:domain", key, MAIL_DOMAINS)),
        "customer_city": pick(seed, "customer_city", key, CITIES),
        "customer_country": pick(seed, "customer_country", key, COUNTRIES),
        "product_name": F.concat_ws(" ", pick(seed, "product_name:word", key, PRODUCT_WORDS),
                                    pick(seed, "product_name:noun", key, PRODUCT_NOUNS)),
        "product_category": category,
        "amount": (cents / 100).cast("double"),
        "order_date": utc_midnight_after(FIRST_DAY, F.pmod(draw(seed, "order_date", key), F.lit(DAYS))),
        "order_status": pick(seed, "order_status", key, STATUSES),
    }
    missing = [f.name for f in schema.fields if f.name not in columns]
    if missing:
        raise ValueError(f"the generator has no values for {missing}")
    ids = spark.range(first_id, first_id + n, numPartitions=parts)
    return ids.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def inject_nulls(df: DataFrame, key: str, columns: list[str], probability: float = 0.1, seed: int = 42) -> DataFrame:
    """Null each value of ``columns`` independently with ``probability``.

    Whether a value is nulled depends only on the seed, the column and the row's ``key``, so the
    output is the same at any partitioning; the key column itself is never nulled.
    """
    if not 0 <= probability <= 1:
        raise ValueError("probability must lie in [0, 1]")
    threshold = int(round(probability * DRAW_RANGE))
    replaced = {c: F.when(draw(seed, f"null:{c}", F.col(key)) >= F.lit(threshold), F.col(c)) for c in columns}
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])


def generate_null_sales(spark: SparkSession, n: int = 1000, seed: int = 42, probability: float = 0.1,
                        schema: T.StructType = SALES_SCHEMA) -> DataFrame:
    """Generated sales in which every value but ``order_id`` is nulled with ``probability``."""
    rows = generate_sales(spark, n, seed, 1, schema)
    return inject_nulls(rows, "order_id", [c for c in rows.columns if c != "order_id"], probability, seed)
