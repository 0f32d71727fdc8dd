"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longer texts are left out of samples (never out of what the models are applied to).
SAMPLE_MAX_CHARS = 100_000


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's digits modulo ``divisor``: the fold of a document, for holding some out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def sample_per_label(labelled: DataFrame, documents: DataFrame, size: int) -> list:
    """Up to ``size`` rows ``(label, text)`` for each label, drawn by a hash of the id.

    ``labelled`` has ``doc_id`` and ``label``; only ids pass the shuffle that draws them.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    drawn = (labelled.where("doc_id is not null and label is not null")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).select("doc_id", "label"))
    return (documents.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_MAX_CHARS))
            .join(F.broadcast(drawn), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id")
            .select("label", "text").collect())
