"""The vectors with the highest inner products, exactly.

Vectors are compared in groups of bounded size, the longest first. They are rotated to the axes of the
singular value decomposition of all vectors, so the first few components carry most of a product. The
partial product over these, plus the lengths of the two rests multiplied, bounds the whole product
(Cauchy-Schwarz); only pairs whose bound reaches the lowest product still in the running are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import saved
from tallyhouse.sources.raw import read_table

K = 10
SCALE = 1024
QUERY_STEP = 100
# About how many queries and vectors meet in one task.
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 1000, 20_000
_STEP = 1024


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The products of all pairs of components, added up over the vectors of a partition."""
    total = None
    for batch in batches:
        if len(batch):
            rows = np.stack(batch["parts"]).astype(float)
            total = rows.T @ rows + (0 if total is None else total)
    if total is not None:
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """The right singular vectors of all vectors, the strongest first; ``size`` squared numbers reach the driver."""
    cells = vectors.select("parts").mapInPandas(_spread, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(size * size)
    for cell, value in cells:
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest products of each query with vectors of other ids; ties go to the smaller id."""
    head = max(1, len(axes) // 3)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    turned_queries, turned = queries @ axes, vectors @ axes
    rest_queries = np.linalg.norm(turned_queries[:, head:], axis=1)
    rest = np.linalg.norm(turned[:, head:], axis=1)
    query_lengths = np.linalg.norm(turned_queries, axis=1)
    # Products of whole numbers are exact in floating point below 2**53.
    exact = np.float64 if query_lengths.max(initial=0) * lengths.max(initial=0) < 2**52 else np.int64
    whole_queries, whole = queries.astype(exact), vectors.astype(exact)

    best = pd.DataFrame({"query": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
    least = np.full(len(queries), -np.inf)
    for start in range(0, len(vectors), _STEP):
        if (query_lengths * lengths[start] * (1 + 1e-9) + 1 < least).all():
            break
        step = slice(start, start + _STEP)
        bounds = turned_queries[:, :head] @ turned[step, :head].T + np.outer(rest_queries, rest[step])
        bounds += 1e-9 * np.outer(query_lengths, lengths[step]) + 1e-3
        query, place = np.nonzero((bounds >= least[:, None]) & (query_ids[:, None] != ids[None, step]))
        if len(query) > bounds.size // 10:
            scores = (whole_queries @ whole[step].T)[query, place]
        else:
            scores = np.einsum("ij,ij->i", whole_queries[query], whole[step][place])
        near = scores >= least[query]
        found = pd.DataFrame({"query": query[near], "vec_id": ids[step][place[near]], "score": scores[near].astype(np.int64)})
        best = pd.concat((best, found)).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        rank = best.groupby("query").cumcount()
        best = best[rank < k]
        full = best[rank[rank < k] == k - 1]
        least[full["query"].to_numpy()] = full["score"].to_numpy()
    return best.assign(query_id=query_ids[best["query"].to_numpy()])[["query_id", "vec_id", "score"]]


def top_products(embeddings: DataFrame, query_step: int = QUERY_STEP, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score`` for each row whose ``vec_id`` is divisible by ``query_step``.

    Components become ``floor(1024 * x)``, and scores are inner products of these, exact below 2**63. Rows
    with a null id, a null vector, or a null or non-finite component take no part. Shorter vectors are
    compared as if zeros followed. A query's own id is no candidate.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    valid = embeddings.select("vec_id", "embedding").where("vec_id is not null and " + finite)
    whole = saved(valid.select(F.col("vec_id").cast("long").alias("vec_id"),
                               F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("parts")))
    count, size = whole.agg(F.count("*"), F.max(F.size("parts"))).first()
    size = max(size or 1, 1)
    vectors = whole.withColumn("parts", F.concat("parts", F.expr(f"array_repeat(0L, {size} - size(parts))")))
    is_query = F.col("vec_id") % query_step == 0
    blocks = -(-vectors.where(is_query).count() // QUERIES_AT_ONCE) or 1
    stripes = -(-count // VECTORS_AT_ONCE) or 1
    axes = _rotation(vectors, size)

    def part(salt: int, parts: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")

    queries = (vectors.where(is_query).withColumn("block", part(1, blocks))
               .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1)))))
    candidates = (vectors.withColumn("stripe", part(2, stripes))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def compare(some_queries: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if not len(some_queries) or not len(some):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_products(np.stack(some_queries["parts"]), some_queries["vec_id"].to_numpy(),
                             np.stack(some["parts"]), some["vec_id"].to_numpy(), axes, k)

    found = (queries.groupBy("block", "stripe").cogroup(candidates.groupBy("block", "stripe"))
             .applyInPandas(compare, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest inner products of every hundredth embedding with all others."""
    return top_products(read_table(spark, source_dir, "embeddings"))
