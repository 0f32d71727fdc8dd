"""Finding secrets in texts, and telling copied examples from live-looking ones by who owns them.

Credentials belong to one owner. A value that texts of several owners hold is an example that was copied from
a manual. So the values found are counted over the whole corpus by distinct document and owner. This also
makes a wider pattern usable: long opaque values without any label count only where no other owner has them.

Only DataFrame functions are used, so the texts never leave the JVM, and values are passed on as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import written
from tallyhouse.operators.joins import has_at_most, maybe_broadcast
from tallyhouse.sources.raw import read_table

# A value that this many owners have is an example.
EXAMPLE_OWNERS = 3


@dataclass(frozen=True)
class Kind:
    """A pattern whose group ``value`` (0: the whole match) is a secret if it has ``least`` characters."""

    name: str
    pattern: str
    value: int
    least: int


LABELLED = [
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 18),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
]
# Values without a label: capitals, small letters and digits in one long run.
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
                        r"[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = [*LABELLED, OPAQUE]


def _matches(number: int, kind: Kind) -> Column:
    """The matches of ``kind`` in order: their lengths, the length of the text before each, and hashed values."""
    pattern = F.lit(kind.pattern)
    value = (lambda match: F.regexp_extract(match, kind.pattern, kind.value)) if kind.value else (lambda match: match)
    found = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda match: F.struct(
        F.length(match).alias("length"), (F.length(value(match)) >= kind.least).alias("fits"), F.sha2(value(match), 256).alias("value")))
    return F.when(F.col("text").rlike(kind.pattern), F.struct(
        F.lit(number).alias("kind"), found.alias("found"),
        F.transform(F.split("text", kind.pattern, -1), F.length).alias("gaps")))


def _located(scanned: DataFrame) -> DataFrame:
    """``row, document, owner, kind, start, end, value`` of every match that is long enough."""
    matches = (scanned.select("row", "document", "owner", F.explode(F.filter("matches", F.isnotnull)).alias("of"))
               .select("row", "document", "owner", "of.kind", F.posexplode(F.arrays_zip("of.found", "of.gaps")).alias("place", "match"))
               .where("match.found is not null"))
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("match.gaps") + F.col("match.found.length")).over(so_far).cast("int")
    return (matches.withColumn("end", end).where("match.found.fits")
            .select("row", "document", "owner", "kind", (F.col("end") - F.col("match.found.length")).alias("start"), "end",
                    F.col("match.found.value").alias("value")))


def _unlabelled_alone(spans: DataFrame) -> DataFrame:
    """``spans`` without the opaque ones that overlap a labelled one."""
    labelled = F.col("kind") < len(LABELLED)
    by_start = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(labelled, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(labelled, F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return (spans.withColumns({"before": before, "after": after})
            .where(labelled | ((F.coalesce("before", "start") <= F.col("start")) & (F.coalesce("after", "end") >= F.col("end"))))
            .drop("before", "after"))


def copied_examples(spans: DataFrame, owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``value, n_documents, n_owners`` of the values in ``spans`` that at least ``owners`` distinct owners have."""
    # Each step adds up before it shuffles, so a value that is everywhere crowds no task.
    return (spans.select("value", "owner", "document").distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("documents"))
            .groupBy("value").agg(F.sum("documents").alias("n_documents"), F.count("owner").alias("n_owners"))
            .where(F.col("n_owners") >= owners))


def find_secrets(documents: DataFrame, owner: str = "source") -> DataFrame:
    """``doc_id, secrets`` for every row of ``documents`` (``doc_id``, ``text`` and the ``owner`` column).

    ``secrets`` lists ``start``, ``end``, ``kind`` and ``live`` of each secret, by start and then in the order of
    ``KINDS``; places count code points, and the end is exclusive. ``live`` is false for widely copied examples.
    Labelled secrets are always listed, opaque ones only if they are live and overlap no labelled one. Null and
    empty texts have none. Rows without an owner count for no owner; repeated rows are each listed. Other
    columns are ignored.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).alias("owner"), "text")
    scanned = written(texts.select("row", "doc_id", F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), "row")).alias("document"),
                                 "owner", F.array(*[_matches(number, kind) for number, kind in enumerate(KINDS)]).alias("matches")))
    spans = written(_unlabelled_alone(_located(scanned)))
    examples = written(copied_examples(spans))
    kinds = F.array(*[F.lit(kind.name) for kind in KINDS])
    listed = (spans.join(maybe_broadcast(examples, has_at_most(examples)), "value", "left")
              .withColumn("live", F.col("n_owners").isNull())
              .where((F.col("kind") < len(LABELLED)) | F.col("live"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("spans"))
              .select("row", F.transform("spans", lambda span: F.struct(
                  span["start"].alias("start"), span["end"].alias("end"), kinds[span["kind"]].alias("kind"),
                  span["live"].alias("live"))).alias("secrets")))
    return (scanned.select("row", "doc_id").join(listed, "row", "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(listed.schema["secrets"].dataType)).alias("secrets")))


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many labelled secrets of each kind, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, source_dir, "documents"))

    def of_kinds(*kinds: Kind) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin([kind.name for kind in kinds]))

    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind.name}") for kind in LABELLED],
        F.sha2(_joined(of_kinds(*LABELLED)), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
