"""Find credentials in texts and tell live ones from widely copied examples.

Candidates come from patterns; how many owners and repositories in the whole corpus hold
the same value decides whether it looks like somebody's own credential or like an example
that everybody copies. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import saved

#: kind, pattern, group that holds the value, least length of that group; in reporting order.
BASE_KINDS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long mixed strings that no base pattern names; reported only if one owner alone has them.
OPAQUE_KIND = ("opaque", r"[A-Za-z0-9+/_-]{32,}", 0, 32)
MIXED = r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
#: Places where a string changes between small letters, capitals and digits. Random strings do so
#: at more than half of all characters, words and paths at less than a quarter.
CHANGES = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"


def _matches(text: Column, number: int, kind: tuple[str, str, int, int]) -> Column:
    """Array of (kind, i, gap, found) for all leftmost matches: gap characters lie between
    the end of the match before and the start of this one."""
    _, pattern, _, _ = kind
    both = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
    )

    def entries(both: Column) -> Column:
        return F.transform(
            both["found"],
            lambda value, i: F.struct(
                F.lit(number).alias("kind"), i.alias("i"), F.get(both["gaps"], i).alias("gap"), value.alias("found")
            ),
        )

    # As the argument of a lambda both arrays are made once, not once per match.
    rows = F.get(F.transform(F.array(both), entries), 0)
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,found:string>>"))


def find_credentials(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
) -> DataFrame:
    """One row per document row with its credential spans.

    Spans are kind:start:end in characters, end exclusive, ordered by start and then kind,
    joined by commas. base_spans has the pattern kinds; spans adds long random strings, not
    paths of words, that overlap none of them and occur with a single owner. n_live counts spans whose value a
    single owner has, n_example those of at least example_owners owners, each over the
    whole corpus. n_repositories is the largest number of repositories that share one of
    the document's values. Null texts count as empty; a null owner is one more owner.
    """
    kinds = (*BASE_KINDS, OPAQUE_KIND)
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[_matches(F.coalesce(F.col(text), F.lit("")), n, kind) for n, kind in enumerate(kinds)]).alias("matches"),
    ).transform(saved)

    so_far = W.partitionBy("row", "kind").orderBy("i").rowsBetween(W.unboundedPreceding, W.currentRow)
    value = F.col("found")
    for n, (_, pattern, group, _) in enumerate(kinds):
        if group:
            value = F.when(F.col("kind") == n, F.regexp_extract("found", pattern, group)).otherwise(value)
    least = F.element_at(F.array(*[F.lit(kind[3]) for kind in kinds]), F.col("kind") + 1)
    opaque = F.col("kind") == len(BASE_KINDS)
    random = F.col("value").rlike(MIXED) & (4 * F.regexp_count("value", F.lit(CHANGES)) >= F.length("value"))
    spans = (
        rows.where(F.size("matches") > 0)
        .select("row", "repository", "owner", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.length("found")).over(so_far))
        .withColumn("start", F.col("end") - F.length("found"))
        .withColumn("value", value)
        .where((F.length("value") >= least) & (~opaque | random))
    )
    # An opaque string is new only where no base span overlaps it.
    by_start = W.partitionBy("row").orderBy("start", "kind")
    base_end = F.max(F.when(~opaque, F.col("end"))).over(by_start.rowsBetween(W.unboundedPreceding, W.currentRow))
    base_start = F.min(F.when(~opaque, F.col("start"))).over(by_start.rowsBetween(W.currentRow, W.unboundedFollowing))
    spans = (
        spans.withColumn("overlaps", F.coalesce(base_end > F.col("start"), F.lit(False)) | F.coalesce(base_start < F.col("end"), F.lit(False)))
        .where(~opaque | ~F.col("overlaps"))
        .select("row", "repository", "owner", "kind", "start", "end", F.sha2("value", 256).alias("hash"))
        .transform(saved)
    )
    # Distinct pairs first, so that a value copied everywhere is small before it is counted.
    owners = spans.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("owners"))
    repositories = spans.select("hash", "repository").distinct().groupBy("hash").agg(F.count("*").alias("repositories"))
    rated = spans.join(owners.join(repositories, "hash"), "hash").where(~opaque | (F.col("owners") == 1))

    names = F.array(*[F.lit(kind[0]) for kind in kinds])
    label = F.concat_ws(":", F.element_at(names, F.col("kind") + 1), "start", "end")
    entry = F.struct("start", "kind", label.alias("label"))
    joined = lambda entries: F.concat_ws(",", F.transform(F.array_sort(entries), lambda e: e["label"]))
    per_row = rated.groupBy("row").agg(
        *[F.count_if(F.col("kind") == n).alias(f"n_{kind[0]}") for n, kind in enumerate(kinds)],
        joined(F.collect_list(F.when(~opaque, entry))).alias("base_spans"),
        joined(F.collect_list(entry)).alias("spans"),
        F.count_if(F.col("owners") == 1).alias("n_live"),
        F.count_if(F.col("owners") >= example_owners).alias("n_example"),
        F.max("repositories").alias("n_repositories"),
    )
    counts = [c for c in per_row.columns if c.startswith("n_")]
    return (
        rows.select("row", F.col("id").alias(id_col))
        .join(per_row, "row", "left")
        .drop("row")
        .fillna(0, counts)
        .fillna("", ["base_spans", "spans"])
    )


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts per kind, a digest of the base spans, all spans."""
    found = find_credentials(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
        "n_opaque",
        "n_live",
        "n_example",
        "n_repositories",
    )
