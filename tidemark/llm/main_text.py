"""Main text of web pages, by comparing each page with the one at the nearest URL.

Pages of a host share menus, notices and other template lines. Each page is paired with its
neighbour in the order of URL paths within the host, passing over copies of the page itself,
all their lines are aligned by a longest common subsequence, and shared lines go. Lines of a
marked article stay even if the neighbour has them too: mirrored and syndicated articles are
content, not template. Of the lines that differ, those in marked adverts, comments and other
surroundings go as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.html_blocks import page_blocks, shared_lines
from tidemark.llm.sizes import broadcast_if_small
from tidemark.operators.components import connected
from tidemark.session import saved

#: Two pages are copies if they share this part of the characters of the longer one.
COPY_SHARE = 0.9
LINES = pa.schema(
    [
        ("id", pa.int64()),
        ("version", pa.int64()),
        ("lines", pa.list_(pa.int64())),
        ("unassigned", pa.list_(pa.int32())),
        ("content", pa.list_(pa.struct([("line", pa.int64()), ("size", pa.int32())]))),
    ]
)


def nearest_pages(pages: DataFrame) -> DataFrame:
    """For (id, host, path), the id of the neighbour in path order within the host.

    Rows are range-partitioned by host and path, so a host of any size is spread over tasks;
    only the first and last row of each partition are compared across partitions. A page
    takes the page before it unless only the one after it is in the same directory or on
    the same host. A page alone on its host has no neighbour.
    """
    order = ["host", "path", "id"]
    placed = pages.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).transform(saved)
    row = F.struct(*order)
    edges = placed.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # One row per partition: their number is the number of shuffle partitions.
    along = W.orderBy("part")
    edges = edges.select("part", F.lag("last").over(along).alias("earlier"), F.lead("first").over(along).alias("later"))
    inside = W.partitionBy("part").orderBy(*order)
    joined = placed.join(F.broadcast(edges), "part").select(
        *order,
        F.coalesce(F.lag(row).over(inside), "earlier").alias("before"),
        F.coalesce(F.lead(row).over(inside), "later").alias("after"),
    )

    def close(other: str) -> Column:
        same_host = F.col(f"{other}.host") == F.col("host")
        folder = lambda path: F.regexp_replace(path, r"[^/]*/?$", "")
        same_folder = folder(F.col(f"{other}.path")) == folder(F.col("path"))
        return F.coalesce(F.when(same_host, F.when(same_folder, 2).otherwise(1)), F.lit(0))

    chosen = F.when(close("after") > close("before"), F.col("after.id")).when(close("before") > 0, F.col("before.id"))
    return joined.select("id", chosen.alias("neighbour")).where("neighbour is not null")


def _are_copies(content: str, others: str) -> Column:
    """True if the sets of lines (line, size) of two pages are largely the same, by characters."""
    size = lambda found: F.aggregate(found, F.lit(0), lambda total, line: total + line["size"])
    longer = F.greatest(size(F.array_distinct(content)), size(F.array_distinct(others)))
    return size(F.array_intersect(content, others)) >= COPY_SHARE * longer


def nearest_other_pages(places: DataFrame, lines: DataFrame) -> DataFrame:
    """For (id, host, path) and (id, content), the id of the nearest page that is no copy.

    Of two neighbours that are copies, the one with the larger id leaves the order until no
    neighbours are copies; it then takes the neighbour of the page that stands for it. A run
    of copies at least halves each time. Pages with nothing but copies on their host have no
    neighbour.
    """
    lines = lines.select("id", "content")
    near = lines.select(F.col("id").alias("neighbour"), F.col("content").alias("near"))
    copies = None
    while True:
        pairs = (
            nearest_pages(places)
            .join(lines, "id")
            .join(near, "neighbour")
            .select("id", "neighbour", _are_copies("content", "near").alias("copy"))
            .transform(saved)
        )
        found = pairs.where("copy").select(F.col("id").alias("a"), F.col("neighbour").alias("b"))
        if found.isEmpty():
            break
        copies = found if copies is None else copies.unionByName(found)
        places = places.join(found.select(F.greatest("a", "b").alias("id")).distinct(), "id", "left_anti").transform(saved)
    pairs = pairs.select("id", "neighbour")
    if copies is None:
        return pairs
    of_copies = connected(copies).where("node <> component").join(places.select(F.col("id").alias("node")), "node", "left_anti")
    return pairs.unionByName(of_copies.join(pairs, F.col("component") == F.col("id")).select(F.col("node").alias("id"), "neighbour"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, version, page) to what a comparison needs: hashes of all lines, the places of those
    that no element assigns, and hash and size of each line outside the marked surroundings."""
    for batch in batches:
        rows = []
        for key, version, page in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            blocks = page_blocks(page)
            lines = [int.from_bytes(hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for _, line in blocks]
            content = [
                {"line": line, "size": len(text)} for line, (place, text) in zip(lines, blocks, strict=True) if place != "surroundings"
            ]
            unassigned = [k for k, (place, _) in enumerate(blocks) if place == "open"]
            rows.append((key, version, lines, unassigned, content))
        columns = zip(*rows, strict=True) if rows else [()] * len(LINES)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, LINES, strict=True)], schema=LINES)


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, version, lines, unassigned, near) to the unassigned lines that the neighbour lacks."""
    for batch in batches:
        found, own = [], []
        for k, (lines, unassigned, near) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)), strict=True)):
            shared = shared_lines(lines, near)
            if unassigned:
                found.append(k)
                own.append([place for place in unassigned if not shared[place]])
        rows = batch.take(pa.array(found, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(own, pa.list_(pa.int32()))], names=["id", "version", "own"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, url, page, own) to (id, url, text)."""
    for batch in batches:
        texts = []
        for page, own in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
            blocks = page_blocks(page.as_py())
            if own is None:
                # Nothing to compare with: the marked article, or else all that could be one.
                wanted = "article" if any(place == "article" for place, _ in blocks) else "open"
                texts.append("\n".join(line for place, line in blocks if place == wanted))
            else:
                own = set(own)
                texts.append("\n".join(line for k, (place, line) in enumerate(blocks) if place == "article" or k in own))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["id", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: its id, url, text and n_chars.

    text has the blocks of the marked article and those blocks outside menus, notices, adverts,
    forms and comments that the nearest page of the host with other text does not share, one
    per line. Without such a neighbour it is the marked article or, if none is marked, all of
    these blocks. Pages without such text, and null pages, have an empty one.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).alias("url"), F.col(page).alias("page"))
    rows = rows.withColumn("version", F.xxhash64("page"))
    parsed = rows.select("id", "version", "page").mapInArrow(
        _compared, "id long, version long, lines array<long>, unassigned array<int>, content array<struct<line: long, size: int>>"
    )
    lines = parsed.where("id is not null and size(content) > 0").dropDuplicates(["id"]).transform(saved)
    plain = F.regexp_replace("url", r"[?#].*$", "")
    places = rows.select("id", "url").join(lines.select("id"), "id", "left_semi").select(
        F.lower(F.regexp_extract(plain, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/]*)", 1)).alias("host"),
        F.regexp_replace(plain, r"^(?:[a-zA-Z][\w+.-]*:)?//[^/]*", "").alias("path"),
        "id",
    ).fillna("").distinct()
    pairs = nearest_other_pages(places, lines).dropDuplicates(["id"])
    near = lines.select(F.col("id").alias("neighbour"), F.col("lines").alias("near"), F.col("content").alias("near_content"))
    own = (
        lines.join(pairs, "id")
        .join(near, "neighbour")
        .where(~_are_copies("content", "near_content"))
        .select("id", "version", "lines", "unassigned", "near")
        .mapInArrow(_differences, "id long, version long, own array<int>")
        .transform(saved)
    )
    return (
        rows.join(broadcast_if_small(own, 1000), ["id", "version"], "left")
        .select("id", "url", "page", "own")
        .mapInArrow(_texts, "id long, url string, text string")
        .select(F.col("id").alias(id_col), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
