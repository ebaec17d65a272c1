"""Group the spelling variants of a corpus: words one edit apart, led by the most frequent one.

Two words that differ by one inserted, deleted or replaced letter agree on everything to the
left and to the right of it. So words are dealt into groups that share a head or a tail, and
a group that is still large is divided by a longer common part until it is small. Each group
is a sorted list that is scanned once per word: rows of the edit matrix, three cells wide, are
kept for the prefix that neighbours in the list share, and a prefix that already needs more
than one edit rules out all words that begin with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved

HELD_WORDS = 1 << 18
GROUP_WORDS = 64

#: Costs of a prefix that equals the query's: of one letter less, as many and one more.
_SAME = (1, 0, 1)


def word_counts(documents: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least `min_length` letters and how often they occur: (word, n).

    Words are runs of the letters A-Z and of the Latin-1 range from U+00C0 on, with only A-Z
    lower-cased. Whole texts count; null and empty texts have no words.
    """
    # Every such letter is one byte in Latin-1, where lower() changes A-Z alone.
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def partial(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(letters.findall((value.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > HELD_WORDS:
                    yield partial(counts)
                    counts = Counter()
        yield partial(counts)

    found = documents.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _common(a: str, b: str) -> int:
    """Length of the common prefix."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    return next(k for k in range(most) if a[k] != b[k])


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions (i, j), i < j, of the words in a sorted list that are exactly one edit apart."""
    shared = [0, *map(_common, words, words[1:])]
    for i, query in enumerate(words):
        size = len(query)
        # rows[d] is the row after d letters of the current word; known rows are reused.
        rows = [_SAME] * (size + 2)
        known, dead = size, size + 2
        for j in range(i + 1, len(words)):
            depth = shared[j]
            if depth >= dead:
                continue
            word = words[j]
            depth = min(depth, known)
            less, same, more = rows[depth]
            dead = size + 2
            for at in range(depth, len(word)):
                letter = word[at]
                # The cells stand for the query's first `at`, `at + 1` and `at + 2` letters.
                less = min(same + 1, less + (at < 1 or at > size or letter != query[at - 1]))
                same = min(same + (at >= size or letter != query[at]), more + 1, less + 1)
                more = min(more + (at + 1 >= size or letter != query[at + 1]), same + 1)
                if less > 1 and same > 1 and more > 1:
                    dead = at + 1
                    known = at
                    break
                rows[at + 1] = less, same, more
            else:
                known = len(word)
                difference = size - known
                if -1 <= difference <= 1 and (less, same, more)[difference + 1] == 1:
                    yield i, j


def _dealt(words: DataFrame) -> DataFrame:
    """Deal words into groups (key): for every pair one edit apart at least one group has both.

    A pair is looked for among words of `longest` letters and one less. If its edit lies in
    letters first..last of the longer word, both share what is left and right of that range.
    Ranges begin as the two halves of a word. Those of large groups are halved again, which
    ends at single letters, where a group has one word per letter at most.
    """
    middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
    halves = F.explode(F.array(F.struct("first", middle.alias("last")), F.struct(middle.alias("first"), "last"))).alias("range")

    def keyed(rows: DataFrame) -> DataFrame:
        after = F.col("longest") - F.col("last")
        parts = F.expr("substring(word, 1, first)"), F.expr("right(word, longest - last)")
        return rows.select(
            "word", "n", "longest", "first", "last", F.xxhash64("longest", "first", "last", *parts).alias("key"), (after > F.col("first")).alias("backwards")
        )

    size = F.length("word")
    whole = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest"), F.lit(0).alias("first")).withColumn("last", F.col("longest"))
    rows = whole.select("word", "n", "longest", halves).select("word", "n", "longest", "range.*").transform(keyed)
    found = None
    while True:
        sizes = rows.groupBy("key").agg(F.count("*").alias("members"), F.max(F.col("last") - F.col("first")).alias("width")).where("members > 1")
        sized = rows.join(sizes, "key").transform(saved)
        large = (F.col("members") > GROUP_WORDS) & (F.col("width") > 1)
        small = sized.where(~large).select("key", "longest", "backwards", "word", "n")
        found = small if found is None else found.unionByName(small)
        if sized.where(large).isEmpty():
            return found
        rows = sized.where(large).select("word", "n", "longest", halves).select("word", "n", "longest", "range.*").transform(keyed)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart, in both directions, from rows sorted by key and spelling."""
    held: list = [None, [], [], 0, False]

    def pairs(found: list) -> None:
        _, words, counts, longest, backwards = held
        for i, j in near_pairs(words):
            if max(len(words[i]), len(words[j])) == longest:
                a, b = (words[i][::-1], words[j][::-1]) if backwards else (words[i], words[j])
                found += [(a, b, counts[j]), (b, a, counts[i])]

    def table(found: list) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else ((), (), ())
        kinds = pa.string(), pa.string(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "near", "near_n"])

    for batch in batches:
        found: list = []
        keys = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        longest, backwards, spelled, counts = (batch.column(k).to_pylist() for k in range(1, 5))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            if keys[a] != held[0]:
                pairs(found)
                held = [keys[a], [], [], longest[a], backwards[a]]
            held[1] += spelled[a:b]
            held[2] += counts[a:b]
        yield table(found)
    found = []
    pairs(found)
    yield table(found)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: (word, root).

    A form is at least twice as frequent as its word, so chains are short, and each pass
    doubles the way that is known.
    """
    ways = forms.select("word", F.col("form").alias("root")).transform(saved)
    while True:
        further = ways.select(F.col("word").alias("via"), F.col("root").alias("next"))
        longer = ways.join(further, F.col("root") == F.col("via"), "left").transform(saved)
        ways = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return ways


def variants(words: DataFrame) -> DataFrame:
    """One row per word of (word, n): word, form, root, n, n_near and form_n.

    n_near counts the words exactly one inserted, deleted or replaced letter away. form is
    the most frequent of them, the first in code point order among equals, if it occurs at
    least twice as often as the word; form_n is its count. root is where forms lead in the
    end, the word itself if it has none. Words must be distinct and not null.
    """
    words = words.select("word", "n").transform(saved)
    spelled = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("spelled")
    lists = _dealt(words).select("key", "longest", "backwards", spelled, "n").repartition("key").sortWithinPartitions("key", "spelled")
    pairs = lists.mapInArrow(_search, "word string, near string, near_n long")
    # A pair can be found in several groups.
    nearest = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = pairs.repartition("word").distinct().groupBy("word").agg(F.count("*").alias("n_near"), nearest)
    best_n = -F.col("best.rank")
    leads = best_n >= 2 * F.col("n")
    named = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, best_n).alias("form_n")
    ).transform(saved)
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
