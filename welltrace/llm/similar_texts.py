"""Find groups of texts that share most of their word shingles.

Two texts are linked when the Jaccard coefficient of their sets of five-word
shingles reaches a bound. The search is exact:

* Texts with equal sets become one. Each set is ordered from rare to frequent
  shingles. Two linked sets share one of their first shingles, so only sets
  that do are candidates. Passages that many texts share come last in that order and make
  none.
* The shingles of a set are hashed into groups and the counts per group taken
  as a point. The overlap of two sets is at most the sum of the smaller counts.
  Points are packed into R-trees, whose nodes bound whole branches that way.
* Surviving pairs are verified by their full sets.

First each candidate is compared with the most central set it shares a shingle
with. That joins nearly all texts of a large group of near copies by one
comparison each. Then only sets of different components are searched for further
links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .fingerprints import shingle_hashes
from .frames import add_text_columns, look_up, stored
from .words import SPACED, mix, read_words

#: Groups that the shingles of a set are hashed into.
GROUPS = 32
#: One text in so many is read to tell frequent shingles, of which at most so many are kept. Both only affect speed.
SAMPLED, FREQUENT = 10, 1_000_000
#: Sets of one candidate group that share an R-tree, or are looked up together.
TREE_ROWS = 4_000
#: Candidate groups up to this size are one leaf, so their pairs are bounded without a tree.
LEAF_ROWS = 32


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first row, number of rows, hashes of their sets, where each begins and the end)."""
    for first, last, words in read_words(texts, SPACED):
        rows, hashes = shingle_hashes(words, n)
        yield first, last - first, hashes, np.searchsorted(rows, np.arange(last - first + 1))


def _keys(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for each set, whatever the order of its shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _frequent_shingles(docs: DataFrame, text_col: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found several times in a sample, ascending, and the binary order of their counts."""
    def make():
        def read(texts: pa.Array) -> list[pa.Array]:
            lists = [hashes[a:b].view(np.int64) for _, _, hashes, at in _sets(texts, n) for a, b in zip(at[:-1], at[1:])]
            return [pa.array(lists, pa.list_(pa.int64()))]

        return read

    sampled = docs.select(text_col).where(F.pmod(F.xxhash64(text_col), F.lit(SAMPLED)) == 0).distinct()
    counts = (add_text_columns(sampled, text_col, make, "shingles array<bigint>", keep=[])
              .select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1"))
    found = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).toPandas()
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.log2(found["count"].to_numpy(float))[order].astype(np.int64) + 1


def _read_sets(docs: DataFrame, text_col: str, n: int, percent: int) -> DataFrame:
    """``docs`` with the size of each set, its key, its first shingles and its counts per group."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs, text_col, n))

    def make():
        common, order = frequent.value

        def read(texts: pa.Array) -> list[pa.Array]:
            sizes, keys, firsts, points = [], [], [], []
            for _, rows, hashes, at in _sets(texts, n):
                size = np.diff(at)
                sizes.append(size)
                keys.append(_keys(hashes, at))
                rank = np.zeros(len(hashes), np.int64)
                if len(common):
                    place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    rank = np.where(common[place] == hashes, order[place], 0)
                row = np.repeat(np.arange(rows), size)
                counts = np.bincount(row * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64), minlength=rows * GROUPS).astype("<u4").tobytes()
                points += [counts[k : k + 4 * GROUPS] for k in range(0, len(counts), 4 * GROUPS)]
                by_rank = np.lexsort((hashes, rank, row))
                first = size - -(-percent * size // 100) + 1
                kept = by_rank[np.arange(len(hashes)) - at[row] < first[row]]
                ends = np.concatenate([[0], np.cumsum(np.where(size > 0, first, 0))])
                firsts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[kept].view(np.int64))))
            return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys)), pa.concat_arrays(firsts), pa.array(points, pa.binary())]

        return read

    return add_text_columns(docs, text_col, make, "set_size bigint, set_key bigint, first_shingles array<bigint>, counts binary",
                            keep=[c for c in docs.columns if c != text_col])


def _enough(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes a and b with that overlap reach the bound."""
    return (100 + percent) * overlap >= percent * (a + b)


def _full_sets(docs: DataFrame, text_col: str, id_col: str, wanted: DataFrame, n: int) -> DataFrame:
    """(set_key, shingles) of the wanted (id, set_key).

    Only texts that a bit table of ids lets through are read, so a few more sets may come with them.
    """
    spark = docs.sparkSession
    bits = 1 << int(np.clip(np.ceil(np.log2(16 * wanted.count() + 1024)), 16, 27))
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = (wanted.select(place.alias("at")).groupBy(F.floor(F.col("at") / 32).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(at % 32)))").alias("bits")).toPandas())
    table = np.zeros(bits // 32, np.uint32)
    table[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    known = spark.sparkContext.broadcast(table)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy(zero_copy_only=False)
            chosen = batch.column(1).filter(pa.array((known.value[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1))
            for _, _, hashes, ends in _sets(chosen, n):
                sets = [hashes[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(_keys(hashes, ends)), pa.array(sets, pa.binary())], names=["set_key", "shingles"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    read = texts.select(place.alias("at"), "text").mapInArrow(sift, "set_key bigint, shingles binary")
    return read.repartition("set_key").dropDuplicates(["set_key"])


def _verify(pairs: DataFrame, reps: DataFrame, docs: DataFrame, text_col: str, id_col: str, percent: int, n: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the bound."""
    pairs = stored(pairs, "pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    # Both joins below read one shuffle of the sets, which is dealt by their key already.
    sets = _full_sets(docs, text_col, id_col, members.join(reps.select("set_key", "id"), "set_key"), n)
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                overlap = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                linked.append((100 + percent) * overlap >= percent * (len(x) + len(y)))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a bigint, b bigint")


class RTree:
    """Points packed into a tree; each node has the highest count per group and the smallest size below it."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None, leaf: int = 16):
        self.rows = np.arange(len(points)) if rows is None else rows
        below = points[self.rows]
        self.top, self.least = below.max(0), below.sum(1).min()
        self.parts = []
        if len(self.rows) > leaf:
            widest = int(np.argmax(below.max(0) - below.min(0)))
            order = self.rows[np.argsort(below[:, widest], kind="stable")]
            half = len(order) // 2
            self.parts = [RTree(points, order[:half], leaf), RTree(points, order[half:], leaf)]

    def search(self, points: np.ndarray, queries: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Queries that may reach the bound with something in a leaf, and the rows of that leaf."""
        bound = np.minimum(points[queries], self.top).sum(1)
        queries = queries[(100 + percent) * bound >= percent * (points[queries].sum(1) + self.least)]
        if len(queries) and self.parts:
            for part in self.parts:
                yield from part.search(points, queries, percent)
        elif len(queries):
            yield queries, self.rows


def _near_points(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of a candidate group that lie in different components and that the counts allow."""
    points = np.stack([np.frombuffer(c, "<u4") for c in group["counts"]]).astype(np.int64)
    keys, roots, asks = group["set_key"].to_numpy(), group["root"].to_numpy(), group["asks"].to_numpy()
    room = group["set_size"].to_numpy() - group["place"].to_numpy()
    sizes, found = points.sum(1), []
    indexed = np.flatnonzero(group["indexed"].to_numpy())
    if len(indexed):
        for queries, rows in RTree(points, indexed).search(points, np.flatnonzero(asks), percent):
            bound = np.minimum(points[queries][:, None], points[rows][None]).sum(2)
            bound = np.minimum(bound, np.minimum(room[queries][:, None], room[rows][None]))
            fits = (100 + percent) * bound >= percent * (sizes[queries][:, None] + sizes[rows][None])
            q, r = np.nonzero(fits & (roots[queries][:, None] != roots[rows][None]))
            found.append(np.stack([keys[queries[q]], keys[rows[r]]], 1))
    pairs = np.sort(np.concatenate(found), axis=1) if found else np.zeros((0, 2), np.int64)
    return pd.DataFrame(np.unique(pairs, axis=0), columns=["a", "b"])


def group_similar_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", percent: int = 80, n: int = 5) -> DataFrame:
    """``docs`` without the text, with ``n_shingles`` and ``component_id``.

    Texts are linked when ``percent`` % of the shingles of both are common to
    both; ``component_id`` is the lowest id that links lead to, itself
    included. Words are runs of anything but ASCII white space, A-Z counting
    as a-z. A text of fewer than ``n`` words has them all as its one shingle.
    Texts without words, and null texts, are linked with nothing. Equal rows
    stay separate rows. Null ids count only where a component has no other.
    Input columns with the names of the new ones are replaced.
    """
    carried = [f"`{c}`" for c in docs.columns if c not in (text_col, "n_shingles", "component_id")]
    docs = docs.select(F.struct(*carried).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows, named = _components(docs, "text", "id", percent, n)
    return look_up(rows, named, "set_key", "component_id", "held").select(
        "row.*", F.col("set_size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_similar_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", percent: int = 80, n: int = 5) -> DataFrame:
    """``docs`` with one row of each component of ``group_similar_texts``: one with its lowest id, or any if all ids are null.

    That holds for repeated ids and repeated rows too. Texts without words all stay.
    """
    names = [f"`{c}`" for c in docs.columns]
    # Rows with the same mark are equal in all columns.
    marked = docs.withColumn("row mark", F.xxhash64(*names, *[F.col(c).isNull() for c in names]))
    rows, named = _components(marked.select(id_col, "row mark", text_col), text_col, id_col, percent, n)
    members = (rows.join(named, "set_key").groupBy("root", "row mark")
               .agg(F.first(id_col).alias("id"), F.count("*").alias("times")))
    kept = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row mark"))["row mark"].alias("kept mark"))
    repeated = F.col("row mark") == F.col("kept mark")
    copies = stored(members.join(kept, "root").where(~repeated | (F.col("times") > 1)).select("row mark", repeated.alias("repeated")), "copies")
    others = marked.join(copies, "row mark", "left_anti")
    once = marked.join(copies.where("repeated"), "row mark", "left_semi").dropDuplicates(["row mark"])
    return others.unionByName(once).select(*names)


def _components(docs: DataFrame, text_col: str, id_col: str, percent: int, n: int) -> tuple[DataFrame, DataFrame]:
    """The rows with size and key of their sets (null without words), and (set_key, root, held, component_id) of each set."""
    rows = stored(_read_sets(docs, text_col, n, percent).withColumn("row no", F.monotonically_increasing_id()), "sets")
    some = rows.where("set_size > 0")
    reps = stored(some.groupBy("set_key").agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "row no")).alias("rep"), F.first("set_size").alias("set_size"),
                                           F.count("*").alias("held")).select("set_key", "set_size", "held", "rep.id", "rep.`row no`"), "distinct-sets")

    # One row for each shingle among the first of a set, if a set of similar size has it there too.
    firsts = some.join(reps.select("row no"), "row no").select("set_key", "set_size", F.posexplode("first_shingles").alias("place", "shingle"))
    by_size = Window.partitionBy("shingle").orderBy("set_size", "set_key")
    size, smaller, larger = F.col("set_size"), F.lag("set_size").over(by_size), F.lead("set_size").over(by_size)
    shared = stored(firsts.withColumns({"near smaller": 100 * smaller >= percent * size, "near larger": _enough(size - F.col("place"), size, larger, percent)})
                    .where("`near smaller` OR `near larger`").drop("near smaller", "near larger"), "candidates")
    points = some.join(reps.select("row no"), "row no").select("set_key", "counts")

    def verified(pairs: DataFrame) -> DataFrame:
        return stored(_verify(pairs, reps, docs, text_col, id_col, percent, n), "links")

    centre = shared.groupBy("shingle").agg(F.min(F.struct("place", "set_key", "set_size")).alias("centre"))
    room = F.least(F.col("set_size") - F.col("place"), F.col("centre.set_size") - F.col("centre.place"))
    near = shared.join(centre, "shingle").where(_enough(room, F.col("set_size"), F.col("centre.set_size"), percent))
    pairs = near.select(F.least("set_key", "centre.set_key").alias("a"), F.greatest("set_key", "centre.set_key").alias("b")).where("a <> b").distinct()
    links = verified(_bounded(pairs, points, percent))
    roots = connected_components(links)

    more = verified(_further_pairs(shared, points, roots, percent))
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    root = F.coalesce("root", "set_key")
    lowest = reps.join(roots, reps["set_key"] == roots["node"], "left").select("set_key", root.alias("root"), "id", "held")
    named = lowest.join(lowest.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("set_key", "root", "held", "component_id")
    return rows.withColumn("set_key", F.when(F.col("set_size") > 0, F.col("set_key"))), named


def _further_pairs(shared: DataFrame, points: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Possible links between different components, for each shared shingle.

    In each candidate group the largest component needn't be searched within:
    its sets are only indexed, all others are also looked up. Groups beyond
    ``TREE_ROWS`` are dealt into parts, and each pair of parts is searched on its own.
    """
    rooted = (shared.join(roots, shared["set_key"] == roots["node"], "left")
              .select("shingle", "set_key", "set_size", "place", F.coalesce("root", "set_key").alias("root")))
    by_root = rooted.groupBy("shingle", "root").count()
    groups = by_root.groupBy("shingle").agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.sum("count").alias("held"), F.count("*").alias("roots")).where("roots > 1")
    rows = stored(rooted.join(groups, "shingle"), "open-candidates")

    small = rows.where(F.col("held") <= LEAF_ROWS).select("shingle", "set_key", "set_size", "place", "root")
    one, other = (small.withColumnsRenamed({c: f"{side} {c}" for c in small.columns if c != "shingle"}) for side in ("a", "b"))
    room = F.least(F.col("a set_size") - F.col("a place"), F.col("b set_size") - F.col("b place"))
    pairs = (one.join(other, "shingle")
             .where((F.col("a set_key") < F.col("b set_key")) & (F.col("a root") != F.col("b root")) & _enough(room, F.col("a set_size"), F.col("b set_size"), percent))
             .select(F.col("a set_key").alias("a"), F.col("b set_key").alias("b")).distinct())

    found = (_paired_parts(rows.where(F.col("held") > LEAF_ROWS), percent).join(points, "set_key").groupBy("shingle", "a part", "b part")
             .applyInPandas(lambda group: _near_points(group, percent), "a bigint, b bigint"))
    return _bounded(pairs, points, percent).unionByName(found).distinct()


def _paired_parts(rows: DataFrame, percent: int) -> DataFrame:
    """The rows of candidate groups for each pair of parts that can hold links.

    ``asks`` marks the sets to look up, those of "a part"; ``indexed`` marks
    those of "b part". A part holds about ``TREE_ROWS`` sets at most, so a pair
    of them fits a task however large the group is.
    """
    # In groups of several parts, those hold sets of like size and place, so that their bounds rule out many pairs.
    band = F.when(F.col("held") > TREE_ROWS, 64 * F.floor(8 * F.log("set_size")) + F.floor(32 * F.col("place") / F.col("set_size"))).otherwise(0)
    rows = rows.withColumns({"open": F.col("root") != F.col("main"), "band": band.cast("bigint")})
    several = (rows.where(F.col("held") > TREE_ROWS).groupBy("shingle", "open", "band").count()
               .select("shingle", "open", "band", F.ceil(F.col("count") / TREE_ROWS).alias("parts")))
    deal = F.pmod(F.xxhash64("set_key"), F.coalesce("parts", F.lit(1)))
    # Odd parts are those to look up.
    rows = (rows.join(several, ["shingle", "open", "band"], "left")
            .select("shingle", "set_key", "set_size", "place", "root", (2 * (deal * 65_536 + F.col("band")) + F.col("open").cast("int")).alias("part")))
    parts = rows.groupBy("shingle", "part").agg(F.min("set_size").alias("least"), F.max(F.col("set_size") - F.col("place")).alias("room"))
    one, other = (parts.select("shingle", *[F.col(c).alias(f"{side} {c}") for c in ("part", "least", "room")]) for side in ("a", "b"))
    pairs = (one.where("`a part` % 2 = 1").join(other, "shingle").where("`b part` % 2 = 0 OR `a part` <= `b part`")
             .where(_enough(F.least("a room", "b room"), F.col("a least"), F.col("b least"), percent))
             .select("shingle", "a part", "b part", F.explode(F.array_distinct(F.array(*[
                 F.struct(F.col(f"{own} part").alias("part"), F.col(f"{far} least").alias("least"), F.col(f"{far} room").alias("room"))
                 for own, far in ("ab", "ba")]))).alias("side"))
             .select("shingle", "a part", "b part", "side.*"))
    fits = _enough(F.least(F.col("set_size") - F.col("place"), "room"), F.col("set_size"), F.col("least"), percent)
    return (rows.join(pairs, ["shingle", "part"]).where(fits).drop("least", "room")
            .withColumns({"asks": F.col("part") == F.col("a part"), "indexed": F.col("part") == F.col("b part")}).drop("part"))


def _bounded(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose counts allow the overlap asked for."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int64) for k in (2, 3))
            fits = (100 + percent) * np.minimum(x, y).sum(1) >= percent * (x.sum(1) + y.sum(1))
            yield batch.select([0, 1]).filter(pa.array(fits))

    left, right = (points.select(F.col("set_key").alias(k), F.col("counts").alias(f"{k} counts")) for k in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a counts", "b counts").mapInArrow(check, "a bigint, b bigint")
