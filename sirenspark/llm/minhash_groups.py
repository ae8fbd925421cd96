"""Near-duplicate groups from bottom-k sketches.

A document is the set of its distinct word shingles, each hashed once. The
``k`` smallest hashes are its sketch. Two sketches that overlap enough share one
of the rarest hashes of either, so documents are listed under those only, and
all members of a list are compared by their whole sketches. Frequent shingles
thus bring no unrelated texts together, and no earlier text stands between two
copies. The comparison joins documents into loose families; inside a family the
full shingle sets decide each link. Work per list and family is cut into blocks
of bounded size, and no step writes all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.llm import textblocks as tb
from sirenspark.llm.components import connected_components

#: Hashes kept per document. A pair at similarity 0.8 shares 28 of 32 on average.
SKETCH_SIZE = 32
#: Overlap of two sketches, in percent of their union, that joins two documents into one family, to be decided exactly.
FAMILY_PERCENT = 50
#: Sketches per block of a list; a task holds two blocks.
BLOCK_SKETCHES = 50_000
#: Shingles per block of a family; a task holds two blocks.
BLOCK_SHINGLES = 2_000_000

_TOP = np.uint64(1)


def shingle_sets(block: tb.Block, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes (below 2**63) of each text of a block."""
    data = tb.LOWER[block.data]
    found = tb.words(block)
    hashes = tb.word_hashes(data, found)
    rows = found.rows
    rolled = hashes
    for step in range(1, size):
        rolled = tb.mix64(rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
    sets = []
    for first, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - first >= size:
            own = rolled[first:end - size + 1]
        elif end > first:
            own = hashes[first:first + 1]
            for i in range(first + 1, end):
                own = tb.mix64(own * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + 1])
            own = own ^ np.uint64(end - first)
        else:
            own = hashes[:0]
        sets.append(np.unique(own >> _TOP).view(np.int64))
    return sets


def _profile(size: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                sets = shingle_sets(block, size)
                prints = np.zeros((2, len(sets)), dtype=np.int64)
                for i, own in enumerate(sets):
                    u = own.view(np.uint64)
                    prints[0, i] = tb.mix64(u).sum(dtype=np.uint64).view(np.int64)
                    prints[1, i] = tb.mix64(u + np.uint64(0x51ED270B)).sum(dtype=np.uint64).view(np.int64)
                kept = [own[:k] for own in sets]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.n_rows),
                    pa.array([len(x) for x in sets], pa.int64()), pa.array(prints[0]), pa.array(prints[1]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept) if kept else [], pa.int64())),
                ], names=["id", "n", "print1", "print2", "sketch"])
    return run


class _Groups:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        if i != j:
            self.up[max(i, j)] = min(i, j)


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set that links reach from it.

    Two sets are linked if 100 * |intersection| >= percent * |union|. Linked
    sets share one of the rarest (100 - percent) % of either's shingles, so
    only those are looked up. Sets already joined to the first large group
    need no lookup of their own: a link to any other set is found from there.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(n, dtype=np.int32), sizes)
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owners[np.argsort(places, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(counts)])
    first = np.concatenate([[0], np.cumsum(sizes)])
    groups, core = _Groups(n), None
    for i in range(n):
        if not sizes[i] or core is not None and groups.root(i) == groups.root(core):
            continue
        own = places[first[i]:first[i + 1]]
        own = own[np.argsort(counts[own], kind="stable")]
        prefix = own[:sizes[i] - (percent * sizes[i] + 99) // 100 + 1]
        prefix = prefix[counts[prefix] > 1]
        if not len(prefix):
            continue
        near = np.unique(np.concatenate([postings[begin[p]:begin[p + 1]] for p in prefix.tolist()]))
        near = near[(100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])) & (near != i)]
        if len(near) > 64:
            lists = [postings[begin[p]:begin[p + 1]] for p in own.tolist()]
            shared = np.bincount(np.concatenate(lists), minlength=n)[near]
        else:
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in near.tolist()], dtype=np.int64)
        linked = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)] if len(near) else near
        for j in linked.tolist():
            groups.join(i, j)
        if core is None and len(linked) > 8:
            core = i
    return [groups.root(i) for i in range(n)]


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pa.Table:
    """A link from each id to the first one that its set reaches, if that is another."""
    roots = np.array(link_sets(sets, percent), dtype=np.int64)
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"id": pa.array(ids[moved], pa.int64()), "to": pa.array(ids[roots[moved]], pa.int64())})


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sketches = table["sketch"].combine_chunks()
        cuts = np.cumsum(sketches.value_lengths().to_numpy())[:-1]
        return _links(table["id"].to_numpy(), np.split(sketches.flatten().to_numpy(), cuts), percent)
    return run


def _decide(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = []
        for chunk in table["text"].chunks:
            for block in tb.blocks(chunk):
                sets += shingle_sets(block, size)
        return _links(table["id"].to_numpy(), sets, percent)
    return run


def _dealt(member: DataFrame, group: str, size: Column, most: int) -> DataFrame:
    """Cut groups of two or more into blocks of bounded size, and give every two blocks of a group a place (low, high) to meet."""
    blocks = (member.groupBy(group).agg(F.ceil(F.sum(size) / F.lit(most)).cast("int").alias("blocks"), F.count("*").alias("members"))
              .where("members > 1").drop("members"))
    return (member.join(blocks, group)
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .where("blocks = 1 or own <> other")
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("blocks", "own", "other"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 5, percent: int = 80, sketch_size: int = SKETCH_SIZE,
                    family_percent: int = FAMILY_PERCENT, block_shingles: int = BLOCK_SHINGLES,
                    block_sketches: int = BLOCK_SKETCHES) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words than a shingle counts as one shingle. Returns (id_col, n_shingles,
    component_id, kept) per input row: the smallest id that links reach, and
    whether the row carries it. Null and empty texts have no shingles and stay
    alone. Ids are integers; a row with a null id gets a null component and is
    kept. Rows that repeat an id share its component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    profiles = ss.materialize(texts.mapInArrow(
        _profile(shingle_words, sketch_size),
        "id bigint, n bigint, print1 bigint, print2 bigint, sketch array<bigint>"), "sketches")

    same = ["n", "print1", "print2"]
    classes = ss.materialize(profiles.where("n > 0 and id is not null").groupBy(*same)
                             .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")), "classes")
    singles = classes.select(F.col("first").alias("id"), "print1", "sketch")

    retained = singles.select("id", "print1", F.size("sketch").alias("own"), F.explode("sketch").alias("value"))
    common = retained.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    shared = (retained.join(common.hint("merge"), "value").groupBy("id", "print1", "own")
              .agg(F.array_sort(F.collect_list(F.struct("members", "value"))).alias("shared")))  # at most a sketch
    # Hashes of one text only are the rarest. They take the first places and list nothing.
    places = F.greatest(F.size("shared") - F.ceil(F.col("own") * family_percent / 100) + 1, F.lit(0)).cast("int")
    lists = ss.materialize(shared.select("id", "print1", F.explode(F.slice("shared", F.lit(1), places)).alias("rare"))
                           .select("id", "print1", F.col("rare.value").alias("value")), "lists")
    compared = (singles.join(_dealt(lists, "value", F.lit(1), block_sketches).hint("merge"), ["id", "print1"])
                .select("id", "sketch", "value", "low", "high").groupBy("value", "low", "high")
                .applyInArrow(_compare(family_percent), "id bigint, to bigint"))
    families = connected_components(compared)

    member = families.select("id", F.col("component").alias("family"))
    member = member.union(member.select(F.col("family").alias("id"), "family").distinct())
    sizes = profiles.select("id", "n").dropDuplicates(["id"])
    member = ss.materialize(member.join(sizes, "id"), "families")
    dealt = _dealt(member, "family", F.col("n"), block_shingles).drop("n")
    # Families grow with the corpus, so they meet the texts in a merge join at every size.
    links = (texts.join(dealt.hint("merge"), "id").groupBy("family", "low", "high")
             .applyInArrow(_decide(shingle_words, percent), "id bigint, to bigint"))
    groups = connected_components(links)

    copies = classes.where("copies > 1").drop("copies", "sketch")
    return (profiles.drop("sketch").join(copies, same, "left")
            .withColumn("first", F.coalesce("first", "id"))
            .join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on two-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=2)
