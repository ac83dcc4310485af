"""Near-duplicate documents by MinHash with tensored tables.

Documents are sets of word shingles; two are linked when their sets' overlap
(shared divided by all) reaches a threshold. Candidates come from hash tables
whose keys combine several minima. Instead of drawing new minima for every
table, two small collections of short keys are drawn, and each pair of one key
from either side makes a table: 2 x 10 short keys give 100 tables.

A table's bucket is not expanded into pairs. Its members are compared with a few
hubs, the members that share most buckets with others: in a crowd of copies that
is the text they derive from. A second round takes other hubs and only looks at
buckets that still hold several groups. The documents of buckets that hold several
even then are joined on their rarest shingles, of which two linked sets always
share one, so no link between them is missed. Every link is confirmed on the full
sets, and documents reachable over links form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components, saved
from shoplens.llm.samples import listed
from shoplens.llm.words import Texts, mix, ngrams, text_of, text_slices

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
SHORT_KEYS = 10  # per collection; the tables are their square
MINIMA = 2  # in a short key
HUBS = 4  # per bucket with several groups
COUNTERS = 1 << 16  # for how common shingles are
SLICE = 500  # documents with a shingle that one task compares


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where they begin.

    A text with fewer words than a shingle has one, all its words; one without
    words has none.
    """
    words, bounds = texts.lower().words()
    found, starts = ngrams(words, bounds, size)
    text = text_of(starts)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mix(words[bounds[i] : bounds[i + 1]] + np.arange(1, counts[i] + 1, dtype=np.uint64)).sum(dtype=np.uint64) for i in short]
        found, text = np.concatenate([found, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort([found, text])
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def short_keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two collections of ``SHORT_KEYS`` keys for each set that isn't empty, as rows."""
    draw = np.random.default_rng(5)
    keys = np.zeros((len(starts), 2 * SHORT_KEYS), np.uint64)
    for column in range(2 * SHORT_KEYS):
        for _ in range(MINIMA):
            factor = draw.integers(1, 1 << 63, dtype=np.uint64) | np.uint64(1)
            keys[:, column] = mix(keys[:, column] + np.minimum.reduceat(sets * factor, starts))
    return keys


def sketch(docs: DataFrame, key_col: str, text_col: str, size: int) -> DataFrame:
    """``doc``, ``n_shingles``, two hashes of the whole set (equal sets have equal ones) and the short keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                sets, bounds = shingles(texts, size)
                some = np.flatnonzero(np.diff(bounds))
                starts = bounds[some]
                keys = np.zeros((len(texts), 2 * SHORT_KEYS), np.uint64)
                whole = np.zeros((2, len(texts)), np.uint64)
                if len(some):
                    keys[some] = short_keys(sets, starts)
                    whole[0, some] = np.add.reduceat(sets, starts)
                    whole[1, some] = np.add.reduceat(mix(sets), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].slice(texts.first, len(texts)),
                        pa.array(np.diff(bounds)),
                        pa.array(whole[0].view(np.int64)),
                        pa.array(whole[1].view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), 2 * SHORT_KEYS).cast(pa.list_(pa.int64())),
                    ],
                    ["doc", "n_shingles", "set_a", "set_b", "keys"],
                )

    rows = docs.select(F.col(key_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(read, "doc long, n_shingles long, set_a long, set_b long, keys array<long>")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """``bucket`` and ``doc`` of all tables, without buckets of one document."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.arange(SHORT_KEYS**2, dtype=np.uint64)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                keys = part["keys"].flatten().to_numpy().view(np.uint64).reshape(len(part), 2, SHORT_KEYS)
                pairs = mix(keys[:, 0, :, None] * np.uint64(3) + keys[:, 1, None, :]).reshape(len(part), -1) + tables
                docs = np.repeat(part["doc"].to_numpy(), SHORT_KEYS**2)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64).ravel()), pa.array(docs)], ["bucket", "doc"])

    rows = sets.select("doc", "keys").mapInArrow(combine, "bucket long, doc long")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(shared, "bucket")


def hub_pairs(buckets: DataFrame, hubs: int, rank: Column) -> DataFrame:
    """Distinct pairs (``hub``, ``doc``) of different groups that share a bucket, with the hub's highest ``rank``.

    A bucket has a hub in each of ``hubs`` random parts: the member that ranks
    highest. Maxima are taken before rows move, and members join their hubs by
    bucket, so a crowded bucket is spread over tasks.
    """
    part = F.pmod(F.xxhash64("doc"), F.lit(hubs))
    chosen = buckets.groupBy("bucket", part).agg(F.max(F.struct(rank.alias("rank"), "doc", "group")).alias("hub"))
    joined = buckets.join(chosen.select("bucket", "hub"), "bucket").where("group <> hub.group")
    return joined.groupBy(F.col("hub.doc").alias("hub"), "doc").agg(F.max("hub.rank").alias("rank"))


def full_sets(docs: DataFrame, some: DataFrame, key_col: str, text_col: str, size: int) -> DataFrame:
    """``doc`` and all its ``shingles`` for the documents that ``some`` names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                sets, bounds = shingles(texts, size)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc"].slice(texts.first, len(texts)), lists], ["doc", "shingles"])

    rows = docs.select(F.col(key_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return listed(rows, some, "doc").mapInArrow(read, "doc long, shingles array<long>").dropDuplicates(["doc"])


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``doc``, ``size`` and ``ahead`` for the rarest shingles of each set, so many that sets overlapping by ``percent`` share one.

    Such sets have at least ``percent`` of either's shingles in common, so these can't
    all lie behind the first ``100 - percent`` per cent and one more, in any order that
    holds for all sets. Counts by hash are enough for the order. ``size`` is the set's,
    and ``ahead`` how much of it comes from this shingle on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(batch["shingles"].flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["at", "n"])

    counted = sets.select("shingles").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["at"].to_numpy()] = counted["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = batch["shingles"].flatten().to_numpy(), batch["shingles"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(batch)), sizes)
            order = np.lexsort([found, shared.value[found & (COUNTERS - 1)], row])
            place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place <= (sizes.astype(np.int64) * (100 - percent) // 100)[row]
            size = sizes.astype(np.int64)[row[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[order][first]), batch["doc"].take(pa.array(row[first])), pa.array(size), pa.array(size - place[first])],
                ["shingle", "doc", "size", "ahead"],
            )

    return sets.select("doc", "shingles").mapInArrow(choose, "shingle long, doc long, size long, ahead long")


def open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All distinct pairs (``hub``, ``doc``) of different groups whose sets can overlap by ``percent``, from their rare shingles.

    Documents outside a shingle's largest group are paired with all that aren't
    in their own group, which leaves out no pair. From the first shingle that two
    sets share, what is ahead in the smaller part bounds all they have in common. Common shingles are cut into
    slices, so that no task gets all pairs of one.
    """
    groups = rows.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "group"))["group"].alias("largest")
    mixed = groups.groupBy("shingle").agg(largest, F.ceil(F.sum("n") / SLICE).alias("slices"), F.count("*").alias("groups")).where("groups > 1")
    members = rows.join(mixed.drop("groups"), "shingle")
    others = members.where("group <> largest").select(
        "shingle", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.struct("doc", "group", "size", "ahead").alias("hub")
    )
    sliced = members.withColumn("slice", F.pmod(F.xxhash64("doc"), "slices"))
    both = sliced.join(others, ["shingle", "slice"]).where("group <> hub.group and (group = largest or doc > hub.doc)")
    near = (100 + percent) * F.least("ahead", "hub.ahead") >= percent * (F.col("size") + F.col("hub.size"))
    return both.where(near).select(F.col("hub.doc").alias("hub"), "doc").distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by ``percent`` or more."""
    hubs = sets.select(F.col("doc").alias("hub"), F.col("shingles").alias("hub_shingles"))
    both = pairs.join(sets, "doc").join(hubs, "hub")
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    return both.where(100 * common >= percent * (F.size("shingles") + F.size("hub_shingles") - common)).select("hub", "doc", "rank")


def find_groups(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """``key_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``key_col`` is an integer that tells documents apart. ``component_id`` is the
    least key of the document's group, itself included, and ``kept`` marks that
    document. A text without words, or NULL, is linked with nothing. Rows with a
    NULL key are kept and in no group; rows that repeat a key count as one
    document. Other columns are left out.
    """
    sketches = saved(sketch(docs, key_col, text_col, size), "sketches")
    # Equal sets are one node, however many copies there are.
    usable = sketches.where("doc is not null and n_shingles > 0")
    sets = usable.groupBy("set_a", "set_b").agg(F.min_by(F.struct("doc", "keys"), "doc").alias("least")).select("set_a", "set_b", "least.*")
    sets = saved(sets, "sets")
    shared = saved(shared_buckets(sets), "buckets")
    full = saved(full_sets(docs, shared.select("doc").distinct(), key_col, text_col, size), "shingles")
    # First the most connected members are hubs. A document then belongs with the highest of those it is linked to.
    buckets = shared.join(shared.groupBy("doc").agg(F.sum("n").alias("weight")), "doc").withColumn("group", F.col("doc"))
    first = saved(confirm(hub_pairs(buckets, 1, F.col("weight")), full, percent), "links")
    leaders = first.groupBy("doc").agg(F.max(F.struct("rank", "hub"))["hub"].alias("leader"))
    grouped = shared.join(leaders, "doc", "left").select("bucket", "doc", F.coalesce("leader", "doc").alias("group"))
    # Where a bucket still holds several groups, each bucket has hubs of its own.
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    buckets = grouped.join(mixed.select("bucket"), "bucket")
    second = confirm(hub_pairs(buckets, HUBS, F.xxhash64("doc", "bucket")), full, percent)
    groups = saved(connected_components(first.union(second).select(F.col("hub").alias("a"), F.col("doc").alias("b"))), "groups")
    # Last, all links between the documents of buckets that are still mixed; of two members, one was the other's hub.
    grouped = shared.join(groups, F.col("doc") == F.col("node"), "left").select("bucket", "doc", "n", F.coalesce("component", "doc").alias("group"))
    mixed = grouped.where("n > 2").groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    left = saved(grouped.join(mixed, "bucket", "left_semi").select("doc", "group").distinct(), "left")
    rare = saved(rare_shingles(full.join(left, "doc", "left_semi"), percent).join(left, "doc"), "rare-shingles")
    third = confirm(open_pairs(rare, percent).withColumn("rank", F.lit(0)), full, percent).select(F.col("hub").alias("a"), F.col("doc").alias("b"))
    groups = saved(connected_components(third.union(groups.select("node", "component"))), "groups")
    grouped = sets.join(groups, F.col("doc") == F.col("node"), "left")
    by_set = grouped.select("set_a", "set_b", F.coalesce("component", "doc").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc"))
    return (
        sketches.join(by_set, ["set_a", "set_b"], "left")
        .select(F.col("doc").alias(key_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(key_col).eqNullSafe(F.col("component_id")))
    )
