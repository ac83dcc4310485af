"""Rank all documents for each of a set of queries by their words.

A query's documents are grouped by which of its terms they hold. The groups come
from one bitmap per term over a block of documents, combined bit by bit. All
documents of a group share an upper bound, the sum of their terms' best scores in
the block, so groups are scored by descending bound, and the search is over as
soon as the next group can't reach the best documents found so far. Nothing is
skipped that could still enter the result.

Each task searches its own blocks and passes on its best documents by query;
their best are the result. Queries are searched in sets of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shoplens.llm.components import saved
from shoplens.llm.words import span_hashes, text_of, text_slices

TOP = 20
SET_TERMS = 200_000  # distinct terms of the queries that are searched together, more only for one long query
CELLS = 1 << 22  # documents times terms that one bitmap covers
MASK_BITS = 32  # terms by which groups are split at once
FIRST_GROUPS = 64  # scored at once; twice as many each time
MERGED_TASKS = 256  # groups of tasks whose results are merged first

_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def term_counts(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, ``n`` (terms with repeats), ``terms`` (distinct, as hashes) and ``counts`` of every row's ``text``.

    A term is a run of letters and digits, A-Z as a-z, and of characters beyond
    ASCII. With ``wanted``, an ascending array of hashes, ``terms`` holds the places of
    those in it and leaves out all others. Rows without any term are left out.
    """
    key_type = rows.schema["key"].dataType.simpleString()
    shared = None if wanted is None else rows.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                texts = texts.lower()
                starts, ends, bounds = texts.spans(_APART)
                found, text = span_hashes(texts.data, starts, ends).view(np.int64), text_of(bounds)
                if shared is not None:
                    place = np.searchsorted(shared.value, found)
                    known = place < np.searchsorted(shared.value, found, side="right")
                    found, text = place[known], text[known]
                order = np.lexsort([found, text])
                found, text = found[order], text[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                counts = np.diff(np.append(first, len(found)))
                edges = pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32))
                n = np.diff(bounds)
                columns = [
                    batch["key"].slice(texts.first, len(texts)),
                    pa.array(n),
                    pa.ListArray.from_arrays(edges, pa.array(found[first].astype(np.int64))),
                    pa.ListArray.from_arrays(edges, pa.array(counts.astype(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return rows.select("key", "text").mapInArrow(read, f"key {key_type}, n long, terms array<long>, counts array<long>")


def groups_by_terms(holds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group documents by the terms they hold: a document of each group, and every document's group.

    ``holds`` has a bitmap over the documents (as bools) in each row.
    """
    group = np.zeros(holds.shape[1], np.uint64)
    for at in range(0, len(holds), MASK_BITS):
        for bit, has in enumerate(holds[at : at + MASK_BITS]):
            group |= has.astype(np.uint64) << np.uint64(bit + 32)
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        group = group.astype(np.uint64)
    return first, group.astype(np.int64)


def best_documents(parts: np.ndarray, top: int, floor: int) -> np.ndarray:
    """Documents that are among the ``top`` with the highest scores, ties included, and reach ``floor``.

    ``parts`` has each term's score in each document, 0 where the document lacks it.
    """
    holds = parts > 0
    first, group = groups_by_terms(holds)
    bounds = (parts.max(axis=1)[:, None] * holds[:, first]).sum(axis=0)
    order = np.argsort(-bounds, kind="stable")
    members = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[members], np.arange(len(first) + 1))
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = 0, FIRST_GROUPS
    while at < len(order) and bounds[order[at]] >= max(floor, 1):
        chosen = order[at : at + step]
        new = np.concatenate([members[edges[g] : edges[g + 1]] for g in chosen])
        found, scores = np.concatenate([found, new]), np.concatenate([scores, parts[:, new].sum(axis=0)])
        if len(found) >= top:
            floor = max(floor, int(np.partition(scores, -top)[-top]))
            found, scores = found[scores >= floor], scores[scores >= floor]
        at, step = at + step, 2 * step
    return found[scores >= max(floor, 1)]


def search_block(batch: pa.RecordBatch, queries: list[tuple], weights: np.ndarray, documents: int, terms: int, top: int, floors: np.ndarray) -> Iterator[tuple]:
    """For every query with results in the ``batch`` of ``term_counts``: its number, and the best documents' rows and scores.

    ``queries`` hold an id, the places of their terms and how often each occurs;
    ``weights`` are by place. Documents below a query's floor are left out.
    """
    found, tf = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    doc = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
    m = 75 + 25 * batch["n"].to_numpy() * documents // terms
    score = weights[found] * (1_000_000_000 * tf // (1_000 * tf + 12 * m[doc]))
    order = np.argsort(found, kind="stable")
    found, doc, score = found[order], doc[order], score[order]
    edges = np.searchsorted(found, np.arange(len(weights) + 1))
    for number, (_, places, repeats) in enumerate(queries):
        there = [(slice(edges[p], edges[p + 1]), r) for p, r in zip(places, repeats, strict=True) if edges[p] < edges[p + 1]]
        rows = max(1, CELLS // max(1, len(there)))
        for low in range(0, len(batch) if there else 0, rows):
            parts = np.zeros((len(there), min(rows, len(batch) - low)), np.int64)
            for row, (at, repeat) in enumerate(there):
                inside = slice(*np.searchsorted(doc[at], [low, low + rows]))
                parts[row, doc[at][inside] - low] = repeat * score[at][inside]
            best = best_documents(parts, top, int(floors[number]))
            if len(best):
                yield number, best + low, parts[:, best].sum(axis=0)


def _search(counted: DataFrame, queries: list[tuple], query_type: pa.DataType, weights: np.ndarray, documents: int, terms: int, top: int) -> DataFrame:
    """``item``, ``task``, ``key`` and ``score``: the best documents that each task finds for each query."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        floors, best = np.zeros(len(queries), np.int64), {}
        for batch in batches:
            for number, rows, scores in search_block(batch, queries, weights, documents, terms, top, floors):
                new = pa.table([batch["key"].take(pa.array(rows)), pa.array(scores)], ["key", "score"])
                both = pa.concat_tables([best[number], new]) if number in best else new
                best[number] = both.sort_by([("score", "descending"), ("key", "ascending")]).slice(0, top).combine_chunks()
                if len(best[number]) == top:
                    floors[number] = best[number]["score"][-1].as_py()
        task = TaskContext.get().partitionId()
        for number, found in best.items():
            item = pa.array([queries[number][0]] * len(found), query_type)
            columns = [item, pa.array([task] * len(found), pa.int32()), found["key"].combine_chunks(), found["score"].combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, ["item", "task", "key", "score"])

    fields = [StructField("item", from_arrow_type(query_type)), StructField("task", IntegerType()), counted.schema["key"], StructField("score", LongType())]
    return counted.select("key", "n", "terms", "counts").mapInArrow(search, StructType(fields))


def _ranked(rows: DataFrame, top: int, *by: str | Column) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.col("key").asc_nulls_last()))
    return rows.withColumn("rank", place).where(F.col("rank") <= top)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    query_key_col: str = "item_id",
    query_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """``query_key_col``, ``rank`` (from 1), ``key_col`` and ``score``: the ``top`` best documents of every query.

    A document scores for each term that it shares with the query, more for rare
    ones and for those that it repeats, less where it is long. Terms that a query
    repeats count as often. Equal scores are ranked by the smaller key, NULL
    last. Texts without terms, or NULL, find nothing and are never found.
    Documents that repeat a key are ranked one by one. A query is told by its key,
    NULL being one: where it has several texts, the least counts. Other columns are left out.
    """
    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    asked = queries.groupBy(F.col(query_key_col).alias("key")).agg(F.min(query_text_col).alias("text"))
    asked = saved(term_counts(asked), "queries")
    sets = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // SET_TERMS))
    results = []
    for number in range(sets):
        chosen = asked.where(F.pmod(F.xxhash64("key"), F.lit(sets)) == number).toArrow()  # about SET_TERMS terms
        wanted = np.unique(chosen["terms"].combine_chunks().flatten().to_numpy())
        listed = [
            (key, np.searchsorted(wanted, terms), np.array(counts))
            for key, terms, counts in zip(*(chosen[c].to_pylist() for c in ("key", "terms", "counts")), strict=True)
        ]
        counted = saved(term_counts(rows, wanted), "documents-terms")
        documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(wanted))
        found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row a wanted term
        holders[found["term"].to_numpy()] = found["count"].to_numpy()
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
        results.append(_search(counted, listed, chosen.schema.field("key").type, weights, documents, terms, top))
    best = _ranked(reduce(DataFrame.unionAll, results), top, "item", F.pmod("task", F.lit(MERGED_TASKS)))
    return _ranked(best, top, "item").select(F.col("item").alias(query_key_col), "rank", F.col("key").alias(key_col), "score")
