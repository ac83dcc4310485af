"""Text fingerprints that tell how much two documents share, however unequal their sizes.

Of all hashes of a text's word shingles the fingerprint keeps those below a fixed
share of the hash range. The same shingle is thus kept in every text or in none:
fingerprints of parts merge into that of the whole, and their overlap estimates
the overlap of the texts. The least hash is always kept, so that short texts
have one too. Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8
BLOCK_ROWS = 1_024
CELLS = 128  # ranges of keys with about as many rows each, cut into blocks one by one


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once; inside a lambda it would be computed for every element."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, size: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> Column:
    """The kept shingle hashes of a text, ascending, each once.

    A text with fewer words than a shingle has one, all its words; one without
    words, or NULL, has none.
    """
    limit = F.lit(int(share * 2**64) - 2**63)
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda word: word != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))

    def keep(found: Column) -> Column:
        return F.array_sort(F.array_distinct(F.concat(F.filter(found, lambda h: h < limit), F.array(F.array_min(found)))))

    empty = F.array().cast("array<bigint>")
    return _let(words, lambda w: F.when(F.size(w) > 0, _let(hashes(w), keep)).otherwise(empty))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits per hash."""
    return F.concat_ws("", F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty texts."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def in_blocks(docs: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Deal rows into blocks of neighbouring keys, so that each row finds its follower within its block.

    Adds ``block`` and ``borrowed``. Every block ends with a borrowed copy of the
    first row of the next one, and the last block with that of the first; leave
    those copies out after use. ``key_col`` is an integer; rows with a NULL key
    come last. Keys are first cut at their quantiles and then into blocks of equal
    ranges, about ``BLOCK_ROWS`` rows where keys are dense. Keys far from all others
    so widen the blocks of one cell only.
    """
    key = F.col(key_col)
    cuts = [F.lit(i / CELLS) for i in range(CELLS + 1)]
    edges, least, rows = docs.agg(F.percentile_approx(key, F.array(*cuts), 100 * CELLS), F.min(key), F.count(key)).first()
    edges = sorted({least or 0, *(edges or [])})
    in_cell = -(-rows // (CELLS * BLOCK_ROWS)) or 1
    widths = [max(1, -(-(high - low) // in_cell)) for low, high in zip(edges, [*edges[1:], edges[-1] + 1])]
    cell = F.when(key.isNull(), len(edges)).otherwise(F.size(F.filter(F.lit(edges), lambda edge: edge <= key)))
    inside = F.floor((key - F.element_at(F.lit(edges), cell)) / F.element_at(F.lit(widths), cell))
    block = cell.cast("long") * in_cell + F.coalesce(F.least(inside, F.lit(in_cell - 1)), F.lit(in_cell - 1))

    order = Window.orderBy("block")  # over one row per block
    first = docs.where(key.isNotNull()).groupBy(block.alias("block")).agg(F.min(key).alias("first"))
    borrower = F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy()))
    first = first.select("first", borrower.alias("borrower"))
    places = F.array_compact(F.array(F.struct(block.alias("block"), F.lit(0).alias("borrowed")), F.when(F.col("borrower").isNotNull(), F.struct(F.col("borrower").alias("block"), F.lit(1).alias("borrowed")))))
    return docs.join(F.broadcast(first), key == F.col("first"), "left").select(*docs.columns, F.inline(places))


def followers(key_col: str = "doc_id", text_col: str = "text") -> Window:
    """The order of rows within the blocks; ``lead`` over it gives a row's follower."""
    return Window.partitionBy("block").orderBy("borrowed", F.col(key_col).asc_nulls_last(), text_col)
