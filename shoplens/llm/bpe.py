"""Byte-level BPE: texts to token ids and back.

The vocabulary is a file of ranks (one ``base64(bytes) rank`` per line) and a
pattern that splits text into pieces; each piece is merged on its own, so the
ids of a text are those of its pieces in order.

Long texts are cut into overlapping chunks that many tasks split at once. A
chunk begins anywhere, perhaps within a piece, but soon its piece ends fall on
those of the chunk before. The first end that both have is where the two are
stitched, and every chunk then encodes the pieces from its own stitch to the
next. Short texts, nearly all, are one chunk and never leave their task.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024


def load_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Token bytes by id. The file is read by Spark, so any storage it knows will do."""
    lines = spark.read.text(path).where("value <> ''").collect()  # a vocabulary: tens of thousands of lines
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.value.split() for line in lines)}
    return [ranks[i] for i in range(len(ranks))]


def _coder(tokens: tuple[bytes, ...], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )


def piece_ends(text: str, pattern: str, start: int = 0) -> Iterator[int]:
    """Where the pieces of ``text[start:]`` end."""
    return (found.end() for found in regex.compile(pattern).finditer(text, start))


def stitch_point(window: str, size: int, pattern: str) -> int | None:
    """The first piece end after ``size`` on which splitting from 0 and from ``size`` agree.

    ``window`` is a chunk of ``size`` characters and its overlap with the next
    one. Ends near the window's own end may be an effect of the cut, so the last
    two pieces don't count. None: the chunks do not meet within the overlap.
    """
    ahead = [size, *piece_ends(window, pattern, size)][:-2]
    behind = {end for end in piece_ends(window, pattern) if end >= size}
    return next((end for end in ahead if end in behind), None)


def _encode(text: str, coder: tiktoken.Encoding, pattern: str) -> list[int]:
    if len(text) <= 4 * CHUNK_CHARS:
        return coder.encode_ordinary(text)
    # A run that no chunk border could cut: piece by piece, as the coder's own splitting has a stack limit.
    pieces = (found.group() for found in regex.compile(pattern).finditer(text))
    return [i for piece in pieces for i in coder._encode_single_piece(piece)]


def stitch(windows: list[str], meets: list[int | None], size: int) -> Iterator[str]:
    """Cut a text's chunks, in order, where they meet; what follows a failed meeting stays in one part."""
    start = 0
    for no, (window, end) in enumerate(zip(windows, meets, strict=True)):
        if end is None:
            yield window[start:size] + "".join(w[:size] for w in windows[no + 1 :])
            return
        yield window[start:end]
        start = end - size


def encode(
    docs: DataFrame,
    tokens: list[bytes],
    key_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``key_col`` and ``token_ids`` (array of int) of every row of ``docs``.

    A NULL text reads as '', which has no tokens. Repeated rows and NULL keys
    stay as they are; other columns are left out, so their names can't clash.
    Strings of special tokens are ordinary text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    rows = docs.select(F.col(key_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    key_type = rows.schema["key"].dataType.simpleString()
    result = f"key {key_type}, token_ids array<int>"

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value, pattern)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.array(_encode(t.as_py(), coder, pattern), np.int32) for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(ids, pa.list_(pa.int32()))], ["key", "token_ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                for no, start in enumerate(range(0, len(text), chunk_chars)):
                    window = text[start : start + chunk_chars + overlap_chars]
                    yield pa.RecordBatch.from_arrays(
                        [batch["key"].slice(row, 1), batch["digest"].slice(row, 1), pa.array([no], pa.int32()), pa.array([window])],
                        ["key", "digest", "no", "text"],
                    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch["text"].to_pylist()
            meets = [stitch_point(w, chunk_chars, pattern) if len(w) > chunk_chars else len(w) for w in windows]
            yield batch.append_column("meet", pa.array(meets, pa.int32()))

    def encode_long(chunks: pa.Table) -> pa.Table:
        # Copies of a row share a group: each chunk is there as often as the row is.
        copies = sum(no == 0 for no in chunks["no"].to_pylist())
        chunks = chunks.sort_by("no").take(pa.array(range(0, len(chunks), copies)))
        coder = _coder(vocabulary.value, pattern)
        parts = stitch(chunks["text"].to_pylist(), chunks["meet"].to_pylist(), chunk_chars)
        ids = np.concatenate([np.array(_encode(part, coder, pattern), np.int32) for part in parts])
        return pa.table({"key": chunks["key"].slice(0, 1).take(pa.array([0] * copies)), "token_ids": pa.array([ids] * copies, pa.list_(pa.int32()))})

    short = rows.where(~is_long).mapInArrow(encode_short, result)
    chunked = f"key {key_type}, digest string, no int, text string"
    long = (
        rows.where(is_long)
        .withColumn("digest", F.sha2("text", 256))
        .mapInArrow(cut, chunked)
        .repartition("key", "digest", "no")
        .mapInArrow(split, chunked + ", meet int")
        .groupBy("key", "digest")
        .applyInArrow(encode_long, result)
    )
    return short.unionAll(long).withColumnRenamed("key", key_col)


def decode(encoded: DataFrame, tokens: list[bytes], ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary): the tokens' bytes, one after the other.

    It is binary because a cut sequence of ids may end within a character. No
    ids, or NULL, give empty bytes; an id outside the vocabulary is an error.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokens)
    fields = [f for f in encoded.schema.fields if f.name != "decoded"]

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(vocabulary.value, pa.binary())
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = part[ids_col].fill_null([])
                taken = table.take(ids.flatten())
                ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
                edges = np.frombuffer(taken.buffers()[1], np.int32)[ends].astype(np.int32)
                joined = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(edges), taken.buffers()[2]])
                yield part.append_column("decoded", joined)

    schema = StructType([*fields, StructField("decoded", BinaryType())])
    return encoded.select(*[f"`{f.name}`" for f in fields]).mapInArrow(join_bytes, schema)
