"""Token ids of a corpus in compressed files that can be read from any position.

The documents stand in ascending key order, each followed by an end id, and are cut into
blocks of whole documents. A block is compressed with a grammar of its own: pairs of
neighbouring ids that occur often are replaced by new symbols, again and again, so
that frequent words and phrases become one symbol. Beside the remaining symbols a block
stores the pair behind each new symbol and how many ids it stands for. From these lengths
a reader finds any position and expands only the symbols that cover it.

A file is Parquet with one row per block:

    shard, before     the block's place: its file's number and the ids before it there
    keys, sizes       the documents and their numbers of ids, end id included
    symbols           little-endian, 16 bits each where the greatest one fits, else 32
    rules             two such symbols for each new symbol, from ``first_rule`` upwards
    lengths           32 bits each: the ids that a new symbol stands for
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoplens.llm.words import text_slices

BLOCK_IDS = 1 << 20
SLICE_BYTES = 1 << 22  # text tokenised at once
KNOWN_WORDS = 1_000_000  # kept by a worker, so that the tokenizer sees each only once
LEAST_REPEATS = 8  # a rarer pair gets no symbol
STEP = 4  # how much rarer the pairs may be that are replaced next
HASH_BITS = 17
_HASH = np.uint64(0x9E3779B97F4A7C15)
_BORDER = re.compile(r"(?<=\S) (?=\S)")
_BYTES = np.arange(256)
_BLANK = np.isin(_BYTES, [*b" \n"])
_NO_BLANK = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])  # these four may begin white space
_LETTER = np.isin(_BYTES, [*(ascii_letters + digits).encode()])
_MARK = np.isin(_BYTES, [*punctuation.encode()])
_PLAIN = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481]+")  # Latin, Greek and Cyrillic letters
# Byte-level vocabularies show visible Latin-1 characters as themselves and other bytes as characters from 256 upwards.
_HIDDEN = [*range(33), *range(127, 161), 173]
_SHOWN = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


def load_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer's definition. The file is read by Spark, so any storage it knows will do."""
    return spark.read.text(path, wholetext=True).first()[0]


def _cuts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where pieces of the texts between ``edges`` begin, and the end of the last one.

    A blank or line end begins a piece if no other white space follows it, and so does a
    punctuation mark after an ASCII letter or digit.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = _BLANK[data[:-1]] & _NO_BLANK[data[1:]]
    cut[edges[1:] - 1] = False  # what follows there is another text
    cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cut[edges] = True
    return np.flatnonzero(cut)


class WordIds:
    """Token ids of texts, with the ids of their words remembered.

    A byte-level tokenizer splits a text by a pattern before it joins any bytes. Some of
    these splits are plain from two neighbouring bytes. There the text is cut into pieces, and
    its ids are those of its pieces. Tokenizers of another kind get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        splits = self.tokenizer.pre_tokenizer
        self.by_word = (
            isinstance(splits, ByteLevel)
            and splits.use_regex
            and not splits.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values())
        )
        self.known: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces, as bytes."""
        plain, others = [], []
        for piece in pieces:
            (plain if _PLAIN.fullmatch(piece.decode()) else others).append(piece)
        # No pattern splits a plain word, so the tokenizer's model takes it as it is, each byte shown as a character.
        tokenise = self.tokenizer.model.tokenize
        for piece, word in zip(plain, b"\xff".join(plain).decode("latin-1").translate(_SHOWN).split("\xff")):
            self.known[piece] = array("i", [token.id for token in tokenise(word)]).tobytes()
        found = self.tokenizer.encode([piece.decode() for piece in others], is_pretokenized=True, add_special_tokens=False)
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(others))) * 4
        ids, edges = np.array(found.ids, np.int32).tobytes(), [0, *ends.tolist()]
        self.known.update((piece, ids[low:high]) for piece, low, high in zip(others, edges, edges[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.by_word:
            return [np.array(found.ids, np.int32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.known) > KNOWN_WORDS:  # frequent words were met early, so the first half stays
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        encoded = [text.encode() for text in texts]
        edges = np.cumsum([0, *map(len, encoded)])
        data = b"".join(encoded)
        cuts = _cuts(np.frombuffer(data, np.uint8), edges)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([piece for piece in different if piece not in self.known])
        found = [self.known[piece] for piece in different]
        ends = np.cumsum([0, *map(len, found)]) // 4
        at = pieces.indices.to_numpy()
        ids = gather(np.frombuffer(b"".join(found), np.int32), ends[at], ends[at + 1])
        places = np.concatenate([[0], np.cumsum(ends[at + 1] - ends[at])])[np.searchsorted(cuts, edges)].tolist()
        return [ids[low:high] for low, high in zip(places, places[1:])]

    def encode_long(self, text: str) -> np.ndarray:
        """The same for one text of any length, a slice at a time where it has single blanks."""
        found, start = [], 0
        while start < len(text):
            cut = self.by_word and _BORDER.search(text, start + SLICE_BYTES)
            end = cut.start() if cut else len(text)
            found += self.encode([text[start:end]])
            start = end
        return np.concatenate(found) if found else np.zeros(0, np.int32)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The same words serve all tasks of a worker."""
    return WordIds(definition)


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The spans ``values[start:end]``, one after the other."""
    sizes = ends - starts
    return values[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _bucket(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _HASH >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def compress(ids: np.ndarray, last: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs: the remaining symbols, which are the last of their document, the rules and their lengths.

    ``last`` flags the ids that end a document; no symbol reaches across. The most frequent
    pairs go first, then those a fraction as frequent, in which the new symbols take part.
    """
    symbols, last = ids.astype(np.int64), last.copy()
    rules, lengths = np.zeros((0, 2), np.int64), np.ones(first_rule, np.int64)
    room = (1 << 16 if first_rule < 1 << 16 else 1 << 20) - first_rule
    least = np.inf
    while least > LEAST_REPEATS and len(rules) < room and len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        # Counts by hash are no less than those of the pairs, and leave few pairs to sort.
        buckets = _bucket(pairs)
        inner = ~last[:-1]
        counts = np.bincount(buckets[inner], minlength=1 << HASH_BITS)
        least = max(LEAST_REPEATS, min(least, counts.max()) // STEP)
        at = np.flatnonzero(inner & (counts[buckets] >= least))
        found, repeats = np.unique(pairs[at], return_counts=True)
        chosen = np.flatnonzero(repeats >= least)
        chosen = found[chosen[np.argsort(-repeats[chosen], kind="stable")][: room - len(rules)]]
        if not len(chosen):
            continue
        # Of two pairs with one hash, the other has to wait.
        owner = np.full(1 << HASH_BITS, -1)
        owner[_bucket(chosen)] = np.arange(len(chosen))
        chosen = chosen[owner[_bucket(chosen)] == np.arange(len(chosen))]
        owner[_bucket(chosen)] = np.arange(len(chosen))
        new = owner[buckets[at]]
        same = (new >= 0) & (chosen[new] == pairs[at])
        at, new = at[same], first_rule + len(rules) + new[same]
        # Of pairs that overlap in a row, every other one is replaced.
        order = np.arange(len(at))
        begins = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
        free = (order - begins) % 2 == 0
        at, new = at[free], new[free]
        pair = np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1)
        rules, lengths = np.concatenate([rules, pair]), np.concatenate([lengths, lengths[pair].sum(axis=1)])
        symbols[at], last[at] = new, last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
    return symbols, last, rules, lengths[first_rule:]


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while (symbols >= first_rule).any():
        new = symbols >= first_rule
        pair = rules[symbols[new] - first_rule]
        at = np.flatnonzero(new)
        at += np.arange(len(at))
        symbols = np.repeat(symbols, 1 + new)
        symbols[at], symbols[at + 1] = pair[:, 0], pair[:, 1]
    return symbols


class Block:
    """A stored block that gives its ids from any position on."""

    def __init__(self, row: dict):
        width, first = np.dtype(f"<u{row['symbol_bytes']}"), row["first_rule"]
        lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        rules = np.frombuffer(row["rules"], width).astype(np.int64).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], width).astype(np.int64)
        # All ids, then what each new symbol stands for.
        self.values = np.concatenate([np.arange(first), expand(np.arange(first, first + len(rules)), rules, first)]).astype("<u4")
        self.starts = np.concatenate([np.arange(first), first + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([np.ones(first, np.int64), lengths])
        self.edges = np.concatenate([[0], np.cumsum(self.lengths[self.symbols])])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from one position to another; only the symbols that cover them are expanded."""
        low = int(np.searchsorted(self.edges, start, side="right")) - 1
        symbols = self.symbols[low : int(np.searchsorted(self.edges, end))]
        found = gather(self.values, self.starts[symbols], self.starts[symbols] + self.lengths[symbols])
        return found[start - self.edges[low] :][: end - start]


def write(docs: DataFrame, path: str, definition: str, end_id: int, key_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise all texts and write their ids to the new folder ``path``, in ascending key order.

    A NULL text reads as '' and has only its end id. NULL keys come first, and rows that
    repeat a key stand side by side, by their text. No special tokens are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key = docs.schema[key_col].dataType
    names = ["shard", "before", "keys", "sizes", "symbol_bytes", "first_rule", "symbols", "rules", "lengths"]
    types = [IntegerType(), LongType(), ArrayType(key), ArrayType(IntegerType()), IntegerType(), IntegerType(), BinaryType(), BinaryType(), BinaryType()]

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value)
        first_rule = max(words.tokenizer.get_vocab_size(), end_id + 1)
        shard, before = TaskContext.get().partitionId(), 0
        for keys, documents in _blocks(batches, words, np.array([end_id], np.int32)):
            sizes = np.array([len(ids) for ids in documents])
            last = np.zeros(sizes.sum(), bool)
            last[np.cumsum(sizes) - 1] = True
            symbols, _, rules, lengths = compress(np.concatenate(documents), last, first_rule)
            width = 2 if first_rule + len(rules) <= 1 << 16 else 4
            packed = [symbols.astype(f"<u{width}").tobytes(), rules.astype(f"<u{width}").tobytes(), lengths.astype("<u4").tobytes()]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), values) for values in (keys, pa.array(sizes.astype(np.int32)))]
            numbers = [pa.array([n], pa.int32()) for n in (shard, width, first_rule)]
            columns = [numbers[0], pa.array([before]), *lists, *numbers[1:], *(pa.array([part], pa.binary()) for part in packed)]
            yield pa.RecordBatch.from_arrays(columns, names)
            before += int(sizes.sum())

    rows = docs.select(F.col(key_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(write_blocks, StructType([StructField(*field) for field in zip(names, types, strict=True)])).write.parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch], words: WordIds, end: np.ndarray) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Keys and ids of as many documents as fill a block."""
    keys, documents, size = [], [], 0
    for batch in batches:
        for part in text_slices(batch["text"], SLICE_BYTES):
            texts = batch["text"].slice(part.first, len(part)).to_pylist()
            found = words.encode(texts) if len(texts) > 1 else [words.encode_long(texts[0])]
            keys.append(batch["key"].slice(part.first, len(part)))
            documents += [np.append(ids, end) for ids in found]
            size += sum(map(len, found)) + len(found)
            if size >= BLOCK_IDS:
                yield pa.concat_arrays(keys), documents
                keys, documents, size = [], [], 0
    if keys:
        yield pa.concat_arrays(keys), documents


def read(spark: SparkSession, path: str, key_col: str = "doc_id", keys: list | None = None) -> DataFrame:
    """``key_col``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of the documents in a folder.

    ``ids`` is binary: unsigned, little-endian, 32 bits each. With ``keys`` only
    those documents are expanded, each from its own position in its block.
    """
    files = spark.read.parquet(path)
    if keys is not None:
        files = files.where(F.arrays_overlap("keys", F.lit(keys).cast(files.schema["keys"].dataType)))
    key = files.schema["keys"].dataType.elementType
    wanted = None if keys is None else set(keys)

    def expand_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist()):
            block, edges = Block(row), np.concatenate([[0], np.cumsum(row["sizes"])]).tolist()
            chosen = [at for at, found in enumerate(row["keys"]) if wanted is None or found in wanted]
            for low in range(0, len(chosen), 500):
                some = chosen[low : low + 500]
                columns = [
                    pa.array([row["keys"][at] for at in some], key_type),
                    pa.array([row["shard"]] * len(some), pa.int32()),
                    pa.array([row["before"] + edges[at] for at in some]),
                    pa.array([edges[at + 1] - edges[at] for at in some]),
                    pa.array([block.ids(edges[at], edges[at + 1]).tobytes() for at in some], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "shard", "place", "n_tokens", "ids"])

    key_type = to_arrow_type(key)
    schema = StructType([StructField("key", key), *(StructField(*f) for f in [("shard", IntegerType()), ("place", LongType()), ("n_tokens", LongType()), ("ids", BinaryType())])])
    # One row a file: the ids in all files before it.
    totals = spark.read.parquet(path).groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    found = files.mapInArrow(expand_blocks, schema).join(F.broadcast(offsets), "shard")
    return found.select(F.col("key").alias(key_col), (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids")
