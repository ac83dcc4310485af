"""Mix a corpus to target weights by domain.

Documents needn't belong to one domain: a classifier, learned from labelled
texts, gives each a share in every domain. What is sought is a rate per document,
how often it should be used, so that the expected tokens of every domain match
the targets. That is a least-squares problem with one unknown per document and
one equation per domain, solved by projected gradient steps. A step needs only
the domains' totals, which tasks sum up, and a document's rate follows from its
shares and the steps so far, so no rate is ever stored or sent around.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import saved
from shoplens.llm.samples import bounded_sample
from shoplens.llm.words import sums_by_text, text_of, text_slices

BUCKETS = 1 << 16
TRAIN_ROWS = 8_000
PASSAGE_WORDS = 50  # passages of a text are classified one by one, as a text can change its domain
TOLERANCE = 1e-3  # of all wanted tokens, by which a domain may miss its target
LEAST_GAIN = 1e-3  # share of the miss that a step must take away

_log = logging.getLogger(__name__)


class Domains(NamedTuple):
    """``scores``: log probability of a word's bucket by domain (rows: buckets); ``prior``: of the domain."""

    names: tuple[str, ...]
    scores: np.ndarray
    prior: np.ndarray


class Plan(NamedTuple):
    """Gradient steps (rows) from rate 1 for every document, and the tokens by domain that they lead to."""

    steps: np.ndarray
    least_rate: float
    expected: np.ndarray
    targets: np.ndarray


def fit_domains(docs: DataFrame, domain_col: str, key_col: str = "doc_id", text_col: str = "text", rows: int = TRAIN_ROWS) -> Domains:
    """Word counts by domain from about ``rows`` of the documents with a known domain (all, where there are fewer).

    Without any such text there are no domains.
    """
    sample = bounded_sample(docs, key_col, domain_col, rows).select(F.col(key_col).alias("_key"), F.col(domain_col).alias("domain"))
    texts = docs.select(F.col(key_col).alias("_key"), F.col(text_col).alias("text")).join(F.broadcast(sample), "_key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                words, bounds = part.lower().words()
                labels = batch["domain"].slice(part.first, len(part)).dictionary_encode()
                of = labels.indices.to_numpy()[text_of(bounds)].astype(np.int64)
                found, n = np.unique(of * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [labels.dictionary.take(pa.array(found // BUCKETS)), pa.array((found % BUCKETS).astype(np.int32)), pa.array(n)], ["domain", "bucket", "n"]
                )

    counted = texts.select("domain", "text").mapInArrow(count, "domain string, bucket int, n long")
    found = counted.groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most BUCKETS rows a domain
    names = tuple(sorted(found["domain"].unique()))
    counts = np.full((BUCKETS, len(names)), 0.1)
    counts[found["bucket"], found["domain"].map(names.index)] += found["n"]
    return Domains(names, np.log(counts / counts.sum(axis=0)), np.log(counts.sum(axis=0) / counts.sum()))


def memberships(docs: DataFrame, domains: Domains, text_col: str = "text") -> Column:
    """Per text its ``tokens`` (words) and ``shares`` (the domains' posterior probabilities, in the order of
    their names, as the mean over the text's passages).

    A text without words, or NULL, has no tokens and the domains' prior shares.
    """
    model = docs.sparkSession.sparkContext.broadcast((domains.scores.astype(np.float32), domains.prior))

    @F.arrow_udf("struct<tokens: long, shares: array<double>>")
    def describe(column: pa.Array) -> pa.Array:
        scores, prior = model.value
        tokens, shares = [], []
        for part in text_slices(column):
            words, bounds = part.lower().words()
            n = np.diff(bounds)
            starts = np.concatenate([np.arange(a, b, PASSAGE_WORDS) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            edges = np.append(starts, len(words)).astype(np.int64)
            of = scores[(words % np.uint64(BUCKETS)).astype(np.int64)].astype(np.float64)
            told = prior + np.stack([sums_by_text(of[:, d], edges) for d in range(len(prior))], axis=1)
            odds = np.exp(told - told.max(axis=1, keepdims=True))
            odds *= np.diff(edges)[:, None] / odds.sum(axis=1, keepdims=True)
            passages = np.searchsorted(starts, bounds)
            share = np.stack([sums_by_text(odds[:, d], passages) for d in range(len(prior))], axis=1)
            tokens.append(n)
            shares.append(np.where(n[:, None] > 0, share / np.maximum(n, 1)[:, None], np.exp(prior)))
        flat = np.concatenate([s.ravel() for s in shares]) if shares else np.zeros(0)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(flat), len(prior)).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(tokens) if tokens else np.zeros(0, np.int64)), lists], ["tokens", "shares"])

    return describe(F.coalesce(F.col(text_col), F.lit("")))


def follow(shares: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """The rates after some steps, each projected back onto the allowed range."""
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(rates - shares @ step, least)
    return rates


def plan_rates(members: DataFrame, weights: np.ndarray, least_rate: float = 0.0) -> Plan:
    """Find rates for documents with ``tokens`` and ``shares`` so that domains get tokens in proportion to ``weights``.

    Rates start at 1 and the wanted total is the least at which no domain with a weight
    has to shrink. Each step goes down the gradient of the squared misses, scaled by how
    the domains overlap in documents whose rate can still fall, and is halved where it
    brings nothing. It ends when all targets are met. Where they can't be, as when every document
    belongs to two domains of which one is unwanted, it ends as close as steps come.
    """
    size = len(weights)

    def totals(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens by domain, and the sums of tokens x share x share over all documents and those above the least rate."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + size**2)
            for batch in batches:
                shares = batch["shares"].flatten().to_numpy().reshape(-1, size)
                rates = follow(shares, steps, least_rate)
                tokens = batch["tokens"].to_numpy()[:, None] * shares
                free = np.where(rates > least_rate, 1.0, 0.01)[:, None]  # those at the limit may rise again
                total += np.concatenate([rates @ tokens, ((free * tokens).T @ shares).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "n"])

        summed = members.select("tokens", "shares").mapInArrow(add, "at int, n double").groupBy("at").agg(F.sum("n").alias("n"))
        sums = summed.toPandas().sort_values("at")["n"].to_numpy()
        return (sums[:size], sums[size:].reshape(size, size)) if len(sums) else (np.zeros(size), np.zeros((size, size)))

    steps = np.zeros((0, size))
    expected, overlap = totals(steps)
    if not expected[weights > 0].sum():
        return Plan(steps, least_rate, expected, expected)
    targets = weights * (expected[weights > 0] / weights[weights > 0]).max()
    length = 1.0
    while length > 0.01 and np.abs(expected - targets).max() > TOLERANCE * targets.sum():
        ridge = 1e-9 * np.trace(overlap) * np.eye(size)
        step = np.linalg.solve(overlap + ridge, expected - targets)
        reached, next_overlap = totals(np.vstack([steps, length * step]))
        if np.linalg.norm(reached - targets) > (1 - LEAST_GAIN) * np.linalg.norm(expected - targets):
            length /= 2
            continue
        steps, expected, overlap, length = np.vstack([steps, length * step]), reached, next_overlap, min(1.0, 2 * length)
    return Plan(steps, least_rate, expected, targets)


def rate(docs: DataFrame, plan: Plan, shares_col: str = "shares") -> Column:
    """A document's rate from its shares."""
    steps = docs.sparkSession.sparkContext.broadcast(plan.steps)
    least = plan.least_rate

    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy()
        return pa.array(follow(flat.reshape(len(column), -1), steps.value, least) if len(column) else flat)

    return of(shares_col)


def tempered(tokens: Mapping[str, float], power: float) -> dict[str, float]:
    """Weights that favour small domains: shares of the tokens to a power below 1, normalised."""
    raised = {name: n**power for name, n in tokens.items()}
    return {name: n / sum(raised.values()) for name, n in raised.items()}


def mix(
    docs: DataFrame,
    domain_col: str = "lang",
    weights: Mapping[str, float] | None = None,
    power: float = 0.5,
    key_col: str = "doc_id",
    text_col: str = "text",
    least_rate: float = 0.0,
) -> DataFrame:
    """Add ``tokens``, ``shares`` (by domain name), ``rate`` and ``copies`` to every row of ``docs``.

    ``weights`` give the wanted share of tokens by domain; without them, the
    present shares are tempered by ``power``. Domains that ``weights`` leave out are
    unwanted. With ``least_rate=1`` no document is dropped, at the price of targets that
    need fewer tokens of a domain. ``copies`` is the rate rounded up or down by a hash of the
    key, in such proportion that the totals hold. Rows with a NULL domain take
    part by their text; where no domain is known at all, every document is used once. Columns of the four names are replaced. The expected and
    the wanted tokens of every domain are logged, as a warning where they differ.
    """
    domains = fit_domains(docs, domain_col, key_col, text_col)
    if not domains.names:
        words = F.size(F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[ \t-\r]+"), lambda word: word != "")).cast("long")
        return docs.withColumns({"tokens": words, "shares": F.expr("cast(map() as map<string,double>)"), "rate": F.lit(1.0), "copies": F.lit(1)})
    members = saved(docs.select(memberships(docs, domains, text_col).alias("m")).select("m.*"), "memberships")
    if weights is None:
        sums = members.select(*[F.sum(F.col("tokens") * F.col("shares")[i]) for i in range(len(domains.names))]).first()
        weights = tempered(dict(zip(domains.names, sums, strict=True)), power)
    plan = plan_rates(members, np.array([weights.get(name, 0.0) for name in domains.names]), least_rate)
    for name, expected, target in zip(domains.names, plan.expected, plan.targets, strict=True):
        missed = abs(expected - target) > 0.01 * target
        _log.log(logging.WARNING if missed else logging.INFO, "%s: %.0f tokens expected, %.0f wanted", name, expected, target)
    lot = F.pmod(F.xxhash64(F.col(key_col), F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    names = F.array(*[F.lit(name) for name in domains.names])
    return (
        docs.withColumn("_m", memberships(docs, domains, text_col))
        .withColumns({"tokens": F.col("_m.tokens"), "shares": F.map_from_arrays(names, F.col("_m.shares")), "rate": rate(docs, plan, "_m.shares")})
        .drop("_m")
        .withColumn("copies", F.floor(F.col("rate") + lot).cast("int"))
    )
