"""Allow and block lists of web addresses.

A rule names a host and the beginning of a path. All rules form one trie: first
the host's labels from the right (``com``, ``example``, ``www``), then the
path's segments. Walking an address down the trie meets every rule that fits,
and the longest decides, so a narrow allow entry can sit inside a wide block.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; ``path`` starts with ``/`` (or is empty: any address)."""

    verdict: str
    host: str
    path: str


# Keys of a node for what isn't a label or a segment; those are strings.
_PATHS, _RULES = 0, 1


def _labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts: host labels from the right, then whole path segments.

    The last piece of a rule's path may be cut short (``/en`` also begins
    ``/english``); it is kept as text beside the segments. Of rules for the
    same place ``block`` wins.
    """
    root: dict = {}
    for rule in sorted(set(rules)):
        node = root
        for label in _labels(rule.host.lower()):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        *whole, rest = rule.path.split("/")
        for segment in whole:
            node = node.setdefault(segment + "/", {})
        node.setdefault(_RULES, {})[rest] = tuple(rule)
    return root


def match(trie: dict, host: str, path: str) -> Rule | None:
    """The longest fitting rule by the length of host and path; of equally long ones the longer host."""
    best: tuple[tuple[int, int], tuple] | None = None
    node: dict | None = trie
    labels = iter(_labels(host))
    while node is not None:
        place, at = node.get(_PATHS), 0
        while place is not None:
            for rest, rule in place.get(_RULES, {}).items():
                size = (len(rule[1]) + len(rule[2]), len(rule[1]))
                if path.startswith(rest, at) and (best is None or size > best[0]):
                    best = (size, rule)
            end = path.find("/", at) + 1
            place, at = (place.get(path[at:end]), end) if end else (None, at)
        node = node.get(next(labels, _RULES))
    return Rule(*best[1]) if best else None


def filter_urls(
    pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; the path goes on from there up to ``?`` or
    ``#``. A NULL address or one without ``://`` has both empty and meets no
    rule. Where no rule fits, ``rule`` is NULL and ``verdict`` is ``default``.
    Existing columns of the four names are replaced; repeated rows stay.

    The trie is broadcast: rule lists are kept by people and do not grow with
    the pages. Addresses are judged in Arrow batches without a shuffle.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("struct<rule: string, verdict: string>")
    def judge(host, path):
        found = [match(trie.value, h, p) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(
            {
                "rule": [r and r.host + r.path for r in found],
                "verdict": [r.verdict if r else default for r in found],
            },
            dtype=object,
        )

    def part(group: int):
        found = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
        return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") if group == 1 else found

    judged = pages.withColumns({"host": part(1), "path": part(2)}).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
