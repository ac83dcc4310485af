"""Near duplicates, components and fingerprints against brute force over small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.llm import fingerprints, near_dedup
from shoplens.llm.components import connected_components


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(edges, nodes) -> dict[int, int]:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (300, 301)]
    edges += [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(70)]
    want = groups(edges, {n for e in edges if e[0] != e[1] for n in e} | {7})
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n in got} and set(want) - set(got) <= {7} | {a for a, b in edges if a == b}


def copies_and_strangers() -> list[tuple[int, str]]:
    """A crowd of edited copies of one text, pairs of copies, and texts that share a long passage but nothing else."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    texts = []
    for _ in range(80):
        copy = list(base)
        for _ in range(draw.randrange(7)):
            copy[draw.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(40):
        own = [word() for _ in range(60)]
        texts += [" ".join(passage + own), " ".join(passage + own[:-2] + [word()])]
    texts += [texts[0], texts[0].upper(), "few words", "Few  words", "one"]
    draw.shuffle(texts)
    return list(enumerate(texts, start=10))


def test_groups_equal_brute_force(spark):
    docs = copies_and_strangers()
    sets = {i: shingles(t, 5) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(links, sets)
    found = near_dedup.find_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (want[r.doc_id] == r.doc_id) for r in found)


def test_links_within_a_crowd_of_strangers_are_found(spark):
    """Made-up edits of one text, each too far from nearly all others; every second one resembles the one before."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    base, docs = [word() for _ in range(400)], []
    for i in range(600):
        kept = dict(list(edits.items())[:2]) if i % 2 else {}
        edits = kept | {at: word() for at in draw.sample([p for p in range(5, 395, 10) if p not in kept], 6 - len(kept))}
        docs.append((i, " ".join(edits.get(at, w) for at, w in enumerate(base))))
    sets = {i: shingles(t, 5) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))]
    found = near_dedup.find_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(links, sets)


def test_awkward_texts_are_linked_with_nothing(odd_docs, no_docs):
    found = near_dedup.find_groups(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r.kept and r.component_id == r.doc_id for r in found)
    assert near_dedup.find_groups(no_docs).collect() == []


def test_fingerprints_estimate_the_overlap(spark):
    words = [f"w{i}" for i in range(4000)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:1000])), (3, " ".join(words)), (4, "other " * 9), (5, "tiny text"), (6, None), (7, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("f", fingerprints.sketch(F.col("text")))
    pairs = table.alias("a").join(table.alias("b"), F.expr("a.doc_id = 1 or a.doc_id = b.doc_id or a.doc_id = 6"))
    a, b = F.col("a.f"), F.col("b.f")
    got = {(r[0], r[1]): r[2:] for r in pairs.select("a.doc_id", "b.doc_id", fingerprints.resemblance(a, b), fingerprints.containment(b, a)).collect()}
    assert got[1, 3] == (1, 1) and got[5, 5] == (1, 1) and got[6, 7] == (1, 1) and got[1, 4][0] == 0 and got[6, 1][0] == 0
    assert abs(got[1, 2][0] - 0.25) < 0.05 and got[1, 2][1] > 0.99


def test_every_row_finds_its_follower(spark, no_docs):
    keys = [*range(-50, 3000), 10**9, 10**9 + 5, 7, None]
    docs = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string")
    follower = F.lead("text").over(fingerprints.followers())
    got = [(r.doc_id, r.next) for r in fingerprints.in_blocks(docs).withColumn("next", follower).where("borrowed = 0").collect()]
    order = sorted(keys, key=lambda k: (k is None, k or 0))
    assert sorted(got, key=str) == sorted([(k, f"t{n}") for k, n in zip(order, order[1:] + order[:1], strict=True)], key=str)
    assert fingerprints.in_blocks(no_docs).collect() == []


def test_one_far_off_key_leaves_blocks_small(spark):
    docs = spark.range(20_000).union(spark.range(10**15, 10**15 + 1)).selectExpr("id doc_id", "'' text")
    assert fingerprints.in_blocks(docs).groupBy("block").count().agg(F.max("count")).first()[0] < 2 * fingerprints.BLOCK_ROWS
