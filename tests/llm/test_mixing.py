"""Mixing of sources on small built documents, odd ones included."""

import collections
import re

from pyspark.sql import functions as F

from casework.llm import mixing

COLUMNS = "doc_id long, text string, source string, key string, size int"


def documents(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(5 + i % 60)), f"s{i % 4}", "x", 1) for i in range(300)]
    rows += [(300, None, "s0", "x", 1), (301, "", "s1", "x", 1), (302, "only\tthree\n words ", None, "x", 1), (302, "only\tthree\n words ", None, "x", 1),
             (303, "é\x0b\x0cb  c", "empty?", "x", 1), (304, None, "no words", "x", 1), (None, " ".join(["long"] * 9000), "s3", "x", 1)]
    return rows, spark.createDataFrame(rows, COLUMNS)


def shares(sizes, most=3):
    """Targets by the rule in words: hand out by weight, cut at the limit, hand out the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), float(sum(sizes.values()))
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_sources_reach_their_targets(spark):
    rows, docs = documents(spark)
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = collections.Counter()
    for _, text, source, *_ in rows:
        sizes[source] += count(text)
    want = shares(sizes)
    weight = lambda rank: rank % 3 + 1
    got = mixing.words_taken(docs, weight, block=8, shard_blocks=100).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, count(t)) for i, t, *_ in rows)
    source = {i: s for i, _, s, *_ in rows}
    taken = collections.Counter()
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6 * (1 + want[s])
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 16 for s in sizes)
    again = mixing.words_taken(docs.repartition(5), weight, block=8, shard_blocks=100).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in got) == sorted((r.doc_id or -1, r.taken) for r in again)


def test_mixed_texts_hold_the_words_taken(spark):
    _, docs = documents(spark)
    weight = lambda rank: rank % 3 + 1
    texts = mixing.mixed_texts(docs, weight, block=8, shard_blocks=100).collect()
    assert len({(r.shard, r.slot) for r in texts}) == len(texts)
    words = collections.Counter(w for r in texts for w in r.text.split(" "))
    for r in mixing.words_taken(docs, weight, block=8, shard_blocks=100).where("doc_id < 300").collect():
        assert sum(words[f"w{r.doc_id}_{k}"] for k in range(r.size)) == r.taken


def test_permutations_keep_every_number_once(spark):
    for size in (1, 2, 7, 100):
        moved = [r[0] for r in spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit("a"))).collect()]
        assert sorted(moved) == list(range(size)) and (size < 100 or moved != sorted(moved))


def test_no_documents_no_mix(spark):
    _, docs = documents(spark)
    assert mixing.words_taken(docs.limit(0), lambda rank: rank + 1).count() == 0
    empty = mixing.words_taken(docs.where("doc_id in (300, 301)"), lambda rank: rank + 1).collect()
    assert [(r.size, r.target, r.taken) for r in empty] == [(0, 0.0, 0)] * 2
