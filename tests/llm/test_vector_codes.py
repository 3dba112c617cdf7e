"""Vector codes against a search through all entries."""

import collections

import numpy as np
import pytest

from casework.llm import vector_codes


def full_search(parts, entries):
    apart = ((parts[:, None, :] - entries[None]) ** 2).sum(axis=2)
    entry = apart.argmin(axis=1)
    return entry, apart[np.arange(len(parts)), entry]


@pytest.mark.parametrize("spread", [2, 1000])
def test_nearest_entries_equal_a_full_search(spread):
    make = np.random.default_rng(spread)
    entries, parts = make.integers(-spread, spread, (40, 4)), make.integers(-spread, spread, (500, 4))
    entry, distance = vector_codes.Codebook(entries).nearest(parts)
    want, apart = full_search(parts, entries)
    assert entry.tolist() == want.tolist() and distance.tolist() == apart.tolist()


def test_codes_equal_plain_recomputation(spark):
    make = np.random.default_rng(5)
    vectors = {i: make.normal(size=8).round(3).tolist() for i in range(400, 0, -1)}
    rows = [(i, v, None if i % 5 == 0 else i % 3) for i, v in vectors.items()]
    odd = [(500, None, 1), (501, [float("nan")] + [0.0] * 7, 1), (502, [None] * 8, 1), (503, [float("inf")] * 8, None)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, code string, error int")
    codes, books = vector_codes.vector_codes(df, parts=2, size=20, rounds=3, scale=100)
    got = {r.vec_id: r for r in vector_codes.with_label_errors(codes).collect()}
    whole = np.floor(np.array([vectors[i] for i in sorted(vectors)]) * 100).astype(int)
    code, error = [""] * len(whole), np.zeros(len(whole), dtype=int)
    for p in range(2):
        own = whole[:, 4 * p:4 * p + 4]
        entries = own[:20].copy()
        for _ in range(3):
            entry, _ = full_search(own, entries)
            for e in set(entry.tolist()):
                entries[e] = own[entry == e].sum(axis=0) // (entry == e).sum()
        assert books[p].tolist() == entries.tolist()
        entry, apart = full_search(own, entries)
        code, error = [c + f"{e:02x}" for c, e in zip(code, entry)], error + apart
    assert [(got[i].code, got[i].error) for i in sorted(vectors)] == list(zip(code, error.tolist())) and len(got) == 400
    sums = collections.Counter()
    for r in got.values():
        sums[r.label] += r.error
    assert all(r.label_error == sums[r.label] for r in got.values())


def test_few_empty_and_repeated_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    codes, _ = vector_codes.vector_codes(spark.createDataFrame([], schema))
    assert codes.count() == 0
    rows = [(1, [1.0] * 4), (1, [1.0] * 4), (2, []), (3, [2.0] * 3), (None, [1e30] * 4)]
    codes, _ = vector_codes.vector_codes(spark.createDataFrame(rows, schema), rounds=1)
    got = sorted((r.vec_id or 9, r.code) for r in codes.collect())
    assert [g[0] for g in got] == [1, 1, 2, 3, 9] and got[0] == got[1]
