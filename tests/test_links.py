"""Linked-case clusters against a union-find over the same case–suspect pairs."""

from casework.operators import links
from casework.sources import read_table
from builders import table


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_suspect = {}
    for case, suspect in pairs:
        find(case)
        if suspect in by_suspect:
            a, b = find(case), find(by_suspect[suspect])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_suspect[suspect] = case
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_components_equal_union_find(spark, sf001):
    links_ = read_table(spark, sf001, "evidence_links")
    evidence = read_table(spark, sf001, "evidence")
    pairs = [(r.case_id, r.suspect_id) for r in
             links_.join(evidence, "evidence_id").select("case_id", "suspect_id").distinct().collect()]
    got = {r.case_id: (r.component_id, r.component_size)
           for r in links.case_link_components(links_, evidence).collect()}
    assert got == _union_find(pairs)


def test_a_long_chain_of_cases_is_one_component(spark):
    # case i and case i+1 share suspect i: a chain of 40 cases
    n = 40
    evidence = table(spark, "evidence", [{"evidence_id": i, "case_id": n - i, "type": "OTHER"}
                                         for i in range(n)])
    rows = [{"evidence_id": i, "suspect_id": i} for i in range(n)]
    rows += [{"evidence_id": i + 1, "suspect_id": i} for i in range(n - 1)]
    got = links.case_link_components(table(spark, "evidence_links", rows), evidence).collect()
    assert {(r.component_id, r.component_size) for r in got} == {(1, n)}
