"""Long chains of case edits that depend on one another."""

import random

import builders
from casework.operators import edits, resolve
from sequential import fold_case_edits


def test_a_thousand_dependent_edits_settle_in_few_rounds(spark, monkeypatch):
    pick = random.Random(5)
    day = lambda: f"2026-{pick.randint(1, 9):02d}-{pick.randint(1, 28):02d}"
    changes = [(i, "cases", "edit", 1, {pick.choice(["date_opened", "date_closed"]): day()} | pick.choice([{}, {"current_status": pick.choice(["", "OPEN"])}]))
               for i in range(1000)]
    cases = builders.cases(spark, [{"case_id": 1, "title": "Mill Road", "date_opened": builders.T0}])
    feed = builders.feed(spark, changes)
    rounds, write = [], resolve.written
    monkeypatch.setattr(resolve, "written", lambda df, name: rounds.append(name) or write(df, name))
    result = edits.edit_cases(cases, feed)
    state, accepted, _, _ = fold_case_edits(cases.toPandas(), feed.toPandas())
    got = result.decisions.where("_acc").select("change_id").collect()
    assert sorted(r.change_id for r in got) == accepted and 100 < len(accepted) < 900
    row = result.table.first()
    assert (row.date_opened, row.date_closed, row.current_status) == tuple(state[1][f] for f in ("date_opened", "date_closed", "current_status"))
    assert len(rounds) <= 3
