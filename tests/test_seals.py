"""Seals on custody transfers, against hashes computed row by row; tampered rows are made up here."""

import hashlib

from pyspark.sql import functions as F

from casework.operators import seals
from casework.plans import queries as Q
from casework.sources import read_table


def sealed_plainly(rows):
    last, place, out = {}, {}, {}
    for r in sorted(rows, key=lambda r: r.transfer_id):
        text = last.get(r.evidence_id, "")
        for name in seals.SEALED:
            v = r[name]
            if name == "transfer_timestamp" and v is not None:
                v = v.strftime("%Y-%m-%d %H:%M:%S.%f")
            text += "-" if v is None else f"{len(str(v).encode())}:{v}"
        last[r.evidence_id] = hashlib.sha256(text.encode()).hexdigest()
        place[r.evidence_id] = place.get(r.evidence_id, 0) + 1
        out[r.transfer_id] = (r.evidence_id, place[r.evidence_id], last[r.evidence_id])
    return out


def test_seals_equal_a_row_by_row_chain(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = read_table(spark, folder, "custody_log").collect()
        got = Q.seal_custody_log(spark, folder).collect()
        assert len(got) == len(rows)
        assert {r.transfer_id: (r.evidence_id, r.position, r.seal) for r in got} == sealed_plainly(rows)


def test_times_are_sealed_alike_with_and_without_fractions_in_any_time_zone(spark, sf001):
    log = read_table(spark, sf001, "custody_log").limit(3)
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = log.withColumn("transfer_timestamp", F.expr("timestamp_ntz'2026-03-08 02:30:00' + make_interval(0,0,0,0,0,0,transfer_id % 2 * 0.05)"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.transfer_id: r.seal for r in seals.seal_custody_log(times).collect()}
        assert got == {i: s[2] for i, s in sealed_plainly(times.collect()).items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tampering_breaks_the_seals_from_there_on(spark, sf001):
    log = read_table(spark, sf001, "custody_log")
    before = seals.seal_custody_log(log)
    item = before.where("position = 4").orderBy("transfer_id").first().evidence_id
    chain = [r.transfer_id for r in before.where(F.col("evidence_id") == item).orderBy("position").collect()]
    altered = log.withColumn("reason", F.when(F.col("transfer_id") == chain[1], "made up").otherwise(F.col("reason")))
    problems = lambda df: {r.transfer_id: r.problem for r in seals.broken_seals(df, before).collect()}
    assert problems(log) == {}
    assert problems(altered) == dict.fromkeys(chain[1:], "altered")
    assert problems(log.where(F.col("transfer_id") != chain[2])) == dict.fromkeys(chain[3:], "altered") | {chain[2]: "gone"}
