"""Corpus operators on small built rows, odd ones included, against plain recomputation.

All texts, passwords and keys below are made up for the tests.
"""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casework.llm import exact_dedup, packing, quality, repeats, secrets, similar_texts, toxicity, vectors, warc, word_pairs
from casework.llm.samples import share_of

DOCS = "doc_id long, text string, kept string, score double"
WORDS = [a + b for a in ("ba", "ko", "ti", "ru", "se", "mo") for b in ("lan", "vik", "dor", "pes", "gum", "rit", "zal")]


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    base = prose(1)
    return [(1, base), (2, base), (2, base), (3, base + " end"), (4, None), (5, ""), (None, prose(2)), (6, prose(2)),
            (7, "two words"), (8, prose(3, 3000)), (9, "🙂 é\n\nx  y <|endoftext|> \t z"), (10, "a" * 1500)]


def test_one_document_of_each_text_stays(spark, odd_rows):
    docs = documents(spark, odd_rows)
    got = exact_dedup.equal_text_groups(docs).collect()
    groups = collections.defaultdict(list)
    for i, text in odd_rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(i)
    assert len(got) == len(odd_rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    kept = exact_dedup.drop_equal_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.equal_text_groups(docs.limit(0)).count() == 0
    smallest = {r.text_sha256: r.keep_id for r in exact_dedup.equal_text_groups(docs, keep="smallest").collect()}
    assert all(smallest[h] == min(i for i in ids if i is not None) for h, ids in groups.items())


def test_sequences_hold_every_token_once(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, odd_rows)
    rows = packing.pack_pieces(packing.token_pieces(docs, path, capacity=256), capacity=256).collect()
    library = Tokenizer.from_file(path)
    want = sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for _, t in odd_rows)
    long = sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.piece)
    assert np.frombuffer(b"".join(r.ids for r in long), "<u4").tolist() == \
        library.encode(dict(odd_rows)[8], add_special_tokens=False).ids + [2]
    assert sum(r.length for r in rows) == sum(map(len, want))
    for own in _by(rows, "sequence_id").values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), path)).count() == 0


def _by(rows, name):
    out = collections.defaultdict(list)
    for r in rows:
        out[r[name]].append(r)
    return out


def test_encoding_equals_the_library(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = word_pairs.encode_documents(documents(spark, odd_rows), path).collect()
    want = []
    for i, text in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i or 0, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got) == sorted(want)


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>" + prose(4, 400) + "</p>"
    pages = [(1, "http://a.example/ x", long), (2, None, long), (3, "http://b.example/", None), (4, "u", "short"),
             (5, "u", "short"), (6, "ü", prose(5, 3000)), (2 ** 60 + 1, "u", prose(6, 300)), (2 ** 60 + 3, "u", prose(6, 300))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(df, str(tmp_path / "archives"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if page_id == 1:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 2, None)
        elif page_id == 2 ** 60 + 1:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 2 ** 60 + 3, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)


def test_similar_texts_equal_brute_force(spark, odd_rows):
    base = prose(7, 200).split()
    rows = odd_rows + [(100 + k, " ".join(base[:3 * k] + ["other"] + base[3 * k:])) for k in range(12)]
    got = similar_texts.similar_texts(documents(spark, rows)).collect()

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == sorted((i or 0, n) for (i, _), n in zip(rows, links))
    assert {r.component_id for r in got if r.doc_id and r.doc_id >= 100} == {100}
    assert sum(r.kept for r in got if r.doc_id and r.doc_id >= 100) == 1
    assert similar_texts.similar_texts(documents(spark, rows).limit(0)).count() == 0


def test_short_similar_texts_are_linked(spark):
    rows = []
    for k in range(1000):
        n = 8 + k % 43
        words = [f"w{k}x{i}" for i in range(n + (n - 4) // 4)]
        rows += [(2 * k, " ".join(words[:n])), (2 * k + 1, " ".join(words))]  # 0.8 to 0.89 of the shingles in common
    got = similar_texts.similar_texts(documents(spark, rows)).collect()
    assert max(r.n_links for r in got) == 1
    assert sum(r.n_links for r in got) >= 0.998 * len(rows)


@pytest.mark.parametrize("shared, total", [(8, 10), (16, 20), (40, 50), (5, 10), (20, 40)])
def test_splits_of_large_groups_keep_short_similar_texts_together(shared, total):
    make = np.random.default_rng(3)
    splits = similar_texts.splits_for(shared / total, 0.999)
    slots = max(similar_texts.SLOTS, similar_texts.TOGETHER * splits)
    pairs = []
    for _ in range(5000):
        values = make.integers(0, 2 ** 64, total, dtype=np.uint64)
        half = (shared + total) // 2
        pairs += [np.sort(values[:half]), np.sort(np.concatenate([values[:shared], values[half:]]))]
    paths = similar_texts.split_paths(np.stack([similar_texts.signature(p, slots) for p in pairs]), splits)
    assert (paths[::2] == paths[1::2]).any(axis=1).mean() >= 0.999


@pytest.mark.parametrize("block", [2048, 7])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    make = np.random.default_rng(1)
    centres = make.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + make.normal(size=8) * 0.2).tolist()) for i in range(300)]
    rows += [(400, rows[0][1]), (401, [0.0] * 8), (402, None), (403, [float("nan")] + [1.0] * 7), (404, [1.0, None]), (405, [])]
    got = {r.vec_id: r for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_size=20).collect()}
    unit = np.array([v for _, v in rows[:301]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i, _ in rows[:301]] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(401, 406))
    assert all((r.vec_id == r.component_id) == r.kept for r in got.values())


def test_few_visits_find_nearly_all_similar_vectors(spark):
    make = np.random.default_rng(8)
    groups = make.normal(size=(40, 32))
    base = groups[make.integers(0, 40, 3000)] + make.normal(size=(3000, 32)) * 0.5
    near = base + make.normal(size=base.shape) * np.linalg.norm(base, axis=1, keepdims=True) * 0.05  # cosines from 0.95 to 0.98
    rows = np.concatenate([base, near])
    got = vectors.near_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>"), cell_size=60)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum() - len(rows)
    found = got.agg(F.sum("n_links")).first()[0]
    assert 0.9 * want <= found <= want


def test_large_tables_send_a_bounded_sample(spark):
    rows = spark.range(50_000, numPartitions=200)
    assert 800 < share_of(rows, 1000, "id").count() < 1200
    assert share_of(rows.select(F.lit(1).alias("id")), 1000, "id").count() in (0, 2000)
    assert share_of(rows.limit(0), 10, "id").count() == 0 and share_of(rows.limit(7), 10, "id").count() == 7


def check_passages(spark, rows, length):
    data = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for (doc_id, _), d in zip(rows, data):
        keep = bytearray(b"\1" * len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                keep[i:i + length] = bytes(length)
        runs = len("".join(map(str, keep)).replace("1", " ").split())
        want.append((doc_id or 0, len(d), keep.count(0), runs, hashlib.sha256(bytes(b for b, k in zip(d, keep) if k)).hexdigest()))
    got = repeats.repeated_passages(documents(spark, rows), length).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), r.kept_sha256)
                  for r in got) == sorted(want)


def test_repeated_passages_equal_brute_force(spark, odd_rows):
    shared = prose(9, 40)
    check_passages(spark, odd_rows + [(20, prose(10) + shared + prose(11)), (21, shared + prose(12)), (22, shared + "." + shared)], 100)


def test_passages_just_long_enough_are_removed_wherever_they_stand(spark):
    pick = random.Random(5)
    pool = [prose(k, 60) for k in range(4)] + ["ab" * 150, "é" * 90]
    rows = []
    for doc_id in range(120):
        text = ""
        for _ in range(pick.randrange(1, 5)):
            source = pick.choice(pool)
            at = pick.randrange(len(source) // 2)
            text += source[at:at + pick.choice([60, 97, 98, 99, 100, 101, 130, 250])] + pick.choice(["", "#", prose(1000 + pick.randrange(10 ** 6), 9)])
        rows.append((doc_id, text))
    check_passages(spark, rows, 98)


def test_passages_of_an_empty_table(spark):
    assert repeats.repeated_passages(documents(spark, [])).collect() == []


def test_secrets_are_found_and_replaced(spark):
    texts = ['my password = "abcdefgh1" ok', "AKIA" + "Q7" * 8, "x " + "0123456789abcdef" * 2, "token: short", None, "", prose(1)]
    docs = documents(spark, list(enumerate(texts)))
    found = docs.withColumn("found", secrets.secret_spans(docs["text"], secrets.fit(docs).chain))
    rows = found.select("doc_id", "found", secrets.redacted(F.col("text"), F.col("found")).alias("clean")).orderBy("doc_id").collect()
    base = [[(s.kind, s.start, s.end) for s in r.found if s.kind != "learned"] for r in rows]
    assert base == [[("assign", 3, 24)], [("access", 0, 20)], [("hex", 2, 34)], [], [], [], []]
    assert rows[0].clean == 'my password = "[secret]" ok' and rows[6].clean == texts[6]


def test_classifiers_tell_unseen_texts_apart():
    pick = random.Random(3)
    insult = lambda k: f"{prose(k)} {pick.choice(['clodpate', 'clodpole', 'numskull'])} {prose(-k)}"
    labels = np.array([k % 2 for k in range(200)], dtype=float)
    machine = toxicity.fit_machine([toxicity.text_terms(insult(k) if k % 2 else prose(k, 120)) for k in range(200)], labels)
    active = lambda t: [int(machine.column[x]) for x in toxicity.text_terms(t) if machine.column[x] >= 0]
    score = machine.score([active(insult(k) if k % 2 else prose(k, 120)) for k in range(1000, 1100)])
    assert ((score >= 0.7) == [k % 2 == 1 for k in range(100)]).mean() > 0.95
    junk = lambda k: "\n".join([prose(k, 9), *["%%% $$$ | | " * 5] * 6])
    model = quality.fit_texts([junk(k) if k % 2 else prose(k, 70) for k in range(200)], 1 - labels)
    score = model.score([junk(k) if k % 2 else prose(k, 70) for k in range(1000, 1100)] + [""])
    assert ((score[:-1] >= 0.5) == [k % 2 == 0 for k in range(100)]).mean() > 0.95 and 0 <= score[-1] <= 1
    assert quality.fit_texts([], np.zeros(0)).score(["x"])[0] == 0.5


def test_quality_learns_from_the_ends_of_long_texts(spark):
    # Made up: good and bad texts open with the same 25,000 characters and differ after them.
    opening = "\n".join(prose(k, 70) for k in range(80))
    junk = "\n".join(["%%% $$$ | | " * 5] * 400)
    assert len(opening) > 25_000
    rows = [(k, opening + "\n" + (junk if k % 2 else prose(k, 70))) for k in range(24)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(24)], "doc_id long, label int")
    model = quality.fit(docs, labels)
    assert ((model.score([junk, prose(99, 70)]) >= 0.5) == [False, True]).all()


def test_classifiers_without_labels_score_every_row(spark, odd_rows):
    docs = documents(spark, odd_rows)
    labels = spark.createDataFrame([], "doc_id long, label int")
    scored = docs.select(toxicity.toxicity(docs["text"], toxicity.fit(docs, labels)).alias("t"),
                         quality.quality(docs["text"], quality.fit(docs, labels)).alias("q")).collect()
    assert {(r.t, r.q) for r in scored} == {(0.5, 0.5)} and len(scored) == len(odd_rows)
