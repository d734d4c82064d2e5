"""Personal data, hard negatives and fill-in-the-middle against brute force and exact round trips, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from renta.llm import fill_in_middle as fim
from renta.llm import hard_negatives as hn
from renta.llm import jobs
from renta.llm import personal_data as pii

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, m string, n string"
# Made up for the test, like all texts, numbers and addresses below.
ODD = [None, "", "  ", "one", " a  b\n", "日本語 テキスト 12 é", "holds <S> itself", "x" * 70_000 + " y", "a b c d", "<", "<P", "w " * 30_000]


def test_rank_index_is_exact():
    rng = np.random.default_rng(3)
    for steps in ([], [5], rng.integers(0, 9, 20_000), [0] * 9000, rng.choice([1, 2, 50_000], 12_000, p=[0.6, 0.39, 0.01])):
        offsets = np.cumsum(np.array(steps, np.int64))
        index = fim.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
    even = fim.RankIndex(np.arange(100_000) * 6)
    assert even.lines.shape[1] == -(-100_000 // fim.SEGMENT)


@pytest.mark.parametrize("percent, suffix_first", [(50, 80), (100, 0), (100, 100)])
def test_fill_in_middle_equals_brute_force(spark, percent, suffix_first):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["ta", "ri\n", "été", " on"]) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    rows = [(i, t, "kept", "kept", "kept") for i, t in enumerate(texts)] + [(None, "no id at all", "", "", ""), (20, "repeats an id", "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    made = fim.fill_in_middle(docs, docs.columns, percent=percent, suffix_first=suffix_first)
    got = made.select("*", fim.original(F.col("form"), F.col("output")).alias("back")).collect()
    assert len(got) == len(rows) and got[0].row.asDict().keys() == {"doc_id", "text", "row", "m", "n"}
    for r in got:
        text = r.row.text or ""
        parts = TOKEN.findall(text)
        sha = hashlib.sha256(f"42:{'' if r.row.doc_id is None else r.row.doc_id}".encode()).hexdigest()
        h = [int(sha[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(parts) + 1), h[1] % (len(parts) + 1)))
        p, m, s = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
        if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < suffix_first:
            expected = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
        else:
            expected = ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(parts), *expected, text)


def brute_negatives(rows, anchors, k=5):
    points = [(i, label, np.floor(256 * np.array(v, np.float64))) for i, label, v in rows]
    out = set()
    for i, label, v in points:
        if i % anchors:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in points if j != i)
        for p, positive, _ in [x for x in scored if x[2] == label][:k]:
            near = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:k]
            out |= {(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("slab, leaf, fanout, width", [(20_000, 256, 16, 6), (90, 8, 3, 2), (150, 16, 4, 12)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, slab, leaf, fanout, width):
    monkeypatch.setattr(hn, "SLAB", slab)
    rng = np.random.default_rng(width)
    centres = rng.normal(0, 0.3, (4, width))
    rows = [(i, int(rng.integers(4)), (centres[i % 4] + rng.normal(0, 0.1, width)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 4, rows[7][2]) for i in range(60)]  # ties
    odd = [(None, 1, rows[0][2]), (900, None, rows[0][2]), (1000, 1, None), (1100, 1, [None] * width), (1200, 1, [float("nan")] * width),
           (1300, 1, [float("inf")] * width), (20, rows[20][1], rows[20][2])]
    vectors = spark.createDataFrame([(*r, "kept") for r in rows + odd], "vec_id long, label int, embedding array<float>, low string")
    exact = [(i, label, np.array(v, np.float32)) for i, label, v in rows]
    got = hn.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    expected = brute_negatives(exact, 20)
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected
    tree = hn.RTree(np.arange(460), np.zeros(460, np.int64), np.array([v for _, _, v in exact]))
    assert sorted(tree.ids) == list(range(460)) and len(tree.boxes[0][0]) == -(-460 // hn.LEAF)


def test_deep_tree_search(monkeypatch):
    monkeypatch.setattr(hn, "LEAF", 8)
    monkeypatch.setattr(hn, "FANOUT", 3)
    rng = np.random.default_rng(1)
    vectors, labels, ids = rng.integers(-9, 9, (500, 3)).astype(float), rng.integers(0, 3, 500), np.arange(500)
    tree = hn.RTree(ids, labels, vectors)
    assert len(tree.boxes) > 3
    low, high = np.full(50, -40), np.full(50, 60)
    anchor, found, score = tree.search(ids[:50], labels[:50], vectors[:50], low, high, 4, False)
    got = [[] for _ in range(50)]
    for a, f, s in zip(anchor, found, score):
        got[a].append((-s, f))
    for a in range(50):
        s = vectors @ vectors[a]
        assert got[a] == sorted((-s[j], j) for j in ids if labels[j] != labels[a] and -40 <= s[j] <= 60)[:4]


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).count() == 0


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def luhn(d):
        return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(int(c) for c in reversed(d))) % 10 == 0

    digits = {"card": lambda d: 14 <= len(d) <= 19 and luhn(d), "phone": lambda d: 10 <= len(d) <= 15}
    found = []
    for place, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            if kind == "ip" and max(int(p) for p in m.group().split(".")) > 255 or kind in digits and not digits[kind](re.sub("[^0-9]", "", m.group())):
                continue
            found.append((m.start(), place, m.end(), kind))
    return [(s, e, kind) for s, _, e, kind in sorted(found)]


def test_forms_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "1", "12", "255.", "300.", "10.0.0.1", "+", "+1 ", "(017) ", "555-7713", "4111111111111111",
             "4111 1111 1111 1111", "é", "٣", "\n", "x@y.z", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pii.base_spans(text) == plain_spans(text), text
    for long in ("a" * 500_000, "1" * 500_000, "@" * 200_000, "1." * 200_000, "+1" * 200_000, "5 " * 200_000, "1.2.3." + "4" * 5000):
        pii.find(long)


def test_contexts_tell_unseen_identifiers(spark):
    calls = [f"text {i} please call me at +1 ({200 + i}) 555-01{i:02d} after lunch" for i in range(12)]
    hidden = ["you may call me at 555 0199 42 after lunch", "try call me at 555-019-977 after eight", "paid 555,019,955 for it after lunch"]
    orders = [f"order number {10**7 + i} was sent" for i in range(20)]
    rows = [(i, t, "kept", "kept", "kept") for i, t in enumerate(calls + hidden + orders + ODD)] + [(3, calls[3], "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA.replace("m string, n string", "base string, at string"))
    got = pii.personal_data(docs, docs.columns).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.row.text or ""
        assert [(s.start, s.end, s.kind) for s in r.base] == plain_spans(text)
        new = [(text[s.start : s.end], s.kind) for s in r.spans if s not in r.base]
        expected = {hidden[0]: [("555 0199 42", "phone")], hidden[1]: [("555-019-977", "phone")]}
        assert new == expected.get(text, []) and len(r.spans) == len(r.base) + len(new)


def test_span_text(spark):
    rows = spark.createDataFrame([(0, "ask a@b.cd or 10.0.0.1")], "doc_id long, text string")
    assert pii.personal_data(rows, ["doc_id"]).select(pii.spans_text("spans")).first()[0] == "email:4:10,ip:14:22"
    assert pii.personal_data(rows.limit(0), ["doc_id"]).count() == 0


def test_whole_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").dropDuplicates(["doc_id"]).collect()}
    rows = [r for r in jobs.document_personal_data(spark, folder).collect()]
    assert {r.doc_id for r in rows} == set(texts) and sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 0
    plain = {hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, e, k in plain_spans(t)).encode()).hexdigest() for t in texts.values()}
    assert all(r.base_sha256 in plain for r in rows)
    for r in jobs.fill_in_middle_texts(spark, folder).collect():
        assert r.restored_sha256 in {hashlib.sha256(t.encode()).hexdigest() for t in (texts[r.doc_id], "")} or r.doc_id is None
