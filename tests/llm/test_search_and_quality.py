"""Lexical search, hard negatives and text quality against brute-force versions, on small tables with odd rows.

All texts, labels and vectors are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import negatives, quality, search

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll ledge marsh north ocean prairie".split()
DOCS = "doc_id long, text string, key string, m string, terms string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) * pick.randrange(1, 3) for _ in range(n))


def _terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _ranked(docs, items, k):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    n, length = sum(c.total() > 0 for c in counts.values()), sum(c.total() for c in counts.values())
    holders, rows = Counter(t for c in counts.values() for t in c), []
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * c.total() * n // length
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if t in c)
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("small", [False, True])
def test_ranked_search(spark, monkeypatch, small):
    docs = [(i, _text(i % 50, 5 + i % 90)) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,\n"), (303, "ÉTÉ été Zoë2 x_y"), (304, "amber " * 300000), (305, "a" * 3000000)]
    items = [(1, "Amber cedar, amber!"), (2, _text(3, 40)), (3, "été ÉTÉ zoë2"), (4, None), (5, "unknown"), (6, ""), (None, "x y")]
    if small:
        # Many rounds, blocks and calls, as for large tables.
        for name, value in (("ROUND_BYTES", 150), ("BLOCK", 7), ("CALL", 20)):
            monkeypatch.setattr(search, name, value)
    table = spark.createDataFrame([(i, t, "k", "m", "t", "s") for i, t in docs], DOCS).repartition(4)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = search.rank(table, asked, k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    by = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted((tuple(r) for r in got.collect()), key=by) == sorted(_ranked(docs, [i for i in items if i[0]], 7), key=by) + [
        (None, *r[1:]) for r in _ranked(docs, [(0, "x y")], 7)]
    assert search.rank(table.limit(0), asked).count() == search.rank(table, asked.limit(0)).count() == 0


def _mined(rows, anchors, positives, k):
    out, whole = [], {i: np.floor(np.array(v) * 256).astype(int) for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    for a in anchors:
        scores = sorted((-int(whole[a] @ whole[i]), i) for i in whole if i != a)
        for p, positive in [s for s in scores if labels[s[1]] == labels[a]][:positives]:
            inside = [(n, i) for n, i in scores if labels[i] != labels[a] and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives(spark, monkeypatch, small):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(6, 20)) * np.linspace(2, 0.1, 20)
    rows = [(i, int(i % 5), (centres[i % 6] + random_.normal(size=20) * 0.4).tolist()) for i in range(900)]
    rows += [(900 + i, int(i % 2), rows[7][2]) for i in range(40)] + [(950, 1, [0.0] * 20), (1000, 9, rows[8][2])]
    odd = [(2000, None, rows[0][2]), (2100, 1, None), (2200, 1, [float("nan")] * 20), (2300, 1, [1.0]), (2400, 1, [None] * 20)]
    if small:
        for name, value in (("ROUND", 5), ("ANCHORS", 2), ("ROWS", 50)):
            monkeypatch.setattr(negatives, name, value)
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, id string").repartition(3)
    got = negatives.hard_negatives(table, F.col("vec_id") % 50 == 0, positives=4, negatives=6)
    assert sorted(tuple(r) for r in got.collect()) == _mined(rows, [i for i, _, _ in rows if i % 50 == 0], 4, 6)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_threshold_join_finds_every_pair():
    random_ = np.random.default_rng(1)
    for spread, size in ((1, 40), (3, 40), (0, 40), (1, 2 ** 28)):
        values = np.floor(random_.normal(size=(300, 21)) * size * np.exp(-spread * np.arange(21) / 5))[:, ::-1]
        asked, rows = negatives.Vectors(values[:30]), negatives.Vectors(values)
        scores = values[:30].astype(int) @ values.astype(int).T
        for share in (0.9, 0.5, 0.1, -0.5):
            least = share * scores.max(axis=1)
            one, other, found = negatives.pairs_at_least(asked, rows, least)
            assert {(a, b): s for a, b, s in zip(one, other, found)} == {
                (a, b): scores[a, b] for a, b in zip(*np.nonzero(scores >= least[:, None]))}


def _junk(seed, n):
    pick, text = random.Random(seed), _text(seed, n)
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), " ".join([pick.choice(WORDS)] * n),
            re.sub(" ", lambda _: pick.choice(["%% ", "## ", "&& "]), text)][seed % 4]


def test_quality_learns_from_good_and_unlabelled_texts(spark):
    rows = [(i, _junk(i, 40) if i % 5 == 0 else ". ".join(_text(i + j, 7).capitalize() for j in range(6))) for i in range(1500)]
    docs = spark.createDataFrame(rows + [(1500, None), (1501, "")], "doc_id long, text string")
    model = quality.train(docs.where("doc_id < 1000 or doc_id >= 1500"), docs.where("doc_id < 500 and doc_id % 5 <> 0"))
    assert 0.7 < model.prior < 0.9
    scored = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and scored[1500] == scored[1501]
    assert sum((scored[i] >= quality.THRESHOLD) == (i % 5 != 0) for i in range(1000, 1500)) >= 490
    assert quality.train(docs.limit(0), docs) is None and quality.train(docs, docs.limit(0)) is None


def test_quality_features_of_long_and_short_texts():
    text = _text(1, 90000)
    long, joined = quality.features([text]), quality.features(["", text[:2000], "", "A1!"])
    assert np.allclose(long, quality.features([text + " "]), atol=0.01) and len(text) > 2 * (1 << 18)
    assert np.allclose(joined[1], quality.features([text[:2000]])[0]) and not joined[0].any() and joined[3].any()
