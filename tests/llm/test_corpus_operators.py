"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts, labels, vectors and pages are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelscope.llm import (fingerprints, languages, lines, mixing, packing, pages, simhash, tokens, toxicity,
                           vectors)
from reelscope.llm.compressed import compress, expand
from reelscope.llm.ordering import running_total, with_neighbours
from reelscope.operators import components

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
DOCS = "doc_id long, text string, lang string, source string, _mark string, key string"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll ledge marsh north ocean prairie".split()


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Distinct texts, copies, near copies, nulls, empty and very long texts, and odd white space."""
    texts = [_text(i, 60) for i in range(40)] + [_text(3, 60)] * 5 + [_text(3, 59) + " changed"] * 2
    return texts + [None, "", " ", "\n\n", "a  b \n c", "é \U0001F600 x", _text(99, 60000), "one", "<|endoftext|> x"]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, None, [None, "a", "b"][i % 3] if i % 2 else "hot", "x", "y") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_neighbours_and_running_totals(spark):
    ids = random.Random(1).sample(range(100000), 3000)
    rows = spark.createDataFrame([(i, i % 7) for i in ids], "id long, v long").repartition(9)
    got = {r["id"]: (r["following"], r["preceding"]) for r in
           with_neighbours(rows, F.col("id"), ["id"], preceding=True).collect()}
    order = sorted(ids)
    assert len(got) == len(ids)
    for before, now, after in zip([None, *order], order, [*order[1:], None]):
        assert (got[now][0] and got[now][0]["id"], got[now][1] and got[now][1]["id"]) == (after, before)
    last = with_neighbours(rows, F.col("id"), ["id"], circular=True).where(F.col("id") == order[-1]).first()
    assert last["following"]["id"] == order[0]
    summed = running_total(rows.withColumn("g", F.lit(None).cast("string")), ["g"], F.expr("id div 9000"),
                           [F.col("id")], "v", "before").collect()
    total = 0
    for row in sorted(summed, key=lambda r: r["id"]):
        assert row["before"] == total
        total += row["v"]


def test_fingerprints(docs, none, odd_texts):
    ranks = fingerprints.entropy_ranks(docs)
    made = fingerprints.digests([t or "" for t in odd_texts], ranks)
    rows = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), ranks).alias("f")).collect()
    assert all(r["f"] == made[r["doc_id"]] for r in rows)
    assert made[3] == made[40] and fingerprints.likeness(made[3], made[45]) > 0.8
    assert fingerprints.likeness(made[3], made[4]) < 0.2
    assert fingerprints.likeness("", "") == 1 and fingerprints.likeness(made[3], "") == 0
    assert fingerprints.entropy_ranks(none).shape == (1001,)
    assert [r[0] for r in docs.where("doc_id < 3").select(expand(compress(F.col("text")))).collect()]


def test_fingerprints_compare_texts_of_any_two_lengths(docs):
    ranks = fingerprints.entropy_ranks(docs)
    text, other = _text(70, 400), _text(71, 400)

    def alike(one, two):
        return fingerprints.likeness(*fingerprints.digests([one, two], ranks))

    assert alike(text[:250], text[:260]) > 0.8
    assert all(alike(text[:n], text[:n * 9 // 10]) > 0.6 for n in range(40, 1200, 20))
    assert all(alike(text[:n], other[:n]) < 0.25 for n in range(40, 1200, 20))
    # No window of a run of one character is rare enough to be selected.
    assert alike("a" * 300 + "b", "a" * 240 + "b") > 0.8


def test_languages(spark, none):
    ends = {"north": ("ska", "ler", "vik"), "south": ("ano", "eti", "ola")}
    pick = random.Random(2)

    def text(language):
        return " ".join(pick.choice("bdfgklmnprst") + pick.choice(ends[language]) for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["north", "south"] * 150)]
    model = languages.train(spark.createDataFrame(rows + [(900, None, "north"), (901, "x", None)], "doc_id long, text string, lang string"))
    held = [(i, text(lang), lang) for i, lang in enumerate(["north", "south"] * 50)] + [(200, None, "und"), (201, "12 !?", "und"), (202, "", "und")]
    found = spark.createDataFrame(held, "doc_id long, text string, lang string").select(
        "lang", languages.predict(F.col("text"), model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["language"] for r in found) >= 101
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    assert languages.train(none) is None


def test_mix_reaches_its_targets(docs, none, odd_texts):
    mixed = mixing.mix(docs, (3, 1, 2), block=16)
    taken = {(r["source_no"], r["place"]): r["n"] for r in
             mixed.spans.groupBy("source_no", "place").agg(F.sum("words").alias("n")).collect()}
    rows, by_source = mixed.documents.collect(), {}
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert r["size"] == len((odd_texts[r["key"]] or "").encode().split())
        n = taken.get((r["source_no"], r["place"]), 0) if r["size"] else 0
        assert n <= 2 * r["size"]
        by_source.setdefault((r["source_no"], r["target"]), []).append(n)
    for (_, target), words in by_source.items():
        assert sum(words) == int(target)
    back = mixing.mixed_documents(docs, mixed)
    assert back.columns == docs.columns
    # Texts come back whole, and each source as near to its target as whole texts allow.
    came = [(r["doc_id"], r["text"]) for r in back.collect()]
    assert all(text == odd_texts[i] for i, text in came)
    for source in {r["source_no"] for r in rows}:
        own = {r["key"]: r for r in rows if r["source_no"] == source}
        words, last = sum(own[i]["size"] for i, _ in came if i in own), max(r["size"] for r in own.values())
        assert abs(words - int(next(iter(own.values()))["target"])) <= last / 2
    # They come in the order of the schedule.
    takes = {}
    for r in mixed.spans.collect():
        words, position = takes.get((r["key"], r["turn"], r["size"]), (0, r["position"]))
        takes[r["key"], r["turn"], r["size"]] = words + r["words"], min(position, r["position"])
    places = {}
    for (i, _, size), (words, position) in takes.items():
        if 2 * words >= size:
            places.setdefault(position, []).append(i)
    ids = iter(i for i, _ in came)
    assert all(sorted(next(ids) for _ in places[p]) == sorted(places[p]) for p in sorted(places)) and next(ids, None) is None
    assert mixing.mix(none, (1,)).spans.count() == 0
    assert mixing.targets([10, 100], [1, 1], 110, 2) == [20.0, 90.0]


def test_simhash_finds_every_link(spark, docs, none, odd_texts):
    base = random.Random(4).getrandbits(64)
    near = {base ^ sum(1 << b for b in random.Random(i).sample(range(64), i % 6)) for i in range(2500)}
    values = sorted(near | {random.Random(-i).getrandbits(64) for i in range(1, 600)})
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.linked(spark.createDataFrame(signed, "fingerprint long, id long"))
    assert links.count() < 20 * len(values)
    roots = {r["node"]: r["root"] for r in components.smallest_reachable(links).collect()}
    bits, seen = np.array(values, np.uint64), {}
    for start in range(len(values)):
        todo = [start] if start not in seen else []
        while todo:
            i = todo.pop()
            if i in seen:
                continue
            seen[i] = start
            todo += [j for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4).tolist() if j not in seen]
    assert {i: roots.get(i, i) for i in range(len(values))} == seen

    def slow(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert all(rows[i]["fingerprint"] % (1 << 64) == slow(t) for i, t in enumerate(odd_texts) if len(t or "") < 9999)
    assert {rows[i]["component_id"] for i in (3, 40, 41)} == {3} and rows[47]["component_id"] == rows[48]["component_id"]
    assert simhash.near_duplicates(none).count() == 0


def test_near_duplicates_go_by_row(spark, none):
    copied, near = _text(1, 80), _text(1, 80) + " end"
    rows = [(1, copied), (1, copied), (2, near), (2, _text(2, 80)), (3, _text(3, 80)), (None, _text(4, 80)),
            (None, _text(4, 80)), (None, copied), (4, _text(3, 80))]
    table = spark.createDataFrame([(i, t, None, "s", "m", "k") for i, t in rows], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert left.columns == table.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [
        (0, _text(4, 80)), (1, copied), (2, _text(2, 80)), (3, _text(3, 80))]
    assert corpus_pipeline.drop_near_duplicates(spark, none, "").count() == 0


def test_repeated_lines(spark, none):
    shared, rare = "A line that many documents hold", "a line that only two documents hold"
    texts = {1: f"{shared}\nown one", 2: f"  {shared.upper()}\t\n{rare}", 5: f"{shared}\n{shared}\n", 4: rare, 7: None, 8: "", 9: "short\n" * 3}
    rows = spark.createDataFrame([(i, t, None, "s", "m", "k") for i, t in texts.items()] + [(1, texts[1], None, "s", "m", "k")], DOCS)
    got = sorted((r["row"]["doc_id"], r["row"]["text"], r["n_lines"], r["n_dropped"]) for r in lines.drop_repeated_lines(rows).collect())
    assert got == [(1, "own one", 2, 1), (1, "own one", 2, 1), (2, rare, 2, 1), (4, rare, 1, 0), (5, texts[5], 3, 0),
                   (7, "", 1, 0), (8, "", 1, 0), (9, "short\n" * 3, 4, 0)]
    assert lines.drop_repeated_lines(none).count() == 0


def test_tokens_and_packing(docs, none, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.expandvars(TOKENIZER))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd_texts]
    for r in docs.select("doc_id", tokens.token_count(F.col("text"), TOKENIZER).alias("n")).collect():
        assert r["n"] == len(ids[r["doc_id"]])
    pieces = packing.pack(docs, TOKENIZER).collect()
    texts, windows = {}, {}
    for p in pieces:
        assert p["length"] * 4 == len(p["tokens"]) > 0
        texts.setdefault(p["doc_id"], {})[p["start"]] = np.frombuffer(p["tokens"], "<u4").tolist()
        windows.setdefault(p["sequence_id"], {})[p["offset"]] = p["length"]
    assert {i: sum((parts[s] for s in sorted(parts)), []) for i, parts in texts.items()} == {i: [*x, 0] for i, x in enumerate(ids)}
    for held in windows.values():
        assert sorted(held) == [0, *np.cumsum([held[o] for o in sorted(held)])[:-1]] and sum(held.values()) <= 1024
    assert packing.pack(none, TOKENIZER).count() == 0


@pytest.mark.parametrize("largest", [vectors.LARGEST, 200])
def test_nearest_vectors(spark, largest):
    centres = np.random.default_rng(0).normal(size=(8, 24))
    data = centres[np.arange(3000) % 8] + np.random.default_rng(1).normal(size=(3000, 24))
    data[100:140] = data[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(3000, None), (3001, [0.0] * 24), (3020, [float("nan")] * 24), (3040, [1.0]), (None, rows[0][1]), (3060, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.nearest(table, F.col("vec_id") % 20 == 0, k=10, largest=largest).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for q in range(0, 3000, 20):
        scores = data @ data[q]
        order = [i for i in np.lexsort([np.arange(3000), -np.round(scores, 9)]) if i != q][:10]
        assert sorted(got[q]) == list(range(1, 11)) and all(abs(scores[i] - s) < 1e-9 for i, s in got[q].values())
        hits += len({i for i, _ in got[q].values()} & set(order))
    assert len(got) == 150 and hits >= 0.9 * 1500
    few = vectors.nearest(table.where("vec_id < 5"), F.lit(True), k=10)
    assert few.count() == 20 and vectors.nearest(table.limit(0), F.lit(True)).count() == 0


def test_main_text(spark):
    article = ("<html><head><title>t</title><style>p{}</style></head><body><nav><p>menu</p></nav><div class='ad'>buy</div><article>"
               "<h1>One &amp; two</h1><p><b>First  <i>part</i>\n of it<br>here<p>Second</p><div class='comments'><p>me too</p></div>"
               "</article><footer>f</footer><script>var a='<p>x</p>'</script></body></html>")
    plain = "<body><div>Site name</div><p>{}</p><div>All rights reserved</div></body>"
    rows = [(1, "https://a.example/x/1", article), (2, "https://b.example/x/1", plain.format("Own text")),
            (3, "https://b.example/x/2", plain.format("Other text")), (4, "https://c.example/", plain.format("Alone")),
            (5, None, None), (6, None, ""), (7, "https://a.example/x/1", "no markup")]
    got = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "One & two\nFirst part of it here\nSecond", 2: "Own text", 3: "Other text",
                   4: "Site name\nAlone\nAll rights reserved", 5: "", 6: "", 7: "no markup"}
    assert pages.shared_lines(list("abcbdab"), list("bdcaba")) and len(pages.shared_lines(list("abcbdab"), list("bdcaba"))) == 4


def test_articles_inside_forms_and_named_layouts():
    story = "<article><h1>Title</h1><p>Story</p></article>"
    kept = (["Title", "Story"], True)
    assert pages.blocks(f'<form id="aspnetForm"><div>Menu</div>{story}<input><button>Go</button></form>') == kept
    assert pages.blocks('<form id="aspnetForm"><p>Story</p><label>Name</label><select><option>x</select></form>') == (["Story"], False)
    for name in ("content-sidebar-wrap", "layout has-sidebar", "search", "no-ads"):
        assert pages.blocks(f'<div class="{name}"><p>Menu</p>{story}</div>') == kept
        assert pages.blocks(f'<div class="{name}"><p>Menu</p><main><h1>Title</h1><p>Story</p></main></div>') == kept
    assert pages.blocks('<div class="has-comments"><main><h1>Title</h1><p>Story</p></main></div>') == kept
    for beside in ('div class="comments-area"', "aside", 'div class="sidebar"', 'section id="related-posts"', "footer"):
        other = f"<{beside}><article><p>Other</p></article></{beside.split()[0]}>"
        assert pages.blocks(f"<main>{story}{other}</main>{other}") == kept


def test_copies_of_a_page_keep_their_text(spark):
    plain = "<body><div>Site name</div><p>{}</p><div>All rights reserved</div></body>"
    story, printed = plain.format("A story of its own"), plain.format("A story of its own") + "<p>Print</p>"
    rows = [(1, "https://a.example/x?ref=1", story), (2, "https://a.example/x?ref=2", story),
            *[(10 + i, f"https://b.example/x?ref={i}", story) for i in range(5)], (15, "https://b.example/x/print", printed),
            (16, "https://b.example/y", plain.format("Another story")),
            *[(20 + i, f"https://b.example/z?ref={i}", plain.format("A third story")) for i in range(5)]]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.main_text(table.coalesce(1)).collect()}
    whole = "Site name\nA story of its own\nAll rights reserved"
    assert sorted(got) == sorted(r[0] for r in rows) and got[1] == got[2] == whole
    assert all("A story of its own" in got[i] for i in range(10, 16)) and got[16] == "Another story"
    assert all("A third story" in got[i] for i in range(20, 25))
    # In one range of URLs, copies find the next other page, or the last one, however many lie between.
    template = pages._Template()
    lines = [["Site", text, "Rights"] for text in ["First story"] * 4 + ["Second story"] * 4]
    done = [row for i, own in enumerate(lines) for row in
            template.add((i,), "a", own, [lines[j] if 0 <= j < 8 else None for j in (i + 1, i - 1)])]
    assert sorted([*done, *template.finish()]) == [(i, own[1]) for i, own in enumerate(lines)]


def test_marked_articles_are_compared_with_the_nearest_page(spark):
    page = ("<div>Site name</div><main><article><h1>{0}</h1><p>As all stories begin</p><p>{0} goes on</p></article>"
            "<article><p>Read our best story</p></article></main>")
    rows = [(i, f"https://a.example/{i}", page.format(title)) for i, title in enumerate(["One day", "Two nights", "Two nights"])]
    rows += [(3, "https://a.example/3", "<div>Site name</div><p>No article is marked</p>"), (4, "https://b.example/", page.format("Alone"))]
    got = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "{0}\nAs all stories begin\n{0} goes on"
    assert got == {0: story.format("One day"), 1: story.format("Two nights"), 2: got[2], 3: "No article is marked",
                   4: story.format("Alone") + "\nRead our best story"}
    assert got[2].startswith(story.format("Two nights"))


def test_shared_lines_of_pages_with_many_equal_lines():
    pick = random.Random(8)

    def longest(one, other):
        row = [0] * (len(other) + 1)
        for a in one:
            row, before = [0], row
            for j, b in enumerate(other):
                row.append(before[j] + 1 if a == b else max(row[j], before[j + 1]))
        return row[-1]

    for _ in range(300):
        one, other = ([pick.choice("abcd") for _ in range(pick.randrange(12))] for _ in range(2))
        shared = [one[i] for i in sorted(pages.shared_lines(one, other))]
        rest = iter(other)
        assert len(shared) == longest(one, other) and all(line in rest for line in shared)
    assert len(pages.shared_lines(["-"] * 6000 + ["a"], ["b"] + ["-"] * 5000)) == 5000


def test_toxicity(spark, none):
    pick = random.Random(5)
    rows = [(i, _text(i, 40) + (" grumpf " + _text(-i, 5) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    rows += [(600, None, 0), (601, "", 0), (602, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(toxicity.labelled_texts(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    held = [(_text(10_000 + i, 40 + pick.randrange(50)) + (" Grumpf!" if i % 2 else ""), i % 2) for i in range(100)] + [(None, 0), ("", 0)]
    scored = spark.createDataFrame(held, "text string, toxic int").select("toxic", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert sum((r["s"] >= toxicity.THRESHOLD) == bool(r["toxic"]) for r in scored) >= 99
    assert len(model.buckets) < 3000
    assert toxicity.train(none.withColumn("toxic", F.lit(1))) is None
