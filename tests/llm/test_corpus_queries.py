"""The jobs over whole tables, on rows made up for the tests: what they learn from, and what they return."""

import hashlib
import random
import zlib
from collections import Counter

import pytest

from reelscope.llm import queries as Q

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll ledge marsh north ocean prairie".split()


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def _fold(i, folds):
    return zlib.crc32(str(i).encode()) % folds


@pytest.fixture
def write(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return save


def test_languages_are_learned_from_the_other_folds(spark, write):
    """Held-out rows name a language that no other row has, so it can't be learned."""
    rows = [(i, _text(i, 30) if i % 2 else _text(i, 30).replace("a", "å").replace("e", "ø"),
             "hidden" if _fold(i, 4) == 2 else ["north", "south"][i % 2]) for i in range(400)] + [(400, None, "north"), (401, "1 2", None)]
    found = {r["doc_id"]: r for r in Q.document_languages(spark, write("documents", rows, "doc_id long, text string, lang string")).collect()}
    assert len(found) == 402 and all(r["held_out"] == (_fold(i, 4) == 2) for i, r in found.items())
    assert found[400]["lang_pred"] == found[401]["lang_pred"] == "und"
    assert sum(found[i]["lang_pred"] == ["north", "south"][i % 2] for i in range(400)) >= 396


@pytest.mark.parametrize("job,label,folds,rest,sign", [("document_toxicity", "toxic", 3, 1, 1), ("document_quality", "quality", 5, 0, -1)])
def test_labels_are_learned_from_the_other_folds(spark, write, job, label, folds, rest, sign):
    """Held-out labels are all wrong here, so learning from them would show."""
    bad = {i for i in range(900) if i % 3 == 0}
    rows = [(i, _text(i, 30) + (" ## grumpf ## !!" * 3 if i in bad else "")) for i in range(900)] + [(900, None), (901, "")]
    right = {i: int((i in bad) == (sign > 0)) for i in range(900)}
    labels = [(i, right[i] if _fold(i, folds) != rest else 1 - right[i]) for i in range(900)]
    write("labels", labels, f"doc_id long, {label} int")
    found = {r["doc_id"]: r for r in getattr(Q, job)(spark, write("documents", rows, "doc_id long, text string")).collect()}
    assert len(found) == 902 and all(r["held_out"] == (_fold(i, folds) == rest) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert sum(found[i]["predicted"] == right[i] for i in range(900)) >= 880


def test_a_mix_holds_its_sources_in_proportion_everywhere(spark, write):
    sources = ["a", "b", "c"]
    rows = [(i, _text(i, 200), sources[i % 3]) for i in range(900)]
    found = Q.source_mix(spark, write("documents", rows, "doc_id long, text string, source string")).collect()
    # Weights 3, 1, 2 of 270,000 words, but no source more than twice: 120,000, 50,000 and 100,000.
    taken, target = Counter(), {}
    for r in found:
        taken[r["doc_id"] % 3] += r["taken"]
        target[r["doc_id"] % 3] = r["target"]
        assert r["size"] == 200 and r["source_size"] == 60000 and r["taken"] <= 400
    assert target == {0: 120000.0, 1: 50000.0, 2: 100000.0} and all(taken[s] == target[s] for s in target)
    # In every stretch of the schedule's first reading, as many slots go to each source as its target asks for.
    slots = sorted((r["first_slot"], r["doc_id"] % 3) for r in found if r["first_slot"] is not None)
    for start in range(0, 450, 90):
        held = Counter(s for slot, s in slots if start <= slot < start + 90)
        assert abs(held[0] - held[2] * 1.2) < 12 and abs(held[1] - held[2] * 0.5) < 12


def test_lines_tokens_and_near_duplicates_of_a_table(spark, write):
    shared = "a line that three documents share"
    rows = [(i, f"{_text(i, 50)}\n{shared if i < 3 else _text(-i, 5)}") for i in range(20)] + [(20, _text(5, 50) + "\n" + _text(-5, 5)), (21, None)]
    folder = write("documents", rows, "doc_id long, text string")
    lines = {r["doc_id"]: r for r in Q.repeated_lines(spark, folder).collect()}
    for i, text in rows:
        kept = (text or "").split("\n")[0] if i < 2 else text or ""
        if i not in (5, 20):
            assert (lines[i]["n_dropped"], lines[i]["kept_sha256"]) == (int(i < 2), hashlib.sha256(kept.encode()).hexdigest())
    tokens = {r["doc_id"]: r for r in Q.document_token_counts(spark, folder).collect()}
    packed = {}
    for r in Q.packed_documents(spark, folder).collect():
        packed[r["doc_id"]] = packed.get(r["doc_id"], 0) + r["length"]
    # Packing adds one closing token to each document.
    assert packed == {i: r["n_tokens"] + 1 for i, r in tokens.items()} and tokens[21]["n_bytes"] == 0
    groups = {r["doc_id"]: r["component_id"] for r in Q.near_duplicate_documents(spark, folder).collect()}
    assert groups[20] == groups[5] == 5 and len(set(groups.values())) == 21
