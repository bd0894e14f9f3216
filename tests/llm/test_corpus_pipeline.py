"""Each pipeline stage on rows with odd values and columns of clashing names, and the whole pipeline.

All texts and labels are made up for the tests.
"""

import random

import pytest

import corpus_pipeline as P

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll ledge marsh north ocean prairie".split()
# Documents, and columns that share names with ones the stages use inside.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, "
        "_mark string, _key string, _of string, _position string, row string, id string, key string, tokens string")
TOXIC = range(1000, 1250)


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def _row(i, text, source="web"):
    return (i, text, None, source, None if text is None else len(text), *[f"{name} {i}" for name in "mkopride"])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A tables folder: clean and toxic documents, copies, near copies, shared lines, odd rows."""
    shared = "This line stands in many of the documents"
    rows = [_row(i, f"{_text(i, 80)}\n{shared if i % 3 == 0 else _text(-i, 9)}", ["hot", "web", None][i % 5 % 3])
            for i in range(1, 120)]
    rows += [_row(i, _text(i, 30)) for i in range(400, 700)]
    rows += [_row(i, _text(i, 30) + " grumpf " + _text(-i, 5)) for i in TOXIC]
    rows += [_row(300, _text(7000, 900)), _row(301, _text(7000, 900)), _row(302, _text(7000, 899) + " end"),
             _row(303, None), _row(304, ""), _row(305, _text(5, 30000), "long")]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(400, 700)] + [(i, 0, 1) for i in TOXIC[:200]] + [(303, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {r[0]: r for r in rows}


def _stage(spark, docs, tables_dir, name):
    result = dict(P.STAGES)[name](spark, docs, tables_dir)
    assert result.columns == docs.columns
    return [tuple(r) for r in result.collect()]


def test_stages_keep_every_column(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = _stage(spark, docs, folder, "toxicity")
    assert {r[0] for r in clean} == set(rows) - set(TOXIC) and all(r == rows[r[0]] for r in clean)

    lines = _stage(spark, docs, folder, "repeated lines")
    assert len(lines) == len(rows)
    holders = [i for i in rows if i < 120 and i % 3 == 0]
    for r in lines:
        text = rows[r[0]][1] or ""
        wanted = text.rsplit("\n", 1)[0] if r[0] in holders and r[0] != max(holders) else text
        assert r == (r[0], wanted, *rows[r[0]][2:4], len(wanted), *rows[r[0]][5:])

    distinct = _stage(spark, docs, folder, "near duplicates")
    # The texts 303 and 304 have no word, so they are copies of each other.
    assert {r[0] for r in distinct} == set(rows) - {301, 302, 304} and all(r == rows[r[0]] for r in distinct)

    mixed = _stage(spark, docs, folder, "source mix")
    assert len({r[0] for r in mixed}) > 50 and all(r == rows[r[0]] for r in mixed)


def test_whole_pipeline(spark, tables):
    folder, rows = tables
    pieces = P.run(spark, folder).collect()
    packed = {p["doc_id"] for p in pieces}
    assert packed <= set(rows) - set(TOXIC) - {301, 302, 304} and len(packed) > 50
    windows = {}
    for p in pieces:
        windows[p["sequence_id"]] = windows.get(p["sequence_id"], 0) + p["length"]
    assert max(windows.values()) <= 1024


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
