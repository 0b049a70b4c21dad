"""The corpus pipeline on made-up documents with planted copies, junk and shared passages."""

from __future__ import annotations

import random

import corpus_pipeline
from shelfline.llm.tables import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _kept string, rules int, _row long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 9))) for _ in range(n))


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    clean = [words(rng, 150) for _ in range(80)]
    passage = words(rng, 100)
    quoting = [f"{words(rng, 60)} {passage} {words(rng, 60)}" for _ in range(4)]
    edited = clean[0].replace(" ", "  ", 1)
    texts = [*clean, *quoting, clean[0], edited, None, "", "12 34", "too short", "w###rd $$$ " * 40]
    rows = [(i, t, None if i % 7 == 3 else "xx", "web", len(t or ""), "mine", i, -i) for i, t in enumerate(texts)]
    spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(90, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.createDataFrame(rows, COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, str(tmp_path)), "test-corpus")
        seen[name] = {r.doc_id: r for r in result.collect()}
        assert name == "packing" or result.columns == docs.columns
        docs = result
    assert sorted(seen["quality rules"]) == list(range(86))
    assert sorted(seen["near duplicates"]) == list(range(84))
    final = seen["repeated passages"]
    assert all(final[i].text == clean[i] and (final[i]._kept, final[i].rules, final[i]._row) == ("mine", i, -i) for i in range(80))
    assert all(passage not in final[i].text and len(final[i].text) < len(texts[i]) - len(passage) + 3 for i in range(80, 84))
    assert {r.lang for r in final.values()} == {"xx"}
    assert sorted(seen["packing"]) == list(range(84))


def test_passages_of_over_50_words_are_cut(spark):
    rng = random.Random(10)
    long, short = words(rng, 51), words(rng, 45)
    assert 200 < len(short) < len(long) < 400
    texts = [f"{words(rng, 60)}\n{p}\n{words(rng, 60)}" for p in (long, long, short, short)]
    docs = spark.createDataFrame([(i, t, "xx", "web", len(t), "", 0, 0) for i, t in enumerate(texts)], COLUMNS)
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [left[i].text for i in range(4)] == [t.replace(f"\n{long}\n", "") for t in texts]
    assert all(r.n_chars == len(r.text) for r in left.values())


def test_unlearned_languages_are_dropped(spark, tmp_path):
    """Languages made up for the test: each has its own syllables."""
    rng = random.Random(9)

    def text(syllables: str, n: int) -> str:
        return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(n))

    learned = {"xx": "an der ei sch ung ten", "yy": "la que os ción ar el"}
    rows = [(text(s, rng.randint(20, 300)), lang) for lang, s in learned.items() for _ in range(100)]
    short = [(text(s, 4), None) for s in learned.values() for _ in range(10)]
    other = [(text(s, n), None) for s in ("ko ju vää ky lli mi", "при вет ос но ва", "f(x) i++; {0} !=b") for n in (30, 100, 1000)]
    table = spark.createDataFrame([(i, *r, "web", len(r[0]), "", 0, 0) for i, r in enumerate(rows + short + other)], COLUMNS)
    kept = {r.doc_id for r in corpus_pipeline.identify_languages(spark, table, str(tmp_path)).collect()}
    assert kept == set(range(220))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
