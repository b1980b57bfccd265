"""The corpus pipeline's filtering stages on a small invented table."""

import random

import corpus_pipeline
from transferlens.llm import staging


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", "src1", 0) for i in range(200)]
    rows += [(200 + i, " ".join([*rng.choices(words, k=30), "vile" + "abc"[i % 3], *rng.choices(words, k=30)]), "en", "src1", 0) for i in range(60)]
    near = rows[7][1].split()
    rows += [(300, rows[5][1], "en", "src2", 0), (301, " ".join([*near[:-1], "other"]), "de", None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(260)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in docs.collect() if r.doc_id is not None) == list(range(200))
    assert docs.filter("doc_id IS NULL").count() == 1
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and 0 < mixed.count() <= docs.count()


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_own_text(spark, tmp_path):
    rng = random.Random(4)
    words = ["w%d" % i for i in range(300)]
    text = lambda *more: " ".join([*rng.choices(words, k=30), *more, *rng.choices(words, k=30)])
    clean = [(i, text()) for i in range(200)] + [(8, text()), (None, text())]
    toxic = [(200 + i, text("vile" + "abc"[i % 3])) for i in range(60)] + [(None, text("vilea")), (7, text("vileb"))]
    near = " ".join([*clean[200][1].split()[:-1], "other"])
    copies = [(None, clean[5][1]), (None, clean[201][1]), (400, near)]
    docs = spark.createDataFrame([(*row, "en", "src1", 0) for row in clean + toxic + copies], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(260)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    order = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=order) == sorted(clean, key=order)


def test_extra_columns_pass_whatever_their_names(spark, tmp_path):
    names = ["row_key", "copies", "copy", "times_used", "toxicity", "score", "domain", "Row_Key_"]
    rows = [(i % 9 if i % 9 else None, f"text number {i % 20}", "en", None, *[f"{name} {i}" for name in names]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in names))
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, step in corpus_pipeline.STAGES[:4]:
        docs = step(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", *names]
    kept = docs.collect()
    assert {r.text for r in kept} == {f"text number {i}" for i in range(20)}
    assert set(map(tuple, kept)) <= set(rows)


def test_run_packs_every_kept_text_and_leaves_no_other_files(spark, tmp_path):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 40, 3000]))) for _ in range(40)]
    rows = [(i, t, "en", "src1", 0) for i, t in enumerate([*texts, *texts[:10], "", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    before = len(staging._STAGED)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert len(staging._STAGED) == before + 1  # the documents that packing reads
    found = {}
    for r in pieces.collect():
        found.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    assert set(found) == {*range(40), 50}
    for spans in found.values():
        assert sum(n for _, n, _ in spans) % spans[0][2] == 0


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
