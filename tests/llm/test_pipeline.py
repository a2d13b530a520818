"""The whole corpus pipeline on made-up odd rows and on an empty table."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect_and_survive_odd_rows(spark, tmp_path):
    words = [f"w{i * 7919 % 997}" for i in range(400)]
    rows = [(1, " ".join(words)), (2, "  ".join(words)), (3, " ".join([*words[:200], "changed", *words[201:]])),
            (4, "idiot moron, you idiot! Stupid moron, shut up"), (5, None), (6, ""), (7, "run " * 9_000), (8, "a short text of its own")]
    docs = spark.createDataFrame([(i, t, "en", "s" if i % 2 else None, None) for i, t in rows], DOCS)
    docs = docs.selectExpr("*", "'mine' AS toxicity", "doc_id AS `a.b`")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))

    kept, current = {}, docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        current = stage(spark, current, str(tmp_path))
        assert current.columns == docs.columns
        found = current.select("doc_id", "toxicity", "`a.b`").collect()
        assert all((r[1], r[2]) == ("mine", r[0]) for r in found)
        kept[name] = {r["doc_id"] for r in found}
    assert kept["toxicity"] == {1, 2, 3, 5, 6, 7, 8}
    assert kept["exact_dedup"] == {1, 3, 5, 7, 8}
    assert kept["near_dedup"] <= kept["exact_dedup"] and {1, 5, 7, 8} <= kept["near_dedup"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= kept["near_dedup"]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
