"""The stages of the corpus pipeline on a small invented corpus with odd rows, one after the other."""

import corpus_pipeline

LINE = "The committee met on Tuesday to discuss the harbour plans and the budget for next year."
OTHER = "other words that stand in this document alone and in no other one of them"


def _text(i):
    return "\n".join(" ".join(f"{a}{(i * 31 + k * 7) % 997}" for k in range(20)) for a in "xyz")


def test_stages(spark, tmp_path):
    # Invented documents: a near copy, a repeated line, a repeated row, a null, an empty and an unnamed one.
    texts = [(i, _text(i)) for i in range(40)] + [(40, _text(3) + " more"), (41, f"{LINE}\nown words"), (42, f"{LINE}\n{OTHER}")]
    texts += [(43, None), (44, ""), (None, "a text without id"), (5, _text(5)), (5, _text(5))]
    rows = [(i, t, "en", "s", None if t is None else len(t), 1) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, id int")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
        after = stage(spark, docs, str(tmp_path))
        if name == "packing":
            break
        assert after.columns == docs.columns
        kept = [(r["doc_id"], r["text"]) for r in after.collect()]
        if name == "toxicity":
            assert {i for i, _ in kept} == set(range(45))
        if name == "line dedup":
            assert (41, texts[41][1]) in kept and (42, OTHER) in kept
        if name == "near duplicates":
            assert 40 not in dict(kept) and [i for i, _ in kept].count(5) == 1 and {0, 3, 41, 42, 43, 44} <= set(dict(kept))
    pieces = after.where("doc_id = 3").collect()
    assert pieces and after.where("doc_id is not null").select("doc_id").distinct().count() == 45
