"""The stages one after the other on a small corpus that the test makes up."""

import random

import corpus_pipeline


def test_stages_on_odd_documents(spark, scratch):
    rng = random.Random(2)

    def text(letters, n=70):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))

    passage = text("abcdefgh", 60)
    rows = [(i, text(x), lang, f"s{i % 3}", "kept") for i in range(40)
            for lang, x in [rng.choice([("aa", "abcdefgh"), ("bb", "ijklmnop")])]]
    rows += [(50, f"{text('abcdefgh')}\n{passage}", "aa", None, None),
             (51, f"{text('abcdefgh')}\n{passage}", "aa", "s1", None),
             (52, rows[0][1], rows[0][2], "s2", None), (60, None, "aa", "s1", None),
             (61, "", None, None, None), (62, "12 34", "bb", "s1", None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, found string")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "tokens":
            assert result.columns == docs.columns
        path = f"{scratch}/{name}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in found} for name, found in kept.items()}
    assert ids["language"] == {*range(40), 50, 51, 52}
    assert ids["repeated_lines"] == {*range(40), 50, 51}  # 52 repeats document 0
    texts = {r["doc_id"]: r["text"] for r in kept["repeated_lines"]}
    assert passage in texts[50] and passage not in texts[51]
    assert ids["near_duplicates"] == ids["repeated_lines"]
    assert all(r["ids"] and r["decoded"] for r in kept["tokens"])


def test_stages_on_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.count() == 0
        docs = spark.createDataFrame([], docs.schema)
