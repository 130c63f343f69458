"""The SQL sentiment function with many words."""

from pyspark.sql import functions as F

from textflow.operators.sentiment import register_text_classification, score_texts, text_classification


def test_looks_words_up_once_and_in_small_maps(spark):
    words = [(f"word{i}", (i % 21 - 10) / 10, (i % 11) / 10) for i in range(500)]
    lexicon = spark.createDataFrame(words, "word string, polarity double, subjectivity double")
    texts = [(i, f"Word{i} not word{i + 7}, a WORD{i * 3} never no word{i + 1}") for i in range(200)] + [(900, None), (901, "")]
    rows = spark.createDataFrame(texts, "id int, text string")
    name = register_text_classification(spark, lexicon, "many_words")
    scored = rows.select("id", text_classification(F.col("text"), name).alias("s"))
    want = {r.id: r for r in score_texts(rows, "text", ["id"], lexicon).collect()}
    for r in scored.collect():
        if r.id == 900:
            assert r.s is None
        else:
            assert abs(r.s.polarity - want[r.id].polarity) < 1e-9 and abs(r.s.subjectivity - want[r.id].subjectivity) < 1e-9
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(") == 1
    assert "pmod(hash(" in plan


def test_empty_lexicon(spark):
    lexicon = spark.createDataFrame([], "word string, polarity double, subjectivity double")
    name = register_text_classification(spark, lexicon, "no_words")
    assert tuple(spark.sql(f"SELECT {name}('a tree') AS s").first().s) == (0.0, 0.0)
