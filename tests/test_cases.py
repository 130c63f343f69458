"""Hand-written cases: file names, regions, entities, cleaning, sentiment, pages, messages."""

import json

from pyspark.sql import functions as F

from textflow.functions.filenames import safe_name
from textflow.functions.messages import encode_object
from textflow.functions.text import clean_social_text
from textflow.operators import entities as E
from textflow.operators import graph as G
from textflow.operators import layout as L
from textflow.operators import messages as MS
from textflow.operators import sentiment as S
from textflow.operators import uploads as U


def test_upload_names(spark):
    # File names made up for the test, including rejected and hostile ones.
    rows = [("1", "annual report.pdf"), ("2", "SCAN.PDF"), ("3", "../../x/a.tar.png"), ("4", "résumé.jpeg"),
            ("5", "photo.jpg"), ("6", "pdf"), ("7", "a.pdf.exe"), ("8", None), ("9", "a.pdf "), ("10", "x."), ("11", "")]
    df = spark.createDataFrame(rows, "doc_id string, filename string")
    got = {r.doc_id: r for r in U.ingest(df.withColumn("content", F.lit(None).cast("binary"))
                                           .withColumn("uploaded_at", F.lit(None).cast("timestamp_ntz"))).collect()}
    assert got["1"].stored_name == "annual_report.pdf" and got["1"].kind == "pdf"
    assert got["2"].stored_name == "SCAN.PDF" and got["2"].kind == "pdf"
    assert got["3"].stored_name == "x_a.tar.png" and got["3"].kind == "image"
    assert got["4"].stored_name == "resume.jpeg"
    for k in ("5", "6", "7", "9", "10"):
        assert got[k].error == "Incorrect file type" and not got[k].accepted
    assert got["8"].error == "No file present" and got["11"].error == "No file present"
    names = spark.createDataFrame([("a\\b c/d.pdf",), ("  __x.pdf__ ",), ("東京.png",)], "filename string")
    assert [r[0] for r in names.select(safe_name(F.col("filename"))).collect()] == ["ab_c_d.pdf", "x.pdf", "png"]


def test_regions_crop_and_threshold(spark):
    rows = [("d", 0, 600, 800, (100.0, 50.0, 300.0, 90.0), 1, 0.98, "t"),
            ("d", 0, 600, 800, (5.5, 700.5, 590.0, 795.0), 4, 0.51, ""),
            ("d", 0, 600, 800, (10.0, 10.0, 20.0, 20.0), 0, 0.50, None)]
    df = spark.createDataFrame(rows, "doc_id string, page_no int, page_width int, page_height int, "
                                     "bbox struct<x1:double,y1:double,x2:double,y2:double>, class_id int, score double, ocr_text string")
    blocks = {r.type: r for r in L.to_blocks(df).collect()}
    assert set(blocks) == {"Title", "Figure"}
    assert tuple(blocks["Title"].crop) == (80, 50, 320, 105)
    assert tuple(blocks["Figure"].crop) == (0, 700, 600, 800)
    assert tuple(blocks["Figure"].bbox) == (5.5, 700.5, 590.0, 795.0)
    assert blocks["Figure"].text == "" and blocks["Title"].processed is False


def test_entities_offsets_and_wrapping(spark):
    df = spark.createDataFrame([("b", "d", "Visit New\nYork and McDonald 12, A{B}] 7"), ("c", "d", None), ("e", "d", "")],
                               "block_id string, doc_id string, text string")
    got = sorted((r.category, r.start, r.entity) for r in E.rule_mentions(df, "text", ["block_id", "doc_id"]).collect())
    assert got == [("CARDINAL", 28, "12"), ("CARDINAL", 38, "7"), ("NAME", 0, "Visit New"),
                   ("NAME", 10, "York"), ("NAME", 21, "Donald")]
    wrapped = E.wrapped_names(df, "text", ["block_id"]).collect()
    assert [(r.start, r.raw, r.entity) for r in wrapped] == [(0, "Visit New\nYork", "Visit New,York")]


def test_gazetteer_overlaps_and_boundaries(spark):
    text = "Halvern Institute and Halvern2, Orla\nVantrees, Orla Vantrees. X-Halvern"
    df = spark.createDataFrame([("b", "d", text)], "block_id string, doc_id string, text string")
    gaz = spark.createDataFrame([("Halvern", "ORG"), ("Halvern Institute", "ORG"), ("Halvern Institute", "ORG"),
                                 ("Orla Vantrees", "PERSON"), ("Orla Vantrees", "X")], "name string, category string")
    got = sorted((r.start, r.entity, r.category) for r in E.gazetteer_mentions(df, "text", ["block_id", "doc_id"], gaz).collect())
    assert got == [(0, "Halvern", "ORG"), (0, "Halvern Institute", "ORG"), (47, "Orla Vantrees", "PERSON"),
                   (47, "Orla Vantrees", "X"), (64, "Halvern", "ORG")]


def test_gazetteer_symbols_and_long_texts(spark):
    # Texts made up for the test: names at every offset of a long text, and names of symbols.
    names = ["€", "€€", "Halvern", "Halvern Institute", "(Orla) Vantrees", "R&D", "A", " "]
    texts = ["buy € now", "€€€", "a€b €", "", "A", "R&D R&D2"]
    texts += ["x" * shift + " Halvern Institute, (Orla) Vantrees €€ R&D 𝒳A A" * 40 for shift in (0, 3, 11)]
    df = spark.createDataFrame([(str(i), "d", t) for i, t in enumerate([*texts, None])], "block_id string, doc_id string, text string")
    gaz = spark.createDataFrame([(n, "X") for n in names] + [(None, "X")], "name string, category string")
    got = sorted((r.block_id, r.start, r.entity) for r in E.gazetteer_mentions(df, "text", ["block_id", "doc_id"], gaz).collect())
    expected = sorted(
        (str(i), at, name) for i, t in enumerate(texts) for name in names if name.strip() for at in range(len(t))
        if t.startswith(name, at) and not t[:at][-1:].isalnum() and not t[at + len(name):][:1].isalnum())
    assert got == expected


def test_clean_social_text(spark):
    df = spark.createDataFrame([("RT @ann: go #spark http://x.example/a",), ("START 10:30",), ("a @ b",)], "t string")
    assert [r[0] for r in df.select(clean_social_text(F.col("t"))).collect()] == ["  go spark ", "STA 1030", "a @ b"]


def test_lexicon_scores(spark):
    lex = spark.createDataFrame([("good", 0.8, 0.6), (" Bad", -0.6, 0.7)], "word string, polarity double, subjectivity double")
    df = spark.createDataFrame([("1", "Good"), ("2", "not good"), ("3", "good, bad"), ("4", "table"), ("5", ""), ("6", None)],
                               "k string, text string")
    got = {r.k: (r.polarity, r.subjectivity) for r in S.score_texts(df, "text", ["k"], lex).collect()}
    assert got["1"] == (0.8, 0.6) and got["4"] == (0.0, 0.0) and got["5"] == (0.0, 0.0) and got["6"] == (None, None)
    assert abs(got["2"][0] + 0.4) < 1e-12 and abs(got["3"][0] - 0.1) < 1e-12 and abs(got["3"][1] - 0.65) < 1e-12
    name = S.register_text_classification(spark, lex, name="tc_test")
    sql = {r.k: r.s for r in spark.sql(f"SELECT k, {name}(text) AS s FROM VALUES ('2', 'not good'), ('6', NULL) AS t(k, text)").collect()}
    assert abs(sql["2"].polarity + 0.4) < 1e-12 and sql["6"] is None


def test_messages_decode_and_round_trip(spark):
    # Message values made up for the test, some deliberately truncated or malformed.
    values = ['{"docID": "d1", "entity": "A{B}] \\"q\\" \\\\ é", "category": "ORG"}', '{oops', '', None,
              '{"docId": "d2", "entity": "x", "category": "ORG"}', '{"docID": 5, "entity": "x", "category": "ORG"}',
              '{"docID": "d3", "entity": "x", "category": "ORG"} trailing']
    rows = [("ner-finished", 0, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").withColumn(
        "ts", F.lit(None).cast("timestamp_ntz"))
    split = {r.offset: r.reason for r in MS.split_rejects(df, ["docID", "entity", "category"]).collect()}
    assert split == {0: None, 1: "unreadable", 2: "unreadable", 3: "unreadable", 4: "missing field", 5: "missing field", 6: "unreadable"}
    ok = MS.valid_mentions(df).collect()
    assert [(r.doc_id, r.entity) for r in ok] == [("d1", 'A{B}] "q" \\ é')]
    enc = df.limit(1).select(encode_object(docID=F.lit("d"), entity=F.lit('a"}]\\\n'), category=F.lit("X")).alias("v")).first().v
    assert json.loads(enc) == {"docID": "d", "entity": 'a"}]\\\n', "category": "X"}


def test_graph_merge_replay(spark):
    stored = spark.createDataFrame([], "name string, category string, doc_id string")
    msgs = spark.createDataFrame([("MIT", "Machine Learning", f"d{i}") for i in range(10)], "entity string, category string, doc_id string")
    once = G.merge_edges(stored, G.edges_from_mentions(msgs))
    assert once.where("is_new").count() == 10 and G.entity_nodes(once).count() == 1
    again = G.merge_edges(once.select(*G.EDGE), G.edges_from_mentions(msgs))
    assert again.where("is_new").count() == 0 and again.count() == 10
    more = spark.createDataFrame([("MIT", "ORG", "d0"), ("mit", "ORG", "d10")], "entity string, category string, doc_id string")
    merged = G.merge_edges(again.select(*G.EDGE), G.edges_from_mentions(more))
    assert G.entity_nodes(merged).count() == 3 and G.document_nodes(merged).count() == 11 and merged.count() == 12


def test_cooccurrence_salting_matches_plain_pairs(spark):
    edges = spark.createDataFrame([(f"e{i}", "C", "hot") for i in range(30)] + [("e1", "C", "d2"), ("e2", "C", "d2")],
                                  "name string, category string, doc_id string")
    salted = {tuple(r[:4]): r.n_docs for r in G.cooccurrence(edges, hot_edges=5, salt=4).collect()}
    plain = {tuple(r[:4]): r.n_docs for r in G.cooccurrence(edges, hot_edges=10_000).collect()}
    assert salted == plain and len(plain) == 30 * 29 // 2 and plain[("e1", "C", "e2", "C")] == 2
