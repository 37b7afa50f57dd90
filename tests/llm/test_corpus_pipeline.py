"""Stages of the corpus preparation over small documents made up for the tests."""

import random

import corpus_pipeline
from assetflow.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(count, seed):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)


def without_copies(spark, rows):
    """Ids and texts after near copies and repeated passages are gone, in order."""
    docs = corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), "")
    docs = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_a_repeated_row_keeps_its_text_once(spark):
    a, b, c = words(80, 1), words(80, 2), words(80, 3)
    # Row 1 occurs twice, id 2 stands for two different texts, and 4 is a copy of 1.
    rows = [(1, a), (1, a), (2, b), (2, c), (4, a), (5, " "), (5, " ")]
    assert without_copies(spark, rows) == sorted([(1, a), (2, b), (2, c), (5, " ")], key=str)


def test_documents_without_an_id_go_through_all_stages(spark):
    shared = words(60, 9)
    texts = [words(80, 4), words(50, 5) + " " + shared + " " + words(50, 6), words(50, 7) + " " + shared + " " + words(50, 8)]
    rows = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (None, texts[0] + " "), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], SCHEMA)
    groups = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id is None, r.component_id is None, r.kept) for r in groups) == [(False, False, True)] + [(True, True, False)] + [(True, True, True)] * 3
    docs = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.keep_one_of_each_group(spark, docs, ""), "")
    found = docs.collect()
    assert sorted(str(r.doc_id) for r in found) == ["3", "None", "None", "None"]
    assert texts[0] in {r.text.strip() for r in found} and not any(shared in r.text for r in found)
    pieces = [p for r in corpus_pipeline.pack_sequences(spark, docs, "").collect() for p in r.pieces]
    assert {p.doc_id for p in pieces} == {None, 3} and sum(p.start == 0 for p in pieces) == 4


def test_cuts_take_whole_characters_and_leave_others(spark):
    # Made-up texts with replacement characters; ä and å begin with the same byte, ä and Ĥ end with the same one.
    shared = words(60, 9)
    rows = [(1, "� kept �"), (2, "one�ä" + shared + "äx"), (3, "twoĤ" + shared + "åy")]
    docs = corpus_pipeline.cut_repeated_passages(spark, table(spark, rows), "")
    assert {r.doc_id: (r.text, r.n_chars) for r in docs.collect()} == {1: ("� kept �", 8), 2: ("one�x", 5), 3: ("twoy", 4)}
