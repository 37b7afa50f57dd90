"""Vectors, components and reply threads over small rows made up for the tests."""

import random

import numpy as np
import pytest

from assetflow.llm import quotations, similar_vectors
from assetflow.llm.components import connected_components
from assetflow.llm.quotations import link_replies
from assetflow.llm.similar_vectors import link_vectors


def test_components_of_chains_stars_and_cycles(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    edges = list(zip(ids[:200], ids[1:201])) + [(ids[210], i) for i in ids[211:250]] + [(5, 5), (None, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    for group in (ids[:201], ids[210:250]):
        assert {roots.get(i, i) for i in group} == {min(group)}


def test_vector_links_match_brute_force(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + random_numbers.normal(size=16) * (0.05 + i % 7 / 20)).tolist(), i % 2) for i in range(500)]
    rows += [(500 + i, rows[0][1], 0) for i in range(20)]
    odd = [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [None] * 16, 0), (604, rows[0][1], None), (605, [], 1)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id long, embedding array<double>, label int, away double")
    found = {r.vec_id: r for r in link_vectors(table, block_vectors=60).collect()}
    assert len(found) == len(rows + odd)
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    root = ids.copy()
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, 10**6).min(axis=1))
    assert [found[i].n_links for i in ids] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in ids] == root.tolist()
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)
    assert link_vectors(table.limit(0)).count() == 0


def test_vectors_of_other_lengths_are_apart(spark):
    rows = [(1, [1.0, 0.0], 5), (2, [1.0, 0.0, 0.0], 5), (3, [2.0, 0.01], 5), (4, [3.0], 5), (5, [1.0, 0.0, 0.1], 5), (6, [1.0, 0.0], 52)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 2), 3: (1, 1), 4: (0, 4), 5: (1, 2), 6: (0, 6)}


@pytest.mark.parametrize("direct", [16, 1 << 18])
@pytest.mark.parametrize("spread", [0, 1e-9, 1e-4, 0.05, 0.3])
def test_traversal_finds_the_pairs_of_brute_force(monkeypatch, direct, spread):
    monkeypatch.setattr(similar_vectors, "DIRECT", direct)
    random_numbers = np.random.default_rng(1)
    vectors = random_numbers.normal(size=(9, 12))[random_numbers.integers(0, 9, 150)] + random_numbers.normal(size=(150, 12)) * spread
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    for cosine in (0.5, 0.98):
        found = [pair for i, j in similar_vectors.similar_pairs(vectors[:70], vectors, cosine) for pair in zip(i.tolist(), j.tolist())]
        assert sorted(found) == [tuple(pair) for pair in np.argwhere(vectors[:70] @ vectors.T >= cosine).tolist()]


def test_threads_from_nested_quotes(spark):
    mail = [
        (1, "Shall we meet?\nTomorrow at ten."), (2, "Shall we meet?\nTomorrow at ten."),
        (3, "Yes.\n> Shall we meet?\n> Tomorrow at ten."), (4, "Good.\n>Yes.\n> > Shall we meet?\n>> Tomorrow\n>> at ten."),
        (5, "I quote only you.\n> Good."), (6, "> unknown words\nHello"), (7, None), (8, ""), (9, "> Good.\nLate reply"),
    ]
    rows = {r.message_id: r for r in link_replies(spark.createDataFrame([(*m, "x") for m in mail], "message_id long, text string, depth string")).collect()}
    assert {i: r.parent_id for i, r in rows.items()} == {1: None, 2: None, 3: 2, 4: 3, 5: 4, 6: None, 7: None, 8: None, 9: 4}
    assert {i: (r.conversation_id, r.depth) for i, r in rows.items() if i in (2, 3, 4, 5, 9)} == {2: (2, 0), 3: (2, 1), 4: (2, 2), 5: (2, 3), 9: (2, 3)}
    assert rows[4].text == "Good." and rows[6].text == "Hello" and rows[7].text == ""


def test_replies_that_quote_parts_of_messages(spark):
    mail = [  # made up for the test
        (1, "First point,\non two lines.\n\nSecond point."), (2, "Another matter.\n\nThird point."),
        (3, "> Second point.\nAgreed."), (4, "> First point, on\n> two lines.\nNo.\n> Second point.\nYes.\n> Third point.\nMaybe."),
        (5, "> Second point.\n\n> Third point.\nBoth."), (6, "> on two lines.\nReally?"), (7, "> Agreed.\n>> Second point.\nFine."),
    ]
    mail += [(10 + i, "Thanks.\n> Third point." if i == 3 else "Thanks.") for i in range(40)] + [(60, "> Thanks.\n> > Third point.\nWelcome.")]
    rows = {r.message_id: r.parent_id for r in link_replies(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert [rows[i] for i in range(1, 8)] == [None, None, 1, 1, 2, 1, 3] and rows[13] == 2 and rows[60] == 13


def test_the_best_match_may_be_older_than_many_others(spark):
    mail = [(1, "Red door.\n\nBlue roof.")] + [(i, "Red door." if i % 2 else "Blue roof.") for i in range(2, 62)]  # made up for the test
    mail += [(70, "> Red door.\nWhich?\n> Blue roof.\nSure?"), (71, "> Blue roof.\nNice.")]
    rows = {r.message_id: r.parent_id for r in link_replies(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert rows[70] == 1 and rows[71] == 60


@pytest.mark.parametrize("recent", [1, 3])
def test_parents_match_brute_force(spark, monkeypatch, recent):
    monkeypatch.setattr(quotations, "RECENT", recent)
    rng = random.Random(recent)
    mail = []  # made up for the test: few different passages, so many messages share some
    for i in range(260):
        passages = ["\n".join(rng.choices("abcde", k=rng.randint(1, 2))) for _ in range(rng.randint(1, 3))]
        marks = [rng.choice(["", "> ", "> ", "> > "]) for _ in passages]
        mail.append((i, "\n\n".join(mark + passage.replace("\n", f"\n{mark}") for mark, passage in zip(marks, passages))))
    messages = spark.createDataFrame(mail, "message_id long, text string")
    parsed = [{k: set(v or ()) if k not in ("message_id", "text") else v for k, v in row.asDict().items()} for row in quotations.parse_messages(messages).collect()]
    expected = {}
    for reply in parsed:
        matches = []
        for other in parsed:
            if other["message_id"] < reply["message_id"] and other["keys"] & reply["quoted_keys"]:
                shared = len(reply["quoted"] & other["passages"])
                matches.append((shared, 0 if shared else len(reply["quoted_lines"] & other["lines"]), other["message_id"]))
        expected[reply["message_id"]] = max(matches)[2] if matches else None
    assert {r.message_id: r.parent_id for r in link_replies(messages).collect()} == expected


def test_own_lines_stay_as_written(spark):
    code = "Code:\n\n    if x:\n        y()\n\n  end"  # made up for the test
    mail = [(1, "\n \n" + code + " \n\n"), (2, "> Code:\n>\n>     if x:\n>         y()\n>\n>   end\n\n  1. Fine\n\n> > older\n  2. Good\x02")]
    rows = {r.message_id: (r.parent_id, r.text) for r in link_replies(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert rows == {1: (None, code), 2: (1, "  1. Fine\n\n  2. Good\x02")}
