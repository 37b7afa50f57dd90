"""Common lines, manifests and shared openings, compared with plain Python over small rows
made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from assetflow.llm import common_lines, manifest, prefix_trie

SPACE = " \t\n\x0b\x0c\r"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_common_lines_match_brute_force(spark):
    draw = random.Random(5)
    pool = ["Menu", " menu\t", "MENU", "Écran", "écran", "", "  ", "a", "Rare É", "\r", "İ menu", "menu "]
    texts = ["\n".join(draw.choice(pool) for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    texts += [None, "", "\n", "menu\n" * 3000 + "end", "x\n" * 5000]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, "menu\nown", "x", 7), (3, texts[3], "x", 7)]
    held = Counter(key for _, t, *_ in rows for key in {lowered(line.strip(SPACE)) for line in (t or "").split("\n")})
    table = spark.createDataFrame(rows, "doc_id long, text string, lines string, key int").repartition(3)
    for min_docs, min_chars in ((10, 1), (30, 5)):
        expected = []
        for i, text, *_ in rows:
            lines = (text or "").split("\n")
            kept = [x for x in lines if len(x.strip(SPACE)) < min_chars or held[lowered(x.strip(SPACE))] < min_docs]
            expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
        dropped = common_lines.drop_common_lines(table, min_docs, min_chars)
        assert sorted((tuple(r[c] for c in ("doc_id", "n_lines", "n_dropped", "text")) for r in dropped.collect()), key=str) == sorted(expected, key=str)
    assert common_lines.drop_common_lines(table.limit(0)).count() == 0


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root of a tree and the neighbours of every leaf on the way to it, one list per level."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(places):
            start = place - place % fanout
            proofs[leaf].append((level[start:place], level[place + 1 : start + fanout]))
            places[leaf] = place // fanout
        level = [digest(level[i : i + fanout]) for i in range(0, len(level), fanout)]
    return level[0], proofs


@pytest.mark.parametrize("fanout,block_levels", [(2, 1), (3, 2), (8, 4)])
def test_manifest_matches_a_tree_built_level_by_level(spark, fanout, block_levels):
    sizes = {None: 1, "de": 2, "en": 137, "es": 9, "fr": 64, "é": 17}
    rows = [(i * 7 % 1000 - 5, lang, f"text {i} {lang}") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", None), (3, "en", "same"), (3, "en", "same")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    leaves = table.select("doc_id", "lang", manifest.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"), F.lit(1).alias("root"), F.lit(2).alias("place"))
    found = manifest.merkle_manifest(leaves, fanout, block_levels)
    folded = found.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof")))
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = defaultdict(list)
    for doc_id, lang, text in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, digest([value(doc_id), value(text)]), doc_id))
    languages = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    inner = {lang: tree([x[2] for x in sorted(groups[lang], key=lambda x: x[:3])], fanout) for lang in languages}
    root, higher = tree([inner[lang][0] for lang in languages], fanout)
    expected = []
    for lang, above in zip(languages, higher):
        for (_, _, leaf, doc_id), proof in zip(sorted(groups[lang], key=lambda x: x[:3]), inner[lang][1]):
            steps = [("".join(a), "".join(b)) for a, b in proof + above]
            expected.append((doc_id, lang, leaf, 2, inner[lang][0], root, steps, root))
    got = [(r.doc_id, r.lang, r.leaf, r.place, r.subroot, r.root, [tuple(x) for x in r.proof], r.folded) for r in folded.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(1, "en", "ab")], "doc_id long, lang string, leaf string")
    row = manifest.merkle_manifest(one).first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])
    assert manifest.merkle_manifest(one.limit(0)).count() == 0


def openings(talks):
    """Every node with its figures, from the turns of each conversation."""
    members = defaultdict(list)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[tuple(talks[conv_id][:depth])].append(conv_id)
    found = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        childless = lambda x: not any(y[:-1] == x for y in members if y)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(str(i) for i in ids if len(talks[i]) == len(node))
        children = sum(len(x) == len(node) + 1 for x in below)
        found.append((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children,
            sum(childless(x) for x in below), saved, digest([ends]),
        ))
    return found


@pytest.mark.parametrize("band", [3, 8])
def test_openings_match_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "TOGETHER", 4)
    draw = random.Random(band)
    base = [("user", f"turn {i} of many") for i in range(21)]
    talks = {i: base[: draw.randrange(22)] + [("bot", f"w{draw.randrange(3)} é  x") for _ in range(draw.randrange(3))] for i in range(40)}
    talks |= {i: base[:5] for i in range(50, 70)} | {70: [], 71: [("", "")], 72: [("a", "b")], 73: [("ab", "")]}
    rows = [(i, n or None, role or None, text or None, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    trie, ends = prefix_trie.prefix_trie(prefix_trie.numbered_turns(table), ids, band)
    found = trie.join(prefix_trie.member_digests(ends), "node", "left").drop("node").withColumn("digest", prefix_trie.digest_or_empty("digest"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(openings(talks), key=str)


def test_no_conversations_have_no_openings(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    trie, ends = prefix_trie.prefix_trie(prefix_trie.numbered_turns(none))
    assert trie.count() == 0 and prefix_trie.member_digests(ends).count() == 0
