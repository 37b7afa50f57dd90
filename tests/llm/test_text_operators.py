"""Operators on texts, compared with plain Python over small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from assetflow.llm import bpe, fingerprints, near_duplicates, packing, ppm, quality, repeats, url_filter

SCHEMA = "doc_id long, text string, source string, score double, block string"


def words(count, seed, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}é" for _ in range(count))


def edit(text, places, seed):
    draw, parts = random.Random(seed), text.split(" ")
    for _ in range(places):
        parts[draw.randrange(len(parts))] = f"new{draw.random()}"
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    base, passage = words(300, 1), words(60, 2)
    found = [None, "", " \n ", "one", "One", "two words", base, base, base + " ", words(9000, 3), "a" * 3000, "ab" * 900]
    found += [edit(base, n, n) for n in range(1, 40)]
    found += [words(50, 100 + n) + " " + passage + " " + words(40, 200 + n) for n in range(25)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", 0.5, "x") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shingles(text):
    found = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_of_drifting_copies(spark):
    """Groups in which most copies are too far from the first one, but linked through others."""
    rows = []
    for group, step in ((0, 3), (1, 7), (2, 40)):  # the copies of the last group are all too different
        text = words(240, 50 + group)
        for n in range(40):
            rows.append(edit(text, step, 1000 * group + n))
            text = rows[-1] if group < 2 else text
    sets, root = [shingles(t) for t in rows], list(range(len(rows)))
    for _ in range(len(rows)):
        before = list(root)
        for a in range(len(rows)):
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    docs = spark.createDataFrame(random.Random(1).sample(list(enumerate(rows)), len(rows)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(rows))] == root and 40 < len(set(root)) < 120


def test_copies_just_outside_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    base = words(240, 77, 10**6).split(" ")
    changed = lambda i, places: " ".join(f"own{i}x{n}" if n in places else word for n, word in enumerate(base))
    near = [" ".join(base)] + [changed(i, {5 + 3 * i}) for i in range(1, 60)]
    far = [changed(100 + i, {5 + i % 20 + 30 * n for n in range(7)}) for i in range(60)]  # 74 % similar to the first text
    compared, confirm = [], near_duplicates.confirm_in_blocks

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirm(pairs, *others)

    monkeypatch.setattr(near_duplicates, "confirm_in_blocks", counted)
    docs = spark.createDataFrame(list(enumerate(near + far)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: 0 if i < 60 else i for i in range(120)} and sum(compared) < 120


def test_repeated_passages_match_brute_force(docs, texts, empty):
    size, data = repeats.LENGTH, {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(d[k : k + size] for d in data.values() for k in range(len(d) - size + 1))
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if times[d[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert rows[i].n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert repeats.remove_repeats(empty).count() == 0


def test_bpe_round_trip_of_whole_texts(docs, texts, empty, ranks):
    for row in bpe.round_trip(docs, ranks).collect():
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    assert bpe.round_trip(empty, ranks).count() == 0
    encoding = bpe.encoder(open(ranks, "rb").read())
    long = (words(40, 5) + " \n  don't 12ab,,  ") * 50
    assert len(list(bpe.safe_pieces(long, 100))) > 100
    pieces = [i for piece in bpe.safe_pieces(long, 100) for i in encoding.encode_ordinary(piece)]
    assert pieces == encoding.encode_ordinary(long)


def test_pairs_of_one_group_share_their_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    base = words(200, 5, 10**6)
    texts = {i: edit(base, 4 + i % 9, i) for i in range(60)}
    pairs = [(0, a, b, 400) for a in texts for b in texts if a < b]
    docs = spark.createDataFrame([(i, t, "s", 0.5, "x") for i, t in texts.items()], SCHEMA)
    sets = {i: {tuple(t.split()[n : n + 5]) for n in range(len(t.split()) - 4)} for i, t in texts.items()}
    expected = {(a, b) for _, a, b, _ in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    confirmed = near_duplicates.confirm_in_blocks(spark.createDataFrame(pairs, "home long, id long, other long, sizes long"), docs)
    assert 0 < len(expected) < len(pairs) and sorted(map(tuple, confirmed.collect())) == sorted(expected)
    blocks = near_duplicates.blocks_of(spark.createDataFrame(pairs, "home long, id long, other long, sizes long"))
    assert blocks.select("home", "part", "other_part", "id").distinct().count() < len(pairs) / 2


def test_packing_places_every_token_once(docs, texts, empty, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    pieces = {i: {} for i in texts}
    for row in packing.pack(docs, ranks, lane_tokens=8000).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == sum(p.length for p in row.pieces) <= packing.WINDOW
        for p in row.pieces:
            pieces[p.doc_id][p.start] = ids[p.offset : p.offset + p.length]
    assert {i: [t for _, part in sorted(p.items()) for t in part] for i, p in pieces.items()} == expected
    assert packing.pack(empty, ranks).count() == 0


def test_windows_keep_to_the_mixture():
    queues = [[(i, 300) for i in range(400)], [(i, 500) for i in range(400, 480)]]
    taken = np.zeros(2)
    for number, pieces in enumerate(packing.fill_windows(queues, np.array([0.75, 0.25]), np.zeros(2)), 1):
        for document, _, length in pieces:
            taken[int(document >= 400)] += length
        if number <= 150:
            assert abs(taken[0] - 0.75 * number * packing.WINDOW) <= packing.WINDOW
    assert taken.tolist() == [120000, 40000]


def test_every_lane_keeps_to_the_mixture(spark, ranks):
    rows = [(i, words(60, i), "scarce" if i % 5 == 0 else "common", 0.5, "x") for i in range(1500)]
    lanes, scarce = set(), []
    packed = packing.pack(spark.createDataFrame(rows, SCHEMA), ranks, {"scarce": 0.5, "common": 0.5}, lane_tokens=50_000).collect()
    for row in sorted(packed, key=lambda r: r.sequence_id):
        lanes.add(row.sequence_id >> 32)
        scarce.append(sum(p.length for p in row.pieces if p.doc_id % 5 == 0))
    both = sum(scarce) // (packing.WINDOW // 2) - 1  # windows before the scarce source runs out, which it does once
    assert len(lanes) > 4 and both > 2 * 50_000 // packing.WINDOW
    assert all(abs(sum(scarce[:n]) - n * packing.WINDOW / 2) <= packing.WINDOW for n in range(1, both))
    assert not any(scarce[both + 4 :]) and all(len(r.ids) == 4 * packing.WINDOW for r in packed if r.sequence_id != max(r.sequence_id for r in packed))


def test_sources_are_spread_evenly_without_a_mixture(spark, ranks):
    rows = [(i, words(60, i), "rare" if i < 300 else "common", 0.5, "x") for i in range(1500)]
    packed = packing.pack(spark.createDataFrame(rows, SCHEMA), ranks, lane_tokens=50_000).collect()
    packed.sort(key=lambda r: r.sequence_id)
    rare = np.cumsum([sum(p.length for p in row.pieces if p.doc_id < 300) for row in packed])
    tokens = np.cumsum([len(row.ids) // 4 for row in packed])
    assert len({row.sequence_id >> 32 for row in packed}) > 4 and (np.diff(tokens)[:-1] == packing.WINDOW).all()
    assert (abs(rare - tokens * rare[-1] / tokens[-1]) <= packing.WINDOW).all()


def test_lanes_together_are_one_round_robin(spark, ranks):
    # Documents of very unequal length: a lane often ends within a document and within a round.
    rows = [(i, words(900 if i % 7 == 0 else 40, i), f"s{i % 7 % 3}", 0.5, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    packed = lambda lane_tokens: [(r.ids, r.pieces) for r in packing.pack(docs, ranks, {"s1": 0.5, "s2": 0.0}, lane_tokens).orderBy("sequence_id").collect()]
    whole = packed(1 << 30)
    assert len(whole) > 100 and packed(5000) == whole


def test_others_share_the_part_of_a_source_that_ran_out():
    queues = [[(0, 5000)], [(1, 300_000)], [(2, 100_000)]]
    taken = np.zeros(3)
    for number, pieces in enumerate(packing.fill_windows(queues, np.array([0.6, 0.3, 0.1]), np.zeros(3)), 1):
        for document, _, length in pieces:
            taken[document] += length
        if 10 < number <= 300:
            assert abs(taken[1] - 3 * taken[2]) <= 4 * packing.WINDOW


def test_partial_matching_is_a_probability_model(spark, docs, texts, empty):
    from pyspark.sql import functions as F

    learned = [i for i in texts if i % 2]
    rows = {r.doc_id: r for r in ppm.score_documents(docs, F.col("doc_id") % 2 == 1).collect()}
    tokens = lambda t: re.findall("[^\x20\x09-\x0d]+", (t or "").lower()) + [None]
    counts = Counter(w for i in learned for w in tokens(texts[i]))
    total = sum(counts.values())
    for i, text in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text))
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
        assert rows[i].n_known == sum(counts[w] > 0 for w in tokens(text)) and rows[i].score <= 0
    assert ppm.score_documents(empty, F.lit(True)).count() == 0
    # All one-byte continuations of a context, and its end, have a total probability of one.
    keys = [(ord("a") << 8) | b for b in range(256)]
    known = {(ord("a") << 8) | ord("b"): 3, (ord("a") << 8) | 0xFF: 1, (ord("c") << 8) | ord("d"): 5}
    strings = spark.createDataFrame([(k, known.get(k, 0)) for k in {*keys, *known}], "key long, count long")
    values = {r.key: r.value for r in ppm.context_trie(strings).collect()}
    assert sum(10 ** values[k] for k in keys) == pytest.approx(1)


def test_blocks_of_texts_share_one_model_and_write_no_steps(spark, docs, texts):
    from pyspark.sql import functions as F

    from assetflow.session import checkpoint_dir

    steps = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "assetflow-steps")
    before = set(os.listdir(steps)) if os.path.isdir(steps) else set()
    learn = F.col("doc_id") % 2 == 1
    one, many = ({r.doc_id: r for r in ppm.score_documents(docs, learn, size).collect()} for size in (1 << 30, 2000))
    assert set(one) == set(many) == set(texts)
    for i, row in one.items():
        assert many[i].score == pytest.approx(row.score) and many[i][1:4] == row[1:4]
    assert (set(os.listdir(steps)) if os.path.isdir(steps) else set()) == before


def test_keys_are_counted_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(ppm, "COUNTED_KEYS", 1000)
    parts = [(np.arange(n, n + 300), n % 2 == 0) for n in range(40)]
    counted, sizes = Counter(), []
    for keys, counts in ppm._counted_parts(iter(parts)):
        counted.update(dict(zip(keys.tolist(), counts.tolist())))
        sizes.append(len(keys))
    assert len(sizes) == 10 and max(sizes) < 1300
    assert counted == Counter({key: sum(key in part for part, use in parts if use) for key in range(339)})


def test_fingerprints_estimate_similarity(docs, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, 4).collect()}
    ids = sorted(texts)
    for i, j in zip(ids, ids[1:] + ids[:1]):
        a, b = texts[i] or "", texts[j] or ""
        changed = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        for found, other in ((rows[i].near_edited, changed), (rows[i].near_next, b)):
            one, two = shingles(a), shingles(other)
            exact = len(one & two) / len(one | two) if one | two else 1.0
            assert abs(found - exact) < 0.15
    assert fingerprints.compare_with_edits(empty, 4).count() == 0


def test_quality_model_finds_bad_passages(spark, empty):
    good = [(i, words(200 + i, i)) for i in range(120)]
    bad = [(i, words(150, i) + " " + " ".join(["BUY!! NOW!!"] * (40 + i % 50)) + " " + words(90, i)) for i in range(120, 240)]
    docs = spark.createDataFrame([(*r, "a", 0.1, "b") for r in good + bad] + [(900, None, None, None, None), (901, "", "", 0.0, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3] + [(5, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    held_out = [i for i in range(240) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i < 120) for i in held_out]) > 0.95
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    assert quality.score_quality(empty, quality.train_quality_model(empty, labels)).count() == 0


def test_url_rules_and_classifier(spark):
    urls = [None, "", "no scheme", "http://A.Net/x?y", "http://a.example.net/en/1", "http://net/", "http://knet/en/", "http://org/fr/a#b",
            "https://example.com/de/x", "http://x.example.com/en/", "http://b.net?q"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [rows[i].rule for i in range(11)] == [None, None, None, "net/", "example.net/en/", "net/", None, "org/fr/", "example.com/de/", None, None]
    assert (rows[3].host, rows[3].path, rows[3].verdict) == ("a.net", "/x", "block") and rows[4].verdict == "allow"
    assert (rows[10].host, rows[10].path) == ("b.net", "") and (rows[2].host, rows[2].path) == ("", "")
    labelled = spark.createDataFrame([(f"http://{'casino' if i % 2 else 'school'}{i}.xy/p", i % 2) for i in range(200)], "url string, blocked int")
    test = spark.createDataFrame([(i, f"http://{'casino' if i % 2 else 'school'}{i}.xy/q") for i in range(300, 340)], "page_id long, url string")
    assert all((r.verdict == "block") == bool(r.page_id % 2) for r in url_filter.judge_urls(test, labelled).collect())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
