"""Prediction by partial matching: code length of documents under a byte-context model.

The model is a trie of byte contexts up to ``ORDER`` bytes long, held as one table per
depth. A symbol is predicted from its longest known context; where that never saw it, an
escape (method D: each symbol that a context knows gives half a count to it) leads to the
next shorter context, which excludes the symbols the longer one knew.

The text is cut into blocks of documents. Each block lists its distinct byte strings with
their counts once, packed by the nearest ``SHARED + 1`` bytes of context; the lists of all
blocks that share these bytes meet in one task, which holds all that is known about such
contexts and sends each block the log probabilities of its strings. Shorter contexts are
few (strings of ``SHARED + 1`` bytes), so every task has their tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.hashing import LOWER, mix, word_hashes
from assetflow.llm.texts import byte_views, documents, fold

ORDER = 5

#: Every task has the tables of contexts up to this length.
SHARED = 2

#: Bytes that UTF-8 never uses stand for the start and the end of a text.
START, END = 0xFE, 0xFF

#: Texts are handled in slices of this many bytes.
SLICE_BYTES = 1 << 20

#: About this many bytes of text share one lookup table.
BLOCK_BYTES = 24_000_000

#: Counting holds about this many keys at a time, however long the texts of a batch are.
COUNTED_KEYS = 1 << 20

#: Bits left beside a packed string, for the number of its document.
NUMBER_BITS = 63 - 8 * (ORDER + 1)

_LOWER = np.frombuffer(LOWER, np.uint8)


class Level(NamedTuple):
    """What is known about contexts of one length, sorted by string and by context."""

    strings: np.ndarray  # packed context and symbol
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray  # symbols seen after the context
    kinds: np.ndarray  # different ones among them
    excluded: np.ndarray  # how often the next shorter context saw these


def context_strings(data: np.ndarray) -> Iterator[np.ndarray]:
    """Each symbol of a text (with its end) packed behind its ``ORDER`` bytes of context, the nearest first."""
    padded = np.concatenate([np.full(ORDER, START, np.uint8), data, np.array([END], np.uint8)])
    for start in range(0, len(data) + 1, SLICE_BYTES):
        part = padded[start : start + SLICE_BYTES + ORDER].astype(np.int64)
        size = len(part) - ORDER
        packed = part[ORDER - 1 : ORDER - 1 + size]
        for i in [*range(ORDER - 2, -1, -1), ORDER]:
            packed = (packed << 8) | part[i : i + size]
        yield packed


def shortened(strings: np.ndarray, length: int, to: int) -> np.ndarray:
    """Packed strings with ``length`` bytes of context, cut down to the nearest ``to``."""
    return (strings >> (8 * (length - to + 1)) << 8) | (strings & 0xFF)


def tokens_of(data: np.ndarray) -> np.ndarray:
    """Hashes of the lower-cased words of a text, which its end closes as token 0."""
    return np.append(word_hashes(_LOWER[data]), np.uint64(0)).view(np.int64)


def _counted(parts: list[np.ndarray], learn: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of ``parts``, and how often each occurs in the parts to learn from."""
    keys = np.sort(np.concatenate(parts))
    keys = keys[_firsts(keys)]
    counts = np.zeros(len(keys), np.int64)
    learned = [p for p, use in zip(parts, learn) if use]
    if learned:
        found, times = np.unique(np.concatenate(learned), return_counts=True)
        counts[np.searchsorted(keys, found)] = times
    return keys, counts


def _counted_parts(parts: Iterator[tuple[np.ndarray, bool]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count keys, each part with whether to learn from it, about ``COUNTED_KEYS`` at a time."""
    held, learn, size = [], [], 0
    for part, use in parts:
        held.append(part)
        learn.append(use)
        size += len(part)
        if size >= COUNTED_KEYS:
            yield _counted(held, learn)
            held, learn, size = [], [], 0
    if held:
        yield _counted(held, learn)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, first = keys[order], _firsts(keys[order])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _found(keys: np.ndarray, wanted: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """The values of ``wanted`` in each column of a table sorted by ``keys``; 0 where it has none."""
    if not len(keys):
        return [np.zeros(len(wanted), column.dtype) for column in columns]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    missing = keys[at] != wanted
    return [np.where(missing, 0, column[at]) for column in columns]


def trie_levels(strings: np.ndarray, counts: np.ndarray, length: int, shorter: list[Level]) -> list[Level]:
    """The levels up to context ``length``, from its known strings and the levels in ``shorter``."""
    levels = list(shorter)
    for depth in range(len(shorter), length + 1):
        keys, sums = _summed(shortened(strings, length, depth), counts)
        first = _firsts(keys >> 8)
        before = np.zeros(len(keys), np.int64)
        if depth:
            before, = _found(levels[-1].strings, shortened(keys, depth, depth - 1), levels[-1].counts)
        total, excluded = (np.add.reduceat(x, first) if len(first) else x for x in (sums, before))
        levels.append(Level(keys, sums, keys[first] >> 8, total, np.diff(np.append(first, len(keys))), excluded))
    return levels


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    known = (part > 0) & (whole > 0)
    return np.log10(np.where(known, part, 1) / np.where(known, whole, 1))


def log_probabilities(strings: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log probability (base 10) of the last byte of each string after the bytes before it.

    ``rest`` is the log probability of a symbol once the context has been left by an escape.
    """
    top = levels[-1]
    count, = _found(top.strings, strings, top.counts)
    total, kinds = _found(top.contexts, strings >> 8, top.total, top.kinds)
    values = _log_share(2 * count - 1, 2 * total)
    new = np.flatnonzero(count == 0)
    rest = short_count = short_total = short_kinds = np.zeros(len(new))
    for length, level in enumerate(levels):
        keys = shortened(strings[new], ORDER, length)
        known, = _found(level.strings, keys, level.counts)
        seen, different, excluded = _found(level.contexts, keys >> 8, level.total, level.kinds, level.excluded)
        if length:
            left = 2 * (short_total - excluded)
            escaped = _log_share(short_kinds - different, left) + rest
            rest = np.where(short_count > 0, _log_share(2 * short_count - 1, left), escaped)
        else:
            rest = -np.log10(np.maximum(256 - different, 1))
        short_count, short_total, short_kinds = known, seen, different
    values[new] = _log_share(kinds[new], 2 * total[new]) + rest
    return values


def shared_levels(strings: DataFrame) -> list[Level]:
    """The levels up to context length ``SHARED``, from their ``key`` and ``count``: at most 2 ** 24 strings."""
    sums = strings.where("count > 0").groupBy("key").agg(F.sum("count").alias("count")).toArrow()
    return trie_levels(sums["key"].to_numpy(), sums["count"].to_numpy(), SHARED, [])


def context_trie(strings: DataFrame) -> DataFrame:
    """``value``: the log probability of each packed string in ``key``, by the ``count`` of all."""
    short = F.shiftright("key", 8 * (ORDER - SHARED + 1))
    levels = shared_levels(strings.select(F.shiftleft(short, 8).bitwiseOR(F.col("key").bitwiseAND(F.lit(0xFF))).alias("key"), "count"))

    def run(group: pa.Table) -> pa.Table:
        keys, counts = group["key"].to_numpy(), group["count"].to_numpy()
        return pa.table({"key": keys, "value": _string_values(keys, counts, levels)})

    return strings.groupBy(F.shiftright("key", 8 * (ORDER - SHARED))).applyInArrow(run, "key long, value double")


def _string_values(keys: np.ndarray, counts: np.ndarray, shorter: list[Level]) -> np.ndarray:
    """Log probabilities of strings, among them all that are known of their ``SHARED + 1`` nearest bytes."""
    known = counts > 0
    levels = trie_levels(*_summed(keys[known], counts[known]), ORDER, shorter)
    distinct, place = np.unique(keys, return_inverse=True)
    return log_probabilities(distinct, levels)[place]


def pack(numbers: np.ndarray) -> bytes:
    """64-bit integers as bytes that compress well: the first byte of each, then the second, and so on."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The integers of each row of packed ones."""
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for x in column.to_pylist()]


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = ((shortened(part, ORDER, SHARED), True) for view in byte_views(batch["text"]) for part in context_strings(view))
        for keys, counts in _counted_parts(parts):
            yield pa.record_batch({"key": keys, "count": counts})


def _views(docs: pa.Table) -> Iterator[np.ndarray]:
    return (view for batch in docs.to_batches() for view in byte_views(batch["text"]))


def _list_block(parts: int) -> Callable[[pa.Table], pa.Table]:
    """A function that lists the distinct byte strings and words of a block, each in up to ``parts`` lists."""
    def run(docs: pa.Table) -> pa.Table:
        learn = docs["learn"].to_pylist()
        rows = []
        for word, keys_of in ((False, context_strings), (True, lambda view: [tokens_of(view)])):
            counted = _counted_parts((part, use) for view, use in zip(_views(docs), learn) for part in keys_of(view))
            keys, counts = _summed(*map(np.concatenate, zip(*counted)))
            group = keys if word else keys >> (8 * (ORDER - SHARED))
            part = (mix(group.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            for i in range(parts):
                own = order[ends[i] : ends[i + 1]]
                # Empty lists of words are sent too, since each answer tells how many words its part has.
                if word or len(own):
                    rows.append((i, word, pack(np.diff(keys[own], prepend=np.int64(0))), pack(counts[own])))
        part, word, keys, counts = zip(*rows)
        return pa.table({
            "block": pa.array(np.full(len(rows), docs["block"][0].as_py(), np.int32)), "part": pa.array(part, pa.int32()),
            "word": pa.array(word), "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary()),
        })

    return run


def _answer_lists(shorter: list[Level]) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the log probabilities of all strings of a part, or the counts of all its words."""
    def run(lists: pa.Table) -> pa.Table:
        listed = [np.cumsum(steps) for steps in unpack(lists["keys"])]
        keys, counts = np.concatenate(listed), np.concatenate(unpack(lists["counts"]))
        tokens = kinds = 0
        if lists["word"][0].as_py():
            known, sums = _summed(keys, counts)
            tokens, kinds = int(sums.sum()), int((sums > 0).sum())
            values = sums[np.searchsorted(known, keys)].astype(np.float64)
        else:
            values = _string_values(keys, counts, shorter)
        answers = np.split(values, np.cumsum([len(x) for x in listed])[:-1])
        return pa.table({
            "of_block": lists["block"], "word": lists["word"], "keys": lists["keys"],
            "values": pa.array([x.tobytes() for x in answers], pa.binary()),
            "tokens": np.full(len(lists), tokens), "kinds": np.full(len(lists), kinds),
        })

    return run


def _text_sums(held: list[np.ndarray], keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of string values by the text numbers beside the strings; each distinct string is looked up once."""
    lined = np.sort(np.concatenate(held))
    strings = lined >> NUMBER_BITS
    first = _firsts(strings)
    found = values[np.searchsorted(keys, strings[first])]
    return np.bincount(lined & ((1 << NUMBER_BITS) - 1), np.repeat(found, np.diff(np.append(first, len(lined)))))


def _string_scores(docs: pa.Table, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The log probability of each text, from those of its byte strings."""
    scores = np.zeros(len(docs))
    held, size, base = [], 0, 0
    for number, view in enumerate(_views(docs)):
        for part in context_strings(view):
            if size >= COUNTED_KEYS or (number - base) >> NUMBER_BITS:
                sums = _text_sums(held, keys, values)
                scores[base : base + len(sums)] += sums
                held, size, base = [], 0, number
            held.append((part << NUMBER_BITS) | (number - base))
            size += len(part)
    if held:
        sums = _text_sums(held, keys, values)
        scores[base : base + len(sums)] += sums
    return scores


def _score_block(docs: pa.Table, answers: pa.Table) -> pa.Table:
    tables = []
    for word in (False, True):
        own = answers.filter(pa.array(answers["word"].to_numpy() == word))
        keys = np.concatenate([np.cumsum(steps) for steps in unpack(own["keys"])])
        values = np.frombuffer(b"".join(own["values"].to_pylist()), np.float64)
        order = np.argsort(keys)
        tables.append((keys[order], values[order]))
    # The parts of all words together: what was learned from.
    train_tokens, kinds = (int(own[name].to_numpy().sum()) for name in ("tokens", "kinds"))
    strings, (words, word_counts) = tables
    rows = []
    for view in _views(docs):
        counts = word_counts[np.searchsorted(words, np.sort(tokens_of(view)))]
        rows.append((len(counts), int((counts > 0).sum()), float(np.log10(counts + 1).sum())))
    n_tokens, n_known, log_counts = map(np.array, zip(*rows))
    return pa.table({
        "doc_id": docs["doc_id"], "n_tokens": n_tokens, "n_known": n_known, "train_tokens": np.full(len(docs), train_tokens),
        "base_score": log_counts - n_tokens * np.log10(train_tokens + kinds + 1), "score": _string_scores(docs, *strings),
    })


def score_documents(docs: DataFrame, learn: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document by a model of those where ``learn`` is true.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty: only its end is scored. Repeated rows count and are scored as often as they
    occur. With nothing to learn from, every byte has the probability 1/256.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10
    probability under word counts with one added to each) and ``score`` (log10
    probability of the text by partial matching).
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    levels = shared_levels(docs.where(learn).select("text").mapInArrow(_count_shared, "key long, count long"))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    lists = docs.select(block, "text", F.coalesce(learn, F.lit(False)).alias("learn")).groupBy("block").applyInArrow(
        _list_block(blocks), "block int, part int, word boolean, keys binary, counts binary"
    )
    answers = lists.groupBy("word", "part").applyInArrow(
        _answer_lists(levels), "of_block int, word boolean, keys binary, values binary, tokens long, kinds long"
    )
    return docs.select(block, "doc_id", "text").groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(
        _score_block, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out seventh of them."""
    scored = score_documents(documents(spark, data_dir), fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
