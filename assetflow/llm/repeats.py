"""Removing passages that occur more than once, by a Burrows-Wheeler transform of contexts.

Every string of ``LENGTH`` bytes has an anchor: the ``SEED``-byte string in it with the
smallest hash. Two equal strings have equal anchors at equal places, so only the contexts
around anchors that occur twice need an index, and contexts can be compared anchor by
anchor. A task sorts the contexts of its anchors by what follows the anchor, and extends
them backwards one byte at a time, all of them in each step: the column of preceding
bytes is the transform, sorting by it keeps the contexts in order, and the length of the
prefix that neighbours share grows by one where their bytes agree. It is followed up to
the minimum length only. A string repeats where a neighbour shares that length, or where
its whole context occurs more than once; equal contexts are counted before they are sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.hashing import prefix_sums, span_hashes
from assetflow.llm.texts import byte_views, documents, given_ids, unique_ids
from assetflow.session import materialize

LENGTH = 200
SEED = 32

#: How far a string of ``LENGTH`` bytes can begin before its anchor.
REACH = LENGTH - SEED

#: About this many bytes of text are handled together when texts and findings meet.
BLOCK_BYTES = 16_000_000

#: A byte that UTF-8 never uses stands for what lies outside a text.
OUTSIDE = 0xFF


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``size`` values."""
    span, result = 1, values
    while 2 * span <= size:
        result = pick(result[:-span], result[span:])
        span *= 2
    return pick(result[: len(values) - size + 1], result[size - span :]) if span < size else result


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of a text, their hashes and those of their whole contexts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = prefix_sums(data)
    hashes = span_hashes(sums, slice(0, len(data) - SEED + 1), slice(SEED, len(data) + 1))
    least = _sliding(np.minimum, hashes, REACH + 1)
    edge = np.zeros(REACH, np.uint64)
    positions = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), REACH + 1) == hashes)
    starts, ends = np.maximum(positions - REACH, 0), np.minimum(positions + LENGTH, len(data))
    cut = ((positions - starts) << 10 | (ends - positions)).astype(np.uint64)
    return positions, hashes[positions], span_hashes(sums, starts, ends) ^ cut


def find_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``position``, ``anchor`` and ``context`` (both hashes) of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [anchors(view) for view in byte_views(part["text"])]
                rows = np.repeat(np.arange(len(part)), [len(f[0]) for f in found])
                position, anchor, context = (np.concatenate([f[i] for f in found]) for i in range(3))
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(pa.array(rows)), "position": pa.array(position.astype(np.int32)),
                    "anchor": pa.array(anchor.view(np.int64)), "context": pa.array(context.view(np.int64)),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, position int, anchor long, context long")


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column of the rows of a byte matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _by_document(found: pa.Table) -> dict[int, pa.Table]:
    """The findings of each document of a block."""
    found = found.sort_by("of_doc").combine_chunks()
    ids = found["of_doc"].to_numpy()
    edges = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1 if len(ids) else 0)).tolist() + [len(ids)]
    return {int(ids[a]): found.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:])}


def _cut_contexts(docs: pa.Table, wanted: pa.Table) -> pa.Table:
    """The bytes around the wanted anchors of a block of documents."""
    by_doc, parts = _by_document(wanted), []
    for batch in docs.to_batches():
        for doc_id, view in zip(batch["doc_id"].to_pylist(), byte_views(batch["text"])):
            rows = by_doc.pop(doc_id, None)
            if rows is not None:
                padded = np.concatenate([np.full(REACH, OUTSIDE, np.uint8), view, np.full(LENGTH, OUTSIDE, np.uint8)])
                windows = np.lib.stride_tricks.sliding_window_view(padded, REACH + LENGTH)[rows["position"].to_numpy()]
                parts.append(rows.select(["anchor", "context", "copies"]).append_column("bytes", _binary(windows)))
    schema = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("copies", pa.int64()), ("bytes", pa.binary())])
    return pa.concat_tables([p.cast(schema) for p in parts]) if parts else schema.empty_table()


def repeated_starts(groups: np.ndarray, contexts: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Which strings of ``LENGTH`` bytes repeat, for contexts of equal anchors.

    ``groups`` numbers the anchors in ascending order, ``contexts`` is a byte matrix and
    ``copies`` says how often each context occurs. Cell (i, t) of the result tells
    whether the string that begins t bytes before the anchor of context i occurs again.
    """
    count = len(groups)
    left = (contexts[:, :REACH] != OUTSIDE).sum(axis=1)
    right = (contexts[:, REACH:] != OUTSIDE).sum(axis=1)
    names = np.concatenate([groups.astype(">u4").view(np.uint8).reshape(count, 4), contexts[:, REACH:]], axis=1)
    order = np.argsort(np.ascontiguousarray(names).view(f"S{names.shape[1]}").ravel(), kind="stable")
    follows = contexts[order, REACH:]
    differ = follows[1:] != follows[:-1]
    shared = np.zeros(count + 1, np.int32)  # with the context before; none for the first and behind the last
    shared[1:count] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    group = groups[order].astype(np.int64)
    shared[1:count][group[1:] != group[:-1]] = 0
    found = np.zeros((count, REACH + 1), bool)
    for before in range(REACH + 1):
        if before:
            symbol = group * 256 + contexts[order, REACH - before]
            moved = np.argsort(symbol, kind="stable")
            symbol, order = symbol[moved], order[moved]
            same = np.flatnonzero(symbol[1:] == symbol[:-1])
            extended = np.zeros(count + 1, np.int32)
            if len(same):
                spans = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
                extended[same + 1] = np.minimum(np.minimum.reduceat(shared, spans)[::2] + 1, LENGTH)
            shared = extended
        long_enough = shared >= LENGTH
        found[order, before] = long_enough[:-1] | long_enough[1:]
    found |= (copies > 1)[:, None]
    starts = np.arange(REACH + 1)
    return found & (starts <= left[:, None]) & (LENGTH - starts <= right[:, None])


def _repeats(table: pa.Table) -> pa.RecordBatch:
    """Repeated spans, relative to the anchor, of contexts sorted by anchor."""
    anchor = table["anchor"].to_numpy()
    groups = np.cumsum(np.diff(anchor, prepend=anchor[0]) != 0)
    contexts = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(len(anchor), REACH + LENGTH)
    found = repeated_starts(groups, contexts, table["copies"].to_numpy())
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (rows, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return pa.record_batch({
        "anchor": pa.array(anchor[rows]), "context": pa.array(table["context"].to_numpy()[rows]),
        "span_start": pa.array((1 - last).astype(np.int32)), "span_end": pa.array((LENGTH - first).astype(np.int32)),
    })


def find_repeats(contexts: DataFrame) -> DataFrame:
    """``anchor``, ``context`` and the repeated spans around the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if len(held) and (cut := pc.index(held["anchor"], held["anchor"][-1]).as_py()):  # the last anchor may go on
                yield _repeats(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and len(held):
            yield _repeats(held)

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor long, context long, span_start int, span_end int"
    )


def whole_characters(view: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone``, widened to all bytes of every UTF-8 character that it touches."""
    character = np.cumsum((view & 0xC0) != 0x80)
    return np.bincount(character, gone)[character] > 0


def _remove(docs: pa.Table, found: pa.Table, whole: bool) -> pa.Table:
    """The texts of a block without their repeated spans, widened to characters if ``whole``."""
    by_doc, rows = _by_document(found), []
    for batch in docs.to_batches():
        for doc_id, view in zip(batch["doc_id"].to_pylist(), byte_views(batch["text"])):
            marks = np.zeros(len(view) + 1, np.int32)
            if (spans := by_doc.get(doc_id)) is not None:
                np.add.at(marks, spans["start"].to_numpy(), 1)
                np.add.at(marks, spans["end"].to_numpy(), -1)
            gone = np.cumsum(marks)[:-1] > 0
            if whole and gone.any():
                gone = whole_characters(view, gone)
            rows.append((doc_id, len(view), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), view[~gone].tobytes()))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, whole: bool = False) -> DataFrame:
    """Every text without the bytes that a repeated string of ``LENGTH`` bytes covers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A string counts as
    repeated if it begins anywhere else in the corpus, the same text included; matches
    never cross texts, and all copies go. A null text is empty. A row that occurs twice is
    a repeat of itself; rows that share an id, or have none, are told apart. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.
    Cuts may fall inside a character; with ``whole`` they take all of it.
    """
    docs, given = unique_ids(docs.select("doc_id", "text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks))
    texts = docs.select("doc_id", "text").withColumn("block", block("doc_id")).groupBy("block")
    found = find_anchors(docs)
    repeated = found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    places = materialize(found.join(repeated, "anchor", "left_semi"), "places")
    contexts = places.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "position")).alias("first"))
    wanted = contexts.select("anchor", "context", "copies", F.col("first.doc_id").alias("of_doc"), F.col("first.position").alias("position"))
    cut = texts.cogroup(wanted.withColumn("of_block", block("of_doc")).groupBy("of_block")).applyInArrow(
        _cut_contexts, "anchor long, context long, copies long, bytes binary"
    )
    spans = places.join(find_repeats(cut), ["anchor", "context"]).select(
        F.col("doc_id").alias("of_doc"), (F.col("position") + F.col("span_start")).alias("start"), (F.col("position") + F.col("span_end")).alias("end")
    )
    kept = texts.cogroup(spans.withColumn("of_block", block("of_doc")).groupBy("of_block")).applyInArrow(
        lambda docs, found: _remove(docs, found, whole), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return given_ids(kept, given, "doc_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    kept = remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
