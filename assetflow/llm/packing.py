"""Mixture-controlled packing of tokenised documents into fixed-length sequences.

Documents wait in one queue per source, in parts of at most a window. Deficit round-robin
serves the queues: in every round each source in turn adds its share of a window to its
deficit and sends the parts that the deficit covers; what is left carries on to the next
round. A source that ran out is passed over, so the others share its place in proportion.
What is sent fills one window after the other.

A part is sent in the round in which all its source has gained covers the queue up to the
end of the part. So the place of every part in the whole order is known from a sum over the
queue, and windows are filled in parallel lanes, consecutive stretches of that order. A lane
begins with the deficits that the lanes before it left, and the sequences are the same
whatever the length of a lane.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetflow.llm.bpe import encode, encoder
from assetflow.llm.texts import documents, strings
from assetflow.session import materialize

WINDOW = 1024
LANE_TOKENS = 1 << 21

PIECE = "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"


def tokenize(docs: DataFrame, rank_file: str, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids`` (packed unsigned 16-bit numbers) of
    every document, each closed by ``end_id``. A null text is empty: it only has the end.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        if encoding.n_vocab > 1 << 16:
            raise ValueError("ids of this vocabulary do not fit in 16 bits")
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [np.append(encode(encoding, text), end_id).astype("<u2") for text in strings(part["text"])]
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "source": part["source"],
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                })

    return docs.select("doc_id", "source", "text").mapInArrow(run, "doc_id long, source string, n_tokens long, ids binary")


def fill_windows(
    queues: list[list[tuple[int, int]]], shares: np.ndarray, deficits: np.ndarray, window: int = WINDOW
) -> Iterator[list[tuple[int, int, int]]]:
    """Fill windows from ``queues`` of (document, tokens) by deficit round-robin; yields each
    window's pieces as (document, start, length). Every token is in exactly one piece; only
    the last window may be short. Sources without a share follow all others.
    """
    parts, rounds = [], [np.zeros(0)]
    for queue, share, deficit in zip(queues, shares, deficits):
        own = [(document, start, min(window, size - start)) for document, size in queue for start in range(0, size, window)]
        ends = np.cumsum([length for _, _, length in own])
        parts += own
        rounds.append(np.ceil((ends - deficit) / (share * window)) if share > 0 else np.full(len(own), np.inf))
    space, pieces = window, []
    for i in np.argsort(np.concatenate(rounds), kind="stable"):  # within a round, source after source
        document, start, left = parts[i]
        while left:
            length = min(space, left)
            pieces.append((document, start, length))
            start, left, space = start + length, left - length, space - length
            if not space:
                yield pieces
                space, pieces = window, []
    if pieces:
        yield pieces


def _pack_lane(parts: pd.DataFrame, windows: int) -> pd.DataFrame:
    """The sequences of one lane of so many windows, from the parts of documents that are sent in it.

    A source's deficit is what it gained before the round in which the lane begins, less
    the tokens that earlier lanes took from its queue. The lane's last part may reach into
    the next lane, which has the rest of it.
    """
    parts = parts.sort_values(["source", "place"], ignore_index=True)
    heads = parts.drop_duplicates("source")
    shares, begun = heads["share"].to_numpy(), parts["round"].min() - 1
    deficits = shares * WINDOW * (begun if np.isfinite(begun) else 0) - heads["place"].to_numpy()
    queues = [[(i, len(ids) // 2) for i, ids in queue.items()] for _, queue in parts.groupby("source")["ids"]]
    rows, doc_ids, named, starts, sizes, ids = (parts[name].tolist() for name in ("row", "doc_id", "named", "start", "doc_tokens", "ids"))
    found = []
    for number, filled in enumerate(islice(fill_windows(queues, shares, deficits), windows)):
        pieces, offset, last = [], 0, None
        for i, skipped, length in filled:
            start = starts[i] + skipped
            if last == (rows[i], start):  # goes on with the piece before it
                pieces[-1]["length"] += length
            else:
                pieces.append({"doc_id": doc_ids[i] if named[i] else None, "start": start, "length": length, "doc_tokens": sizes[i], "offset": offset})
            offset, last = offset + length, (rows[i], start + length)
        content = b"".join(ids[i][2 * start : 2 * (start + length)] for i, start, length in filled)
        found.append(((int(parts["lane"][0]) << 32) + number, np.frombuffer(content, "<u2").astype("<u4").tobytes(), pieces))
    return pd.DataFrame(found, columns=["sequence_id", "ids", "pieces"])


def _with_sum_before(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows before each in ``order``."""
    ranges = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = lambda window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = ranges.groupBy("range").agg(F.sum(value).alias(value))  # one row per range
    sums = sums.select("range", before(Window.orderBy("range")).alias("earlier"))
    here = ranges.withColumn(name, before(Window.partitionBy("range").orderBy(*order)))
    return here.join(F.broadcast(sums), "range").withColumn(name, F.col(name) + F.col("earlier")).drop("range", "earlier")


def _schedule(tokens: DataFrame, share: Column, lane_tokens: int) -> DataFrame:
    """Parts of documents with their lane, the ``round`` that sends them and their ``place`` in the queue of their source."""
    queued = tokens.select("row", "source", F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "n_tokens", F.xxhash64("ids").alias("text_hash"))
    queued = materialize(_with_sum_before(queued, ["source", "doc_id", "n_tokens", "text_hash", "row"], "n_tokens", "place"), "queues")
    sources = queued.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"), F.min("place").alias("first"), F.min_by("n_tokens", "place").alias("head"))
    # Each source begins with a deficit of its own, below its first part: small sources would all be served in the same rounds.
    begins = F.pmod(F.xxhash64("source"), F.lit(1000)) / 1000 * F.least(F.lit(WINDOW), F.col("head"))
    parts = queued.join(sources.select("source", share.alias("share"), (F.col("first") + begins).alias("first")), "source").select(
        "row", "source", "share", "n_tokens", (F.col("place") - F.col("first")).alias("place"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(WINDOW).cast("long"))).alias("start"),
    )
    parts = parts.withColumns({"place": F.col("place") + F.col("start"), "length": F.least(F.lit(WINDOW), F.col("n_tokens") - F.col("start"))})
    sent = F.when(F.col("share") > 0, F.ceil((F.col("place") + F.col("length")) / (F.col("share") * WINDOW)).cast("double")).otherwise(F.lit(float("inf")))
    timed = _with_sum_before(parts.drop("n_tokens").withColumn("round", sent), ["round", "source", "place"], "length", "at")
    lane = lambda at: F.floor(at / lane_tokens)
    cut = timed.withColumn("lane", F.explode(F.sequence(lane(F.col("at")), lane(F.col("at") + F.col("length") - 1))))
    skip = F.greatest(F.lit(0), F.col("lane") * lane_tokens - F.col("at"))
    return cut.select("row", "lane", "share", "round", (F.col("place") + skip).alias("place"), (F.col("start") + skip).alias("start"), (F.col("length") - skip).alias("length"))


def pack(docs: DataFrame, rank_file: str, mixture: dict[str, float] | None = None, lane_tokens: int = LANE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``WINDOW`` tokens.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. A null
    source is a source of its own; rows without an id are packed too; repeated rows are packed as often as they occur.
    ``mixture`` gives target token shares by source; without it, and for sources it does
    not name, the share is the source's part of all tokens. All documents are packed: a
    source that runs out leaves its place to the others.

    Returns ``sequence_id``, ``ids`` (little-endian unsigned 32-bit numbers) and
    ``pieces``, an array of document, start within the document, length, the document's
    tokens and offset within the sequence. Sequences follow the mixture in the order of their
    ids. Only the last one may be short; padding it to ``WINDOW`` is left to the reader.
    """
    tokens = tokenize(docs, rank_file).withColumns({"source": F.coalesce("source", F.lit("")), "row": F.monotonically_increasing_id()})
    tokens = materialize(tokens, "tokens", compression="zstd")
    total = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    share = F.col("source_tokens") / F.lit(float(max(total, 1)))
    for source, wanted in (mixture or {}).items():
        share = F.when(F.col("source") == source, F.lit(float(wanted))).otherwise(share)
    windows = max(1, lane_tokens // WINDOW)
    parts = _schedule(tokens, share, windows * WINDOW).join(tokens, "row").select(
        "lane", "row", "source", "share", "round", "place", "start", F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"),
        F.col("n_tokens").alias("doc_tokens"), F.expr("substring(ids, int(2 * start + 1), int(2 * length))").alias("ids"),
    )
    return parts.groupBy("lane").applyInPandas(lambda lane: _pack_lane(lane, windows), f"sequence_id long, ids binary, pieces array<struct<{PIECE}>>")


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of every document went: one row per piece, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(documents(spark, data_dir), f"{folder}/byte_bpe_50k.tiktoken")
    return packed.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id", "start", "length",
        F.crc32(F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")).alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
