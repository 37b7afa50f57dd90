"""Document fingerprints: one-permutation MinHash with optimal densification.

Every shingle of a document is hashed once. The top bits of a hash choose its bin and
the smallest hash of each bin is kept; an empty bin borrows from a bin that a hash of its
own number and attempt chooses, the same way for every document, so borrowed bins agree
with the right probability too. Of each bin only the lowest bits are stored, packed; the
likeness of two fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.hashing import mix, shingle_set
from assetflow.llm.texts import documents, strings

BINS, BITS = 512, 4

#: How many attempts to fill the empty bins are looked at together.
ATTEMPTS = 32


@functools.cache
def lenders(bins: int, group: int) -> np.ndarray:
    """The bin that each bin turns to in each attempt of a group, the same for all documents."""
    attempts = np.arange(1, ATTEMPTS + 1, dtype=np.uint64) + np.uint64(group * ATTEMPTS)
    return (mix(np.arange(bins, dtype=np.uint64) + (attempts[:, None] << np.uint64(32))) % np.uint64(bins)).astype(np.intp)


def fingerprint(text: str | None, bins: int = BINS, bits: int = BITS) -> bytes:
    """Packed fingerprint of a text's 5-word shingles; empty for a text without words.

    ``bins`` must be a power of two and ``bits`` one of 1, 2, 4 and 8.
    """
    hashes = shingle_set(text)
    if not len(hashes):
        return b""
    shift = np.uint64(64 - (bins.bit_length() - 1))
    edges = np.searchsorted(hashes >> shift, np.arange(bins + 1, dtype=np.uint64))
    filled = edges[:-1] < edges[1:]
    source = np.arange(bins)
    empty = np.flatnonzero(~filled)
    group = 0
    while len(empty):  # each attempt finds a filled bin for a fixed share of the empty ones
        tried = lenders(bins, group)[:, empty]
        hits = filled[tried]
        first = hits.argmax(axis=0)
        columns = np.arange(len(empty))
        found = hits[first, columns]
        source[empty[found]] = tried[first, columns][found]
        empty = empty[~found]
        group += 1
    # Mixed with the bin's number, a hash that several bins hold agrees by chance in each anew.
    lowest = (mix(hashes[edges[source]] ^ np.arange(bins, dtype=np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint8)
    return np.packbits((lowest[:, None] >> np.arange(bits, dtype=np.uint8)) & 1).tobytes()


def likeness(a: bytes, b: bytes, bits: int = BITS) -> float:
    """Estimated Jaccard similarity of two fingerprints, between 0 and 1.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    if not a or not b:
        return float(a == b)
    differ = np.unpackbits(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8))
    agree = 1 - differ.reshape(-1, bits).any(axis=1).mean()
    chance = 2.0 ** -bits
    return float(max(0.0, (agree - chance) / (1 - chance)))


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in id order within ranges, each range followed by
    the first row of the next one, which has ``follows`` set; the last range is followed by the first row
    of all. Each range lies in one partition.

    The range bounds come from the ids alone: one per range reaches the driver.
    """
    ids = docs.select("doc_id").where("doc_id is not null").repartitionByRange(partitions, "doc_id")
    firsts = sorted(r[0] for r in ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id")).select(F.col("min(doc_id)")).collect())
    if not firsts:
        return docs.select("doc_id", "text", F.lit(0).alias("part"), F.lit(False).alias("follows")).limit(0)
    count = len(firsts)
    bounds = F.lit(firsts)
    part = F.size(F.filter(bounds, lambda first: first <= F.col("doc_id"))) - 1
    before = (F.col("part") + count - 1) % count
    places = F.when(F.array_contains(bounds, F.col("doc_id")), F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("follows")), F.struct(before.alias("part"), F.lit(True).alias("follows"))))
    places = places.otherwise(F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("follows"))))
    return (
        docs.select("doc_id", "text").where("doc_id is not null").withColumn("part", part)
        .select("doc_id", "text", F.inline(places))
        .repartition(count, "part").sortWithinPartitions("part", "follows", "doc_id", "text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, partitions: int) -> DataFrame:
    """Fingerprint each document and its edited text, and compare them and the next document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null text is
    empty, and rows without an id are left out, as nothing follows them. Rows that share
    an id stand in the order of their texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, part, follows in zip(
                batch["doc_id"].to_pylist(), strings(batch["text"]), batch["part"].to_pylist(), batch["follows"].to_pylist()
            ):
                own = fingerprint(text)
                if held is not None and held[3] == part:
                    before_id, before, before_print, _ = held
                    changed = edited(before, text)
                    changed_print = fingerprint(changed)
                    rows.append((
                        before_id, len(before), hashlib.sha256(changed.encode()).hexdigest(), before_print.hex(),
                        changed_print.hex(), likeness(before_print, changed_print), likeness(before_print, own),
                    ))
                held = None if follows else (doc_id, text, own, part)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next(docs, partitions).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edits(documents(spark, data_dir), partitions)
