"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

A signature has ``SYMBOLS`` symbols of 16 bits, split into chunks of four. If two
signatures differ in at most ``2 * CHUNKS - 1`` symbols, some chunk of theirs differs in
one symbol at most (pigeonhole), so listing every chunk with each of its symbols left out
finds all such pairs. A pair of documents as similar as asked for differs in a quarter of
its symbols, half of what is allowed; missing one is a matter of one in a million. Every
candidate is confirmed on the full shingle sets.

Documents with equal sets are one class from the start. In a bucket of classes that
share a key, all are first compared with one of them. Where this leaves some outside its
component, the classes of the bucket meet again by their rarest shingles: two sets that are
similar enough share one among the first few of each. Copies that changed too much to be
linked to their original have as many shingles of their own, so they meet no other copy.
Large groups of near copies then cost a row per member, not per pair, and no bucket is
capped. Only copies that are all just below the threshold, without an original that links
them, are still compared pair by pair; these comparisons share their texts in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetflow.llm.components import connected_components
from assetflow.llm.hashing import mix, shingle_set
from assetflow.llm.texts import documents, given_ids, strings, unique_ids
from assetflow.session import materialize

CHUNK = 4
CHUNKS = 10
SYMBOLS = CHUNK * CHUNKS
PERCENT = 75

#: Bits that tell which documents' texts are needed; their number bounds what is broadcast.
MARKS = 1 << 24

#: Shingles of the pairs that are compared together; a text is read once for all of them.
BLOCK_SHINGLES = 1 << 18

_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty shingle set."""
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 512):
        lowest = np.minimum(lowest, (hashes[start : start + 512, None] * _FACTORS).min(axis=0))
    return mix(lowest)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """For each row of symbols, each chunk with each symbol left out, as one number."""
    chunks = symbols.reshape(len(symbols), CHUNKS, CHUNK).astype(np.int64)
    keys = np.empty((len(symbols), CHUNKS, CHUNK), np.int64)
    for out in range(CHUNK):
        a, b, c = (chunks[:, :, i] for i in range(CHUNK) if i != out)
        keys[:, :, out] = ((np.arange(CHUNKS) * CHUNK + out) << 48) | (a << 32) | (b << 16) | c
    return keys.reshape(len(symbols), -1)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, size and 128-bit digest of the shingle set, and its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, signatures = [], [], [], []
            for text in strings(batch["text"]):
                hashes = shingle_set(text)
                sizes.append(len(hashes))
                high.append(int(np.bitwise_xor.reduce(mix(hashes)).view(np.int64)) if len(hashes) else 0)
                low.append(int(hashes.sum().view(np.int64)) if len(hashes) else 0)
                signatures.append(signature(hashes).astype(np.uint16).tobytes() if len(hashes) else None)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "set_high": pa.array(high, pa.int64()),
                "set_low": pa.array(low, pa.int64()), "signature": pa.array(signatures, pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_high long, set_low long, signature binary")


def keyed(classes: DataFrame) -> DataFrame:
    """One row (``key``, ``id``, ``size``) per class and index key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = index_keys(np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS))
                each = lambda name: pa.array(np.repeat(batch[name].to_numpy(), keys.shape[1]))
                yield pa.record_batch({"key": pa.array(keys.ravel()), "id": each("id"), "size": each("size")})

    return classes.mapInArrow(run, "key long, id long, size long")


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that ``ids`` (one column) lists, and of few others.

    A join with the result gives the same rows as one with ``docs``, but need not send
    every text: hashed ids are looked up in ``MARKS`` bits first.
    """
    mark = lambda column: F.pmod(F.xxhash64(column), F.lit(MARKS))
    marks = ids.select(mark(ids.columns[0]).alias("mark")).groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("bits")
    )
    found = docs.select("doc_id", "text", mark("doc_id").alias("mark")).withColumn("word", F.shiftright("mark", 6))
    return found.join(F.broadcast(marks), "word").where(F.getbit("bits", F.col("mark") % 64) == 1).select("doc_id", "text")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def confirm(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those of ``pairs`` (``id``, ``other``) whose full shingle sets are similar enough."""
    pairs = materialize(pairs, "candidates")
    both = (
        pairs.join(texts_of(pairs.select("id"), docs).toDF("id", "text"), "id")
        .join(texts_of(pairs.select("other"), docs).toDF("other", "other_text"), "other").select("id", "other", "text", "other_text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            keep = []
            for other, text, other_text in zip(batch["other"].to_pylist(), strings(batch["text"]), strings(batch["other_text"])):
                if other not in known:
                    known = {other: shingle_set(other_text)}
                keep.append(_similar(shingle_set(text), known[other], percent))
            yield batch.select(["id", "other"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "id long, other long")


def blocks_of(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the two parts of their ``home`` that ``id`` and ``other`` are dealt into."""
    homes = pairs.groupBy("home").agg(F.ceil(F.sqrt(F.sum("sizes") / BLOCK_SHINGLES)).alias("parts"))
    part = lambda name: F.pmod(F.xxhash64(name), F.col("parts"))
    return pairs.join(homes, "home").select("home", part("id").alias("part"), part("other").alias("other_part"), "id", "other")


def confirm_in_blocks(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Like ``confirm``, for pairs (with ``home``, a group they lie in, and ``sizes``, the
    shingles of both) of which many share a document.

    The documents of a home are dealt into parts, and the pairs between two parts are
    compared together. A text is sent and split into shingles once for each part it meets, not
    once for each pair, and a block holds about ``BLOCK_SHINGLES`` however large its home is.
    """
    placed, block = blocks_of(materialize(pairs, "pairs")), ["home", "part", "other_part"]
    members = materialize(placed.select(*block, "id").union(placed.select(*block, "other")).distinct(), "block_members")
    texts = members.join(texts_of(members.select("id"), docs).toDF("id", "text"), "id").select(*block, "id", "text").toDF("of_home", "a", "b", "doc_id", "text")

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        sets = dict(zip(texts["doc_id"].to_pylist(), map(shingle_set, strings(texts["text"]))))
        keep = [_similar(sets[a], sets[b], percent) for a, b in zip(pairs["id"].to_pylist(), pairs["other"].to_pylist())]
        return pairs.select(["id", "other"]).filter(pa.array(keep, pa.bool_()))

    return placed.groupBy(*block).cogroup(texts.groupBy("of_home", "a", "b")).applyInArrow(compare, "id long, other long")


def similar_sizes(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def rarest_shingles(classes: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The shingles by which ``classes`` (``id``, ``size`` and others) can find all similar ones.

    Put the shingles of every set in one order, rare ones first. The first one that two
    similar sets share has all others they share behind it, so it comes early in both: how
    early depends on their sizes. Each row has the size of the largest set that may be found by
    a shingle (``most``) and, to join on, a hash of that shingle and two ranges of sizes: the
    set's own and one of theirs (``bucket``). Shingles of one class alone are left out.
    """
    columns = classes.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(strings(batch["text"])):
                hashes = shingle_set(text).view(np.int64)
                yield pa.record_batch({"id": pa.array(np.full(len(hashes), batch["id"][i].as_py())), "shingle": pa.array(hashes)})

    texts = classes.select("id").join(texts_of(classes.select("id"), docs).toDF("id", "text"), "id")
    found = materialize(texts.mapInArrow(run, "id long, shingle long"), "shingles")
    times = found.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    shared, own = found.join(times, "shingle").join(classes, "id"), Window.partitionBy("id")
    before = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "shingle")) - 1
    early = shared.withColumn("before", before).withColumn("most", F.expr(f"(size - before) * {100 + percent} div {percent} - size"))
    size_range = lambda size: F.floor(16 * F.log(size)).cast("int")
    least, own, theirs = F.expr(f"({percent} * size + 99) div 100"), size_range("size"), F.col("theirs")
    partners = early.where(least <= F.col("most")).withColumn("theirs", F.explode(F.sequence(size_range(least), size_range("most"))))
    return partners.select(*columns, "most", F.xxhash64("shingle", F.least(own, theirs), F.greatest(own, theirs)).alias("bucket"))


def of_several_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``bucket`` holds several components, with their ``root`` and the ``first`` row of the bucket."""
    rows, bucket = rows.join(roots.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id")), Window.partitionBy("bucket")
    several = rows.withColumn("roots", F.struct(F.min("root").over(bucket).alias("least"), F.max("root").over(bucket).alias("greatest")))
    first = F.min(F.struct("id", "size", "most", "root")).over(bucket)
    return several.withColumn("first", first).where("roots.least < roots.greatest").drop("roots")


def link_the_rest(met: DataFrame, roots: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``roots`` after all links between components are found.

    ``met`` lists classes (``id``, ``size``) with the first (``other``) of each bucket they
    lie in. Only classes of buckets that hold several components are looked at.
    """
    placed = met.join(roots.toDF("id", "root"), "id", "left").join(roots.toDF("other", "first_root"), "other", "left").select(
        "id", "size", "other", (F.coalesce("root", "id") != F.coalesce("first_root", "other")).alias("outside")
    )
    unsettled = placed.join(placed.where("outside").select("other").distinct(), "other", "left_semi")
    unsettled = materialize(unsettled.groupBy("id", "size").agg(F.max("outside").alias("outside")), "unsettled")
    columns = [F.col(c) for c in ("id", "size", "most", "root")]
    firsts, others = [F.col(f"first.{c}") for c in ("id", "size", "most", "root")], [F.col(f"{c}2") for c in ("id", "size", "most", "root")]

    def pairs(rows: DataFrame, a: list[Column], b: list[Column]) -> DataFrame:
        """Pairs of different components that may be similar by their sizes and the place of the shared shingle."""
        (id, size, most, root), (id2, size2, most2, root2) = a, b
        fit = (root != root2) & similar_sizes(size, size2, percent) & (size <= most2) & (size2 <= most)
        return rows.where(fit).select(
            F.least(root, root2).alias("home"), F.least(id, id2).alias("id"), F.greatest(id, id2).alias("other"), (size + size2).alias("sizes")
        ).distinct()

    rows = materialize(of_several_components(rarest_shingles(unsettled, docs, percent), roots), "rarest")
    roots = connected_components(roots.union(confirm(pairs(rows, columns, firsts).select("id", "other"), docs, percent)))
    rows = materialize(of_several_components(rows.drop("root", "first"), roots).drop("first"), "rarest")
    both = rows.where("outside").join(rows.select("bucket", *(F.col(c).alias(f"{c}2") for c in ("id", "size", "most", "root"))), "bucket")
    return connected_components(roots.union(confirm_in_blocks(pairs(both, columns, others), docs, percent)))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of near copies of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are split at
    white space, A-Z in lower case. Two documents are linked if their sets of 5-word
    shingles share at least ``percent`` of their union; a shorter text is one shingle. A
    null text or one without words is linked with nothing. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept`` (that
    is the document itself). Rows that share an id, or have none, are documents of their
    own, behind all others in order; a group of rows without ids has a null ``component_id``.
    """
    docs, given = unique_ids(docs.select("doc_id", "text"))
    sketches = materialize(sketch(docs), "sketches")
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy("set_high", "set_low")
        .agg(F.min_by(F.struct("signature", "n_shingles"), "doc_id").alias("first"), F.min("doc_id").alias("id")),
        "classes",
    )
    keys = materialize(keyed(classes.select("id", "first.signature", F.col("first.n_shingles").alias("size"))), "keys")
    buckets = keys.groupBy("key").agg(F.min(F.struct("id", "size")).alias("first"), F.count("*").alias("members")).where("members > 1")
    met = keys.join(buckets, "key").select("id", "size", F.col("first.id").alias("other"), F.col("first.size").alias("other_size"))
    met = materialize(met.where("id != other").distinct(), "met")
    links = confirm(met.where(similar_sizes(F.col("size"), F.col("other_size"), percent)).select("id", "other"), docs, percent)
    roots = link_the_rest(met, connected_components(links), docs, percent)
    leaders = classes.select("set_high", "set_low", F.col("id").alias("node")).join(roots, "node", "left")
    groups = (
        sketches.join(leaders.where("node is not null"), ["set_high", "set_low"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
    return given_ids(groups, given, "doc_id", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicate_groups(documents(spark, data_dir))
