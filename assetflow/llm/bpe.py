"""Byte-level BPE encoding and decoding of whole documents with a local rank file.

The rank file is read once, where the job starts, and broadcast (its size is that of a
vocabulary, whatever the corpus). Every task builds the encoder once. Long texts are cut
where the split pattern always cuts, so the pieces can be encoded one after another with
bounded memory and the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.texts import documents, strings

#: The split pattern that belongs to the rank files of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: A single space between two characters that are not white space: every match of the
#: split pattern ends before it, and none looks back across it.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")

PIECE_CHARS = 100_000

_encoders: dict[str, tiktoken.Encoding] = {}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 text and a number per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encoder(content: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per Python process."""
    name = hashlib.sha256(content).hexdigest()
    if name not in _encoders:
        _encoders[name] = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(content), special_tokens={}
        )
    return _encoders[name]


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; strings of special tokens are ordinary text."""
    pieces = [np.asarray(encoding.encode_ordinary(piece), np.uint32) for piece in safe_pieces(text)]
    return pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode its ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty and has no ids. Repeated rows give repeated results. Returns ``doc_id``,
    ``ids`` (array of int) and ``decoded`` (the bytes that the ids stand for).
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [encode(encoding, text) for text in strings(part["text"])]
                offsets = np.cumsum([0, *map(len, ids)])
                values = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                    "decoded": pa.array([encoding.decode_bytes(x.tolist()) for x in ids], pa.binary()),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = round_trip(documents(spark, data_dir), f"{folder}/byte_bpe_multi_50k.tiktoken")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
