"""URL filtering: host and path rules, and a classifier for the urls that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small labelled table of urls. Where no labels exist, the urls that the
rules cover are labelled by them, so the model carries the rules' taste to other hosts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.hashing import window_hashes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (rule, verdict); a rule is a host, which covers its subdomains, and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

FEATURES = 1 << 16
NGRAMS = (3, 4, 5)
TRAINING_URLS = 20_000


def url_host(url: Column) -> Column:
    """Host of a url, A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that covers host and path, as a struct of rule and verdict, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngram_features(host: str, path: str) -> np.ndarray:
    """Distinct hashed n-grams of the marked host and path, as feature numbers."""
    found = []
    for mark, part in (("^", host), ("|", path)):
        data = np.frombuffer(f"{mark}{part}$".encode("utf-8", "surrogatepass"), np.uint8)
        found += [window_hashes(data, n) ^ np.uint64(ord(mark)) for n in NGRAMS]
    return np.unique(np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)


def _probabilities(features: list[np.ndarray], weights: np.ndarray, bias: float) -> np.ndarray:
    sizes = np.array([len(f) for f in features])
    rows = np.repeat(np.arange(len(features)), sizes)
    flat = np.concatenate(features) if features else np.zeros(0, np.int64)
    sums = np.bincount(rows, weights[flat], len(features)) / np.sqrt(np.maximum(sizes, 1))
    return 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))


def train(labelled: pd.DataFrame, passes: int = 30, rate: float = 2.0, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias from ``host``, ``path`` and ``blocked`` (0 or 1); each class counts half.

    Without examples of both classes the model only repeats the one class there is; with
    none it allows everything.
    """
    weights, wanted = np.zeros(FEATURES), labelled["blocked"].to_numpy(float)
    if len(np.unique(wanted)) < 2:
        return weights, 5.0 if len(wanted) and wanted[0] else -5.0
    features = [ngram_features(h, p) for h, p in zip(labelled["host"], labelled["path"])]
    share = np.where(wanted == 1, 0.5 / wanted.sum(), 0.5 / (1 - wanted).sum())
    sizes = np.array([len(f) for f in features])
    rows, flat = np.repeat(np.arange(len(features)), sizes), np.concatenate(features)
    scale, bias, squares, bias_square = 1 / np.sqrt(np.maximum(sizes, 1)), 0.0, np.full(FEATURES, 1e-8), 1e-8
    for _ in range(passes):
        error = (_probabilities(features, weights, bias) - wanted) * share
        gradient = np.bincount(flat, (error * scale)[rows], FEATURES) + decay * weights
        squares += gradient ** 2
        bias_square += error.sum() ** 2
        weights -= rate * gradient / np.sqrt(squares)
        bias -= rate * error.sum() / np.sqrt(bias_square)
    return weights, bias


def judge_urls(
    pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[tuple[str, str], ...] = RULES,
    training_urls: int = TRAINING_URLS,
) -> DataFrame:
    """Verdict on every url: the longest rule's, else the classifier's.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. ``labelled`` holds
    ``url`` and ``blocked`` (0 or 1); at most ``training_urls`` distinct urls of it are
    used, chosen by hash, and without it the urls that rules cover serve instead. A null
    or odd url has an empty host and path and is judged like any other. Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.
    """
    parts = lambda df, *more: df.select(*more, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parts(pages, "page_id").withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        examples = parsed.where("found is not null").select("host", "path", (F.col("found.verdict") == "block").cast("int").alias("blocked"))
    else:
        examples = parts(labelled.where("blocked is not null"), "blocked")
    sample = (
        examples.groupBy("host", "path").agg(F.max("blocked").alias("blocked"))
        .orderBy(F.xxhash64("host", "path"), "host", "path").limit(training_urls).toPandas()
    )
    weights, bias = train(sample)
    model = pages.sparkSession.sparkContext.broadcast((weights, bias))

    @F.pandas_udf("double")
    def block_score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series(_probabilities([ngram_features(h, p) for h, p in zip(hosts, paths)], *model.value))

    scored = parsed.withColumn("block_score", block_score("host", "path"))
    by_model = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_model).alias("verdict"), "block_score",
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
