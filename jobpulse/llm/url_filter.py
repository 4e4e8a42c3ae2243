"""Host and path rules for URLs, looked up in a sorted array of digests.

Every rule's ``host/path`` is hashed to 64 bits. The sorted digests and the rule
strings behind them are one file, which Spark hands to each executor and the
tasks map into memory, so that all workers of a machine share it. A URL's
possible rules (its host and parent domains, with each path length that rules
have) are hashed and found by binary search; the stored string settles a collision.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.session import scratch_path

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def digests(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys), dtype=np.uint64, count=len(keys))


def pack_rules(rules: list[tuple[str, str]]) -> bytes:
    """Rules (``host/path``, verdict) as one block: count, digests in order, ends of strings, strings.

    Of rules with the same text the last one holds.
    """
    unique = dict(rules)
    keys = np.array(list(unique), dtype=object)
    hashed = digests(list(keys))
    order = np.argsort(hashed, kind="stable")
    strings = [f"{unique[k][0]}{k}".encode() for k in keys[order]]  # the first letter is the verdict's
    ends = np.cumsum([len(s) for s in strings], dtype=np.uint64)
    return np.uint64(len(keys)).tobytes() + hashed[order].tobytes() + ends.tobytes() + b"".join(strings)


class RuleIndex:
    """Read access to packed rules; ``block`` is an array of bytes, in memory or mapped."""

    def __init__(self, block: np.ndarray) -> None:
        n = int(block[:8].view(np.uint64)[0])
        self.digests = block[8 : 8 + 8 * n].view(np.uint64)
        self.ends = block[8 + 8 * n : 8 + 16 * n].view(np.uint64)
        self.strings = block[8 + 16 * n :]

    def find(self, keys: list[str]) -> list[str | None]:
        """For each key its rule's verdict letter, or None."""
        hashed = digests(keys)
        at = np.searchsorted(self.digests, hashed)
        found: list[str | None] = [None] * len(keys)
        for i in np.flatnonzero(at < len(self.digests)):
            place = at[i]
            while place < len(self.digests) and self.digests[place] == hashed[i]:
                start = int(self.ends[place - 1]) if place else 0
                stored = self.strings[start : int(self.ends[place])].tobytes().decode()
                if stored[1:] == keys[i]:
                    found[i] = stored[0]
                    break
                place += 1
        return found


def _share_file(spark: SparkSession, content: bytes) -> str:
    """Write ``content`` to the shared folder and have Spark bring it to every executor; its name there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{scratch_path(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", kept: list[str] = (), default: str = ALLOW) -> DataFrame:
    """``kept`` columns with ``host, path, rule, verdict``, one row per input row.

    A rule ``host/path`` fits its host and all subdomains where the URL's path
    starts with the rule's. The longest fitting rule decides, on a tie that of
    the longer host; without one ``rule`` is null and the verdict ``default``.
    Null and malformed URLs have an empty host and path, which no rule fits.
    """
    name = _share_file(pages.sparkSession, pack_rules(rules))
    lengths = sorted({len(r) - r.index("/") for r, _ in rules})
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    columns = [*parts.columns, "rule", "verdict"]

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(np.memmap(SparkFiles.get(name), dtype=np.uint8, mode="r"))
        for frame in frames:
            keys, owner = [], []
            for row, (host, path) in enumerate(zip(frame["host"], frame["path"])):
                labels = host.split(".")
                for i in range(len(labels)):
                    domain = ".".join(labels[i:])
                    ours = [domain + path[:n] for n in lengths if n <= len(path)]
                    keys += ours
                    owner += [(row, len(domain))] * len(ours)
            best: dict[int, tuple[int, int, str, str]] = {}
            for key, (row, domain), verdict in zip(keys, owner, index.find(keys)):
                if verdict and (fit := (len(key), domain, key, verdict)) > best.get(row, (0,)):
                    best[row] = fit
            rows = range(len(frame))
            frame["rule"] = pd.Series([best[r][2] if r in best else None for r in rows], index=frame.index, dtype=object)
            frame["verdict"] = [{"a": ALLOW, "b": BLOCK}[best[r][3]] if r in best else default for r in rows]
            yield frame[columns]

    return parts.mapInPandas(judge, T.StructType([*parts.schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]))
