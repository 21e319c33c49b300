"""URL filters: allow and block rules in a trie over reversed host labels and path segments.

The rule ``("example.com", "/en/")`` fits all addresses below ``/en/`` on ``example.com`` and its
subdomains. Where several rules fit, the one with most host labels decides, then the one with the
longest path.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules that the tasks can get as one broadcast trie.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


class RuleTrie:
    """Rules by host label, last label first, then by path segment.

    A node is a dictionary: labels lead on as strings and segments as tuples, and None holds the
    rules that end there, by the beginning of the next segment that they ask for.
    """

    def __init__(self, rules: list[Rule]) -> None:
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, rest = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(("path", segment), {})
            # What follows the last slash may be the beginning of a segment. Block wins a tie.
            known = node.setdefault(None, {}).get(rest)
            if known is None or rule.verdict == "block":
                node[None][rest] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, or None."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            if (node := node.get(label)) is None:
                break
            best = self._below(node, path) or best
        return best

    @staticmethod
    def _below(node: dict, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            fitting = [rest for rest in node.get(None, ()) if segment.startswith(rest)]
            if fitting:
                best = node[None][max(fitting, key=len)]
            if (node := node.get(("path", segment))) is None:
                break
        return best


def address_parts(url: str | None) -> tuple[str, str]:
    """Host (A-Z as a-z) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [k for c in "?#" if (k := rest.find(c)) >= 0]
    rest = rest[: min(ends, default=len(rest))]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule on every page's address.

    Reads ``page_id`` and ``url``; other columns are ignored. Returns one row per row of ``pages``:
    ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule, null if none fits) and
    ``verdict``, which is ``otherwise`` where no rule fits. A null address has no host and no path.
    The rules are sent to every task; more than MAX_RULES are refused.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are more than the {MAX_RULES} that tasks can hold")
    trie = spark.sparkContext.broadcast(rules)
    latest: list[RuleTrie] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest[:] = latest or [RuleTrie(trie.value)]
        for batch in batches:
            parts = [address_parts(url.as_py()) for url in batch.column("url")]
            found = [latest[0].find(host, path) for host, path in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array([h for h, _ in parts], pa.string()),
                 pa.array([p for _, p in parts], pa.string()),
                 pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else otherwise for r in found], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
