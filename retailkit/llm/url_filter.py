"""URL filtering with a trie of allow and block rules.

A rule names a host, which covers its subdomains, and the beginning of a path.
Rules are stored in a trie over the host's labels from the top-level domain
down, then over path segments; the last segment may be incomplete.  A URL walks
the trie once and the longest rule it meets decides, whether it allows or
blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass
class _Node:
    """Below a host label or path segment: what follows it, and rules that end here."""

    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    starts: dict[str, tuple[str, str]] = field(default_factory=dict)  # of the next segment
    lengths: list[int] = field(default_factory=list)  # that occur in ``starts``, longest first


class RuleTrie:
    """Rules as ``(verdict, host, path)``, e.g. ``("block", "example.org", "/private/")``.

    ``max_rules`` bounds what is sent to every executor.  If the same host and
    path is both allowed and blocked, it is blocked.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]], max_rules: int = 1_000_000):
        self._root = _Node()
        for number, (verdict, host, path) in enumerate(rules):
            if number >= max_rules:
                raise ValueError(f"more than {max_rules} rules")
            if verdict not in ("allow", "block"):
                raise ValueError(f"verdict must be allow or block, not {verdict!r}")
            node = self._root
            host = host.translate(_LOWER)
            for label in reversed(host.split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, last = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            if len(last) not in node.lengths:
                node.lengths = sorted([*node.lengths, len(last)], reverse=True)
            if node.starts.get(last, ("",))[0] != "block":
                node.starts[last] = (verdict, host + path)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(verdict, rule) of the longest rule that fits, host labels before path; else None."""
        node, hosts = self._root, []
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                # One look-up per length, however many rules share the node.
                fits = (segment[:n] for n in node.lengths if n <= len(segment))
                best = next((node.starts[s] for s in fits if s in node.starts), best)
                node = node.segments.get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, trie: RuleTrie, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their URL.

    ``rule`` is the host and path of the deciding rule; URLs that no rule fits
    get null there and the verdict ``default``, as do null URLs and text without
    ``://``, whose host and path are empty.  Columns of ``pages`` with these
    names are replaced.  Any number of rows may share a URL.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = shared.value
        for hosts, paths in batches:
            found = [trie.match(h, p) or (default, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(
                {"rule": [r for _, r in found], "verdict": [v for v, _ in found]}, dtype=object
            )

    url = F.col(f"`{url_col}`").cast("string")
    carried = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*carried, url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parts.withColumn("verdict", judge("host", "path"))
    return judged.select(*carried, "host", "path", "verdict.rule", "verdict.verdict")
