"""Judge URLs by many pattern rules, trying few of them on each URL.

A rule is a regular expression over ``host/path`` with literal tokens that every
match must contain.  Rules are indexed by the token that is rarest among the
URLs; a URL's own tokens fetch its candidate rules, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.words import with_columns

TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported and its length ranks rules; ``tokens`` must all occur in a matching URL."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    listed: bool = False  # given by host and path, not by a general pattern


def host_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host and its subdomains, for paths that start with ``path``."""
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    # The path's last word may go on in the URL, so only tokens that end within the rule count.
    tokens = re.findall(TOKEN, host) + re.findall(rf"{TOKEN}(?=[^A-Za-z0-9])", path)
    return UrlRule(host + path, pattern, tuple(tokens), verdict, True)


#: Words in a host name that mark sites to leave out.
UNWANTED_SITES = tuple(UrlRule(f"*{word}*", rf"^[^/]*(?<![a-z0-9]){word}(?![a-z0-9])", (word,), "block")
                       for word in ("adult", "porn", "xxx", "casino", "betting", "warez", "spam", "malware", "phishing"))


def url_parts(url: str | None) -> tuple[str, str]:
    """(host, path): ASCII letters of the host are lowered; both are empty without ``://``."""
    _, there, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest).group() if there else ""
    lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), host)
    return lowered, re.match(r"[^?#]*", rest[len(host):]).group()


def judge(pages: DataFrame, rules: list[UrlRule], keep: list[str], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to the columns ``keep`` of every row.

    Listed rules win over general patterns, and longer names over shorter ones.
    ``rule`` names a listed rule or is null; without any match, and for null
    URLs, the verdict is ``default``.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit(f"({TOKEN})")))
    found = pages.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, wanted)))).alias("token"))
    used = {r[0]: r[1] for r in found.groupBy("token").count().collect()} if wanted else {}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (used.get(t, 0), t), default="")].append((rule, re.compile(rule.pattern)))
    index = dict(index)

    def verdict(host: str, path: str) -> tuple[str | None, str]:
        target = host + path
        candidates = [c for t in {"", *re.findall(TOKEN, target.lower())} for c in index.get(t, ())]
        hits = [rule for rule, pattern in candidates if pattern.search(target)]
        best = max(hits, key=lambda r: (r.listed, len(r.name), r.name), default=None)
        return (best.name if best and best.listed else None), (best.verdict if best else default)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [url_parts(u) for u in batch["url"].to_pylist()]
            said = [verdict(*p) for p in parts]
            text = lambda values: pa.array(list(values), pa.string())
            yield with_columns(batch, keep, host=text(p[0] for p in parts), path=text(p[1] for p in parts),
                               rule=text(s[0] for s in said), verdict=text(s[1] for s in said))

    added = [F.lit(None).cast("string").alias(c) for c in ("host", "path", "rule", "verdict")]
    return pages.select(*keep, "url").mapInArrow(run, pages.select(*keep, *added).schema)
