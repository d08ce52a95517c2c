"""URL filters with a Bloom filter cascade: exact membership of listed keys, tested without a join.

A Bloom filter of the listed keys also passes some other keys.  The cascade's next level encodes just those
false positives, the level after that the listed keys which this one passes by mistake, and so on until no
mistake is left.  As the levels are built against every key that the corpus holds, the answer is exact for all
of them, and the whole cascade is a few bits a listed key, small enough to travel as constants.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.columns import bind, constant_array
from tripwire.session import materialize

HASHES = 4
BITS_PER_KEY = 10
#: Bound of a level's size, as it travels with every task: 64 MB, enough for 50 million listed keys.
MAX_BITS = 2 ** 29


class Level(NamedTuple):
    n_bits: int
    bits: Sequence[int]  # 64 to a number


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def _positions(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(n_bits)) for k in range(HASHES)]


def _encode(keys: DataFrame, level: int) -> Level:
    n_bits = 64 * max(1, -(-keys.count() * BITS_PER_KEY // 64))
    if n_bits > MAX_BITS:
        raise ValueError(f"{n_bits} bits are too many to send to every task; split the list by a hash of its keys")
    places = keys.select(F.explode(F.array(*_positions(F.col("key"), level, n_bits))).alias("at"))
    rows = places.groupBy(F.expr("at div 64").alias("at64")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect()
    bits = [0] * (n_bits // 64)
    for row in rows:
        bits[row.at64] = row.bits
    return Level(n_bits, bits)


def _passes(key: Column, level: int, content: Level) -> Column:
    bits = constant_array(content.bits)
    found = [F.getbit(F.get(bits, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
             for at in _positions(key, level, content.n_bits)]
    return found[0] & found[1] & found[2] & found[3]


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``listed`` from all others of ``universe`` (column ``key`` in both).

    Nulls and repeated keys are ignored.  An empty list needs no level.
    """
    listed = materialize(listed.select("key").where("key is not null").distinct())
    others = materialize(universe.select("key").where("key is not null").distinct().join(listed, "key", "left_anti"))
    levels: list[Level] = []
    encoded, tested = listed, others
    while not encoded.isEmpty():
        at = len(levels)
        levels.append(_encode(encoded, at))
        encoded, tested = materialize(tested.where(_passes(F.col("key"), at, levels[at]))), encoded
    return levels


def is_listed(key: Column, levels: Sequence[Level]) -> Column:
    """Whether a key of the universe is listed: the first level that it fails decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for at in reversed(range(len(levels))):
        answer = F.when(~_passes(key, at, levels[at]), F.lit(at % 2 == 1)).otherwise(answer)
    return answer


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path`` of a url; both empty for null and where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "".join(map(chr, range(65, 91)))
    return {"host": F.translate(host, upper, upper.lower()),
            "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)}


def _url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every key that could list a url: its host and each parent domain, with each prefix of the path in question."""
    labels = F.split(host, r"\.")
    domains = bind(labels, lambda own: F.transform(own, lambda _, i: F.array_join(F.slice(own, i + 1, F.size(own)), ".")))
    prefixes = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                        lambda prefix: prefix.isNotNull())
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.flatten(F.transform(domains, lambda domain: F.transform(prefixes, lambda prefix: F.concat(domain, prefix)))))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked_hosts: DataFrame, url: str = "url") -> DataFrame:
    """The rows with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A rule fits its host and all subdomains where the path starts with its path; the longest that fits decides,
    and ``rule`` names it.  Without one, a url is blocked if its host or a parent domain is in ``blocked_hosts``
    (column ``host``), else allowed.  Null and malformed urls have an empty host and are allowed.  Input columns
    named like a result are replaced.
    """
    verdicts = {rule.host + rule.path: rule.verdict for rule in rules}
    lengths = sorted({0, *(len(rule.path) for rule in rules)})
    parts = url_parts(F.col(url))
    rows = pages.drop("rule", "verdict").withColumns(parts)
    keys = _url_keys(F.col("host"), F.col("path"), lengths)
    listed = blocked_hosts.select(F.col("host").alias("key"))
    if verdicts:
        listed = listed.union(pages.sparkSession.createDataFrame([(key,) for key in verdicts], "key string"))
    levels = build_cascade(listed, rows.select(F.explode(keys).alias("key")))
    found = F.filter(keys, lambda key: is_listed(key, levels))
    is_rule = lambda key: key.isin(list(verdicts))
    longest = lambda own: F.array_max(F.transform(F.filter(own, is_rule), lambda key: F.struct(F.length(key), key.alias("key"))))["key"]
    rows = rows.withColumn("__found", found).withColumn("rule", longest(F.col("__found")))
    verdict = F.when(F.size("__found") > 0, "block").otherwise("allow")
    for key, value in verdicts.items():
        verdict = F.when(F.col("rule") == key, value).otherwise(verdict)
    return rows.withColumn("verdict", verdict).drop("__found")


def hosts_naming(pages: DataFrame, terms: Sequence[str], url: str = "url") -> DataFrame:
    """Distinct hosts (column ``host``) of which a label holds one of the terms between hyphens or label ends."""
    host = url_parts(F.col(url))["host"]
    return pages.select(host.alias("host")).where(F.col("host").rlike(rf"(^|[.-])({'|'.join(terms)})($|[.-])")).distinct()
