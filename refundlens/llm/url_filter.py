"""Judge page addresses by rules and by an exact list, held as a cascade of Bloom filters.

The first filter encodes the listed addresses.  Unlisted addresses of the
corpus that it lets through by mistake go into a second filter, listed ones
that this one catches by mistake into a third, and so on until no mistake is
left.  Looking an address up needs only a few bit tests against constant
arrays: no join and no shuffle of the pages, and the answer is exact for every
address of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.session import materialize

BITS_PER_KEY, HASHES = 8, 4
#: Every task holds the filters, so the list has a largest size: 64 MB of bits.
MAX_LISTED = (64 << 23) // BITS_PER_KEY

#: (action, host, start of the path); a rule fits the host and its subdomains, and the longest that fits wins.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: A page with less HTML than this is a stub; its address goes on the list.
STUB_CHARS = 800


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``action``, or null."""
    out = F.lit(None).cast("struct<rule: string, action: string>")
    for action, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(action).alias("action"))).otherwise(out)
    return out


def _key(host: Column, path: Column) -> tuple[Column, Column]:
    return F.xxhash64(host, path), F.xxhash64(path, F.lit(1), host)


def _positions(a: Column, b: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(a, F.lit(level * HASHES + k), b), F.lit(bits)) for k in range(HASHES)]


@dataclass
class BloomCascade:
    """``levels``: of each filter a table of one row with its 64-bit words, and its number of bits."""

    levels: list[tuple[DataFrame, int]] = field(default_factory=list)

    def _passes(self, level: int, a: Column, b: Column) -> Column:
        words, bits = self.levels[level]
        array, out = words.scalar(), F.lit(True)
        for at in _positions(a, b, level, bits):
            word = F.get(array, F.floor(at / 64).cast("int"))
            out = out & (F.call_function("getbit", word, (at % 64).cast("int")) == 1)
        return out

    def lists(self, a: Column, b: Column) -> Column:
        """Whether an address of the universe is listed: the first filter it fails decides, by its turn."""
        out = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            out = F.when(self._passes(level, a, b), out).otherwise(F.lit(level % 2 == 1))
        return out

    def add_level(self, keys: DataFrame, count: int) -> None:
        """Encode ``keys`` in one more filter, built from partial bit unions."""
        level, bits = len(self.levels), max(64, -(-count * BITS_PER_KEY // 64) * 64)
        at = F.explode(F.array(*_positions(F.col("a"), F.col("b"), level, bits)))
        words = (keys.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")))
        every = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        full = words.union(every).groupBy("word").agg(F.expr("bit_or(bits)").alias("bits"))
        packed = full.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))
        self.levels.append((materialize(packed), bits))


def build_cascade(universe: DataFrame) -> BloomCascade:
    """Encode which rows of ``universe`` (key hashes ``a``, ``b``; boolean ``listed``) are listed, without error."""
    cascade = BloomCascade()
    inside, outside = universe.where("listed"), universe.where("not listed")
    count = inside.count()
    if count > MAX_LISTED:
        raise ValueError(f"{count} listed addresses; the filters hold at most {MAX_LISTED}")
    while count:
        cascade.add_level(inside, count)
        mistakes = materialize(outside.where(cascade._passes(len(cascade.levels) - 1, F.col("a"), F.col("b"))))
        inside, outside, count = mistakes, inside, mistakes.count()
    return cascade


def judge(pages: DataFrame, listed: Column, rules=RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``): the rule's, else ``block`` for listed addresses.

    ``listed`` tells of a row of ``pages`` whether its address (host and path)
    belongs on the list; one such row lists the address for all.  Null urls and
    urls without ``://`` have an empty host and path and share that address.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.coalesce(listed, F.lit(False)).alias("listed"))
    a, b = _key(F.col("host"), F.col("path"))
    universe = materialize(parts.groupBy(a.alias("a"), b.alias("b")).agg(F.max("listed").alias("listed")))
    cascade = build_cascade(universe)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (parts.select("page_id", "host", "path", rule.alias("found"), cascade.lists(a, b).alias("on_list"))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.action", F.when(F.col("on_list"), "block").otherwise("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for every crawled page; addresses that served a stub are on the list."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judge(pages, F.length("html") < STUB_CHARS)
