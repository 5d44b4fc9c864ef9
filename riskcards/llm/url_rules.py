"""Judge URLs by pattern rules, looked up through their rarest word.

Each rule is a regular expression with at least one literal word that every matching URL must
hold. Word counts over all URLs tell which of a rule's words is rarest, and the rule is indexed
by that word. A URL's words fetch the few rules that can match, and only those are run. A rule
without such a word is run on every URL.

A short list of rules is sent to every task; a long one stays a Spark table that the URLs are joined with.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SENT_RULES = 200_000  # up to so many rules are sent to every task; the result does not depend on it
RULE_TABLE = "number long, name string, pattern string, words array<string>, verdict string, weight int"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = str.maketrans(_UPPER, _LOWER)


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; all of ``words`` are in any URL it matches.

    Among matching rules the one of highest ``weight`` decides; equal weights go to the earlier one.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    weight: int = 0


def site_rule(rule: str, verdict: str) -> Rule:
    """Rule for a host with all its subdomains and the paths that start as given, like ``example.com/de/``.

    A longer rule outweighs a shorter one.
    """
    host, slash, path = rule.partition("/")
    whole = re.findall(r"[a-z0-9]+", host.lower()) + re.findall(r"(?<=/)[a-z0-9]+(?=/)", (slash + path).lower())
    return Rule(rule, rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", tuple(whole), verdict, 1000 + len(rule))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """Rule for hosts that have ``word`` between dots or hyphens."""
    return Rule(f"*{word}*", rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", (word,), verdict)


def filter_rule(line: str | None) -> Rule | None:
    """Rule for a line of a block list in the syntax that content blockers share.

    ``||`` stands for the start of a host or of a subdomain, ``|`` for either end of the address, ``*``
    for anything, ``^`` for a separator or the end; ``/.../`` holds a regular expression, and ``@@``
    marks an exception, which outweighs all other lines. Case does not count. Returns None for
    comments and for lines on parts of a page or with options, as these do not judge an address alone.
    """
    text = (line or "").strip()
    allowed = text.startswith("@@")
    body = text[2:] if allowed else text
    if not body or body[0] in "![" or re.search(r"#[@?$]*#", body):
        return None
    verdict, weight = ("allow", 1) if allowed else ("block", 0)
    if len(body) > 2 and body[0] == body[-1] == "/":
        return Rule(text, f"(?ai:{body[1:-1]})", (), verdict, weight)
    if re.search(r"\$~?[a-z][^/]*$", body):
        return None
    body = re.sub(r"^\|?(?:https?:)?//", "|", body.translate(_FOLD))
    start = re.match(r"\|{0,2}", body).group()
    end = "|" if len(body) > len(start) and body.endswith("|") else ""
    middle = body[len(start) : len(body) - len(end)]
    signs = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|$)"}
    pattern = {"||": r"^(?:[^/]*\.)?", "|": "^", "": ""}[start] + "".join(signs.get(c) or re.escape(c) for c in middle) + (r"\Z" if end else "")
    # A word counts if no further letter or digit can follow or precede it in a matching URL.
    closed = ("/" if start else "*") + middle + ("/" if end else "*")
    return Rule(text, f"(?ais:{pattern})", tuple(re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", closed)), verdict, weight)


def filter_rules(lines: DataFrame) -> DataFrame:
    """The rules of a block list, as a table for :func:`judge_urls`.

    ``lines`` needs a column ``line``. Of matching lines of equal weight the first in alphabetical order decides.
    """

    @F.udf(RULE_TABLE)
    def parse(line):
        rule = filter_rule(line)
        return rule and (0, rule.name, rule.pattern, list(rule.words), rule.verdict, rule.weight)

    return lines.select(parse("line").alias("rule")).where("rule IS NOT NULL").select("rule.*").distinct()


SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BAD_HOST_WORDS = (  # words in host names of advertising, tracking, spam, adult and gambling sites
    "ad", "ads", "adserver", "adult", "advert", "affiliate", "banner", "bet", "betting", "casino", "click", "doubleclick", "gambling",
    "lottery", "malware", "phishing", "pixel", "poker", "popup", "porn", "sex", "spam", "sponsor", "telemetry", "torrent", "track",
    "tracker", "tracking", "warez", "xxx",
)


def default_rules() -> list[Rule]:
    return [site_rule(*r) for r in SITE_RULES] + [word_rule(w) for w in BAD_HOST_WORDS]


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def place_words(place: str | Column) -> Column:
    """The distinct words of a place, and an empty one."""
    return F.array_union(F.split(F.translate(place, _UPPER, _LOWER), "[^a-z0-9]+"), F.array(F.lit("")))


def word_counts(places: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """How many URLs hold each word of the rules."""
    words = sorted({w for r in rules for w in r.words})
    found = places.select(F.explode(place_words("place")).alias("word"))
    wanted = places.sparkSession.createDataFrame([(w,) for w in words], "word string")
    return {r.word: r["count"] for r in found.join(F.broadcast(wanted), "word").groupBy("word").count().collect()}


def _judge_by_list(placed: DataFrame, rules: list[Rule]) -> DataFrame:
    """``placed`` with the deciding ``rule`` and its ``decision``; every task holds all rules."""
    spark = placed.sparkSession
    counts = word_counts(placed, rules)
    index: dict[str, list[int]] = {}
    for i, rule in enumerate(rules):
        index.setdefault(min(rule.words, key=lambda w: (counts.get(w, 0), w), default=""), []).append(i)
    shared = spark.sparkContext.broadcast((index, [(r.pattern, r.weight) for r in rules]))

    @F.arrow_udf("int")
    def decide(places: pa.Array) -> pa.Array:
        index, patterns = shared.value
        compiled: dict[int, re.Pattern] = {}
        out = []
        for place in places.to_pylist():
            best = None
            for word in {"", *re.findall(r"[a-z0-9]+", place.translate(_FOLD))}:
                for i in index.get(word, ()):
                    if i not in compiled:
                        compiled[i] = re.compile(patterns[i][0])
                    if compiled[i].search(place) and (best is None or (-patterns[i][1], i) < (-patterns[best][1], best)):
                        best = i
            out.append(best)
        return pa.array(out, pa.int32())

    names = spark.createDataFrame([(i, r.name, r.verdict) for i, r in enumerate(rules)], "number int, rule string, decision string")
    return placed.withColumn("number", decide("place")).join(F.broadcast(names), "number", "left")


def _judge_by_table(placed: DataFrame, rules: DataFrame) -> DataFrame:
    """``placed`` with the deciding ``rule`` and its ``decision``; rules and URLs meet by the rules' rarest words."""
    words = placed.select("place").distinct().select("place", F.explode(place_words("place")).alias("word"))
    counts = words.groupBy("word").count()
    asked = rules.withColumn("word", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word"))["word"].alias("word")
    index = asked.join(counts, "word", "left").groupBy("number", "name", "pattern", "verdict", "weight").agg(rarest)

    @F.arrow_udf("boolean")
    def matches(places: pa.Array, patterns: pa.Array) -> pa.Array:
        return pa.array([re.search(pattern, place) is not None for place, pattern in zip(places.to_pylist(), patterns.to_pylist())], pa.bool_())

    order = F.struct((-F.col("weight")).alias("weight"), "number", F.col("name").alias("rule"), F.col("verdict").alias("decision"))
    found = words.join(index, "word").where(matches("place", "pattern")).groupBy("place").agg(F.min(order).alias("best"))
    return placed.join(found, "place", "left").select(*placed.columns, "best.rule", "best.decision")


def judge_urls(pages: DataFrame, rules: list[Rule] | DataFrame | None = None, otherwise: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. ``rules`` is a list or a table
    like that of :func:`filter_rules`, of any length. Returns ``page_id, host, path, rule, verdict``:
    the name of the deciding rule, or null and ``otherwise`` where none matches. A null URL or one
    without ``://`` has an empty host and path. Rows are judged each, also repeated ones.
    """
    rules = default_rules() if rules is None else rules
    placed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path")).withColumn("place", F.concat("host", "path"))
    if isinstance(rules, list) and len(rules) > SENT_RULES:
        rows = [(i, r.name, r.pattern, list(r.words), r.verdict, r.weight) for i, r in enumerate(rules)]
        rules = pages.sparkSession.createDataFrame(rows, RULE_TABLE)
    judged = _judge_by_list(placed, rules) if isinstance(rules, list) else _judge_by_table(placed, rules)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decision", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is one to crawl.

    ``rule`` names a site rule; where a host-word rule or none decided, it is null and
    ``pattern`` tells the former.
    """
    judged = judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
    of_site = F.col("rule").isin([r for r, _ in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(of_site, F.col("rule")).alias("rule"), "verdict", F.when(~of_site, F.col("rule")).alias("pattern"))
