"""Judging URLs by stated rules, and by token combinations mined where no rule fits.

A stated rule is ``host/path``. It fits its host and all subdomains when the URL's path
starts with the rule's; the longest fitting rule decides.

The verdicts of the stated rules are labels for the rest. FP-growth mines which
combinations of URL tokens go with a label, over all URLs, labelled or not. A
combination becomes a mined rule if enough URLs have it (support) and enough of
those carry the label (confidence). An inverted index from token to mined rules finds
those that fit a URL, and the surest one decides. A URL that none fits is allowed.

Every URL gives at most one token for each of seven slots, so at most 2**7 / support
combinations can be frequent. That bounds the mined rules, which are held as a literal.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.corpus import lower_ascii

LABEL = "label="
INDEX_TYPE = "map<string,array<struct<confidence:double,support:double,verdict:string,items:array<string>>>>"


def with_host_and_path(urls: DataFrame, url: Column) -> DataFrame:
    """``urls`` with host (A-Z lower-cased) and path; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return urls.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, parts, 1)),
            "path": F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")),
        }
    )


def longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """(length, rule, verdict) of the longest of ``rules`` that fits host and path, or null."""
    fits = []
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(own & F.startswith(F.col("path"), F.lit(slash + path)), found))
    return F.array_max(F.array(*fits))


def url_tokens(url: Column) -> Column:
    """Up to seven tokens of a URL: scheme, three levels of the host, first folder, file ending, query."""
    labels = F.reverse(F.split("host", r"\."))
    level = lambda n: F.get(labels, F.lit(n))
    slots = {
        "scheme": F.lower(F.substring_index(url, "://", 1)),
        "top": level(0),
        "site": F.concat_ws(".", level(1), level(0)),
        "name": level(2),
        "folder": F.regexp_extract("path", r"^/([^/]+)/", 1),
        "ending": F.regexp_extract("path", r"\.([A-Za-z]{1,5})$", 1),
        "query": F.when(F.contains(url, F.lit("?")), F.lit("yes")),
    }
    found = [F.when(F.char_length(value) > 0, F.concat(F.lit(slot + "="), value)) for slot, value in slots.items()]
    return F.when(F.char_length("host") > 0, F.array_compact(F.array(*found))).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> list[dict]:
    """Mined rules of ``labelled`` (tokens, label), without those that a shorter, as sure one covers."""
    items = F.when(F.col("label").isNull(), F.col("tokens")).otherwise(
        F.array_append("tokens", F.concat(F.lit(LABEL), F.col("label")))
    )
    baskets = labelled.select(items.alias("items")).where(F.size("items") > 0)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(LABEL)))
    rows = mined.select("antecedent", "confidence", "support", F.col("consequent")[0].alias("label")).collect()
    rules, kept = sorted(rows, key=lambda r: (len(r.antecedent), sorted(r.antecedent), r.label)), []
    for r in rules:
        new = {"items": sorted(r.antecedent), "confidence": r.confidence, "support": r.support, "verdict": r.label[len(LABEL) :]}
        covers = lambda k: k["verdict"] == new["verdict"] and k["confidence"] >= new["confidence"] and set(k["items"]) <= set(new["items"])
        if not any(map(covers, kept)):
            kept.append(new)
    return kept


def surest_rule(mined: list[dict]) -> Column:
    """(confidence, support, verdict, items) of the surest mined rule whose items are all in ``tokens``.

    The index lists a rule under the first of its items only, so that each is met once.
    """
    index: dict[str, list[dict]] = {}
    for rule in mined:
        index.setdefault(rule["items"][0], []).append(rule)
    table = F.from_json(F.lit(json.dumps(index)), INDEX_TYPE)
    met = F.flatten(F.transform("tokens", lambda t: F.coalesce(table[t], F.array().cast(INDEX_TYPE[len("map<string,") : -1]))))
    return F.array_max(F.filter(met, lambda r: F.size(F.array_except(r["items"], F.col("tokens"))) == 0))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    min_support: float = 0.002,
    min_confidence: float = 0.8,
) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule, verdict and mined_items.

    ``rule`` is the stated rule that decides, else null. ``mined_items`` are the tokens of the
    mined rule that decides, else null. A null URL or one without ``://`` has an empty host and
    path, fits nothing and is allowed. Repeated rows are judged alike, an empty table gives
    an empty result, and other columns are not read.
    """
    url = F.col("url")
    read = with_host_and_path(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), url)
    read = read.select("id", "host", "path", longest_rule(rules).alias("stated"), F.coalesce(url_tokens(url), F.array().cast("array<string>")).alias("tokens"))
    mined = mine_rules(read.select("tokens", F.col("stated.verdict").alias("label")), min_support, min_confidence)
    judged = read.withColumn("mined", F.when(F.col("stated").isNull(), surest_rule(mined)))
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined.verdict", F.lit("allow")).alias("verdict"),
        F.col("mined.items").alias("mined_items"),
    )
