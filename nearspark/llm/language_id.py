"""Language of web pages from four kinds of evidence, combined by Bayes' rule.

* Text: letter trigrams, against counts from documents of known language.
* Declaration: the ``lang`` attribute of the page, which templates often copy.
* Address suffix: ``.de`` makes German likelier, ``.com`` says little.
* Host: what the other pages of a host are written in.

How far a declaration or a suffix can be trusted is counted over all pages, by
comparing it with the text.  Host priors are smoothed in steps: a host with few
pages leans on its domain, a domain on its suffix, and that on all pages.  A page
is left out of all counts that it is judged by, so its text counts once.  All
counts are grouped aggregations, combined before their shuffle, so a host that
holds a third of all pages is no burden.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

TRIGRAM_BUCKETS = 1 << 12
# Pages that a smaller group must have before it outweighs the larger one.
SMOOTHING_PAGES = 10.0
# Trigrams of one text repeat each other: as evidence they count as this many at most.
TEXT_WEIGHT = 30.0
UNKNOWN = "und"

_HIDDEN = re.compile(r"(?i)<(script|style|nav|head)\b")
_ENDS = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "nav", "head")}
_PAGE = re.compile(r"(?i)<html\b")
_LANG = re.compile(r"""(?i)\blang\s*=\s*["']?([A-Za-z]{2,3})""")


def trigram_buckets(text: str) -> np.ndarray:
    """Hash bucket of every byte trigram of the lower-cased letters and spaces of a text."""
    letters = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    b = np.frombuffer(f" {letters} ".encode(), dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, dtype=np.int64)
    return (((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts per language of one task's documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            own = counts.setdefault(lang, np.zeros(TRIGRAM_BUCKETS, dtype=np.int64))
            own += np.bincount(trigram_buckets(text), minlength=TRIGRAM_BUCKETS)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})


def train_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, in order, and log probability of every trigram bucket in each.

    ``docs`` holds text and lang, a tag of which the first part counts.  Rows
    without either are ignored.  The result has a row per language, of which a
    corpus has a few hundred at most, and is brought to the driver.
    """
    lang = F.lower(F.regexp_extract("lang", r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)).alias("lang")
    known = docs.where(F.col("text").isNotNull()).select(lang, "text").where("lang != ''")
    counts = known.mapInPandas(_count_trigrams, "lang string, bucket bigint, n bigint")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    totals = np.full((len(languages), TRIGRAM_BUCKETS), 0.5)
    totals[table["lang"].map(languages.index).astype(int), table["bucket"].astype(int)] += table["n"].to_numpy(float)
    return languages, np.log(totals / totals.sum(axis=1, keepdims=True))


def visible_text(html: str) -> str:
    """The text outside tags, comments, scripts, styles, navigation and head.

    An element or comment that is never closed counts as a mere tag.  What the
    rest of a page was once searched for in vain isn't searched for again, so the
    time follows the length of the page.
    """
    kept, at, unclosed = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        kept.append(html[at:start])
        at = html.find(">", start) + 1
        if not at:
            return " ".join([*kept, html[start:]])
        if html.startswith("<!--", start) and "comment" not in unclosed:
            end = html.find("-->", start + 4)
            if end >= 0:
                at = end + 3
            else:
                unclosed.add("comment")
        elif (hidden := _HIDDEN.match(html, start)) and (name := hidden[1].lower()) not in unclosed:
            if end := _ENDS[name].search(html, start):
                at = end.end()
            else:
                unclosed.add(name)
    return " ".join([*kept, html[at:]])


def declared_language(html: str) -> str:
    """The ``lang`` attribute of the first ``html`` tag, or ''."""
    page = _PAGE.search(html)
    found = page and _LANG.search(html, page.end(), html.find(">", page.end()) % (len(html) + 1))
    return found[1].lower() if found else ""


def page_evidence(url: str | None, html: str | None) -> tuple[str, str, str, str, str]:
    """Host, domain, suffix, declared language ('' if none) and visible text of a page."""
    try:
        host = (urlsplit(url or "").hostname or "").strip(".")
    except ValueError:
        host = ""
    parts = host.split(".")
    return host, ".".join(parts[-2:]), parts[-1], declared_language(html or ""), visible_text(html or "")


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Language of every row of ``pages`` (page_id, url, html), learned from ``docs`` (text, lang).

    Returns ``page_id, language, probability, text_language, declared``.  A page
    without text is judged by the other evidence, and one without any by the
    share of each language among all pages.  Repeated rows get equal results.
    Without documents of known language the result is ``und``.
    """
    checkpoint_root(pages.sparkSession)
    languages, logs = train_trigrams(docs)
    if not languages:
        return pages.select(
            "page_id",
            F.lit(UNKNOWN).alias("language"),
            F.lit(0.0).alias("probability"),
            F.lit(UNKNOWN).alias("text_language"),
            F.lit("").alias("declared"),
        )
    shared = pages.sparkSession.sparkContext.broadcast(logs)

    def read(urls: pd.Series, htmls: pd.Series) -> pd.DataFrame:
        rows = []
        for url, html in zip(urls, htmls, strict=True):
            *place, text = page_evidence(url, html)
            buckets = trigram_buckets(text)
            fit = shared.value[:, buckets].sum(axis=1) * min(1.0, TEXT_WEIGHT / max(1, len(buckets)))
            likely = np.exp(fit - fit.max())
            rows.append((*place, likely / likely.sum()))
        return pd.DataFrame(rows, columns=["host", "domain", "suffix", "declared", "text_shares"])

    evidence = F.pandas_udf(read, "host string, domain string, suffix string, declared string, text_shares array<double>")
    seen = pages.select("page_id", evidence("url", "html").alias("e")).select("page_id", "e.*").checkpoint()

    def counted(*keys: str) -> DataFrame:
        """Pages of each group in every language, going by their text."""
        sums = [F.sum(F.get("text_shares", F.lit(i))) for i in range(len(languages))]
        return seen.groupBy(*keys).agg(F.array(*sums).alias("own"))

    def others(own: Column | str) -> Column:
        """Counts without the page's own text."""
        return F.zip_with(own, "text_shares", lambda n, share: F.greatest(n - share, F.lit(0.0)))

    def smoothed(own: Column, parent: Column) -> Column:
        """Shares in a group, as if SMOOTHING_PAGES more pages had been drawn from its parent."""
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + SMOOTHING_PAGES
        return F.zip_with(own, parent, lambda n, above: (n + above * SMOOTHING_PAGES) / total)

    all_pages = F.lit([float(n or 0) for n in counted().first()["own"]])
    suffixes = counted("suffix").withColumnRenamed("own", "of_suffix")
    domains = counted("suffix", "domain").withColumnRenamed("own", "of_domain").join(suffixes, "suffix")
    hosts = counted("domain", "host").withColumnRenamed("own", "of_host").join(domains, "domain")
    hosts = hosts.select("host", "of_host", "of_domain", "of_suffix").checkpoint()
    declarations = counted("declared").withColumnRenamed("own", "of_declared").checkpoint()

    even = F.lit([1.0 / len(languages)] * len(languages))
    prior = smoothed(others(all_pages), even)
    for group in ("of_suffix", "of_domain", "of_host"):
        prior = smoothed(others(group), prior)
    # How likely the declaration is in each language, up to a factor.
    declared_fit = F.zip_with(others("of_declared"), others(all_pages), lambda own, every: (own + 0.5) / (every + 1))
    joined = seen.join(hosts, "host").join(declarations, "declared").withColumns({"prior": prior, "declared_fit": declared_fit})
    margin = F.transform("text_shares", lambda p: F.ln(F.greatest(p, F.lit(1e-300))))
    for name in ("prior", "declared_fit"):
        margin = F.zip_with(margin, name, lambda a, b: a + F.ln(b))
    named = F.lit(languages)
    scored = joined.withColumn("margin", margin).withColumn("best", F.array_max("margin"))
    total = F.aggregate(F.transform("margin", lambda m: F.exp(m - F.col("best"))), F.lit(0.0), lambda a, b: a + b)
    return scored.select(
        "page_id",
        F.get(named, F.array_position("margin", F.col("best")).cast("int") - 1).alias("language"),
        (1 / total).alias("probability"),
        F.get(named, F.array_position("text_shares", F.array_max("text_shares")).cast("int") - 1).alias("text_language"),
        "declared",
    )


def page_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page."""
    return identify_languages(load(spark, tables_dir, "pages"), load(spark, tables_dir, "documents"))
