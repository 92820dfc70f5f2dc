"""Secret scan that tells live credentials from copied examples by who has them.

A credential in one owner's repositories looks live; one that turns up with many
owners is an example, copied from documentation.  The scan hashes every candidate
and counts, over the whole corpus, the distinct repositories and owners of each
hash.  Three well-marked kinds are always reported; less certain candidates
(private keys, provider tokens, passwords in addresses, random-looking strings)
are added only where few owners have them.

Texts are scanned once; only hashes are kept and shuffled, never a secret.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearspark.llm.spans import count_columns, free_of, span_strings
from nearspark.plans.tables import load
from nearspark.session import checkpoint_root, stored

EXAMPLE_OWNERS = 3
CERTAIN_KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Candidates that need the ownership count to be reported; group 1 is the secret.
_LIKELY = {
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END"),
    "provider": re.compile(r"\b((?:gh[pousr]_|sk_live_|xox[abprs]-|glpat-)[A-Za-z0-9_-]{16,})"),
    "address": re.compile(r"://[^\s:/@]{1,64}:([^\s:/@]{6,128})@"),
    "random": re.compile(r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{24,128})(?![A-Za-z0-9+/_=-])"),
}
_RANDOM_BITS = 4.0


def _looks_random(value: str) -> bool:
    """Digits and both cases, and at least four bits of entropy a character."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= _RANDOM_BITS


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``kind, start, stop, secret`` of every candidate, by start, certain kinds first."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    free = free_of(found)
    for kind, pattern in _LIKELY.items():
        for m in pattern.finditer(text):
            if free(*m.span()) and (kind != "random" or _looks_random(m[1])):
                found.append((kind, *m.span(), m[1]))
    order = [*CERTAIN_KINDS, *_LIKELY]
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def _scan(texts: pd.Series) -> pd.Series:
    return pd.Series(
        [
            [
                {"place": i, "kind": k, "start": a, "stop": b, "secret": hashlib.sha256(s.encode()).hexdigest()[:32]}
                for i, (k, a, b, s) in enumerate(find_candidates(text))
            ]
            for text in texts
        ]
    )


def ownership(hits: DataFrame) -> DataFrame:
    """``secret, n_owners, n_repositories`` of ``hits`` (secret, owner, repository).

    A repository belongs to its owner, so equal names under two owners count
    twice.  Counting goes from repositories to owners to secrets, each step
    combined before its shuffle, so a secret found everywhere burdens no task.
    """
    per_owner = (
        hits.select("secret", "owner", "repository").distinct().groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_owner.groupBy("secret").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))


def scan_secrets(docs: DataFrame, owner: Column | str, repository: Column | str, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text): ``doc_id`` and an array ``spans``.

    A span has ``kind, start, stop`` (code points, ``stop`` exclusive), the
    secret's hash, its ``n_owners`` and ``n_repositories``, and ``live``: fewer
    than ``example_owners`` owners have it.  Spans of the kinds ``assign``,
    ``access`` and ``hex`` are always there, others only when live.  They are
    ordered by start, then by kind.  A null text has no spans; null owners or
    repositories count as one each; repeated rows are scanned each.
    """
    checkpoint_root(docs.sparkSession)
    find = F.pandas_udf(_scan, "array<struct<place int, kind string, start bigint, stop bigint, secret string>>")
    named = {"owner": owner, "repository": repository}
    scanned = docs.select(
        "doc_id",
        *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in named.items()],
        find(F.coalesce("text", F.lit(""))).alias("found"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    hits = scanned.select("row", "owner", "repository", F.inline("found"))
    owned = ownership(hits).checkpoint()
    live = F.col("n_owners") < example_owners
    spans = (
        hits.join(owned, "secret")
        .withColumn("live", live)
        .where(F.col("live") | F.col("kind").isin(*CERTAIN_KINDS))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "kind", "start", "stop", "secret", "n_owners", "n_repositories", "live"))
            ).alias("spans")
        )
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def document_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document, with how many look live and how many are copied examples.

    A document's source is taken as the owner and the document as a repository.
    """
    found = scan_secrets(load(spark, tables_dir, "documents"), "source", "doc_id")
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN_KINDS))
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("bigint")
    return found.select(
        "doc_id",
        *count_columns(F.col("spans"), CERTAIN_KINDS),
        F.sha2(span_strings(certain), 256).alias("base_sha256"),
        span_strings(F.col("spans")).alias("spans"),
        live.alias("n_live"),
        (F.size("spans") - live).alias("n_example"),
    )


# Credentials with one certain form: access keys, tokens and wrapped private keys.
_KEYS = r"(?<![A-Za-z0-9_])(AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})(?![A-Za-z0-9_])"
_WRAPPED = r"-----BEGIN {0}PRIVATE KEY-----([A-Za-z0-9+/= \t\r\n]++)-----END {0}PRIVATE KEY-----"


def secret_owners(files: DataFrame) -> DataFrame:
    """The secrets in ``files`` (file_id, owner_id, text), ranked by how many owners have them.

    Returns ``secret_sha256, owner_rank, n_owners, file_id``, never a secret itself;
    ``file_id`` is the smallest that holds it.  Secrets with equally many owners
    share a rank, and a null owner counts for none.  White space in a private key
    is ignored.
    """
    wrapped = [F.regexp_extract_all("text", F.lit(_WRAPPED.format(kind)), F.lit(1)) for kind in ("", "RSA ")]
    keys = F.transform(F.concat(*wrapped), lambda key: F.regexp_replace(key, r"[ \t\r\n]", ""))
    found = F.concat(F.regexp_extract_all("text", F.lit(_KEYS), F.lit(1)), F.filter(keys, lambda key: key != ""))
    hits = files.select("file_id", "owner_id", F.explode(F.array_distinct(found)).alias("secret"))
    per_owner = hits.groupBy(F.sha2("secret", 256).alias("secret_sha256"), "owner_id").agg(F.min("file_id").alias("file_id"))
    secrets = per_owner.groupBy("secret_sha256").agg(F.count("owner_id").alias("n_owners"), F.min("file_id").alias("file_id"))
    secrets = stored(secrets, "secret-owners")
    # Ranks come from the few distinct numbers of owners, so no task orders all secrets.
    above = Window.orderBy(F.col("n_owners").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = secrets.groupBy("n_owners").agg(F.count(F.lit(1)).alias("n"))
    ranks = ranks.select("n_owners", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("owner_rank"))
    return secrets.join(ranks, "n_owners").select("secret_sha256", "owner_rank", "n_owners", "file_id")


def secret_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in repository files by number of owners; those at the top are known examples."""
    return secret_owners(load(spark, tables_dir, "repo_files"))
