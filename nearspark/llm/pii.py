"""Personal data found by weak labelers whose reliability the corpus itself teaches.

Candidates are e-mail and IP addresses, card and phone numbers.  Three labelers
vote on each: format checks (pattern), lists of known prefixes and domains
(gazetteer), and the words before it (context).  Nobody labels anything:
expectation-maximisation finds how often each labeler is right from how the
votes agree, which gives every vote pattern a probability.  With those as soft
labels a classifier over the span's shape, surroundings and votes is trained,
and it decides about the candidates that no strict pattern vouches for.

Each text is scanned once.  Training uses counts of vote and shape patterns
over all candidates, a table of at most ``N_CELLS`` rows whatever the corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.llm.spans import count_columns, free_of, span_strings
from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
ACCEPT = 0.5

_EMAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Whole digit runs are taken possessively: a match never starts inside a run.
_IP = re.compile(r"[0-9]++(?:(\.[0-9]++)(\.[0-9]++)(\.[0-9]++))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WRITTEN_EMAIL = re.compile(r"([A-Za-z0-9._%+-]{1,64}) ?[\[(] ?at ?[\])] ?([A-Za-z0-9-]{1,63}(?: ?[\[(.] ?(?:dot)? ?[\])]? ?[A-Za-z0-9-]{2,63}){1,4})")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
# Gazetteers: common top-level domains, card number starts, country calling codes.
_DOMAINS = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "it", "nl", "eu", "ch", "at"}
_CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "36")
_CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91")
_FOR = re.compile(r"(?i)\b(e-?mail|mail|contact|write|phone|tel|call|fax|mobile|card|visa|credit|pay|ip|host|login|client)\b")
_AGAINST = re.compile(r"(?i)\b(version|release|isbn|order|invoice|serial|part|sku|id|section|page)\b")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, stop`` of the well-formed items, by kind."""
    found, last = [], 0
    for m in _EMAIL.finditer(text) if "@" in text else ():
        if m.start() > last and text[m.start() - 1] in _LOCAL:
            start = last + len(text[last : m.start()].rstrip(_LOCAL))
            found.append(("email", start, last := m.end()))
    for m in _IP.finditer(text):
        if m[1] and all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def loose_spans(text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Less certain candidates that touch no strict span: written-out addresses, local phone numbers."""
    found = [("email", *m.span()) for m in _WRITTEN_EMAIL.finditer(text)] if "at" in text and ("[" in text or "(" in text) else []
    found += [("phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    free = free_of(strict)
    return [f for f in found if free(f[1], f[2])]


# A cell describes a candidate: kind, three votes (0 against, 1 none, 2 for),
# length in fours, and whether a letter or digit touches it.
_CELL_SHAPE = (len(KINDS), 3, 3, 3, 8, 2)
N_CELLS = int(np.prod(_CELL_SHAPE))


def _cell(text: str, kind: str, start: int, stop: int, is_strict: bool) -> int:
    value = text[start:stop]
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        known = 2 if re.split("[^A-Za-z0-9]+", value)[-1].lower() in _DOMAINS else 1
    elif kind == "ip":
        known = 0 if value.startswith(("0.", "127.", "10.", "192.168.", "255.")) else 1
    elif kind == "card":
        known = 2 if digits.startswith(_CARD_STARTS) else 0
    else:
        known = 2 if value[0] == "+" and digits.startswith(_CALLING_CODES) else 1
    before = text[max(0, start - 40) : start]
    context = 1 + bool(_FOR.search(before)) - bool(_AGAINST.search(before))
    glued = text[max(0, start - 1) : start].isalnum() or text[stop : stop + 1].isalnum()
    votes = (KINDS.index(kind), 2 if is_strict else 1, known, context, min(7, (stop - start) // 4), int(glued))
    return int(np.ravel_multi_index(votes, _CELL_SHAPE))


def find_candidates(text: str) -> list[tuple[str, int, int, bool, int]]:
    """``kind, start, stop, strict, cell`` of all candidates by start, then kind."""
    strict = strict_spans(text)
    both = [(*s, True) for s in strict] + [(*s, False) for s in loose_spans(text, strict)]
    both.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [(k, a, b, sure, _cell(text, k, a, b, sure)) for k, a, b, sure in both]


def vote_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler (0 against, 1 none,
    2 for), ``counts`` how many candidates show it.  Labelers are taken as
    independent given the truth; the start is the balance of votes.
    """
    truth = 1 / (1 + np.exp(-2.0 * (votes - 1).sum(axis=1) - 0.5))
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for side, share in enumerate((1 - truth, truth)):
            weight = counts * share
            score[side] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in votes.T:
                rate = np.bincount(labeler, weight, 3) + (0.5 if side else 1.0) * np.array([1, 1, 1])
                score[side] += np.log(rate / rate.sum())[labeler]
        truth = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return truth


def train_span_classifier(cells: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Probability of personal data for each of the ``N_CELLS`` cells.

    A logistic model over one indicator for each kind, vote, length and contact,
    fitted to the soft labels of the cells seen, weighted by their counts.
    """
    every = np.column_stack(np.unravel_index(np.arange(N_CELLS), _CELL_SHAPE))
    design = np.column_stack([every[:, i] == v for i, n in enumerate(_CELL_SHAPE) for v in range(n)]).astype(float)
    seen = every[cells]
    label = np.zeros(len(cells))
    for kind in np.unique(seen[:, 0]):
        own = seen[:, 0] == kind
        label[own] = vote_probabilities(seen[own, 1:4], counts[own])
    weights, share = np.zeros(design.shape[1]), counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-design[cells] @ weights))
        weights -= 2.0 * (design[cells].T @ (share * (guess - label)) + 1e-4 * weights)
    return 1 / (1 + np.exp(-design @ weights))


def _scan(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "stop", "strict", "cell")
    return pd.Series([[dict(zip(names, f, strict=True)) for f in find_candidates(text)] for text in texts])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text): ``doc_id`` and an array ``spans``.

    A span has ``kind, start, stop`` (code points, ``stop`` exclusive), ``strict``
    and ``probability``.  Strict spans are always there, others when their
    probability reaches ``ACCEPT``; they are ordered by start, then by kind.  A
    null text has no spans; repeated rows are scanned each.
    """
    checkpoint_root(docs.sparkSession)
    find = F.pandas_udf(_scan, "array<struct<kind string, start bigint, stop bigint, strict boolean, cell int>>")
    scanned = docs.select("doc_id", find(F.coalesce("text", F.lit(""))).alias("found")).checkpoint()
    seen = scanned.select(F.explode("found.cell").alias("cell")).groupBy("cell").count().toPandas()
    table = np.zeros(N_CELLS)
    if len(seen):
        table = train_span_classifier(seen["cell"].to_numpy(), seen["count"].to_numpy(dtype=float))
    known = F.lit(table.tolist())
    scored = F.transform(
        "found",
        lambda s: F.struct(s["kind"], s["start"], s["stop"], s["strict"], F.get(known, s["cell"]).alias("probability")),
    )
    spans = F.filter(
        scored.cast("array<struct<kind string, start bigint, stop bigint, strict boolean, probability double>>"),
        lambda s: s["strict"] | (s["probability"] >= ACCEPT),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def document_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts of well-formed items and all accepted spans."""
    found = find_personal_data(load(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *count_columns(strict, KINDS),
        F.sha2(span_strings(strict), 256).alias("base_sha256"),
        span_strings(F.col("spans")).alias("spans"),
    )
