"""Quality classifier learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: reviewers' good documents are the positives, and
the whole corpus is unlabelled, a mixture of good and bad text.  No bad document
needs a label.  A linear model over text-shape features minimises the non-negative
unbiased risk

    prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

which estimates the risk on good and bad text; no step is taken that would make the
second part, the risk on bad text, negative.

The class prior, the share of good text, is estimated as well.  Whatever a model
accepts, the corpus has at least ``prior`` times the share of it that the positives
have.  So a first model orders the documents, and the smallest such ratio among its
highest scores, where bad text is rarest, gives the prior.

Features are computed once per document in Arrow batches and kept in the checkpoint
folder.  Both models are fitted on all of them: with logistic loss the risk needs
only sums over the documents, and Newton's method a few passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

ACCEPT_SCORE = 0.3
HELD_OUT_FOLDS = 5
# A prior that is too high makes the model take bad text for good; one a little
# too low does no harm, so the estimate is lowered by this factor.
PRIOR_MARGIN = 0.95
# The first model's prior; the order of its scores hardly depends on it.
_FIRST_PRIOR = 0.5
_RIDGE = 1e-4
_MOST_PASSES = 25
# Scores are counted in steps of this size, and the prior is read off where this share of the positives or more is accepted.
_SCORE_STEP = 0.02
_LEAST_ACCEPTED = 0.2

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#$%&*|!<>{}[]\\^~=_@/+")] = True
N_FEATURES = 12


def text_features(text: bytes) -> np.ndarray:
    """Shape of one text: shares of symbols, capitals, digits and repeats, and its length.

    All are shares between 0 and 1, some scaled up and cut at 1 because a small
    share already tells, except for the logarithmic length and the mean word
    length.  A text without words has zeros everywhere and the last feature set.
    """
    words = text.split()
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if not words:
        out[-1] = 1.0
        return out
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    total = counts.sum()
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    n = len(words)
    symbols = counts[_SYMBOLS].sum() / total
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    bare = sum(len(w) == 1 and not w.isalnum() for w in words) / n
    # Distinct words among the next 100, averaged over the text, do not fall with its length.
    windows = [words[i : i + 100] for i in range(0, n, 100)]
    variety = sum(len(set(w)) for w in windows) / n
    out[:] = (
        symbols,
        min(1.0, 20 * symbols),
        upper / (upper + lower + 1),
        (counts[48:58].sum() / total) ** 0.5,
        repeats,
        min(1.0, 10 * repeats),
        1 - variety,
        min(1.0, 10 * bare),
        min(total / n, 40) / 10,
        np.log1p(n) / 10,
        counts[10] / n,
        0.0,
    )
    return out


def _feature_batch(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts])


def _features(docs: DataFrame) -> Column:
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    return F.pandas_udf(_feature_batch, "array<float>")(text)


def _with_one(features: pd.Series) -> np.ndarray:
    """Features as rows of an array, with a last column of ones for the intercept."""
    rows = np.array(features.tolist(), dtype=np.float64).reshape(-1, N_FEATURES)
    return np.column_stack([rows, np.ones(len(rows))])


def _risk_sums(weights: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums over one task's documents: number, features, gradient, curvature and loss of all, then number, features and loss of the positives."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            x, good = _with_one(batch["features"]), batch["trusted"].to_numpy(dtype=bool)
            margin = x @ weights
            share = 0.5 * (1 + np.tanh(margin / 2))
            loss = np.logaddexp(0, margin)
            curvature = (x * (share * (1 - share))[:, None]).T @ x
            parts = [len(x)], x.sum(0), (x**2).sum(0), share @ x, curvature.ravel(), [loss.sum()], [good.sum()], x[good].sum(0), [loss[good].sum()]
            total = total + np.concatenate(parts)
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "value": total})

    return scan


def fit_non_negative(rows: DataFrame, prior: float) -> np.ndarray:
    """Weights (the last one is the intercept) that minimise the non-negative unbiased risk.

    ``rows`` holds ``features`` of all unlabelled documents and ``trusted``, which
    marks the positives among them; there must be one.
    """
    n = N_FEATURES + 1
    cuts = np.cumsum([1, n, n, n, n * n, 1, 1, n])

    def evaluated(weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Risk, its part on bad text, gradient and curvature, from one pass."""
        sums = rows.mapInPandas(_risk_sums(weights), "i int, value double").groupBy("i").agg(F.sum("value").alias("value"))
        total = sums.toPandas().sort_values("i")["value"].to_numpy()
        count, x, squares, share, curvature, loss, positives, good, good_loss = np.split(total, cuts)
        spread = np.maximum(squares / count - (x / count) ** 2, 1e-4)
        spread[-1] = 0
        # The two logistic losses of a document differ by its margin.
        bad_risk = float((loss / count - prior * good_loss / positives)[0])
        risk = bad_risk + prior * float((good_loss / positives)[0] - weights @ good / positives[0]) + _RIDGE / 2 * float(spread @ weights**2)
        gradient = share / count - prior * good / positives + _RIDGE * spread * weights
        return risk, bad_risk, gradient, curvature.reshape(n, n) / count + np.diag(_RIDGE * spread + 1e-9)

    weights, step = np.zeros(n), None
    risk, _, gradient, curvature = evaluated(weights)
    for _ in range(_MOST_PASSES):
        if step is None:
            step = -np.linalg.solve(curvature, gradient)
        new_risk, bad_risk, new_gradient, new_curvature = evaluated(weights + step)
        if new_risk > risk or bad_risk < 0:
            step = step / 2
            continue
        gain = risk - new_risk
        weights, risk, gradient, curvature, step = weights + step, new_risk, new_gradient, new_curvature, None
        if gain < 1e-6:
            break
    return weights


def estimate_prior(positives: np.ndarray, everything: np.ndarray) -> float:
    """Share of good documents among all, from how many of each have every score, lowest score first."""
    good, found = (np.cumsum(counts[::-1]) / counts.sum() for counts in (positives, everything))
    # Two standard errors are added to the ratio to compare, so that few documents don't decide.
    error = np.sqrt(found * (1 - found) / everything.sum()) + np.sqrt(good * (1 - good) / positives.sum())
    enough = good >= _LEAST_ACCEPTED
    best = np.argmin((found[enough] + 2 * error[enough]) / good[enough])
    return float(min(1.0, found[enough][best] / good[enough][best]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the model and never used to fit it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def fit_quality(features: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the classifier on ``features`` (doc_id, features) and the good documents of ``labels`` (doc_id, quality).

    Only labels with quality 1 count, and none of a held-out document.  Without
    a single usable one all weights are zero.
    """
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id", F.lit(True).alias("trusted")).distinct()
    rows = features.where(~held_out(F.col("doc_id"))).join(good, "doc_id", "left")
    rows = rows.select("features", F.coalesce("trusted", F.lit(False)).alias("trusted")).checkpoint()
    if rows.where("trusted").isEmpty():
        return np.zeros(N_FEATURES + 1)
    step = F.floor(_score(F.col("features"), fit_non_negative(rows, _FIRST_PRIOR)) / _SCORE_STEP)
    scores = rows.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("trusted"), 1)).alias("good"))
    scores = scores.toPandas().sort_values("step")
    prior = estimate_prior(scores["good"].to_numpy(), scores["n"].to_numpy())
    return fit_non_negative(rows, PRIOR_MARGIN * prior)


def _score(features: Column, weights: np.ndarray) -> Column:
    terms = F.zip_with(features, F.array(*[F.lit(float(w)) for w in weights[:-1]]), lambda x, w: x * w)
    margin = F.aggregate(terms, F.lit(float(weights[-1])), lambda total, x: total + x)
    return 1 / (1 + F.exp(-F.least(F.greatest(margin, F.lit(-500.0)), F.lit(500.0))))


def _text_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` of every row, kept in the checkpoint folder."""
    checkpoint_root(docs.sparkSession)
    return docs.select("doc_id", _features(docs).alias("features")).checkpoint()


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): ``doc_id, held_out, score, predicted``.

    Null and empty texts are scored like any text without words.  Repeated
    rows are scored each and get equal scores.  A blank model (see
    :func:`fit_quality`) scores every row 0.5.
    """
    features = _text_features(docs)
    weights = fit_quality(features, labels)
    return features.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), _score(F.col("features"), weights).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns."""
    weights = fit_quality(_text_features(docs), labels)
    return docs.where(_score(_features(docs), weights) >= ACCEPT_SCORE)


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the reviewers' labels."""
    return score_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
