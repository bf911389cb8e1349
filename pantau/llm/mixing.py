"""Mix documents to target shares of domains, with soft membership.

Domains are known for some documents only. A classifier learned from these
gives every document its probability of each domain. Then each document gets a rate, how often it
is to be seen, such that the expected tokens of the domains have the wanted shares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.factorization import row_sums
from pantau.llm.texts import add_columns, read_table, sample_rows, text_bytes, word_hashes

#: Documents of each domain that the classifier is fitted on at most, about.
ROWS_PER_DOMAIN = 10_000
#: Kinds of bytes whose shares describe a text's style.
KINDS = [bytes(range(65, 91)), bytes(range(48, 58)), b".,;:", b"!?", b"#$%&*+/<=>@\\^_`{|}~", b"\n"]


def style(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's style (a row of shares) and number of words."""
    data, starts = text_bytes(texts)
    size = np.maximum(np.diff(starts), 1)
    shares = []
    for kind in KINDS:
        among = np.zeros(256, np.int64)
        among[list(kind)] = 1
        shares.append(row_sums(among[data], starts) / size)
    words, first = word_hashes(data, starts)
    again = np.zeros(len(words), np.int64)  # words that repeat the one before
    again[1:] = words[1:] == words[:-1]
    n = np.diff(first)
    shares += [row_sums(again, first) / np.maximum(n, 1), n / size]
    return np.sqrt(np.stack(shares, 1)), n


@dataclass
class DomainClassifier:
    """Softmax regression on the style of a text."""
    domains: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # (styles + 1) x domains

    def posteriors(self, styles: np.ndarray) -> np.ndarray:
        return softmax(np.c_[(styles - self.mean) / self.scale, np.ones(len(styles))] @ self.weights)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def learn_domains(docs: DataFrame, labelled: DataFrame, domain: str, key: str = "doc_id", text: str = "text",
                  most: int = ROWS_PER_DOMAIN, steps: int = 400) -> DomainClassifier:
    """Fit the classifier on the documents that ``labelled`` (key, domain) names.

    Common domains are sampled and then weigh as much as they have documents.
    A document labelled more than once counts with its least domain; NULL domains don't count.
    """
    marks = labelled.where(F.col(domain).isNotNull()).groupBy(key).agg(F.min(domain).cast("string").alias("_domain"))
    sizes = {r["_domain"]: r["count"] for r in marks.groupBy("_domain").count().collect()}
    # The sample has at most ``most`` rows of a key and a name for each domain, whatever the size of the tables.
    rows = docs.select(key, text).join(F.broadcast(sample_rows(marks, key, most, per="_domain")), key)
    found = add_columns(rows, text, "style array<double>", lambda texts: [pa.array(list(style(texts)[0]))], ["_domain"]).toPandas()
    domains = sorted(sizes)
    if found.empty:
        raise ValueError("no labelled document to learn the domains from")
    x = np.stack(found["style"].to_list())
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = np.c_[(x - mean) / scale, np.ones(len(x))]
    y = (found["_domain"].to_numpy()[:, None] == np.array(domains)).astype(float)
    weight = y @ (np.array([sizes[d] for d in domains]) / np.maximum(y.sum(0), 1))
    weight = (weight / weight.sum())[:, None]
    w, speed = np.zeros((x.shape[1], len(domains))), 0.0
    for _ in range(steps):
        speed = 0.9 * speed - 0.5 * (x.T @ (weight * (softmax(x @ w) - y)) + 1e-4 * w)
        w = w + speed
    return DomainClassifier(domains, mean, scale, w)


def with_posteriors(docs: DataFrame, model: DomainClassifier, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``posteriors``, one for each of the model's domains."""
    def judge(texts: pa.Array) -> list:
        styles, n = style(texts)
        return [n.astype(np.int64), pa.array(list(model.posteriors(styles)), pa.list_(pa.float64()))]

    return add_columns(docs, text, "n_tokens long, posteriors array<double>", judge, keep)


def rate_after(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate: it starts at 1 and after each step is moved back to ``least`` if it fell below."""
    rate = F.greatest(F.lit(1.0), F.lit(least))
    for step in steps:
        rate = F.greatest(rate - sum((F.col("posteriors")[k] * float(s) for k, s in enumerate(step)), F.lit(0.0)), F.lit(least))
    return rate


def fit_rates(judged: DataFrame, domains: list[str], shares: dict[str, float], least: float = 0.0,
              steps: int = 20, close: float = 1e-3) -> Column:
    """Rates of at least ``least`` (0 or more) that bring the domains' expected tokens to the wanted ``shares``.

    Projected gradient descent on the squared distance from the target totals.
    Spark sums up the totals for each step; only one number per domain comes back. The total stays as it is,
    or grows to where no domain must shrink if no rate may fall below 1. Shares
    that can't be met are met as nearly as the rates allow.
    """
    wanted = np.array([shares.get(d, 0.0) for d in domains])
    if least < 0 or wanted.sum() <= 0:
        raise ValueError("rates and shares can't be negative, and a share must be positive")
    wanted, part, n = wanted / wanted.sum(), F.col("posteriors"), len(domains)
    first = judged.agg(*[F.sum(F.col("n_tokens") * part[k]) for k in range(n)],
                       *[F.sum(F.col("n_tokens") * part[i] * part[k]) for i in range(n) for k in range(n)]).first()
    totals = np.array([x or 0.0 for x in first[:n]])
    if not totals.sum():
        return F.lit(max(1.0, least))
    # How totals answer to a step in each domain's direction: scales the gradient, so that few steps do.
    answer = np.linalg.pinv(np.array(first[n:]).reshape(n, n) / totals.sum(), rcond=1e-6)
    goal = wanted * totals.sum()
    if least >= 1:
        goal = wanted * max(t / w for t, w in zip(totals, wanted) if w > 0)
    taken: list[np.ndarray] = []
    while len(taken) < steps and np.abs(totals - goal).max() > close * goal.sum():
        taken.append(answer @ (totals - goal) / sum(first[:n]))
        rate = rate_after(taken, least)
        totals = np.array(judged.agg(*[F.sum(rate * F.col("n_tokens") * part[k]) for k in range(n)]).first())
    return rate_after(taken, least)


def copies(rate: Column, key: str) -> Column:
    """Whole numbers that are ``rate`` on average: the remainder decides by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def quality_domains(labels: DataFrame) -> DataFrame:
    """The labelled table's domains: documents marked as of good or of poor quality."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], least: float = 0.0,
        keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """``keep`` (``doc_id`` among them), ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` of every document."""
    model = learn_domains(docs, labelled, "domain")
    judged = with_posteriors(docs, model, keep=list(keep)).checkpoint()
    rated = judged.withColumn("rate", fit_rates(judged, model.domains, shares, least))
    return rated.withColumn("copies", copies(F.col("rate"), "doc_id"))


def document_rates(spark: SparkSession, folder: str, good: float = 0.95) -> DataFrame:
    """How often to see each document so that ``good`` of the tokens are of good quality."""
    labelled = quality_domains(read_table(spark, folder, "labels"))
    return mix(read_table(spark, folder, "documents"), labelled, {"good": good, "poor": 1 - good})
