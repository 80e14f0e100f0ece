"""Document quality from the text and from where it was found.

A classifier on the form of a text gives each document a probability of being
good.  Sites add evidence: the mean of a host and of each path in it, both as
posteriors of a Beta prior.  The prior of a path is its host and that of a host
is the whole corpus, and its strength comes from how much sites differ (method
of moments).  A site with few documents thus stays near the level above it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.llm import logistic
from billforge.llm.components import kept

CLASSES = np.zeros((256, 6))
for column, signs in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b"!#$%&*@^~|<>=+_/\\{}[]", b" \t\r\n")):
    CLASSES[list(signs), column] = 1
CLASSES[list(b"\n"), 5] = 1


def features(texts: pd.Series) -> np.ndarray:
    """Shares of kinds of characters, word length, repeated words and lines,
    size; all 0 for an empty or null text."""
    rows = np.zeros((len(texts), 11))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        words = data.split()
        if words:
            shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES / len(data)
            lines = [line for line in data.split(b"\n") if line]
            rows[i] = (*(10 * shares), np.log(len(data) / len(words)), len(set(words)) / len(words),
                       len(set(lines)) / len(lines), np.log1p(len(words)) / 5, 1.0)
    return rows


def learn(sample: DataFrame) -> np.ndarray:
    """Coefficients from a bounded sample (``text``, ``label`` 1 for good)."""
    def measured(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            yield pd.DataFrame({"x": list(features(rows.text)), "label": rows.label})

    rows = sample.select("text", "label").mapInPandas(measured, "x array<double>, label int").toPandas()
    x = np.stack(rows.x.to_numpy()) if len(rows) else np.zeros((0, 11))
    return logistic.fit(x, rows.label.to_numpy(dtype=float), penalty=0.1)


def text_quality(text: Column, beta: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(logistic.predict(features(texts), beta))

    return probability(text)


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame, sites: Sequence[str]) -> tuple[DataFrame, float]:
    """Posterior mean of every site (``sites`` from host to finest path) and the
    corpus mean.  ``scored`` has the site columns and ``p``."""
    names = [f"_site{i}" for i in range(len(sites))]
    finest = scored.groupBy(*[F.coalesce(F.col(site).cast("string"), F.lit("")).alias(name) for site, name in zip(sites, names)]
                            ).agg(F.sum("p").alias("good"), F.count("*").alias("n"))
    overall = finest.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    corpus = (overall.good or 0.0) / overall.n if overall.n else 0.5
    above = None
    for level in range(1, len(sites) + 1):
        keys = names[:level]
        own = finest.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        own = own.withColumn("prior", F.lit(corpus)) if above is None else own.join(
            above.withColumnRenamed("posterior", "prior"), keys[:-1])
        # Beta strength: sites' variance around their prior beyond chance.
        spread = own.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)).alias("between"),
                         F.sum(F.col("prior") * (1 - F.col("prior"))).alias("chance"), F.sum("n").alias("n")).first()
        variance = max((spread.between or 0.0) - (spread.chance or 0.0), 0.0) / max(spread.n or 1, 1)
        strength = float(np.clip(corpus * (1 - corpus) / max(variance, 1e-9) - 1, 1.0, 1e6))
        above = own.select(*keys, ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias("posterior"))
    return above, corpus


def judge(documents: DataFrame, beta: np.ndarray, sites: Sequence[str], text: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``text_quality``, ``site_quality``, ``quality`` and ``keep``.

    A document's log-odds are those of its text plus what its site adds over the
    corpus.  Null site values form a site of their own."""
    scored = documents.withColumn("text_quality", text_quality(F.col(text), beta))
    posteriors, corpus = site_posteriors(scored.select(*sites, F.col("text_quality").alias("p")), sites)
    posteriors = kept(posteriors)   # its size is then known, and few sites are sent to the texts, not the texts to them
    for i, site in enumerate(sites):
        scored = scored.withColumn(f"_site{i}", F.coalesce(F.col(site).cast("string"), F.lit("")))
    joined = scored.join(posteriors, [f"_site{i}" for i in range(len(sites))]).withColumnRenamed("posterior", "site_quality")
    total = log_odds(F.col("text_quality")) + log_odds(F.col("site_quality")) - log_odds(F.lit(corpus))
    return (joined.withColumn("quality", 1 / (1 + F.exp(-total))).withColumn("keep", F.col("quality") >= least)
            .drop(*[f"_site{i}" for i in range(len(sites))]))
