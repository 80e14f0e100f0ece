"""Toxicity scores from a weighted lexicon.

Words are folded first: accents, look-alike letters of other scripts and digits
that stand for letters become plain letters, so disguised spellings match.  The
lexicon and its weights are learned from labelled documents, together with
exception phrases: neighbours that make a listed word harmless.  One
Aho-Corasick automaton finds words and exceptions in a single pass; an
exception carries the opposite weight.  The sum, also per word of text, gives
the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from math import log1p

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.llm import logistic

# Letters that look like a Latin one, and digits and signs used for letters.
# l, 1 and | are all folded to i.
LOOK_ALIKE = dict(zip("аеорсухкмтніѕјαεορυικντ013457@$l|", "aeopcyxkmthisjaeopuikvtoieastasii"))
LEAST_DOCUMENTS = 3


class Folding(dict):
    """Character table for ``str.translate``: a plain letter, or a space."""

    def __missing__(self, code: int) -> str:
        letter = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        letter = LOOK_ALIKE.get(letter, letter)
        self[code] = letter if letter.isalpha() else " "
        return self[code]


FOLDING = Folding()


def fold(text: str | None) -> str:
    """Folded words between single spaces, with one at either end."""
    return f" {' '.join((text or '').translate(FOLDING).split())} "


class Lexicon:
    def __init__(self, weights: dict[str, float], exceptions: dict[str, float] | None = None):
        self.weights, self.exceptions = weights, exceptions or {}
        self.beta: np.ndarray | None = None

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in [*self.weights.items(), *self.exceptions.items()]:
            automaton.add_word(f" {phrase} ", weight)
        automaton.make_automaton()
        return automaton

    @staticmethod
    def features(automaton: ahocorasick.Automaton, texts: pd.Series) -> np.ndarray:
        rows = np.zeros((len(texts), 3))
        if len(automaton):
            for i, text in enumerate(texts):
                folded = fold(text)
                found = [weight for _, weight in automaton.iter(folded)]
                total, words = max(sum(found), 0.0), folded.count(" ")
                rows[i] = log1p(total), 10 * total / (words + 20), max(found, default=0.0)
        return rows

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a null text counts as empty."""
        lexicon = self

        @F.pandas_udf("double")
        def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = lexicon.automaton()
            for texts in parts:
                yield pd.Series(logistic.predict(lexicon.features(automaton, texts), lexicon.beta))

        return scores(text)


def term_counts(sample: DataFrame, terms: set[str] | None = None) -> DataFrame:
    """Toxic and other documents that hold each folded word or, with ``terms``,
    each pair of neighbours of which one is such a term."""
    def phrases(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            holding = Counter(), Counter()
            for text, label in zip(rows.text, rows.label):
                words = fold(text).split()
                holding[label].update(set(words) if terms is None else {
                    f"{a} {b}" for a, b in zip(words, words[1:]) if a in terms or b in terms})
            if found := list(holding[0] | holding[1]):
                yield pd.DataFrame({"phrase": found, "toxic": [holding[1][x] for x in found],
                                    "other": [holding[0][x] for x in found]})

    return (sample.select("text", "label").mapInPandas(phrases, "phrase string, toxic long, other long")
            .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def learn(sample: DataFrame) -> Lexicon:
    """Lexicon, exceptions and score scale from labelled texts (``text``,
    ``label``).  With no toxic example, the lexicon is empty and all scores equal.

    The lexicon keeps every word of high log-odds.  The sample's bound also bounds
    their number, and so what executors get."""
    sample = sample.persist()
    try:
        sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
        toxic, other = sizes.get(1, 0) + 1.0, sizes.get(0, 0) + 1.0
        odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
        terms = (term_counts(sample).where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("weight", odds)
                 .where("weight > 1.5").collect())
        weights = {row.phrase: float(row.weight) for row in terms}
        exceptions = {}
        if weights:
            harmless = (term_counts(sample, set(weights)).where((F.col("other") >= LEAST_DOCUMENTS) & (F.col("toxic") == 0)).collect())
            exceptions = {row.phrase: -sum(weights.get(word, 0.0) for word in row.phrase.split()) for row in harmless}
        lexicon = Lexicon(weights, exceptions)

        def measured(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            automaton = lexicon.automaton()
            for rows in parts:
                yield pd.DataFrame(lexicon.features(automaton, rows.text), columns=["a", "b", "c"]).assign(label=rows.label.to_numpy())

        rows = sample.select("text", "label").mapInPandas(measured, "a double, b double, c double, label int").toPandas()
        lexicon.beta = logistic.fit(rows[["a", "b", "c"]].to_numpy(), rows.label.to_numpy())
        return lexicon
    finally:
        sample.unpersist()
