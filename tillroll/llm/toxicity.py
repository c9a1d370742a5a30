"""Toxicity of documents, by gradient-boosted trees over a few dense features.

The features are densities of insulting words, of those with a second person
near them, of capitals, of punctuation and of disguised or stretched spellings.
The insults are a short list and what the labelled texts add: words and word
beginnings that stand in toxic texts far more often than in others, after many
different words (so copies of one text prove nothing). The trees are trained on
features whose lexicon comes from the other half of the texts, and isotonic
regression turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labels import labelled_sample

TRAIN_ROWS = 12_000  # labelled texts that a model is fitted on, about
NEAR_WORDS = 5
LEAST_CONTEXTS = 5  # different words before a lexicon entry in toxic texts
WEAK, STRONG = 15, 100  # how many times more frequent in toxic texts
CACHED_WORDS = 500_000

#: Common insults, in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting trash bastard bitch asshole fuck fucking "
    "idioten trottel arschloch abschaum dummkopf connard connasse salope crétin abruti imbécile idiota estúpido estúpida pendejo cabrón imbécil".split()
)
#: Pronouns of the second person in the same languages.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos ti tú tus usted ustedes vosotros".split()
)
DISGUISES = str.maketrans("013457@$", "oieastas")
LETTERS = re.compile(r"[^\W\d_]+")
SPELLED = re.compile(r"[^\W_](?:[\w@$*.\-]*[^\W_])?")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
FLAGS = ("strong", "weak", "second", "capitals", "exclaims", "asks", "disguised", "stretched", "symbols")


@dataclass
class WordFlags:
    """What each word shows, as bits in the order of FLAGS; words are looked at once per worker."""

    strong: frozenset[str]
    weak: frozenset[str]
    known: dict[str, int] = field(default_factory=dict)

    def of(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, set(words)
        self.known.update((w, self.look(w)) for w in new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def look(self, word: str) -> int:
        found = SPELLED.search(word)
        core = found[0] if found else ""
        plain = core.lower()
        disguised = bool(core) and not core.isalpha() and sum(map(str.isalpha, core)) >= 2 and "-" not in core
        if disguised:
            plain = re.sub(r"[*.\-_]", "", plain.translate(DISGUISES))
        forms = word_forms(plain)
        strong = plain in INSULTS or not self.strong.isdisjoint(forms)
        shown = (
            strong, not strong and not self.weak.isdisjoint(forms), plain in SECOND_PERSON, len(core) > 1 and core.isupper(), "!" in word,
            "?" in word, disguised, STRETCHED.search(plain) is not None, any(c in "#*$%&|<>" for c in word),
        )
        return sum(1 << i for i, x in enumerate(shown) if x)


def word_forms(word: str) -> list[str]:
    """The whole word (marked by an end sign) and its beginnings of 4 to 8 letters."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 9)))]


def text_features(text: str | None, flags: WordFlags) -> np.ndarray:
    """The dense features of a whole text; zeros if it has no words."""
    words = (text or "").split()
    out = np.zeros(len(FLAGS) + 4)
    if words:
        has = flags.of(words)
        bits = (has[:, None] >> np.arange(len(FLAGS)) & 1).sum(0)
        out[: len(FLAGS)] = bits / len(words)
        hits = np.flatnonzero(has & 3)
        if len(hits):
            seen = np.concatenate(([0], np.cumsum(has >> 2 & 1)))
            near = seen[np.minimum(hits + NEAR_WORDS + 1, len(words))] > seen[np.maximum(hits - NEAR_WORDS, 0)]
            out[len(FLAGS)] = near.sum() / len(words)
        out[len(FLAGS) + 1 :] = np.log1p(bits[0]), np.log1p(bits[1]), np.log1p(len(words))
    return out


def with_features(docs: DataFrame, flags: WordFlags, column: str) -> DataFrame:
    @F.pandas_udf("array<double>")
    def of_texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([text_features(t, flags) for t in texts])

    return docs.withColumn(column, array_to_vector(of_texts("text")))


def learn_lexicons(labelled: DataFrame) -> list[WordFlags]:
    """Lexicons from the texts whose `half` is 0, from those whose `half` is 1, and from all."""

    def contexts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = set()
            for text, label, half in zip(part["text"], part["label"], part["half"], strict=True):
                words = LETTERS.findall(text.lower())
                found.update(zip(words, map(hash_word, ["", *words]), [(label, half)] * len(words), strict=False))
            yield pd.DataFrame([(w, c, label, half) for w, c, (label, half) in found], columns=["word", "context", "label", "half"])

    def count(label: int, half: int) -> Column:
        return F.count_if((F.col("label") == label) & (F.col("half") == half))

    names = ["clean0", "toxic0", "clean1", "toxic1"]
    words = (
        labelled.mapInPandas(contexts, "word string, context long, label int, half int").distinct()
        .groupBy("word").agg(*(count(i % 2, i // 2).alias(n) for i, n in enumerate(names)))
    )
    totals = words.agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in names)).first()
    beginnings = F.transform(F.sequence(F.lit(4), F.lit(8)), lambda n: F.when(F.char_length("word") > n, F.substring("word", F.lit(1), n)))
    forms = (
        words.select(F.explode(F.array_append(F.array_compact(beginnings), F.concat("word", F.lit("$")))).alias("form"), *names)
        .groupBy("form").agg(*(F.sum(n).alias(n) for n in names))
        .where(F.col("toxic0") + F.col("toxic1") >= LEAST_CONTEXTS)
        .where(F.col("toxic0") + F.col("toxic1") > F.col("clean0") + F.col("clean1"))
        .toPandas()  # bounded by the words of TRAIN_ROWS texts
    )
    out = []
    for halves in ((0,), (1,), (0, 1)):
        toxic, clean = (sum(forms[f"{kind}{h}"] for h in halves) for kind in ("toxic", "clean"))
        all_toxic, all_clean = (max(1, sum(totals[2 * h + i] for h in halves)) for i in (1, 0))
        ratio = toxic / all_toxic / ((clean + 0.5) / all_clean)
        enough = toxic >= LEAST_CONTEXTS
        out.append(WordFlags(frozenset(forms["form"][enough & (ratio >= STRONG)]), frozenset(forms["form"][enough & (ratio >= WEAK) & (ratio < STRONG)])))
    return out


def hash_word(word: str) -> int:
    """The same number on every worker, unlike `hash`."""
    return int.from_bytes(word.encode("utf-8", "replace")[-7:], "little")


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1. With one kind of label only, every text has that label's score."""

    flags: WordFlags
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
        """Fit on about `rows` of the documents that `labels` (`doc_id`, `toxic`) covers."""
        sample = labelled_sample(docs, labels, "toxic", rows)
        sample = sample.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")).withColumn("label", F.col("label").cast("int")).checkpoint()
        kinds = {r["label"] for r in sample.select("label").distinct().collect()}
        if len(kinds) < 2:
            return cls(WordFlags(frozenset(), frozenset()), None, None, float(kinds == {1}))
        first, second, whole = learn_lexicons(sample)
        features = with_features(sample.where("half = 1"), first, "features").unionByName(with_features(sample.where("half = 0"), second, "features"))
        part = F.pmod(F.xxhash64("text", F.lit("part")), F.lit(4))
        rows_ = features.select("features", F.col("label").cast("double").alias("label"), (part == 0).alias("held")).checkpoint().coalesce(4)
        kinds = rows_.where("not held").select("label").distinct().count()
        fitted = rows_.where("not held") if kinds == 2 else rows_
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=7).fit(fitted)
        raw = trees.transform(rows_.where("held") if kinds == 2 else rows_).select(vector_to_array("probability")[1].alias("raw"), "label")
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw) if not raw.isEmpty() else None
        return cls(whole, trees, calibration)

    def score(self, docs: DataFrame, column: str = "toxicity") -> DataFrame:
        """`docs` with the score in `column`. A null text counts as empty."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(self.constant))
        name = "__toxicity"
        trees = self.trees.copy().setFeaturesCol(f"{name}_features").setProbabilityCol(f"{name}_both")
        trees = trees.setRawPredictionCol(f"{name}_margin").setPredictionCol(f"{name}_label")
        out = trees.transform(with_features(docs, self.flags, f"{name}_features"))
        out = out.withColumn(f"{name}_raw", vector_to_array(f"{name}_both")[1])
        score = F.col(f"{name}_raw")
        if self.calibration is not None:
            out = self.calibration.copy().setFeaturesCol(f"{name}_raw").setPredictionCol(f"{name}_level").transform(out)
            score = 0.99 * F.col(f"{name}_level") + 0.01 * score  # the levels are few; the trees order texts within one
        return out.withColumn(column, score).drop(*(f"{name}_{x}" for x in ("features", "both", "margin", "label", "raw", "level")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.7) -> DataFrame:
    """The documents that score below `least`, with their own columns only."""
    name = "__toxicity_score"
    return model.score(docs, name).where(F.col(name) < least).drop(name)
