"""Language identification with character language models.

One interpolated Kneser-Ney model of character n-grams is fitted per language.
All models live in shared sorted arrays of n-gram hashes with one column of log
probabilities per language, so a text is scored by binary search over whole
NumPy arrays.  The language with the lowest cross-entropy per character wins.
A text that even its best model finds much more surprising than held-back
training texts of the same length is rejected.

Edge cases: a null text and a text without letters get language ``und``, score 0
and are rejected.  Without any labelled text every document gets ``und``.
Repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER = 4
#: Labelled documents that are read per language to fit its model; their whole texts count.
SAMPLE_PER_LANGUAGE = 400
#: Rows that are ranked for the sample, in multiples of its size.
SPARE = 4
UNDETERMINED = "und"
#: Part of the sample kept back to set the rejection limits: one document in this many.
CALIBRATION_SHARE = 5
#: Surprise allowed beyond that of the worst held-back text, in nats per character. It keeps texts that mix languages.
MARGIN = 1.0
#: Texts are scored in pieces of at most this many characters, all of which count.
PIECE = 1 << 20
DISCOUNT = 0.75
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_START, _SPACE = 0, 32


@dataclass
class LanguageModels:
    """Fitted models: per n-gram length, sorted hashes and log probabilities by language."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    context_keys: list[np.ndarray]
    log_backoff: list[np.ndarray]
    unseen: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    limit: float

    def surprise(self, codes: np.ndarray) -> np.ndarray:
        """Negative log probability of every character under every language; start marks cost nothing."""
        hashes = [codes.astype(np.uint64)]
        for back in range(1, ORDER):
            earlier = np.zeros_like(hashes[0])
            earlier[back:] = hashes[0][:-back]
            hashes.append(_mix(earlier, hashes[-1]))
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = np.flatnonzero(codes != _START)
        for n in range(ORDER, 0, -1):
            wanted = hashes[n - 1][open_]
            at, found = _find(self.keys[n - 1], wanted)
            out[open_[found]] -= self.log_p[n - 1][at[found]]
            open_ = open_[~found]
            if not len(open_):
                break
            if n > 1:  # the context is the n-gram without its last character, which ends one place earlier
                at, known = _find(self.context_keys[n - 1], hashes[n - 2][open_ - 1])
                out[open_[known]] -= self.log_backoff[n - 1][at[known]]
        out[open_] -= self.unseen
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: scored characters, and nats per character under every language."""
        size, total = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for owners, codes, starts in _pieces(texts):
            summed = np.add.reduceat(self.surprise(codes), starts, axis=0, dtype=np.float64)
            np.add.at(total, owners, summed)
            np.add.at(size, owners, np.diff(np.append(starts, len(codes))) - (ORDER - 1))
        return size, total / np.maximum(size, 1)[:, None]

    def decide(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, score from 0 to 1 and rejection of every text.

        Language and rejection rest on the whole text.  The score says how likely the
        language is against the others; since neighbouring characters depend on each
        other, it weighs the mean difference like that of 200 characters at most.
        """
        if not self.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "rejected": True})
        letters = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        size, nats = self.cross_entropy(texts)
        best = nats.argmin(axis=1)
        gap = nats - nats.min(axis=1, keepdims=True)
        score = 1 / np.exp(-gap * np.minimum(size, 200)[:, None]).sum(axis=1)
        lowest = nats[np.arange(len(texts)), best]
        excess = lowest - self.mean[best] - self.limit * self.spread[best] / np.sqrt(np.maximum(size, 1))
        return pd.DataFrame({
            "lang": np.where(letters, np.array(self.languages, object)[best], UNDETERMINED),
            "score": np.where(letters, score, 0.0), "rejected": ~letters | (excess > MARGIN)})


def _mix(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Hash of an n-gram from its first character and the hash of the rest."""
    mixed = later * _FACTOR + earlier
    return mixed ^ (mixed >> np.uint64(29))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of texts as character codes: owner of each piece, codes, and where pieces start.

    Letters are lower-cased and every run of other characters becomes one space.
    """
    mark = "\0" * (ORDER - 1)
    owners, parts, held = [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            part = text[at:at + PIECE].lower().replace("\0", " ")
            owners.append(k)
            parts.append(part)
            held += len(part)
            if held >= PIECE:
                yield _coded(owners, mark, parts)
                owners, parts, held = [], [], 0
    if parts:
        yield _coded(owners, mark, parts)


def _coded(owners: list[int], mark: str, parts: list[str]):
    codes = np.frombuffer((mark + mark.join(parts)).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes] | (codes == _START), codes, _SPACE)
    twice = np.zeros(len(codes), bool)
    twice[1:] = (codes[1:] == _SPACE) & (codes[:-1] == _SPACE)
    codes = codes[~twice]
    return np.array(owners), codes, np.flatnonzero(codes == _START)[::ORDER - 1]


def _grams(texts: list[str]) -> Counter:
    """Counts of the full-length n-grams of some texts, as strings."""
    counts: Counter = Counter()
    for _, codes, _ in _pieces(texts):
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        counts.update(text[i - ORDER + 1:i + 1] for i in range(ORDER - 1, len(text)) if text[i] != "\0")
    return counts


def _hash(grams: list[str], length: int) -> np.ndarray:
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)
    out = codes[:, -1]
    for k in range(length - 2, -1, -1):
        out = _mix(codes[:, k], out)
    return out


class _KneserNey:
    """Interpolated Kneser-Ney probabilities of one language from its n-gram counts."""

    def __init__(self, counts: dict[str, int], alphabet: int):
        self.counts = [Counter() for _ in range(ORDER)]
        self.counts[-1].update(counts)
        for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters seen before them
            self.counts[n - 1].update(g[1:] for g in self.counts[n])
        self.total = [Counter() for _ in range(ORDER)]
        self.kinds = [Counter() for _ in range(ORDER)]
        for n, counted in enumerate(self.counts):
            for gram, c in counted.items():
                self.total[n][gram[:-1]] += c
                self.kinds[n][gram[:-1]] += 1
        self.uniform = 1 / (alphabet + 1)

    def backoff(self, context: str) -> float:
        total = self.total[len(context)].get(context)
        return DISCOUNT * self.kinds[len(context)][context] / total if total else 1.0

    def probability(self, gram: str) -> float:
        context = gram[:-1]
        shorter = self.probability(gram[1:]) if context else self.uniform
        total = self.total[len(context)].get(context)
        if not total:
            return shorter
        return max(self.counts[len(context)].get(gram, 0) - DISCOUNT, 0) / total + self.backoff(context) * shorter


def _fit(counts: dict[str, dict[str, int]]) -> LanguageModels:
    languages = sorted(counts)
    alphabet = len({g[-1] for c in counts.values() for g in c})
    models = [_KneserNey(counts[x], alphabet) for x in languages]
    keys, log_p, context_keys, log_backoff = [], [], [], []
    for n in range(ORDER):
        for grams, hashes, values, value in (
                (sorted({g for m in models for g in m.counts[n]}), keys, log_p, _KneserNey.probability),
                (sorted({c for m in models for c in m.total[n]}), context_keys, log_backoff, _KneserNey.backoff)):
            length = n + 1 if hashes is keys else n
            h = _hash(grams, length) if grams and length else np.zeros(len(grams), np.uint64)
            order = np.argsort(h)
            hashes.append(h[order])
            values.append(np.log([[value(m, g) for m in models] for g in grams] or np.ones((0, len(models))))
                          .astype(np.float32)[order])
    unseen = np.log([m.backoff("") * m.uniform for m in models]).astype(np.float32) if models else np.zeros(0)
    k = len(languages)
    return LanguageModels(languages, keys, log_p, context_keys, log_backoff, unseen, np.zeros(k), np.ones(k), 0.0)


def _calibrate(models: LanguageModels, held_back: list[tuple[str, str]]) -> None:
    """Set what each language's own texts usually cost, and how far they stray from it."""
    by_language = defaultdict(list)
    for lang, text in held_back:
        if lang in models.languages and any(map(str.isalpha, text)):
            by_language[lang].append(text)
    strays = [0.0]
    for k, lang in enumerate(models.languages):
        if not by_language[lang]:
            models.mean[k], models.spread[k] = -models.unseen[k], 1.0
            continue
        size, nats = models.cross_entropy(by_language[lang])
        models.mean[k] = np.average(nats[:, k], weights=size)
        apart = (nats[:, k] - models.mean[k]) * np.sqrt(size)
        models.spread[k] = max(1.0, float(np.sqrt(np.mean(apart ** 2))))
        strays.append(float(np.max(apart / models.spread[k])))
    models.limit = max(4.0, max(strays))


def fit_language_models(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                        sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Fit one model per value of ``lang`` from at most ``sample_per_language`` documents of each.

    The sample is the rows whose hashed ids come first, so it is the same on
    every run.  Rows that cannot be among them are left out before they are ranked,
    so the ranking does not grow with the input.  Rows without an id are not
    learned from.  Only the sample's texts are read.  N-grams are counted by the
    executors; the driver receives the counts and the calibration texts, both
    bounded by the sample.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang")).where(
        "lang is not null and doc_id is not null")
    share = SPARE * sample_per_language / F.col("n")  # of all hashes, from the lowest on
    early = known.join(F.broadcast(known.groupBy("lang").agg(F.count("*").alias("n"))), "lang").where(
        F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= share)
    chosen = (early.drop("n")
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_per_language)
              .withColumn("held_back", F.col("place") % CALIBRATION_SHARE == 0).drop("place"))
    texts = (labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
             .join(F.broadcast(chosen), "doc_id"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                grams = _grams(list(rows["text"]))
                yield pd.DataFrame({"lang": name, "gram": list(grams), "n": list(grams.values())})

    counts: dict[str, dict[str, int]] = defaultdict(dict)
    counted = (texts.where(~F.col("held_back")).select("lang", "text")
               .mapInPandas(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    for row in counted.toLocalIterator():
        counts[row["lang"]][row["gram"]] = row["n"]
    models = _fit(counts)
    _calibrate(models, [(r["lang"], r["text"]) for r in texts.where("held_back").select("lang", "text").toLocalIterator()])
    return models


def detected_language(text: Column, models: LanguageModels) -> Column:
    """Struct ``lang``, ``score``, ``rejected`` for a text column; the models are sent to each executor once."""
    sent = SparkSession.active().sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield sent.value.decide(list(batch))

    return decide(text)
