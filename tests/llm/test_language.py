"""Language identification: accuracy on held-out texts of made-up languages, and rejection."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hotcube.llm.language import DISCOUNT, ORDER, _fit, _grams, detected_language, fit_language_models

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu", "shen", "lo"], "bb": ["str", "enk", "oft", "ung", "ei", "ra"],
             "cc": ["été", "oui", "ça", "ru", "lo", "ment"]}
rng = random.Random(11)


def text(lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def models(spark):
    rows = [(k, text(lang, rng.randint(3, 200)), lang) for k, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    rows += [(1000, None, "aa"), (1001, "no label", None), (None, "no id", "aa")]
    return fit_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_per_language=80)


def decided(spark, models, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["f"] for r in docs.orderBy("doc_id").select(detected_language(F.col("text"), models).alias("f")).collect()]


def test_held_out_texts(spark, models):
    truth = rng.choices(list(SYLLABLES), k=400)
    found = decided(spark, models, [text(lang, rng.randint(2, 60)) for lang in truth])
    assert sum(f["lang"] == lang for f, lang in zip(found, truth)) >= 0.98 * len(truth)
    assert all(0 <= f["score"] <= 1 for f in found) and sum(f["rejected"] for f in found) == 0


def test_texts_without_a_language(spark, models):
    found = decided(spark, models, [None, "", "123 !?", "xqz wvj pgk fhd zzq " * 30, "\0", "КОНЕЦ И НАЧАЛО " * 20])
    assert [f["lang"] for f in found[:3]] == ["und"] * 3 and found[4]["lang"] == "und"
    assert all(f["rejected"] for f in found) and found[0]["score"] == 0


def test_long_texts_count_as_a_whole(spark, models, monkeypatch):
    assert decided(spark, models, ["!" * 2_000_000 + text("bb", 50)])[0]["lang"] == "bb"


def test_nothing_to_learn_from(spark):
    empty = fit_language_models(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert decided(spark, empty, ["some text"])[0]["lang"] == "und"


def test_probabilities_follow_their_definition():
    """Interpolated Kneser-Ney, written out: counts of the longest n-grams, and numbers of different characters before shorter ones."""
    texts = {"aa": [text("aa", 12) for _ in range(6)], "bb": [text("bb", 12) for _ in range(6)]}
    clean = lambda t: "\0" * (ORDER - 1) + re.sub(r"[^\W\d_]+|(.)", lambda m: m[0] if m[1] is None else " ", t.lower())
    grams = {lang: {t[k:k + ORDER] for t in map(clean, ts) for k in range(len(t) - ORDER + 1)} for lang, ts in texts.items()}
    alphabet = {g[-1] for found in grams.values() for g in found}
    models = _fit({lang: _grams(ts) for lang, ts in texts.items()})

    def probability(lang, gram):
        if len(gram) == ORDER:
            counts = Counter(t[k:k + ORDER] for t in map(clean, texts[lang]) for k in range(len(t) - ORDER + 1))
        else:
            longer = grams[lang]
            for _ in range(ORDER - len(gram) - 1):
                longer = {g[1:] for g in longer}
            counts = Counter(g[1:] for g in longer)
        shorter = probability(lang, gram[1:]) if len(gram) > 1 else 1 / (len(alphabet) + 1)
        after = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        total = sum(after.values())
        return (max(after.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * len(after) * shorter) / total if total else shorter

    for lang, sample in (("aa", texts["bb"][0][:25]), ("bb", text("bb", 4)), ("aa", "karo Ωmi")):
        whole = clean(sample)
        wanted = -sum(math.log(probability(lang, whole[k:k + ORDER])) for k in range(len(whole) - ORDER + 1))
        size, nats = models.cross_entropy([sample])
        assert size[0] == len(whole) - ORDER + 1
        assert nats[0, models.languages.index(lang)] * size[0] == pytest.approx(wanted, rel=1e-4)
