"""Language predictions against naive Bayes written out in plain Python, on random made-up texts."""

import math
import random
from collections import Counter

from aerolens.llm import language


def grams(text):
    return [text[i:i + n] for n in language.ORDERS for i in range(len(text) - n + 1)]


def test_predictions_equal_plain_naive_bayes(spark):
    rng = random.Random(8)
    letters = "abé "  # few enough n-grams that none share a slot

    def text(weights, most):
        return "".join(rng.choices(letters, weights, k=rng.randint(1, most)))

    kinds = {"x": (5, 2, 1, 1), "y": (2, 5, 1, 1), "z": (2, 2, 3, 2)}
    learned = [(lang, text(w, 60)) for lang, w in kinds.items() for _ in range(30)]
    texts = [text(w, most) for w in kinds.values() for most in (2, 9, 40) for _ in range(20)] + ["ab" * 4000, "a", "ba", "ba"]
    counts = {lang: Counter(g for known, t in learned if known == lang for g in grams(t)) for lang in kinds}
    slots = 1 << language.SLOT_BITS

    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*texts, None, "", " 12 "])], "doc_id long, text string, score double")
    labelled = spark.createDataFrame([*learned, (None, "aaa"), ("x", None)], "lang string, text string")
    got = {r.doc_id: r for r in language.identify(docs, labelled).collect()}
    for i, t in enumerate(texts):
        odds = {lang: sum(math.log((c[g] + 0.5) / (c.total() + slots / 2)) for g in grams(t)) for lang, c in counts.items()}
        top = max(odds.values())
        score = 1 / sum(math.exp(o - top) for o in odds.values())
        if t.strip():
            assert math.isclose(got[i].score, score, abs_tol=1e-3), t
            assert odds[got[i].lang_pred] > top - 1e-2
        else:
            assert (got[i].lang_pred, got[i].score) == ("und", 0.0)
    assert {got[len(texts) + k].lang_pred for k in range(3)} == {"und"}
