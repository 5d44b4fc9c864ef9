"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from riskcards.llm import spelling
from riskcards.llm.spelling import spelling_variants, word_counts


def near(a: str, b: str) -> bool:
    """Whether one edit turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def direct(words: dict[str, int]) -> set[tuple]:
    forms, out = {}, []
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best is not None and words[best] >= 5 * n else None
        out.append((w, n, len(others)))
    roots = {}
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        roots[w] = root
    return {(w, forms[w], roots[w], n, k, words.get(forms[w])) for w, n, k in out}


@pytest.mark.parametrize("plain", [64, 7])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, plain):
    monkeypatch.setattr(spelling, "ROWS", 100)
    rng = random.Random(6)
    words = {"".join(rng.choice("abÿ") for _ in range(rng.randint(4, 9))): rng.choice([5, 5, 6, 30, 150, 800, 5000]) for _ in range(350)}
    long = "ab" * 3000  # made-up words of thousands of letters, some of them repeated in a row
    words |= {long: 5, long[:-1]: 25, long[:700] + "b" + long[700:]: 5, long[:9] + "z" + long[10:]: 5, "aaaaaaaa": 7}
    df = spark.createDataFrame([(w, n, "") for w, n in words.items()], "word string, n int, form string").repartition(4)
    got = [(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df, plain=plain).collect()]
    assert len(got) == len(words) and set(got) == direct(words)
    assert any(r[1] != r[2] and r[1] for r in got)  # some chains are longer than one step


def test_counts_and_odd_texts(spark):
    rows = [(1, "Straße STRAßE straÃe, naïveté"), (2, None), (3, ""), (4, "x" * 200_000 + " short words"), (4, "Straße-straße×straße")]
    got = {r.word: r.n for r in word_counts(spark.createDataFrame(rows, "doc_id long, text string"), least=1).collect()}
    assert got == {"straße": 3, "straÃe": 1, "naïveté": 1, "x" * 200_000: 1, "straße×straße": 1}
    assert spelling_variants(word_counts(spark.createDataFrame(rows, "doc_id long, text string"))).count() == 0
