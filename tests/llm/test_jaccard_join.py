"""Near-duplicate groups against a comparison of all pairs of sets."""

from __future__ import annotations

import random
import re

from riskcards.llm.components import components
from riskcards.llm.jaccard_join import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    common = "one line that many documents share word for word in full".split()
    rows = []
    for group in range(25):  # invented texts, drifting apart edit by edit so that links form chains
        words = [f"g{rng.randint(0, 300)}" for _ in range(rng.choice([6, 40, 90]))] + common * rng.randint(0, 2)
        for _ in range(rng.choice([1, 4, 9])):
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"n{rng.randint(0, 999)}"
            rows.append((len(rows), " ".join(words).upper() if rng.random() < 0.2 else "\n".join(words)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", " ", "a b", "A  b", "a b c", "x " * 300, "x " * 9, rows[0][1], "y" * 40_000])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, 0, 0, "") for i, t in rows], "doc_id long, text string, size int, set_id int, token string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_missing_id(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "a B c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_documents(df).collect()) == [(0, 0), (3, 3), (3, 3), (4, 3)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 400)]}
