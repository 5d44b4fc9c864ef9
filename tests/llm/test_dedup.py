"""Repeated passages against a brute-force search over every window."""

from __future__ import annotations

import random
import re

import pytest

from riskcards.llm.substring_dedup import remove_repeated_windows
from riskcards.llm.suffix_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, start int, spans string"  # two extra columns whose names clash with working ones


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    """Kept words of each document, by looking up every window's first occurrence."""
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if first.setdefault(key, (doc_id, i)) != (doc_id, i):
                gone[i : i + window] = [True] * window
        out[doc_id] = [w for w, g in zip(words, gone) if not g]
    return out


def made_up_rows():
    """Invented texts: shared passages, copies, runs of one word, odd white space, nulls and blanks."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(60)] + ["a", " ", " x"]
    passage = [rng.choice(vocabulary) for _ in range(70)]
    rows = []
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 30, 120]))]
        if i % 3 == 0:
            at, cut = rng.randint(0, len(words)), rng.randint(0, 40)
            words[at:at] = passage[cut : cut + rng.choice([19, 25, 50, 60])]
        rows.append((i, rng.choice([" ", "\n", "\t  "]).join(words)))
    rows += [(60, None), (61, ""), (62, " \n "), (63, "same " * 90), (64, "same " * 45), (65, rows[5][1]), (66, rows[5][1])]
    rows += [(67, " ".join(passage)), (68, " ".join(passage) + "\n"), (69, "x" * 50_000), (70, "one two")]
    return rows


@pytest.mark.parametrize("window,remove", [(20, remove_repeated_windows), (3, remove_repeated_windows), (50, remove_repeated_passages), (24, remove_repeated_passages)])
def test_matches_brute_force(spark, window, remove):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in remove(df, window).collect()}
    want = brute_force(rows, window)
    assert got.keys() == want.keys()
    for doc_id, text in rows:
        assert words_of(got[doc_id].kept_text) == want[doc_id], doc_id
        assert got[doc_id].n_words == len(words_of(text))
        assert got[doc_id].n_removed == len(words_of(text)) - len(want[doc_id]) == sum(s.end - s.start for s in got[doc_id].removed)
    if remove is remove_repeated_windows:
        assert all(r.kept_text == " ".join(want[i]) for i, r in got.items())
    else:
        assert got[60].kept_text is None and got[62].kept_text == " \n " and got[70].kept_text == "one two"


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_passages])
def test_empty_table_and_repeated_or_missing_ids(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"t{i}" for i in range(60))
    df = spark.createDataFrame([(1, text, 0, ""), (1, text, 0, ""), (None, text, 0, ""), (2, text, 0, "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove(df).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 60)]
