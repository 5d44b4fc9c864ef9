"""License texts planted in made-up documents are found where they stand."""

from __future__ import annotations

import random
import re

from riskcards.llm.license_scan import align, scan_licenses
from riskcards.llm.license_texts import LICENSE_TEXTS


def words_of(text):
    return re.findall(r"[a-z0-9]+", text.lower())


def test_planted_and_edited_texts_are_found(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for i, (name, text) in enumerate([*LICENSE_TEXTS.items()] * 4):
        words = text.split()
        if len(words) > 30 and i >= len(LICENSE_TEXTS):  # change a word, drop one, add one
            words[rng.randrange(5, 15)] = "changed"
            del words[rng.randrange(16, 22)]
            words.insert(rng.randrange(23, 29), "added")
        before, after = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(rng.randint(0, 200))) for _ in range(2)]
        rows.append((i, f"{before}\n{' '.join(words).upper() if i % 3 == 0 else ' '.join(words)} {after}", ""))
        want[i] = (name, len(words_of(before)), len(words_of(text)))
    rows += [(900, None, ""), (901, "", ""), (902, "licensed under the", ""), (903, "x " * 20_000, ""), (904, "Released under the MIT License. " * 3, "")]
    found = {}
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string").repartition(3)).collect():
        found.setdefault(r.doc_id, {}).setdefault(r.license, []).append(r)
    for i, (name, start, size) in want.items():
        (r,) = found[i][name]
        assert r.start == start and abs(r.end - start - size) <= 2 and r.coverage >= 0.9
        assert words_of(r.snippet) == words_of(rows[i][1])[r.start : r.end]
    assert set(found) == {*want, 904}
    assert [r.start for r in found[904]["MIT notice"]] == [0, 5, 10]


def test_alignment_and_empty_table(spark):
    assert align([1, 2, 3, 4, 5], [9, 9, 1, 2, 7, 4, 5, 9], 2) == (4, 2, 7)
    assert align([1, 2, 3, 4], [1, 2, 8, 8, 3, 4], 0) == (4, 0, 6)
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_licenses_are_told_apart(spark):
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "AGPL-3.0", "LGPL-3.0", "CC0-1.0", "Unlicense", "BSL-1.0"]
    names += [n for n in LICENSE_TEXTS if n.endswith("file notice")]
    df = spark.createDataFrame([(i, f"some words before {LICENSE_TEXTS[n]} and after") for i, n in enumerate(names)], "doc_id long, text string")
    got = scan_licenses(df.repartition(4)).where("best").collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in got) == [(i, n, 1.0) for i, n in enumerate(names)]
    (mit,) = [r for r in got if r.license == "MIT"]
    assert mit.snippet.endswith("DEALINGS IN THE SOFTWARE")
