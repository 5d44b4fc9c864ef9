"""Spelling variants: words one edit apart, found by permuterm rotations.

A word with a terminator after its last letter can be read in a circle from any letter on. Read
from the letter after an edit, two words that differ only there agree up to their last letter. So
each word is written once for every place an edit can have, with that letter left out; sorted by
these keys, all words that can be turned into each other by one edit at one place stand together.
A group has at most one word for each letter that can stand at the place, and one without any.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcards.sources.workspace import reliable_checkpoint

LETTERS = "[A-Za-zÀ-ÿ]"
END = "\x00"  # the terminator; no word may hold it
PLAIN = 64  # longest word that is written out at each rotation; longer ones go by a hash
PRIME, BASE = 2**127 - 1, 0x5851F42D4C957F2D14057B7EF767814F
ROWS = 50_000  # rotations that a task passes on at once


def word_counts(docs: DataFrame, letters: str = LETTERS, length: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: runs of ``letters`` in ``text``, with A-Z lower-cased, and how often they occur.

    Only words of at least ``length`` characters and ``least`` occurrences are returned. Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{letters}{{{length},}}"), 0)
    words = docs.select(F.explode(runs).alias("word")).groupBy("word").count()
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(lower.alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= least)


def name(word: str, plain: int) -> str:
    """The word itself, or a digest of a long one, so that its rotations take little room."""
    return word if len(word) <= plain else END + sha256(word.encode()).hexdigest()


def rotations(word: str, plain: int) -> Iterator[tuple[str, bool, bool]]:
    """Keys of a word for edits at each place: ``key, gap, first``.

    With ``gap``, a letter may be inserted at the place. Otherwise the key leaves out the letter
    there; ``first`` marks one of several equal letters in a row, as leaving out any gives one word.
    """
    size = len(word)
    if size < plain:
        for i in range(size + 1):
            yield word[i:] + END + word[:i], True, True
        for i in range(size):
            yield word[i + 1 :] + END + word[:i], False, not i or word[i - 1] != word[i]
        return
    # Hashes of all beginnings give the hash of every rotation without writing it out.
    start, power = [0], [1]
    for c in word:
        start.append((start[-1] * BASE + ord(c) + 1) % PRIME)
        power.append(power[-1] * BASE % PRIME)

    def key(a: int, b: int) -> str:
        """Of the letters from ``b`` on, the terminator and the letters before ``a``."""
        rest = (start[size] - start[b] * power[size - b]) % PRIME
        return f"{END}{size - b + a}:{((rest * BASE + 1) * power[a] + start[a]) % PRIME:x}"

    for i in range(size + 1):
        yield key(i, i), True, True
    for i in range(size):
        # a word of plain - 1 letters has its keys written out
        yield word[i + 1 :] + END + word[:i] if size == plain else key(i, i + 1), False, not i or word[i - 1] != word[i]


def near_words(words: DataFrame, plain: int = PLAIN) -> DataFrame:
    """``name, near``: all pairs of different words that one inserted, deleted or replaced character turns into each other.

    ``words`` needs distinct non-null strings in ``word``. Each pair is returned in both directions, by the names that ``name`` gives.
    """

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: tuple[list, ...] = ([], [], [], [])
        for word in (w for batch in batches for w in batch["word"].to_pylist()):
            named = name(word, plain)
            for row in rotations(word, plain):
                for column, value in zip(columns, (named, *row)):
                    column.append(value)
                if len(columns[0]) >= ROWS:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)
                    columns = ([], [], [], [])
        if columns[0]:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    names = ["name", "key", "gap", "first"]
    rows = words.select("word").mapInArrow(rotate, "name string, key string, gap boolean, first boolean")
    groups = rows.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("name", "gap", "first"))).alias("group")).where(F.size("group") > 1)
    pairs = groups.select("group", F.explode("group").alias("one"))
    one = F.col("one")
    # two replaced letters, or a letter against none
    others = F.filter("group", lambda o: (o["name"] != one["name"]) & F.when(o["gap"] | one["gap"], o["first"] & one["first"]).otherwise(True))
    return pairs.select(one["name"].alias("name"), F.explode(F.transform(others, lambda o: o["name"])).alias("near"))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that each chain of ``word, form`` leads to.

    Every round doubles the steps taken. Chains must end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = reliable_checkpoint(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 5, plain: int = PLAIN) -> DataFrame:
    """Group words by likely spelling: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct non-null strings ``word`` and their counts ``n``. A word's ``form`` is its most frequent
    near word (the smallest in code-point order on ties) if that is at least ``times`` (2 or more) as frequent,
    else null. ``root`` is where the forms lead to, the word itself if it has none. ``n_near``
    counts near words. Words of more than ``plain`` letters are compared by hashes. An empty table gives an empty one.
    """
    words = reliable_checkpoint(words.select("word", F.col("n").cast("long").alias("n")))
    named = words.withColumn("name", F.when(F.length("word") <= plain, F.col("word")).otherwise(F.concat(F.lit(END), F.sha2("word", 256))))
    near = near_words(words, plain).join(named.select(F.col("name").alias("near"), F.struct((-F.col("n")).alias("less"), "word").alias("best")), "near")
    near = near.groupBy("name").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    close = F.col("best.less") <= -times * F.col("n")
    found = reliable_checkpoint(named.join(near, "name", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(close, F.col("best.word")).alias("form"), F.when(close, -F.col("best.less")).alias("form_n"),
    ))
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
