"""Grouping the spelling variants of a corpus's words.

Letters are hashed to a few symbols, which turns a word into a reduced word.
Two words one edit apart have reduced words at most one edit apart, and over
so few symbols all of a word's possible neighbours can be listed: about seven
for each letter, where the full alphabet would need over a hundred. They are joined with the
reduced words of the vocabulary, and the pairs found are verified on the words
themselves. So no pair of words is missed, and no word meets the whole
vocabulary.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.llm import tables

LETTERS = string.ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "abcd"
WORD = r"[A-Za-zÀ-ÿ]+"


def runs_of_letters(text: Column) -> Column:
    """The text's words in order, A to Z in lower case; a null text has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def reduced(word: Column) -> Column:
    """The word with a symbol in place of each letter; accented letters get those of their neighbours in the alphabet."""
    symbols = "".join(SYMBOLS[(ord(letter) * 0x9E37 >> 7) % len(SYMBOLS)] for letter in LETTERS)
    return F.translate(word, LETTERS, symbols)


def neighbourhood(word: Column) -> Column:
    """Keys of every word over SYMBOLS that is at most one insertion, deletion or replacement away."""

    def edits(i: Column) -> Column:
        head, tail, rest = F.substring(word, F.lit(1), i), F.substr(word, i + 1), F.substr(word, i + 2)
        changed = [F.concat(head, F.lit(symbol), end) for symbol in SYMBOLS for end in (rest, tail)]
        return F.array(F.concat(head, rest), *changed)

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.length(word)), edits))
    return F.array_distinct(F.transform(every, lambda edited: F.xxhash64(edited)))


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` by ``word``: one row for each word of each text, repeats included."""
    others = [c for c in docs.columns if c not in (text, "word")]
    # For an inner explode, Spark would find all words a second time, to filter on their number.
    return docs.select(*others, F.explode_outer(runs_of_letters(F.col(text))).alias("word")).where("word IS NOT NULL")


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word, n: those of at least ``min_length`` letters that occur at least ``min_count`` times."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near, near_n: all pairs of different (word, n) that are one edit apart, in both directions."""
    keyed = words.select("word", "n", reduced(F.col("word")).alias("reduced"))
    others = keyed.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("reduced").alias("key")
    )
    return (
        keyed.select("word", "n", F.explode_outer(neighbourhood(F.col("reduced"))).alias("key"))
        .join(others, "key")
        .where(F.levenshtein("word", "near", 1) == 1)
        .drop("key")
    )


def roots(forms: DataFrame) -> DataFrame:
    """word, root: where each word of (word, form) ends when forms are followed.

    Each round doubles the distance. Chains are short, as counts at least double along them.
    """
    ahead = tables.saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("last"))
        moved = tables.saved(ahead.join(further, "root", "left"), "forms").select("word", "root", "last")
        ahead = moved.select("word", F.coalesce("last", "root").alias("root"))
        if moved.where("last IS NOT NULL").isEmpty():
            return ahead


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """word, form, root, n, n_near, form_n: every word with the more usual spelling it belongs to.

    ``words`` has one row for each occurrence, as words_of() gives them; null is no word.
    ``form`` is the most frequent word one edit away (of equally frequent ones
    the first in code-point order), if it occurs at least ``dominance`` times as
    often as the word; else it is null. ``root`` is reached by following forms,
    and groups the variants. ``n_near`` counts the words one edit away.
    """
    words = tables.saved(vocabulary(words, min_length, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= dominance * F.col("n")
    judged = tables.saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "usual-forms",
    )
    return judged.join(roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
