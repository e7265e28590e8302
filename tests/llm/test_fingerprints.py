"""Fingerprints add up, ignore order and tell how much two texts share."""

from collections import Counter

from pyspark.sql import functions as F

from platebook.llm import fingerprints


def lines_of(text):
    return Counter(line for line in (text or "").split("\n") if line.strip(" "))


def test_equal_multisets_of_paragraphs_have_equal_fingerprints(make_docs, odd_rows):
    texts = ["a\nb\nb", "b\na\n\nb", "a\nb", "b\na", "a\na\nb", "a b", "x" * 300_000, "line\n" * 5000, "line\n" * 5001]
    docs = make_docs([*odd_rows, *[(20 + i, text, None, None) for i, text in enumerate(texts)]])
    found = docs.select("text", fingerprints.as_text(fingerprints.fingerprint(F.col("text"))).alias("print")).collect()
    assert {len(r.print) for r in found} == {81 * 15}
    for a in found:
        for b in found:
            assert (a.print == b.print) == (lines_of(a.text) == lines_of(b.text))


def test_paragraphs_can_be_added_and_removed(make_docs, words_of):
    a, b = ("\n".join(words_of(seed + i, 8) for i in range(30)) for seed in (0, 100))
    both, first, second = (fingerprints.fingerprint(F.lit(text)) for text in (f"{b}\n{a}", a, b))
    row = make_docs([(1, "", None, None)]).select(
        fingerprints.added(first, second) == both, fingerprints.removed(both, second) == first
    )
    assert row.first() == (True, True)


def test_likeness_estimates_the_common_share(spark, words_of):
    rows = []
    for case in range(60):
        own = [words_of(1000 * case + i, 6) for i in range(40)]
        common = case % 4 * 10
        rows.append(("\n".join(own), "\n".join([*own[:common], *[f"other {case} {i}" for i in range(common, 40)]]), common / 40))
    table = spark.createDataFrame([*rows, ("", None, 1.0), ("a", "", 0.0), ("a", "a", 1.0)], "a string, b string, share double")
    prints = table.select("share", *[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    found = prints.select("share", fingerprints.likeness(F.col("a"), F.col("b")).alias("likeness")).collect()
    assert all(0 <= r.likeness <= 1 and abs(r.likeness - r.share) < 0.35 for r in found)
    assert sum(abs(r.likeness - r.share) for r in found) / len(found) < 0.08
    assert [r.likeness for r in found[-3:]] == [1, 0, 1]
