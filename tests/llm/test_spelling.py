"""Spelling variants against all pairs of words compared in plain Python."""

from collections import Counter

import numpy as np

from platebook.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    counts = Counter()
    for base in ("lettre", "été", "street", "aaaaaa", "Ñandú", "straße", "wordwordword"):
        for _ in range(60):
            word = list(base)
            for _ in range(rng.integers(0, 3)):
                place, letter = rng.integers(0, len(word)), str(rng.choice(list("aeéßÿt")))
                word[place : place + rng.integers(0, 2)] = [letter] * rng.integers(0, 2)
            counts["".join(word)] += int(rng.integers(1, 9))
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    found = spelling.spelling_variants(spark.createDataFrame([*rows, (None,), ("",)], "word string")).collect()

    known = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    near = {word: sorted((-known[b], b) for b in known if one_edit_apart(word, b)) for word in known}
    form = {word: own[0][1] for word, own in near.items() if own and -own[0][0] >= 2 * known[word]}
    expected = []
    for word, n in known.items():
        root = word
        while root in form:
            root = form[root]
        expected.append((word, form.get(word), root, n, len(near[word]), known.get(form.get(word))))
    assert len(form) > 20
    assert sorted(found) == sorted(expected)


def test_words_of_odd_texts(make_docs, odd_rows):
    texts = ["Éa-b×c\tD'e", "12 _", "ŒUVRE"]
    docs = make_docs([*odd_rows[:4], *[(20 + i, text, None, None) for i, text in enumerate(texts)]])
    found = Counter((r.doc_id, r.word) for r in spelling.words_of(docs).select("doc_id", "word").collect())
    assert found == Counter([(4, "é"), (20, "Éa"), (20, "b×c"), (20, "d"), (20, "e"), (22, "uvre")])
    assert spelling.spelling_variants(spelling.words_of(docs)).collect() == []
