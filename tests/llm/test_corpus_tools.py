"""Each corpus tool against a brute-force statement of its result, on small and odd rows."""

import re
import time
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platebook.llm import (
    bins,
    contamination,
    language,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    sharding,
    tables,
    token_files,
    tokens,
)


def tokens_of(tokenizer_file, text):
    return [*Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids, 2]


def test_tokens_survive_the_round_trip(spark, make_docs, odd_rows, tokenizer_file, tmp_path):
    spaces = ["a  b", "a   b", " a\n\n b ", "x\n\n\ny", "tail  ", "tab\t c", "  no break", "<|endoftext|> 12,5 it's", "a<|endoftext|>b <|endoftext|>"]
    docs = make_docs([*odd_rows, *[(20 + i, text, None, None) for i, text in enumerate(spaces)]])
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, tokenizer_file, end_id=2)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    expected = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()))
    assert [r.ids for r in rows] == [tokens_of(tokenizer_file, text) for _, text in expected]
    assert [r.start for r in rows] == np.cumsum([0, *[len(r.ids) for r in rows]])[:-1].tolist()


def test_many_documents_are_read_back_in_small_batches(spark, tokenizer_file, tmp_path, monkeypatch):
    spark.range(3000).selectExpr("id AS doc_id", "repeat('a ', 1000) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(token_files, "ids_crc32", lambda ids: pd.Series([int(ids.map(len).sum())] * len(ids)))
    rows = token_files.document_tokens(spark, str(tmp_path), tokenizer_file).collect()
    assert len(rows) == 3000 and sum(row.n_tokens for row in rows) > 3_000_000
    assert max(row.ids_crc32 for row in rows) < 1_500_000


def test_ids_stay_right_when_an_encoder_forgets_words(words_of, tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 100)
    encoder = tokens.WordEncoder(tokens.read_definition(tokenizer_file))
    for batch in range(12):
        texts = [words_of(batch), "the same words  again", words_of(batch // 3), None, words_of(5)]
        found = [ids[a:b].tolist() for _, ends, ids in encoder.encode(pa.array(texts), 2) for a, b in pairwise(ends)]
        assert found == [tokens_of(tokenizer_file, text) for text in texts]
        assert len(encoder.known) < 100 + 3 * 60 + 5


@pytest.mark.parametrize("capacity", [5, 64])
def test_packing_places_every_token_once(make_docs, odd_rows, tokenizer_file, capacity):
    docs = make_docs([row for row in odd_rows if row[0] != 7])
    rows = packing.pack(docs, tokenizer_file, 2, capacity).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == row.length <= capacity and (row.piece == 0 or row.length == capacity)
        texts[row.doc_id].append((row.start, row.ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for row in docs.collect():
        assert sum((ids for _, ids in sorted(texts[row.doc_id])), []) == tokens_of(tokenizer_file, row.text)
    for places in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(places)]])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity


def test_bins_hold_all_pieces_and_reach_the_bound():
    rng = np.random.default_rng(3)
    for n in (0, 1, 40, 3000):
        counts = np.bincount(rng.integers(1, 101, n), minlength=101)
        fillings, used = bins.complete_bins(counts, 100), np.zeros(101, int)
        for filling in fillings:
            assert sum(filling.lengths) <= 100
            np.add.at(used, list(filling.lengths), filling.bins)
        assert (used == counts).all()
        assert sum(f.bins for f in fillings) <= 1.02 * bins.least_bins(counts, 100) + 1


def test_bins_are_filled_with_several_smaller_pieces():
    counts = np.zeros(21, int)
    counts[[4, 5, 6, 7, 11]] = 600, 600, 600, 1200, 600
    assert sum(f.bins for f in bins.complete_bins(counts, 20)) == 1200


def test_quality_counts_and_verdicts(make_docs, odd_rows, words_of):
    menu = "home about contact " * 30
    pages = [(100 + i, f"{menu}\n{words_of(i, 8)}", None, "menu site") for i in range(40)]
    rows = quality.judged(make_docs([*odd_rows, *pages])).collect()
    assert len(rows) == len(odd_rows) + len(pages)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.row.text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert (row.counts.n_words, row.counts.n_repeat_words) == (len(words), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    long_menu = "\n".join(words_of(900 + i, 20) for i in range(5))
    depleted = [(200 + i, f"{long_menu}\n{words_of(i, 8)}", None, "menu site") for i in range(40)]
    kept = quality.documents_of_quality(make_docs(depleted)).collect()
    assert len(kept) == 1, "one page keeps the site's repeated lines"


def test_boilerplate_lines_go_from_all_pages_but_one(make_docs, odd_rows, words_of):
    pages = [(100 + i, f"Cookie  notice\n{words_of(i)}\n\nend {i}", None, "shop") for i in range(30)]
    docs = make_docs([*odd_rows, *pages])
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    assert cleaned.columns == docs.columns
    texts = [r.text for r in cleaned.where("source = 'shop'").collect()]
    assert sum("Cookie" in text for text in texts) == 1
    assert sum(text.count("\n") for text in texts) == 30 * 2 + 1
    others = Counter((r.doc_id, r.text) for r in cleaned.where("source IS NULL OR source != 'shop'").collect())
    assert others == Counter((i, text) for i, text, _, _ in odd_rows)


def test_a_passage_of_many_documents_goes_however_large_the_site(make_docs, words_of):
    pages = [(i, f"{words_of(i)}\nCopied passage" if i < 25 else words_of(i), None, "large") for i in range(300)]
    texts = [r.text for r in quality.judged(make_docs(pages)).collect()]
    assert len(texts) == 300 and sum("Copied passage" in text for text in texts) == 1


def test_boilerplate_lines_of_small_sites_go_too(make_docs, words_of):
    pages = [(i, f"Menu\n{words_of(i)}" + "\nTwice" * (i < 2), None, "small") for i in range(8)]
    texts = [r.text for r in line_dedup.drop_boilerplate_lines(make_docs(pages)).collect()]
    assert sum("Menu" in text for text in texts) == 1 and sum("Twice" in text for text in texts) == 2


def test_shards_are_balanced_and_slots_have_no_gaps(make_docs, odd_rows, words_of):
    copies = [(1000 + i, words_of(5), None, None) for i in range(200)]
    texts = [(2000 + i, words_of(i, 30 + i % 50), None, None) for i in range(400)]
    rows = sharding.deal_to_shards(make_docs([*odd_rows[:4], *copies, *texts]), shards=4).collect()
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        assert row.size == len((row.row.text or "").encode()) + 8
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert len(rows) == 604 and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(row.size for row in rows)


def test_near_duplicates_are_the_components_of_similar_pairs(make_docs, odd_rows, words_of):
    base = words_of(70, 200).split()
    edited = [" ".join([*base[:i], "edit", *base[i + 1 :]]) for i in range(0, 200, 20)]
    rows = [*odd_rows, *[(300 + i, text, None, None) for i, text in enumerate([*edited, words_of(71, 200)])]]
    docs = make_docs(rows)
    found = near_duplicates.grouped(docs).collect()
    assert len(found) == len(rows)
    classes = {r.row.doc_id: r.class_id for r in found if r.row.doc_id != 7}
    assert {classes[300 + i] for i in range(10)} == {300} and classes[310] == 310
    assert classes[5] == classes[6] == 5 and classes[1] == classes[2] == 1
    left = near_duplicates.one_of_each_group(docs)
    assert left.columns == docs.columns and left.count() == len({(r.class_id, r.label) for r in found})


def test_texts_around_a_common_passage_are_grouped_as_by_brute_force(make_docs, words_of):
    passage, rng, texts = words_of(90, 150), np.random.default_rng(5), []
    for i in range(60):
        words = f"{passage} {words_of(1000 + i % 20, 60)}".split()
        for place in rng.integers(150, 210, i // 20 * 3):
            words[place] = f"edit{i}"
        texts.append(" ".join(words))
    sets = [set(zip(*(text.split()[j:] for j in range(5)), strict=False)) for text in texts]
    classes = list(range(60))
    for i in range(60):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    found = near_duplicates.grouped(make_docs([(i, text, None, None) for i, text in enumerate(texts)])).collect()
    assert {r.row.doc_id: r.class_id for r in found} == dict(enumerate(classes))
    assert 1 < len(set(classes)) < 60


def test_a_passage_repeated_in_one_text_does_not_hide_a_near_duplicate(make_docs, words_of):
    words, passage = words_of(95, 200).split(), words_of(96)
    edited = [f"edit{i}" if i % 40 == 20 else word for i, word in enumerate(words)]
    texts = [" ".join([*words, *[passage] * 100]), " ".join([*edited, passage])]
    a, b = (set(near_duplicates.word_windows(text)[0].tolist()) for text in texts)
    assert 0.8 < len(a & b) / len(a | b) < 0.82
    found = near_duplicates.grouped(make_docs([(i, text, None, None) for i, text in enumerate(texts)])).collect()
    assert [r.class_id for r in found] == [0, 0]


def test_registers_agree_as_often_as_the_sets_are_similar():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(201, 1201, dtype=np.uint64)
    same = [near_duplicates.registers(near_duplicates.mixed(x), np.ones(1000), 4096) for x in (a, b)]
    assert abs(np.mean(same[0] == same[1]) - 800 / 1200) < 0.03


def test_contamination_counts_words_in_shared_windows(spark, make_docs, odd_rows, words_of):
    passage = words_of(8000, 30)
    items = spark.createDataFrame(
        [(1, passage), (2, "only four words here"), (3, None), (4, "...")], "item_id long, text string"
    )
    inside = " ".join(passage.upper().split()[5:17])
    rows = [(400, f"start {inside}, end", None, None), (401, "Only, four words HERE!", None, None)]
    rows += [(402, " ".join(passage.split()[:9]), None, None)]
    docs = make_docs([*odd_rows, *rows])
    found = {r.row.doc_id: r for r in contamination.contaminated(docs, items).collect()}
    assert (found[400].n_words, found[400].n_hit, found[400].items) == (14, 12, ["1"])
    assert (found[401].n_hit, found[401].items) == (4, ["2"])
    assert sum(r.n_hit for r in found.values()) == 16
    left = contamination.without_contaminated(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.where("doc_id >= 400").collect()} == {401, 402}, "a short item drops nothing"


def test_license_notices(make_docs, odd_rows):
    notices = [(500, "Some prose.\nReleased under the  MIT license\nMore.", None, None), (501, "the MIT of it", None, None)]
    found = licenses.license_notices(make_docs([*odd_rows, *notices])).collect()
    assert [(r.doc_id, r.license, r.dice) for r in found] == [(500, "MIT", 1.0)]


def test_whole_licences_and_notices_within_other_text(make_docs, words_of):
    standard = dict(licenses.standard_templates())
    header = max((text for name, text in licenses.NOTICES if name == "Apache-2.0"), key=len).split(" ")
    comment = "\n".join("# " + " ".join(header[i : i + 9]) + "\n#" * (i == 27) for i in range(0, len(header), 9))
    texts = {
        "Apache-2.0": f"{comment}\n\nimport os\n{words_of(1)}",
        "MIT": "Copyright 2020 Example Authors. Released under the MIT License. All rights reserved.",
        **{name: f"{words_of(2)}\n\n{standard[name]}\n{words_of(3)}" for name in ("BSD-3-Clause", "ISC", "MPL-2.0")},
    }
    docs = make_docs([(i, text, None, None) for i, text in enumerate([*texts.values(), " ".join(standard["MIT"].split())])])
    found = {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()}
    assert found >= {*enumerate(texts), (5, "MIT")}
    assert found <= {*enumerate(texts), (5, "MIT"), (2, "BSD-2-Clause")}


def test_a_licence_after_a_quoted_opening_is_found(make_docs, words_of):
    licence = " ".join(dict(licenses.standard_templates())["MIT"].split())
    opening = " ".join(licence.split()[:12])
    texts = [f"{words_of(1)} {opening} {words_of(2)} {opening} {words_of(3)} {licence} {words_of(4)}", f"{words_of(5)} {opening}"]
    found = licenses.license_notices(make_docs([(i, text, None, None) for i, text in enumerate(texts)])).collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "MIT")]


def test_languages_of_held_out_texts(make_docs, odd_rows):
    common = {"en": "the of and to in that is was he for it with", "fr": "le de un et la en les des que dans pour qui"}
    rng = np.random.default_rng(0)
    texts = [(i, " ".join(rng.choice(common[lang].split(), 30)), lang, None) for i in range(60) for lang in common]
    model = language.train(make_docs(texts[:80]))
    found = language.identify(make_docs([*texts[80:], *odd_rows]), model).collect()
    assert all(r.lang_pred == r.row.lang for r in found[:40])
    assert {r.lang_pred for r in found if not any(map(str.isalpha, r.row.text or ""))} == {"und"}
    signs = language.identify(make_docs([(i, text, None, None) for i, text in enumerate(["½", "² 7", "Ⅷ", "_"])]), model)
    assert {r.lang_pred for r in signs.collect()} == {"und"}, "numbers are not letters"
    assert language.train(make_docs([])) is None
    assert language.identify(make_docs(texts[:1]), None).first().lang_pred == "und"


def test_ids_crc32_reads_ids_as_little_endian():
    assert token_files.ids_crc32(pd.Series([[1, 2]])).tolist() == [crc32(b"\1\0\0\0\2\0\0\0")]


def test_saved_tables_leave_no_shuffle_files(spark):
    def shuffles():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in re.findall(r"shuffle_\d+", disk.getAllFiles().mkString(" "))}

    before = shuffles()
    saved = tables.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffles() - before and saved.count() == 7
