"""Each corpus operator against a brute-force version or a round trip, on rows
made up for the test: nulls, empty texts, repeats, ties and clashing columns."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagesift.llm import benchmark, licenses, lines, neighbours, packing, passages, pseudonyms, quality, simhash, toxicity
from pagesift.llm.tokens import Encoder

RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choice("abcdeilnorstué") for _ in range(RNG.randint(1, 9))) for _ in range(400)]
SCHEMA = "doc_id long, text string, cuts string, n long"


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) + RNG.choice(["", "", ",", ".\n"]) for _ in range(words))


def documents() -> list[tuple]:
    """Texts with shared passages, near copies, copies, a long text and odd rows."""
    texts = [prose(RNG.randint(0, 120)) for _ in range(60)]
    passage = prose(40)
    texts += [prose(15) + " " + passage + " " + prose(15) for _ in range(12)] + [texts[3]] * 5
    texts += [texts[7] + " " + w for w in VOCABULARY[:6]] + [None, "", "  \n\t ", prose(9000), "x" * 5000]
    return [(k, text, None, k % 3) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_passages(rows, window=13):
    first, out = {}, {}
    for doc_id, text, *_ in sorted(rows):
        words = (text or "").encode().split()
        kept = [True] * len(words)
        for k in range(len(words) - window + 1):
            if first.setdefault(tuple(words[k:k + window]), doc_id) < doc_id:
                kept[k:k + window] = [False] * window
        out[doc_id] = (len(words), kept.count(False), b" ".join(w for w, k in zip(words, kept) if k).decode())
    return out


@pytest.mark.parametrize("crowded", [1000, 2])
def test_repeated_passages(docs, rows, crowded, monkeypatch):
    monkeypatch.setattr(passages.repeats, "__defaults__", (13, crowded, 26, 20000))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in passages.without_repeats(docs).collect()}
    assert got == brute_passages(rows)


def test_passages_of_one_text_are_not_searched_to_their_end(monkeypatch):
    searched, extend = [], passages.FMIndex.extend
    monkeypatch.setattr(passages.FMIndex, "extend", lambda index, words, *ranges: searched.append(len(words)) or extend(index, words, *ranges))
    alone, shared = np.arange(500), np.arange(1000, 1020)
    words = np.concatenate([alone, shared, shared, [7]])
    held = passages.first_holders(words, np.array([500, 20, 21]), np.array([3, 9, 5]), 13)
    assert held.tolist() == [3] * 488 + [5] * 17
    assert max(searched) < 20


def test_simhash_groups(docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {k: k for k in prints}
    for _ in prints:  # the smallest id spreads over links
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == group


def test_tiles_link_what_all_pairs_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base[:150] ^ np.uint64(5), base[:50] ^ np.uint64(1 << 40 | 3 << 9)]))
    a, b = simhash.tile_links(prints, prints, 4, block=32)
    found, expected = np.arange(len(prints)), np.arange(len(prints))
    simhash.merge(found, np.searchsorted(prints, a), np.searchsorted(prints, b))
    simhash.merge(expected, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    assert (found == expected).all()


def test_repeated_lines(spark):
    block = "\n".join(f"line {k} of a passage with quite a few words in it" for k in range(6))
    rows = [(1, f"one\n{block}\nend", None, 1), (2, f"two\n\n{block}\nother end", None, 1), (3, "two", None, 1), (4, None, None, 1), (5, "", None, 1)]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("two\n\nother end", 6), 3: ("two", 0), 4: (None, 0), 5: ("", 0)}


def test_repeated_lines_between_any_neighbours(spark):
    def line(words):
        return " ".join(RNG.choice(VOCABULARY) + str(RNG.randrange(10 ** 6)) for _ in range(words))

    rows, expected = [], []
    for k in range(0, 80, 2):
        passage = [line(RNG.choice([1, 2, 10, 12])) for _ in range(RNG.randint(5, 9))] + [line(10), line(1)]
        around = [[line(RNG.randint(1, 12)) for _ in range(RNG.randint(0, 3))] for _ in range(4)]
        rows += [(k, "\n".join(around[0] + passage + around[1]), None, 1), (k + 1, "\n".join(around[2] + passage + around[3]), None, 1)]
        expected += [(k, rows[-2][1]), (k + 1, "\n".join(around[2] + around[3]))]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == expected


def test_single_repeated_lines(spark):
    rows = [(k, f"text {k} starts\nAll rights reserved.\n}}\ntext {k} ends", None, 1) for k in range(50)]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: rows[0][1]} | {k: f"text {k} starts\ntext {k} ends" for k in range(1, 50)}
    rows = [(k, f"text {k} starts\nAll rights reserved.\ntext {k} goes on\n}}\ntext {k} ends", None, 1) for k in range(50)]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: rows[0][1]} | {k: f"text {k} starts\ntext {k} goes on\n}}\ntext {k} ends" for k in range(1, 50)}


def test_runs_that_overlap_themselves_stay(spark):
    texts = ["def f() {\n" + "}\n" * 9 + "end of it", "la la la\n" + "a b\n" * 3 + "last line here", "1 2\n2 1\n1 2\n2 1\n1 2"]
    rows = [(k, text, None, 1) for k, text in enumerate(texts)]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "1 2\n2 1"}


def test_edit_distance_and_leaks(spark):
    def distance(item, text):
        row = [0] * (len(text) + 1)
        for k, a in enumerate(item, 1):
            new = [k]
            for j, b in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    for _ in range(300):
        item, text = ([RNG.randint(1, 4) for _ in range(RNG.randint(1, n))] for n in (70, 90))
        bits = {w: sum(1 << k for k, x in enumerate(item) if x == w) for w in item}
        assert benchmark.best_match(benchmark.Item(0, len(item), 0, bits), text)[0] == distance(item, text)
    item = VOCABULARY[50:80]
    edited = [*item[:10], "new", *item[10:14], *item[16:]]  # one word more and two fewer
    loud = "".join(c.upper() if c.isascii() else c for c in " ".join(edited))
    docs = spark.createDataFrame([(1, prose(50) + " " + loud + "! " + prose(9), None, 1), (2, prose(80), None, 1), (3, None, None, 1)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "one two")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["distance"]) for r in benchmark.leaks(docs, items).collect()] == [(1, 7, 3)]
    assert sorted(r["doc_id"] for r in benchmark.without_leaks(docs, items).collect()) == [2, 3]


def test_pseudonyms_turn_back(spark):
    # Invented personal data.
    text = ("ann.5@mail.example.com 10.20.30.40 4111 1111 1111 1111 and 4111111111111112, +1 (212) 555-0199, "
            "2024-02-29 or 31.12.1999, 30/02/2020.")
    docs = spark.createDataFrame([(1, text, None, 1), (2, "again 10.20.30.40.", None, 1), (3, None, None, 1), (4, "", None, 1)], SCHEMA)
    new = pseudonyms.pseudonymized(docs, "key")
    got = {r["doc_id"]: r["text"] for r in new.collect()}
    for value in ("ann.5@", "10.20.30.40", "4111 1111", "555-0199", "2024-02-29", "31.12.1999"):
        assert value not in got[1]
    assert "4111111111111112" in got[1] and "30/02/2020" in got[1]  # neither number nor date is valid
    assert got[2][6:-1] in got[1] and got[3] is None and got[4] == ""
    assert {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymized(new.drop("replaced"), "key", back=True).collect()} == \
        {r["doc_id"]: r["text"] for r in docs.collect()}


def test_cards_beside_other_numbers(spark):
    # Invented numbers with the well-known test cards.
    cards = ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"]
    around = ["{} 123", "{} 12/27", "order 12 {}", "12/27 {} 123 9", "{} 2024-02-29", "{} 12/31/1985", "{} 10.20.30.40", "+1 212 555 0199 {}", "7 {} {}"]
    rows = [(k, form.replace("{}", card), None, 1) for k, (form, card) in enumerate((f, c) for f in around for c in cards)]
    rows += [(100 + k, f"born 12/{13 + k}/1985, 4111111111111112 12", None, 1) for k in range(19)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for key in ("key", "other"):
        new = pseudonyms.pseudonymized(docs, key).drop("replaced").localCheckpoint()
        for r in new.collect():
            assert not any(value in r["text"] for value in [*cards, "2024-02-29", f"12/{r['doc_id'] - 87}/1985", "12/31/1985", "10.20.30.40", "555 0199"]), r["text"]
            assert r["doc_id"] < 100 or r["text"].endswith("4111111111111112 12")
        assert sorted(pseudonyms.pseudonymized(new, key, back=True).drop("replaced").collect()) == sorted(docs.collect())


def test_numbers_behind_a_dot_or_underscore(spark):
    # Invented numbers with the well-known test card.
    values = ["4111111111111111", "123-45-6789", "+1 212 555 0199", "10.20.30.40", "31.12.1999"]
    rows = [(k, before + value + after, None, 1) for k, (before, value, after) in enumerate(
        (b, v, a) for b in ("card no.", "id_", "tel.", "x -", "a.b@example.com ") for v in values for a in ("", ".", "_x"))]
    docs = spark.createDataFrame(rows, SCHEMA)
    new = pseudonyms.pseudonymized(docs, "key").drop("replaced")
    texts = {r["doc_id"]: r["text"] for r in new.collect()}
    assert not [row for row in rows if any(v in texts[row[0]] for v in values)]
    assert sorted(pseudonyms.pseudonymized(new, "key", back=True).drop("replaced").collect()) == sorted(docs.collect())


def test_tokens_equal_the_tokenizer(tokenizer):
    texts = ["".join(RNG.choice(" \n\t  .,'sétll12éñЖ😀!中A\r ") for _ in range(RNG.randint(0, 50))) for _ in range(3000)]
    texts += [None, "<|endoftext|> it's", "end <|endoftext|> next", "a  <|endoftext|>\n\nb<|endoftext|>", "<|endof", "text|>", "<|endoftext|><|endoftext|>"]
    with open(tokenizer, encoding="utf-8") as file:
        ids, at = Encoder(file.read()).encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_file(tokenizer)
    expected = [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == expected


def test_packing(docs, rows, tokenizer):
    got = packing.packed_texts(docs, tokenizer).toPandas().sort_values(["sequence_id", "offset"])
    assert (got.groupby("sequence_id")["length"].cumsum() - got["length"] == got["offset"]).all()
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 2048) + 1
    plain = Tokenizer.from_file(tokenizer)
    by_sequence = {r["sequence_id"]: r["ids"] for r in packing.sequences(docs, tokenizer).collect()}
    assert max(map(len, by_sequence.values())) <= 2048
    for doc_id, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = got[got["doc_id"] == doc_id].sort_values("piece")
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[1:] == 2048).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4"))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[10:40] = vectors[10]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 10).toPandas()
    u, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query, near in got.sort_values("rank").groupby("query_id"):
        cosine = u @ u[query]
        cosine[query] = -9
        hits += len(set(np.argsort(-cosine)[:5]) & set(near["vec_id"])) if query != 10 else 5 * (near["vec_id"].tolist() == [11, 12, 13, 14, 15])
        assert np.allclose(cosine[near["vec_id"]], near["score"])
    assert got["query_id"].nunique() == 60 and hits >= 0.9 * 300
    split = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 10, part_rows=500, part_queries=7)
    assert sorted(map(tuple, split.collect())) == sorted(got.itertuples(index=False, name=None))


def test_licenses(spark):
    bsd = next(text for _, text in licenses.NOTICES if text.startswith("Redistribution"))
    rows = [(1, prose(30) + " Released under the MIT license! " + prose(30), None, 1), (2, "Licensed under CC BY-NC 4.0.", None, 1),
            (3, prose(99), None, 1), (4, None, None, 1), (5, bsd.replace("without", "with no"), None, 1)]
    got = licenses.licensed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(1, "MIT"), (2, "CC-BY-NC-4.0")}


def test_each_notice_names_its_license_only(spark):
    rows = [(k, f"{prose(40)} {text} {prose(40)}", None, 1) for k, (_, text) in enumerate(licenses.NOTICES)]
    got = licenses.licensed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(k, name) for k, (name, _) in enumerate(licenses.NOTICES)}
    assert len(got) == len(rows) and all(r["contained"] == 1 and r["first_word"] == 40 for r in got)


def test_license_lines(spark):
    lines_ = ["SPDX-License-Identifier: MIT", "// SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception OR GPL-2.0-only) */", "SPDX-License-Identifier:",
              "Released under the MIT License.\nSPDX-License-Identifier: MIT."]
    rows = [(k, "a b c\n" + line, None, 1) for k, line in enumerate(lines_)]
    got = [(r["doc_id"], r["license"], r["first_word"]) for r in licenses.licensed(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got) == [(0, "MIT", 3), (1, "Apache-2.0", 3), (1, "GPL-2.0-only", 3), (3, "MIT", 3)]


def labelled(spark):
    """Texts of which every fourth is marked by words with one stem."""
    rows, labels = [], []
    for k in range(800):
        words = prose(60).split(" ")
        if k % 4 == 0:
            for _ in range(3):
                words[RNG.randrange(60)] = "grumbl" + RNG.choice(VOCABULARY)
        rows.append((k, " ".join(words), None, 1))
        labels.append((k, int(k % 4 != 0), int(k % 4 == 0)))
    return (spark.createDataFrame([*rows, (800, None, None, 1), (801, "", None, 1)], SCHEMA),
            spark.createDataFrame([*labels, (900, None, None)], "doc_id long, quality int, toxic int"))


def test_toxicity_of_held_out_texts(spark):
    docs, labels = labelled(spark)
    got = toxicity.toxicity(docs, labels).collect()
    for r in got:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
    judged = [r["predicted"] == (r["doc_id"] % 4 == 0) for r in got if r["held_out"] and r["doc_id"] < 800]
    assert len(got) == 802 and np.mean(judged) > 0.95


def test_quality_selection(spark):
    docs, labels = labelled(spark)
    got = [r["doc_id"] for r in quality.select_quality(docs, labels).collect()]
    assert len(got) == len(set(got)) == round(0.75 * 802)
    assert np.mean([k % 4 != 0 for k in got]) > 0.9


def test_empty_tables(spark, tokenizer):
    none = empty(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (lines.drop_repeated_lines(none), passages.without_repeats(none), pseudonyms.pseudonymized(none, "k"),
                   simhash.near_duplicates(none), benchmark.leaks(none, items), benchmark.without_leaks(none, items), licenses.licensed(none),
                   packing.packed_texts(none, tokenizer), toxicity.toxicity(none, labels), quality.select_quality(none, labels),
                   neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.collect() == []
