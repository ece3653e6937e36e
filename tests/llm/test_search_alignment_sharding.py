"""Search, token alignment and sharding against plain versions, on rows made up for
the test: nulls, empty and long texts, repeats, ties and clashing columns."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagesift.llm import alignment, search, sharding
from pagesift.llm.tokens import BYTES

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdeilnorstuéñ") for _ in range(RNG.randint(1, 7))) for _ in range(150)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(WORDS[:RNG.choice([10, 150])]) + RNG.choice(["", "", ",", ".\n", "X"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(RNG.randint(0, 90)) for _ in range(150)]
    texts += [texts[3]] * 60 + [None, "", " \n", prose(6000), "x" * 4000, "a <|endoftext|> b </s>", "tab\there ▁ \x00 ﬁ ﻿"]
    return [(k, text, k % 3, -1) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, slot int, rank int").repartition(3)


def terms(text):
    found = re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in found]


def plain_ranking(rows, items, k):
    texts = {r[0]: Counter(terms(r[1])) for r in rows}
    length = {doc: sum(c.values()) for doc, c in texts.items()}
    n, total = sum(x > 0 for x in length.values()), sum(length.values())
    holders = Counter(w for c in texts.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in texts.items():
            norm = 50 + 50 * length[doc] * n // total if total else 50
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 20 * norm))
                        for w in set(terms(text)) if w in c)
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k, most_postings", [(50, 500_000), (7, 300)])
def test_ranked_search(spark, docs, rows, k, most_postings):
    items = [(k, prose(RNG.randint(1, 40))) for k in range(25)] + [(30, None), (31, ""), (32, rows[3][1]), (33, "not there")]
    found = search.ranked(docs, spark.createDataFrame([*items, (None, "a")], "item_id long, text string"), k, 10, most_postings)
    assert sorted(map(tuple, found.collect())) == plain_ranking(rows, items, k)


def plain_alignment(rows, folder):
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    names = {k: name for name, k in a_side.get_vocab().items()}
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(k):
        name = b_side.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    links, out = {}, {}
    for doc, text, *_ in rows:
        a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        spans = []
        for ids, token in ((a, lambda k: bytes(BYTES[c] for c in names[k])), (b, piece)):
            parts = [token(k) for k in ids]
            ends = np.cumsum([0, *map(len, parts)]).tolist()
            spans.append((b"".join(parts), list(zip(ids, ends, ends[1:]))))
        if not text or any(joined != (" " + text).encode() for joined, _ in spans):
            links[doc], out[doc] = [], (0, 0, 0, 0, "")
            continue
        (_, a), (_, b) = spans
        found, at = [], 0
        for x, low, high in a:
            while b[at][2] <= low:
                at += 1
            k = at
            while k < len(b) and b[k][1] < high:
                found.append((x, b[k][0]))
                k += 1
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((a, b)):
            group = 0
            for x, _, end in tokens:
                while cuts[group] < end:
                    group += 1
                groups[group][side].append(str(x))
        written = ";".join("|".join(map(",".join, g)) for g in groups)
        links[doc], out[doc] = found, (len(a), len(b), len(cuts), len(found), hashlib.sha256(written.encode()).hexdigest())
    counts, best = Counter(x for found in links.values() for x in found), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted((doc, *r[:4], sum(counts[x] == best[x[1]] for x in links[doc]), sum(counts[x] for x in links[doc]), r[4]) for doc, r in out.items())


@pytest.mark.parametrize("most_pairs", [16_000_000, 400])
def test_token_alignment(docs, rows, most_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = alignment.aligned(docs, *files, most_pairs=most_pairs)
    assert sorted(map(tuple, got.collect())) == plain_alignment(rows, folder)
    twice = alignment.aligned(docs.where("doc_id = 5").unionByName(docs.where("doc_id = 5")), *files, most_pairs=most_pairs).collect()
    assert len(twice) == 2 and twice[0] == twice[1]


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(5).integers(0, 2 ** 45, 60_000))
    pairs = alignment.PerfectHash(*alignment.region_hash(keys), 1)
    assert sorted(pairs.slots(keys)) == list(range(len(keys)))
    assert (pairs.slots(keys + 2 ** 46) == -1).all()


@pytest.mark.parametrize("block_rows", [50_000, 10])
def test_uniform_shards(docs, rows, block_rows):
    got = sharding.uniform_shards(docs, 7, block_rows=block_rows)
    assert got.columns == ["doc_id", "text", "rank", "shard", "slot"]
    got = got.collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == sorted((r[0], r[1]) for r in rows)
    size = Counter(r["shard"] for r in got)
    assert sorted(size) == list(range(7)) and max(size.values()) - min(size.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in size.items() for k in range(n)}


def test_shards_are_uniform(spark, scratch):
    """Over many seeds, each row meets each slot equally often."""
    spark.range(12).repartition(3).write.parquet(f"{scratch}/rows")
    table, runs = spark.read.parquet(f"{scratch}/rows"), 40
    seen = np.zeros((12, 12))
    for seed in range(runs):
        for r in sharding.uniform_shards(table, 3, seed, as_stored=True, block_rows=2).collect():
            seen[r["id"], r["shard"] * 4 + r["slot"]] += 1
    assert ((seen - runs / 12) ** 2 / (runs / 12)).sum() < 190  # chi-squared with 121 degrees of freedom
    with pytest.raises(ValueError):
        sharding.uniform_shards(table.where("id % 2 = 0"), 3, as_stored=True)


def test_large_draws():
    """The draws for large totals follow the same law as numpy's."""
    rng = np.random.default_rng(1)
    own = np.bincount([sharding.large_draw(rng, 30, 70, 20) for _ in range(20_000)], minlength=21)
    numpy = np.bincount(rng.hypergeometric(30, 70, 20, 20_000), minlength=21)
    assert ((own - numpy) ** 2 / np.maximum(1, own + numpy)).sum() < 45
    big = [sharding.large_draw(rng, 10 ** 8, 10 ** 10, 10 ** 9) for _ in range(300)]
    assert abs(np.mean(big) - 10 ** 9 / 101) < 1000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert search.ranked(none, items).collect() == [] == search.ranked(none, items.limit(0)).collect()
    assert alignment.aligned(none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect() == []
    assert sharding.uniform_shards(none, 5).where(F.lit(True)).collect() == []
