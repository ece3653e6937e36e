"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens of both kinds are linked where their bytes overlap, and each pair of ids is
counted over the whole corpus.  A minimal perfect hash gives every distinct pair a slot
of its own, so the counts are dense vectors: tasks add up their own, and the vectors are
summed in two steps.  A second pass aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .tokens import encoder, piece_encoder
from .words import U64, mix, slices, text_bytes

PARTS = 1 << 14  # pairs are dealt into regions by so many parts of the hash range
BUCKETS = 1 << 15  # buckets of a region; each has a seed that puts its few pairs in order
PIECE = 1 << 10  # counts in a piece of a dense vector
TEXT_BYTES = 1 << 20  # of text that are aligned together
NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@dataclass
class Aligned:
    """The tokens of a batch: ids of both kinds, the group each one is in, the links
    between them as places in the two, and the rows' ranges in each of these."""

    a: np.ndarray
    b: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    rows: dict[str, np.ndarray]

    def pairs(self) -> np.ndarray:
        return self.a[self.link_a].astype(np.int64) << 32 | self.b[self.link_b]

    def digests(self) -> list[str]:
        """SHA-256 of each row's groups, written as a1,a2|b1;a3|b2,b3."""
        ids = np.concatenate([self.a, self.b])
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        group = np.concatenate([self.a_groups, self.b_groups]) * 2 + side
        order = np.argsort(group, kind="stable")
        group, ids = group[order], ids[order]
        last = np.append(group[1:] != group[:-1], True)
        text = np.char.add(np.arange(int(ids.max(initial=0)) + 1).astype("S10")[:, None], np.array([b",", b"|", b";"])).astype(object).ravel()
        written = text[ids * 3 + last * (1 + group % 2)].tolist()
        at = (self.rows["a"] + self.rows["b"]).tolist()
        return [hashlib.sha256(b"".join(written[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


class Aligner:
    """Both tokenizers of a worker process, from the text and the bytes of their files."""

    def __init__(self, definition: str, model: bytes):
        self.encoders = encoder(definition, True), piece_encoder(model)
        self.tokens = [np.array(e.token_bytes(), object) for e in self.encoders]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.tokens]

    def align(self, texts: pa.Array) -> Aligned:
        blank, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.fill_null(texts.cast(pa.large_string()), nothing)
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(blank, texts, nothing))
        data, at = text_bytes(texts)
        raw, good, found = data.tobytes(), np.diff(at) > 0, []
        for one, tokens in zip(self.encoders, self.tokens):
            ids, rows = one.encode(texts)
            pieces = tokens[ids].tolist()
            for k in np.flatnonzero(good).tolist():
                good[k] = b"".join(pieces[rows[k]:rows[k + 1]]) == raw[at[k]:at[k + 1]]
            found.append((ids, np.diff(rows)))
        bytes_at = np.concatenate([[0], np.cumsum(np.diff(at) * good)])
        (a, b), rows = [ids[np.repeat(good, n)] for ids, n in found], {}
        a_size = self.sizes[0][a]
        a_ends, b_ends = np.cumsum(a_size), np.cumsum(self.sizes[1][b])
        # For each byte, how many tokens and common cuts end there or before.
        to_a, to_b, to_cut = (np.zeros(bytes_at[-1] + 1, np.int32) for _ in range(3))
        to_a[a_ends] = to_b[b_ends] = 1
        np.cumsum(to_a & to_b, out=to_cut)
        np.cumsum(to_a, out=to_a)
        np.cumsum(to_b, out=to_b)
        first = to_b[a_ends - a_size].astype(np.int64)
        links = to_b[a_ends - 1] - first + 1
        before = np.concatenate([[0], np.cumsum(links)])
        link_a = np.repeat(np.arange(len(a)), links)
        link_b = np.arange(before[-1]) + np.repeat(first - before[:-1], links)
        groups = to_cut[a_ends - 1], to_cut[b_ends - 1]
        for name, count in (("a", to_a), ("b", to_b), ("groups", to_cut)):
            rows[name] = count[bytes_at].astype(np.int64)
        rows["links"] = before[rows["a"]]
        return Aligned(a, b, *groups, link_a, link_b, rows)


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, np.concatenate(counts))
    return keys, total


def pair_counts(docs: DataFrame, definition: str, model: bytes, most_kept: int = 2_000_000) -> DataFrame:
    """part, pair and n: how many links each task found for each pair of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, keys, counts = Aligner(definition, model), [], []

        def out() -> pa.RecordBatch:
            pairs, n = summed(keys, counts)
            part = (mix(pairs.astype(U64)) >> U64(50)).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(part), pa.array(pairs), pa.array(n)], ["part", "pair", "n"])

        for batch in slices(batches, "text", TEXT_BYTES):
            pairs, n = np.unique(aligner.align(batch.column(0)).pairs(), return_counts=True)
            keys.append(pairs)
            counts.append(n)
            if sum(map(len, keys)) > most_kept:
                keys, counts = ([x] for x in summed(keys, counts))
                if len(keys[0]) > most_kept // 2:
                    yield out()
                    keys, counts = [], []
        if keys:
            yield out()

    return docs.select("text").mapInArrow(run, "part int, pair long, n long")


class PerfectHash:
    """A slot of its own for each key of a fixed set, without gaps.

    The top bits of a key's hash choose a region and its lowest bits a bucket there;
    ``sizes`` and ``seeds`` hold the buckets region by region, from ``first_region`` on.
    A bucket's seed puts its few keys in an order without clashes.  ``keys`` stand at their slots,
    so keys outside the set are told apart."""

    def __init__(self, sizes: np.ndarray, seeds: np.ndarray, keys: np.ndarray, regions: int, first_region: int = 0):
        self.sizes, self.seeds, self.keys = sizes, seeds, keys
        self.starts = np.cumsum(sizes, dtype=np.int64) - sizes
        self.regions, self.first_region = regions, first_region

    @staticmethod
    def place(hashes: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (mix(hashes + seeds.astype(U64) * U64(0x9E3779B97F4A7C15)) % np.maximum(sizes, 1).astype(U64)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for keys outside the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        hashes = mix(keys.astype(U64))
        region = (hashes >> U64(50)).astype(np.int64) * self.regions // PARTS - self.first_region
        bucket = region * BUCKETS + (hashes & U64(BUCKETS - 1)).astype(np.int64)
        here = (bucket >= 0) & (bucket < len(self.sizes))
        bucket = np.where(here, bucket, 0)
        slot = np.minimum(self.starts[bucket] + self.place(hashes, self.seeds[bucket], self.sizes[bucket]), len(self.keys) - 1)
        return np.where(here & (self.keys[slot] == keys), slot, -1)


def region_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes, seeds and ordered keys of one region: each bucket tries seeds until its keys part."""
    hashes = mix(keys.astype(U64))
    bucket = (hashes & U64(BUCKETS - 1)).astype(np.int64)
    sizes, seeds = np.bincount(bucket, minlength=BUCKETS), np.zeros(BUCKETS, np.uint32)
    left, seed = np.arange(len(keys)), 0
    while len(left):
        places = PerfectHash.place(hashes[left], np.full(len(left), seed), sizes[bucket[left]])
        taken, n = np.unique(bucket[left] << 16 | places, return_counts=True)
        clash = np.isin(bucket[left], taken[n > 1] >> 16)
        seeds[bucket[left][~clash]] = seed
        left, seed = left[clash], seed + 1
    ordered = np.empty_like(keys)
    ordered[(np.cumsum(sizes) - sizes)[bucket] + PerfectHash.place(hashes, seeds[bucket], sizes[bucket])] = keys
    return sizes.astype(np.uint16), seeds, ordered


def perfect_hashes(local: DataFrame, most_pairs: int) -> list[PerfectHash]:
    """Hashes of all distinct pairs, built region by region on the cluster; each takes
    in about ``most_pairs`` of them."""
    distinct = stored(local.select("part", "pair").distinct(), "pairs")
    pairs = distinct.count()
    regions = min(PARTS, 1 + max(pairs // (2 * BUCKETS), pairs // most_pairs))
    at_once = min(regions, max(1, regions * most_pairs // max(1, pairs)))

    def build(table: pa.Table) -> pa.Table:
        sizes, seeds, keys = region_hash(table.column("pair").to_numpy())
        return pa.table({"region": table.column("region")[:1], "sizes": [sizes.tobytes()], "seeds": [seeds.tobytes()], "keys": [keys.tobytes()]})

    region = F.floor(F.col("part").cast("long") * regions / PARTS).cast("int")
    built = stored(distinct.select(region.alias("region"), "pair").groupBy("region").applyInArrow(
        build, "region int, sizes binary, seeds binary, keys binary"), "pair-hashes")
    out = []
    for first in range(0, regions, at_once):
        rows = {r["region"]: r for r in built.where(F.col("region").between(first, first + at_once - 1)).collect()}
        sizes, seeds = np.zeros((at_once, BUCKETS), np.uint16), np.zeros((at_once, BUCKETS), np.uint32)
        for k, r in rows.items():
            sizes[k - first], seeds[k - first] = np.frombuffer(r["sizes"], np.uint16), np.frombuffer(r["seeds"], np.uint32)
        keys = np.frombuffer(b"".join(rows[k]["keys"] for k in sorted(rows)), np.int64)
        out.append(PerfectHash(sizes.ravel(), seeds.ravel(), keys, regions, first))
    return out


def dense_counts(local: DataFrame, pairs: PerfectHash) -> np.ndarray:
    """The count of each pair at its slot.  Each task adds up a dense vector; its pieces
    are summed in two steps, so no task receives those of all others."""
    spread = local.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-len(spread.value.keys) // PIECE) * PIECE, np.int64)
        for batch in batches:
            slots = spread.value.slots(batch.column(0).to_numpy())
            np.add.at(total, slots[slots >= 0], batch.column(1).to_numpy()[slots >= 0])
        for k, piece in enumerate(total.reshape(-1, PIECE)):
            if piece.any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([piece.tobytes()])], ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k] = total.get(k, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        for k, piece in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([piece.tobytes()])], ["piece", "counts"])

    kinds = "piece long, counts binary"
    sums = local.select("pair", "n").mapInArrow(count, kinds)
    for keys in (["piece", F.spark_partition_id() % 16], ["piece"]):
        sums = sums.repartition(*keys).mapInArrow(add, kinds)
    out = np.zeros(-(-len(pairs.keys) // PIECE) * PIECE, np.int64)
    for k, piece in sums.collect():
        out[k * PIECE:(k + 1) * PIECE] = np.frombuffer(piece, np.int64)
    spread.unpersist()
    return out[:len(pairs.keys)]


def aligned(docs: DataFrame, byte_tokenizer: str, piece_model: str, most_pairs: int = 16_000_000) -> DataFrame:
    """How the tokens of two tokenizers go together in each row of ``docs``.

    A is the byte-level tokenizer, given the text behind a blank, and B the SentencePiece
    model, which puts that blank there itself.  A link is an A and a B token with a
    byte in common, and its count says how many links of the corpus join the same two
    ids.  For each row: doc_id, n_a and n_b tokens, n_groups stretches between the places
    where both end a token, n_links, n_best links whose count is the highest of their
    B id, count_sum over the links, and groups_sha256 of the groups.

    A null or empty text, or one that the tokens of either side don't give back byte
    for byte, has no tokens: zeros and ''.  Repeated rows count as often as they occur.
    The two vocabularies bound the number of distinct pairs; a worker holds the
    counts of about ``most_pairs`` at 14 bytes each, and where there are more, the second pass
    runs once for each such part and its results are summed."""
    files = Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()
    local = stored(pair_counts(docs, *files), "pair-counts")
    hashes = perfect_hashes(local, most_pairs)
    counts = [dense_counts(local, pairs) for pairs in hashes]
    best = np.zeros(1 + max((int((p.keys & 0xFFFFFFFF).max(initial=0)) for p in hashes)), np.int64)
    for pairs, n in zip(hashes, counts):
        np.maximum.at(best, pairs.keys & 0xFFFFFFFF, n)

    def look_up(pairs: PerfectHash, n: np.ndarray) -> DataFrame:
        table = docs.sparkSession.sparkContext.broadcast((pairs, n, n == best[pairs.keys & 0xFFFFFFFF]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner, (pairs, n, top) = Aligner(*files), table.value
            for batch in slices(batches, "text", TEXT_BYTES):
                found = aligner.align(batch.column(1))
                keys, place = np.unique(found.pairs(), return_inverse=True)
                slots = pairs.slots(keys)
                sums = []
                for values in (top, n):
                    here = np.zeros(len(keys), np.int64)
                    here[slots >= 0] = values[slots[slots >= 0]]
                    sums.append(np.diff(np.concatenate([[0], np.cumsum(here[place])])[found.rows["links"]]))
                sizes = [np.diff(found.rows[k]) for k in ("a", "b", "groups", "links")]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (*sizes, *sums)), pa.array(found.digests(), pa.string())], NAMES)

        return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} {'string' if c == NAMES[-1] else 'long'}" for c in NAMES))

    parts = [look_up(pairs, n) for pairs, n in zip(hashes, counts)]
    if len(parts) == 1:
        return parts[0]
    same, out = [c for c in NAMES if c not in ("n_best", "count_sum")], None
    for part in parts:  # equal rows have equal sums, so they are added up once and then repeated
        part = part.groupBy(*same).agg(F.first("n_best").alias("n_best"), F.first("count_sum").alias("count_sum"), F.count("*").alias("rows"))
        out = part if out is None else out.unionByName(part)
    out = out.groupBy(*same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.first("rows").alias("rows"))
    return out.withColumn("rows", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(*NAMES)
