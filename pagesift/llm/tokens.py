"""Token ids of whole texts, fast where words repeat.

Byte-level BPE first splits a text by a pattern and then encodes each part on
its own.  Texts are cut here at added tokens and where that pattern always splits,
equal parts are encoded once, and their ids are put together again.  Where the vocabulary
numbers tokens in the order of its merges, tiktoken, which is quicker on single
words, gives the same ids as the tokenizers library from the same file.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from .words import span_hashes, text_bytes

_CODE = np.arange(256)
_ASCII_LETTER = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
_ASCII_SPACE = np.isin(_CODE, [9, 10, 11, 12, 13, 32])
_ASCII_SOLID = (_CODE > 32) & (_CODE < 127)
# Letters of two bytes in UTF-8, by both bytes.
_LETTER = np.zeros(1 << 16, bool)
for _c in range(0x80, 0x800):
    _LETTER[int.from_bytes(chr(_c).encode())] = unicodedata.category(chr(_c))[0] == "L"
# Letters only, after one blank at most: ASCII, or Latin letters of two bytes.
_ONE_PIECE = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc9][\x80-\xbf])+")

# The character that a byte-level vocabulary writes for each byte.
_AS_THEMSELVES = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(c): c for c in _AS_THEMSELVES} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in _AS_THEMSELVES)}
BLANK = "\u2581"  # how SentencePiece writes a blank


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Whether the split pattern always splits before each byte: after a letter
    followed by something else in ASCII, before white space, and after a single
    white-space character other than a blank."""
    if len(data) < 2:
        return np.zeros(len(data), bool)
    pair = np.zeros(len(data), bool)  # a two-byte letter starts here
    pair[:-1] = _LETTER[data[:-1].astype(np.uint16) << 8 | data[1:]]
    letter = _ASCII_LETTER[data]  # a letter ends here
    letter[1:] |= pair[:-1]
    space, solid = _ASCII_SPACE[data], _ASCII_SOLID[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = letter[:-1] & ((data[1:] < 128) & ~_ASCII_LETTER[data[1:]]) | (letter | solid)[:-1] & space[1:]
    cut[2:] |= (letter | solid)[:-2] & (space & (data != 32))[1:-1] & (solid | pair)[2:]
    return cut


def by_ranks(form: dict) -> tiktoken.Encoding | None:
    """The same byte-level BPE for tiktoken, if ids rise with the merges."""
    vocab, merges = form["model"]["vocab"], form["model"]["merges"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if merged != sorted(merged) or merged and merged[0] < 256:
        return None
    special = {t["content"] for t in form["added_tokens"]}
    ranks = {bytes(BYTES[c] for c in token): k for token, k in vocab.items() if token not in special}
    return tiktoken.Encoding("parts", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})


class PartEncoder:
    """Encodes equal parts of texts once.  A subclass says where parts begin and
    what their ids are; it keeps the ids of ``most_known`` parts at most, and of
    long ones none."""

    def __init__(self, most_known: int = 200_000, longest: int = 64):
        self.known: dict[int, bytes] = {}  # 32-bit ids, the most compact form
        self.most_known, self.longest = most_known, longest

    def begins(self, data: np.ndarray, at: np.ndarray, raw: bytes) -> np.ndarray:
        """Whether a part begins at each byte."""
        raise NotImplementedError

    def parts(self, parts: list[bytes]) -> list[list[int]]:
        """The ids of each part."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text start and end."""
        data, at = text_bytes(texts)
        raw = data.tobytes()
        begin = self.begins(data, at, raw)
        begin[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(begin)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], len(data))
        part, keys = pd.factorize(span_hashes(data, starts, ends))
        first = np.zeros(len(keys), np.int64)
        first[part[::-1]] = np.arange(len(part))[::-1]
        keys, known = keys.tolist(), self.known
        ids = list(map(known.get, keys))
        new = [k for k, found in enumerate(ids) if found is None]
        spans = list(zip(starts[first[new]].tolist(), ends[first[new]].tolist()))
        found = self.parts([raw[a:b] for a, b in spans])
        joined, end = np.fromiter(chain.from_iterable(found), "<i4").tobytes(), 0
        room = self.most_known - len(known)  # common parts turn up early, so they are the ones kept
        for k, (a, b), n in zip(new, spans, map(len, found)):
            ids[k] = joined[end:end + 4 * n]
            end += 4 * n
            if room > 0 and b - a <= self.longest:
                known[keys[k]] = ids[k]
                room -= 1
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, offset = np.frombuffer(b"".join(ids), "<i4"), np.cumsum(size) - size
        sizes = size[part]
        total = np.concatenate([[0], np.cumsum(sizes)])
        out = flat[np.repeat(offset[part] - total[:-1], sizes) + np.arange(total[-1])]
        return out, total[np.searchsorted(starts, at)]


class Encoder(PartEncoder):
    """Ids by the tokenizer that ``definition`` (the text of its JSON file)
    describes.  No special tokens are put around a text; added tokens that
    stand in it, such as <|endoftext|>, get their own ids, or with ``plain``
    count as ordinary text."""

    def __init__(self, definition: str, plain: bool = False):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        form = json.loads(self.tokenizer.to_str())
        split = form["pre_tokenizer"] or {}
        self.cuts = form["normalizer"] is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") \
            and split.get("use_regex", True) \
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or _ONE_PIECE.fullmatch(t["content"].encode()) for t in form["added_tokens"])
        added = sorted((t["content"].encode() for t in form["added_tokens"] if not (plain and t["special"])), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added and self.cuts else None
        self.words = by_ranks(form) if self.cuts else None

    def parts(self, parts: list[bytes]) -> list[list[int]]:
        """A part of letters, with or without a blank before them, is one piece for
        the split pattern."""
        ids: list[list[int] | None] = [None] * len(parts)
        if self.words:
            encode, one_piece = self.words._encode_single_piece, _ONE_PIECE.fullmatch
            ids = [encode(p) if one_piece(p) else None for p in parts]
        rest = [k for k, x in enumerate(ids) if x is None]
        found = self.tokenizer.encode_batch_fast([parts[k].decode() for k in rest], add_special_tokens=False)
        for k, x in zip(rest, found):
            ids[k] = x.ids
        return ids

    def begins(self, data: np.ndarray, at: np.ndarray, raw: bytes) -> np.ndarray:
        begin = safe_cuts(data) if self.cuts else np.zeros(len(data), bool)
        begin[at[:-1][at[:-1] < len(data)]] = True
        if self.added and self.added.search(raw):
            for a, b in zip(at.tolist(), at[1:].tolist()):
                for token in self.added.finditer(raw, a, b):
                    begin[token.start():token.end()] = False
                    begin[[token.start(), min(token.end(), len(data) - 1)]] = True, token.end() < len(data)
        return begin

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        out = [b""] * self.tokenizer.get_vocab_size()
        for token, k in self.tokenizer.get_vocab().items():
            out[k] = bytes(BYTES[c] for c in token) if all(c in BYTES for c in token) else token.encode()
        return out


class PieceEncoder(PartEncoder):
    """Ids by the SentencePiece model ``model`` (the bytes of its file), for texts
    given with the blank that the model itself would put before them."""

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        # Where no piece goes on behind a word, words are encoded on their own.
        self.cuts = not any(BLANK in name.lstrip(BLANK) for name in names) and "".join(self.pieces.encode("a  b", out_type=str)) == f"{BLANK}a{BLANK * 2}b"
        self.blank = [self.pieces.piece_to_id(BLANK)]

    def begins(self, data: np.ndarray, at: np.ndarray, raw: bytes) -> np.ndarray:
        begin = np.zeros(len(data), bool)
        if self.cuts:
            begin[1:] = (data[1:] == 32) & (data[:-1] != 32)
        return begin

    def parts(self, parts: list[bytes]) -> list[list[int]]:
        found = self.pieces.encode([p[1:].decode() for p in parts], num_threads=1)
        return [self.blank if p == b" " else ids for p, ids in zip(parts, found)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        return [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(k) else name.replace(BLANK, " ").encode() for k, name in enumerate(names)]


@functools.lru_cache(maxsize=2)
def encoder(definition: str, plain: bool = False) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(definition, plain)


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)
