"""SentencePiece encoding and decoding by batched Viterbi search.

Words of equal length advance together. For every length a piece can have, one
polynomial hash of all substrings of that length is looked up among the sorted
hashes of the pieces. A pass over the end positions then keeps, for all words at
once, the best score so far and the piece it came by.

Unigram models score pieces. Merge (BPE) models allow or forbid neighbours: two
pieces may follow each other only if no earlier merge would have joined letters
across their border. One path is left then, the one that merging would give.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents, in_light_batches, without
from ledgermig.llm.words import WordEncoder, in_groups

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
MARKS = "\n.,;:!?%&#|"
BASE = np.uint64(0x9E3779B97F4A7C15)
OUTSIDE = np.uint64(1 << 40)  # a character that no piece holds
# Scores of pieces that only a merge of last resort gives.
LAST_RESORT = -1e8
UNKNOWN_PENALTY = 10.0
NEVER = np.int64(1 << 40)
# Positions of words that are searched at once.
CELLS = 1 << 16


def substring_hashes(chars: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all substrings of each row, by length."""
    out, size, so_far = [], chars.shape[1], np.zeros_like(chars)
    for length in range(1, min(size, longest) + 1):
        so_far = so_far[:, :size - length + 1] * BASE + chars[:, length - 1:] + np.uint64(1)
        out.append(so_far)
    return out


class Pieces:
    """The pieces of a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.table = [piece.piece.replace(SPACE, " ").encode() for piece in proto.pieces]
        self.byte_ids = np.zeros(256, "<i4")
        for at, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                byte = int(piece.piece[3:5], 16)
                self.byte_ids[byte], self.table[at] = at, bytes([byte])
        usable = [(p.piece, p.score, at) for at, p in enumerate(proto.pieces)
                  if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self.longest = max(len(text) for text, _, _ in usable)
        hashes = np.array([substring_hashes(np.array([[*map(ord, text)]], np.uint64), 99)[-1][0, 0] for text, _, _ in usable])
        order = np.argsort(hashes)
        # One more entry stands for a character without a piece.
        self.hashes = np.append(hashes[order], OUTSIDE)
        self.none = len(order)
        if len(np.unique(self.hashes)) < len(self.hashes):
            raise ValueError("two pieces share a hash")
        self.filled = np.zeros(1 << 20, bool)
        self.filled[self.hashes[:-1] >> np.uint64(44)] = True
        self.ids = np.append(np.array([at for _, _, at in usable], "<i4")[order], -1).astype("<i4")
        self.sizes = np.append(np.array([len(text) for text, _, _ in usable])[order], 1)
        scores = np.array([score for _, score, _ in usable])[order]
        self.scores = np.append(scores, scores[scores > LAST_RESORT].min() - UNKNOWN_PENALTY)
        if self.merges:
            self._learn_merges()
        self.words = self._words([text for text, _, _ in usable])

    @staticmethod
    def _words(pieces: list[str]) -> re.Pattern:
        """Cuts a text into words with the spaces before them, and words from marks that no piece joins to a letter."""
        joined = set("".join("".join(re.findall(f"(?<={LETTER})[^\\w ]|[^\\w ](?={LETTER})", piece)) for piece in pieces))
        marks = re.escape("".join(c for c in MARKS if c not in joined)) or "\n"
        return re.compile(f" *{LETTER}+(?![^ {marks}])| *[{marks}]+(?={LETTER})| *[^ ]+| +")

    def _learn_merges(self) -> None:
        """When each piece is merged, and from which two, shorter pieces first."""
        rank = np.searchsorted(np.unique(-self.scores), -self.scores).astype(np.int64)
        self.rank = np.where(self.sizes == 1, -1, rank)
        self.power = np.array([pow(int(BASE), int(n), 1 << 64) for n in range(self.longest + 1)], np.uint64)
        self.left = np.full(len(self.hashes), self.none)
        self.right = self.left.copy()
        self.scores = np.where(self.sizes == 1, 0.0, -np.inf)
        texts = [self.table[i].decode().replace(" ", SPACE) for i in self.ids[:-1]]
        for size in range(2, self.longest + 1):
            pieces = np.flatnonzero(self.sizes == size)
            if not len(pieces):
                continue
            chars = np.array([[*map(ord, texts[p])] for p in pieces], np.uint64)
            parts = [self._find(h) for h in substring_hashes(chars, size - 1)]
            for cut in range(1, size):
                left, right = parts[cut - 1][:, 0], parts[size - cut - 1][:, cut]
                now = 3 * self.rank[pieces] + 1
                fits = (left < self.none) & (right < self.none) & (self.scores[left] == 0) & (self.scores[right] == 0)
                fits &= (3 * self.rank[left] < now) & (3 * self.rank[right] + 2 <= now + 1)
                fits[fits] = self._apart(left[fits], right[fits], now[fits])
                self.left[pieces[fits]], self.right[pieces[fits]] = left[fits], right[fits]
                self.scores[pieces[fits]] = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among the pieces; ``none`` if it is no piece."""
        flat = hashes.ravel()
        out = np.full(len(flat), self.none)
        likely = np.flatnonzero(self.filled[flat >> np.uint64(44)])
        at = np.searchsorted(self.hashes[:-1], flat[likely])
        hit = self.hashes[at] == flat[likely]
        out[likely[hit]] = at[hit]
        return out.reshape(hashes.shape)

    def _apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between each two neighbours.

        Goes back in time from ``until``: as long as a merge across the border
        would come later than the last merge on either side, that one is undone.
        Of equal merges the leftmost comes first, hence three moments a rank.
        """
        apart, live = np.ones(len(left), bool), np.arange(len(left))
        while len(live):
            across = self._find(self.hashes[left] * self.power[self.sizes[right]] + self.hashes[right])
            merged = np.where(across < self.none, 3 * self.rank[across] + 1, NEVER) < until
            apart[live[merged]] = False
            by_left, by_right = 3 * self.rank[left], 3 * self.rank[right] + 2
            go = ~merged & ((by_left >= 0) | (by_right >= 0))
            live, left, right, by_left, by_right = live[go], left[go], right[go], by_left[go], by_right[go]
            undo = by_left > by_right
            until = np.maximum(by_left, by_right)
            left, right = np.where(undo, self.right[left], left), np.where(undo, right, self.left[right])
        return apart

    def _search(self, words: list[str]) -> list[bytes]:
        """Best path of pieces through words of equal length; of equal scores the longest last piece wins."""
        size, count = len(words[0]), len(words)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(count, size).astype(np.uint64)
        # Pieces write a space as U+2581; one that the text itself holds is kept apart from it.
        chars = np.where(chars == ord(SPACE), OUTSIDE, np.where(chars == ord(" "), np.uint64(ord(SPACE)), chars))
        found = [self._find(h).T for h in substring_hashes(chars, self.longest)]
        best = np.full((size + 1, count), -np.inf)
        best[0] = 0
        last = np.full((size + 1, count), -1)
        for end in range(1, size + 1):
            for length in range(min(end, len(found)), 0, -1):
                piece, start = found[length - 1][end - length], end - length
                open_ = (piece < self.none) | (length == 1)
                if self.merges:
                    open_ &= (last[end] < 0) & (self.scores[piece] == 0)
                rows = np.flatnonzero(open_)
                piece = piece[rows]
                if self.merges:
                    score = np.zeros(len(rows))
                    fits = self._apart(last[start][rows], piece, np.full(len(rows), NEVER)) if start else np.ones(len(rows), bool)
                else:
                    score = best[start][rows] + self.scores[piece]
                    fits = score > best[end][rows]
                best[end][rows[fits]], last[end][rows[fits]] = score[fits], piece[fits]
        rows, ends, backwards = np.arange(count), np.full(count, size), []
        while len(rows):
            piece = last[ends, rows]
            ends = ends - self.sizes[piece]
            backwards.append((rows, ends, self.ids[piece]))
            rows, ends = rows[ends > 0], ends[ends > 0]
        rows, starts, ids = (np.concatenate(x) for x in zip(*backwards))
        order = np.lexsort((starts, rows))
        rows, starts, ids = rows[order], starts[order], ids[order]
        cuts = np.searchsorted(rows, np.arange(count + 1)) * 4
        flat = ids.tobytes()
        out = [flat[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        for row in np.unique(rows[ids < 0]).tolist():
            at = range(cuts[row] // 4, cuts[row + 1] // 4)
            out[row] = b"".join([ids[i:i + 1].tobytes() if ids[i] >= 0 else
                                 self.byte_ids[list(words[row][starts[i]].encode())].tobytes() for i in at])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        by_length = defaultdict(list)
        for at, word in enumerate(words):
            by_length[len(word)].append(at)
        out = [b""] * len(words)
        for length, places in by_length.items():
            step = max(1, CELLS // length)
            for at in range(0, len(places), step):
                part = places[at:at + step]
                for place, ids in zip(part, self._search([words[p] for p in part])):
                    out[place] = ids
        return out

    @cached_property
    def encoder(self) -> WordEncoder:
        """Encodes whole texts. Every text gets a space in front, each word takes the
        space before it, and an empty text has no pieces."""
        return WordEncoder(lambda text: self.words.findall(" " + text) if text else [], self.encode_words)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` came from."""
        table = self.table
        return b"".join([table[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    """The pieces of a model file, kept with the words they have encoded from task to task."""
    return Pieces(model)


def encode(text: Column, model: bytes) -> Column:
    """Struct of ``ids``, the pieces of each text, and ``restored``, whether they
    decode to it; null counts as empty and has none."""
    @F.pandas_udf("ids array<int>, restored boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(model)
        for texts in batches:
            for group in in_groups(texts):
                ids = [np.frombuffer(encoded, "<i4") for encoded in pieces.encoder(group)]
                restored = [pieces.decode(found) == text for found, text in zip(ids, group)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": restored})

    return of(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null gives an empty text."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = pieces_of(model)
        for batch in batches:
            yield pd.Series(["" if ids is None else pieces.decode(np.asarray(ids)) for ids in batch], dtype=object)

    return of(ids)


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``n_pieces`` and ``restored`` (whether decoding gives
    the text back) in place of the text. ``model`` is the content of a model file."""
    kept = without(docs, text_col, "ids", "n_pieces", "restored")
    coded = in_light_batches(docs).select(F.struct(*kept).alias("doc"), encode(F.col(text_col), model).alias("coded"))
    return coded.select("doc.*", "coded.ids", F.size("coded.ids").alias("n_pieces"), "coded.restored")


def piece_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_pieces(spark, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again as a check."""
    return encode_documents(documents(spark, tables_dir, "doc_id", "text"), piece_model())
