"""SentencePiece encoding and decoding in batches.

The encoding of a text is the sequence of pieces with the highest total score.  Texts are cut into
chunks that no piece crosses, and each distinct chunk of a batch is solved once.  Chunks of equal
length advance together through the Viterbi recursion: for every end position and piece length, the
substrings' hashes are looked up among the sorted hashes of the pieces of that length.

Text without spaces, such as Chinese, gives chunks of any length.  Long ones are cut again wherever no
piece of the vocabulary covers the place; what stays long even then, such as one letter repeated, is
solved along the pieces found in it.  Both take time in proportion to the length.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.words import hash_spans, text_slices

SPACE = "▁".encode()
_FACTOR = 0x9E3779B97F4A7C15 | 1
LONG = 32  # bytes; longer chunks are cut again
BLOCK = 1 << 20  # places of long chunks that are searched at a time


@dataclass
class Pieces:
    """Bytes of every piece as they appear in text, and lookup tables by piece length."""

    data: np.ndarray
    start: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # sorted hashes, ids, scores
    of_byte: np.ndarray  # id of the piece that stands for a single byte
    unknown: float  # score of a character that is not in the vocabulary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins (one more entry at the end)."""
        data, first = _with_leading_space(texts)
        space = data == 0x20
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[first[:-1][np.diff(first) > 0]] = True
        start = np.flatnonzero(opens)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(first), np.int64)
        length = np.diff(start, append=len(data))
        within = np.flatnonzero(np.repeat(length > LONG, length)) + start[0]
        opens[within[self._uncovered(data[within])]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        _, one, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        ids, sizes = self._solve(data, start[one], end[one])
        offset = np.cumsum(sizes) - sizes
        n = sizes[which]
        out = ids[np.repeat(offset[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        return out, np.concatenate([[0], np.cumsum(n)])[np.searchsorted(start, first)]

    def _solve(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of each chunk: all ids in a row, and how many each chunk has."""
        length = end - start
        owners, places, found = [], [], []
        long = np.flatnonzero(length > LONG)
        if len(long):
            offset = np.concatenate([[0], np.cumsum(length[long])])
            place, ids = self._along_pieces(np.concatenate([data[start[r]:end[r]] for r in long]), offset)
            owners.append(long[np.searchsorted(offset, place, "left") - 1])
            places.append(place)
            found.append(ids)
        for size in np.unique(length[length <= LONG]):
            rows = np.flatnonzero(length == size)
            owner, place, ids = self._equal_length(data[start[rows][:, None] + np.arange(size)])
            owners.append(rows[owner])
            places.append(place)
            found.append(ids)
        owner, place, ids = map(np.concatenate, (owners, places, found))
        order = np.lexsort((place, owner))
        return ids[order].astype(np.int32), np.bincount(owner, minlength=len(start))

    def _matches(self, data: np.ndarray):
        """Every place where a piece or a single character (id -1) fits, in blocks: begin, end, id and score, by
        end and then by width."""
        widest = max(self.by_length)
        for low in range(0, len(data), BLOCK):
            high, base = min(low + BLOCK, len(data)), max(low - widest, 0)
            part = data[base:high]
            powers = np.cumprod(np.full(len(part), _FACTOR, np.uint64))
            inverse = np.cumprod(np.full(len(part), _inverse_power(1), np.uint64)) * np.uint64(_FACTOR)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers)])
            begins, ends, ids, scores = [], [], [], []
            for width, (hashes, piece_ids, piece_scores) in self.by_length.items():
                end = np.arange(max(low - base + 1, width), len(part) + 1)
                wanted = (sums[end] - sums[end - width]) * inverse[end - width]
                slot = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                hit = hashes[slot] == wanted
                begins.append(end[hit] - width), ends.append(end[hit])
                ids.append(piece_ids[slot[hit]]), scores.append(piece_scores[slot[hit]])
            characters = np.flatnonzero((np.append(part, data[high:high + 1] if high < len(data) else 0) & 0xC0) != 0x80)
            last = characters[1:] > low - base
            begins.append(characters[:-1][last]), ends.append(characters[1:][last])
            ids.append(np.full(last.sum(), -1)), scores.append(np.full(last.sum(), self.unknown))
            end = np.concatenate(ends)
            order = np.argsort(end, kind="stable")
            yield np.concatenate(begins)[order] + base, end[order] + base, np.concatenate(ids)[order], np.concatenate(scores)[order]

    def _uncovered(self, data: np.ndarray) -> np.ndarray:
        """Places that lie inside no piece and no character."""
        change = np.zeros(len(data) + 2, np.int64)
        for begin, end, _, _ in self._matches(data):
            np.add.at(change, begin + 1, 1)
            np.subtract.at(change, end, 1)
        return np.flatnonzero(np.cumsum(change[:len(data)]) == 0)

    def _along_pieces(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends and ids of the best pieces of long chunks in a row; no piece crosses a border."""
        best = [-np.inf] * (len(data) + 1)
        best[0] = 0.0
        back, taken = np.zeros(len(data) + 1, np.int64), np.full(len(data) + 1, -1, np.int32)
        for begin, end, ids, scores in self._matches(data):
            inside = np.searchsorted(borders, begin, "right") == np.searchsorted(borders, end, "left")
            for b, e, i, s in zip(*(a[inside].tolist() for a in (begin, end, ids, scores))):
                total = best[b] + s
                if total > best[e]:
                    best[e], back[e], taken[e] = total, b, i
        places, found, here = [], [], len(data)
        while here:
            b = int(back[here])
            if taken[here] >= 0:
                places.append(here), found.append(int(taken[here]))
            else:
                places.extend(range(here, b, -1)), found.extend(self.of_byte[data[b:here][::-1]].tolist())
            here = b
        return np.array(places, np.int64), np.array(found, np.int64)

    def _equal_length(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        m, size = chunks.shape
        powers = np.cumprod(np.full(size, _FACTOR, np.uint64))
        sums = np.zeros((size + 1, m), np.uint64)
        np.cumsum((chunks.astype(np.uint64) + np.uint64(1)).T * powers[:, None], axis=0, out=sums[1:])
        begins = np.ones((size + 1, m), bool)
        begins[:size] = ((chunks & 0xC0) != 0x80).T  # a character may begin here
        best = np.full((size + 1, m), -np.inf)
        best[0] = 0
        back, taken = np.zeros((size + 1, m), np.int16), np.full((size + 1, m), -1, np.int32)
        for at in range(1, size + 1):
            for width, (hashes, ids, scores) in self.by_length.items():
                if width > at:
                    break
                # a piece's hash is multiplied up to the place where the substring begins
                wanted = (sums[at] - sums[at - width]) * _inverse_power(at - width)
                slot = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                total = np.where(hashes[slot] == wanted, best[at - width] + scores[slot], -np.inf)
                better = total > best[at]
                best[at][better], back[at][better], taken[at][better] = total[better], width, ids[slot][better]
            for width in range(1, min(4, at) + 1):  # one whole character as bytes
                whole = begins[at] & begins[at - width] & ~begins[at - width + 1:at].any(axis=0)
                better = whole & (best[at - width] + self.unknown > best[at])
                best[at][better], back[at][better], taken[at][better] = (best[at - width] + self.unknown)[better], width, -1
        owner, place, found = [], [], []
        here, rows = np.full(m, size), np.arange(m)
        while len(rows):
            width, ids = back[here, rows].astype(np.int64), taken[here, rows]
            piece = ids >= 0
            owner.append(rows[piece]), place.append(here[piece]), found.append(ids[piece])
            for k in range(1, 5):
                byte = ~piece & (width >= k)
                at = here[byte] - k
                owner.append(rows[byte]), place.append(at + 1), found.append(self.of_byte[chunks[rows[byte], at]])
            here = here - width
            rows, here = rows[here > 0], here[here > 0]
        return np.concatenate(owner), np.concatenate(place), np.concatenate(found)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in a row without their leading spaces, and where each text begins."""
        size = np.diff(self.start)[ids]
        total = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.repeat(self.start[ids] - total[:-1], size) + np.arange(total[-1])]
        begin = total[first]
        keep = np.ones(len(data), bool)
        filled = np.diff(begin) > 0
        keep[begin[:-1][filled]] = False
        return data[keep], begin - np.concatenate([[0], np.cumsum(filled)])


_inverse = {0: np.uint64(1)}


def _inverse_power(n: int) -> np.uint64:
    if n not in _inverse:
        _inverse[n] = np.uint64(pow(_FACTOR, -n, 1 << 64))
    return _inverse[n]


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _with_leading_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each with one space in front; an empty text stays empty."""
    data, first = _text_bytes(texts)
    filled = np.diff(first) > 0
    added = np.concatenate([[0], np.cumsum(filled)])
    out = np.insert(data, first[:-1][filled], 0x20)
    return out, first + added


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file that marks spaces and falls back to bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, of_byte, groups = [], np.zeros(256, np.int32), {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            code = int(model.id_to_piece(i)[3:5], 16)
            of_byte[code] = i
            texts.append(bytes([code]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(model.id_to_piece(i).encode().replace(SPACE, b" "))
            if b" " in texts[-1].lstrip(b" "):
                raise ValueError("a piece with a space inside would cross chunks")
            groups.setdefault(len(texts[-1]), []).append((texts[-1], i, model.get_score(i)))
    powers = np.cumprod(np.full(max(groups), _FACTOR, np.uint64))
    # spaces alone carry a placeholder score far below all others; they rank after every scored piece
    lowest = min(s for group in groups.values() for *_, s in group if s > -1e8)
    by_length = {}
    for width in sorted(groups):
        rows = np.frombuffer(b"".join(t for t, _, _ in groups[width]), np.uint8).reshape(-1, width)
        hashes = ((rows.astype(np.uint64) + np.uint64(1)) * powers[:width]).sum(1, dtype=np.uint64)
        order = np.argsort(hashes)
        by_length[width] = (hashes[order], np.array([i for _, i, _ in groups[width]], np.int32)[order],
                            np.array([max(s, lowest - 5) for *_, s in groups[width]], np.float64)[order])
    sizes = np.array([len(t) for t in texts])
    return Pieces(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)]),
                  by_length, of_byte, float(lowest) - 10)


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids``, and ``restored``: whether decoding gives the text back.

    Null and empty texts have no ids.  A text that itself holds the space mark U+2581 is encoded by
    its bytes, so it is restored as well.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text", max_bytes=8 << 20, max_rows=20_000):
                ids, first = shared.value.encode(part.column(1))
                data, begin = shared.value.decode(ids, first)
                text, offsets = _text_bytes(part.column(1))
                same = (np.diff(begin) == np.diff(offsets))
                if len(data) == len(text):
                    wrong = np.searchsorted(offsets, np.flatnonzero(data != text), "right") - 1
                    same[wrong] = False
                else:
                    same = np.array([np.array_equal(data[a:b], text[c:d]) for a, b, c, d in
                                     zip(begin[:-1], begin[1:], offsets[:-1], offsets[1:])])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids)), pa.array(same)],
                    ["doc_id", "n_pieces", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document; ``model`` defaults to the 32,000-piece file in TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), load_pieces(model))
