"""Unigram SentencePiece encoding and decoding.

A text's likeliest split into pieces is found by Viterbi search, with the
pieces in a double-array trie over their bytes. Spaces become the marker
`▁` in front of the next word, characters without a piece become byte pieces,
and decoding gives back exactly the text that was encoded. Pieces don't reach
over a space, so words are searched one by one and the frequent ones once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns
from cadence.llm.tokens import DOCUMENTS, WordEncoder, broadcast_file, cut_ids, shared_encoder
from cadence.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
MARKER = "▁".encode()
# In the trie the marker is a space, which words can't hold. A marker character
# of the text itself then matches no piece and survives as bytes.
SPACE = b" "
# What a character without a piece costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
# Words of at most so many bytes are searched side by side, so many at a time.
SHORT_WORD = 48
SIDE_BY_SIDE = 8192


@dataclass
class PieceTable:
    """Pieces as bytes (None for control pieces), their log scores, and the ids of the 256 byte pieces."""

    pieces: list[bytes | None]
    scores: list[float]
    byte_ids: list[int]


def read_pieces(model: bytes) -> PieceTable:
    """The piece table of a SentencePiece model file.

    Unigram models hold log probabilities. Merge models hold negative ranks
    instead; a piece of rank r then gets the log of its share under Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    count = processor.get_piece_size()
    scores = np.array([processor.get_score(i) for i in range(count)])
    if (scores == np.round(scores)).all():
        scores = -np.log(np.maximum(-scores, 0) + 2) - np.log(np.log(count) + 1)
    pieces: list[bytes | None] = []
    byte_ids = [-1] * 256
    for i in range(count):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        special = processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)
        pieces.append(None if special else piece.encode().replace(MARKER, SPACE))
    if -1 in byte_ids:
        raise ValueError("the model has no byte pieces to fall back on")
    return PieceTable(pieces, scores.tolist(), byte_ids)


class DoubleArrayTrie:
    """A trie in two arrays: byte b leads from state s to place base[s] + b if check of that place is s.

    `value` holds, per state, the number of the key that ends there, or -1.
    State 0 is the root.
    """

    def __init__(self, keys: dict[bytes, int]):
        following: dict[bytes, list[int]] = {b"": []}
        for key in sorted(keys):
            for end in range(1, len(key) + 1):
                if key[:end] not in following:
                    following[key[:end]] = []
                    following[key[:end - 1]].append(key[end - 1])
        size = 2 * len(following) + 1024
        self.base, self.check, self.value = [1] * size, [-1] * size, [-1] * size
        states, free, roomy = {b"": 0}, 257, 1
        for prefix in sorted(following, key=lambda found: (len(found), found)):
            state, steps = states[prefix], following[prefix]
            self.value[state] = keys.get(prefix, -1)
            if not steps:
                continue
            # Single children fill the gaps past the places that a first child can't reach; families look onward from where the last one found room.
            while self.check[free] != -1:
                free += 1
            base = free - steps[0] if len(steps) == 1 else roomy
            while any(self.check[base + step] != -1 for step in steps):
                base += 1
            if len(steps) > 1:
                roomy = base
            if max(free, base) + 1024 > len(self.check):
                for array, empty in ((self.base, 1), (self.check, -1), (self.value, -1)):
                    array.extend([empty] * size)
            self.base[state] = base
            for step in steps:
                self.check[base + step] = state
                states[prefix + bytes([step])] = base + step


class Segmenter:
    """Splits words into their likeliest pieces."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.trie = DoubleArrayTrie({piece: i for i, piece in enumerate(table.pieces) if piece and SPACE not in piece[1:]})
        self.unknown = min(table.scores) - UNKNOWN_PENALTY
        self.arrays = [np.array(values, np.int32) for values in (self.trie.base, self.trie.check, self.trie.value)]
        self.scores, self.byte_ids = np.array(table.scores), np.array(table.byte_ids, np.int32)

    def split(self, word: bytes) -> list[int]:
        """Ids of the best path through `word`; the earlier, shorter piece wins a tie."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.table.scores
        size = len(word)
        best, came_from, piece = [-np.inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            so_far = best[start]
            if so_far == -np.inf:
                continue
            lead = word[start]
            next_character = min(size, start + (1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4))
            state, end, known = 0, start, False
            while end < size:
                place = base[state] + word[end]
                if check[place] != state:
                    break
                state, end = place, end + 1
                found = value[state]
                if found >= 0:
                    known = known or end == next_character
                    if so_far + scores[found] > best[end]:
                        best[end], came_from[end], piece[end] = so_far + scores[found], start, found
            if not known and so_far + self.unknown > best[next_character]:
                best[next_character], came_from[next_character], piece[next_character] = so_far + self.unknown, start, -1
        ids, end = [], size
        while end:
            start = came_from[end]
            ids += [piece[end]] if piece[end] >= 0 else [self.table.byte_ids[byte] for byte in reversed(word[start:end])]
            end = start
        return ids[::-1]

    def split_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """What `split` finds, for many short words at once: all ids in order, and where each word's ids end."""
        (base, check, value), scores = self.arrays, self.scores
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(sizes.max())
        letters = np.frombuffer(b"".join([word.ljust(longest, b"\0") for word in words]), np.uint8).reshape(-1, longest)
        widths = np.select([letters < 0xC0, letters < 0xE0, letters < 0xF0], [1, 2, 3], 4)
        following = np.minimum(np.arange(longest) + widths, sizes[:, None])
        best = np.full((len(words), longest + 1), -np.inf)
        came_from, piece = np.zeros(best.shape, np.int64), np.full(best.shape, -1, np.int32)
        best[:, 0] = 0.0
        for start in range(longest):
            opened = np.flatnonzero((best[:, start] > -np.inf) & (sizes > start))
            known = np.zeros(len(words), dtype=bool)
            rows, states = opened, np.zeros(len(opened), np.int32)
            for end in range(start + 1, longest + 1):
                places = base[states] + letters[rows, end - 1]
                on = (check[places] == states) & (sizes[rows] >= end)
                rows, states = rows[on], places[on]
                if not len(rows):
                    break
                found = value[states]
                ending, found = rows[found >= 0], found[found >= 0]
                known[ending] |= following[ending, start] == end
                total = best[ending, start] + scores[found]
                better = total > best[ending, end]
                chosen = ending[better]
                best[chosen, end], came_from[chosen, end], piece[chosen, end] = total[better], start, found[better]
            rows = opened[~known[opened]]
            ends, total = following[rows, start], best[rows, start] + self.unknown
            better = total > best[rows, ends]
            rows, ends = rows[better], ends[better]
            best[rows, ends], came_from[rows, ends], piece[rows, ends] = total[better], start, -1
        ids = np.full(letters.shape, -1, np.int32)
        rows, ends = np.arange(len(words)), sizes
        while len(rows):
            starts, found = came_from[rows, ends], piece[rows, ends]
            ids[rows, ends - 1] = found
            for back in range(1, 5):
                spelled = (found < 0) & (ends - back >= starts)
                at = rows[spelled], ends[spelled] - back
                ids[at] = self.byte_ids[letters[at]]
            rows, ends = rows[starts > 0], starts[starts > 0]
        return ids[ids >= 0], np.cumsum((ids >= 0).sum(axis=1))


def piece_encoder(model: bytes) -> WordEncoder:
    segmenter = Segmenter(read_pieces(model))

    def encode(words: list[str]) -> list[bytes]:
        spelled = [SPACE + word.encode("utf-8", "replace") for word in words]
        found = [b""] * len(words)
        short = [i for i, word in enumerate(spelled) if len(word) <= SHORT_WORD]
        for first in range(0, len(short), SIDE_BY_SIDE):
            group = short[first:first + SIDE_BY_SIDE]
            for i, ids in zip(group, cut_ids(*segmenter.split_short([spelled[i] for i in group]))):
                found[i] = ids
        for i, word in enumerate(spelled):
            if len(word) > SHORT_WORD:
                found[i] = np.array(segmenter.split(word), dtype=np.int32).tobytes()
        return found

    return WordEncoder(encode)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id and piece ids of every document; null and empty texts have none.

    `documents` needs doc_id and text; other columns are ignored. Words of any
    length are searched whole, in time that grows with their length.
    """
    model = broadcast_file(documents.sparkSession, model_path)

    def work(ids, texts):
        # Arrow's if_else mixes up the strings of slices that start after the first row.
        filled = pc.replace_with_mask(texts, pc.fill_null(pc.equal(texts, ""), False), pa.scalar(None, texts.type))
        return [ids, shared_encoder(model, piece_encoder)(pc.split_pattern(filled, " "))]

    return map_columns(documents.select("doc_id", "text"), {"doc_id": "long", "piece_ids": "array<int>"}, work, arrow=True, rows=DOCUMENTS)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, piece_ids and the text that they stand for."""
    with open(model_path, "rb") as file:
        table = read_pieces(file.read())
    spelled = [piece or b"" for piece in table.pieces]
    for byte, i in enumerate(table.byte_ids):
        spelled[i] = bytes([byte])

    def work(ids, lists):
        values = lists.flatten().to_numpy(zero_copy_only=False)
        bounds = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        joined = (b"".join([spelled[i] for i in values[start:end].tolist()]) for start, end in zip(bounds, bounds[1:]))
        return [ids, lists, [text[1:].decode("utf-8", "replace") for text in joined]]

    return map_columns(encoded.select("doc_id", "piece_ids"), {"doc_id": "long", "piece_ids": "array<int>", "text": "string"}, work, arrow=True)


def piece_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids, their number and the SHA-256 of the text decoded from them.

    Uses the model in `tokenizer_dir`, by default that of TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2("text", 256).alias("decoded_sha256"))


def with_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with all their columns and their piece ids, which replace a column named piece_ids.

    A doc_id may only repeat with the same text; each of its rows is returned.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode_pieces(documents, path).groupBy("doc_id").agg(F.first("piece_ids").alias("piece_ids"))
    return documents.drop("piece_ids").join(encoded, "doc_id")
