"""Token ids of documents, for tokenizers that treat each word by itself."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

KNOWN_WORDS = 1 << 20
# Documents encoded together: the more of them, the fewer different words among all.
DOCUMENTS = 1024
# New words go to the tokenizer in texts of so many, which costs less than a text for each.
WORDS_PER_TEXT = 256

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts given as lists of words, and remembers each word's ids.

    `encode` turns different words into the ids of each, as the bytes of 32-bit
    integers. Memory is bounded: after `KNOWN_WORDS` words it starts over.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each of these different words."""
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(missing) > KNOWN_WORDS:
            self.known = {}
        new = [words[i] for i in missing]
        for i, ids in zip(missing, self.encode(new), strict=True):
            found[i] = self.known[words[i]] = ids
        return found

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        """All ids of each text, in order. A word is looked up once, however often the texts hold it."""
        words = texts.values.dictionary_encode()
        found = self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        bounds = np.zeros(len(found) + 1, dtype=np.int32)
        np.cumsum([len(ids) // 4 for ids in found], out=bounds[1:])
        ids = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(found), dtype=np.int32)).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(texts.offsets), ids.values)


def shared_encoder(source: Broadcast, make: Callable[[bytes], WordEncoder]) -> WordEncoder:
    """The encoder made from a broadcast model file, kept by this Python process for later tasks."""
    key = f"{make.__qualname__}:{hashlib.sha256(source.value).hexdigest()}"
    if key not in _encoders:
        _encoders[key] = make(source.value)
    return _encoders[key]


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """A model file of a few MB, read here and sent to the executors, which needn't see the path."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def cut_ids(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of the 32-bit ids up to each end, from the end before."""
    data, places = ids.astype(np.int32).tobytes(), (4 * ends).tolist()
    return [data[start:end] for start, end in zip([0, *places], places)]


def library_encoder(definition: bytes) -> WordEncoder:
    """Encoder for a `tokenizers` JSON file; one thread, since Spark already uses every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)

    def encode(words: list[str]) -> Iterable[bytes]:
        groups = [words[first:first + WORDS_PER_TEXT] for first in range(0, len(words), WORDS_PER_TEXT)]
        for group, found in zip(groups, tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)):
            word_ends = np.cumsum([len(word) + 1 for word in group])
            starts = np.array([start for start, _ in found.offsets], dtype=np.int64)
            yield from cut_ids(np.array(found.ids, dtype=np.int32), np.searchsorted(starts, word_ends))

    return WordEncoder(encode)


def words_of(texts: pa.StringArray) -> pa.ListArray:
    """The runs between ASCII white space, and empty words at the ends of some texts; null is like an empty text."""
    return pc.ascii_split_whitespace(pc.fill_null(texts, ""))
