"""Quality rules for documents: size, repetition, and how far a text strays from its language.

The corpus itself is the language reference. One pass counts, per language,
character classes and words (by hash bucket, so the counts have a fixed size);
the heaviest buckets hold the language's common words. A document whose
character classes or common words are distributed very differently, by
Jensen-Shannon distance, is junk such as symbol noise, tables of terms or one
word over and over. A language's reference can't expose junk that makes up the
whole language, so every text is also held against the corpus as a whole, where
the letters of all scripts are one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns, share_package
from cadence.llm.words import IS_SPACE, SPACES, hashed_spans, window_hashes, word_bounds
from cadence.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Largest distances of a kept document from its language's reference, from 0
# (the same distribution) to 1 (nothing in common).
MAX_CLASS_DISTANCE = 0.31
MAX_WORD_DISTANCE = 0.48

WORD_BUCKETS = 1 << 14
COMMON_WORDS = 50

# A text that strays from its own language may still belong to one with so many documents.
MANY_DOCUMENTS = 50

CLASSES = ["lower case", "upper case", "digit", "space", "sentence mark", "symbol", "other ASCII", "beyond ASCII"]


def byte_classes() -> np.ndarray:
    """The character class of each byte; bytes that continue a character count for no class."""
    classes = np.full(256, 6)
    classes[ord("a"):ord("z") + 1] = 0
    classes[ord("A"):ord("Z") + 1] = 1
    classes[ord("0"):ord("9") + 1] = 2
    classes[IS_SPACE] = 3
    classes[list(b".,;:!?'\"()-")] = 4
    classes[list(SYMBOLS)] = 5
    classes[0x80:0xC0] = len(CLASSES)
    classes[0xC0:] = 7
    return classes


BYTE_CLASSES = byte_classes()

# Classes that differ between scripts count as one when languages are compared; spaces, which some scripts lack, don't count.
LETTERS, SPACE = [0, 1, 7], 3
COMMON_CLASSES = [i for i in range(len(CLASSES)) if i not in (*LETTERS, SPACE)]

# Buckets after those of words: one per character class, then the number of documents.
DOCUMENTS = WORD_BUCKETS + len(CLASSES)


def common_classes(counts: np.ndarray) -> np.ndarray:
    """Characters per class that all scripts share, letters first."""
    return np.concatenate([[counts[LETTERS].sum()], counts[COMMON_CLASSES]])


def class_counts(text: bytes) -> np.ndarray:
    """Characters per class."""
    per_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return np.bincount(BYTE_CLASSES, weights=per_byte, minlength=len(CLASSES) + 1)[:len(CLASSES)]


def word_buckets(text: bytes) -> np.ndarray:
    """The bucket of each word, upper and lower case of A-Z alike."""
    data = np.frombuffer(text.lower(), np.uint8)
    return (hashed_spans(data, *word_bounds(data)) % np.uint64(WORD_BUCKETS)).astype(np.int64)


def language_counts(documents: DataFrame) -> DataFrame:
    """Words per language and bucket, then characters per class and documents, in the buckets from `WORD_BUCKETS` on."""

    def rows(totals: dict[str | None, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                counts = totals.setdefault(lang.as_py(), np.zeros(DOCUMENTS + 1, np.int64))
                counts[:WORD_BUCKETS] += np.bincount(word_buckets(data), minlength=WORD_BUCKETS)
                counts[WORD_BUCKETS:DOCUMENTS] += class_counts(data).astype(np.int64)
                counts[DOCUMENTS] += 1
                if len(totals) > 64:
                    yield from rows(totals)
                    totals = {}
        yield from rows(totals)

    share_package(documents.sparkSession)
    counted = documents.select("lang", "text").mapInArrow(run, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


@dataclass
class References:
    """What texts of each language look like, one row per language.

    `common` holds the buckets of a language's common words. `words` holds
    their shares, then that of all other words. Languages with few words fill
    up with the bucket `WORD_BUCKETS`, which no word has. `large` lists the rows
    of languages with many documents, and `corpus` holds the shares of the
    classes that all scripts have in common, over all languages.
    """

    rows: dict[str | None, int]
    classes: np.ndarray
    common: np.ndarray
    words: np.ndarray
    large: np.ndarray
    corpus: np.ndarray


def language_references(documents: DataFrame) -> References:
    """The references of all languages that have words, however small their part of the corpus.

    Reads all texts. Up to `COMMON_WORDS` words and the character classes of
    each language reach the driver, about one KB per language.
    """
    kind = F.when(F.col("bucket") < WORD_BUCKETS, "word").when(F.col("bucket") < DOCUMENTS, "class").otherwise("documents")
    counts = language_counts(documents).withColumn("kind", kind)
    heaviest = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "bucket")
    whole = Window.partitionBy("lang", "kind")
    top = (
        counts.withColumn("place", F.row_number().over(heaviest))
        .withColumn("total", F.sum("n").over(whole))
        .where(F.col("place") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(
            F.collect_list(F.when(F.col("kind") == "word", F.struct("bucket", "n", "total"))).alias("words"),
            F.collect_list(F.when(F.col("kind") == "class", F.struct("bucket", "n", "total"))).alias("classes"),
            F.max(F.when(F.col("kind") == "documents", F.col("n"))).alias("documents"),
        )
        .where(F.size("words") > 0)
    )
    found = top.orderBy("lang").collect()
    classes, words = np.zeros((len(found), len(CLASSES))), np.zeros((len(found), COMMON_WORDS + 1))
    common, corpus = np.full((len(found), COMMON_WORDS), WORD_BUCKETS), np.zeros(len(CLASSES))
    for i, row in enumerate(found):
        for bucket, n, total in row["classes"]:
            classes[i, bucket - WORD_BUCKETS] = n / total
            corpus[bucket - WORD_BUCKETS] += n
        for place, (bucket, n, total) in enumerate(row["words"]):
            common[i, place], words[i, place] = bucket, n / total
        words[i, -1] = max(0.0, 1 - words[i].sum())
    large = np.array([i for i, row in enumerate(found) if row["documents"] >= MANY_DOCUMENTS], dtype=int)
    shared = common_classes(corpus)
    return References({row["lang"]: i for i, row in enumerate(found)}, classes, common, words, large, shared / max(shared.sum(), 1))


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from its reference shares: 0 for equal distributions, 1 for disjoint ones."""
    shares = counts / counts.sum(axis=-1, keepdims=True)
    middle = (shares + references) / 2

    def divergence(part: np.ndarray) -> np.ndarray:
        ratio = np.divide(part, middle, out=np.ones_like(middle), where=part > 0)
        return (part * np.log2(ratio)).sum(axis=-1)

    return np.sqrt(np.maximum(0.0, (divergence(shares) + divergence(references)) / 2))


def repetition(text: bytes) -> tuple[int, int]:
    """Words in runs of three that the text holds at least twice, and lines (with a word) equal to an earlier line."""
    data = np.frombuffer(text, np.uint8)
    hashes = window_hashes(hashed_spans(data, *word_bounds(data)), 3)
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes) + 2, dtype=bool)
    for offset in range(3):
        covered[offset:offset + len(again)] |= again
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)] if b"\n" in text else []
    return int(covered.sum()), len(lines) - len(set(lines))


def assess_documents(documents: DataFrame) -> DataFrame:
    """Measures and judges every document.

    `documents` needs doc_id, text and lang; other columns are ignored.
    Returns doc_id and n_words, word_chars (characters in words), n_symbols,
    n_dup_lines, n_repeat_words, class_distance, word_distance and
    corpus_distance (null where the text is too short to judge), base_failed
    (under 50 words, or over half of them in repeated runs of three) and kept
    (not base_failed, and near enough to its language and to the corpus). A text
    that strays from its own language is measured against the nearest one with
    many documents, so a wrong language tag doesn't cost a good text. Null and
    empty texts have no words and fail.
    """
    references = language_references(documents)

    def judged(text: str | None, lang: str | None) -> tuple:
        data = (text or "").encode("utf-8", "surrogatepass")
        buckets = word_buckets(data)
        n_words, classes = len(buckets), class_counts(data)
        word_chars = int(classes.sum() - classes[3])
        n_symbols = len(data) - len(data.translate(None, SYMBOLS))
        repeated, dup_lines = repetition(data)
        failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
        by_class = by_word = by_corpus = None
        if n_words >= MIN_WORDS:
            per_bucket = np.bincount(buckets, minlength=WORD_BUCKETS + 1)

            def from_languages(rows: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                found = per_bucket[references.common[rows]]
                split = np.column_stack([found, n_words - found.sum(axis=1)])
                return distances(classes, references.classes[rows]), distances(split, references.words[rows])

            own = references.rows[lang]
            (by_class,), (by_word,) = from_languages(slice(own, own + 1))
            if len(references.large) and (by_class > MAX_CLASS_DISTANCE or by_word > MAX_WORD_DISTANCE):
                by_class, by_word = from_languages(references.large)
                nearest = np.argmin(np.maximum(by_class / MAX_CLASS_DISTANCE, by_word / MAX_WORD_DISTANCE))
                by_class, by_word = by_class[nearest], by_word[nearest]
            by_class, by_word, by_corpus = float(by_class), float(by_word), float(distances(common_classes(classes), references.corpus))
        strays = max(by_class or 0, by_corpus or 0) > MAX_CLASS_DISTANCE or (by_word or 0) > MAX_WORD_DISTANCE
        return n_words, word_chars, n_symbols, dup_lines, repeated, by_class, by_word, by_corpus, failed, not failed and not strays

    def work(ids, texts, langs):
        return [ids, *zip(*map(judged, texts, langs))]

    output = {
        "doc_id": "long", "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
        "n_repeat_words": "long", "class_distance": "double", "word_distance": "double",
        "corpus_distance": "double", "base_failed": "boolean", "kept": "boolean",
    }
    return map_columns(documents.select("doc_id", "text", "lang"), output, work)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return assess_documents(read_table(spark, tables_dir, "documents"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    good = assess_documents(documents).where("kept").select("doc_id")
    return documents.join(good, "doc_id", "left_semi").select(documents.columns)
