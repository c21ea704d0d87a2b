"""Removal of passages that an earlier document already holds, by level-wise doubling.

A passage counts as repeated when a run of `min_words` words (13 by default)
also starts in a document with a smaller id. Looking every such run up in a
corpus-wide table would move several times the corpus, so run lengths double
level by level, and only runs that are repeated at one length are extended to
the next:

1. Copies of whole texts are settled first and take no further part.
2. Runs of half the length are compared. Of each longer run, only the half-run
   with the smallest hash is looked up, which is the same one wherever the
   longer run occurs; that leaves about a quarter of them.
3. Runs of the next length are compared only where their half was repeated,
   and so on until `min_words` is reached or no candidate survives.
4. Hashes of 64 bits are enough to find candidates. The last level, which
   decides, also compares a 128-bit digest of the words themselves.

Documents of one Arrow batch are compared with each other before anything is
shuffled, and only the first of them that has a run looks it up among the other
batches. A passage that a third of all documents share thus sends one row per
batch. All levels read the texts through the same exchange by document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns
from cadence.llm.words import mixed, window_hashes, word_hashes
from cadence.sources.tables import read_table

MIN_WORDS = 13
SHORTEST_LEVEL = 8
BATCH_DOCUMENTS = 4096


def level_lengths(min_words: int) -> list[int]:
    """Run lengths from shortest to `min_words`, each at most twice the one before."""
    lengths = [min_words]
    while lengths[0] > SHORTEST_LEVEL or len(lengths) == 1 and lengths[0] > 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def smallest_within(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` neighbouring hashes, the position of the smallest, the first of equals."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    least, where = hashes[:count].copy(), np.arange(count)
    for step in range(1, width):
        smaller = hashes[step:step + count] < least
        least[smaller] = hashes[step:step + count][smaller]
        where[smaller] = np.flatnonzero(smaller) + step
    return where


def runs_to_compare(text: str | None, lengths: list[int], level: int, repeated: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of a text's runs that are candidates at this level.

    `repeated` holds the start positions found repeated at the level before.
    """
    if level and not repeated:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    words = word_hashes(text)
    hashes = window_hashes(words, lengths[level])
    if level == 0:
        chosen = np.unique(smallest_within(hashes, lengths[1] - lengths[0] + 1)) if len(lengths) > 1 else np.arange(len(hashes))
    else:
        alive = np.zeros(max(len(words), 1), dtype=bool)
        alive[np.asarray(repeated, dtype=np.int64)] = True
        reach = lengths[level] - lengths[level - 1]
        if level == 1:
            chosen = np.flatnonzero(alive[smallest_within(window_hashes(words, lengths[0]), reach + 1)])
        else:
            chosen = np.flatnonzero(alive[:len(hashes)] & alive[reach:reach + len(hashes)])
    return chosen, hashes[chosen]


def run_digests(text: str | None, starts: np.ndarray, length: int) -> np.ndarray:
    """A digest of the words of each run, as two 64-bit numbers."""
    words = (text or "").encode("utf-8", "surrogatepass").split() if len(starts) else []
    digests = b"".join([xxhash.xxh3_128_digest(b" ".join(words[start:start + length])) for start in starts.tolist()])
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def settle_within(runs: np.ndarray, checks: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows an earlier document of the same batch settles, and which have company in the batch at all."""
    order = np.lexsort((owners, checks, runs))
    runs, checks, owners = runs[order], checks[order], owners[order]
    opens = np.flatnonzero(np.concatenate([[True], (runs[1:] != runs[:-1]) | (checks[1:] != checks[:-1])])[:len(runs)])
    sizes = np.diff(np.append(opens, len(runs)))
    later, company = np.zeros(len(runs), dtype=bool), np.zeros(len(runs), dtype=bool)
    later[order] = owners != np.repeat(owners[opens], sizes)
    company[order] = np.repeat(owners[opens] != owners[opens + sizes - 1], sizes)
    return later, company


def candidate_runs(texts: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """Columns run, check, doc_id, start, later, company of every candidate of a level.

    `texts` has doc_id, text and, above level 0, starts. Rows that are settled
    within their batch need no partner, so they get a run value of their own
    and spread evenly. Runs are equal when `run` and `check` are; below the last
    level, `check` is always 0.
    """
    last = level == len(lengths) - 1

    def work(ids, texts, repeated=None):
        found = [runs_to_compare(text, lengths, level, repeated and repeated[i]) for i, text in enumerate(texts)]
        runs = np.concatenate([hashes for _, hashes in found])
        starts = np.concatenate([chosen for chosen, _ in found]).astype(np.int32)
        owners = np.repeat(np.asarray(ids, dtype=np.int64), [len(chosen) for chosen, _ in found])
        checks = np.zeros(len(runs), dtype=np.uint64)
        if last:
            digests = np.concatenate([run_digests(text, chosen, lengths[level]) for text, (chosen, _) in zip(texts, found)])
            runs, checks = digests[:, 0].copy(), digests[:, 1]
        later, company = settle_within(runs, checks, owners)
        runs[later] = mixed(owners[later].view(np.uint64))
        return [runs.view(np.int64), np.ascontiguousarray(checks).view(np.int64), owners, starts, later, company]

    output = {"run": "long", "check": "long", "doc_id": "long", "start": "int", "later": "boolean", "company": "boolean"}
    return map_columns(texts, output, work, rows=BATCH_DOCUMENTS)


def repeated_starts(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document, the start positions of its runs of `min_words` words that an earlier document holds too.

    Columns doc_id, first_id (smallest id with the same text) and starts.
    Documents without a repeated run may be missing. A later copy of a whole
    text has no starts of its own: with `first_id` below its `doc_id`, all its
    runs are repeated.
    """
    lengths = level_lengths(min_words)
    texts = documents.select("doc_id", "text")
    marked = texts.select("doc_id", F.md5("text").alias("digest")).where(F.col("digest").isNotNull())
    firsts = marked.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = (
        marked.join(firsts.where("first_id < last_id"), "digest")
        .where("first_id < doc_id")
        .select("doc_id", "first_id")
    )
    originals = texts.join(copies.select("doc_id"), "doc_id", "left_anti")
    candidates = candidate_runs(originals, lengths, 0)
    for level in range(1, len(lengths) + 1):
        alike = Window.partitionBy("run", "check", "later")
        compared = candidates.withColumn("least", F.min("doc_id").over(alike)).withColumn("greatest", F.max("doc_id").over(alike))
        repeated = "later or least < doc_id" if level == len(lengths) else "company or least < greatest"
        starts = compared.where(repeated).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
        if level < len(lengths):
            # A left join reads the texts' one exchange again; an inner join would filter them first and shuffle anew.
            candidates = candidate_runs(texts.join(starts, "doc_id", "left"), lengths, level)
    return starts.join(copies, "doc_id", "full_outer").select("doc_id", "first_id", "starts")


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Removes every word that lies in a run of `min_words` words which an earlier document holds too.

    `documents` needs doc_id (unique) and text; other columns are ignored.
    Returns doc_id, kept_text (the remaining words joined by one space),
    n_words and n_removed. Runs are judged on the input texts, not on what
    earlier removals leave. A null or empty text has no words; a text shorter
    than a run, and repetition within one document alone, are left as they are.
    """

    def work(ids, texts, firsts, starts):
        rows = []
        for doc_id, text, first, positions in zip(ids, texts, firsts, starts):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            covered = np.zeros(len(words) + 1, dtype=np.int64)
            if first is not None and len(words) >= min_words:
                covered[0], covered[-1] = 1, -1
            elif positions:
                at = np.asarray(positions, dtype=np.int64)
                np.add.at(covered, at, 1)
                np.add.at(covered, at + min_words, -1)
            removed = np.cumsum(covered[:-1]) > 0
            kept = words if not removed.any() else [words[i] for i in np.flatnonzero(~removed)]
            rows.append((doc_id, b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return list(zip(*rows))

    found = repeated_starts(documents, min_words)
    joined = documents.select("doc_id", "text").join(found, "doc_id", "left")
    return map_columns(joined, {"doc_id": "long", "kept_text": "string", "n_words": "long", "n_removed": "long"}, work)


def passage_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words removed as repeated passages, and a digest of what stays."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
