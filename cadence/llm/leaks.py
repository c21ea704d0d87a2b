"""Benchmark questions in training documents, also with other numbers and names.

Texts are brought into template form: numbers, names and units of measure
become typed placeholders. Windows of five template words are joined by hash,
once for all questions with the same template. Where windows match, the
placeholders' contents have to map consistently: a question asked again with 7
for 3 has 7 wherever the original has 3. For that only matters which
placeholders of a question hold the same value, so questions that agree in this
too are one variant and are found together.

Few document windows occur in a benchmark at all. A bitmap of fixed size, made
from the benchmark's window hashes, keeps the others out of the join; a larger
benchmark only lets more of them through.

A passage with many questions stands in many templates. Templates are therefore
cut into segments, runs of windows that the same templates share. A document is
matched with each segment once, and only the result is handed on to the
templates. A document that holds half of a template's windows holds at least
one of any larger half, so the rarest segments that make up more than half find
every template that it may hold.

Questions too short for a window are looked up word for word, as sentences of
their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns
from cadence.llm.words import hashed_spans, mixed, window_hashes, word_bounds, word_hashes
from cadence.session import shared_root
from cadence.sources.tables import read_table

WINDOW = 5
# Words that aren't placeholders, at least, in a window that says anything.
MIN_LITERALS = 3
# Words, at least, of an item without a telling window that is looked up word for word.
MIN_EXACT_WORDS = 3
# Share of an item's windows that a document has to hold.
MIN_COVERAGE = 0.5
# Distinct values that may stand for one value of the question, on average, before a match counts as chance.
MAX_VALUES_PER_SLOT = 1.25

FILTER_BITS = 1 << 22
BITMAP_BITS = 1 << 15

UNITS = "mm cm m km inch inches ft feet mile miles mg g kg t lb lbs oz ml l litre litres liter liters s sec second seconds min minute minutes h hour hours day days week weeks month months year years eur euro euros usd dollar dollars cents pound pounds percent kmh mph kwh watt watts volt volts"

# Every ASCII byte but letters and digits separates words.
APART = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def lower_in_place(text: str) -> bytes:
    """The text in lower case as UTF-8, with every character where it was before."""
    lowered = text.lower()
    if len(lowered.encode("utf-8", "replace")) != len(text.encode("utf-8", "replace")):
        size = {c: len(c.encode("utf-8", "replace")) for c in {*text, *lowered}}
        lowered = "".join(c.lower() if size.get(c.lower()) == size[c] else c for c in text)
    return lowered.encode("utf-8", "replace")


UNIT_HASHES = np.unique(word_hashes(UNITS))
NUMBER, NAME, UNIT, SENTENCE = word_hashes("<number> <name> <unit> <sentence>")


def flags(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


IS_DIGIT, IS_UPPER, IS_LOWER = flags(b"0123456789"), flags(bytes(range(65, 91))), flags(bytes(range(97, 123)) + bytes(range(128, 256)))
ENDS_SENTENCE = flags(b".!?:\n\"")


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template words of a text as hashes, and the hash of what each placeholder stands for (0 for literal words).

    A word with a digit is a number, and numbers in a row are one. A unit is
    one only after a number. A name is a capitalised word inside a sentence.
    Also returns the hashes of the words as they are, and which of them open a
    sentence.
    """
    raw = (text or "").encode("utf-8", "replace")
    data, folded = np.frombuffer(raw, np.uint8), np.frombuffer(lower_in_place(text or "").translate(APART), np.uint8)
    starts, ends = word_bounds(folded)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    words = hashed_spans(folded, starts, ends)
    digits = np.concatenate([[0], np.cumsum(IS_DIGIT[data])])
    stops = np.concatenate([[0], np.cumsum(ENDS_SENTENCE[data])])
    number = digits[ends] > digits[starts]
    follows_number = np.concatenate([[False], number[:-1]])
    opens = np.concatenate([[True], stops[starts[1:]] > stops[ends[:-1]]])
    second = np.minimum(starts + 1, len(data) - 1)
    name = IS_UPPER[data[starts]] & (ends - starts > 1) & IS_LOWER[data[second]] & ~opens & ~number
    unit = follows_number & np.isin(words, UNIT_HASHES)
    kinds = np.select([number, unit, name], [NUMBER, UNIT, NAME], words)
    slots = np.where(number | unit | name, words | np.uint64(1), np.uint64(0))
    kept = ~(number & follows_number)
    return kinds[kept], slots[kept], words, opens


def telling_windows(words: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows of template words with enough literal words."""
    hashes = window_hashes(words, WINDOW)
    literals = np.concatenate([[0], np.cumsum(slots == 0)])
    telling = np.flatnonzero(literals[WINDOW:] - literals[:-WINDOW] >= MIN_LITERALS) if len(hashes) else np.zeros(0, np.int64)
    return telling, hashes[telling]


def whole_sentences(words: np.ndarray, opens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of `length` words that begin and end where sentences do."""
    borders = np.append(opens, True)
    at = np.flatnonzero(borders[:-length] & borders[length:])
    return at, mixed(window_hashes(words, length)[at] ^ SENTENCE)


def windows_of(texts: DataFrame, wanted: np.ndarray, lengths: list[int]) -> DataFrame:
    """Columns id, place, window, slots of each telling window, and of each run of whole sentences with one of the `lengths`.

    `wanted` marks the hash remainders that are of interest.
    """

    def work(ids, texts):
        owners, places, hashes, contents = [], [], [], []
        for owner, text in zip(ids, texts):
            kinds, slots, words, opens = template(text)
            signed = slots.view(np.int64)
            found = [(*telling_windows(kinds, slots), WINDOW)] + [(*whole_sentences(words, opens, n), 0) for n in lengths if n <= len(words)]
            for at, windows, width in found:
                hit = wanted[(windows % np.uint64(FILTER_BITS)).astype(np.int64)]
                places.append(at[hit])
                hashes.append(windows[hit])
                contents += [signed[start:start + width] for start in at[hit]]
                owners += [owner] * len(places[-1])
        return [owners, np.concatenate(places), np.concatenate(hashes).view(np.int64), contents]

    return map_columns(texts, {"id": "long", "place": "long", "window": "long", "slots": "array<long>"}, work)


def benchmark_variants(benchmark: DataFrame) -> DataFrame:
    """The variants of each template, with the items that belong to them, saved under the shared checkpoint folder.

    Returns template, places and windows (the same for all variants of a
    template), labels (per template word 0 for literal words, or a number that
    placeholders with the same value share), exact_words, item_id (the
    smallest) and item_ids. An item without a telling window has its whole text
    as its only window, and exact_words is its length; for others it is 0.
    Items under `MIN_EXACT_WORDS` words are left out.
    """

    def work(ids, texts):
        rows = []
        for owner, text in zip(ids, texts):
            kinds, slots, words, opens = template(text)
            places, hashes = telling_windows(kinds, slots)
            if len(places):
                _, first, which = np.unique(slots, return_index=True, return_inverse=True)
                rows.append((owner, places, hashes.view(np.int64), np.where(slots == 0, 0, first[which] + 1), 0))
            elif len(words) >= MIN_EXACT_WORDS:
                places, hashes = whole_sentences(words, opens, len(words))
                rows.append((owner, places, hashes.view(np.int64), places[:0], len(words)))
        return list(zip(*rows)) or [[], [], [], [], []]

    output = {"id": "long", "places": "array<long>", "windows": "array<long>", "labels": "array<long>", "exact_words": "long"}
    shared_root(benchmark.sparkSession)
    items = map_columns(benchmark.select(F.col("item_id").cast("long"), "text"), output, work)
    return items.groupBy(F.xxhash64("places", "windows").alias("template"), F.xxhash64("labels").alias("variant")).agg(
        F.first("places").alias("places"), F.first("windows").alias("windows"), F.first("labels").alias("labels"),
        F.first("exact_words").alias("exact_words"), F.min("id").alias("item_id"), F.sort_array(F.collect_set("id")).alias("item_ids"),
    ).checkpoint()


def template_segments(templates: DataFrame) -> DataFrame:
    """The templates cut into runs of windows that the same templates share.

    Returns template, item_windows (of the whole template), segment (equal
    wherever the same run occurs), start (its place in the template), windows
    (each with its place from there) and rare. A document with `MIN_COVERAGE`
    of a template's windows holds at least one of its rare segments' windows.
    """
    each = templates.select("template", F.size("windows").alias("item_windows"), F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("windows").alias("window"))))
    users = each.select("template", "window").distinct().groupBy("window").agg(F.count("*").alias("uses"), F.bit_xor(F.xxhash64("template")).alias("users"))
    by_place = Window.partitionBy("template").orderBy("place")
    begins = F.coalesce(F.col("users") != F.lag("users").over(by_place), F.lit(True)).cast("int")
    runs = each.join(users, "window").withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_place))
    segments = runs.groupBy("template", "item_windows", "run").agg(
        F.min("place").alias("start"), F.max("uses").alias("uses"), F.sort_array(F.collect_list(F.struct("place", "window"))).alias("windows")
    ).withColumn("windows", F.transform("windows", lambda w: F.struct((w["place"] - F.col("start")).alias("at"), w["window"].alias("window"))))
    rarer = Window.partitionBy("template").orderBy("uses", "start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.size("windows")).over(rarer), F.lit(0))
    rare = before <= F.col("item_windows") - F.ceil(MIN_COVERAGE * F.col("item_windows"))
    return segments.select("template", "item_windows", F.xxhash64("windows").alias("segment"), "start", "windows", rare.alias("rare"))


def window_filter(windows: DataFrame) -> np.ndarray:
    """Marks which hash remainders occur: half a MB, whatever the number of windows."""
    remainder = F.pmod("window", F.lit(FILTER_BITS))
    marked = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS), dtype=bool)
    bitmaps = windows.groupBy(F.floor(remainder / BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(remainder % BITMAP_BITS).alias("bits"))
    for part, bits in bitmaps.collect():
        marked[part] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
    return marked.ravel()


def matching_variants(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Columns id, template, variant and coverage of the variants that documents hold.

    The texts are read once; their windows that a benchmark may hold are saved
    under the shared checkpoint folder.
    """
    templates = variants.dropDuplicates(["template"]).select("template", "places", "windows")
    lengths = [row[0] for row in variants.where("exact_words > 0").select("exact_words").distinct().collect()]
    wanted = window_filter(templates.select(F.explode("windows").alias("window")))
    held = windows_of(documents.select("doc_id", "text"), wanted, lengths).checkpoint()
    segments = template_segments(templates).checkpoint()
    contents = segments.dropDuplicates(["segment"]).select("segment", F.inline("windows"))
    values = F.filter(F.transform("slots", lambda value, i: F.struct((F.col("at") + i).alias("at"), value.alias("value"))), lambda slot: slot["value"] != 0)
    parts = held.join(contents, "window").groupBy("id", "segment", (F.col("place") - F.col("at")).alias("begin")).agg(
        F.collect_set("at").alias("places"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values")
    )
    possible = parts.select("id", "segment").distinct().join(segments.where("rare").select("segment", "template"), "segment").select("id", "template").distinct()
    expected = possible.join(segments.select("template", "item_windows", "segment", "start"), "template")
    start = F.col("start")
    aligned = expected.join(parts, ["id", "segment"]).groupBy("id", "template", "item_windows", (F.col("begin") - start).alias("shift")).agg(
        F.flatten(F.collect_list(F.transform("places", lambda at: at + start))).alias("places"),
        F.array_distinct(F.flatten(F.collect_list(F.transform("values", lambda slot: F.struct((slot["at"] + start).alias("at"), slot["value"].alias("value")))))).alias("values"),
    )
    labelled = aligned.join(variants.select("template", "variant", "labels"), "template").withColumn(
        "pairs", F.array_distinct(F.transform("values", lambda slot: F.struct(F.get("labels", slot["at"]).alias("label"), slot["value"].alias("value"))))
    )
    slots = F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["label"])))
    consistent = labelled.where(F.size("pairs") <= MAX_VALUES_PER_SLOT * slots)
    covered = consistent.groupBy("id", "template", "variant", "item_windows").agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"))
    coverage = covered.withColumn("coverage", F.col("found") / F.col("item_windows"))
    return coverage.where(F.col("coverage") >= MIN_COVERAGE).select("id", "template", "variant", "coverage")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items.

    `documents` needs doc_id and text, `benchmark` item_id and text; other
    columns are ignored. Returns doc_id, item_id, item_ids and coverage, the
    share of the item's windows found with consistent placeholders, for
    coverages of at least `MIN_COVERAGE`. Items that differ only in their
    numbers, names and units are found together: item_ids lists them all,
    item_id is the smallest. Items under five template words, or with hardly a
    literal word, match only word for word, where a sentence begins and ends
    with them. Those under three words can't be told from ordinary text and
    never match; null and empty texts hold nothing.
    """
    variants = benchmark_variants(benchmark)
    found = matching_variants(documents, variants).join(variants.select("template", "variant", "item_id", "item_ids"), ["template", "variant"])
    return found.select(F.col("id").alias("doc_id"), "item_id", "item_ids", "coverage")


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds, an empty list for clean ones."""
    documents = read_table(spark, tables_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, tables_dir, "benchmark"))
    listed = leaks.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"), F.max("coverage").alias("coverage"))
    return documents.select("doc_id").join(listed, "doc_id", "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"), F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaking = matching_variants(documents, benchmark_variants(benchmark)).select(F.col("id").alias("doc_id")).distinct()
    return documents.join(leaking, "doc_id", "left_anti").select(documents.columns)
