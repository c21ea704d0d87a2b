"""Personal data in texts: fixed patterns, and a span classifier trained without labels.

Fixed patterns find e-mail and IP addresses, card and phone numbers. Wider
patterns propose further spans, such as phone numbers without a country code or
keys in quotes. Labelers vote on every proposal: its format, a gazetteer of
number ranges and key prefixes, and the words before it. Expectation-maximisation
over the vote combinations estimates how reliable each labeler is, and its
posteriors train the classifier that decides on the further spans. Besides the
votes, the classifier sees what a span and its surroundings look like, so it
learns cues that no labeler knows, such as words that often stand before one kind.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns
from cadence.session import shared_root
from cadence.sources.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
MORE_KINDS = ["local_phone", "secret", "iban"]
KINDS = BASE_KINDS + MORE_KINDS

# An e-mail address holds one @, so it is found from there: the part before it
# is the run of local characters that no earlier address took.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])")
SECRET = re.compile(r"""(?<=["'])[A-Za-z0-9_+/-]{24,}(?=["'])""")

# Lengths of account numbers by country, from the IBAN register.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_LENGTHS = {country: length for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}


def iban_pattern() -> re.Pattern:
    """Account numbers in groups of four and a shorter last one: as long as their country has them, or else of any length."""
    known = []
    for length, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        last = f" ?[0-9A-Z]{{{rest}}}" if rest else ""
        known.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{{groups}}}{last}")
    start = "(?<![0-9A-Za-z])(?=[A-Z]{2}[0-9]{2})"
    other = "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?"
    return re.compile(f"{start}(?:{'|'.join([*known, other])})(?![0-9A-Za-z])")


IBAN = iban_pattern()

PHONE_WORDS = re.compile(r"\b(?:tel|phone|call|mobile|fax|ring|telefon|teléfono|téléphone)\b", re.IGNORECASE)
SECRET_WORDS = re.compile(r"\b(?:token|key|secret|password|passwd|credential|auth)\b", re.IGNORECASE)
IBAN_WORDS = re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b", re.IGNORECASE)
CONTEXT_WORDS = {"local_phone": PHONE_WORDS, "secret": SECRET_WORDS, "iban": IBAN_WORDS}
CONTEXT_CHARACTERS = 24

# Area codes and exchanges of ten-digit numbers start with 2 to 9 and don't end in 11; no area code has a 9 in the middle.
TEN_DIGITS = re.compile(r"[2-9](?!11)[0-8][0-9][2-9](?!11)[0-9]{6}")
# How the keys of well-known services start.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "dop_v1_", "eyJ", "ghp_", "gho_", "ghs_", "ghu_", "github_pat_", "glpat-", "hf_", "npm_", "pk_live_",
                "pk_test_", "pypi-", "rk_live_", "shpat_", "sk-", "sk_live_", "sk_test_", "xoxb-", "xoxp-", "ya29")
HEX_KEY = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")

LABELERS = ["format", "gazetteer", "context"]

# What the classifier sees of a span besides its kind and votes: numbers below these limits.
CUES = {"separator": 4, "length": 4, "distinct": 4, "before": 4, "word": 64}
LAST_WORD = re.compile(r"([^\W\d_]+)[\W_]*$")
ROUNDS = 50


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of `[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+`, leftmost first, without its slow scan over every word."""
    found, taken = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > taken and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < match.start():
            found.append((start, match.end()))
            taken = match.end()
    return found


def is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every e-mail, ip, card and phone span; a failing match is dropped, not tried again shorter."""
    found = [(start, end, "email") for start, end in emails(text)]
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(is_byte(part) for part in m.group().split("."))]
        for m in CARD.finditer(text):
            digits = digits_of(m.group()) if m.end() - m.start() >= 14 else ""
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m.group())) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def votes(text: str, start: int, end: int, kind: str) -> tuple[bool, bool, bool]:
    """What the format, gazetteer and context labelers say of a proposed span."""
    span = text[start:end]
    if kind == "local_phone":
        strict, listed = bool(re.match(r"\([0-9]{3}\) |[0-9]{3}([ .-])[0-9]{3}\1", span)), bool(TEN_DIGITS.fullmatch(digits_of(span)))
    elif kind == "secret":
        strict, listed = len(set(span)) >= 10 and bool(DIGIT.search(span)), span.startswith(KEY_PREFIXES) or bool(HEX_KEY.fullmatch(span))
    else:
        packed = span.replace(" ", "")
        turned = packed[4:] + packed[:4]
        strict, listed = int("".join(str(int(c, 36)) for c in turned)) % 97 == 1, IBAN_LENGTHS.get(packed[:2]) == len(packed)
    before = text[max(0, start - CONTEXT_CHARACTERS):start]
    return strict, listed, bool(CONTEXT_WORDS[kind].search(before))


def cues(text: str, start: int, end: int) -> int:
    """What a span and its surroundings look like, packed into one number in the order of `CUES`."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARACTERS):start]
    word = LAST_WORD.search(before)
    found = [
        next((i for i, marks in enumerate(("(", " ", "-."), 1) if any(mark in span for mark in marks)), 0),
        min(3, (end - start) // 12),
        min(3, len(set(span)) // 6),
        next((i for i, marks in enumerate(("\"'", ":=#", " \t\n"), 1) if before[-1:] and before[-1] in marks), 0),
        1 + zlib.crc32(word.group(1).lower().encode("utf-8", "replace")) % (CUES["word"] - 1) if word else 0,
    ]
    packed = 0
    for value, limit in zip(found, CUES.values()):
        packed = packed * limit + value
    return packed


def proposed_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str, int]]:
    """Further spans that touch no fixed one: start, end, kind and the votes as bits."""
    proposals = []
    if DIGIT.search(text):
        proposals += [(*m.span(), "local_phone") for m in LOCAL_PHONE.finditer(text)]
        proposals += [(*m.span(), "iban") for m in IBAN.finditer(text)]
    if '"' in text or "'" in text:
        proposals += [(*m.span(), "secret") for m in SECRET.finditer(text)]
    found, ends, k = [], 0, 0
    for start, end, kind in sorted(proposals):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= ends and not any(span[0] < end and span[1] > start for span in taken[k:k + 4]):
            found.append((start, end, kind, sum(vote << i for i, vote in enumerate(votes(text, start, end, kind)))))
            ends = end
    return found


def labeler_reliability(counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote combinations.

    `counts[v]` is how many spans got the votes in the bits of v. Returns the
    share of true spans, the chance of each labeler to vote for a true and for
    a false span, and the posterior of each vote combination. It starts from
    trust in the majority, which settles which of the two classes is "true".
    """
    patterns = np.array([[v >> i & 1 for i in range(len(LABELERS))] for v in range(len(counts))], dtype=float)
    posterior = np.clip(patterns.mean(axis=1), 0.1, 0.9)
    for _ in range(ROUNDS):
        weights = np.stack([counts * posterior, counts * (1 - posterior)])
        share = (weights[0].sum() + 1) / (counts.sum() + 2)
        rates = (weights @ patterns + [[1.6], [0.4]]) / (weights.sum(axis=1, keepdims=True) + 2)
        chance = np.exp(patterns @ np.log(rates).T + (1 - patterns) @ np.log(1 - rates).T) * [share, 1 - share]
        posterior = chance[:, 0] / chance.sum(axis=1)
    return share, rates, posterior


def train_classifier(seen: np.ndarray, counts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Logistic regression on weighted rows of features, by Newton steps with a little shrinkage."""
    weights = np.zeros(seen.shape[1])
    scale = counts / max(counts.sum(), 1)
    for _ in range(ROUNDS):
        guess = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        gradient = seen.T @ (scale * (guess - targets)) + 1e-3 * weights
        curve = (seen * (scale * guess * (1 - guess))[:, None]).T @ seen + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, gradient)
    return weights


def features(kinds: np.ndarray, patterns: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """One row per span: its kind, its votes, and each cue as a row of zeros with a single one."""
    parts = [np.eye(len(MORE_KINDS))[kinds], np.stack([patterns >> i & 1 for i in range(len(LABELERS))], axis=1)]
    for limit in reversed(CUES.values()):
        parts.append(np.eye(limit)[seen % limit])
        seen = seen // limit
    return np.hstack(parts)


def fitted_weights(counted: np.ndarray) -> np.ndarray:
    """Trains the classifier on rows of kind (a position in `MORE_KINDS`), votes, cues and how many spans look so."""
    kinds, patterns, seen, n = counted.T
    table = np.zeros((len(MORE_KINDS), 1 << len(LABELERS)))
    np.add.at(table, (kinds, patterns), n)
    targets = np.stack([labeler_reliability(row)[2] for row in table])
    return train_classifier(features(kinds, patterns, seen), n.astype(float), targets[kinds, patterns])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All personal data spans of every document.

    `documents` needs doc_id and text; other columns are ignored. Returns
    doc_id, starts, ends (code points, end exclusive), kinds (positions in
    `KINDS`) and accepted, arrays of equal length ordered by start, then kind.
    Spans of `BASE_KINDS` are always accepted; the classifier decides on the
    others, which never overlap them. Null and empty texts have empty arrays.

    The texts are read once; the spans found are saved under the shared
    checkpoint folder. Training sees how many spans share a kind, votes and
    cues, a table whose size has a fixed limit however large the corpus.
    """

    def work(ids, texts):
        rows = []
        for doc_id, text in zip(ids, texts):
            fixed = fixed_spans(text or "")
            spans = sorted([(start, KINDS.index(kind), end, -1, 0) for start, end, kind in fixed]
                           + [(start, KINDS.index(kind), end, pattern, cues(text, start, end)) for start, end, kind, pattern in proposed_spans(text or "", fixed)])
            starts, kinds, ends, patterns, seen = zip(*spans) if spans else ((), (), (), (), ())
            rows.append((doc_id, starts, ends, kinds, patterns, seen))
        return list(zip(*rows))

    def decide(ids, starts, ends, kinds, patterns, seen):
        flat = np.array([span for spans in zip(kinds, patterns, seen) for span in zip(*spans)], dtype=int).reshape(-1, 3)
        accepted, further = flat[:, 1] < 0, flat[:, 1] >= 0
        accepted[further] = features(flat[further, 0] - len(BASE_KINDS), *flat[further, 1:].T) @ weights > 0
        bounds = np.cumsum([0, *map(len, kinds)])
        return [ids, starts, ends, kinds, [accepted[a:b].tolist() for a, b in zip(bounds, bounds[1:])]]

    shared_root(documents.sparkSession)
    output = {"doc_id": "long", "starts": "array<int>", "ends": "array<int>", "kinds": "array<int>", "votes": "array<int>", "cues": "array<int>"}
    spans = map_columns(documents.select("doc_id", "text"), output, work).checkpoint()
    each = spans.select(F.explode(F.arrays_zip("kinds", "votes", "cues")).alias("s")).where("s.votes >= 0")
    counted = [tuple(row) for row in each.groupBy("s.kinds", "s.votes", "s.cues").count().orderBy("kinds", "votes", "cues").collect()]
    weights = fitted_weights(np.array(counted, dtype=int).reshape(-1, 4) - [len(BASE_KINDS), 0, 0, 0])
    output = {"doc_id": "long", "starts": "array<int>", "ends": "array<int>", "kinds": "array<int>", "accepted": "array<boolean>"}
    return map_columns(spans, output, decide)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans per fixed kind, a digest of the fixed spans, all accepted spans as kind:start:end, and their number."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    spans = F.filter(F.arrays_zip("kinds", "starts", "ends", "accepted"), lambda s: s["accepted"])
    fixed = F.filter("found", lambda s: s["kinds"] < len(BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kinds"]], s["starts"], s["ends"])), ",")

    def counted(kind):
        return F.size(F.filter("kinds", lambda k: k == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.withColumn("found", spans).select(
        "doc_id", *map(counted, BASE_KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )
