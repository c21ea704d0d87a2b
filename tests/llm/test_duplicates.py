"""Repeated passages, near-duplicates and boilerplate lines against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from cadence.llm.components import component_of
from cadence.llm.lines import remove_boilerplate_lines
from cadence.llm.passages import level_lengths, remove_repeated_passages
from cadence.llm.simhash import PAIRWISE_LIMIT, drop_near_duplicates, fingerprint_links, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts() -> list[str | None]:
    """Made-up texts: shared and repeated passages, copies, blanks, and one very long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["été", "日本", "x\u00a0y"]
    passage = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(30)]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(8)]
    texts += [texts[0], texts[0], texts[31], passage, passage + " ", "same " * 50, "same " * 30]
    texts += [None, "", " \n\t", "one", " ".join(words[:12]), " ".join(words[:13]), " ".join(words[:13]), " ".join(rng.choices(words, k=30_000)) + passage]
    return texts


@pytest.mark.parametrize("length", [3, 13, 40])
def test_repeated_passages_match_brute_force(documents, length):
    texts = odd_texts()
    first, expected = {}, {}
    for doc_id, text in enumerate(texts):
        words = WORD.findall(text or "")
        removed = set()
        for i in range(len(words) - length + 1):
            if first.setdefault(tuple(words[i:i + length]), doc_id) < doc_id:
                removed.update(range(i, i + length))
        expected[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in removed), len(words), len(removed))
    found = remove_repeated_passages(documents(texts), length).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == expected


def test_long_words_with_equal_hashes_are_told_apart(documents):
    # A Thue-Morse sequence and its opposite: sums of powers of an odd base modulo 2^64 can't tell them apart.
    first = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    second = first.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(12))
    found = remove_repeated_passages(documents([f"{first} {rest}", f"{second} {rest}", f"{first} {rest}."])).collect()
    assert [row.n_removed for row in sorted(found)] == [0, 0, 0]


def test_lines_of_tables_with_odd_columns(spark):
    line = "All rights reserved by the owners"
    rows = [(i, f"text {i}\n{line}", f"site{i}", 40, "x", "y", 7) for i in range(8)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, _id string, removed string, n_removed_lines long")
    found = remove_boilerplate_lines(table)
    assert sorted(found.columns) == sorted(table.columns)
    assert sorted((r.doc_id, r.text, r.n_chars, r.n_removed_lines, r.removed) for r in found.collect()) == sorted(
        [(0, f"text 0\n{line}", 40, 0, "y")] * 2 + [(i, f"text {i}", 6, 1, "y") for i in range(1, 8)] * 2)


def test_run_lengths_at_most_double():
    assert level_lengths(13) == [7, 13]
    assert level_lengths(50) == [7, 13, 25, 50]


def brute_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(marks: dict[int, int]) -> dict[int, int]:
    """Smallest reachable id per id, by spreading labels until they settle."""
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            least = min(label[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
            changed, label[a] = changed or least < label[a], min(least, label[a])
    return label


def test_near_duplicates_match_brute_force(documents):
    texts = odd_texts()
    texts += [text.upper() for text in texts[:3]] + [texts[-1] + " end", texts[-1] + " other end"]
    marks = {i: brute_fingerprint(text) for i, text in enumerate(texts)}
    table = documents(texts)
    found = near_duplicate_groups(table).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in found} == marks
    expected = brute_components(marks)
    assert {row.doc_id: row.component_id for row in found} == expected
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {row.doc_id for row in kept.collect()} == set(expected.values())


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    marks = {centre}
    while len(marks) < 4 * PAIRWISE_LIMIT:
        marks.add(centre ^ sum(1 << bit for bit in rng.sample(range(14), rng.randint(1, 6))))
    marks = dict(enumerate(sorted(marks)))
    rows = [(mark - 2**64 if mark >> 63 else mark, i) for i, mark in marks.items()]
    links = fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"))
    found = {i: i for i in marks} | {row.id: row.component_id for row in component_of(links).collect()}
    assert found == brute_components(marks)


def test_components_of_a_chain_and_of_no_links(spark):
    chain = [(i, i + 1) for i in range(100)] + [(205, 200), (200, 205), (7, 7)]
    found = {row.id: row.component_id for row in component_of(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 205: 200}
    assert component_of(spark.createDataFrame([], "a long, b long")).collect() == []


def test_boilerplate_lines_go_but_for_their_first_copy(documents):
    common, rare = "one line that every site carries", "a line that only four sites carry"
    texts = [f"own text of page {i}\n{common}\n\n{rare if i < 4 else 'short'}\n{common}" for i in range(12)] + [None, "", common]
    sources = [f"site{i}" for i in range(12)] + ["a", None, None]
    table = documents(texts, sources)
    found = {row.doc_id: row for row in remove_boilerplate_lines(table).collect()}
    assert found[0].text == texts[0]
    assert found[5].text == "own text of page 5\n\nshort" and found[5].n_removed_lines == 2
    assert found[2].text == f"own text of page 2\n\n{rare}"
    assert [found[i].text for i in (12, 13, 14)] == [None, "", ""]
    assert remove_boilerplate_lines(table).columns == [*table.columns, "n_removed_lines"]


def test_short_boilerplate_lines_go(documents):
    texts = [f"own text of page {i}\n{'All rights reserved.' if i < 6 else 'Yes.'}\nHome" for i in range(12)]
    found = {row.doc_id: row.text for row in remove_boilerplate_lines(documents(texts, [f"site{i}" for i in range(12)])).collect()}
    assert found == {0: texts[0], **{i: f"own text of page {i}" for i in range(1, 6)}, **{i: f"own text of page {i}\nYes." for i in range(6, 12)}}


def test_boilerplate_lines_of_repeated_rows(documents):
    texts = [f"own text of page {i}\none line that every site carries\nlast words of page {i}" for i in range(6)]
    table = documents(texts, [f"site{i}" for i in range(6)])
    found = remove_boilerplate_lines(table.union(table.where("doc_id = 3"))).where("doc_id = 3").collect()
    assert [(row.text, row.n_removed_lines) for row in found] == [("own text of page 3\nlast words of page 3", 1)] * 2


def test_empty_tables_give_empty_results(documents):
    empty = documents(["x"]).where("false")
    for operator in (remove_repeated_passages, near_duplicate_groups, drop_near_duplicates, remove_boilerplate_lines):
        assert operator(empty).collect() == []
