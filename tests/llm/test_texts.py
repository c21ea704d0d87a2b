"""Quality, personal data, leaks, tokens and chat formatting on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from cadence.llm.chat import format_conversations, marked_turns, read_turn, unescaped
from cadence.llm.leaks import find_leaks
from cadence.llm.personal import KINDS, emails, find_personal_data, fixed_spans, labeler_reliability, proposed_spans
from cadence.llm.pieces import MODEL, decode_pieces, encode_pieces, piece_report, with_pieces
from cadence.llm.quality import assess_documents, keep_good_documents
from cadence.llm.token_counts import TOKENIZER, context_table, document_lengths, length_at_share, tokens_at_limit
from cadence.llm.token_files import read_token_files, with_checksum, with_start, write_token_files


def prose(seed: int, size: int) -> str:
    """Made-up sentences with the word frequencies of a language."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "is", "that", "it", "was", "for"]
    words = [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(size)]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, size, 9))


def test_quality_keeps_prose_and_rejects_junk(documents):
    good = [prose(i, 200) for i in range(40)]
    junk = [prose(50, 200).replace(" ", "### "), " | ".join(prose(51, 400).split()[::3]).replace("the", "thq"), "spam words here " * 60, "too short", None, "", " "]
    found = {row.doc_id: row for row in assess_documents(documents(good + junk)).collect()}
    assert all(found[i].kept for i in range(40))
    assert not any(found[i].kept for i in (40, 42, 43, 44, 45, 46))
    assert found[42].n_words == found[42].n_repeat_words == 180 and found[42].base_failed
    assert (found[44].n_words, found[44].word_chars, found[44].class_distance) == (0, 0, None)
    table = documents(good)
    assert keep_good_documents(table).columns == table.columns and keep_good_documents(table).count() == 40
    assert assess_documents(table.where("false")).collect() == []


def test_quality_keeps_clean_texts_of_rare_languages(spark):
    # Made-up Greek, under 0.1% of all characters.
    greek = [prose(i, 60).translate(str.maketrans("abcdefghilmnoprstuw", "αβγδεφγηιλμνοπρστυω")) for i in range(2)]
    rows = [(i, prose(i, 3000), "en") for i in range(60)] + [(100 + i, text, "el") for i, text in enumerate(greek)]
    assert sum(map(len, greek)) < 0.001 * sum(len(text) for _, text, _ in rows)
    found = assess_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == 62 and all(row.kept for row in found)


def test_quality_rejects_symbol_noise_under_any_tag(spark):
    # Made-up noise: a language tag of its own, one shared with more noise, and a wrong one.
    noise = ["".join(random.Random(i).choices("#*$%&|<>~^=+ ", k=900)) for i in range(70)]
    tags = ["zz"] + ["yy"] * 60 + ["en", None] * 4 + ["el"]
    rows = [(i, prose(i, 300), "en") for i in range(300)] + [(1000 + i, text, tag) for i, (text, tag) in enumerate(zip(noise, tags))]
    found = assess_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {row.doc_id for row in found if row.kept} == set(range(300))
    assert not any(row.base_failed for row in found)


def test_quality_counts_match_plain_ones(documents):
    word, rng = re.compile(r"[^\x20\x09-\x0D]+"), random.Random(9)
    texts = ["".join(rng.choices(["a", "b", "é", "#x", "日本", " ", " ", " ", "\n", "\t", "\x0b", "\xa0", "<"], k=rng.randint(0, 200))) for _ in range(60)] + [None]
    for row in assess_documents(documents(texts)).collect():
        text = texts[row.doc_id] or ""
        words = word.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_quality_counts(documents):
    row = assess_documents(documents(["a b c\na b c\n \n \nÉé # <x>\na b c"])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 15, 3, 2, 9)


def test_emails_are_found_leftmost_first():
    # Made-up addresses, some of them broken on purpose.
    text = "a@b.c@d.e x@y é@f.gh %+-@k.l.m.\n@n.o p.q@r..s"
    assert [text[start:end] for start, end in emails(text)] == ["a@b.c", "%+-@k.l.m"]


def test_personal_data_spans(documents):
    # Made-up contact data and a made-up key.
    text = 'été me@mail.org 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111 1111 1111 1112 +1 (212) 555-0101 token = "0123456789abcdef0123456789abcdef01234567"'
    found = {row.doc_id: row for row in find_personal_data(documents([text] * 20 + [None, "", "plain words"])).collect()}
    spans = [(KINDS[kind], text[start:end]) for kind, start, end in zip(found[3].kinds, found[3].starts, found[3].ends)]
    # The two card numbers are one run of 32 digits, which is no card and isn't tried again shorter.
    assert spans[:3] == [("email", "me@mail.org"), ("ip", "10.0.0.25"), ("phone", "+1 (212) 555-0101")]
    assert spans[3][0] == "secret" and found[3].accepted == [True] * 4
    assert all(found[i].starts == [] for i in (20, 21, 22))


PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(part) <= 255 for part in match.split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    found = [(*m.span(), kind) for kind, pattern in PLAIN.items() for m in pattern.finditer(text) if fits(kind, m.group())]
    return sorted(found, key=lambda span: (span[0], list(PLAIN).index(span[2])))


def test_fixed_spans_match_plain_patterns():
    rng = random.Random(11)
    parts = ["1", "25", "255", "256", "007", "4111 1111 1111 1111", "+1 ", ".", ".", ".", "-", " ", "(", ")", "@", "a", "é", "x.y", "+", "555-0101"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        assert fixed_spans(text) == plain_spans(text), text


def test_long_runs_of_digits_take_no_time():
    started = time.monotonic()
    assert fixed_spans("0" * 5000 + "1.2.3.4") == [(0, 5007, "ip")]
    assert fixed_spans("7" * 1_000_000) == fixed_spans("1." + "7" * 1_000_000 + ".3.4") == []
    assert time.monotonic() - started < 20


def test_further_spans_are_found_and_lookalikes_left(documents):
    # Made-up numbers and keys; order numbers and file digests look alike but aren't personal.
    rng, texts, personal = random.Random(2), [], []
    for i in range(600):
        number = f"{rng.randint(2, 9)}{rng.randint(20, 89)}-{rng.randint(2, 9)}{rng.randint(20, 99)}-{rng.randint(1000, 9999)}"
        key = "".join(rng.choices("0123456789abcdef", k=40))
        case = i % 4
        texts.append([f"call me: {number} soon", f"order {rng.randint(0, 1)}{number[1:].replace('-', '.', 1)} came", f'token = "{key}"', f"path '{'/usr/share/doc' * 2}' is"][case])
        personal.append(case in (0, 2))
    found = {row.doc_id: any(row.accepted) for row in find_personal_data(documents(texts)).collect()}
    right = [found[i] == expected for i, expected in enumerate(personal)]
    assert sum(right) >= 0.95 * len(right)


def test_account_numbers_of_any_country_and_long_keys():
    # Example numbers of the IBAN register, and a made-up key.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR1420041010050500013M02606", "NL91 ABNA 0417 1643 00",
               "CH93 0076 2011 6238 5295 7", "PT50000201231234567890154", "NO93 8601 1117 947", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"]
    for number in numbers:
        text = f"IBAN {number} BIC"
        assert [(text[start:end], kind, votes) for start, end, kind, votes in proposed_spans(text, [])] == [(number, "iban", 7)]
    key = "0123456789abcdef" * 20
    assert [(start, end, kind) for start, end, kind, _ in proposed_spans(f'key = "{key}"', [])] == [(7, 327, "secret")]


def test_reliability_separates_good_labelers():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    cast = [np.where(truth, rng.random(20_000) < hit, rng.random(20_000) < miss) for hit, miss in ((0.9, 0.1), (0.8, 0.2), (0.7, 0.1))]
    share, rates, posterior = labeler_reliability(np.bincount(sum(vote << i for i, vote in enumerate(v.astype(int) for v in cast)), minlength=8))
    assert share == pytest.approx(0.4, abs=0.05)
    assert rates[0] == pytest.approx([0.9, 0.8, 0.7], abs=0.06)
    assert posterior[7] > 0.95 > 0.05 > posterior[0]


def test_leaks_are_found_with_other_numbers_and_names(spark, documents):
    question = "A farmer from Utrecht sells 12 kg of apples at the market every week, and his brother Pieter sells 7 more. How many do they sell in 12 weeks?"
    changed = question.replace("12", "31").replace("7", "5").replace("Pieter", "Anton").replace("Utrecht", "Leuven")
    benchmark = spark.createDataFrame([(0, question), (1, question), (2, "short"), (3, None)], "item_id int, text string")
    texts = [prose(1, 300), f"{prose(2, 50)}. {question} {prose(3, 50)}", f"{prose(4, 400)}.\n{changed}", question.upper(), None, "", question[:40]]
    found = {(row.doc_id, row.item_id) for row in find_leaks(documents(texts), benchmark).collect()}
    assert {(1, 0), (2, 0)} <= found <= {(1, 0), (2, 0), (3, 0)}
    assert find_leaks(documents(texts), benchmark.where("false")).collect() == []


def test_leaks_of_items_that_share_a_template(spark, documents):
    question = "Tom buys {} pens and {} books at the shop near the old station. How many things does he carry home after that?"
    items = [(1, question.format(3, 3)), (2, question.format(4, 5)), (3, question.format(6, 8))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_leaks(documents([f"{prose(1, 60)}. {items[1][1]} {prose(2, 60)}", prose(3, 200)]), benchmark).collect()
    assert [(row.doc_id, row.item_id, row.item_ids, row.coverage) for row in found] == [(0, 2, [2, 3], 1.0)]


def test_leaks_of_a_passage_with_many_questions(spark, documents):
    passage = prose(7, 80)
    asked = [f"{passage}. {prose(100 + i, 12)}?" for i in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    texts = [f"{prose(1, 60)}. {passage}. {prose(2, 60)}", asked[4], " ".join(passage.split()[:20]), prose(3, 200)]
    found = [(row.doc_id, row.item_id) for row in find_leaks(documents(texts), benchmark).collect()]
    assert sorted(found) == [(i, item) for i in (0, 1) for item in range(30)]


def test_leaks_of_short_questions_are_whole_sentences(spark, documents):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "5 + 7 - 3 = ?"), (3, "Thank you"), (4, "")], "item_id int, text string")
    texts = [f"{prose(1, 60)}. Who wrote Hamlet? {prose(2, 20)}", "The man who wrote Hamlet was born in 1564.", "Q: who wrote HAMLET", "Solve this: 5 + 7 - 3 = ?", "Solve this: 5 + 7 - 4 = ?", "Thank you"]
    found = sorted((row.doc_id, row.item_id, row.coverage) for row in find_leaks(documents(texts), benchmark).collect())
    assert found == [(0, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0)]


def test_leaks_match_a_comparison_of_all_windows(spark, documents):
    rng = random.Random(11)
    passages = [prose(20 + i, 30).lower() for i in range(4)]
    ends = [prose(40 + i, 15).lower() for i in range(6)]
    items = [" ".join([*rng.sample(passages, rng.randint(1, 3)), rng.choice(ends)]) for _ in range(25)]
    texts = [" ".join(rng.sample(passages + ends, rng.randint(1, 6))) for _ in range(30)]

    def windows(text):
        words = re.findall(r"[a-z]+", text)
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    expected = set()
    for doc, text in enumerate(texts):
        for item in items:
            # Only windows that stand in line with each other count, so each alignment is looked at by itself.
            shifts = {}
            for i, window in enumerate(windows(item)):
                for j, other in enumerate(windows(text)):
                    if window == other:
                        shifts.setdefault(j - i, set()).add(i)
            if len(set().union(*shifts.values())) >= 0.5 * len(windows(item)):
                expected.add((doc, items.index(item)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    assert {(row.doc_id, row.item_id) for row in find_leaks(documents(texts), benchmark).collect()} == expected


def odd_texts() -> list[str | None]:
    return ["Hello  world ", None, "", " ", "▁ marker ▁▁", "日本語 und Ünïcode 🎵\r\n\ttabs", "\x00 zero", "<|endoftext|> </s> <0x41>", "long" * 20_000, prose(1, 3000)]


def test_pieces_decode_to_the_same_text(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, MODEL)
    encoded = encode_pieces(documents(odd_texts()), path)
    assert {row.doc_id: row.text for row in decode_pieces(encoded, path).collect()} == {i: text or "" for i, text in enumerate(odd_texts())}


def test_pieces_of_many_texts_in_one_partition(documents, tokenizer_dir):
    path, texts = os.path.join(tokenizer_dir, MODEL), [prose(i, 20) if i % 7 else "" for i in range(2500)]
    encoded = encode_pieces(documents(texts).coalesce(1), path)
    assert {row.doc_id: row.text for row in decode_pieces(encoded, path).collect()} == dict(enumerate(texts))


def test_pieces_of_repeated_rows_and_a_clashing_column(spark, tokenizer_dir):
    table = spark.createDataFrame([(1, "a b", "x")] * 2 + [(2, None, "x")], "doc_id long, text string, piece_ids string")
    found = with_pieces(table, tokenizer_dir).collect()
    assert sorted((row.doc_id, len(row.piece_ids) > 0) for row in found) == [(1, True), (1, True), (2, False)]


def test_piece_report_decodes_every_document(spark, documents, tokenizer_dir, scratch_dir):
    documents(odd_texts()).write.parquet(f"{scratch_dir}/documents.parquet")
    found = piece_report(spark, scratch_dir, tokenizer_dir).collect()
    assert {row.doc_id: row.decoded_sha256 for row in found} == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text in enumerate(odd_texts())}


def test_token_files_hold_what_the_library_encodes(spark, documents, tokenizer_dir, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, TOKENIZER)
    texts = odd_texts()
    whole = [Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    write_token_files(documents(texts), f"{scratch_dir}/tokens", path)
    stored = read_token_files(spark, f"{scratch_dir}/tokens")
    assert {row.doc_id: row.ids for row in stored.collect()} == dict(enumerate(whole))
    placed = with_start(with_checksum(stored.selectExpr("*", "_metadata.file_path as file"))).collect()
    for row in placed:
        assert row.start == sum(map(len, whole[:row.doc_id]))
        assert row.ids_crc32 == zlib.crc32(np.array(whole[row.doc_id], "<u4").tobytes())
    lengths = {row.doc_id: row.n_tokens for row in document_lengths(documents(texts), path).collect()}
    assert lengths == {i: len(ids) - 1 for i, ids in enumerate(whole)}


def test_context_table_matches_direct_sums(spark):
    lengths = [0, 0, 3, 3, 5, 2000, 2000, 5000, 70_000]
    table = context_table(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long"))
    for row in table.collect():
        assert row.documents == lengths.count(row.context_limit)
        assert row.documents_longer == sum(n > row.context_limit for n in lengths)
        assert row.tokens_longer == sum(n for n in lengths if n > row.context_limit)
        assert row.truncated_tokens == sum(min(n, row.context_limit) for n in lengths)
    assert length_at_share(table, 0.5) == 5 and length_at_share(table, 1.0) == 70_000
    assert tokens_at_limit(table, 1000) == sum(min(n, 1000) for n in lengths)
    assert context_table(spark.createDataFrame([], "n_tokens long")).collect() == []


# Made-up turns full of control strings.
TURNS = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"#### \\</turn></turn>" + "\n"), (1, 1, "assistant", "again"),
         (2, 5, "a: b\\", None), (2, None, None, "first"), (3, 0, "assistant", "\ue000 ")]


def conversations(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")


def test_formatted_turns_can_be_read_back(spark):
    found = {row.conv_id: row for row in format_conversations(conversations(spark)).collect()}
    turns = {i: [read_turn(row.formatted[a:b]) for a, b in zip([0, *row.turn_ends], row.turn_ends)] for i, row in found.items()}
    assert turns[1] == [("user", TURNS[0][3]), ("assistant", TURNS[1][3]), ("assistant", "again")]
    assert turns[2] == [("", "first"), ("a: b\\", "")]
    learned = {i: [unescaped(row.formatted[a:b]) for a, b in zip(row.loss_starts, row.loss_ends)] for i, row in found.items()}
    assert learned == {1: [TURNS[1][3], "again"], 2: [], 3: ["\ue000 "]}


def test_templates_that_rewrite_history_are_detected(spark):
    def numbered(messages):
        return f"{len(messages)} turns\n" + marked_turns(messages)

    found = format_conversations(conversations(spark), numbered).collect()
    assert all(row.rewrites_history and row.turn_ends is None and row.formatted for row in found)
