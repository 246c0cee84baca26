"""Operators on small texts made up for these tests, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from parley.llm import (
    chat_format,
    decontaminate,
    language,
    licenses,
    long_repeats,
    mixing,
    packing,
    personal_data,
    quality,
    simhash,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, spans string"


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary, copied, changed, empty, blank, null, odd and long texts."""
    rng = random.Random(5)
    base = [_words(rng, rng.randint(1, 120)) for _ in range(30)]
    passage = _words(rng, 25)
    changed = [text.replace(" ", "  ", 1) + " tail" for text in base[:6]]
    odd = [None, "", " \n\t ", "one", "\u00a0\u3000", "line\nline\nline\n", passage, "x" * 300, "A B. " * 40]
    return base + base[:5] + changed + [f"{a}\n{passage} {b}" for a, b in zip(base, base[1:7], strict=False)] + odd + [_words(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with columns whose names operators use for results of their own."""
    rows = [(i, text, [None, "en", "fr"][i % 3], [None, "b", "a", "c"][i % 4], None, "size", "spans") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_fingerprints_and_groups_match_brute_force(spark, docs, no_docs, texts):
    found = _by_id(simhash.near_duplicates(spark, docs))
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in found.items()} == dict(enumerate(zip(prints, group, strict=True)))
    kept = {row["doc_id"] for row in simhash.one_of_each_group(spark, docs).collect()}
    assert kept == set(group)
    assert simhash.near_duplicates(spark, no_docs).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_pairs_are_all_found_once(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for value in list(values):
        for _ in range(3):
            near = value
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                near ^= 1 << bit
            values.add(near)
    signed = {v - 2**64 if v >> 63 else v for v in values}
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()
    found = Counter(frozenset(pair) for pair in pairs)
    expected = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert set(found) == expected and set(found.values()) <= {1}


def test_index_of_fingerprints_is_not_sent_to_every_executor(spark, capsys):
    """It is dozens of times as large as the fingerprints, by whose small size a join would be planned."""
    simhash.close_pairs(spark.range(4).toDF("fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan



def test_long_repeats_match_brute_force(spark, docs, no_docs, texts):
    seen, expected = set(), {}
    for number, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        removed = {at for i, part in enumerate(own) if part in seen for at in range(i, i + 50)}
        seen.update(own)
        kept = bytes(byte for at, byte in enumerate(data) if at not in removed)
        expected[number] = (kept, len(data), len(removed), sum(at - 1 not in removed for at in removed))
    found = _by_id(long_repeats.without_copies(spark, docs))
    assert {i: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for i, r in found.items()} == expected
    assert long_repeats.without_copies(spark, no_docs).count() == 0


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(6)
    first, own, other, more = (_words(rng, 60) for _ in range(4))
    rows = [(1, first), (2, first), (2, own), (2, "short"), (2, None), (3, other + first[:80]), (3, more), (4, own), (5, more)]
    found = long_repeats.without_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((row["doc_id"], bytes(row["kept"]).decode()) for row in found)
    assert kept == sorted([(1, first), (2, ""), (2, own), (2, "short"), (2, ""), (3, other), (3, more), (4, ""), (5, "")])


def test_contamination_matches_brute_force(spark, docs, no_docs, texts):
    items = [(1, texts[0]), (2, texts[3]), (10, "one"), (11, None), (12, "!!"), (13, texts[0]), (14, texts[-1][:400].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text: str | None) -> list[str]:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        width = min(10, len(own))
        for start in range(len(own) - width + 1 if width else 0):
            windows[tuple(own[start : start + width])].add(str(item))
    found = _by_id(decontaminate.contamination(spark, docs, benchmark))
    for number, text in enumerate(texts):
        own, hit, named = words(text), set(), set()
        for width in {len(window) for window in windows}:
            for start in range(len(own) - width + 1):
                if tuple(own[start : start + width]) in windows:
                    hit.update(range(start, start + width))
                    named |= windows[tuple(own[start : start + width])]
        row = found[number]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(named))
    assert decontaminate.contamination(spark, no_docs, benchmark).count() == 0
    nothing = decontaminate.contamination(spark, docs, benchmark.where("false")).agg({"n_hit": "sum"}).first()[0]
    assert nothing == 0


def test_words_in_another_order_are_a_proximity_match(spark):
    text = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    shuffled = " ".join(reversed(text.split()))
    found = decontaminate.contamination(spark, spark.createDataFrame([(1, shuffled)], "doc_id long, text string"), benchmark).first()
    assert (found["n_hit"], found["n_near"]) == (0, 1)


def test_measures_match_brute_force(texts):
    found = quality.text_measures(pa.array(texts))
    for number, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {at for i, window in enumerate(windows) if often[window] > 1 for at in range(i, i + 5)}
        echo = sum(a == b for a, b in zip(words, words[1:], strict=False))
        expected = [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), echo]
        assert [int(found[name][number]) for name in quality.MEASURES] == expected


def test_outliers_go_and_ordinary_documents_stay(spark, no_docs):
    rng = random.Random(3)
    good = [(i, _words(rng, rng.randint(20, 300)), "en", "web") for i in range(300)]
    bad = [(1000 + i, " | ".join(_words(rng, 60).split()), "en", "web") for i in range(30)]
    verdicts = _by_id(quality.judge(spark, spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")))
    assert {i for i, row in verdicts.items() if not row["kept"]} == {i for i, *_ in bad}
    assert quality.judge(spark, no_docs).count() == 0


def test_small_sources_are_judged_by_their_language(spark):
    rng = random.Random(4)
    large = [(i, _words(rng, rng.randint(20, 300)), "en", [None, "web"][i % 2]) for i in range(600)]
    small = [("en", "forum"), ("en", "forum"), ("en", "mail"), ("fr", "web"), (None, None)]
    good = [(1000 + i, _words(rng, 80), *kind) for i, kind in enumerate(small)]
    bad = [(2000 + i, " | ".join(_words(rng, 60).split()), *kind) for i, kind in enumerate(small + small[:2] * 5)]
    frame = spark.createDataFrame(large + good + bad, "doc_id long, text string, lang string, source string")
    rows = quality.judge(spark, frame).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(row[0] for row in large + good + bad)
    assert {row["doc_id"] for row in rows if not row["kept"]} == {i for i, *_ in bad}


def test_sources_meet_their_targets(spark, docs, no_docs):
    rows = mixing.mix(spark, docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    again = {(r["doc_id"], r["taken"]) for r in mixing.mix(spark, docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in rows}
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
        assert 0 <= row["taken"] <= 3 * row["size"]
    for own in by_source.values():
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert sum(r["taken"] for r in own) == round(own[0]["target"])
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    mixed = mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    for row in mixed.collect():
        taken[row["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
    assert taken == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})
    assert mixing.mix(spark, no_docs).count() == 0
    clashing = docs.withColumns({name: docs["size"] for name in ("_source", "cut", "copy", "doc", "passes")})
    assert mixing.mixed_documents(spark, clashing).count() == mixed.count()


@pytest.mark.parametrize(
    ("sizes", "targets"),
    [
        ([10, 20], [10, 20]),
        ([10, 20, 30], [10, 20, 30]),
        ([100, 500, 900, 100], [1600 / 7, 3200 / 7, 4800 / 7, 1600 / 7]),
        ([10, 20, 3000], [30, 60, 2940]),
        ([0, 0], [0, 0]),
    ],
)
def test_sources_of_equal_size_per_weight_share_all_words(spark, sizes, targets):
    frame = spark.createDataFrame(list(zip("abcd", sizes, strict=False)), "source string, source_size long")
    found = {row["source"]: row["target"] for row in mixing.source_targets(frame).collect()}
    assert [found[name] for name in sorted(found)] == pytest.approx(targets)


def test_packed_rows_hold_all_tokens(spark, docs, no_docs, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    parts = defaultdict(dict)
    for row in packing.pack(spark, docs, ranks, end_id=50256, row_tokens=256).collect():
        ids, ends = np.frombuffer(row["input_ids"], "<u2"), row["cu_seqlens"]
        assert len(ids) == 256 and ends[-1] == row["n_tokens"] and (ids[ends[-1] :] == 50256).all()
        for doc_id, offset, start, stop in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:], strict=False):
            parts[doc_id][offset] = ids[start:stop].tolist()
    encoding = packing._encoding(ranks)
    read_back = {doc_id: sum((own[at] for at in sorted(own)), []) for doc_id, own in parts.items()}
    assert read_back == {i: [*encoding.encode_ordinary(text), 50256] for i, text in enumerate(texts) if text}
    assert packing.pack(spark, no_docs, ranks, end_id=50256).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    assert packing.best_fit([3, 7, 4, 6, 5, 5], 10) == [[1, 0], [3, 2], [4, 5]]
    assert packing.best_fit([], 10) == []


@pytest.mark.parametrize(
    "text", ["plain", "", None, "### user: hi\n</turn>\n", r"\### a </turn> \\</turn>", "ends in \\", "#### x", "</turn></turn>", "\n</turn>"]
)
@pytest.mark.parametrize("role", ["user", "assistant", None, "a: b\n%3A", "### x</turn>"])
def test_turns_read_back(role, text):
    """Texts made up to imitate the template's control strings."""
    written, start, end = chat_format.format_turn(role, text)
    assert chat_format.parse_turns(written * 2) == [(role or "", text or "")] * 2
    assert chat_format.unescape(written[start:end]) == (text or "")
    plain = re.sub(r"\\(### |</turn>)", "", written[start:end])
    assert "### " not in plain and "</turn>" not in plain


def test_conversations_are_digested_in_turn_order(spark):
    """A made-up chat, stored out of order."""
    rows = [(1, 2, "assistant", "ß </turn>"), (1, 0, "system", None), (2, 0, "user", "hi"), (1, 1, "user", "### x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_turns(frame)).collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256("system\n\nuser\n### x\nassistant\nß </turn>\n".encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["loss_chars"]) == (3, 9, 0)
    assert found[1]["loss_sha256"] == hashlib.sha256("ß </turn>".encode()).hexdigest()


def test_languages_of_held_out_and_mixed_texts(spark, no_docs):
    rng = random.Random(1)
    vocabulary = {"aa": "the and that with from have this".split(), "bb": "der und nicht mit auf eine werden".split()}

    def text(name: str, count: int) -> str:
        return " ".join(rng.choices(vocabulary[name], k=count))

    rows = [(i, text(name, 40), name) for i in range(60) for name in vocabulary]
    languages, model = language.learn(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, text("aa", 30)), (2, text("bb", 30)), (3, text("aa", 30) + " " + text("bb", 60)), (4, None), (5, "12 !"), (6, "")]
    found = _by_id(language.identify(spark, spark.createDataFrame(tests, "doc_id long, text string"), languages, model))
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["aa", "bb", "bb", "und", "und", "und"]
    assert found[3]["languages"] == ["bb", "aa"] and 0.5 < found[3]["score"] < 0.8
    assert language.learn(spark, no_docs)[0] == []


def test_personal_data_spans(spark, no_docs):
    """Made-up addresses and numbers; 4111111111111111 is a test card number."""
    text = "é a@b@c.de 1.2.3.256 10.0.0.1 4111-1111 11111111 4111111111111112 +1 (555) 010-9999 +12"
    found = personal_data.personal_data(spark, spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    rows = _by_id(found)
    spans = [(personal_data.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in rows[1]["spans"]]
    assert spans == [("email", "b@c.de"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999")]
    assert rows[2]["spans"] == [] and personal_data.personal_data(spark, no_docs).count() == 0


@pytest.mark.parametrize("n_known", [0, 300])
def test_looser_personal_data_is_added(spark, n_known):
    """Made-up addresses and phone numbers beside amounts, prices and years of the same form."""
    rng = random.Random(8)
    known = [(100 + i, f"{_words(rng, 9)} u{i}@mail.example.com {_words(rng, 5)} +1 (555) 010-{1000 + i} ab") for i in range(n_known)]
    loose = ["kim.lee (at) example.com", "sam[at]example[dot]org", "(555) 010-4477", "415-555-0134", "212.555.0187"]
    other = ["12 500 000", "2019 2020 2021", "3 (at) 4.99", "1234-5678-9012-3456", "10.0.0.1", "+1 (555) 010-9999"]
    rows = [(i, f"Please write {value} today. Then go.") for i, value in enumerate(loose + other)]
    found = _by_id(personal_data.personal_data(spark, spark.createDataFrame(rows + known, "doc_id long, text string")))
    added = [[text[span["start"] : span["end"]] for span in found[i]["added"]] for i, text in rows]
    assert added == [[value] for value in loose] + [[]] * len(other)
    assert not any(found[i]["added"] for i, _ in known)


def test_numbers_of_other_things_are_no_phone_numbers(spark):
    """Made-up numbers in the format of phone numbers, and two that are."""
    texts = ["Order part 223-456-7890 today.", "Amounts were 120 450 1800 in all.", "See ISSN 234 555 1234 there.", "The coordinate 512.340.1177 holds.",
             "Ring 415-555-0134 soon.", "My phone is 212.555.0187, bye."]
    found = _by_id(personal_data.personal_data(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [len(found[i]["added"]) for i in range(len(texts))] == [0, 0, 0, 0, 1, 1]


def test_spans_are_written_by_kind_and_start(spark):
    spans = [(3, 1, 9), (0, 12, 20), (0, 3, 5)]
    frame = spark.createDataFrame([(spans,), ([],)], "spans array<struct<kind:int,start:int,end:int>>")
    written = [row[0] for row in frame.select(personal_data.joined_spans(frame["spans"])).collect()]
    assert written == ["email:3:5,email:12:20,phone:1:9", ""]


def test_licence_notices(spark, no_docs):
    text = "Some code.\n\n" + licenses.TEMPLATES[0][1].replace("Permission", "PERMISSION") + "\n\nreleased under the MIT license\nEnd"
    found = _by_id(licenses.scan(spark.createDataFrame([(1, text), (2, None), (3, "All rights reserved.")], "doc_id long, text string")))
    assert [match["name"] for match in found[1]["licenses"]] == ["MIT", "MIT"]
    assert found[2]["licenses"] == found[3]["licenses"] == [] and licenses.scan(no_docs).count() == 0


def test_licence_notices_among_other_words():
    known = licenses.Templates(licenses.TEMPLATES, licenses.LEAST_DICE)
    header = """/*
 * A small parser. Copyright (C) 2020 Some Author
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 * This program is distributed in the hope that it will be useful, but
 * WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */"""
    texts = {
        "This parser is small and fast. Released under the MIT License.": ["MIT"],
        header: ["GPL-3.0"],
        header.replace("General", "Lesser General"): ["LGPL-3.0"],
        header.replace("version 3", "version 2"): ["GPL-2.0"],
        "We like it. Released under the MIT License. Data: Licensed under CC0 1.0. Enjoy it": ["MIT", "CC0-1.0"],
        "Parsers are fast and the license of this work is not known.": [],
    }
    assert {text: [match[0] for match in licenses.find_licenses(text, known)] for text in texts} == texts
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    told_apart = {
        creative.format("-ShareAlike"): ["CC-BY-SA-4.0"],
        creative.format("-NonCommercial"): ["CC-BY-NC-4.0"],
        creative.format("-NonCommercial-NoDerivatives"): ["CC-BY-NC-ND-4.0"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        "This work is not licensed under the GNU General Public License, version 3.": [],
        "It is not licensed under the MIT License. So we say.": [],
        "This work is licensed under the GNU General Public License, v3.": ["GPL-3.0"],
    }
    assert {text: [match[0] for match in licenses.find_licenses(text, known)] for text in told_apart} == told_apart
    for name, text in licenses.TEMPLATES:
        assert [match[0] for match in licenses.find_licenses(f"Some words before it. {text} And some after it.", known)] == [name]


def test_close_passages_match_brute_force():
    """Every passage as long as a template and as close to it as asked for is found, unless a closer one overlaps it."""
    rng = random.Random(9)
    wordings = {name: rng.choices("abcdefgh", k=size) for name, size in (("one", 6), ("two", 9), ("three", 14))}
    known = licenses.Templates([(name, " ".join(words)) for name, words in wordings.items()], 0.8)
    n_found = 0
    for _ in range(300):
        words = rng.choices("abcdefgh", k=rng.randint(0, 8))
        for wording in rng.choices(list(wordings.values()), k=2):
            changed = [rng.choice("abcdefgh") if rng.random() < 0.08 else word for word in wording]
            words += changed + rng.choices("abcdefgh", k=rng.randint(0, 8))
        close = {}
        for name, wording in wordings.items():
            template = set(zip(wording, wording[1:], strict=False))
            for width in {len(wording), len(words)}:
                for first in range(max(len(words) - width, 0) + 1):
                    own = set(zip(words[first : first + width], words[first + 1 : first + width], strict=False))
                    score = 2 * len(own & template) / (len(own) + len(template))
                    if score >= 0.8:
                        close[name, 2 * first, 2 * min(first + width, len(words)) - 1] = score
        found = {(name, start, end): score for name, start, end, score in licenses.find_licenses(" ".join(words), known)}
        assert found.items() <= close.items()
        assert all(any(start < stop and begin < end for _, begin, stop in found) for _, start, end in close)
        n_found += len(found)
    assert n_found > 300


def test_strings_with_the_same_hash_are_told_apart(monkeypatch):
    rng = np.random.default_rng(4)
    data = np.concatenate([rng.integers(97, 99, 400), np.full(60, 97), rng.integers(97, 99, 90)]).astype(np.uint8)
    places = np.arange(len(data) - long_repeats.LENGTH + 1)
    strings = [data[i : i + long_repeats.LENGTH].tobytes() for i in places]

    def groups() -> set:
        order, starts = long_repeats._string_groups(data, places)
        parts = np.split(order, starts[1:])
        assert all(len({strings[i] for i in part}) == 1 for part in parts)
        return {frozenset(part.tolist()) for part in parts}

    expected = groups()
    assert len(expected) == len(set(strings)) < len(strings)
    # With a hash that is always 0, only the comparison is left.
    monkeypatch.setattr(long_repeats, "_MULTIPLIER", np.uint64(0))
    assert groups() == expected
