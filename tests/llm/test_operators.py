"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small rows made here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import (
    binary_search,
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    packing,
    passage_dedup,
    simhash_dedup,
    toxicity,
    url_filter,
)
from riskloom.llm.queries import word_tokenizer

DOCS = "doc_id long, text string, lang string, line string, key long"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))


def documents(spark, texts, langs=None):
    """Rows with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), "x", 7) for i, t in enumerate(texts)], DOCS).repartition(3)


ODD = [None, "", "   ", "\n\n", "?!", "a", "é" * 50, "Same line that is long enough to be compared.\n" * 3, "word " * 30_000]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [words(rng, rng.randint(0, 60)) for _ in range(40)] + ODD + ["Don't STOP… 12,5\u00a0x\x1cy", "a<|endoftext|>b"]
    rows = packing.pack(documents(spark, texts), word_tokenizer(), length=32, with_ids=True).collect()
    plain = Tokenizer.from_file(word_tokenizer())
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 and r.start == len(whole.get(r.doc_id, b"")) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(whole[i], "<u4").tolist() == want
    last = max(sequences)
    for sequence, pieces in sequences.items():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and (ends[-1] == 32 or sequence == last)


def test_words_get_the_ids_of_the_whole_tokenizer():
    """Random words of several scripts, with marks, contractions, digits, combining accents and letters that change when lowered."""
    rng = random.Random(21)
    letters, odd = [chr(c) for c in range(32, 0x530)], list("abcdeABCéÉßΣσςİıǅſ'.,\u0301\u0345 \t\x1c’“12½ª한국文")
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 9))) + end for pool in (letters, odd) for end in ("", ",", "'s", "),") for _ in range(500)]
    tokens = packing.WordTokenizer(word_tokenizer())
    for text, ids in zip(texts, tokens.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_new_words_skip_normalising_and_splitting():
    """Only the marks between words of letters need the whole tokenizer, once each."""
    tokens = packing.WordTokenizer(word_tokenizer())
    whole, asked = tokens.tokenizer, []

    class Recording:
        def encode(self, text, **options):
            asked.append(text)
            return whole.encode(text, **options)

    tokens.tokenizer = Recording()
    text = ", ".join(words(random.Random(22), 2000, "abcdéßяλ").split()) + "."
    assert np.frombuffer(tokens.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert asked == [",", "."]


def test_simhash_links_match_brute_force(spark):
    rng = random.Random(2)
    base = [words(rng, 120) for _ in range(15)]
    near = []
    for text in base:
        for _ in range(4):
            own = text.split()
            own[rng.randrange(len(own))] = "changed"
            near.append(" ".join(own))
    texts = base + near + base[:5] + ODD
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash_dedup.simhash(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == label and len(set(label)) < len(texts) - 10
    assert prints[0] and not prints[len(base) + len(near) + 5]


def test_fingerprints_follow_their_definition():
    def plain(text: str) -> int:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ["", " \t", "One", "one TWO", "a b c", "É é\x1cx É\xa0é  A\nb c A b c", "the same words the same words the same words"]:
        assert simhash_dedup.simhash(text) == plain(text)


def test_fingerprints_at_every_distance_link_up_to_three_bits(spark):
    rng = random.Random(3)
    pairs = []
    for distance in range(1, 6):
        for _ in range(30):
            a = rng.getrandbits(64)
            pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(64), distance)), distance))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for a, b, _ in pairs for v in (a, b)], "print long")
    links = {frozenset((r.a, r.b)) for r in simhash_dedup.linked_fingerprints(prints).collect()}
    assert links == {frozenset((signed(a), signed(b))) for a, b, d in pairs if d <= 3}


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(4)
    base = [words(rng, 7) for _ in range(12)]
    lines = []
    for line in base * 3:
        at = rng.randrange(len(line))
        lines.append(rng.choice([line, line[:at] + "é" + line[at:], line[:at] + line[at + 1 :], line[:at] + "Z" + line[at + 1 :], line[:at] + "zz" + line[at:]]))
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)] + ODD
    docs = documents(spark, texts)
    places = [(d, n, line.strip(" ").lower()) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if len(line.strip(" ")) >= 30]
    staying, want = [], set()
    for d, n, x in places:
        if any(abs(len(x) - len(y)) <= 1 and (x == y or len(x) < 500 and edits(x, y) <= 1) for y in staying):
            want.add((d, n))
        else:
            staying.append(x)
    got = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no) for r in got} == want and len(want) > 10
    assert all((r.kept_doc_id, r.kept_line_no) < (r.doc_id, r.line_no) and (r.kept_doc_id, r.kept_line_no) not in want for r in got)
    kept = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    for d, t in enumerate(texts):
        left = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in want)
        if any(x == d for x, _ in want) and not left.strip(" "):
            assert d not in kept
        else:
            assert kept[d].text == left and kept[d].line == "x"


def test_short_lines_are_removed_only_as_exact_repeats(spark):
    docs = documents(spark, ["All rights reserved.\n\t\n\r\nOne", " all rights reserved. \n\t\n\r\nOnes", "All right reserved.\n\nTwo"])
    got = [(r.doc_id, r.line_no, r.kept_doc_id, r.kept_line_no, r.edited) for r in line_dedup.repeated_lines(docs).collect()]
    assert got == [(1, 0, 0, 0, False)]
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}[1] == "\t\n\r\nOnes"


def test_a_line_goes_only_because_of_a_line_that_stays(spark):
    steps = ["abcdefghij " * 4]
    for at in range(6):
        steps.append(steps[-1][: 5 * at] + "#" + steps[-1][5 * at + 1 :])  # each is one edit from the one before
    got = {(r.doc_id, r.kept_doc_id) for r in line_dedup.repeated_lines(documents(spark, [*steps, steps[1], steps[2]])).collect()}
    assert got == {(1, 0), (3, 2), (5, 4), (7, 0), (8, 2)}


def test_decontamination_finds_edited_passages_like_a_full_scan(spark):
    """Every item is planted with one word changed, added or left out; half of all items share a phrase."""
    rng = random.Random(15)
    phrase = words(rng, 7)
    items = [words(rng, rng.randint(8, 60)) + (f" {phrase} " if i % 2 else " ") + words(rng, 5) for i in range(60)]
    texts = []
    for item in items:
        edited = item.split()
        at = rng.randrange(len(edited))
        edited[at : at + rng.randint(0, 1)] = [words(rng, 1)] * rng.randint(0, 1)
        texts.append(f"{words(rng, 30)} {' '.join(edited)} {words(rng, 30)}")

    def shingles(found):
        return Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))

    wanted = [shingles(item.split()) for item in items]
    held = Counter(h for found in wanted for h in found)
    want = {}
    for doc, text in enumerate(texts):
        for item, ours in enumerate(wanted):
            size = len(items[item].split())
            for at in range(len(text.split()) - size + 1):
                theirs = shingles(text.split()[at : at + size])
                if not ours.keys() & theirs.keys():
                    continue
                weight = lambda h: math.log(1 + len(items) / (held[h] if h in ours else 1))
                both, either = (sum(weight(h) * pick(ours[h], theirs[h]) for h in ours | theirs) for pick in (min, max))
                if both / either >= 0.8:
                    want[doc, item] = max(want.get((doc, item), 0), both / either)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    once, passes = ({(r.doc_id, r.item_id): r.similarity for r in decontamination.leaks(documents(spark, texts), benchmark, items_a_pass=n).collect()} for n in (100, 9))
    assert once == passes and len(want) > 30
    assert set(once) <= set(want) and len(once) >= 0.98 * len(want)
    assert all(once[k] == pytest.approx(want[k]) for k in once)


def test_decontamination_finds_items_and_leaves_clean_texts(spark):
    rng = random.Random(5)
    items = [words(rng, n) for n in (12, 20, 33, 47, 90)] + [None, "", "one"]
    clean = [words(rng, 200) for _ in range(10)]
    leaking = [f"{words(rng, 50)} {item.upper()}! {words(rng, 30)}" for item in items[:5]]
    edited = items[4].split()
    edited[-2] = "other"
    texts = clean + leaking + [words(rng, 9) + "\n" + " ".join(edited), items[1]] + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {*((10 + i, i) for i in range(5)), (15, 4), (16, 1)}
    assert found[10, 0].word == 50 and found[10, 0].similarity == 1 and 0.8 <= found[15, 4].similarity < 1
    assert decontamination.remove_leaking(docs, benchmark).count() == len(texts) - 7
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    """The insult 'blarg' and its inflections are made up for the test."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(400):
        own = words(rng, 80).split()
        if i % 4 == 0:
            own[10:12] = ["blarg" + rng.choice(["", "s", "ing", "est"]), "Blarg!"]
        texts.append(" ".join(own))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, texts + ODD)
    table = spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, table.where("doc_id < 300"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(got) == len(texts) + len(ODD)
    assert all(got[i].predicted == toxic and 0 <= got[i].score <= 1 for i, toxic in labels)
    assert all(got[i].predicted == 0 for i in range(len(texts), len(got)))
    assert got[0].passages[0].start == 10 and got[0].passages[0].end == 12
    assert toxicity.score(docs, toxicity.train(docs, table.limit(0))).where("predicted = 1").count() == 0


def test_maximal_segments_match_their_definition():
    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(1, 12)
        at = sorted(rng.sample(range(60), n))
        gains = [rng.choice([0.3, 0.7, 1.1]) for _ in at]
        found = toxicity.maximal_segments(at, gains)
        value = [-toxicity.DRIFT] * 60
        for i, g in zip(at, gains):
            value[i] = g
        best = max(sum(value[a:b]) for a in range(60) for b in range(a + 1, 61))
        assert max(s for *_, s in found) == pytest.approx(best)
        assert all(s == pytest.approx(sum(value[a:b])) for a, b, s in found)
        assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:]))


def test_long_clean_texts_with_a_weak_hit_score_low():
    law = toxicity.ToxicWords(np.array([], np.uint64), np.array([]), decay=0.25, rate=3e-4)
    assert toxicity.document_score(500_000, [(0, 1, 4.0)], law) < 0.01
    assert toxicity.document_score(50_000, [(i, i + 1, 4.0) for i in range(40)], law) > 0.99
    assert toxicity.poisson_tail(3, 2.0) == pytest.approx(1 - 5 * np.exp(-2)) and toxicity.poisson_tail(1, 5_000.0) == 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    alphabets = {"aa": "abcde", "bb": "bcdef", "cc": "éàxyz"}
    texts, langs = [], {}
    for i in range(240):
        langs[i] = list(alphabets)[i % 3]
        texts.append(words(rng, 60, alphabets[langs[i]]))
    docs = documents(spark, texts + ODD, {i: x for i, x in langs.items() if i < 180})
    tree = language_id.train(docs)
    got = {r.doc_id: r for r in language_id.identify(docs, tree).collect()}
    assert [got[i].lang_pred for i in range(240)] == [langs[i] for i in range(240)]
    assert [got[240 + i].lang_pred for i in range(5)] == ["und"] * 5 and all(0 <= r.score <= 1 for r in got.values())
    chances = np.exp(-tree.costs.reshape(-1, language_id.SYMBOLS, 3)).sum(1)
    assert np.allclose(chances, 1, atol=1e-4)
    none = language_id.train(docs.where("lang is null"))
    assert {r.lang_pred for r in language_id.identify(docs, none).collect()} == {"und"}


def test_code_lengths_follow_the_definition(spark):
    """Longest known context first; escape to the next shorter one, without the bytes already tried."""
    rng = random.Random(19)
    learned = {"aa": [words(rng, 150, "abé") for _ in range(3)], "bb": [words(rng, 150, "bcd") for _ in range(3)]}
    texts = learned["aa"] + learned["bb"]
    tree = language_id.train(documents(spark, texts, {i: "aa" if i < 3 else "bb" for i in range(6)}))
    symbols = lambda text: [0] * 3 + [b - 101 if b > 127 else b - 96 if 97 <= b <= 122 else 0 for b in text.lower().encode()]

    def followers(language: str, context: tuple) -> Counter:
        found = Counter()
        for own in (symbols(text + "   ") for text in learned[language]):  # texts end in spaces as well
            found.update(own[i] for i in range(3, len(own)) if tuple(own[i - len(context) : i]) == context)
        return found

    seen = {}

    def chances(language: str, context: tuple) -> list[float]:
        if (language, context) not in seen:
            shorter = chances(language, context[1:]) if context else [1 / language_id.SYMBOLS] * language_id.SYMBOLS
            after = followers(language, context)
            known = not context or sum(sum(followers(x, context).values()) for x in learned) >= language_id.LEAST_SEEN
            if known and after:
                rest = sum(p for b, p in enumerate(shorter) if b not in after)
                total = sum(after.values()) + len(after)
                shorter = [after[b] / total if b in after else len(after) / total * p / rest for b, p in enumerate(shorter)]
            seen[language, context] = shorter
        return seen[language, context]

    tested = ["abba cé!", "d", "", "Zebra bcd"]
    want = [[-sum(math.log(chances(x, tuple(own[i - 3 : i]))[own[i]]) for i in range(3, len(own))) for x in ("aa", "bb")] for own in map(symbols, tested)]
    assert language_id.code_lengths(tested, tree) == pytest.approx(np.array(want), rel=1e-4, abs=1e-6)


def test_passages_are_cut_by_their_offsets(spark):
    rng = random.Random(9)
    sentence = lambda n: words(rng, n).capitalize() + "."
    passage = " ".join(sentence(12) for _ in range(5))
    texts = [f"{sentence(9)} {passage} {sentence(9)}", sentence(40), f"{sentence(8)}\n{passage.upper()}\n{sentence(8)}", sentence(6) + " " + passage[:40], *ODD]
    got = passage_dedup.repeated_passages(documents(spark, texts)).where("doc_id < 4").collect()
    assert [(r.doc_id, r.words, r.kept_doc_id) for r in got] == [(2, 60, 0)]
    assert texts[2][got[0].start : got[0].end].strip() == passage.upper()


def test_passages_go_on_inside_sentences_and_short_whole_lines_count(spark):
    rng = random.Random(13)
    head, middle, tail, line = words(rng, 15), words(rng, 8), words(rng, 15), words(rng, 4)
    shared = f"{head}. {middle}. {tail}"
    texts = [f"{words(rng, 5)} {shared} {words(rng, 5)}.", f"{words(rng, 6)} {shared} {words(rng, 6)}.", f"{words(rng, 9)}\n{line}\n{words(rng, 9)}", f"{line}\n{words(rng, 9)}. {middle}. {words(rng, 5)}"]
    got = {(r.doc_id, texts[r.doc_id][r.start : r.end].strip(), r.words, r.kept_doc_id) for r in passage_dedup.repeated_passages(documents(spark, texts)).collect()}
    assert got == {(1, shared, 38, 0), (3, line, 4, 2)}


@pytest.mark.parametrize("words, width", [(1, None), (1, 22), (3, 11)])
def test_nearest_codes_match_brute_force(spark, monkeypatch, words, width):
    rng = random.Random(10)
    codes = [rng.getrandbits(64 * words) for _ in range(60)] + [5] * 40
    codes += [c ^ 1 << rng.randrange(64 * words) ^ 1 << rng.randrange(64 * words) for c in codes[:80] for _ in range(5)]
    if width:
        cut = binary_search.segments
        monkeypatch.setattr(binary_search, "segments", lambda words, codes: cut(words, 1 << width))
    signed = lambda c: [((c >> 64 * w) & ((1 << 64) - 1)) - (((c >> 64 * w + 63) & 1) << 64) for w in range(words)]
    table = spark.createDataFrame([*((i, signed(c)) for i, c in enumerate(codes)), (None, signed(1)), (999, None), (3, signed(codes[3]))], "vec_id long, code array<long>")
    got = sorted(tuple(r) for r in binary_search.nearest(table, table.where("vec_id % 9 = 0"), 4).collect())
    want = []
    for q in range(0, len(codes), 9):
        order = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:4]
        want += [(q, i, d, n + 1) for n, (d, i) in enumerate(order)]
    assert got == sorted(want)
    if not width:
        assert binary_search.nearest(table.limit(3), table.limit(1), 10).count() <= 2
        assert binary_search.nearest(table.limit(0), table, 10).isEmpty() and binary_search.nearest(table, table.limit(0), 10).isEmpty()


def test_sign_codes_use_every_value(spark):
    rows = [(1, [1.0] * 64 + [-1.0, 2.0]), (2, None), (3, [0.5, float("nan"), None, -0.0]), (4, [])]
    got = {r.vec_id: r.code for r in binary_search.sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert (got[1], got[2], got[4]) == ([-1, 2], [0, 0], [0, 0]) and got[3][0] & 1 and not got[3][0] & 12


def test_url_rules_and_link_verdicts(spark):
    urls = ["https://A.Org/x?y", "http://b.org/bad/1#t", "http://friend.net/a", "http://farm.net/a", "http://far.net", "b.org/bad/", None, "x://?q/b"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    links = spark.createDataFrame([("a.org", "friend.net"), ("farm.net", "b.org"), (None, "a.org")], "source string, target string")
    rules = [("allow", "org", "/"), ("block", "b.org", "/bad/")]
    got = {r.page_id: r for r in url_filter.judge(pages, links, rules).collect()}
    assert [got[i].verdict for i in range(8)] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert [(got[i].host, got[i].path) for i in (0, 1, 4, 5, 6, 7)] == [("a.org", "/x"), ("b.org", "/bad/1"), ("far.net", ""), ("", ""), ("", ""), ("", "")]
    assert got[1].rule == "b.org/bad/" and got[2].rule is None and got[2].trust > 0
    html = spark.createDataFrame([("http://a.org/", """<a href="https://B.com/x"> <a HREF=//c.net?q> <a href='/own'>""")], "url string, html string")
    assert {tuple(r) for r in url_filter.page_links(html).collect()} == {("a.org", "b.com"), ("a.org", "c.net")}


def test_ranks_equal_a_plain_power_iteration(spark):
    rng = random.Random(16)
    links = {(a, b) for a in range(12) for b in rng.sample(range(12), 3) if a != b}
    out = Counter(a for a, _ in links)
    seeds = {0: 0.7, 5: 0.3}
    ranks = dict(seeds)
    for _ in range(60):
        passed = {n: 0.0 for n in range(12)}
        for a, b in links:
            passed[b] += 0.75 * ranks.get(a, 0) / out[a]
        ranks = {n: passed[n] + 0.25 * seeds.get(n, 0) for n in range(12)}
    table = spark.createDataFrame([(str(a), str(b), 1 / out[a]) for a, b in links], "source string, target string, share double")
    start = spark.createDataFrame([(str(n), s) for n, s in seeds.items()], "node string, seed double")
    got = {int(r.node): r.rank for r in url_filter.spread_ranks(table, start, 0.75, 1e-4).collect()}
    assert sum(abs(got.get(n, 0) - r) for n, r in ranks.items()) < 1e-4


def test_hosts_are_linked_with_their_domains(spark):
    pages = spark.createDataFrame([(u,) for u in ("http://a.b.Example.org/x", "http://example.org", "x", None, "http://c.example.org")], "url string")
    got = {tuple(r) for r in url_filter.domain_links(pages).collect()}
    up = {("a.b.example.org", "b.example.org"), ("b.example.org", "example.org"), ("c.example.org", "example.org")}
    assert got == up | {(b, a) for a, b in up}


def test_licence_notices_are_found_in_unseen_wording(spark):
    rng = random.Random(11)
    texts = [words(rng, 30) + "\n" + words(rng, 12) for _ in range(80)]
    texts += ["x\nThis tool is released under the MIT license!", "Licensed under the Apache License, Version 2.0", *ODD]
    docs = documents(spark, texts)
    got = {(r.doc_id, r.paragraph, r.family) for r in license_scan.scan(docs, license_scan.train(docs)).collect()}
    assert got == {(80, 1, "MIT"), (81, 0, "Apache")}


def test_licence_texts_headers_and_wrapped_notices_are_found(spark):
    rng = random.Random(12)
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:"""
    notices = [mit, gpl, bsd, "Licensed under the Apache License,\nVersion 2.0.", "// SPDX-License-Identifier: (LGPL-2.1-only OR ISC)"]
    texts = [words(rng, 30) + "\n" + words(rng, 12) for _ in range(80)] + [f"{words(rng, 9)}\n{n}\n{words(rng, 9)}" for n in notices]
    docs = documents(spark, [*texts, "SPDX-License-Identifier: ISC"])
    got = sorted((r.doc_id, r.paragraph, r.lines, r.family) for r in license_scan.scan(docs, license_scan.train(docs)).collect())
    assert got == [(80, 1, 5, "MIT"), (81, 1, 4, "GPL"), (82, 1, 2, "BSD"), (83, 1, 2, "Apache"), (84, 1, 1, "ISC"), (84, 1, 1, "LGPL"), (85, 0, 1, "ISC")]


def test_recall_of_licence_notices(spark):
    """Wordings that are not among the notices of the library, for every family and for licences of none."""
    wordings = ["This project is licensed under the {} license.", "Released under the {}.", "The code in this repository is available under the {} license", "Licensed under {}, see LICENSE."]
    names = {
        "Apache": ["Apache License 2.0", "Apache 2.0"], "AGPL": ["GNU Affero General Public License", "AGPL"], "BSD": ["BSD 3-Clause", "BSD"], "CC0": ["CC0 1.0"],
        "EPL": ["Eclipse Public License", "EPL"], "GPL": ["GNU General Public License v3", "GPL"], "ISC": ["ISC"], "LGPL": ["GNU Lesser General Public License", "LGPL"],
        "MIT": ["MIT"], "MPL": ["Mozilla Public License 2.0", "MPL"], "Unknown": ["Zebra", "Artistic", "Beerware"],
    }
    planted = [(family, w.format(n)) for family, known in names.items() for n in known for w in wordings]
    rng = random.Random(13)
    clean = [words(rng, 30) for _ in range(80)] + ["The license of the driver was taken under the bridge.", "He was released under the terms of the court."]
    texts = clean + [f"{words(rng, 9)}\n{notice}\n{words(rng, 9)}" for _, notice in planted]
    docs = documents(spark, texts)
    found = {r.doc_id: r.family for r in license_scan.scan(docs, license_scan.train(docs)).collect()}
    assert [(clean[i], f) for i, f in found.items() if i < len(clean)] == []
    missed = [(family, notice, found.get(i + len(clean))) for i, (family, notice) in enumerate(planted) if found.get(i + len(clean)) != family]
    assert len(missed) <= 0.1 * len(planted), missed


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, ["x"]).limit(0)
    for result in (
        packing.pack(docs, word_tokenizer()),
        simhash_dedup.near_duplicates(docs),
        line_dedup.repeated_lines(docs),
        passage_dedup.repeated_passages(docs),
        language_id.identify(docs, language_id.train(docs)),
        license_scan.scan(docs, license_scan.train(docs)),
        decontamination.leaks(docs, spark.createDataFrame([(1, "one two three")], "item_id long, text string")),
        toxicity.score(docs, toxicity.train(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))),
        binary_search.sign_codes(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        url_filter.judge(*[spark.createDataFrame([], s) for s in ("page_id long, url string", "source string, target string")], [("allow", "org", "/")]),
    ):
        assert result.count() == 0


def test_rare_languages_and_rare_toxic_texts_are_learned(spark):
    """The insult 'blarg' is made up for the test."""
    rng = random.Random(17)
    texts = [words(rng, 40, "abcde") for _ in range(900)] + [words(rng, 40, "defgh") for _ in range(12)]
    docs = documents(spark, texts, {i: "often" if i < 900 else "rare" for i in range(len(texts))})
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.train(docs, max_documents=30)).collect()}
    assert all(found[i] == "rare" for i in range(900, 912)) and sum(found[i] == "often" for i in range(900)) > 890
    docs = documents(spark, [words(rng, 40) + (" blarg blarg" if i % 100 == 0 else "") for i in range(2000)])
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(2000)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels, max_documents=200)).where("predicted = 1").collect()
    assert {r.doc_id for r in scored} == set(range(0, 2000, 100))


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        kept = kept.checkpoint()
        assert 0.6 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == docs.count()


def test_pipeline_on_odd_rows(spark, tmp_path):
    """Null, empty, blank and very long texts, exact copies, a repeated row, extra columns and an empty benchmark."""
    import corpus_pipeline

    rng = random.Random(18)
    clean = [words(rng, 60) for _ in range(12)]
    rows = documents(spark, [*clean, *ODD, clean[3], clean[4]])
    rows.union(rows.where("doc_id = 7")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0), (99, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    long = len(clean) + len(ODD) - 1
    assert set(range(12)) <= packed and long in packed and not packed & {long + 1, long + 2}
    rows.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()
