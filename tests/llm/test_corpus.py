"""Corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import (decontamination, mixing, near_duplicates, personal_data, preferences, sharding, top_k,
                          toxicity, training_order, warc)
from millrace.llm.common import WordHashes

DOCS = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(3)
    names = np.array([f"w{i}" for i in range(400)])
    return lambda n: list(rng.choice(names, n))


def odd_rows():
    """Nulls, an empty and a blank text, a repeated row, and one very long word."""
    return [(900, None, None, None), (901, "", "a", "x"), (902, " \n", "a", None), (903, "x" * 50_000, "b", None),
            (904, "same text twice", "b", None), (904, "same text twice", "b", None), (None, "no id", "b", None)]


@pytest.mark.parametrize("block", [1000, 16])
def test_near_duplicates_are_the_links_of_all_pairs(spark, words, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    base = words(200)
    rows = [(i, " ".join(words(120)), "a", None) for i in range(30)]
    for i in range(90):  # a long list of near copies, each with some words changed
        copy = list(base)
        for at in np.random.default_rng(i).integers(0, 200, i % 7):
            copy[at] = f"new{i}"
        rows.append((100 + i, " ".join(copy), "a", None))
    rows += odd_rows()
    sets = {}
    for doc_id, text, *_ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    sets.pop(None)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), 0.85).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])


def test_one_row_is_kept_of_repeated_rows_and_of_equal_texts_without_id(spark, words):
    first, second, third, near = (" ".join(words(60)) for _ in range(4))
    rows = [(1, first), (1, first), (2, second), (3, second), (None, second), (None, third), (None, third), (None, first),
            (4, near), (5, near + " end"), (None, near + " end"), (6, None), (6, None), (None, None), (None, " "), (None, " ")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [
        (1, first), (2, second), (None, third), (4, near), (6, None), (None, None), (None, " "), (None, " ")]))


def test_benchmark_passages_are_found_in_several_passes(spark, words, monkeypatch):
    items = [(str(i), words(n)) for i, n in enumerate([30, 13, 5, 1, 0, 40])]
    docs = []
    for i in range(40):
        item = items[i % 6][1]
        docs.append((i, " ".join(words(20) + item[:i] + words(15) + item[-13:]).upper(), "a", None))
    docs += odd_rows()
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [("n", None)], "item_id string, text string")
    frame = spark.createDataFrame(docs, DOCS)

    def plain(text):
        w, hit, found = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for name, item in items:
            size = min(13, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for at in range(len(w) - size + 1):
                    if w[at:at + size] == item[k:k + size]:
                        hit |= set(range(at, at + size))
                        found.add(name)
        return len(w), len(hit), sorted(found)

    for limit in (200_000, 20):
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        rows = decontamination.find_passages(frame, bench).withColumn("n", decontamination.hit_words()).collect()
        assert len(rows) == len(docs)
        assert all((r.n_words, r.n, r["items"]) == plain(r.text) for r in rows)


@pytest.mark.parametrize("sizes", [np.ones(9), np.array([900.0, 300, 40, 30, 20, 9, 5, 1, 0.001])])
def test_rounding_keeps_words_and_expected_copies(sizes):
    random = np.random.default_rng(1)
    parts = random.random(9)
    tries = np.array([mixing.pivotal_rounding(parts, sizes, random.random(9)) for _ in range(4000)])
    assert np.allclose(tries @ sizes, parts @ sizes)
    assert np.abs(tries.mean(axis=0) - parts).max() < 0.05
    assert ((tries > 0) & (tries < 1)).sum(axis=1).max() <= 1


def test_mix_comes_near_the_target_of_a_source_with_one_large_document(spark, words):
    rows = [(i, " ".join(words(5 + i % 30)), "ab"[i % 2]) for i in range(100)] + [(100, " ".join(words(250)), "a")]
    plan = mixing.planned_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "ab":
        own = [r for r in plan if r.source == source]
        assert abs(sum(r["size"] * r.copies + r.words for r in own) - own[0].target) < 1


def test_every_document_gets_its_expected_copies_over_many_seeds():
    sizes, share = [900, 300, 40, 30, 20, 9, 5, 1], 0.3
    rows = pd.DataFrame({"doc_id": range(8), "size": sizes, "part": share, "block": 0})
    tries = [mixing.round_block(rows.assign(draw=np.random.default_rng(i).random(8))).sort_values("doc_id")["part"]
             for i in range(3000)]
    assert np.abs(np.mean(tries, axis=0) - share).max() < 0.05


def test_mix_takes_the_planned_words(spark, words):
    rows = [(i, "\n " + " \t".join(words(5 + i % 30)), "abc"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r.doc_id: r["size"] * r.copies + r.words for r in mixing.planned_copies(docs).collect()}
    texts, taken = {r[0]: r[1] for r in rows}, dict.fromkeys(plan, 0)
    for r in mixing.mix(docs).collect():
        assert texts[r.doc_id].startswith(r.text)
        taken[r.doc_id] += len(r.text.split())
    assert taken == plan


def test_mix_comes_near_its_targets_and_repeats(spark, words, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 50)  # several levels of the reduction tree
    rows = [(i, " ".join(words(5 + i % 30)), "abc"[i % 3], None) for i in range(600)] + odd_rows()
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.planned_copies(docs).collect()
    assert len(plan) == len(rows) and sorted(map(str, plan)) == sorted(map(str, mixing.planned_copies(docs).collect()))
    for source in "abc":
        own = [r for r in plan if r.source == source]
        assert abs(sum(r["size"] * r.copies + r.words for r in own) - own[0].target) < 1
        assert max(r.copies for r in own) <= 3
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rows_alike_share_their_planned_copies(spark, words, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 300)
    rows = [(None, " ".join(words(10)), "a") for _ in range(1000)] + [(i, " ".join(words(10)), "b") for i in range(350)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1, 2)).collect()
    # A third of all 13,500 words, in rows of ten.
    assert abs(sum(r.source == "a" for r in mixed) - 450) <= 5
    assert abs(sum(r.source == "b" for r in mixed) - 900) <= 5


def test_shards_are_contiguous_and_near_equal(spark, words):
    rows = [(i, " ".join(words(i % 50)), "a", None) for i in range(500)] + odd_rows()[:3]
    docs = spark.createDataFrame(rows, DOCS)
    placed = sorted(sharding.placed(docs).collect(), key=lambda r: (r.shard, r.slot))
    assert [(r.text_crc32, r.doc_id) for r in placed] == sorted(
        (zlib.crc32((t or "").encode()), i) for i, t, *_ in rows)
    sizes = [[r["size"] for r in placed if r.shard == k] for k in range(8)]
    assert max(map(sum, sizes)) - min(map(sum, sizes)) <= 2 * max(map(max, sizes))
    assert all([r.slot for r in placed if r.shard == k] == list(range(len(sizes[k]))) for k in range(8))
    shards = {r.doc_id: r.shard for r in sharding.with_shards(docs).collect()}
    assert shards == {r.doc_id: r.shard for r in placed}
    assert sharding.placed(docs.limit(0)).count() == 0


def test_terms_within_one_edit_and_quotation():
    lexicon = toxicity.Lexicon(["villain", "crook*"])
    found = {w: lexicon[w] for w in ("villain", "vilain", "villlain", "villaim", "vilaim", "crookish", "cook")}
    assert [found[w] and found[w][1] for w in found] == [0, 1, 1, 1, None, 0, None]
    said = toxicity.features('she said "you villain" to him', lexicon)
    assert said[0] == 0 and said[2] > 0 and toxicity.features("you villain", lexicon)[0] > 0
    assert toxicity.features(None, lexicon) == [0.0] * len(toxicity.FEATURES)


def test_tasks_remember_a_bounded_number_of_words():
    hashes, lexicon = WordHashes(), toxicity.Lexicon(["villain"])
    for i in range(250_000):
        assert hashes[b"w%d" % i] == xxhash.xxh64_intdigest(b"w%d" % i)
        assert lexicon[f"w{i}"] is None and lexicon["villain"] == ("villain", 0)
    assert len(hashes) + len(hashes.older) <= 100_000
    assert len(lexicon) + len(lexicon.older) <= 100_000


def test_toxicity_is_learned_from_labels(spark, words):
    """The abusive words are made up for the test."""
    rows = [(i, " ".join(words(20) + ["grumblesnout"] * (i % 4 == 0)), "a", "kept") for i in range(400)] + odd_rows()
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("text").contains("grumblesnout")).cast("int").alias("toxic"))
    scored = toxicity.toxicity(docs, labels).collect()
    assert len(scored) == len(rows)
    assert all((r.score >= 0.5) == ("grumblesnout" in (r.text or "")) for r in scored)
    assert toxicity.toxicity(docs, labels.limit(0)).count() == len(rows)


def test_top_scores_with_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in random.integers(-3, 4, 6)]) for i in range(120)]
    rows += [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (202, [float("nan")] * 6), (203, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", top_k.scaled("embedding", 2).alias("vector"))
    got = {tuple(r) for r in top_k.top_k(vectors.where("vec_id % 10 = 0"), vectors, 7).collect()}
    whole = {i: 2 * np.array(v, int) for i, v in rows[:120]}
    want = set()
    for i in range(0, 120, 10):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:7]
        want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert got == want


def test_top_scores_of_many_blocks_and_of_numbers_that_floating_point_rounds(spark, monkeypatch):
    for name, size in {"QUERY_VALUES": 60, "QUERY_BLOCK": 7, "CANDIDATE_BLOCK": 16}.items():
        monkeypatch.setattr(top_k, name, size)
    random = np.random.default_rng(5)
    whole = {i: [int(x) for x in random.integers(-2**20, 2**20, 4)] for i in range(150)}
    whole |= {i: [2**30 + int(x) for x in random.integers(0, 3, 4)] for i in range(150, 170)}
    whole |= {170: [2**62, 0, 0, 1], 171: [-2**62, 5, 0, 0], 172: [2**63 - 1] * 4}
    vectors = spark.createDataFrame(list(whole.items()), "vec_id long, vector array<long>").repartition(3)
    got = {tuple(r) for r in top_k.top_k(vectors.where("vec_id % 5 = 0"), vectors, 6).collect()}
    want = set()
    for i in range(0, 173, 5):
        scores = {j: sum(a * b for a, b in zip(whole[i], v)) for j, v in whole.items() if j != i}
        top = sorted((-min(max(x, -2**63), 2**63 - 1), j) for j, x in scores.items())[:6]
        want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(top, 1)}
    assert got == want
    assert top_k.top_k(vectors.limit(0), vectors, 6).count() == top_k.top_k(vectors, vectors.limit(0), 6).count() == 0


def test_archives_are_read_past_damage(spark, tmp_path):
    """The damaged bytes are made up for the test."""
    pages = [(i, f"http://a/{i} b", f"<p>{i}</p>" * 200) for i in range(6)] + [(6, None, None), (7, "u", "<p>5</p>" * 200)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(frame, str(tmp_path / "web")).collect()
    file = next((tmp_path / "web").glob("*.warc.gz"))
    whole = warc.read_archives(spark, str(tmp_path / "web")).collect()
    assert {r.page_id: r.payload.decode() for r in whole if r.record_type == "response"} == {
        i: h or "" for i, _, h in pages if i != 5}
    assert [(r.page_id, r.refers_to) for r in whole if r.record_type == "revisit"] == [(5, 7)]
    data, third = file.read_bytes(), next(r for r in whole if r.page_id == 2)
    broken = data[:third.offset + 40] + b"\0" * 30 + data[third.offset + 70:]
    found = list(warc.salvage(broken))
    assert [(x["offset"], x["end"]) for x in found if x["record_type"] == "gap"] == [(third.offset, third.end)]
    assert {x["page_id"] for x in found if x["record_type"] != "gap"} == set(range(8)) - {2}


def test_one_damaged_record_costs_no_other_of_its_member():
    """The pages and the damage are made up for the test."""
    rng = random.Random(6)
    bodies = [rng.randbytes(3000).hex().encode() for _ in range(8)]
    records = [warc.record({"record_type": "response", "page_id": i, "refers_to": None, "url": "u", "payload_bytes": len(x),
                            "payload_digest": hashlib.sha1(x).hexdigest()}, x) for i, x in enumerate(bodies)]
    ids = lambda data: [x.get("page_id", "gap") for x in warc.salvage(data)]
    bad = records[3].replace(bodies[3][:9], b"\0" * 9)
    for level in (0, 6):
        pack = lambda parts: gzip.compress(b"".join(parts), level, mtime=0)
        assert ids(pack([*records[:3], bad, *records[4:6]]) + pack(records[6:])) == [0, 1, 2, "gap", 4, 5, 6, 7]
        first = pack(records[:6])
        cut = first[:len(first) * 3 // 4]
        assert ids(cut) == [0, 1, 2, 3, "gap"]
        # Stored content has no checks on the way, so the next member can be read as part of the cut one.
        assert [x for x in ids(cut + pack(records[6:])) if x != "gap"] == [0, 1, 2, 3, 6, 7]
        assert ids(first[:-8] + b"\0" * 8 + pack(records[6:])) == [0, 1, 2, 3, 4, 5, "gap", 6, 7]


def test_records_of_other_archives_are_read():
    """The records are made up for the test, in forms that public archives use."""
    body = b"<p>one</p>\r\n\r\n<p>two</p>"
    base32 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    def made(kind, content_type, digest, block):
        head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: {content_type}\r\n"
                f"{digest}Content-Length: {len(block)}\r\n\r\n")
        return head.encode() + block + b"\r\n\r\n"
    label = "WARC-Payload-Digest: "
    good = [made("response", "application/http; msgtype=response", f"{label}{digest}\r\n", http + body) for digest in (
        f"sha1:{base32}", f"SHA1:{base32.lower()}", f"sha1:{hashlib.sha1(body).hexdigest().upper()}",
        f"sha256:{hashlib.sha256(body).hexdigest()}", "blake3:00")]
    good += [made("resource", "text/html", f"{label}sha1:{base32}\r\n", body), made("resource", "text/html", "", body)]
    assert [x.get("payload") for x in warc.salvage(b"".join(good))] == [body] * len(good)
    wrong = made("resource", "text/html", f"{label}sha256:{'0' * 64}\r\n", body)
    assert [x["record_type"] for x in warc.salvage(wrong + good[0])] == ["gap", "response"]


def test_personal_data_by_place_and_redaction(spark):
    """Addresses and numbers are made up for the test."""
    texts = ["a@b.com_x@y.org 1.2.3.4.5 \U0001F600 +49 (0)30 1234-5678 or 4111 1111 1111 1111", "", None, "1" * 50_000,
             "300.1.1.1 1.1.1.1", "4111 1111 1111 1112"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.personal_data(docs).collect()
    assert [[(k, s.value) for k in personal_data.BASE for s in r[k]] for r in rows] == [
        [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
         ("phone", "+49 (0)30 1234-5678")], [], [], [], [("ip", "1.1.1.1")], []]
    assert all(r.text[s.start:s.end] == s.value for r in rows for k in personal_data.BASE for s in r[k])
    assert "1111" not in personal_data.redacted(docs).first().text


def test_other_ways_to_write_personal_data_are_found_however_frequent(spark):
    """Addresses and numbers are made up for the test."""
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = []
    for i in range(1200):
        name, phone = "".join(rng.choices("abcdefgh", k=rng.randint(3, 9))), f"({digits(3)}) 555-{digits(4)}"
        if i % 6 == 0:
            rows.append((i, f"write to {name}@mail.example.com or ring +1 {phone} today", None, None))
        elif i % 6 == 1:
            rows.append((i, f"look (at) {name} on 20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)} for item {digits(8)} today", None, None))
        else:
            rows.append((i, f"write to {name} (at) mail.example.com, or ring {phone} today",
                         f"{name} (at) mail.example.com", phone))
    docs = spark.createDataFrame(rows, "doc_id long, text string, address_in string, phone_in string")
    found = personal_data.personal_data(docs).collect()
    for kind, wanted in (("address", "address_in"), ("number", "phone_in")):
        hits = [r[wanted] in [x.value for x in r[kind]] for r in found if r[wanted]]
        assert sum(hits) >= 0.95 * len(hits)
        assert not [x.value for r in found if not r[wanted] for x in r[kind]]


def test_personal_data_is_learned_from_every_text(spark):
    """A single text among many shows how phones are written. The numbers are made up for the test."""
    texts = F.when(F.col("id") == 7, "ring +1 (202) 555-0143 today").otherwise(
        F.concat(F.lit("item 2024-01-15 number "), "id"))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), texts.alias("text"))
    docs = docs.union(spark.createDataFrame([(-1, "ring (202) 555-0178 today")], docs.schema))
    found = personal_data.personal_data(docs).where("size(number) > 0").collect()
    assert [(r.doc_id, [x.value for x in r.number]) for r in found] == [(-1, ["(202) 555-0178"])]


def test_preferences_share_their_longest_prompt(spark):
    """The turns are made up for the test."""
    turns = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, None, None),
                                    (None, 0, "user", "x")], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, None, None)], turns)
    one, two = preferences.preference_pairs(chosen, rejected).orderBy("conv_id").collect()
    assert one.prompt == "<|im_start|>user\nhi<|im_end|>\n" and two.shared_turns == 1 and two.chosen == []
    assert [tuple(x) for x in one.rejected] == [("<|im_start|>assistant\n", False), ("no<|im_end|>\n", True)]


def test_tokens_come_back_from_their_places(spark, words, tmp_path):
    assert sorted(training_order.permuted(np.arange(1000), 1000, 5)) == list(range(1000))
    ranks = {bytes([i]): i for i in range(256)}
    rows = [(i, " ".join(words(i)), "a", None) for i in range(60)] + odd_rows()
    placed = training_order.write_in_training_order(spark.createDataFrame(rows, DOCS), str(tmp_path), ranks,
                                                    length=64, file_rows=20).orderBy("sequence").collect()
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    ids = np.concatenate([np.fromfile(tmp_path / r.file, "<u2", 64, offset=r.offset) for r in placed])
    texts = [bytes(x[x < 256].astype(np.uint8)).decode() for x in np.split(ids, np.flatnonzero(ids == 256))]
    assert sorted(filter(None, texts)) == sorted(t for _, t, *_ in rows if t)
    in_order = ids.reshape(-1, 64)[np.argsort([r.slot for r in placed])]
    for first in (0, 19, 20, 47, len(placed)):
        rest = list(training_order.read_in_training_order(str(tmp_path), first, length=64, file_rows=20))
        assert np.array_equal(np.reshape(rest, (-1, 64)), in_order[first:])


def test_texts_encoded_by_the_block_equal_texts_encoded_alone(monkeypatch):
    encoder = training_order.Encoder({bytes([i]): i for i in range(256)} | {b" a": 256, b"bc": 257, b" \n": 258})
    parts = ["a", "bc", " ", " ", " ", "  ", "\n", "\t", "'s", "'", "12", "-", "\x1c", "\xa0", "\u2003", "é", "漢", "?!"]
    rng = random.Random(3)
    texts = [None, "", " ", "a ", " a"] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    alone = [encoder.piece(text or "") + encoder.end for text in texts]
    for size in (1, 100, 8_000_000):
        monkeypatch.setattr(training_order, "BLOCK", size)
        assert list(encoder.encode(pa.array(texts))) == alone
    assert list(encoder.encode(pa.array([], pa.string()))) == []
