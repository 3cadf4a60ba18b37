"""Corpus operators against brute force on small rows made up for the tests."""

import base64
import hashlib
import itertools
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwise.llm import byte_bpe, crf, decontamination, exact_dedup, jobs, language, licenses, line_dedup, sharding, simhash, toxicity, warc
from lotwise.session import work_folder

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
ODD = [None, "", " \n\t ", "a", "a" * 50_000, "é ß 你好 \U0001f600", "two  words", "two words", "two words"]


def made_up(seed, size):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed"]) for _ in range(size))


def table(spark, texts, columns="doc_id long, text string, digest string"):
    # The extra column has a name that the operators use themselves.
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], columns)


@pytest.fixture(scope="module")
def ranks():
    """A small vocabulary: all bytes, then merges in a fixed order."""
    tokens = [bytes([b]) for b in range(256)]
    for token in (b"th", b"he", b"the", b" t", b" the", b"aa", b"aaaa", b"in", b"ing", b"er", b"ther"):
        if token not in tokens:
            tokens.append(token)
    return {t: i for i, t in enumerate(tokens)}


def merged(piece, ranks):
    parts = [bytes([b]) for b in piece]
    while True:
        best = min(((ranks[a + b], i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in ranks), default=None)
        if best is None:
            return [ranks[p] for p in parts]
        i = best[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_encoder_equals_plain_merging(ranks):
    encoder = byte_bpe.Encoder(byte_bpe.vocabulary_from_ranks(ranks))
    draw = random.Random(3)
    for _ in range(3000):
        piece = bytes(draw.choice(b"thein ragaaa") for _ in range(draw.randint(1, 14)))
        assert encoder.encode_piece(piece) == merged(piece, ranks)


def test_tokens_round_trip_and_rank_file(spark, ranks, scratch):
    path = f"{scratch}/ranks.tiktoken"
    with open(path, "wb") as out:
        out.writelines(base64.b64encode(t) + b" %d\n" % i for t, i in ranks.items())
    vocabulary = byte_bpe.read_vocabulary(path)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, ODD), vocabulary), vocabulary).collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in rows} == {i: (t or "").encode() for i, t in enumerate(ODD)}


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_copies_also_when_digests_collide(spark, digits):
    texts = ODD + [made_up(i % 7, 9) for i in range(30)]
    found = exact_dedup.label_copies(table(spark, texts), digest=lambda c: F.substring(F.sha2(c, 256), 1, digits))
    rows = {r["row"]["doc_id"]: r for r in found.collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (same[0], len(same), i == same[0])


def test_one_row_stays_of_rows_that_repeat_an_id(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    found = exact_dedup.label_copies(rows).collect()
    assert sorted((r["row"]["text"], r["kept"]) for r in found) == [("x", False), ("x", False), ("x", True), ("y", True)]


def test_near_copies_equal_all_pairs(spark):
    texts = ODD + [made_up(i, 60) for i in range(20)]
    texts += [t.replace("alpha", "beta", 1) for t in texts[-20:]] + [f"{t} pi" for t in texts[-5:]]
    rows = simhash.near_duplicates(table(spark, texts), max_distance=6).collect()
    prints = {r["id"]: r["fingerprint"] for r in rows}
    group = {i: i for i in prints}
    for _ in texts:
        for a, b in itertools.product(prints, prints):
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 6:
                group[a] = group[b] = min(group[a], group[b])
    assert {r["id"]: r["component_id"] for r in rows} == group
    assert len(set(group.values())) < len(texts)


def test_shards_hold_each_row_once_and_grow_without_moves(spark):
    texts = ODD + [made_up(i, 30) for i in range(200)]
    rows = sharding.write_shards(table(spark, texts), work_folder(spark, "shards"), 4, bucket_bytes=2000)
    found = rows.select("row.doc_id", "row.text", "slot", "shard", sharding.shard_of(F.col("row.doc_id").cast("string"), 5).alias("grown")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate(texts))
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown"] in (r["shard"], 4) for r in found)


def test_archives_read_back_with_revisits(spark):
    long = "x" * 80 + "\r\n\r\nWARC/1.1\r\n" + "é" * 40  # looks like the start of another record
    pages = [(5, "http://a", long), (3, "http://b\r\nX: y", long), (9, None, long), (1, "c", "short"), (2, "d", "short"), (4, "e", None)]
    path = work_folder(spark, "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(frame), path, "2026-01-31T00:00:00Z")
    rows = {int(r["record_id"]): r for r in warc.read_archives(spark, path).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {5: "3", 3: None, 9: "3", 1: None, 2: None, 4: None}
    for page, _, html in pages:
        body = (html or "").encode()
        assert (rows[page]["payload_bytes"], rows[page]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert rows[page]["record_type"] == "revisit" or bytes(rows[page]["payload"]) == body


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines_equal_all_pairs(spark):
    draw = random.Random(5)
    base = [made_up(i, 7).split() for i in range(6)] + [["a", "b"] * 4, ["a", "c"]]
    lines = []
    for _ in range(120):
        words, at = list(draw.choice(base)), draw.randint(0, 6)
        match draw.randint(0, 3):
            case 0: words[at : at + 1] = []
            case 1: words.insert(at, draw.choice(WORDS))
            case 2: words[at : at + 1] = [draw.choice(WORDS)]
        lines.append(" ".join(words))
    docs = ["\n".join(lines[i : i + 6]) for i in range(0, 120, 6)] + [None, "", "\n\n"]
    found = {(r["id"], r["line"]): (r["keep_id"], r["keep_line"]) for r in line_dedup.repeated_lines(table(spark, docs)).collect()}
    places = [(i // 6, i % 6) for i in range(120)]
    expected = {}
    first = {}
    for place, line in zip(places, lines, strict=True):
        first.setdefault(line, place)
    for place, line in zip(places, lines, strict=True):
        words = line.split()
        near = [p for other, p in first.items() if p < first[line] and min(len(words), len(other.split())) >= 5 and one_edit(words, other.split())]
        keep = min(near, default=first[line])
        if keep != place:
            expected[place] = keep
    assert found == expected


def test_licenses_are_found_anywhere_in_a_text(spark):
    texts = [made_up(i, 40) + "\n" + licenses.NOTICES[i % len(licenses.NOTICES)][1] + "\n" + made_up(-i, i) for i in range(40)]
    found = {(r["id"], r["license"]) for r in licenses.find_licenses(table(spark, texts + ODD)).collect()}
    assert found == {(i, licenses.NOTICES[i % len(licenses.NOTICES)][0]) for i in range(40)}


def test_short_license_notices_are_found_in_any_surroundings(spark):
    texts = [f"{made_up(i, 3 + i % 7)} x{i} Released under the MIT License. y{i} {made_up(-i, 9)}" for i in range(3000)]
    found = licenses.find_licenses(table(spark, texts)).select("id", "license", "containment", "first_word").collect()
    assert {tuple(r) for r in found} == {(i, "MIT", 1.0, 4 + i % 7) for i in range(3000)}


def test_long_lists_of_notices_take_several_passes(spark, monkeypatch):
    texts = [f"{made_up(i, 9)} x {text} y" for i, (_, text) in enumerate(licenses.NOTICES[:60])]
    whole = licenses.find_licenses(table(spark, texts), licenses.NOTICES[:60]).collect()
    monkeypatch.setattr(licenses, "PASS_SHINGLES", 300)
    assert sorted(licenses.find_licenses(table(spark, texts), licenses.NOTICES[:60]).collect()) == sorted(whole)


def test_licenses_equal_a_search_of_every_shingle(spark):
    draw = random.Random(3)
    notices = [(f"own-{i}", made_up(500 + i, 5 + 9 * i)) for i in range(12)]
    texts = []
    for i in range(400):
        words = notices[i % 12][1].split()
        # A reworded notice: some of its words are replaced.
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = "reworded"
        texts.append(f"{made_up(-i, draw.randint(0, 30))} {' '.join(words)} {made_up(i, draw.randint(0, 30))}")
    cut = lambda text: {tuple(words[i : i + 5]) for words in [text.split()] for i in range(len(words) - 4)}
    expected = {
        (i, name) for i, text in enumerate(texts) for name, notice in notices if len(cut(notice) & cut(text)) >= 0.8 * len(cut(notice))
    }
    found = licenses.find_licenses(table(spark, texts), notices).collect()
    assert {(r["id"], r["license"]) for r in found} == expected and len(expected) > 150


def test_every_notice_tells_its_own_license_only(spark):
    found = licenses.find_licenses(table(spark, [f"{made_up(i, 9)} x {text} y" for i, (_, text) in enumerate(licenses.NOTICES)]))
    assert {(r["id"], r["license"]) for r in found.collect()} == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}


def test_notices_as_files_carry_them(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    gpl, lesser = gnu.format("General Public License", 2), gnu.format("Lesser General Public License", "2.1")
    texts = {
        gpl: {"GPL-2.0-or-later"},
        lesser: {"LGPL-2.1-or-later"},
        gnu.format("Lesser General Public License", 3): {"LGPL-3.0-or-later"},
        gnu.format("Affero General Public License", 3): {"AGPL-3.0-or-later"},
        gpl + "\n" + lesser: {"GPL-2.0-or-later", "LGPL-2.1-or-later"},
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": {"MPL-2.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "Licensed under CC BY-SA 3.0.": {"CC-BY-SA-3.0"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "The license of this work and the terms of its public use are open.": set(),
    }
    found = {(r["id"], r["license"]) for r in licenses.find_licenses(table(spark, list(texts))).collect()}
    assert found == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_reworded_benchmark_items_are_found_and_clean_texts_left_alone(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(30)] for _ in range(12)]
    filler = lambda n: [word() for _ in range(n)]
    docs = [" ".join(filler(i * 7) + items[i][:9] + filler(1) + items[i][10:] + filler(50)) for i in range(12)]
    clean = [" ".join(filler(90)) for _ in range(20)]
    frame = table(spark, docs + clean + ODD)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "a b")], "item_id long, text string")
    index = decontamination.build_index(frame, benchmark)
    found = decontamination.find_leaks(frame, index).select("doc_id", F.explode("leaks.item_id").alias("item")).collect()
    assert {(r["doc_id"], r["item"]) for r in found} == {(i, i) for i in range(12)}


def test_every_benchmark_item_copied_word_for_word_is_found(spark):
    draw = random.Random(5)
    rare = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    # More items than a latent space holds, every other one of common words only.
    items = [(made_up(1000 + i, 17 + i % 30), rare(17 + i % 30))[i % 2] for i in range(500)]
    frame = table(spark, [f"{rare(i % 40)} ({text.replace(' ', ' - ', 2)}) {rare(30)}" for i, text in enumerate(items)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    leaks = decontamination.find_leaks(frame, decontamination.build_index(frame, benchmark))
    found = leaks.select("doc_id", F.explode("leaks").alias("leak")).where("leak.item_share = 1").select("doc_id", "leak.item_id")
    assert {(i, i) for i in range(500)} <= {tuple(r) for r in found.collect()}


def test_reworded_items_are_found_in_a_large_benchmark(spark):
    draw = random.Random(6)
    text = lambda n: ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    items = [text(30) for _ in range(500)]
    frame = table(spark, [" ".join(text(i % 20) + w[:9] + text(1) + w[10:] + text(50)) for i, w in enumerate(items)])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    leaks = decontamination.find_leaks(frame, decontamination.build_index(frame, benchmark))
    found = leaks.select("doc_id", F.explode("leaks.item_id")).collect()
    assert {tuple(r) for r in found} == {(i, i) for i in range(500)}


def test_benchmarks_in_parts_and_with_short_items(spark, scratch, monkeypatch):
    items = [made_up(700 + i, 20) for i in range(12)] + ["Quokka!", "wombat - numbat dingo"]
    texts = [f"{made_up(i, 9)} {text} {made_up(-i, 30)}" for i, text in enumerate(items)] + ["wombat dingo numbat", made_up(3, 50)]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    monkeypatch.setattr(decontamination, "PART_BYTES", 600)
    found = jobs.benchmark_leaks(spark, scratch).select("doc_id", "item_id").collect()
    assert sorted(tuple(r) for r in found) == [(i, i) for i in range(14)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [14, 15]


def test_toxic_words_are_learned_from_marked_documents(spark):
    # "grumbled" words stand for insults here.
    texts = [made_up(i, 40) + (" grumble" + "sd"[i % 2] + " " + made_up(-i, 5) if i % 4 == 0 else "") for i in range(400)]
    labelled = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts[:300])], "id long, text string, label int")
    scored = toxicity.score_toxicity(table(spark, texts[300:] + ODD), toxicity.fit_toxicity(labelled)).collect()
    for row in scored:
        toxic = row["doc_id"] < 100 and row["doc_id"] % 4 == 0
        assert (row["toxicity"] >= 0.5) == toxic
        assert [row["text"][s["start"] : s["end"]][:7] for s in row["toxic_spans"]] == ["grumble"] * toxic


def test_languages_of_documents_and_passages(spark):
    one, two = "der die das und nicht ist ein".split(), "the and of with this that is".split()
    draw = random.Random(2)
    say = lambda words, n: " ".join(draw.choice(words) for _ in range(n))
    labelled = spark.createDataFrame([(i, say((one, two)[i % 2], 30), ("de", "en")[i % 2]) for i in range(80)], "id long, text string, label string")
    texts = [say(one, 20), say(two, 20), say(one, 20) + " " + say(two, 12), None, "12 %", ""]
    rows = {r["doc_id"]: r for r in language.identify_language(table(spark, texts), language.fit_language(labelled)).collect()}
    assert [rows[i]["language"] for i in range(6)] == ["de", "en", "de", "und", "und", "und"]
    assert [(p["language"], p["words"]) for p in rows[2]["languages"]] == [("de", 20), ("en", 12)]


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    assert exact_dedup.label_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert sharding.write_shards(none, work_folder(spark, "shards")).count() == 0
    unlabelled = spark.createDataFrame([], "id long, text string, label int")
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(unlabelled)).count() == 0
    assert language.identify_language(table(spark, ["a"]), language.fit_language(unlabelled)).first()["language"] == "und"


def test_word_features_take_little_memory():
    words = pa.array([f"word{i}" for i in range(50_000)])
    tracemalloc.start()
    rows = crf.features(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows.shape == (50_000, crf.PREFIX + 1 + crf.SUFFIX + crf.TRIGRAMS)
    assert (rows[:, :5] > 0).all() and rows.max() < crf.BUCKETS
    assert peak < 250 * len(words)
