"""Corpus jobs against brute force and exact round trips, on small built rows.

The texts are made up for these tests."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tagflow.llm import (classifier, mixing, near_copies, neighbours, packing, quality, repeats, sharding, token_files,
                         tokens, urls)
from tagflow.llm.tokens import Encoder, ids_of, vocabulary
from tagflow.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, label int"


def _rows():
    r = np.random.default_rng(1)
    names = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(r.choice(names, n))
    shared, base = prose(120), prose(200)
    texts = [prose(int(n)) for n in r.integers(1, 300, 60)]
    texts += [f"{prose(40)} {shared} {prose(30)}" for _ in range(5)]
    texts += [base, base, base.replace(base.split()[50], "new"), base + " more words here"]
    texts += [None, "", " ", "one", "one two", "é" * 500, "a\n\na\n b  c", prose(9000), "same words " * 300]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", None, "x", None, 1)
            for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, prose(80), "en", "s1", 1, None, "k", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


def _texts():
    return [(r[0], r[1] or "") for r in _rows()]


def test_encoder_equals_whole_text_encoding():
    odd = ["", " ", "  ", " a", "a ", "a  b", "a \n b", " \n  x", "a\n\n b", "it's 'tis", "x\u00a0 y", "a\nB c\n", "<|endoftext|> a",
           "end. (End), end", "x<|endoftext|>", "a\0 b\nc\0", "x<|endoftext|>. y", "it's. 's, a_b_ é, e\u0301, 5, a5. A-b-, \"q\"? ½! l'!", "a\u0338> b>\u0338",
           "TARİHİ, İ. (İ) iİ: ı, į. Į!"]
    for name, spaced in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        whole, own = Tokenizer.from_file(vocabulary(name)), Encoder(vocabulary(name), spaced)
        for t in [*odd, *(t for _, t in _texts())]:
            assert ids_of(own.encode(t)).tolist() == whole.encode(t, add_special_tokens=False).ids


def test_encoder_with_a_full_memory_equals_whole_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY", 50)
    whole, own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), Encoder(vocabulary("byte_bpe_50k.json"), True)
    for _, t in [*_texts(), *_texts()]:
        assert ids_of(own.encode(t)).tolist() == whole.encode(t, add_special_tokens=False).ids


def test_capitals_are_looked_up_as_small_letters_unless_ids_differ():
    whole, own = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), Encoder(vocabulary("word_bpe_49k.json"), False)
    own.encode("Shelf SHELF shelf")
    assert len(own.pieces) == 1
    # Made-up texts: letters that an accent joins only in one case, and special tokens in capitals.
    for t in ("H\u0331AT h\u0331at", "I\u0307 \u0130 A\u030a", "<|ENDOFTEXT|> <|endoftext|> End", "ÉCOLE École ΣΑΣ", "IT'S It's"):
        assert ids_of(own.encode(t)).tolist() == whole.encode(t, add_special_tokens=False).ids


def test_similar_documents_match_brute_force(docs):
    sets = []
    for _, t in _texts():
        w = WORD.findall(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    want = Counter((d if d is not None else -(1 << 63), sum(
        i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)))
        for i, ((d, _), a) in enumerate(zip(_texts(), sets)))
    got = near_copies.near_copy_classes(docs).collect()
    assert Counter((r.id, r.links) for r in got) == want
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({(r.class_id, r.class_hash) for r in got})


def test_prefix_is_shortened_for_recall():
    assert near_copies.prefix_length(0.95) > near_copies.prefix_length(0.8) > near_copies.prefix_length(0.5)


def test_repeated_strings_match_brute_force(docs):
    texts = [t.encode() for _, t in _texts()]
    seen = Counter(t[p:p + 400] for t in texts for p in range(len(t) - 399))
    want = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 399):
            if seen[t[p:p + 400]] > 1:
                gone[p:p + 400] = True
        want.append((len(t), bytes(np.frombuffer(t, "uint8")[~gone])))
    got = repeats.without_repeats(docs, keep_first=False).collect()
    assert sorted((len(r.data), bytes(r.kept)) for r in got) == sorted(want)


def test_first_copy_of_a_passage_stays(docs):
    rows = {r.row.doc_id: r for r in repeats.without_repeats(docs).where("row.doc_id between 60 and 64").collect()}
    assert rows[60].n_spans == 0 and all(rows[i].n_spans == 1 for i in range(61, 65))


def test_token_files_round_trip(spark, docs):
    folder, path = work_dir(spark, "files"), vocabulary("word_bpe_49k.json")
    got = token_files.read_token_files(token_files.write_token_files(docs, folder, path), folder).orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    want = Counter((d, zlib.crc32(np.array([*whole.encode(t, add_special_tokens=False).ids, 1], "<u4"))) for d, t in _texts())
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]


def test_packing_places_every_piece_once(docs):
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"))
    got = packing.pack(pieces).collect()
    assert len(got) == pieces.count()
    by = defaultdict(list)
    for r in got:
        by[r.sequence_id].append((r.offset, r.length))
    for items in by.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by) <= -(-sum(r.length for r in got) // 2048) + 1


def test_quality_counts_match_plain_version(docs):
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality.judge_quality(docs).collect())
    want = Counter()
    for d, t in _texts():
        w = WORD.findall(t)
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        n = Counter(grams)
        lines = [x for x in t.split("\n") if WORD.search(x)]
        again = {i + j for i, g in enumerate(grams) if n[g] > 1 for j in range(3)}
        want[d, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again)] += 1
    assert got == want


def test_junk_does_not_set_its_own_limits(spark):
    # Made-up junk: every word of it carries symbols.
    r = np.random.default_rng(6)
    prose = lambda: " ".join(r.choice([f"w{i}" for i in range(900)], 80))
    junk = lambda: " ".join(f"{w}#$%" for w in prose().split())
    texts = [("good", prose()) for _ in range(300)] + [("small", junk()) for _ in range(2)]
    texts += [("spam", junk() if i % 2 else prose()) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = {x.doc_id for x in quality.judge_quality(docs).where("kept").collect()}
    assert kept == {i for i, (_, t) in enumerate(texts) if "#" not in t}


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    total, by = sum(r["size"] for r in rows), defaultdict(list)
    for r in rows:
        by[r.source].append(r)
        assert 0 <= r.taken <= 2 * r["size"]
    assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * total)
    for v in by.values():
        assert abs(sum(r.taken for r in v) - v[0].target) <= 3 and v[0].target <= 2 * v[0].source_size + 1e-6
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_transfers_move_only_the_surplus():
    moved = sharding.cheapest_transfers([90, 10, 20], [40, 40, 40])
    assert sum(n for (a, b), n in moved.items() if a != b) == 50
    assert all(sum(n for (_, b), n in moved.items() if b == j) == 40 for j in range(3))


def test_host_cascade_is_exact(spark):
    hosts = spark.range(5000).selectExpr("concat('h', id, '.example') as key")
    listed = hosts.where("hash(key) % 10 = 0")
    cascade = urls.HostCascade(hosts, listed)
    found = hosts.where(cascade.contains(hosts["key"]))
    assert len(cascade.levels) > 1 and found.count() == listed.count() == found.join(listed, "key").count()


def test_url_rules(spark):
    rows = [(1, "HTTP://A.Example.ORG/es/1?x"), (2, "no address"), (3, None), (4, "https://b.com/de/#t"), (5, "http://my.casino.net")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string")).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("", "", None, "allow"),
                   3: ("", "", None, "allow"), 4: ("b.com", "/de/", "com/de/", "block"), 5: ("my.casino.net", "", None, "block")}


def test_nearest_matches_brute_force(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(600, 16)).astype("float32")
    x[5] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for n in neighbours.nearest(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[n.query_id].append(n.vec_id)
    hits = 0
    for q in range(0, 600, 100):
        d = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        hits += len(set(np.lexsort((np.arange(600), d))[:10].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 600, 100)) and hits >= 54 and got[0][0] == 5


def test_repeated_rows_do_not_take_ranks(spark):
    x = np.random.default_rng(5).normal(size=(60, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    ranked = lambda d: sorted(map(tuple, neighbours.nearest(d, d.where("vec_id % 20 = 0")).collect()))
    want = ranked(df)
    assert len(want) == 30 and ranked(df.unionByName(df)) == want
    # Another, far vector under each id is ranked only if the near one is not.
    far = df.withColumn("embedding", F.transform("embedding", lambda v: v + 1000))
    assert ranked(df.unionByName(far)) == want


def test_quality_scores_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = classifier.text_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count() > 0


def test_empty_tables(spark, docs):
    none, path, folder = docs.limit(0), vocabulary("byte_bpe_50k.json"), work_dir(spark, "none")
    assert near_copies.near_copy_classes(none).count() == repeats.without_repeats(none, words=51).count() == 0
    assert repeats.without_repeats(docs.where("doc_id between 69 and 73"), words=51).where("n_spans > 0").count() == 0
    assert mixing.mix(none).count() == quality.judge_quality(none).count() == 0
    assert packing.pack(packing.token_pieces(none, path)).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, folder, path), folder).count() == 0
