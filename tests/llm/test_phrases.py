"""Phrases against brute force, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tagflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def _rows():
    r = np.random.default_rng(3)
    common = [f"c{i}" for i in range(12)] + ["Éa", "A", "b", "ß"]
    set_phrases = ["New  York", "once upon a time there", "in spite of", "a a a", "x\ty z", "spite of all"]
    rows = []
    for i in range(260):
        parts = []
        for _ in range(int(r.integers(1, 60))):
            parts.append(str(r.choice(set_phrases)) if r.random() < 0.25 else str(r.choice(common, p=np.arange(16, 0, -1) / 136)))
            if r.random() < 0.1:
                parts.append(str(r.choice([".", ",", "\n", " ; ", "!?"])))
        rows.append((i, " ".join(parts), (None, "en", "de", "und")[i % 4], "x"))
    return rows + [(900, None, "en", None), (901, "", "fr", None), (902, "only one", "fr", None), (903, "the " * 3000, "en", None), rows[3], rows[3]]


def _expected(rows, top, least):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in found.items():
            covered |= {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        best = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top,begin,piece", [(2000, 4, 1 << 18), (6, 1, 1 << 18), (25, 1, 64)])
def test_phrases_equal_brute_force(spark, monkeypatch, top, begin, piece):
    """Also when the search starts from few words and stops early, and when texts are cut into small parts."""
    monkeypatch.setattr(phrases, "BEGIN", begin)
    monkeypatch.setattr(phrases, "MORE", 2)
    monkeypatch.setattr(phrases, "WORDS", piece)
    monkeypatch.setattr(phrases, "SLICE", 16 * piece)
    monkeypatch.setattr(phrases, "ROW", min(piece, 1024))
    rows = _rows()
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top, 9)
    assert sorted(map(tuple, got.collect())) == _expected(rows, top, 9)


def test_frequent_words_are_not_grown_once_enough_phrases_rank(spark, monkeypatch):
    """Rare words without phrases come first, then words found only in pairs; the frequent ones meet by chance."""
    r = np.random.default_rng(7)
    parts = [f"lone{i}" for i in range(30)] * 10 + [f"left{i} right{i}" for i in range(10)] * 20
    parts += [" ".join(r.choice(["x", "y", "z"], 6)) for _ in range(1000)]
    rows = [(i, ". ".join(parts[i::50]), "en", None) for i in range(50)]
    grown, grow = set(), phrases._grow

    def watched(runs, roots, ends, words, least):
        grown.update(x.word for x in roots.select("word").collect())
        return grow(runs, roots, ends, words, least)

    monkeypatch.setattr(phrases, "_grow", watched)
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 5, 9)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 5, 9)
    assert {"left0", "right9"} <= grown and not grown & {"x", "y", "z"}


def test_texts_without_frequent_phrases_give_no_rows(spark):
    for rows in ([], [(1, "one two three", "en", None), (2, None, None, None)]):
        assert phrases.collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_hashes_travel_packed_and_are_summed_over_tasks():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 100_000).astype("uint64") * np.uint64(2))
    once = np.ones(len(keys), "int64")
    sent = [phrases._grouped(keys, once), phrases._grouped(keys[::2], once[::2])]
    assert sum(b.nbytes for b in sent) < 10 * 1.5 * len(keys)
    dealt = pa.Table.from_batches(sent).sort_by("part").to_batches()
    found = np.concatenate([b.column("key").to_numpy() for b in phrases._often(2)(iter(dealt))]).view("uint64")
    assert (np.sort(found) >> np.uint64(20)).tolist() == (keys[::2] >> np.uint64(20)).tolist()
