"""Source mixing, spelling variants and fill-in-the-middle on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import fill_in_middle, source_mix, spelling_variants

SCHEMA = "doc_id long, text string, source string, form int, Copies string"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented words in texts of all lengths, with a passage that many share, odd spaces and marks."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdé日", k=rng.randint(1, 9))) for _ in range(200)]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "  ", "\xa0"]) for _ in range(n))
    shared = say(600)
    found = [None, "", " ", "\t\n ", "one", " one", "one ", "a<P>b c", "<M>", "x" * 5000, " " * 3000 + "y", "é" * 3000, shared, shared]
    return found + [say(rng.randint(1, 60)) + (shared if i % 3 == 0 else say(300)) + rng.choice(["", "end"]) for i in range(60)] + [say(40_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, "no id here", "s1", 1, "x")], SCHEMA).repartition(3).cache()


def test_texts_are_cut_between_units_and_restored(docs, texts):
    done = fill_in_middle.fill_in_middle(docs, plain_share=20)
    got = done.withColumn("back", fill_in_middle.restored(F.col("text"), F.col("form"))).collect()
    assert len(got) == len(texts) + 2 and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        old = "no id here" if r.doc_id is None else texts[r.doc_id] or ""
        units = UNIT.findall(old)
        assert (r.back, r.n, r.Copies) == (old, len(units), "x")
        if r.form == "plain":
            assert r.text == old and r.prefix_chars is None and r.middle_chars is None
        else:
            ends = {0, *np.cumsum([len(u) for u in units]).tolist()}
            assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends
            assert r.text.endswith("<M>" + old[r.prefix_chars:r.prefix_chars + r.middle_chars])
    marked = {r.doc_id: r.form for r in got}
    assert marked[0] == marked[1] == marked[7] == marked[8] == "plain"


def test_every_unit_is_found_from_chunk_counts(texts):
    counts = fill_in_middle.ChunkCounts(remember=20_000)
    for text in texts:
        data = (text or "").encode()
        places = fill_in_middle.chosen_places(np.frombuffer(data, np.uint8))
        chunked = fill_in_middle.ChunkedText(data, places.tolist(), counts)
        ends = np.cumsum([0, *(len(u) for u in UNIT.findall(text or ""))]).tolist()
        assert chunked.units == len(ends) - 1
        for unit in range(0, len(ends), 1 + len(ends) // 300):
            assert chunked.end_of(unit) == (len((text or "")[:ends[unit]].encode()), ends[unit])


def test_shared_passages_give_equal_chunks():
    rng = np.random.default_rng(1)
    shared = rng.integers(97, 123, 30_000).astype(np.uint8)
    chunks = []
    for n in (10, 777):
        data = np.concatenate([rng.integers(97, 123, n).astype(np.uint8), shared])
        text = fill_in_middle.ChunkedText(data.tobytes(), fill_in_middle.chosen_places(data).tolist(), fill_in_middle.ChunkCounts())
        chunks.append({data[a:b].tobytes() for a, b in zip(text.edges, text.edges[1:])})
    assert len(chunks[0] & chunks[1]) > 0.9 * min(map(len, chunks))


def test_mix_meets_targets(docs, texts):
    got = source_mix.mix_sources(docs).collect()
    assert len(got) == len(texts) + 2
    by_source = defaultdict(list)
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", "no id here" if r.doc_id is None else texts[r.doc_id] or ""))
        assert 0 <= r.copies <= 3 and (r.size or not r.copies)
        by_source[r.source].append(r)
    names = sorted(by_source, key=lambda s: (s is None, s))
    size = {s: sum(r.size for r in by_source[s]) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:  # share out, and share again what sources can't take
        rest = sum(size.values()) - sum(3 * size[s] for s in full)
        target = {s: 3 * size[s] if s in full else rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if target[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    assert full
    for s in names:
        assert {r.source_size for r in by_source[s]} == {size[s]}
        assert all(abs(r.target - target[s]) < 1e-6 * size[s] for r in by_source[s])
        taken = sum(r.size * r.copies for r in by_source[s])
        assert abs(taken - target[s]) <= max(r.size for r in by_source[s]) / 2 + 1e-6
    again = source_mix.mix_sources(docs.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_longer_texts_are_taken_more_often(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 7).otherwise(255)).alias("text"),
                                    F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    got = source_mix.mix_sources(rows, weights=(1, 3), length_pull=0.2).groupBy("source", "size").agg(F.avg("copies").alias("copies")).collect()
    copies = {(r.source, r.size): r.copies for r in got}
    for source in "ab":  # shares of 1 + 0.2 * 3 and 1 + 0.2 * 8
        assert abs(copies[source, 255] / copies[source, 7] - 2.6 / 1.6) < 0.15


def test_mixed_documents_are_repeated(docs, texts):
    unique = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    mix = source_mix.mix_sources(unique)
    want = {r.doc_id: r.copies for r in mix.collect() if r.copies}
    got = source_mix.mixed_documents(unique, mix)
    assert got.columns == unique.columns
    assert Counter(r.doc_id for r in got.collect()) == want


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_acceptor_pairs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        words = sorted({"".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(rng.randint(1, 40))})
        pairs = list(spelling_variants.one_edit_pairs(spelling_variants.minimised(words)))
        assert len(pairs) == len(set(map(frozenset, pairs)))
        assert set(map(frozenset, pairs)) == {frozenset(p) for p in combinations(words, 2) if one_edit(*p)}


def test_acceptor_shares_endings():
    start = spelling_variants.minimised(["baking", "being", "making", "taking"])
    assert start.arcs["m"] is start.arcs["t"] and start.arcs["b"] is not start.arcs["t"]


def test_variants_equal_brute_force(spark):
    # Made-up words: frequent ones and rarer ones with a letter changed, left out or put in.
    rng = random.Random(6)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(4, 9)))
        counts[word] += rng.randint(1, 40)
        for _ in range(3):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", "c", "ab"]) + word[at + 1:]] += rng.randint(1, 12)
    counts |= {"chaining": 80, "chainin": 30, "chanin": 9, "chann": 4}  # each leads to the one before
    counts["z" * 3000] = counts["z" * 2999 + "y"] = 3
    said = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(said)
    rows = [("1".join(said[i::9]).upper().replace("É", "é") if i % 2 else "中".join(said[i::9]), "x") for i in range(9)] + [(None, "x"), ("", "x")]
    got = spelling_variants.spelling_variants(spark.createDataFrame(rows, "text string, word string")).collect()
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: x if x and words[x] >= 2 * words[w] else None for w, x in form.items()}
    root = lambda w: root(form[w]) if form[w] else w
    assert any(form.values()) and any(form[w] and form[form[w]] for w in words)
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(
        (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


@pytest.mark.parametrize("job", [fill_in_middle.fill_in_middle, source_mix.mix_sources, spelling_variants.spelling_variants])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0
