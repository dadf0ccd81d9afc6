"""Corpus operators on small made-up documents, against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (decontamination, line_dedup, minhash, ordinal_quality, outlier_rules, packing, recompression,
                         repeats, substring_dedup, transforms)
from tessera.llm.components import components
from tessera.llm.text_arrays import SubstringHasher, text_blocks

SCHEMA = "doc_id long, text string, lang string, source string, Line string, drops int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    """Invented words with exact and near copies, shared passages, runs, odd white space and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = say(90), "  A shared LINE of more than forty characters, é  "
    texts: list[str | None] = [None, "", " \n\t", "one", "one two three", "ONE two three", "x " * 700, "ab" * 900, "\x0b\x0c a\xa0b\r"]
    for i in range(40):
        texts.append(f"{say(rng.randint(5, 200))}\n{passage if i % 4 == 0 else say(20)}\n{line if i % 3 == 0 else line.lower() if i % 3 == 1 else ''}")
    base = say(200).split()
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(200)] = say(1)
        texts.append(" ".join(copy))
    return texts + texts[9:12] + [say(9000)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", "other", i) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_line_dedup_keeps_one_copy(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    assert keeper
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), i) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped, got[i].drops) == ("\n".join(kept), len(lines), len(lines) - len(kept), i)


def test_near_duplicates_send_no_table_through_the_driver(docs, monkeypatch):
    plans = []

    def noting(df, job, store=minhash.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, job)

    for module in ("tessera.llm.minhash", "tessera.llm.components"):
        monkeypatch.setattr(f"{module}.stored", noting)
    noting(minhash.near_duplicates(docs), "near-duplicates")
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    want = {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert {r[0]: tuple(r)[1:] for r in minhash.near_duplicates(docs).collect()} == want


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_words_of_earlier_documents_go(docs, texts):
    seen: set = set()
    got = {r.doc_id: r for r in recompression.remove_seen_windows(docs).collect()}
    for i, text in sorted(texts.items()):
        w = WORD.findall(text or "")
        windows = [tuple(w[k:k + 13]) for k in range(len(w) - 12)]
        gone = {k + j for k, x in enumerate(windows) if x in seen for j in range(13)}
        seen |= set(windows)
        assert (got[i].text, got[i].n_words, got[i].n_removed) == (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_bytes_go(docs, texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[k:k + length] for b in data.values() for k in range(len(b) - length + 1))
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, length).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if count[b[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (sha(bytes(got[i].kept)), got[i].n_removed, got[i].n_spans) == (sha(bytes(x for x, g in zip(b, gone) if not g)), int(gone.sum()), spans)


@pytest.mark.parametrize("step", [lambda docs: transforms.shard_transforms(docs, 400),
                                  lambda docs: repeats.window_groups(docs, 400, repeats.Round(128), substring_dedup.whole_bytes, substring_dedup.gram_ranks, False)])
def test_byte_repeat_tasks_need_little_memory(monkeypatch, step):
    # Made-up texts of 8 MB in all, given to what a task runs.
    text = "".join(random.Random(4).choices("abcdefgh ", k=8_000_000))
    rows = pa.record_batch([pa.array(range(4000)), pa.array([text[i:i + 2000] for i in range(0, len(text), 2000)])], ["doc_id", "text"])
    monkeypatch.setattr(transforms, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    task = step(SimpleNamespace(mapInArrow=lambda function, schema: function))
    tracemalloc.start()
    try:
        for _ in task(iter([rows])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 80_000_000
    finally:
        tracemalloc.stop()


def test_byte_repeat_digest_shows_the_text_left(spark, tmp_path):
    # Made-up texts: é and è begin with the same byte, so the string they share, from the space before it on, ends within a character.
    shared = "".join(random.Random(2).choices("abcdefgh ", k=450))
    rows = [(1, f"one {shared}é end"), (2, f"two {shared}è end"), (3, "alone"), (4, None)]
    spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in substring_dedup.byte_repeat_digest(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "one\ufffd end", 2: "two\ufffd end", 3: "alone", 4: ""}
    assert (got[1].n_removed, got[1].kept_sha256) == (452, sha(b"one\xa9 end"))


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts.items()}
    pieces = packing.pack(docs).toPandas()
    for p in pieces.itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 1024


def test_special_token_is_one_id():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ours = packing.ByteTokenizer(f.read())
    for text in ("<|endoftext|>", "one\n <|endoftext|>  two", "a<|endoftext|><|endoftext|> b  ", "<|endoftext| >"):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_items_are_found_with_edits(spark):
    item = "what is the largest number that these made up words can hold, and why is it so"
    rows = [(1, f"before {item} after"), (2, item.upper().replace(" ", " \n ")), (3, item.replace("largest", "larqest")),
            (4, "nothing of the kind"), (5, None), (6, item[:40]), (1, f"before {item} after")]
    items = spark.createDataFrame([(9, item), (8, ""), (7, None)], "item_id long, text string")
    got = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got.collect()) == [(1, 9, 0), (1, 9, 0), (2, 9, 0), (3, 9, 1)]


def test_found_items_equal_brute_force(spark):
    rng = random.Random(9)
    say = lambda n: " ".join("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(n))
    items = {i: say(n) for i, n in enumerate([1, 2, 12, 15, 20, 20])}
    texts = {}
    for i in range(60):
        words = list(say(30) + " " + items[i % 6] + " " + say(30))
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = rng.choice("abc x")
        texts[i] = "".join(words)
    want = set()
    for i, text in texts.items():
        text = decontamination.normalised(text)
        for j, item in items.items():
            row = [(0, 0)] * (len(text) + 1)
            for n, a in enumerate(item, 1):
                new = [(n, 0)]
                for k, b in enumerate(text, 1):
                    new.append((min(row[k - 1][0] + (a != b), row[k][0] + 1, new[-1][0] + 1), k))
                row = new
            best = min(row)[0]
            edits = int(0.06 * len(item))
            if best <= edits and (edits or re.search(rf"(?<![a-z]){re.escape(item)}(?![a-z])", text)):
                want.add((i, j, best))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = decontamination.find_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), block_chars=50).collect()
    assert want and {(r.doc_id, r.item_id, r.edits) for r in got} == want


def test_no_items_or_documents_give_no_rows(spark, docs):
    items = spark.createDataFrame([(1, "some item that is long enough"), (2, None)], "item_id long, text string")
    assert decontamination.find_items(docs, items.limit(0)).count() == decontamination.find_items(docs, items.filter("text is null")).count() == 0
    assert decontamination.find_items(docs.limit(0), items).count() == 0


def test_quality_of_odd_tables(spark, docs):
    grades = spark.createDataFrame([(i, i % 3) for i in range(60)] + [(3, 1), (4, None), (None, 2), (5, 9)], "doc_id long, grade int")
    model = ordinal_quality.train(docs, grades, 3)
    scored = ordinal_quality.score(docs.withColumn("top_chance", F.lit("old")), model)
    assert scored.count() == docs.count() and scored.filter("top_chance is null or isnan(top_chance)").isEmpty()
    assert ordinal_quality.score(docs.limit(0), model).count() == 0
    untaught = ordinal_quality.train(docs, grades.limit(0), 3)
    assert ordinal_quality.score(docs, untaught).select("top_chance").distinct().count() == 1


def test_best_match_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab", k=rng.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in item}
        assert decontamination.best_match(item, masks, text)[0] == min(row)


def test_classifier_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "documents.parquet"))
    grades = ordinal_quality.grade_labels(spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "labels.parquet")))
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    model = ordinal_quality.train(docs, grades.filter(~held_out), 3)
    scored = ordinal_quality.score(docs.select("doc_id", "text"), model).join(grades.filter(held_out), "doc_id")
    kept = {r.grade: r.kept for r in scored.groupBy("grade").agg(F.avg((F.col("top_chance") >= 0.5).cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.97 and kept[1] < 0.2 and kept[0] < 0.4
    worst = scored.filter("grade = 0").join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang")
    kept = {r.lang: r.kept for r in worst.agg(F.avg((F.col("top_chance") >= 0.5).cast("int")).alias("kept")).collect()}
    assert kept["en"] < 0.05 and kept["de"] < 0.5 and kept["fr"] < 0.5


def test_rare_stems_lower_the_grade():
    # Made-up words: 12 of 3,000 texts hold one of a stem, each with another ending.
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    say = lambda *more: " ".join([*rng.choices(vocabulary, k=20), *more])
    texts = [say(f"zorblimp{'abcdefghijkl'[i]}") if i < 12 else say() for i in range(3000)] + [say("zorblimpz"), say()]
    _, data, bounds = next(text_blocks([pa.record_batch([pa.array(texts)], ["text"])]))
    slots, first = ordinal_quality.token_slots(data, bounds, SubstringHasher(3, fold_case=True))
    model = ordinal_quality.fit_ordinal([(slots[:first[3000]], first[:3001])], np.array([0] * 12 + [2] * 2988), 3)
    marked, plain = model.above(slots, first)[3000:, -1]
    assert marked < plain - 0.2


def test_outlier_statistics_and_verdicts(docs, texts):
    got = {r.doc_id: r for r in outlier_rules.reject_outliers(docs).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        w = WORD.findall(text or "")
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert got[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_small_languages_are_judged_by_all_texts(spark):
    # Made-up words; the last text of each small language is deliberately full of symbols.
    rng = random.Random(3)
    say = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(rng.randint(40, 120)))
    rows = [(i, say(), "en", "s") for i in range(300)]
    rows += [(1000 + i, say() if i % 5 < 4 else re.sub("[a-d]", "#", say()), "xx" if i < 5 else None, "s") for i in range(10)]
    got = outlier_rules.reject_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == 310 and {r.doc_id for r in got if not r.kept} == {1004, 1009}


@pytest.mark.parametrize("job", [line_dedup.drop_shared_lines, minhash.near_duplicates, recompression.remove_seen_windows,
                                 substring_dedup.remove_repeats, packing.pack, outlier_rules.reject_outliers])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_suffix_ranks_match_plain_sorting():
    rng = np.random.default_rng(1)
    for _ in range(100):
        texts = [rng.integers(0, 3, rng.integers(0, 30)) for _ in range(rng.integers(1, 9))]
        codes = np.concatenate([np.append(t + len(texts), i) for i, t in enumerate(texts)])
        assert np.argsort(transforms.suffix_ranks(codes)).tolist() == sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
