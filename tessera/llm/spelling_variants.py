"""Spelling variants: groups the words of a corpus that differ by one letter.

The vocabulary is a minimised finite-state acceptor.  Composed with a transducer that makes one edit
and with the acceptor again, it accepts exactly the pairs of words one edit apart.  Up to the edit
both sides are in one state, so the pairs are listed state by state.  Spark deals out the work by
initial states, reached by the first half of a word or, for edits in that half, by its second half
read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import documents, stored

#: Characters whose UTF-8 form is neither one byte nor begins with C3, the lead byte of U+00C0 to U+00FF.
OTHER = re.compile(rb"[\xC2\xC4-\xF4][\x80-\xBF]+")
LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b == 0xC3 or 0x80 <= b < 0xC0 else 32 for b in range(256))


def text_words(data: bytes) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in UTF-8 text, with A-Z lowered."""
    return OTHER.sub(b" ", data).translate(LETTERS).split()


def word_counts(docs: DataFrame, block: int = 300_000) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for texts in batches:
            for text in texts.column(0):
                if text.is_valid:
                    counts.update(text_words(text.as_buffer().to_pybytes()))
                if len(counts) > block:
                    yield batch()
                    counts.clear()
        yield batch()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class State:
    """A state of an acceptor: where each letter leads, and whether a word may end here."""

    __slots__ = ("arcs", "final")

    def __init__(self):
        self.arcs: dict[str, State] = {}
        self.final = False


def minimised(words: list[str]) -> State:
    """The smallest acceptor of the words, which come in order: states that accept the same endings are one."""
    path, known, before = [State()], {}, ""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            path[-1].arcs[before[len(path) - 1]] = known.setdefault((state.final, *state.arcs.items()), state)

    for word in words:
        shared = 0
        while shared < min(len(before), len(word)) and before[shared] == word[shared]:
            shared += 1
        settle(shared)
        path += [State() for _ in word[shared:]]
        path[-1].final = True
        before = word
    settle(0)
    return path[0]


def shared_endings(one: State, other: State, barred: str = "") -> list[str]:
    """Endings that both states accept, without those that begin with ``barred``."""
    if one.final and other.final:
        found = [""]
    elif one.arcs.keys().isdisjoint(other.arcs):
        return []
    else:
        found = []
    todo = [(one.arcs[c], other.arcs[c], 0, c) for c in one.arcs.keys() & other.arcs.keys() if c != barred]
    path: list[str] = []
    while todo:
        a, b, depth, letter = todo.pop()
        path[depth:] = letter
        if a.final and b.final:
            found.append("".join(path))
        todo += [(a.arcs[c], b.arcs[c], depth + 1, c) for c in a.arcs.keys() & b.arcs.keys()]
    return found


def edits(state: State) -> list[tuple[str, str, str]]:
    """Pairs that part at this state, as the letter on each side and their shared ending.

    An inserted letter has none on the other side.  In a run of one letter it counts as the
    last of them, so every pair is found at one place.
    """
    arcs = list(state.arcs.items())
    found = [(c, d, end) for i, (c, one) in enumerate(arcs) for d, other in arcs[:i] for end in shared_endings(one, other)]
    return found + [("", d, end) for d, other in arcs for end in shared_endings(state, other, d)]


def one_edit_pairs(start: State) -> Iterator[tuple[str, str]]:
    """All pairs of accepted words that differ by one inserted or replaced letter; the shorter one comes first."""
    known: dict[State, list[tuple[str, str, str]]] = {}
    path: list[str] = []
    todo = [(start, 0, "")]
    while todo:
        state, depth, letter = todo.pop()
        if letter:
            path[depth - 1:] = letter
        if state not in known:
            known[state] = edits(state)
        if known[state]:
            begin = "".join(path[:depth])
            yield from ((begin + a + end, begin + b + end) for a, b, end in known[state])
        todo += [(after, depth + 1, c) for c, after in state.arcs.items()]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per word with any near ones: ``word``, ``n_near`` and ``best``, the most frequent near word with its count.

    Of two near words, the shorter (or equal) one has some length; either both share the first half of
    that length or the rest of it at their ends.  Each word joins the groups of its own length and of one less.
    """
    word, backwards = F.col("word"), F.reverse("word")
    cases = []
    for less in (0, 1):
        length = F.length("word") - less
        half = F.floor(length / 2).cast("int")
        for side, letters, shared in ((False, word, half), (True, backwards, length - half)):
            cases.append(F.struct(length.alias("length"), F.lit(side).alias("backwards"), F.substring(letters, F.lit(1), shared).alias("shared"),
                                  F.substring(letters, shared + 1, F.length("word")).alias("rest")))
    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (vocabulary.select(F.explode(F.array(*cases)).alias("x"), "n").select("x.*", "n")
             .repartition(parts, "length", "backwards", "shared").sortWithinPartitions("length", "backwards", "shared", "rest"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple[str, int, int, str]] = []
        for (length, turned, shared), group in groupby(rows, lambda row: row[:3]):
            counts = {row[3]: row[4] for row in group}
            if len(counts) < 2:
                continue
            whole = (lambda rest: (shared + rest)[::-1]) if turned else (lambda rest: shared + rest)
            near: dict[str, tuple[int, int, str]] = {}
            for one, other in one_edit_pairs(minimised(list(counts))):
                # Longer pairs, and pairs that share their first halves, belong to other groups.
                a, b = whole(one), whole(other)
                if len(a) > length or turned and a[:length // 2] == b[:length // 2]:
                    continue
                for key, rest, form in ((a, other, b), (b, one, a)):
                    number, rank, best = near.get(key, (0, 0, ""))
                    near[key] = (number + 1, *min((rank, best), (-counts[rest], form)))
            out += [(key, *found) for key, found in near.items()]
            if len(out) > 20_000:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["word", "n_near", "rank", "form"])
                out = []
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], ["word", "n_near", "rank", "form"])

    found = dealt.mapInArrow(compose, "word string, n_near long, rank long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``, the last word that forms lead to: ``word, root``.

    Every round doubles the steps that are followed.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Frequent words of all texts with their likely correct forms: ``word, form, root, n, n_near, form_n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lowered, of at least ``min_letters``
    letters and ``min_count`` occurrences.  ``n_near`` counts the words one inserted, deleted or replaced
    letter away.  The most frequent of them (of equals, the first in code-point order) is the word's form if it
    occurs at least ``ratio`` times as often; ``root`` is where following forms ends, the word itself without one.

    Null texts have no words, repeated rows count repeatedly, and an empty table gives no rows.  Memory grows
    with the longest word, and with the number of words that share half of their letters.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stored(word_counts(docs).filter((F.col("n") >= min_count) & (F.length("word") >= min_letters)), "vocabulary")
    known = F.col("best.form").isNotNull() & (-F.col("best.rank") >= ratio * F.col("n"))
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best.form")).alias("form"),
        F.when(known, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return judged.join(roots(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
