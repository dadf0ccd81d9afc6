"""Near-duplicate detection with b-bit MinHash.

A document is the set of its five-word shingles.  Bands of minima propose candidates;
only the low bits of the minima are kept to estimate similarity, by counting equal bits
and correcting for chance; candidates that pass are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.frames import dealt, documents, stored
from tessera.llm.text_arrays import SubstringHasher, mix, text_blocks, words

SHINGLE = 5
BANDS, ROWS, BITS = 32, 4, 4
MINIMA = BANDS * ROWS
WORDS = MINIMA * BITS // 64
#: Up to this many candidates in a bucket are compared with each other directly.
SMALL_BUCKET = 16
#: Holders of a rare shingle that all its others are compared with first.
SHINGLE_HUBS = 4
#: Counters that tell rare shingles from common ones; a power of two.
COUNTERS = 1 << 20

END = pa.struct({"level": pa.int32(), "shingle": pa.int64()})


def shingle_sets(data: np.ndarray, bounds: np.ndarray, hasher: SubstringHasher) -> list[np.ndarray]:
    """Each text's distinct shingles by hash.  A text of fewer words is one shingle, one without words none."""
    starts, ends, first = words(data, bounds)
    names = np.concatenate([hasher.spans(hasher.prefixes(data), starts, ends), np.zeros(SHINGLE, np.uint64)])
    rolled = np.zeros(len(starts), np.uint64)
    for k in range(SHINGLE):
        rolled = mix(rolled + names[k:k + len(starts)])
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(rolled[a:b - SHINGLE + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for at in range(a, b):
                short = mix(short + names[at])
            sets.append(short)
    return sets


def minima(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, in slices that bound memory."""
    low = np.full(MINIMA, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at:at + 4096, None] * factors + terms).min(0))
    return low


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size, fingerprints of the set, band hashes, and the minima's low bits."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(41)
        factors, terms, salts = (rng.integers(1, 2**63, n, np.uint64) | np.uint64(1) for n in (MINIMA, MINIMA, BANDS))
        hasher = SubstringHasher(42, fold_case=True)
        places = np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)
        for rows, data, bounds in text_blocks(batches):
            sets = shingle_sets(data, bounds, hasher)
            low = np.stack([minima(s, factors, terms) for s in sets])
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + low[:, k::ROWS])
            bits = ((mix(low) & np.uint64((1 << BITS) - 1)).reshape(len(sets), WORDS, -1) << places).sum(2, dtype=np.uint64)
            prints = np.array([[mix(s).sum(dtype=np.uint64), mix(s ^ salts[0]).sum(dtype=np.uint64)] for s in sets], np.uint64)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                     for x in (mix(bands + salts), bits)]
            yield pa.record_batch([rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                   *map(pa.array, prints.view(np.int64).T.copy()), *lists],
                                  ["doc_id", "n_shingles", "print_a", "print_b", "bands", "bits"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, bits array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Share of equal low-bit groups of two packed signatures, corrected for those equal by chance."""
    ones = sum(1 << i for i in range(0, 63, BITS))
    unequal = F.lit(0)
    for i in range(WORDS):
        gap = a[i].bitwiseXOR(b[i])
        for step in (1, 2):
            gap = gap.bitwiseOR(F.shiftrightunsigned(gap, step))
        unequal = unequal + F.bit_count(gap.bitwiseAND(F.lit(ones)))
    chance = 2.0 ** -BITS
    return ((1 - unequal / MINIMA) - chance) / (1 - chance)


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of documents whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher(42, fold_case=True)
        for batch in batches:
            keep = []
            sides = [(shingle_sets(data, bounds, hasher) for _, data, bounds in text_blocks([batch], c, 500_000)) for c in ("text_a", "text_b")]
            for a, b in zip(*((s for block in side for s in block) for side in sides)):
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(dealt(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))), "a")
            .join(dealt(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))), "b")
            .mapInArrow(compare, "a long, b long"))


def ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of two columns as ``a < b``."""
    return pairs.toDF("x", "y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def holder_levels(sets: DataFrame) -> np.ndarray:
    """How common shingles are, in eighths of a power of two, by a fixed number of counters.

    Shingles that share a counter count together, so the table has ``COUNTERS`` bytes for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, n = np.unique(batch.column("shingles").flatten().to_numpy() & (COUNTERS - 1), return_counts=True)
            yield pa.record_batch([pa.array(slots), pa.array(n)], ["slot", "n"])

    counts = sets.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1")
    counts = counts.select(F.col("slot").cast("int"), F.least(F.floor(8 * F.log2("n")), F.lit(255)).cast("short").alias("level")).toArrow()
    levels = np.zeros(COUNTERS, np.uint8)
    levels[counts["slot"].to_numpy()] = counts["level"].to_numpy()
    return levels


def rare_shingles(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The shingles of each member that decide whether it can be similar to another, by prefix filtering.

    With shingles in one order for all sets, two sets that are similar enough share one
    among the first of each; how many must be looked at follows from the sets' sizes, as
    all shingles they share come from the first shared one on.  Any order gives the same
    links; rare ones come first, so that few sets meet.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher(42, fold_case=True)
        for rows, data, bounds in text_blocks(batches):
            sets = shingle_sets(data, bounds, hasher)
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.record_batch([rows.column("rep"), rows.column("component"), lists], ["rep", "component", "shingles"])

    texts = members.join(dealt(docs.withColumnRenamed("doc_id", "rep")), "rep").dropDuplicates(["rep"])
    sets = stored(texts.mapInArrow(gather, "rep long, component long, shingles array<long>"), "shingle-sets")
    levels = holder_levels(sets)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rep, component, shingles in zip(*(batch.column(c) for c in ("rep", "component", "shingles"))):
                own = shingles.values.to_numpy()
                n = len(own)
                reach = n - -(-n * percent // 100) + 1
                own = own[np.lexsort((own, levels[own & (COUNTERS - 1)]))[:reach]]
                end = {"level": int(levels[own[-1] & (COUNTERS - 1)]), "shingle": int(own[-1])}
                yield pa.record_batch([pa.repeat(rep, reach), pa.repeat(component, reach), pa.repeat(pa.scalar(n, pa.int64()), reach),
                                       pa.array(np.arange(1, reach + 1)), pa.array(own), pa.array([end] * reach, END)],
                                      ["rep", "component", "n", "place", "shingle", "end"])

    rows = stored(sets.mapInArrow(first, "rep long, component long, n long, place long, shingle long, end struct<level: int, shingle: long>"), "first-shingles")
    shared = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    short = F.col("n") - F.ceil(F.col("n") * (2 * percent / (100 + percent)) - 1e-9) + 1
    return stored(rows.join(dealt(shared.select("shingle")), "shingle").withColumn("short", F.col("place") <= short), "rare-shingles")


def hub_pairs(rare: DataFrame) -> DataFrame:
    """Each holder of a rare shingle with a few holders picked by hash."""
    picked = F.array(*[F.min_by("rep", F.xxhash64("rep", F.lit(k))) for k in range(SHINGLE_HUBS)])
    hubs = stored(rare.groupBy("shingle").agg(F.array_distinct(picked).alias("hubs")), "shingle-hubs")
    return ordered(rare.join(dealt(hubs), "shingle").select("rep", F.explode("hubs").alias("hub")).filter("rep <> hub"))


def rare_shingle_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different components that share a rare shingle and can reach the similarity.

    A pair is found at the first shingle both sets share, and only there.  Where the looked-at part of
    one set ends first in the common order, all that both share up to there is known; the rest can add
    no more than what that set has left.
    """
    left = f"ceil({percent} * if(x.end < y.end, x.n, y.n) / 100 - 1e-9) - 1"
    own = rare.groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("own"))
    rare = rare.join(dealt(own.select("rep", F.col("own.shingle").alias("own"))), "rep")
    small, large = rare.filter("short").alias("x"), rare.alias("y")
    return ordered(small.join(dealt(large), F.expr(f"""x.shingle = y.shingle and x.component <> y.component and (x.n, x.rep) < (y.n, y.rep)
                                                and get(array_intersect(x.own, y.own), 0) = x.shingle
                                                and 100 * x.n >= {percent} * y.n
                                                and {100 + percent} * (size(array_intersect(x.own, y.own)) + {left}) >= {percent} * (x.n + y.n)
                                                and {100 + percent} * (x.n - x.place + 1) >= {percent} * (x.n + y.n)
                                                and {100 + percent} * (y.n - y.place + 1) >= {percent} * (x.n + y.n)""")).select("x.rep", "y.rep"))


def near_duplicates(docs: DataFrame, percent: int = 75, slack: float = 0.2) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets' intersection is at least ``percent`` % of their
    union.  ``component_id`` is the smallest id reachable over links, and ``kept`` says
    that it is the document's own.  Equal sets are compared once.  A pair at 75 % misses
    all 32 bands once in 190,000 cases, and ``slack``, by which an estimate may fall
    short, is five standard errors.

    In a bucket of candidates, all are first compared with one member, which ties most
    groups together.  Members still in different components are then compared with each
    other in small buckets, and in large ones only where they share a rare shingle, as
    all similar sets do; so no large group is expanded into all its pairs.

    A null text, or one without words, has an empty set and is linked with nothing.
    Repeated rows have one id and get one verdict each.  Rows without a ``doc_id`` are
    linked with nothing, have no component and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(docs), "signatures")
    prints = ["n_shingles", "print_a", "print_b"]
    filled = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy(*prints).agg(F.min("doc_id").alias("rep")), "set-classes")
    reps = filled.join(dealt(classes.select("rep")), F.col("doc_id") == F.col("rep")).dropDuplicates(["rep"])
    buckets = reps.select("rep", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = stored(buckets.join(dealt(stored(shared, "shared-buckets")), "bucket"), "buckets")
    bits = stored(reps.select("rep", "bits").join(dealt(buckets.select("rep").distinct()), "rep", "left_semi"), "low-bits")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda c: dealt(bits.select(F.col("rep").alias(c), F.col("bits").alias(f"bits_{c}")))
        likely = (pairs.join(side("a"), "a").join(side("b"), "b")
                  .filter(estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - slack).select("a", "b"))
        return stored(confirm(likely, docs, percent), "links")

    hubs = stored(buckets.groupBy("bucket").agg(F.min("rep").alias("hub")), "hubs")
    compared = stored(ordered(buckets.join(dealt(hubs), "bucket").filter("rep <> hub").select("rep", "hub")), "candidates")
    links = confirmed(compared)
    found = stored(components(links), "components")
    placed = (buckets.join(dealt(found.withColumnRenamed("node", "rep")), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    unsettled = (placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("size > 2 and low < high").select("bucket", "size"))
    rest = stored(placed.join(dealt(stored(unsettled, "unsettled-buckets")), "bucket"), "unsettled")
    few, many = rest.filter(F.col("size") <= SMALL_BUCKET), rest.filter(F.col("size") > SMALL_BUCKET)
    rare = rare_shingles(many.select("rep", "component").distinct(), docs, percent)
    tied = stored(hub_pairs(rare).join(dealt(compared), ["a", "b"], "left_anti"), "candidates")
    compared, links = compared.unionAll(tied), links.unionAll(confirmed(tied))
    found = stored(components(links), "components")
    rare = stored(rare.drop("component").join(dealt(found.withColumnRenamed("node", "rep")), "rep", "left")
                  .withColumn("component", F.coalesce("component", "rep")), "rare-shingles")
    pairs = ordered(few.alias("x").join(dealt(few).alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component")))
                    .select("x.rep", "y.rep")).unionAll(rare_shingle_pairs(rare, percent)).distinct()
    links = links.unionAll(confirmed(stored(pairs.join(dealt(compared), ["a", "b"], "left_anti"), "candidates")))
    found = stored(components(links), "components")
    roots = stored(classes.join(dealt(found), F.col("rep") == F.col("node"), "left")
                   .select(*prints, F.coalesce("component", "rep").alias("component_id")), "set-components")
    return (signed.select("doc_id", *prints).join(dealt(roots), prints, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_components(spark, root: str) -> DataFrame:
    """Set size, near-duplicate component and verdict of every document."""
    return near_duplicates(documents(spark, root))
