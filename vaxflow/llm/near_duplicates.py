"""Group documents whose sets of five-word shingles overlap by three quarters or more.

An exact set-similarity join with an inverted index over shingles, built on relations
between sets:

* *Equal sets* are one set. All copies of a text take part once, under the set's hash.
* *Prefixes.* Two linked sets share a shingle among the first quarter of each, in any
  order that is the same for all. Rare shingles come first; how common they are is
  estimated from repeats and only affects speed.
* *Skipping by position.* A shingle's place in a set bounds how much the set can share with
  another from there on. Each index list is held against the least and greatest of its
  bounds, and entries that no partner in it allows are skipped as a block.
* *Sketches.* A few bits for each set, the parities of its shingles by slices of the hash space,
  differ in at most as many places as the sets do. Most pairs that only share a passage are told
  apart by them, and whole sets are made and exchanged only for the rest.
* *Nearest first.* The first turns compare each set of an index list only with the one its sketch
  is nearest to. That connects most groups. The last turn compares all pairs of a list that are
  not connected yet, so lists within one group need no more work.
* *Blocks.* A long list is dealt out in blocks. In the last turn, the sets of its main group stay in
  their block and only the others meet all blocks.

Groups of thousands of near copies thus need a few comparisons for each copy, not one for
each pair. Every link between different texts is either compared or implied, so the
components are those of the full join. Both the link rule and all bounds are in whole numbers.

Defined results: NULL texts and texts without words have an empty set and link with
nothing; a text of fewer than five words is one shingle; rows are compared by text, also when
they repeat a ``doc_id``; empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.benchmark_overlap import BitFilter
from vaxflow.llm.words import blank_words, cut_by_size, gram_hashes, texts_of, word_hashes
from vaxflow.operators.components import connected_components
from vaxflow.plans.output import fresh_output_dir, write_and_read
from vaxflow.plans.snapshot import remove_own_folder

SHINGLE = 5
LEVEL_BITS = 22  # the table of common shingles has 2 ** 22 entries
PART = 1 << 20  # bytes of text whose sets are in memory at a time
REMEMBERED = 1 << 17  # sets that a task remembers, to leave out repeats early
WINDOW = 1 << 21  # shingles in which a task looks for common ones at a time
REPEATS = 2  # a shingle counts as common from so many sets in one window on
HOT_LEVEL = 10  # index lists expected to hold over 2 ** 10 sets are spread over all tasks
OUTLINE = 1 << 9  # bits of the short sketches that go with index entries
BLOCK = 1 << 10  # sets of an index list that meet in one task
NEAREST_FIRST = (True, True, False)  # for each turn, whether sets only meet the nearest one of a list
LISTS = "list long, set long, weight int, limit int"


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    hashes = word_hashes(blank_words(text.lower()))
    return np.unique(gram_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def set_hash(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def sketch(shingles: np.ndarray, slices: int | None = None) -> bytes:
    """For each slice of the hash space whether a set has an odd number of shingles there, one bit each.

    Without ``slices``, a sketch has two to four bits for each shingle, 64 at least.
    """
    slices = slices or 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(slices - 1)).astype(np.int64), minlength=slices) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_apart(x: np.ndarray, y: np.ndarray) -> int:
    """A number of shingles that two sets differ in at least, by the bytes of their sketches."""
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):  # slices of the smaller sketch are unions of those of the larger one
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _entries(size: int, count: int) -> tuple[int, np.ndarray]:
    """What an index entry says about its set: its weight, and the heaviest partner by place.

    Two sets link when 7 times their symmetric difference is at most the sum of their sizes. Two
    sets that share nothing before their places in a list can thus link only if neither weight is
    above the other entry's limit.
    """
    return 6 * size, 8 * size - 14 * np.arange(count)


def _distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The non-empty sets of a task, without most repeats."""
    seen: set[int] = set()
    for batch in cut_by_size(batches, PART):
        if len(seen) > REMEMBERED:
            seen.clear()
        found = []
        for text in texts_of(batch.column("text")):
            shingles = shingle_set(text)
            if len(shingles) and (key := set_hash(shingles)) not in seen:
                seen.add(key)
                found.append((key, shingles))
        if found:
            yield found


def common_levels(docs: DataFrame) -> np.ndarray:
    """For each slice of the hash space, the logarithm of how often its shingles repeat."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, filled = np.empty(WINDOW, dtype=np.uint64), 0
        for shingles in chain((shingles for found in _distinct_sets(batches) for _, shingles in found), [None]):
            if filled and (shingles is None or filled + len(shingles) > WINDOW):
                yield _repeats(window[:filled])
                filled = 0
            if shingles is not None and len(shingles) <= WINDOW:  # a set alone repeats nothing
                window[filled:filled + len(shingles)] = shingles
                filled += len(shingles)

    rows = (docs.select("text").mapInArrow(repeats, "slice int, times long")
            .groupBy("slice").agg(F.floor(F.log2(F.sum("times"))).cast("int").alias("level")).toArrow())
    levels = np.zeros(1 << LEVEL_BITS, dtype=np.uint8)
    levels[rows.column("slice").to_numpy()] = rows.column("level").to_numpy()
    return levels


def _repeats(shingles: np.ndarray) -> pa.RecordBatch:
    """How often shingles repeat, by their slice of the hash space. Sorts them in place."""
    shingles.sort()
    ends = np.flatnonzero(np.diff(shingles, append=~shingles[-1:]))
    times = np.diff(ends, prepend=-1)
    often = times >= REPEATS
    return pa.RecordBatch.from_arrays(
        [pa.array((shingles[ends[often]] >> np.uint64(64 - LEVEL_BITS)).astype(np.int32)), pa.array(times[often])], ["slice", "times"])


def index_lists(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Index entries of all sets, without those that have no possible partner in their list.

    ``shared`` holds the levels of shingles.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _distinct_sets(batches):
            parts = []
            for key, shingles in found:
                level = shared.value[(shingles >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)]
                if level.any():
                    order = np.argsort(level, kind="stable")
                    shingles, level = shingles[order], level[order]
                n = len(shingles)
                first = n - -(-n * 3 // 4) + 1
                weight, limits = _entries(n, first)
                parts.append((shingles[:first], np.full(first, key), np.full(first, weight), limits,
                              level[:first] >= HOT_LEVEL))
            column = [np.concatenate(x) for x in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column[0].view(np.int64)), pa.array(column[1], pa.int64()),
                 *(pa.array(column[i].astype(np.int32)) for i in (2, 3)), pa.array(column[4])],
                ["list", "set", "weight", "limit", "hot"])

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_skip_lonely, _whole_lists(batches))

    entries = docs.select("text").mapInArrow(prefixes, f"{LISTS}, hot boolean")
    # A list that is expected to be long stays spread out: it has partners in any case.
    return (entries.repartition(F.when(F.col("hot"), F.xxhash64("set")).otherwise(F.col("list")))
            .sortWithinPartitions("list", "set").mapInArrow(with_partner, LISTS))


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by list, cut only between lists."""
    waiting: list[pa.RecordBatch] = []  # the last list, which the next batch may continue
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lists = batch.column("list").to_numpy()
        start = int(np.searchsorted(lists, lists[-1]))
        if start:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
            waiting = []
        elif waiting and waiting[-1].column("list")[0].as_py() != lists[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _skip_lonely(entries: pa.Table) -> pa.RecordBatch:
    """Leave out repeats, and entries that no other weight and limit of their list allow.

    Rows come by list and set. Repeats are copies of a text from several tasks.
    """
    of, own = (entries.column(name).to_numpy() for name in ("list", "set"))
    entries = entries.filter(pa.array(np.concatenate([[True], (of[1:] != of[:-1]) | (own[1:] != own[:-1])])))
    of, weight, limit, hot = (entries.column(name).to_numpy() for name in ("list", "weight", "limit", "hot"))
    starts = np.nonzero(np.concatenate([[True], of[1:] != of[:-1]]))[0]
    sizes = np.diff(np.append(starts, len(of)))
    keep = ((np.repeat(sizes, sizes) > 1) & (limit >= np.repeat(np.minimum.reduceat(weight, starts), sizes))
            & (weight <= np.repeat(np.maximum.reduceat(limit, starts), sizes)))
    kept = entries.drop_columns(["hot"]).filter(pa.array(keep | hot)).combine_chunks()
    return kept.to_batches()[0] if kept.num_rows else pa.RecordBatch.from_pylist([], kept.schema)


def _wanted_sets(docs: DataFrame, wanted: BitFilter, bits: int) -> DataFrame:
    """``set, shingles`` for the sets that are to be compared."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted.words)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BitFilter(shared.value, bits)
        for found in _distinct_sets(batches):
            inside = known.has(np.array([key for key, _ in found]).view(np.uint64))
            chosen = [pair for pair, good in zip(found, inside, strict=True) if good]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for key, _ in chosen], pa.int64()), pa.array([s.tobytes() for _, s in chosen], pa.binary())],
                ["set", "shingles"])

    return docs.select("text").mapInArrow(pick, "set long, shingles binary").dropDuplicates(["set"])


def _met(entries: pa.Table, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of entries that share a list, aren't connected yet and may link by all that is known of them.

    With ``nearest``, each entry meets only the one before it and the one after it that are nearest.
    """
    of, group, weight, limit = (entries.column(name).to_numpy() for name in ("list", "group", "weight", "limit"))
    home = entries.column("home").to_numpy()
    outline = np.frombuffer(b"".join(entries.column("outline").to_pylist()), dtype=np.uint64).reshape(len(of), -1)
    size = weight // 6
    least, partner = np.full((2, len(of)), np.inf), np.full((2, len(of)), -1)
    found, x, shift = [], np.arange(len(of)), 0
    while len(x):
        shift += 1
        x = x[x < len(of) - shift]
        x = x[of[x] == of[x + shift]]
        y = x + shift
        may = (group[x] != group[y]) & (weight[x] <= limit[y]) & (weight[y] <= limit[x]) & (home[x] | home[y])
        a, b = x[may], y[may]
        apart = np.maximum(np.bitwise_count(outline[a] ^ outline[b]).sum(axis=1, dtype=np.int64), np.abs(size[a] - size[b]))
        both = size[a] + size[b]
        may = 7 * apart <= both
        a, b = a[may], b[may]
        if nearest:
            part = apart[may] / both[may]
            for side, (one, other) in enumerate(((a, b), (b, a))):
                better = part < least[side, one]
                least[side, one[better]], partner[side, one[better]] = part[better], other[better]
        else:
            found.append((a, b))
    if nearest:
        found = [(np.minimum(one, other), np.maximum(one, other)) for other in partner
                 for one, other in [(np.flatnonzero(other >= 0), other[other >= 0])]]
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*found, strict=True)) if found else (x, x)
    return a, b


def _candidates(lists: DataFrame, groups: DataFrame | None, sketches: DataFrame, turn: int, nearest: bool) -> DataFrame:
    """Pairs ``a, b`` of sets that share an index list and aren't in one group yet."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _whole_lists(batches):
            sets = entries.column("set").to_numpy()
            pairs = np.unique(np.stack([sets[places] for places in _met(entries, nearest)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in pairs], ["a", "b"])

    if groups is None:
        entries = lists.withColumn("group", F.col("set"))
    else:
        entries = lists.join(groups.toDF("set", "group"), "set", "left").withColumn("group", F.coalesce("group", "set"))
    mixed = entries.groupBy("list").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("group").alias("first"), F.max("group").alias("last"),
        (F.lit(None) if nearest else F.mode("group")).alias("main")).where("first < last")
    entries = entries.join(mixed, "list").withColumn("own", F.pmod(F.xxhash64("set", F.lit(turn)), "blocks"))
    if nearest:
        entries = entries.withColumn("block", F.col("own"))
    else:
        everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        entries = entries.withColumn("block", F.explode(F.when(F.col("group") == F.col("main"), F.array("own")).otherwise(everywhere)))
    return (entries.select(F.xxhash64("list", "block").alias("list"), "set", "group", "weight", "limit",
                           (F.col("block") == F.col("own")).alias("home"))
            .join(sketches.select("set", "outline"), "set")
            .repartition("list").sortWithinPartitions("list", "set").mapInArrow(meet, "a long, b long").distinct())


def _undecided(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs that sketches don't tell apart."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([least_apart(*(np.frombuffer(side.as_buffer(), dtype=np.uint8) for side in sides))
                              for sides in zip(batch.column("left"), batch.column("right"), strict=True)], dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(7 * apart <= batch.column("both").to_numpy()))

    left = sketches.select(F.col("set").alias("a"), F.col("n_shingles").alias("size"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("set").alias("b"), F.col("n_shingles").alias("other"), F.col("sketch").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("size") + F.col("other")).alias("both"), "left", "right")
            .mapInArrow(look, "a long, b long"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that link, by all their shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for sides in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in sides)
                linked.append(7 * len(np.setxor1d(x, y, assume_unique=True)) <= len(x) + len(y))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def set_links(lists: DataFrame, sketches: DataFrame, docs: DataFrame, filter_bits: int, root: str) -> DataFrame:
    """Links ``a, b`` that connect the same sets as all links of the full join do."""
    spark = docs.sparkSession
    links = groups = sets = found = None
    for turn, nearest in enumerate(NEAREST_FIRST):
        if found is not None and not found.isEmpty():
            groups = connected_components(links)
        pairs = write_and_read(_candidates(lists, groups, sketches, turn, nearest), f"{root}/{turn}-candidates")
        if sets is None:  # without a candidate in the first turn, only sets of lists with several blocks can get one later
            long = lists.groupBy("list").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
            used = (pairs.select(F.explode(F.array("a", "b")).alias("set"))
                    .unionByName(lists.join(long, "list", "left_semi").select("set")).distinct())
            sets = write_and_read(_wanted_sets(docs, BitFilter.build(used, "set", filter_bits), filter_bits), f"{root}/sets")
        close = write_and_read(_undecided(pairs, sketches), f"{root}/{turn}-close")
        found = write_and_read(_compared(close, sets), f"{root}/{turn}-links")
        links = found if links is None else links.unionByName(found)
    remove_own_folder(spark, f"{root}/sets")
    return links


def near_duplicates(docs: DataFrame, filter_bits: int = 23) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id reachable over links."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, PART):
            found = [shingle_set(text) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in found], pa.int64()),
                 pa.array([set_hash(s) if len(s) else None for s in found], pa.int64()),
                 *(pa.array([sketch(s, slices) if len(s) else None for s in found], pa.binary()) for slices in (None, OUTLINE))],
                ["doc_id", "n_shingles", "set", "sketch", "outline"])

    spark = docs.sparkSession
    root = fresh_output_dir(spark, "near-duplicates")
    described = write_and_read(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set long, sketch binary, outline binary"), f"{root}/documents")
    levels = spark.sparkContext.broadcast(common_levels(docs))
    lists = write_and_read(index_lists(docs, levels), f"{root}/lists")
    levels.destroy()
    sketches = write_and_read(described.select("set", "n_shingles", "sketch", "outline").join(lists.select("set").distinct(), "set", "left_semi")
                              .dropDuplicates(["set"]), f"{root}/sketches")
    links = set_links(lists, sketches, docs, filter_bits, root)
    for done in ("lists", "sketches"):
        remove_own_folder(spark, f"{root}/{done}")

    first = described.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    named = (links.join(first.toDF("a", "x"), "a").join(first.toDF("b", "y"), "b").select("x", "y"))
    groups = connected_components(named)
    homes = first.join(groups, first["first"] == groups["node"], "left").select(
        "set", F.coalesce("component", "first").alias("component"))
    return described.join(homes, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
