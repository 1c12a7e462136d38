"""All texts whose word shingles overlap by a Jaccard similarity of at least 0.75, joined through count vectors.

Shingles hash into groups, and the numbers of a text's shingles in the groups
are a point.  Two texts share at most the summed minima of their points'
coordinates, so an R-tree over the points rules out pages of texts at once.
Points of more groups check the pairs that it leaves, and intersecting their
shingles settles them.

Only texts that share one of their rarest shingles can be that similar.  That
deals the texts to trees: first small ones that find families of possible
links, then one for each family, where links are verified.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.llm.bytetext import shingle_hashes, span_hashes, text_bytes, text_slices, word_bounds
from shopsift.llm.components import components
from shopsift.llm.tables import corpus_table, stored

WORDS = 5
PERCENT = 75
GROUPS = 128
PAGE = 32
#: Texts that share a rare shingle and are compared at once; larger groups count as possible links without a look.
BLOCK = 4096
#: Texts of one family that are verified in one place; a long text counts once for every ``LONG`` shingles.
FAMILY = 8192
LONG = 1024
PIVOTS = 64

FEATURE_TYPE = "doc long, n_shingles long, digest binary, counts binary, keys array<long>"
LAST_ID = (1 << 63) - 1
#: Keys from here on are shingles that many texts hold.
FREQUENT_KEY = 1 << 47


def needed(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """The least overlap with which sets of ``a`` and ``b`` shingles are similar enough."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


class CountTree:
    """An R-tree over count vectors, packed in order of their sums; a node keeps the largest count of each group below it."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > PAGE:
            top, low, high = self.levels[-1]
            at = np.arange(0, len(top), PAGE)
            self.levels.append((np.maximum.reduceat(top, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Vectors whose summed minima with ``counts`` allow the needed overlap, best first."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            near = nodes[(100 * high[nodes] >= PERCENT * size) & (PERCENT * low[nodes] <= 100 * size)]
            bound = np.minimum(top[near], counts).sum(1, dtype=np.int64)
            good = bound >= needed(size, low[near])
            nodes, bound = near[good], bound[good]
            if depth:
                nodes = (nodes[:, None] * PAGE + np.arange(PAGE)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes[np.argsort(-bound, kind="stable")]]


def joined(counts: np.ndarray, sizes: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each vector the first vector of its component, linking those that the tree allows and ``similar`` confirms.

    ``similar(i, several)`` tells which of several vectors are like vector ``i``.  Pairs inside one component need no
    look, so a group of copies costs about one comparison a text.
    """
    label = np.arange(len(sizes))
    if len(sizes) < 2:
        return label
    tree = CountTree(counts, sizes)
    for i in range(len(sizes)):
        found = tree.search(counts[i], sizes[i])
        found = found[(found > i) & (label[found] != label[i])]
        some = 4
        while len(found):
            tried, found = found[:some], found[some:]
            for j in tried[similar(i, tried)]:
                if label[i] != label[j]:
                    a, b = sorted((label[i], label[j]))
                    label[label == b] = a
            found = found[label[found] != label[i]]
            some = 1024
    return label


class Overlaps:
    """Exact overlaps of shingle sets as counts of common bits; a shingle that one set alone holds needs no bit."""

    def __init__(self, sets: list[np.ndarray], most_bytes: int = 1 << 27):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        found, times = np.unique(np.concatenate(sets), return_counts=True)
        shared = found[times > 1]
        words = -(-len(shared) // 64)
        self.bits = None
        if 0 < words * 8 * len(sets) <= most_bytes:
            self.bits = np.zeros((len(sets), words), np.uint64)
            row = np.zeros(words * 64, bool)
            for k, own in enumerate(sets):
                at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
                at = at[shared[at] == own]
                row[at] = True
                self.bits[k] = np.packbits(row).view(np.uint64)
                row[at] = False

    def similar(self, i: int, others: np.ndarray) -> np.ndarray:
        if self.bits is not None:
            both = np.bitwise_count(self.bits[others] & self.bits[i]).sum(1, dtype=np.int64)
        else:
            own = self.sets[i]
            both = np.array([np.isin(self.sets[j], own, assume_unique=True).sum() for j in others])
        return 100 * both >= PERCENT * (self.sizes[i] + self.sizes[others] - both)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; A-Z count as a-z."""
    data, offsets = text_bytes(column)
    for i, j in text_slices(offsets, 1 << 20):
        part, bounds = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        starts, ends, first = word_bounds(part, bounds)
        runs, at = shingle_hashes(span_hashes(part, starts, ends, fold_case=True), first, WORDS)
        for k in range(j - i):
            own = np.sort(runs[at[k]:at[k + 1]])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """Numbers of shingles in groups that hold one or two on average, so that a byte each is enough."""
    groups = max(GROUPS, 1 << (len(shingles) // 2).bit_length())
    return np.bincount((shingles >> np.uint64(8)).astype(np.int64) & groups - 1, minlength=groups).astype(np.uint8)


def folded(counts: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """The counts of fewer groups; both numbers are powers of two."""
    return counts if len(counts) == groups else counts.reshape(-1, groups).sum(0, dtype=np.uint32)


class FineBounds:
    """Bounds of overlaps from all the groups that two sets' counts have in common, for what the tree's few groups leave."""

    def __init__(self, counts: list[np.ndarray], sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes

    def similar(self, i: int, others: np.ndarray) -> np.ndarray:
        bound = []
        for j in others:
            groups = min(len(self.counts[i]), len(self.counts[j]))
            bound.append(np.minimum(folded(self.counts[i], groups), folded(self.counts[j], groups)).sum(dtype=np.int64))
        return np.array(bound) >= needed(self.sizes[i], self.sizes[others])


def frequent_shingles(texts: DataFrame, most: int = 250_000, in_batch: int = 4) -> np.ndarray:
    """Up to ``most`` shingles that many texts hold, the most frequent first to be kept, in ascending order.

    They go last when a text's rarest shingles are chosen.  Any set gives the same links; this one keeps passages that
    many texts quote from bringing all those texts together.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            found, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            often = times >= in_batch
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], names=["shingle", "times"])

    top = (texts.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "shingle").limit(most).toPandas())
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def features(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Size, digest and count vector of each text's shingle set, and the rarest shingles, of which similar texts share one."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, counts, keys = [], [], [], []
            for own in shingle_sets(batch.column(1)):
                n = len(own)
                sizes.append(n)
                # Two independent sums name a set; equal sets need no comparison.
                digests.append(np.array([own.sum(dtype=np.uint64), (own * (own >> np.uint64(31) | np.uint64(1))).sum(dtype=np.uint64), n], np.uint64).tobytes())
                counts.append(group_counts(own).tobytes())
                rank = own >> np.uint64(1)
                if len(frequent) and n:
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    rank = np.sort(rank | (frequent[at] == own).astype(np.uint64) << np.uint64(63))
                # 48 bits tell shingles apart well enough: a false match only adds a text to compare.
                keys.append((rank[:n - -(-PERCENT * n // 100) + 1 if n else 0] >> np.uint64(16)).view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(counts, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))], names=["doc", "n_shingles", "digest", "counts", "keys"])

    return texts.mapInArrow(describe, FEATURE_TYPE)


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted ``batches``, one table for each stretch of whole groups (equal first columns)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column(0).to_numpy(zero_copy_only=False)
        if held and held[-1].column(0)[-1].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def bounds_of(key: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])


def pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def possible_links(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """Links (a, b) that join all texts of ``keys`` (doc, n_shingles, keys) which may be similar; they may join more.

    ``counts`` (doc, n_shingles, counts) describes these texts and may describe others.  The smaller of two similar texts
    holds a shared key among its first ones already (``early``), so texts that share only later keys are no link.  That
    keeps texts apart which fill the same long template with words of their own.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(sure, pa.bool_()), pa.array(members, pa.list_(pa.int64()))], names=["sure", "docs"])

        # The texts of the key at hand; of a key with more than a block only the first stays, and the others are linked to it as they come.
        now, held, crowded = None, np.zeros(0, np.int64), False
        sure, members = [], []
        for batch in batches:
            if not len(batch):
                continue
            key, doc, early = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bounds = bounds_of(key)
            worth = early[bounds[:-1]] & (np.diff(bounds) > 1)
            # The groups at the ends may go on in other batches.
            worth[[0, -1]] = True
            for a, b in zip(bounds[:-1][worth], bounds[1:][worth], strict=True):
                if key[a] != now:
                    if len(held) > 1:
                        sure.append(False)
                        members.append(np.sort(held))
                    now, held, crowded, linked = key[a], doc[:0], False, early[a]
                if not linked:
                    continue
                held = np.concatenate([held, doc[a:b]])
                crowded = crowded or len(held) > BLOCK
                if crowded:
                    sure += [True] * (len(held) - 1)
                    members += [held[[0, k]] for k in range(1, len(held))]
                    held = held[:1]
            yield found()
            sure, members = [], []
        if len(held) > 1:
            sure, members = [False], [np.sort(held)]
            yield found()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches):
            block, doc, size = (table[c].to_numpy() for c in ("block", "doc", "n_shingles"))
            counts = [np.frombuffer(c, np.uint8) for c in table["counts"].to_pylist()]
            found = []
            bounds = bounds_of(block)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                fine = FineBounds(counts[a:b], size[a:b])
                label = joined(np.array([folded(c) for c in fine.counts], np.uint32), fine.sizes, fine.similar)
                moved = np.flatnonzero(label != np.arange(b - a))
                found.append((doc[a + moved], doc[a + label[moved]]))
            yield pairs(found)

    rows = keys.select("doc", "n_shingles", F.posexplode("keys").alias("at", "key"))
    rows = rows.select("key", "doc", (F.col("at") * (100 + PERCENT) <= F.col("n_shingles") * (100 - PERCENT)).alias("early"), "n_shingles")

    # Texts of a crowded key are never gathered: each joins one text for its own class of sizes and one for the class below.
    often = rows.where(F.col("key") >= FREQUENT_KEY)
    crowded = stored(often.groupBy("key").count().where(F.col("count") > BLOCK).select("key"), "crowded_keys")
    crowd = often.join(F.broadcast(crowded), "key").withColumn("class", F.floor(F.log("n_shingles") / math.log(1.4)))
    heads = crowd.where("early").groupBy("key", "class").agg(F.min("doc").alias("a"))
    joins = (crowd.select("key", F.col("doc").alias("b"), F.explode(F.array("class", F.col("class") - 1)).alias("class"))
             .join(F.broadcast(heads), ["key", "class"]).where("a <> b").select("a", "b"))

    shared = stored(rows.join(F.broadcast(crowded), "key", "left_anti").select("key", "doc", "early")
                    .repartition("key").sortWithinPartitions("key", F.desc("early"), "doc")
                    .mapInArrow(blocks, "sure boolean, docs array<long>"), "shared_shingles")
    small = (shared.where("not sure").groupBy(F.xxhash64("docs").alias("block")).agg(F.first("docs").alias("docs"))
             .select("block", F.explode("docs").alias("doc")).join(counts, "doc")
             .select("block", "doc", "n_shingles", "counts").repartition("block").sortWithinPartitions("block", "doc"))
    sure = shared.where("sure").select(F.col("docs")[1].alias("a"), F.col("docs")[0].alias("b"))
    return small.mapInArrow(link, "a long, b long").union(sure).union(joins).distinct()


def verified_links(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """Links (a, b) that join the similar texts among those that ``dealt`` (doc, place) puts in one place."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches):
            place, doc = table["place"].to_numpy(), table["doc"].to_numpy()
            sets = [s for chunk in table["text"].chunks for s in shingle_sets(chunk)]
            found = []
            bounds = bounds_of(place)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = sets[a:b]
                exact = Overlaps(own)
                label = joined(np.array([folded(group_counts(s)) for s in own], np.uint32), exact.sizes, exact.similar)
                moved = np.flatnonzero(label != np.arange(b - a))
                found.append((doc[a + moved], doc[a + label[moved]]))
            yield pairs(found)

    return (texts.join(dealt, "doc").select("place", "doc", "text").repartition("place").sortWithinPartitions("place", "doc")
            .mapInArrow(verify, "a long, b long"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """Size of the shingle set and component of each text in ``docs`` (doc_id, text).

    A set holds the distinct runs of five words, or the whole sequence of a shorter text; a null text and one without
    words have none and are linked with nothing.  Sets link when their overlap is at least 0.75 of their union.
    ``component_id`` is the smallest doc_id that links lead to.  Rows that share a doc_id are taken as one document, for
    which any of their texts may stand; a null doc_id gives null in both id columns and links with nothing.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    described = stored(features(named, frequent_shingles(named)), "shingle_features")
    filled = described.where("n_shingles > 0 and doc is not null")
    copies = filled.groupBy("digest").agg(F.min("doc").alias("first"))
    alone = filled.select("doc", "n_shingles", "keys").join(copies.select(F.col("first").alias("doc")), "doc", "left_semi")

    family = stored(components(possible_links(alone, filled.select("doc", "n_shingles", "counts"))), "families")
    members = family.union(family.select("component", "component").distinct()).toDF("doc", "family")
    load = F.max(F.ceil(F.col("n_shingles") / LONG)).alias("load")
    members = stored(members.join(filled.select("doc", "n_shingles"), "doc").groupBy("doc", "family").agg(load), "family_members")
    sized = members.join(members.groupBy("family").agg(F.ceil(F.sum("load") / FAMILY).alias("parts"), F.count("*").alias("texts")), "family")
    part = F.pmod(F.xxhash64("doc"), "parts")
    # A family beyond one place is verified in parts; a few of its texts go to every part and join what is like them.
    pivot = F.pmod(F.xxhash64("doc", F.lit(1)), F.ceil(F.col("texts") / PIVOTS)) == 0
    parts = F.when((F.col("parts") > 1) & pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    deal = lambda rows, parts: rows.select("doc", F.explode(parts).alias("part"), "family").select("doc", F.xxhash64("family", "part").alias("place"))
    links = stored(verified_links(named, deal(sized, parts)), "similar_pairs")

    large = sized.where("parts > 1")
    if not large.isEmpty():
        # What the pivots did not reach meets every text of its family, one half-filled place of texts with another at a time.
        reached = components(links).withColumnRenamed("node", "doc")
        state = stored(large.join(reached, "doc", "left").withColumn("component", F.coalesce("component", "doc")), "large_families")
        main = (state.groupBy("family", "component").agg(F.sum("load").alias("count")).groupBy("family")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("reached"), F.sum("count").alias("all")))
        halves = main.select("family", "main", F.ceil((F.col("all") - F.col("reached")) * 2 / FAMILY).alias("others"), F.ceil(F.col("reached") * 2 / FAMILY).alias("mains"))
        other, last = F.col("component") != F.col("main"), F.col("others") + F.col("mains") - 1
        half = F.when(other, F.pmod(F.xxhash64("doc"), "others")).otherwise(F.col("others") + F.pmod(F.xxhash64("doc"), "mains"))
        rest = state.join(F.broadcast(halves.where("others > 0")), "family").withColumn("half", half)
        met = rest.select("doc", "family", "half", F.explode(F.sequence(F.lit(0), F.when(other, last).otherwise(F.col("others") - 1))).alias("with")).where("half <> with")
        pairs_of_halves = met.select("doc", F.xxhash64("family", F.least("half", "with"), F.greatest("half", "with")).alias("place"))
        links = links.union(stored(verified_links(named, pairs_of_halves), "similar_rest"))

    found = components(links)
    result = (described.join(copies, "digest", "left").withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")))
              .join(found.withColumnRenamed("node", "first"), "first", "left"))
    return result.select(F.col("doc").alias("doc_id"), "n_shingles",
                         F.when(F.col("doc").isNotNull(), F.coalesce("component", "first", "doc")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near copies keeps the document with its smallest doc_id.

    Of rows that repeat a doc_id one stays.  Rows without an id, and texts without words, are in no group and all stay.
    """
    found = similar_texts(docs).where("component_id = doc_id").groupBy("doc_id").agg(F.count("*").alias("times"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id")).join(stored(found, "kept_ids"), "doc_id")
    once = rows.where("times = 1").select("row")
    repeated = rows.where("times > 1").groupBy("doc_id").agg(F.first("row").alias("row")).select("row")
    return once.union(repeated).select("row.*").union(docs.where("doc_id is null"))


def document_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return similar_texts(corpus_table(spark, tables_dir, "documents"))
