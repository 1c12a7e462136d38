"""Near copies found through sketches: texts whose pairs of neighbouring words overlap by a Jaccard similarity of 0.8.

One permutation of all hashes, cut into bins, gives a text its sketch: the
smallest hash in each bin.  An empty bin borrows from a filled one, tried in an
order of its own that is the same for all texts, so the share of equal bins
still estimates the similarity.  Texts that agree on a whole band of bins share
a bucket.  Of 48 bands, two texts with a similarity of 0.8 share none in one of
two million cases.

A bucket gives no pairs but a star: all its texts are compared with one of them.
What the stars leave apart is compared in families, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.llm.bytetext import BASE, STEP, mix, powers, ragged, shingle_hashes, span_hashes, text_bytes, text_slices, word_bounds
from shopsift.llm.components import components
from shopsift.llm.tables import corpus_table, stored

WORDS = 2
PERCENT = 80
BANDS, ROWS = 48, 6
BINS = BANDS * ROWS
#: Equal bins that two similar texts have at least: six standard deviations below the mean.
AGREE = int(BINS * 0.8 - 6 * (BINS * 0.8 * 0.2) ** 0.5)
#: Texts compared with one centre in one place.
STAR = 4096
#: Texts of a bucket whose sketches are compared; in larger ones all count as possibly similar.
CROWD = 2048
#: Shingles of texts that are held in memory at once, and of those that pass by them in one place.
HELD, PASSING = 1 << 21, 1 << 24

SKETCH_TYPE = "doc long, n_shingles long, digest binary, sketch binary, buckets array<long>"


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of texts: each text's distinct shingle hashes in ascending order, and the n + 1 offsets of the texts' sets."""
    data, offsets = text_bytes(column)
    for i, j in text_slices(offsets, 1 << 20):
        part, bounds = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        starts, ends, first = word_bounds(part, bounds)
        hashes, at = shingle_hashes(span_hashes(part, starts, ends, fold_case=True), first, WORDS)
        for a, b in zip(at[:-1], at[1:], strict=True):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[at[:-1][at[:-1] < at[1:]]] = True
        yield hashes[new], np.concatenate([[0], np.cumsum(new)])[at]


@lru_cache(maxsize=1)
def lenders() -> np.ndarray:
    """For each bin all bins, in the order in which it borrows from them when it is empty."""
    return np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest shingle hash of each bin, one row for each of the sets, none of which is empty."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cell = text * BINS + ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    # Sorted hashes fill the bins in order, each with its smallest hash first.
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
    own = np.zeros((len(bounds) - 1) * BINS, np.uint64)
    own[cell[first]] = shingles[first]
    filled = np.zeros(len(own), bool)
    filled[cell[first]] = True
    out, empty = own.copy(), np.flatnonzero(~filled)
    for k in range(BINS):
        if not len(empty):
            break
        bin_ = empty % BINS
        lender = empty - bin_ + lenders()[bin_, k]
        found = filled[lender]
        out[empty[found]] = own[lender[found]]
        empty = empty[~found]
    return out.reshape(-1, BINS)


def describe(texts: DataFrame) -> DataFrame:
    """Size, digest, sketch and buckets of each text's shingle set; an empty set has no buckets."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, bounds in shingle_sets(batch.column(1)):
                sizes = np.diff(bounds)
                full = sizes > 0
                found = sketches(shingles, np.append(bounds[:-1][full], bounds[-1]))
                bands = mix((found.reshape(-1, BANDS, ROWS) * powers(STEP, ROWS)).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * BASE)
                # Two independent sums and the size name a set.
                sums = np.zeros((3, len(shingles) + 1), np.uint64)
                np.cumsum(shingles, out=sums[0, 1:])
                np.cumsum(shingles * (shingles >> np.uint64(31) | np.uint64(1)), out=sums[1, 1:])
                sums[2] = np.arange(len(shingles) + 1)
                digest = np.ascontiguousarray((sums[:, bounds[1:]] - sums[:, bounds[:-1]]).T)
                small = np.zeros((len(sizes), BINS), np.uint8)
                small[full] = mix(found).astype(np.uint8)
                upto = np.concatenate([[0], np.cumsum(full)]).astype(np.int32) * np.int32(BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sizes)), pa.array(sizes), fixed_binary(digest), fixed_binary(small),
                     pa.ListArray.from_arrays(pa.array(upto), pa.array(bands.ravel().view(np.int64)))],
                    names=["doc", "n_shingles", "digest", "sketch", "buckets"])
                done += len(sizes)

    return texts.mapInArrow(sketch, SKETCH_TYPE)


def fixed_binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)), pa.py_buffer(rows)])


class HeldTexts:
    """Shingle sets held in memory, with an index that gives their exact overlaps with any other set at once."""

    def __init__(self, docs: list[int], labels: list[int], sets: list[np.ndarray]):
        self.docs, self.labels = np.array(docs, np.int64), np.array(labels, np.int64)
        self.sizes = np.array([len(s) for s in sets])
        self.shingles, self.owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        if len(sets) > 1:
            order = np.argsort(self.shingles, kind="stable")
            self.shingles, self.owners = self.shingles[order], self.owners[order]

    def links(self, doc: int, label: int, shingles: np.ndarray) -> list[tuple[int, int]]:
        """Links of one text to similar ones with other labels, one for each label; the labels then count as one."""
        low, high = (np.searchsorted(self.shingles, shingles, side) for side in ("left", "right"))
        both = np.bincount(self.owners[ragged(low, high - low)], minlength=len(self.docs))
        near = np.flatnonzero((100 * both >= PERCENT * (self.sizes + len(shingles) - both)) & (self.labels != label))
        if not len(near):
            return []
        others, first = np.unique(self.labels[near], return_index=True)
        self.labels[np.isin(self.labels, others)] = label
        return [(doc, int(self.docs[k])) for k in near[first]]


def confirmed(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """Links (a, b) that join the similar texts of each place of ``dealt`` (place, held, doc, label).

    Held texts are compared with each other and with all that pass by, one at a time.  Texts of one label are joined already.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting, held = None, [], None

        def settle() -> list[tuple[int, int]]:
            nonlocal held
            held = HeldTexts(*map(list, zip(*waiting, strict=True))) if waiting else None
            # A text's label may have changed when an earlier one was linked.
            return [link for k, (doc, _, own) in enumerate(waiting) for link in held.links(doc, int(held.labels[k]), own)] if len(waiting) > 1 else []

        for batch in batches:
            found: list[tuple[int, int]] = []
            rows = zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)
            for shingles, bounds in shingle_sets(batch.column(4)):
                for k in range(len(bounds) - 1):
                    at, holds, doc, label = next(rows)
                    own = shingles[bounds[k]:bounds[k + 1]]
                    if at != place:
                        if held is None:
                            found += settle()
                        place, waiting, held = at, [], None
                    if holds:
                        waiting.append((doc, label, own.copy()))
                        continue
                    if held is None:
                        found += settle()
                    if held is not None:
                        found += held.links(doc, label, own)
            yield links_batch(found)
        if held is None:
            yield links_batch(settle())

    return (texts.join(dealt.hint("merge"), "doc").select("place", "held", "doc", "label", "text")
            .repartition("place").sortWithinPartitions("place", F.desc("held"), "doc").mapInArrow(compare, "a long, b long"))


def links_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def stars(members: DataFrame, turn: int) -> DataFrame:
    """Rows of ``members`` (bucket, doc, label) in buckets of several labels, with the ``centre`` that this turn gives the bucket."""
    order = F.xxhash64("doc", F.lit(turn))
    heads = members.groupBy("bucket").agg(F.min_by("doc", order).alias("centre"), F.min_by("label", order).alias("centre_label"),
                                          F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return members.join(heads.drop("low", "high").hint("merge"), "bucket")


def star_places(edges: DataFrame) -> DataFrame:
    """Deals the texts of ``edges`` (centre, centre_label, doc, label) to places that hold their centre; a large star takes several."""
    large = edges.groupBy("centre").count().where(F.col("count") > STAR).select("centre", F.ceil(F.col("count") / STAR).alias("parts"))
    part = F.pmod(F.xxhash64("doc"), F.coalesce("parts", F.lit(1)))
    placed = edges.join(large, "centre", "left").withColumn("place", F.xxhash64("centre", part))
    held = placed.select("place", F.lit(True).alias("held"), F.col("centre").alias("doc"), F.col("centre_label").alias("label")).distinct()
    return held.union(placed.select("place", F.lit(False), "doc", "label"))


def labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (.., doc) with the component that ``links`` lead to as ``label``."""
    found = components(links).select(F.col("node").alias("doc"), F.col("component").alias("found"))
    return rows.join(found, "doc", "left").withColumn("label", F.coalesce("found", "doc")).drop("found")


def possible_links(members: DataFrame, described: DataFrame) -> DataFrame:
    """Links (a, b) that join all texts of ``members`` (bucket, doc) which may be similar by their sketches; they may join more."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for docs in batch.column(0):
                own = docs.values
                doc = own.field("doc").to_numpy()
                sketch = np.frombuffer(b"".join(own.field("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
                family = np.arange(len(doc))
                for k in range(len(doc) - 1):
                    near = k + 1 + np.flatnonzero((sketch[k + 1:] == sketch[k]).sum(1) >= AGREE)
                    for other in np.unique(family[near]):
                        if other != family[k]:
                            found.append((doc[k], doc[near[family[near] == other][0]]))
                            family[family == other] = family[k]
            yield links_batch(found)

    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
    crowded = members.join(sizes.where(F.col("n") > CROWD), "bucket").where("doc <> first").select(F.col("first").alias("a"), F.col("doc").alias("b"))
    small = members.join(sizes.where(F.col("n") <= CROWD), "bucket", "left_semi").groupBy("bucket").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    # Most buckets of a family hold the same texts.
    small = small.groupBy(F.xxhash64("docs").alias("bucket")).agg(F.first("docs").alias("docs")).select("bucket", F.explode("docs").alias("doc"))
    gathered = small.join(described.select("doc", "sketch"), "doc").groupBy("bucket").agg(F.collect_list(F.struct("doc", "sketch")).alias("docs"))
    return gathered.select("docs").mapInArrow(join, "a long, b long").union(crowded).distinct()


def family_places(members: DataFrame) -> DataFrame:
    """Deals ``members`` (family, doc, label, n_shingles) to places where each text meets all others of its family that have another label.

    Texts outside the family's largest label are held, in blocks of bounded size; all later blocks and the largest label
    pass by each block, in parts of bounded size.
    """
    labels = members.groupBy("family", "label").agg(F.sum("n_shingles").alias("size"))
    sums = labels.groupBy("family").agg(F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("all")).where(F.col("all") > F.col("main.size"))
    sums = sums.select("family", F.col("main.label").alias("main"), F.ceil((F.col("all") - F.col("main.size")) / HELD).alias("blocks"),
                       F.ceil(F.col("all") / PASSING).alias("parts"))
    rows = members.join(sums, "family").withColumn("other", F.col("label") != F.col("main"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc", F.lit(1)), "blocks")).withColumn("part", F.pmod(F.xxhash64("doc", F.lit(2)), "parts"))
    held = rows.where("other").select("family", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("held"), "doc", "label")
    last = F.when(F.col("other"), F.col("block")).otherwise(F.col("blocks")) - 1
    passing = rows.where(last >= 0).select("family", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), "part", F.lit(False), "doc", "label")
    return held.union(passing).select(F.xxhash64("family", "block", "part").alias("place"), "held", "doc", "label")


def shared_buckets(described: DataFrame) -> DataFrame:
    """Rows (bucket, doc) of the buckets that hold several texts."""
    rows = described.select(F.explode("buckets").alias("bucket"), "doc")
    return rows.join(rows.groupBy("bucket").count().where(F.col("count") > 1).hint("merge"), "bucket", "left_semi")


def similar_links(texts: DataFrame, described: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar texts of ``described``, whose shingle sets all differ.

    All texts are shuffled once, to keep those that share a bucket; only these go on.
    """
    buckets = stored(shared_buckets(described), "sketch_buckets")
    texts = stored(texts.join(buckets.select("doc").distinct().hint("merge"), "doc", "left_semi"), "sketch_texts")
    members = buckets.withColumn("label", F.col("doc"))
    links, turn = None, 0
    while True:
        spread = stored(stars(members, turn), "sketch_spread")
        edges = stored(spread.where("label <> centre_label").select("centre", "centre_label", "doc", "label").distinct(), "sketch_stars")
        found = stored(confirmed(texts, star_places(edges)), "sketch_links")
        links = found if links is None else links.union(found)
        members, turn = labelled(spread.select("bucket", "doc"), links), turn + 1
        # More stars pay as long as they join a good share of the texts that they compare.
        if 5 * found.count() <= edges.count():
            break
    apart = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rest = stored(members.join(apart, "bucket", "left_semi"), "sketch_rest")
    if rest.isEmpty():
        return links
    family = components(stored(possible_links(rest, described), "sketch_families"))
    family = family.union(family.select("component", "component").distinct()).toDF("doc", "family")
    alike = stored(family.join(rest.select("doc", "label").distinct(), "doc").join(described.select("doc", "n_shingles"), "doc"), "sketch_members")
    return links.union(stored(confirmed(texts, family_places(alike)), "sketch_links"))


def near_copies_by_sketch(docs: DataFrame) -> DataFrame:
    """Size of the shingle set and component of each text in ``docs`` (doc_id, text), and whether it stays when one of each component does.

    A set holds the distinct pairs of neighbouring words, A-Z read as a-z, or the only word; a null text and one without
    words have none and are linked with nothing.  Sets link when their overlap is at least 0.8 of their union, which is
    confirmed on whole sets.  ``component_id`` is the smallest doc_id that links lead to.  Rows that share a doc_id are
    taken as one document, for which any of their texts may stand; a null doc_id links with nothing and has a null
    component and a null ``kept``.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    described = stored(describe(named), "sketches")
    filled = described.where("n_shingles > 0 and doc is not null")
    # Equal sets need no comparison: one text stands for all of them.
    copies = stored(filled.groupBy("digest").agg(F.min("doc").alias("first")), "equal_sets")
    links = similar_links(named, filled.join(copies.select("digest", F.col("first").alias("doc")), ["digest", "doc"], "left_semi"))
    found = components(links).select(F.col("node").alias("first"), "component")
    result = (described.select("doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
              .join(copies, "digest", "left").join(found, "first", "left"))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "first", "doc"))
    return result.select(F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("doc") == component).alias("kept"))


def document_sketch_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies, found through sketches, that each document belongs to."""
    return near_copies_by_sketch(corpus_table(spark, tables_dir, "documents"))
