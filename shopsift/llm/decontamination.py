"""Benchmark items that leaked into a corpus, also when reworded, found by latent semantic retrieval.

Texts are cut into overlapping passages, weighted by TF-IDF over the
benchmark's words.  A randomised singular value decomposition of the corpus
passages and the benchmark gives a latent space of far fewer dimensions than the
benchmark has items; passages near an item there are candidates.  The longest
common subsequence of words, and whether the item's answer stands beside it,
decide.  Items of a few words have no such context and are matched exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.llm.bytetext import shingle_hashes, span_hashes, text_bytes, text_slices, word_bounds, words_inside
from shopsift.llm.tables import corpus_table, stored

#: Bytes of text whose passages are in the latent space at once.
SLICE = 1 << 20
#: A passage is two neighbouring steps of words.
STEP = 20
#: Words that are more frequent than this part of all steps say nothing about a passage.
COMMON = 0.02
#: Items of fewer words are matched exactly.
SHORT = 5
#: Dimensions of the latent space that the corpus gives, and the most that the items give.
THEMES, DIMENSIONS = 32, 96
#: Parts of items that passages are compared with at once.
QUERIES = 4096
LEAK_TYPE = "doc_id long, item_id long, cosine double, overlap double, answer_found boolean"


def words_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of texts: the first text's place, hashes of all words, and each text's first word (n + 1 values)."""
    data, offsets = text_bytes(column)
    for i, j in text_slices(offsets, SLICE):
        part = data[offsets[i]:offsets[j]]
        starts, ends, first = word_bounds(part, offsets[i:j + 1] - offsets[i], words_inside(part))
        yield i, span_hashes(part, starts, ends, fold_case=True), first


def parts_of(item: np.ndarray) -> list[np.ndarray]:
    """Overlapping parts of an item, as long as passages are."""
    return [item[low:low + 2 * STEP] for low in range(0, max(1, len(item) - STEP), STEP)]


@dataclass
class Benchmark:
    """Items as word hashes, and their joint vocabulary in ascending order."""

    ids: list[int]
    items: list[np.ndarray]
    answers: list[np.ndarray]

    def __post_init__(self):
        self.vocabulary = np.unique(np.concatenate(self.items))
        # Most words of a corpus are in no item; a table of their low bits turns them away at once.
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.vocabulary & np.uint64((1 << 20) - 1)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are in the vocabulary, and their numbers in it."""
        at = np.flatnonzero(self.filter[words & np.uint64((1 << 20) - 1)])
        term = np.minimum(np.searchsorted(self.vocabulary, words[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[term] == words[at]
        return at[same], term[same]


def steps_of(first: np.ndarray) -> np.ndarray:
    """The number of steps before each text (n + 1 values)."""
    return np.concatenate([[0], np.cumsum(-(-np.diff(first) // STEP))])


def step_of(places: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    text = np.searchsorted(first, places, "right") - 1
    return steps[text] + (places - first[text]) // STEP


@dataclass
class LatentSpace:
    """``axes`` (terms by dimensions) map TF-IDF vectors, with these weights of terms, to the latent space."""

    weight: np.ndarray
    rare: float
    axes: np.ndarray


def passage_sums(term: np.ndarray, step: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` steps the sum of its terms' rows in ``values``; terms are in order of their steps.

    A step has few words, so the first terms of all steps are added at once, then the second ones, and so on.
    """
    out = np.zeros((count, values.shape[1]), np.float32)
    number = np.bincount(step, minlength=count)
    start = np.cumsum(number) - number
    for k in range(int(number.max(initial=0))):
        own = np.flatnonzero(number > k)
        out[own] += values[term[start[own] + k]]
    return out


def corpus_themes(texts: DataFrame, bench: Benchmark, dimensions: int, seed: int) -> tuple[np.ndarray, int, np.ndarray]:
    """One pass over the corpus: each term's occurrences between different words, the number of steps, and the Gram matrix times random directions.

    The Gram matrix counts how often terms share a step.  Words of many items get no direction, as they are common everywhere.
    """
    size = len(bench.vocabulary)
    spread = np.bincount(np.concatenate([np.unique(np.searchsorted(bench.vocabulary, i)) for i in bench.items]), minlength=size)
    start = np.random.default_rng(seed).normal(size=(size, dimensions)).astype(np.float32)
    start[spread > max(2, 0.03 * len(bench.items))] = 0
    telling = start.any(1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, found, total = np.zeros((size, dimensions), np.float32), np.zeros(size, np.int64), 0
        for batch in batches:
            for _, words, first in words_of(batch.column(0)):
                steps = steps_of(first)
                total += int(steps[-1])
                at, term = bench.find(words)
                # A word between the same neighbours counts once, so that copies of a passage do not make its words common.
                around = words[np.maximum(at, 1) - 1] * np.uint64(3) + words[np.minimum(at + 1, len(words) - 1)] * np.uint64(5)
                _, once = np.unique(around * np.uint64(0x9E3779B97F4A7C15) ^ words[at], return_index=True)
                found += np.bincount(term[once], minlength=size)
                keep = telling[term]
                at, term = at[keep], term[keep]
                if len(term):
                    step = step_of(at, first, steps)
                    made = passage_sums(term, step, start, int(steps[-1]))
                    order = np.argsort(term, kind="stable")
                    opens = np.concatenate([[0], np.flatnonzero(np.diff(term[order])) + 1])
                    sums[term[order][opens]] += np.add.reduceat(made[step[order]], opens, axis=0)
        full = np.append(np.flatnonzero(found), size)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(np.append(found, total)[full]), pa.array([r.tobytes() for r in np.vstack([sums, start[:1]])[full]], pa.binary())],
                                         names=["term", "n", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[int, int] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, n, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                numbers[term] = numbers.get(term, 0) + n
                sums[term] = sums.get(term, 0) + np.frombuffer(row, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.int64()), pa.array(list(numbers.values()), pa.int64()),
                                          pa.array([r.tobytes() for r in sums.values()], pa.binary())], names=["term", "n", "sums"])

    kind = "term long, n long, sums binary"
    found, gram, total = np.zeros(size, np.int64), np.zeros((size, dimensions), np.float32), 0
    for term, n, row in texts.select("text").mapInArrow(multiply, kind).repartition("term").mapInArrow(add, kind).collect():
        if term == size:
            total = n
        else:
            found[term], gram[term] = n, np.frombuffer(row, np.float32)
    return found, total, gram


def latent_space(texts: DataFrame, bench: Benchmark, dimensions: int, seed: int = 11) -> LatentSpace:
    """A randomised singular value decomposition of the passages of the corpus together with those of the items.

    Both give directions of their own, so that the space holds what tells the items apart and not only common themes.
    The items give one for three of their parts, up to ``dimensions``; parts, because a passage is far from the whole of
    a long item.
    """
    frequency, total, gram = corpus_themes(texts, bench, THEMES, seed)
    rare = math.log(total + 2)
    common = frequency > max(COMMON * total, 5)
    for part in (np.searchsorted(bench.vocabulary, part) for i in bench.items for part in parts_of(i)):
        if common[part].all():
            # Nothing else tells this part, so its words keep their weights.
            common[part] = False
    weight = np.where(common, 0, (rare - np.log(frequency + 1)).clip(1)).astype(np.float32)
    gram *= weight[:, None]
    parts = [np.searchsorted(bench.vocabulary, part) for i in bench.items for part in parts_of(i)]
    term, part = np.concatenate(parts), np.repeat(np.arange(len(parts)), [*map(len, parts)])
    start = np.random.default_rng(seed + 1).normal(size=(len(weight), min(dimensions, -(-len(parts) // 3)))).astype(np.float32)
    made = passage_sums(term, part, start * weight[:, None], len(parts)) / np.maximum(np.bincount(part, weight[term] ** 2), 1e-9)[:, None]
    own = np.zeros_like(start)
    np.add.at(own, term, made[part])
    own *= weight[:, None]
    both = np.hstack([x / np.maximum(np.linalg.norm(x, axis=0), 1e-9) for x in (gram, own)])
    axes, sizes, _ = np.linalg.svd(both, full_matrices=False)
    return LatentSpace(weight, rare, axes[:, sizes > 1e-3 * sizes[0]].astype(np.float32))


def common_words(item: np.ndarray, region: np.ndarray) -> int:
    """Length of the longest common subsequence, a word of the region at a time against a row of bits."""
    places: dict[int, int] = {}
    for k, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for w in region.tolist():
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def holds(region: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` stand in ``region`` one after another."""
    at = np.flatnonzero(region[:max(0, len(region) - len(phrase) + 1)] == phrase[0]) if len(phrase) else []
    return any(np.array_equal(region[i:i + len(phrase)], phrase) for i in at)


def candidates(passages: np.ndarray, queries: np.ndarray, cosine: float) -> Iterator[tuple[int, int, float]]:
    """Passages and queries that are near each other in the latent space."""
    for low in range(0, queries.shape[1], QUERIES):
        like = passages @ queries[:, low:low + QUERIES]
        for p, q in zip(*np.nonzero(like >= cosine), strict=True):
            yield int(p), low + int(q), float(like[p, q])


def leaks_of(texts: DataFrame, bench: Benchmark, space: LatentSpace, cosine: float, verbatim: float, reworded: float) -> DataFrame:
    """Documents of ``texts`` (doc_id, text) with the items that leaked into them."""
    size = len(bench.vocabulary)
    scaled = space.axes * space.weight[:, None]
    queries, owners = [], []
    for k, item in enumerate(bench.items):
        for part in parts_of(item):
            tfidf = np.bincount(np.searchsorted(bench.vocabulary, part), minlength=size) * space.weight
            latent = tfidf @ space.axes
            # The space holds a part of the item alone; a passage that holds the whole item still gets their full cosine.
            queries.append(latent * np.linalg.norm(tfidf) / max(latent @ latent, 1e-9))
            owners.append(k)
    queries, owners = np.array(queries, np.float32).T, np.array(owners)
    sets = [set(i.tolist()) for i in bench.items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, words, first in words_of(batch.column(1)):
                steps = steps_of(first)
                count = int(steps[-1])
                if not count:
                    continue
                at, term = bench.find(words)
                step = step_of(at, first, steps)
                known = np.bincount(step, space.weight[term].astype(float) ** 2, count)
                length = np.full(count, STEP)
                full = np.flatnonzero(np.diff(steps))
                length[steps[full + 1] - 1] = (np.diff(first)[full] - 1) % STEP + 1
                norm = known + (length - np.bincount(step, minlength=count)) * space.rare ** 2
                # A passage is a step with the next one of its text; its known words bound its cosine with any item.
                last = np.zeros(count, bool)
                last[steps[full + 1] - 1] = True
                pair = lambda x, last=last: x + np.where(last, 0, np.append(x[1:], 0))
                norm2 = np.maximum(pair(norm), 1e-9)
                near = np.flatnonzero(pair(known) >= cosine ** 2 * norm2)
                if not len(near):
                    continue
                wanted = np.zeros(count + 1, bool)
                wanted[near] = wanted[near + 1] = True
                slot = np.cumsum(wanted) - 1
                keep = wanted[step]
                made = passage_sums(term[keep], slot[step[keep]], scaled, int(wanted.sum()) + 1)
                latent = made[slot[near]] + np.where(last[near], 0, 1)[:, None] * made[slot[near + 1]]
                latent /= np.sqrt(norm2[near])[:, None]
                best: dict[tuple[int, int], tuple] = {}
                for p, q, like in candidates(latent, queries, cosine):
                    own = int(np.searchsorted(steps, near[p], "right")) - 1
                    if best.get((text + own, int(owners[q])), (0,))[0] == 1:
                        continue
                    item, answer = bench.items[owners[q]], bench.answers[owners[q]]
                    start = first[own] + (near[p] - steps[own]) * STEP
                    region = words[max(first[own], start - len(item)):min(first[own + 1], start + 2 * STEP + len(item))]
                    # The words that both hold, in any order, bound the common subsequence.
                    if sum(map(sets[owners[q]].__contains__, region.tolist())) < min(verbatim, reworded) * len(item):
                        continue
                    overlap = common_words(item, region) / len(item)
                    answered = holds(region, answer)
                    if overlap >= verbatim or (overlap >= reworded and answered):
                        key = text + own, int(owners[q])
                        best[key] = max(best.get(key, ()), (overlap, answered, min(like, 1.0)))
                rows += [(batch.column(0)[t].as_py(), bench.ids[k], c, o, a) for (t, k), (o, a, c) in best.items()]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["doc_id", "item_id", "cosine", "overlap", "answer_found"])

    return texts.select("doc_id", "text").mapInArrow(search, LEAK_TYPE)


def phrases_in(texts: DataFrame, ids: list[int], items: list[np.ndarray]) -> DataFrame:
    """Documents of ``texts`` (doc_id, text) that hold all words of a short item one after another."""
    named: dict[tuple[int, int], list[int]] = {}
    for k, item in zip(ids, items, strict=True):
        key = shingle_hashes(item, np.array([0, len(item)]), len(item))[0][0]
        named.setdefault((len(item), int(key)), []).append(k)
    keys = {n: np.array([key for size, key in named if size == n], np.uint64) for n in {n for n, _ in named}}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, words, first in words_of(batch.column(1)):
                for n, wanted in keys.items():
                    grams, bounds = shingle_hashes(words, first, n)
                    at = np.flatnonzero(np.isin(grams, wanted))
                    owner = text + np.searchsorted(bounds, at, "right") - 1
                    found.update((t, k) for t, key in zip(owner.tolist(), grams[at].tolist(), strict=True) for k in named[n, key])
            rows = sorted(found)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([t for t, _ in rows], pa.int64())), pa.array([k for _, k in rows], pa.int64())], names=["doc_id", "item_id"])

    found = texts.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long")
    return found.select("doc_id", "item_id", F.lit(1.0).alias("cosine"), F.lit(1.0).alias("overlap"), F.lit(True).alias("answer_found"))


def read_items(benchmark: DataFrame) -> tuple[list[int], list[np.ndarray]]:
    """Ids and words of the items of ``benchmark`` (item_id, text) that have words.

    The benchmark is a fixed test set and small enough for one process.
    """
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().orderBy("item_id", "text").collect()
    ids, items = [], []
    for low in range(0, len(rows), 10_000):
        part = rows[low:low + 10_000]
        for i, words, first in words_of(pa.array([r.text for r in part], pa.string())):
            for k in np.flatnonzero(np.diff(first)):
                ids.append(part[i + k].item_id)
                items.append(words[first[k]:first[k + 1]])
    return ids, items


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.2, verbatim: float = 0.75, reworded: float = 0.5, answer: float = 0.2,
               dimensions: int = DIMENSIONS) -> DataFrame:
    """Which documents of ``docs`` (doc_id, text) hold which items of ``benchmark`` (item_id, text).

    Every document is compared with every item.  A candidate passage leaks the item if ``verbatim`` of the item's words
    stand there in order, or ``reworded`` of them together with the answer, which is the last part ``answer`` of the
    item.  An item of fewer than five words leaks where all of them stand one after another.

    Returns doc_id, item_id, the best ``cosine``, ``overlap`` and ``answer_found``.  Null and empty texts leak nothing,
    repeated rows are reported each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = [*zip(*read_items(benchmark), strict=True)]
    found = texts.sparkSession.createDataFrame([], LEAK_TYPE)
    short, long = ([i for i in items if (len(i[1]) < SHORT) == few] for few in (True, False))
    if short:
        found = found.union(phrases_in(texts, *map(list, zip(*short, strict=True))))
    if long:
        bench = Benchmark(*map(list, zip(*long, strict=True)), [i[-max(3, round(answer * len(i))):] for _, i in long])
        found = found.union(leaks_of(texts, bench, latent_space(texts, bench, dimensions), cosine, verbatim, reworded))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no item of ``benchmark`` leaked; a row without an id cannot be named and stays."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").where("doc_id is not null").distinct(), "leaked_ids")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*docs.columns).alias("row"))
    return rows.join(leaked, "doc_id", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that leaked into documents."""
    return find_leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
