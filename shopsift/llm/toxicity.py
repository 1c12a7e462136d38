"""Toxicity scores from a learned lexicon, matched through an automaton that forgives one typing error.

Labelled texts give the lexicon: words, and stems of word families, that toxic
texts hold far more often than others.  The lexicon's trie is intersected with
Levenshtein automata of distance one into a single deterministic automaton,
which numpy runs over all words of a batch side by side.  The quotations of each
text with hits tell a quoted term from one that is used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.llm.bytetext import LETTER, shingle_hashes, span_hashes, text_bytes, text_slices, word_bounds, words_inside
from shopsift.llm.language_id import fold
from shopsift.llm.tables import corpus_table

WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST, SHORTEST_FORGIVEN = 4, 12, 5
EXACT, MISSPELT = 1, 2
#: Weights of the bias, the used, misspelt and quoted terms and the used terms' density before any label is seen, and how firmly they hold.
PRIOR, FIRMNESS = np.array([-4.0, 2.0, 1.5, 0.5, 0.5]), np.array([0.01, 0.3, 1.0, 2.0, 0.3])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shares_of_copies(texts: list[str]) -> np.ndarray:
    """One over the number of texts that have the same smallest shingle hash, so that near copies teach as one text."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    least = np.zeros(len(texts), np.uint64)
    for i, j in text_slices(offsets):
        part = data[offsets[i]:offsets[j]]
        starts, ends, first = word_bounds(part, offsets[i:j + 1] - offsets[i])
        runs, bounds = shingle_hashes(span_hashes(part, starts, ends, fold_case=True), first, 5)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            least[i + full] = np.minimum.reduceat(runs, bounds[full])
    _, group, size = np.unique(least, return_inverse=True, return_counts=True)
    return 1 / size[group]


def learn_lexicon(texts: list[str], toxic: np.ndarray, least: int = 5, precision: float = 0.85) -> dict[str, float]:
    """Terms with their log-odds: words end in ``$``, others are stems of at least four letters.

    A term stands in ``least`` toxic texts or more, however many there are, and ``precision`` of its texts are toxic once
    both classes are weighted alike; near copies count as one text.  A stem is lengthened while one continuation keeps
    nearly all its toxic texts.
    """
    share = shares_of_copies(texts)
    size = [share[~toxic].sum(), share[toxic].sum()]
    seen = [Counter(), Counter()]
    # Toxic texts name the candidates, so that the many forms of the other texts need no counter.
    for label in (1, 0):
        for k in np.flatnonzero(toxic == label):
            forms = set()
            for word in set(WORD.findall(texts[k].lower())):
                if len(word) >= SHORTEST:
                    forms.add(word + "$")
                    forms.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
            for form in forms if label else forms & seen[1].keys():
                seen[label][form] += float(share[k])
        if label:
            seen[1] = Counter({form: n for form, n in seen[1].items() if n >= least})
    scale = (size[1] + 1) / (size[0] + 1)
    good = {t: n for t, n in seen[1].items() if n >= precision * (n + seen[0][t] * scale)}
    longer: dict[str, int] = {}
    for term, n in good.items():
        longer[term[:-1]] = max(longer.get(term[:-1], 0), n)
    closed = {t: n for t, n in good.items() if longer.get(t, 0) < 0.95 * n}
    terms: dict[str, float] = {}
    for term in sorted(closed, key=lambda t: (len(t.rstrip("$")), t)):
        if not any(term[:k] in terms for k in range(SHORTEST, len(term))):
            terms[term] = math.log((closed[term] + 0.5) / (seen[0][term] * scale + 0.5))
    return dict(sorted(terms.items(), key=lambda x: (-x[1] * closed[x[0]], x[0])))


@dataclass
class TermAutomaton:
    """``steps[state, class]`` is the next state; ``kind`` and ``weight`` tell what a word that ends in a state is."""

    classes: np.ndarray
    steps: np.ndarray
    kind: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(cls, terms: dict[str, float]) -> TermAutomaton:
        """The trie of ``terms`` with one edit forgiven in words of five letters or more, though not in their first.

        Stems match exactly, and any ending may follow them.
        """
        trie: list[dict[int, int]] = [{}]
        ends: dict[int, tuple[bool, float]] = {}
        forgiving: set[int] = {0}
        for term, weight in terms.items():
            word = term.endswith("$")
            node, path = 0, [0]
            for b in term.rstrip("$").encode():
                if b not in trie[node]:
                    trie[node][b] = len(trie)
                    trie.append({})
                node = trie[node][b]
                path.append(node)
            ends[node] = (word, weight) if node not in ends or ends[node][0] else ends[node]
            if word and len(path) > SHORTEST_FORGIVEN:
                forgiving.update(path)
        letters = sorted({b for node in trie for b in node})
        classes = np.full(256, len(letters), np.int64)
        classes[letters] = np.arange(len(letters))
        classes = classes[LOWER]

        def closed(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Adds what one omitted letter reaches, and keeps the fewest edits for each node."""
            grown = items | {(n, 1) for node, edits in items if not edits and node for n in trie[node].values() if n in forgiving}
            return frozenset((n, e) for n, e in grown if not e or (n, 0) not in grown)

        start = frozenset({(0, 0)})
        states, order, steps = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in order:
            stem = next((n for n, e in state if not e and n in ends and not ends[n][0]), None)
            row = []
            for b in [*letters, -1]:
                if stem is not None:
                    after = state
                else:
                    reached = set()
                    for node, edits in state:
                        if b in trie[node] and (not edits or trie[node][b] in forgiving):
                            reached.add((trie[node][b], edits))
                        if not edits and node and node in forgiving:
                            reached.add((node, 1))
                            reached.update((n, 1) for n in trie[node].values() if n in forgiving)
                    after = closed(reached)
                if after not in states:
                    states[after] = len(order)
                    order.append(after)
                row.append(states[after])
            steps.append(row)
        kind, weight = np.zeros(len(order), np.int8), np.zeros(len(order))
        for i, state in enumerate(order):
            for edits, found in ((1, MISSPELT), (0, EXACT)):
                hits = [ends[n][1] for n, e in state if e == edits and n in ends and (ends[n][0] or not e)]
                if hits:
                    kind[i], weight[i] = found, max(hits)
        return cls(classes, np.asarray(steps, np.int32), kind, weight)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that end in a term's state, and those states."""
        alive, at, state = np.arange(len(starts)), starts, np.ones(len(starts), np.int32)
        done, last = ends, []
        while len(alive):
            state = self.steps[state, self.classes[data[at]]]
            at = at + 1
            over = (at == done) & (self.kind[state] > 0)
            last.append((alive[over], state[over]))
            go = (at < done) & (state > 0)
            alive, at, state, done = alive[go], at[go], state[go], done[go]
        found = np.concatenate([x for x, _ in last]) if last else np.zeros(0, np.int64)
        states = np.concatenate([x for _, x in last]) if last else np.zeros(0, np.int32)
        order = np.argsort(found)
        return found[order], states[order]


#: Quotation marks with those that close what they open.
CLOSING = {a.encode(): [b.encode() for b in ends] for a, ends in {'"': '"', "'": "'", "“": "”", "„": "“”", "«": "»", "»": "«"}.items()}
MARKS = re.compile(b"|".join([b"\n", *CLOSING, "”".encode()]))


def quotations(text: bytes) -> np.ndarray:
    """Start and end of every quotation in ``text``, however long; none reaches over the end of a line.

    A straight mark opens a quotation unless a letter or a digit stands before it, and an apostrophe inside a word is no mark.
    """
    spans, opened = [], {}
    for m in MARKS.finditer(text):
        mark, at = m[0], m.start()
        follows = text[m.end():m.end() + 1]
        if mark == b"\n":
            opened.clear()
        elif mark in opened and not (mark == b"'" and follows and LETTER[follows[0]]):
            start = opened[mark]
            spans.append((start, at))
            opened = {close: k for close, k in opened.items() if k < start}
        elif mark in CLOSING and follows.strip() and not (len(mark) == 1 and at and LETTER[text[at - 1]]):
            for close in CLOSING[mark]:
                opened.setdefault(close, at)
    return np.array(sorted(spans), np.int64).reshape(-1, 2)


def is_inside(places: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which places lie inside any of ``spans``, which are in order of their starts."""
    before = np.searchsorted(spans[:, 0], places)
    return (before > 0) & (np.maximum.accumulate(np.append(-1, spans[:, 1]))[before] > places)


@dataclass
class ToxicityModel:
    automaton: TermAutomaton
    innocent: np.ndarray
    weights: np.ndarray

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the summed weights of used, misspelt and quoted terms, and hashes of the misspelt words with their texts."""
        starts, ends, first = word_bounds(data, offsets, words_inside(data))
        found, states = self.automaton.match(data, starts, ends)
        kind, weight = self.automaton.kind[states], np.maximum(self.automaton.weight[states], 0)
        owner = np.searchsorted(first, found, "right") - 1
        starts, ends = starts[found], ends[found]
        odd = kind == MISSPELT
        hashes = np.zeros(len(found), np.uint64)
        hashes[odd] = span_hashes(data, starts[odd], ends[odd], fold_case=True)
        weight[odd & np.isin(hashes, self.innocent)] = 0
        column = np.where(odd, 1, 0)
        heavy = np.flatnonzero(weight)
        for own in np.split(heavy, np.flatnonzero(np.diff(owner[heavy])) + 1) if len(heavy) else ():
            low, high = offsets[owner[own[0]]], offsets[owner[own[0]] + 1]
            column[own[is_inside(starts[own] - low, quotations(data[low:high].tobytes()))]] = 2
        sums = np.zeros((len(offsets) - 1, 3))
        np.add.at(sums, (owner, column), weight)
        return sums, np.stack([hashes[odd], owner[odd].astype(np.uint64)])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums, _ = self.hits(data, offsets)
        return probability(evidence(sums, offsets), self.weights), sums


def evidence(sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The inputs of the logistic model: a constant, and the logarithms of all sums and of the used terms' weight a 1000 bytes."""
    density = 1000 * sums[:, 0] / np.maximum(np.diff(offsets), 100)
    return np.column_stack([np.ones(len(sums)), np.log1p(sums), np.log1p(density)])


def probability(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))


def train(texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel:
    """Learns lexicon and weights; ``share`` is the part of all labelled texts that are toxic, which the sample may exceed."""
    model = ToxicityModel(TermAutomaton.build(learn_lexicon(texts, toxic)), np.zeros(0, np.uint64), PRIOR)
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    found, innocent = [], []
    for i, j in text_slices(offsets):
        part = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        _, (hashes, owner) = model.hits(*part)
        innocent.append(hashes[~toxic[i:j][owner.astype(np.int64)]])
    model.innocent = np.unique(np.concatenate(innocent))
    for i, j in text_slices(offsets):
        found.append(model.hits(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])[0])
    x = evidence(np.concatenate(found), offsets)
    weight = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    w = PRIOR.copy()
    for _ in range(50):  # Newton's method on the penalised likelihood
        p = probability(x, w)
        slope = x.T @ (weight * (p - toxic)) + FIRMNESS * (w - PRIOR)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(FIRMNESS)
        w = w - np.clip(np.linalg.solve(curve, slope), -1, 1)
    w[1:] = np.maximum(w[1:], 0)
    model.weights = w
    return model


def train_on(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> ToxicityModel | None:
    """A model from about ``rows`` whole labelled texts of each class, chosen by a hash of their ids; None without toxic labels.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; null ids, labels and texts teach nothing.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not counts.get(True):
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.where(place < F.when(F.col("toxic"), rows / counts[True]).otherwise(rows / counts.get(False, 1)))
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    if not any(r.toxic for r in sample):
        return None
    return train([r.text for r in sample], np.array([r.toxic for r in sample]), counts[True] / sum(counts.values()))


def score_texts(docs: DataFrame, model: ToxicityModel | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``score``, and the weights of ``used``, ``misspelt`` and ``quoted`` terms in the text.

    A null or empty text has no terms and scores as any text without them; without a model every score is 0.
    """
    kept = docs.select(*keep, "text")
    schema = docs.select(*keep).schema
    for name in ("score", "used", "misspelt", "quoted"):
        schema = schema.add(name, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(len(keep)))
            out = np.zeros((len(batch), 4))
            for i, j in text_slices(offsets) if model else ():
                out[i:j, 0], out[i:j, 1:] = model.score(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *map(pa.array, out.T.copy())], names=schema.names)

    return kept.mapInArrow(score, schema)


def learned_model(spark: SparkSession, tables_dir: str) -> ToxicityModel | None:
    """The model of the labelled documents outside the held-out quarter."""
    learn = fold("doc_id", 4) != 2
    return train_on(corpus_table(spark, tables_dir, "documents").where(learn), corpus_table(spark, tables_dir, "labels").where(learn))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document, learned outside the held-out quarter; ``predicted`` is 1 from ``threshold`` on."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    scored = score_texts(docs, learned_model(spark, tables_dir), ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "used", "misspelt", "quoted")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; columns stay as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("string").alias("text"))
    return score_texts(rows, learned_model(spark, tables_dir), ["row"]).where(F.col("score") < threshold).select("row.*")
