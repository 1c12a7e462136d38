"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers cover a text from its first to its last byte.  Byte offsets at
which tokens of both end are shared cuts; between neighbouring cuts lies a
group of tokens of the one side that stands for a group of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsift.llm.bytetext import ragged, text_bytes, text_slices
from shopsift.llm.encoding import TextEncoder, shared_encoder, tokenizer_json
from shopsift.llm.tables import corpus_table, stored

SPACE = 0x20
ALIGNED_TYPE = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                "pairs array<struct<a int, b int, times int>>")
#: A table of pair counts up to this many rows (about 50 MB) is sent to all executors; a larger one is joined by a shuffle.
MOST_BROADCAST = 1_000_000


class PieceEncoder(TextEncoder):
    """Encodes texts, each after one added space, with a sentencepiece model whose pieces hold white space only in front.

    Such a model never joins a space to the character before it, so the words between spaces are encoded once each.
    A word whose pieces do not give back its bytes gets the one id :attr:`unlike`.
    """

    def __init__(self, model: bytes, most_pieces: int = 1_500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most_pieces = most_pieces
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces that reach over a space")
        self.pieces = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.unlike = size
        self.token_bytes = np.array([*map(len, self.pieces), 0], np.int64)
        # By itself no text at all has no pieces, so the space at the end of a text is learned behind a letter.
        self.last_space = self.model.encode("a ")[len(self.model.encode("a")):]
        self.forget()

    def _pieces(self, data, offsets):
        opens = np.zeros(len(data), bool)
        opens[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        opens[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(opens)
        return starts, opens[starts], opens[starts]

    def _learn(self, data, keys, starts, ends, plain, settled):
        words = [data[a + 1:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = self.model.encode([w.decode() for w in words], num_threads=1)
        found = [ids if w else self.last_space for ids, w in zip(found, words, strict=True)]
        if b"".join([self.pieces[i] for ids in found for i in ids]) != b" ".join([b"", *words]):
            found = [ids if b"".join([self.pieces[i] for i in ids]) == b" " + w else [self.unlike] for ids, w in zip(found, words, strict=True)]
        self._keep(keys, np.array([len(ids) for ids in found], np.int64), np.array([i for ids in found for i in ids], np.uint32))

    def _keep(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        places = len(self.ids) + np.cumsum(lengths) - lengths
        keys, places, lengths = (np.concatenate(x) for x in ((self.keys, keys), (self.places, places), (self.lengths, lengths)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.lengths = keys[order], places[order], lengths[order]
        self.ids = np.concatenate([self.ids, ids])


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Ends, as positions after their last A token, of the smallest groups that both tokenizers cut out.

    ``a_ends`` and ``b_ends`` are ascending byte offsets at which tokens end; ``first`` holds the positions of each text's
    first A token and the number of all.  Texts are halved at a shared cut near their middle, looked up by bisection
    among the B ends, and so are the halves; all parts of one depth take the same step.  A part without a cut is a group.
    """
    filled = first[:-1] < first[1:]
    low, high = first[:-1][filled], first[1:][filled]
    leaves = [high[high - low == 1]]
    while len(low):
        parts = high - low > 1
        low, high = low[parts], high[parts]
        # A cut at a place lies behind the token before it.
        cut = (low + high) >> 1
        offset = a_ends[cut - 1]
        missed = np.flatnonzero(b_ends[np.searchsorted(b_ends, offset)] != offset)
        middle, away = cut[missed], 1
        cut[missed] = -1
        while len(missed):
            for place in (middle - away, middle + away):
                inside = np.flatnonzero((place > low[missed]) & (place < high[missed]))
                offset = a_ends[place[inside] - 1]
                hit = inside[b_ends[np.searchsorted(b_ends, offset)] == offset]
                cut[missed[hit]] = place[hit]
            away += 1
            left = (cut[missed] < 0) & ((middle - away > low[missed]) | (middle + away < high[missed]))
            missed, middle = missed[left], middle[left]
        leaves.append(high[cut < 0])
        found = cut >= 0
        low, cut, high = low[found], cut[found], high[found]
        low, high = np.stack([low, cut], 1).ravel(), np.stack([cut, high], 1).ravel()
        leaves.append(high[high - low == 1])
    return np.sort(np.concatenate(leaves))


class Decimals:
    """Writes many numbers as text at once, each followed by one character."""

    def __init__(self, most: int):
        names = [str(i) for i in range(most + 1)]
        self.width = max(map(len, names)) + 1
        self.lengths = np.array([len(n) for n in names], np.int64)
        self.table = np.frombuffer("".join(n.ljust(self.width) for n in names).encode(), np.uint8).reshape(-1, self.width)

    def write(self, numbers: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text, and the offset behind each number's character; 0 in ``after`` writes no character."""
        lengths = self.lengths[numbers]
        cells = self.table[numbers]
        cells[np.arange(len(numbers)), lengths] = after
        lengths += after > 0
        return cells[np.arange(self.width) < lengths[:, None]], np.cumsum(lengths)


def after_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, each behind one added space; empty texts stay empty."""
    added = (offsets[:-1] < offsets[1:]).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(added)])
    out = np.full(len(data) + before[-1], SPACE, np.uint8)
    own = np.ones(len(out), bool)
    own[(offsets[:-1] + before[:-1])[added > 0]] = False
    out[own] = data
    return out, offsets + before


def without(values: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` and the texts' ``bounds`` in them after the texts marked in ``gone`` lose theirs."""
    counts = np.diff(bounds)
    return values[np.repeat(~gone, counts)], np.concatenate([[0], np.cumsum(np.where(gone, 0, counts))])


def ids_alone(encoder: TextEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts without end ids, and the n + 1 offsets of the texts' ids."""
    ids, bounds = encoder.encode(data, offsets, 0)
    inner = np.ones(len(ids), bool)
    inner[bounds[1:] - 1] = False
    return ids[inner].astype(np.int64), bounds - np.arange(len(bounds))


def aligned(a_encoder: TextEncoder, b_encoder: PieceEncoder, decimals: Decimals, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Columns n_a to pairs of :data:`ALIGNED_TYPE` for the texts in ``data``."""
    data, offsets = after_space(data, offsets)
    (a, a_first), (b, b_first) = ids_alone(a_encoder, data, offsets), ids_alone(b_encoder, data, offsets)
    texts = np.arange(len(offsets) - 1)
    unlike = np.zeros(len(texts), bool)
    unlike[np.repeat(texts, np.diff(b_first))[b == b_encoder.unlike]] = True
    (a, a_first), (b, b_first) = without(a, a_first, unlike), without(b, b_first, unlike)

    b_ends = np.cumsum(b_encoder.token_bytes[b])
    a_ends = np.cumsum(a_encoder.token_bytes[a])
    a_upto = shared_groups(a_ends, b_ends, a_first)
    b_upto = np.searchsorted(b_ends, a_ends[a_upto - 1]) + 1
    a_size, b_size = np.diff(a_upto, prepend=0), np.diff(b_upto, prepend=0)
    group_first = np.searchsorted(a_upto, a_first, "right")

    # Each group's A tokens stand before its B tokens.
    numbers, after = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    numbers[np.arange(len(a)) + np.repeat(b_upto - b_size, a_size)] = a
    numbers[np.arange(len(b)) + np.repeat(a_upto, b_size)] = b
    after[a_upto + b_upto - b_size - 1] = ord("|")
    after[a_upto + b_upto - 1] = ord(";")
    token_first = a_first + b_first
    after[token_first[1:][token_first[1:] > token_first[:-1]] - 1] = 0
    text, upto = decimals.write(numbers, after)
    text_first = np.concatenate([[0], upto])[token_first].astype(np.int32)

    partners = np.repeat(b_size, a_size)
    text_of = np.repeat(np.repeat(texts, np.diff(a_first)), partners)
    b_side = b[ragged(np.repeat(b_upto - b_size, a_size), partners)]
    size_a, size_b = len(a_encoder.token_bytes), len(b_encoder.token_bytes)
    found, times = np.unique((text_of * size_a + np.repeat(a, partners)) * size_b + b_side, return_counts=True)
    pairs = pa.StructArray.from_arrays([pa.array((found // size_b % size_a).astype(np.int32)), pa.array((found % size_b).astype(np.int32)),
                                        pa.array(times.astype(np.int32))], names=["a", "b", "times"])
    pair_first = np.searchsorted(found, np.append(texts, len(texts)) * (size_a * size_b)).astype(np.int32)
    links = np.concatenate([[0], np.cumsum(a_size * b_size)])
    return [pa.array(np.diff(a_first)), pa.array(np.diff(b_first)), pa.array(np.diff(group_first)), pa.array(np.diff(links[group_first])),
            pa.StringArray.from_buffers(len(texts), pa.py_buffer(text_first), pa.py_buffer(text)), pa.ListArray.from_arrays(pa.array(pair_first), pairs)]


def align_texts(docs: DataFrame, a_definition: str, b_model: bytes) -> DataFrame:
    """How the tokens of tokenizers A and B stand for the texts of ``docs`` (doc_id, text), one row for each row.

    ``a_definition`` is the JSON of a byte-level BPE tokenizer, ``b_model`` a sentencepiece model.  Both encode the text
    behind one space; the strings of special tokens count as text.  ``groups`` lists the smallest groups of A and B ids
    that stand for the same bytes, as in ``a1,a2|b1;a3|b2``.  A link is an A and a B token of one group; ``pairs`` holds
    the linked ids and how often each pair is linked.

    A null or empty text has no tokens, and neither has one whose B pieces do not give back its bytes.  Repeated rows are
    encoded each by themselves; other columns are not read.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_encoder, b_encoder = shared_encoder(a_definition, literal_specials=True), shared_pieces(b_model)
        decimals = Decimals(max(len(a_encoder.token_bytes), len(b_encoder.token_bytes)))
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in text_slices(offsets, 1 << 20):
                columns = aligned(a_encoder, b_encoder, decimals, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *columns], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED_TYPE)


_PIECES: dict[int, PieceEncoder] = {}


def shared_pieces(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker."""
    if hash(model) not in _PIECES:
        _PIECES[hash(model)] = PieceEncoder(model)
    return _PIECES[hash(model)]


def pair_counts(found: DataFrame) -> DataFrame:
    """For each pair of linked ids in ``found`` (pairs): ``n_docs``, the rows that hold it, and whether no other B id has more for its A id."""
    counts = found.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    # An A id has at most as many partners as B has ids.
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def alignment_report(docs: DataFrame, a_definition: str, b_model: bytes) -> DataFrame:
    """Sizes and a checksum of each text's alignment, and how its links fare in the whole corpus.

    ``count_sum`` adds up, over the links of the text, the numbers of rows that hold the linked pair; ``n_best`` counts
    the links whose pair is the most widespread of its A id.
    """
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    sizes = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    found = stored(align_texts(docs, a_definition, b_model).select(F.monotonically_increasing_id().alias("row"), *sizes, checksum, "pairs"), "alignments")
    counts = stored(pair_counts(found), "pair_counts")
    if counts.count() <= MOST_BROADCAST:
        counts = F.broadcast(counts)
    sums = (found.select("row", F.inline("pairs")).join(counts, ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.drop("pairs").join(sums, "row", "left").select(*sizes, zero("n_best"), zero("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Aligns the byte-level BPE tokens and the sentencepiece tokens of every document.

    ``tokenizers`` is the folder of the two vocabulary files, by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return alignment_report(corpus_table(spark, tables_dir, "documents"), tokenizer_json(os.path.join(folder, "byte_bpe_50k.json")), model)
