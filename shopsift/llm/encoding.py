"""Token ids of whole texts, encoding each distinct piece of text once.

A byte-level BPE tokenizer splits text before white space that follows a
visible character and before punctuation that follows a letter, and never
looks across such a split.  Corpora repeat their words, so the pieces between
splits are looked up by hash and only new ones go to the tokenizer.  The ids
equal those of encoding each text by itself.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from shopsift.llm.bytetext import SPACES, ragged, span_hashes

PIECES_AT_ONCE = 1 << 20
BLOCK_BYTES = 1 << 16

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: visible ones for themselves, others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def tokenizer_json(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's content; without a path, file ``name`` in folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes batches of texts with a byte-level BPE tokenizer.

    ``literal_specials`` treats the strings of special tokens in a text as
    ordinary text, so that their ids mark only what the writer puts there.
    """

    def __init__(self, definition: str, literal_specials: bool = False, most_pieces: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("a byte-level BPE tokenizer without normaliser and added prefix space is needed")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = literal_specials
        self.most_pieces = most_pieces
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        self.specials = [] if literal_specials else [t.encode() for t in special]
        self.characters = byte_characters()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token.encode()) if token in special else len(token)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the n + 1 offsets of the texts' ids."""
        starts, plain, settled = self._pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        out, counts = [], np.ones(len(offsets) - 1, np.int64)
        owner = np.searchsorted(starts, offsets)
        for i in range(0, len(starts), PIECES_AT_ONCE):
            j = slice(i, i + PIECES_AT_ONCE)
            at, length = self._look_up(data, starts[j], ends[j], plain[j], settled[j])
            out.append(self.ids[ragged(at, length)])
            sums = np.concatenate([[0], np.cumsum(length)])
            counts += np.diff(sums[np.clip(owner - i, 0, len(length))])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = np.full(bounds[-1], end_id, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[bounds[1:] - 1] = False
        if out:
            ids[inner] = np.concatenate(out)
        return ids, bounds

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the pieces; whether each is one word, maybe after a space; whether it may stand among others and keep its ids."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, bool)
        # Of the two-byte characters, those from U+00C0 on hold no white space, and up to U+00FF all but two are letters.
        letter = ASCII_LETTER[data]
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
        letter[latin] = letter[latin + 1] = True
        visible = (data > 0x20) & (data < 0x7F)
        visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        space = SPACES[data]
        opens = np.zeros(len(data), bool)
        opens[1:] = (space[1:] & visible[:-1]) | (PUNCTUATION[data[1:]] & letter[:-1])
        for special in self.specials:
            raw = data.tobytes()
            at = raw.find(special)
            while at >= 0:
                opens[at + 1:at + len(special)] = False
                at = raw.find(special, at + len(special))
        opens[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))
        letters = np.concatenate([[0], np.cumsum(letter, dtype=np.int32)])
        others = ends - starts - (letters[ends] - letters[starts])
        plain = (others == 0) | ((others == 1) & (data[starts] == 0x20) & (ends - starts > 1))
        return starts, plain, space[starts] & visible[ends - 1]

    def _look_up(self, data, starts, ends, plain, settled) -> tuple[np.ndarray, np.ndarray]:
        codes, keys = pd.factorize(span_hashes(data, starts, ends))
        known = self._find(keys)
        if (known < 0).any():
            if len(self.keys) > self.most_pieces:
                self.forget()
                known[:] = -1
            one = np.empty(len(keys), np.int64)
            one[codes[::-1]] = np.arange(len(codes))[::-1]
            new = np.flatnonzero(known < 0)
            one = one[new]
            self._learn(data, keys[new], starts[one], ends[one], plain[one], settled[one])
            known = self._find(keys)
        return self.places[known][codes], self.lengths[known][codes]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _learn(self, data, keys, starts, ends, plain, settled) -> None:
        words, joined, alone = np.flatnonzero(plain), np.flatnonzero(settled & ~plain), np.flatnonzero(~settled & ~plain)
        found_ids, lengths = [], np.zeros(len(keys), np.int64)
        order = [words]
        if len(words):
            # A single word needs no further splitting, so it goes straight to the tokenizer's model.
            sizes = (ends - starts)[words]
            text = data[ragged(starts[words], sizes)].tobytes().decode("latin-1").translate(self.characters)
            tokenize, ids, upto = self.tokenizer.model.tokenize, [], np.cumsum(sizes).tolist()
            low = 0
            counts = []
            for high in upto:
                tokens = tokenize(text[low:high])
                ids += [t.id for t in tokens]
                counts.append(len(tokens))
                low = high
            found_ids.append(np.asarray(ids, np.uint32))
            lengths[words] = counts
        sizes = (ends - starts)[joined]
        block = np.cumsum(sizes) // BLOCK_BYTES
        cuts = np.flatnonzero(np.diff(block)) + 1
        groups = [g for g in np.split(joined, cuts) if len(g)]
        texts = [data[ragged(starts[g], (ends - starts)[g])].tobytes().decode() for g in groups]
        for g, e in zip(groups, self._batch(texts), strict=True):
            ids = np.asarray(e.ids, np.uint32)
            upto = np.cumsum(self.token_bytes[ids])
            bounds = np.cumsum((ends - starts)[g])
            last = np.searchsorted(upto, bounds)
            if not np.array_equal(upto[last], bounds):
                raise ValueError("the tokenizer joined pieces that it should keep apart")
            found_ids.append(ids)
            lengths[g] = np.diff(last + 1, prepend=0)
            order.append(g)
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts[alone], ends[alone], strict=True)]
        for g, e in zip(alone, self._batch(texts), strict=True):
            found_ids.append(np.asarray(e.ids, np.uint32))
            lengths[g] = len(e.ids)
        order = np.concatenate([*order, alone]).astype(np.int64)
        places = np.empty(len(keys), np.int64)
        places[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        keys, places, lengths = (np.concatenate(x) for x in ((self.keys, keys), (self.places, places), (self.lengths, lengths)))
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.places, self.lengths = keys[by_key], places[by_key], lengths[by_key]
        self.ids = np.concatenate([self.ids, *found_ids])

    def _batch(self, texts: list[str]):
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []


_ENCODERS: dict[tuple[int, bool], TextEncoder] = {}


def shared_encoder(definition: str, literal_specials: bool = False) -> TextEncoder:
    """One encoder for each Python worker, so that tasks share the pieces it has seen."""
    key = (hash(definition), literal_specials)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition, literal_specials)
    return _ENCODERS[key]
