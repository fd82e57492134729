"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut into characters, and neighbouring symbols are merged as long as
the two together are a piece of the vocabulary: the pair with the highest
score first, of equal ones the leftmost. An agenda holds the pairs in that
order; a merge adds the pairs that the new symbol makes with its neighbours.
No piece has a space after another character, so words are encoded on their
own, each once while a worker remembers it. Short words that are new to a
worker go through their agendas in step: each round merges the best pair of
every word, on numpy arrays. A worker keeps the ids of its words in one array,
from which those of a batch of texts are taken at once; so are their decoded texts.

The vocabulary, the normalisation of texts and the reference results come from
the ``sentencepiece`` library, which a worker also runs over each batch.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import free_name
from stockpulse.llm.text import chunks

#: A space within pieces, and what an unknown id decodes to.
SPACE, UNKNOWN = "▁", " ⁇ "
#: Words that a worker remembers, and the longest of them in characters.
MEMORY, LONGEST = 1_000_000, 64

#: Room for the number of a pair's second symbol.
PAIR = 1 << 22

ENCODED = "struct<ids: array<int>, decoded: string, agrees: boolean>"


class PieceCodec:
    """Encoder and decoder for the BPE model in ``model`` (the bytes of its file)."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.library = sp = SentencePieceProcessor(model_proto=model)
        self.pieces = [sp.id_to_piece(i) for i in range(len(sp))]
        special = {i for i in range(len(sp)) if sp.is_control(i) or sp.is_unknown(i)}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if sp.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special and i not in self.byte_of}
        self.rank = {p: -sp.get_score(i) for p, i in self.ids.items()}
        self.silent = {i for i in special if sp.is_control(i)}
        self.surface = [UNKNOWN if sp.is_unknown(i) else "" if i in self.silent else p.replace(SPACE, " ")
                        for i, p in enumerate(self.pieces)]
        self.raw = [bytes([self.byte_of[i]]) if i in self.byte_of else p.encode() for i, p in enumerate(self.surface)]
        #: Pieces that lose their first space at the beginning of a text.
        self.spaced = {i for p, i in self.ids.items() if p[0] == SPACE}
        self.joined = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.word = re.compile(".+" if self.joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        #: Remembered words by number; the ids of word n are ``found[ends[n]:ends[n + 1]]``.
        self.known: dict[str, int] = {}
        self.found, self.ends = array("i"), array("q", [0])
        # What ids decode to, and then the same without a first space.
        self.written = pa.array(self.raw + [p[1:] if i in self.spaced else p for i, p in enumerate(self.raw)], pa.binary())
        self.is_spaced, self.is_special = (np.isin(np.arange(len(self.pieces)), list(some)) for some in (
            self.spaced, self.silent | self.byte_of.keys()))
        self._pair_table()

    def _pair_table(self) -> None:
        """Numbers for symbols, and the pairs of them that make a piece.

        A symbol's number is its id, or for other characters the code point plus
        the size of the vocabulary.
        """
        size = len(self.pieces)
        self.of_char = np.arange(size, size + 0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        number = lambda part: self.of_char[ord(part)] if len(part) == 1 else self.ids.get(part, -1)
        pairs = np.array([(a * PAIR + b, self.rank[piece], i) for piece, i in self.ids.items() for cut in range(1, len(piece))
                          if (a := number(piece[:cut])) >= 0 and (b := number(piece[cut:])) >= 0] or np.zeros((0, 3)))
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pairs, self.pair_id = np.append(pairs[:, 0].astype(np.int64), -1), pairs[:, 2].astype(np.int64)
        self.pair_rank = np.append(pairs[:, 1], np.inf)

    def _find_pairs(self, symbols: np.ndarray, of: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the table of the pairs that begin ``at``; -1 for none."""
        keys = symbols[at] * PAIR + symbols[at + 1]
        found = np.searchsorted(self.pairs[:-1], keys)
        return np.where((self.pairs[found] == keys) & (of[at] == of[at + 1]), found, -1)

    def merge_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many short words: all their ids, and how many each has."""
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        of = np.repeat(np.arange(len(words)), list(map(len, words)))
        pair = np.append(self._find_pairs(symbols, of, np.arange(len(of) - 1)), -1)
        done = []
        while len(of):
            rank, first = self.pair_rank[pair], np.flatnonzero(np.diff(of, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(of)))
            live = best < np.inf
            done.append((of[~live], symbols[~live]))
            at = np.flatnonzero(live & (rank == best))
            at = at[np.diff(of[at], prepend=-1) > 0]
            symbols[at] = self.pair_id[pair[at]]
            pair[at] = -1
            live[at + 1] = False
            at = np.cumsum(live)[at] - 1
            symbols, of, pair = symbols[live], of[live], pair[live]
            near = np.concatenate((at, at - 1))
            near = near[(near >= 0) & (near < len(of) - 1)]
            pair[near] = self._find_pairs(symbols, of, near)
        of, symbols = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(of, kind="stable")
        of, symbols = of[order], symbols[order]
        strange = np.unique(of[symbols >= len(self.pieces)])
        if len(strange):
            runs = zip(np.searchsorted(of, strange), np.searchsorted(of, strange, "right"))
            spelt = [self._ids_of(symbols[a:b].tolist()) for a, b in runs]
            plain = ~np.isin(of, strange)
            of = np.concatenate((of[plain], np.repeat(strange, list(map(len, spelt)))))
            order = np.argsort(of, kind="stable")
            of, symbols = of[order], np.concatenate((symbols[plain], list(chain.from_iterable(spelt))))[order]
        return symbols, np.bincount(of, minlength=len(words))

    def _ids_of(self, symbols: list[int]) -> list[int]:
        """Ids of numbered symbols; characters without one become bytes, or one unknown a run."""
        ids, size = [], len(self.pieces)
        for symbol in symbols:
            if symbol < size:
                ids.append(symbol)
            elif self.bytes:
                ids.extend(map(self.bytes.__getitem__, chr(symbol - size).encode()))
            elif ids[-1:] != [self.library.unk_id()]:
                ids.append(self.library.unk_id())
        return ids

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by merging its characters."""
        symbols, n = list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rank = self.rank
        agenda = [(rank[pair], i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in rank]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i] if symbols[i] else n
            # Either symbol may have been merged with another since.
            if j >= n or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (longer := pair + symbols[k]) in rank:
                    heappush(agenda, (rank[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := symbols[h] + pair) in rank:
                heappush(agenda, (rank[longer], h, longer))
        return self._ids_of([self.ids[s] if s in self.ids else int(self.of_char[ord(s)]) for s in symbols if s])

    def _words(self, text: str) -> list[str]:
        """Words of a normalised text, without the one space before a word; any other gets a space more."""
        if not self.joined and text[:1] == SPACE != text[-1] and SPACE * 2 not in text:
            return text[1:].split(SPACE)
        return [w[1:] if w[0] == SPACE != w[1:2] != "" else SPACE + w for w in self.word.findall(text)]

    def _learn(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.found.frombytes(ids.astype(np.int32).tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(counts, dtype=np.int64)).tobytes())

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the places where each text begins, with the end."""
        if len(self.known) > MEMORY:
            self.known.clear()
            self.found, self.ends = array("i"), array("q", [0])
        said = [self._words(self.library.normalize(text)) for text in texts]
        words = list(chain.from_iterable(said))
        number = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(number < 0)
        missed = [words[i] for i in unknown.tolist()]
        new = dict.fromkeys(missed)
        short, long = [w for w in new if len(w) <= LONGEST], [w for w in new if len(w) > LONGEST]
        whole = lambda word: word[1:] if word[0] == SPACE else SPACE + word
        if short:
            self._learn(short, *self.merge_together(list(map(whole, short))))
        kept, size = len(self.known), len(self.found)
        if long:
            merged = [self.merge(whole(word)) for word in long]
            self._learn(long, np.array(list(chain.from_iterable(merged))), np.array(list(map(len, merged))))
        number[unknown] = np.fromiter(map(self.known.__getitem__, missed), np.int64, len(missed))
        first, count = (np.frombuffer(self.ends, np.int64)[number + i] for i in (0, 1))
        count -= first
        until = np.append(0, np.cumsum(count))
        ids = np.frombuffer(self.found, np.int32)[np.repeat(first - until[:-1], count) + np.arange(until[-1])] if words else \
            np.zeros(0, np.int32)
        # Long words are not remembered.
        for word in long:
            del self.known[word]
        del self.found[size:], self.ends[kept + 1:]
        return ids, until[np.append(0, np.cumsum(list(map(len, said)), dtype=np.int64))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        ids, begin = self.encode_all(texts)
        return [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]

    def decode_all(self, ids: np.ndarray, begin: np.ndarray) -> pa.Array:
        """``decode`` for many texts, given as ``encode_all`` returns them."""
        first = begin[:-1][np.diff(begin) > 0]
        first = first[self.is_spaced[ids[first]]]
        surfaces = ids.copy()
        surfaces[first] += len(self.pieces)
        joined = self.written.take(pa.array(surfaces))
        _, offsets, text = joined.buffers()
        texts = pa.StringArray.from_buffers(len(begin) - 1, pa.py_buffer(np.frombuffer(offsets, np.int32)[begin]), text)
        special = np.diff(np.append(0, np.cumsum(self.is_special[ids]))[begin]) > 0
        if not special.any() or self.silent.isdisjoint(ids[begin[:-1][special]].tolist()) and _is_valid(texts):
            return texts
        one_by_one = [self.decode(ids[begin[i]:begin[i + 1]].tolist()) for i in np.flatnonzero(special)]
        return pc.replace_with_mask(texts, pa.array(special), pa.array(one_by_one, pa.string()))

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; each byte that is no UTF-8 becomes a replacement character."""
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.surface.__getitem__, ids))
        else:
            # Bytes join up to characters; one that is no UTF-8 is decoded to a lone surrogate.
            text = b"".join(self.raw[i] for i in ids).decode(errors="surrogateescape")
            text = re.sub("[\ud800-\udfff]", "\ufffd", text)
        first = next((i for i in ids if i not in self.silent), None)
        return text[1:] if first in self.spaced else text


def _is_valid(texts: pa.StringArray) -> bool:
    """Whether each text is valid UTF-8."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


_CODECS: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model, with the words that it remembers."""
    key = hash(model)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", name: str = "encoded") -> DataFrame:
    """Add ``name``: the ``ids`` of each whole text, the text ``decoded`` from them, and ``agrees``.

    ``agrees`` tells whether the library gives the same ids and the same decoded
    text. No begin or end ids are added. A null text counts as empty; an empty
    text has no ids. ``model_file`` is read on the driver and sent to the tasks.
    A column called ``name`` is replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    docs, texts = docs.drop(name), free_name(docs, "said")
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in chunks(batches, texts):
            given = batch.column(texts).to_pylist()
            ids, begin = codec.encode_all(given)
            encoded, decoded = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids)), codec.decode_all(ids, begin)
            expected = codec.library.encode(given, num_threads=1)
            again = pa.array(codec.library.decode(expected, num_threads=1), pa.string())
            same = [one == ids[a:b].tolist() for one, a, b in zip(expected, begin, begin[1:])]
            agrees = pc.and_(pa.array(same, pa.bool_()), pc.equal(decoded, again))
            result = pa.StructArray.from_arrays([encoded, decoded, agrees], ["ids", "decoded", "agrees"])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), result], [*kept, name])

    schema = docs.withColumn(name, F.lit(None).cast(ENCODED)).schema
    return docs.withColumn(texts, F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).mapInArrow(run, schema)
