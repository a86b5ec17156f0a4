"""Encode texts with a SentencePiece BPE model under seeded merge dropout, and decode them.

Encoding merges neighbouring symbols, best merge first, from an agenda. With dropout a
candidate is skipped if a hash of seed, document, word position and place says so. Every
occurrence of a word is thus drawn anew, and all segmentations decode to the same text.

Workers remember each word's merges without dropout. Where the draws skip none of them,
its ids are known; the other words go through the agenda again, many side by side.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from treeshred.llm.common import add_from_text, documents

#: What the model writes for a space.
SPACE = "▁"
#: Stands for that sign where a text has it; no text holds a lone surrogate.
_SIGN = "\ud800"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Models rarely have pieces that span a line break, or a letter and the mark after it. Words may end there too then.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SPANS_PART = re.compile(f"\n|[{_LETTERS}][.,;:!?]")
_PART = re.compile(f"\n|{SPACE}*[{_LETTERS}]+(?=[.,;:!?\n])|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")

#: Words that a worker remembers, and the longest of them.
_REMEMBERED = 400_000
_LONGEST = 40
#: Words that are segmented side by side.
_AT_ONCE = 8000
#: Entries of their agendas are a merge's rank, then its first character in so many bits; or else this.
_BITS = _LONGEST.bit_length()
_NEVER = 2**31 - 1


class Vocabulary:
    """The pieces of a model file, by text and by id."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.byte_ids = [0] * 256
        self.content = [b""] * size
        scored = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.content[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} spans words")
                self.content[i] = piece.replace(SPACE, " ").encode()
                scored.append((-model.get_score(i), i, piece))
        self.ids = {piece: i for _, i, piece in scored}
        scored.sort()
        self.split = (_WORD if any(_SPANS_PART.search(piece) for piece in self.ids) else _PART).findall
        self.ranks = {piece: rank for rank, (_, _, piece) in enumerate(scored)}
        self.id_of_rank = np.array([i for _, i, _ in scored], np.int32)
        self.id_of_char = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.id_of_char[ord(piece)] = i
        # All pairs of pieces that merge, as left id * 2**32 + right id, and the rank of what they make.
        pairs = [
            (self.ids[piece[:cut]] << 32 | self.ids[piece[cut:]], rank)
            for piece, rank in self.ranks.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ids and piece[cut:] in self.ids
        ]
        # Each pair has the first free slot from its hash on; most slots stay free.
        pairs, ranks = np.array(pairs, np.int64).reshape(-1, 2).T
        self.slot_bits = max(len(pairs), 1).bit_length() + 2
        self.slots, self.slot_ranks = np.full(1 << self.slot_bits, -1), np.full(1 << self.slot_bits, _NEVER, np.int32)
        at, left = self._first_slots(pairs), np.arange(len(pairs))
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = pairs[left[free]]
            lost = self.slots[at] != pairs[left]
            self.slot_ranks[at[~lost]] = ranks[left[~lost]]
            at, left = at[lost] + 1 & len(self.slots) - 1, left[lost]

        singles = "".join(map(re.escape, (piece for piece in self.ids if len(piece) == 1)))
        self.is_short = re.compile(f"[{singles}]{{1,{_LONGEST}}}").fullmatch

    def _first_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.slot_bits)).astype(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each pair of ids makes, _NEVER if they don't merge."""
        pairs = left.astype(np.int64) << 32 | right
        at = self._first_slots(pairs)
        found = self.slots[at]
        missed = np.flatnonzero((found != pairs) & (found >= 0))
        while len(missed):
            at[missed] = at[missed] + 1 & len(self.slots) - 1
            found = self.slots[at[missed]]
            missed = missed[(found != pairs[missed]) & (found >= 0)]
        return self.slot_ranks[at]

    def raw(self, text: str) -> list[int]:
        """`text` byte by byte."""
        return [self.byte_ids[byte] for byte in text.replace(_SIGN, SPACE).encode("utf-8", "surrogatepass")]


def _place(start, middle, end):
    return start * 0x9E3779B1 + middle * 0x85EBCA77 + end * 0xC2B2AE3D & 0xFFFFFFFF


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes of 32-bit integers."""
    x = (x ^ x >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    x = (x ^ x >> np.uint32(12)) * np.uint32(0x297A2D39)
    return x ^ x >> np.uint32(15)


def _draw(key: int, place: int) -> int:
    """The 32-bit hash that decides about one candidate merge of the word with this key."""
    return int(_mixed(np.array([key + place & 0xFFFFFFFF], np.uint32))[0])


def segment(word: str, vocabulary: Vocabulary, skipped: Callable[[int], bool]) -> list[int]:
    """The ids of one word without the merges whose place is `skipped`."""
    ranks, size = vocabulary.ranks, len(word)
    end_of = list(range(1, size + 1))  # of the symbol that starts here; 0 inside a symbol
    start_of = list(range(-1, size))  # of the symbol that ends here
    agenda = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(agenda)
    while agenda:
        _, start, middle, end = heappop(agenda)
        if end_of[start] != middle or end_of[middle] != end or skipped(_place(start, middle, end)):
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        if end < size and (rank := ranks.get(word[start : end_of[end]])) is not None:
            heappush(agenda, (rank, start, end, end_of[end]))
        if start and (rank := ranks.get(word[start_of[start] : end])) is not None:
            heappush(agenda, (rank, start_of[start], start, end))
    ids, at = [], 0
    while at < size:
        piece = word[at : end_of[at]]
        ids += [vocabulary.ids[piece]] if piece in vocabulary.ids else vocabulary.raw(piece)
        at = end_of[at]
    return ids


def segment_short(
    chars: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary, keys: np.ndarray | None = None, below: int = 0
) -> tuple[np.ndarray, ...]:
    """segment() for many words whose characters are all pieces, side by side.

    `chars` has the ids of all characters, word after word. With `keys`, a merge is skipped
    if its draw is less than `below`. Returns the ids of all words one after the other, how
    many each has, then the places of the merges made and how many each word has of those.
    """
    count, width = len(sizes), int(sizes.max()) + 1
    # What is known of the symbol that starts at a character of a word stands at character * count + word.
    starts = np.arange(width)[:, None] < sizes
    symbols = np.full((width, count), -1, np.int32)
    symbols.T[starts.T] = chars
    places, agenda = np.zeros((width, count), np.uint32), np.full((width, count), _NEVER, np.int32)
    symbol, place_of, starts_at, merge_at = symbols.reshape(-1), places.reshape(-1), starts.reshape(-1), agenda.reshape(-1)
    end_of = np.repeat(np.arange(1, width + 1, dtype=np.int32), count)
    before = end_of - 2  # first character of the symbol on the left

    def offer(start: np.ndarray, middle: np.ndarray, word: np.ndarray) -> None:
        left, right = start * count + word, middle * count + word
        merge = vocabulary.ranks_of(symbol[left], symbol[right])
        merge = np.where(merge < _NEVER, merge << _BITS | start, _NEVER)
        if keys is not None:
            merge[_mixed(keys[word] + _place(*(x.astype(np.uint32) for x in (start, middle, end_of[right])))) < below] = _NEVER
        merge_at[left] = merge

    every = np.arange((width - 1) * count, dtype=np.int32)
    offer(every // count, every // count + 1, every % count)
    while True:
        best = agenda.min(axis=0)  # the lowest rank, then the first character
        word = np.flatnonzero(best < _NEVER).astype(np.int32)
        if not len(word):
            break
        best = best[word]
        start = best & (1 << _BITS) - 1
        left = start * count + word
        middle = end_of[left]
        right = middle * count + word
        end = end_of[right]
        symbol[left] = vocabulary.id_of_rank[best >> _BITS]
        place_of[right] = _place(*(x.astype(np.uint32) for x in (start, middle, end)))
        starts_at[right], merge_at[right] = False, _NEVER
        end_of[left], before[end * count + word] = end, start
        earlier = before[left]
        own = earlier >= 0
        offer(*(np.concatenate(x) for x in ((start, earlier[own]), (end, start[own]), (word, word[own]))))
    merged = (np.arange(width)[:, None] < sizes) & ~starts
    return symbols.T[starts.T], starts.sum(axis=0), places.T[merged.T], merged.sum(axis=0)


class _Rows:
    """Rows of numbers of different lengths, in one array that grows."""

    def __init__(self, kind: type):
        self.values, self.bounds, self.size = np.empty(1024, kind), np.zeros(1024, np.int64), 0

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Add rows of these sizes, whose numbers follow each other in `values`."""
        start, size = self.bounds[self.size], self.size + len(sizes)
        if start + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.empty(max(len(values), len(self.values)), self.values.dtype)])
        if size >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros(max(len(sizes), len(self.bounds)), np.int64)])
        self.values[start : start + len(values)] = values
        self.bounds[self.size + 1 : size + 1] = start + np.cumsum(sizes)
        self.size = size

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.bounds[rows + 1] - self.bounds[rows]

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of `rows`, one after the other, and how many each has."""
        starts, sizes = self.bounds[rows], self.sizes(rows)
        before = np.cumsum(sizes) - sizes
        return self.values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())], sizes


def _side_by_side(chars: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """Cut words, given as their characters and sizes, into groups of _AT_ONCE; also says which words are in each."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for start in range(0, len(sizes), _AT_ONCE):
        end = min(start + _AT_ONCE, len(sizes))
        yield chars[bounds[start] : bounds[end]], sizes[start:end], slice(start, end)


class Codec:
    """Encodes and decodes texts with one model, seed and dropout."""

    def __init__(self, model_file: str, seed: int, dropout: float):
        self.vocabulary, self.seed, self.below = Vocabulary(model_file), seed, int(dropout * 2**32)
        #: Of each remembered word: its number, then in the row of that number its characters, ids and merges without dropout.
        self.words: dict[str, int] = {}
        self.chars, self.ids, self.merges = _Rows(np.int32), _Rows(np.int32), _Rows(np.uint32)

    def _learn(self, words: set[str]) -> None:
        """Segment new words without dropout, but for long ones and those with characters that are no pieces."""
        short = sorted(filter(self.vocabulary.is_short, words), key=len)
        sizes = np.fromiter(map(len, short), np.int64, len(short))
        chars = self.vocabulary.id_of_char[np.frombuffer("".join(short).encode("utf-32-le"), "<u4")]
        self.words.update(zip(short, itertools.count(self.ids.size)))
        self.chars.extend(chars, sizes)
        for own, own_sizes, _ in _side_by_side(chars, sizes):
            ids, counts, merges, merge_counts = segment_short(own, own_sizes, self.vocabulary)
            self.ids.extend(ids, counts)
            self.merges.extend(merges, merge_counts)

    def _draw_anew(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Segment remembered words with the draws of their keys; returns the rows of `ids` that hold the results."""
        order = np.argsort(self.chars.sizes(numbers), kind="stable")
        first, rows = self.ids.size, np.empty(len(numbers), np.int64)
        rows[order] = np.arange(first, first + len(numbers))
        for own, own_sizes, at in _side_by_side(*self.chars.take(numbers[order])):
            self.ids.extend(*segment_short(own, own_sizes, self.vocabulary, keys[order[at]], self.below)[:2])
        return rows

    def encode(self, texts: Sequence[str], names: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text. Draws depend on the text's name and the place in it alone."""
        remembered = len(self.words)
        words: list[str] = []
        sizes = []
        for text in texts:
            # A space sign of the text itself becomes _SIGN, or it would come back as a space.
            own = self.vocabulary.split((" " + text).replace(SPACE, _SIGN).replace(" ", SPACE)) if text else []
            words += own
            sizes.append(len(own))
        ends = np.cumsum(sizes, dtype=np.int64)
        text_keys = np.array([zlib.crc32(name.encode(), self.seed & 0xFFFFFFFF) for name in names], np.uint32)
        places = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
        keys = _mixed(np.repeat(text_keys, sizes) + _mixed((places.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)))
        numbers = np.fromiter(map(self.words.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            unknown = [words[i] for i in missing.tolist()]
            self._learn(set(unknown))
            numbers[missing] = np.fromiter(map(self.words.get, unknown, itertools.repeat(-1)), np.int64, len(unknown))
        other = missing[numbers[missing] < 0]
        if self.below:
            # Draws matter only to words of which they skip a merge.
            drawn = np.flatnonzero(numbers >= 0)
            merges, counts = self.merges.take(numbers[drawn])
            changed = np.zeros(len(drawn), bool)
            changed[np.repeat(np.arange(len(drawn)), counts)[_mixed(np.repeat(keys[drawn], counts) + merges) < self.below]] = True
            drawn = drawn[changed]
            numbers[drawn] = self._draw_anew(numbers[drawn], keys[drawn])
        if len(other):
            found = []
            for word, key in zip(map(words.__getitem__, other.tolist()), keys[other].tolist(), strict=True):
                found.append(segment(word, self.vocabulary, lambda place, key=key: bool(self.below) and _draw(key, place) < self.below))
            numbers[other] = np.arange(self.ids.size, self.ids.size + len(other))
            self.ids.extend(np.array(list(itertools.chain.from_iterable(found)), np.int32), np.array(list(map(len, found))))
        ids, counts = self.ids.take(numbers)
        if len(self.words) > _REMEMBERED:  # Those seen first are the most frequent; keep them.
            for _ in range(len(self.words) - max(remembered, _REMEMBERED // 2)):
                self.words.popitem()
        self.chars.size = self.ids.size = self.merges.size = len(self.words)
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])]
        return [ids[start:end] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        content = b"".join(map(self.vocabulary.content.__getitem__, ids.tolist()))
        return content.decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=2)
def codec(model_file: str, seed: int = 0, dropout: float = 0.1) -> Codec:
    return Codec(model_file, seed, dropout)


def encode(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1, copy: str | None = None) -> DataFrame:
    """`docs` plus piece_ids, the ids of `text`; null for a null text, none for an empty one.

    Draws depend on the seed, doc_id and the column `copy`, so that any partitioning gives
    the same ids; rows that repeat both are drawn alike. A dropout of 0 gives the model's
    own segmentation. A new column whose name `docs` already uses gets an underscore at
    its end.
    """

    def encoded(texts: list[str | None], *names: list) -> list[list]:
        own = codec(model_file, seed, dropout)
        found = own.encode([text or "" for text in texts], [":".join(map(str, name)) for name in zip(*names, strict=True)])
        return [[None if text is None else ids for text, ids in zip(texts, found, strict=True)]]

    return add_from_text(docs, {"piece_ids": "array<int>"}, encoded, "text", "doc_id", *([copy] if copy else []))


def decode(tokens: DataFrame, model_file: str, column: str = "piece_ids") -> DataFrame:
    """`tokens` plus decoded, the text that the ids in `column` stand for."""

    def decoded(rows: list[list[int] | None]) -> list[list]:
        own = codec(model_file)
        return [[None if ids is None else own.decode(np.array(ids, "<i4")) for ids in rows]]

    return add_from_text(tokens, {"decoded": "string"}, decoded, column)


def encode_and_verify(
    docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1, copy: str | None = None
) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, lossless): ids of every text, and whether they decode to it.

    See encode() for the draws. Further columns of `docs` are left out.
    """

    def verified(texts: list[str | None], *names: list) -> list[list]:
        own = codec(model_file, seed, dropout)
        found = own.encode([text or "" for text in texts], [":".join(map(str, name)) for name in zip(*names, strict=True)])
        ids = [None if text is None else ids for text, ids in zip(texts, found, strict=True)]
        return [list(map(len, found)), ids, [own.decode(ids) == (text or "") for text, ids in zip(texts, found, strict=True)]]

    keys = ["doc_id", *([copy] if copy else [])]
    added = {"n_pieces": "long", "piece_ids": "array<int>", "lossless": "boolean"}
    return add_from_text(docs.select("text", *keys), added, verified, "text", *keys).select("doc_id", *added)


def piece_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its pieces under merge dropout, and whether they decode to its text."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_verify(documents(spark, tables_dir, "doc_id", "text"), model_file)
