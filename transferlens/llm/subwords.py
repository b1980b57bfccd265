"""Subword ids of whole text columns with a published byte-level BPE tokenizer.

Text is cut only where the tokenizer's own pre-tokenisation always cuts too:
before a space that a visible character follows, where an ASCII letter is
followed by another kind of ASCII character, and around a lone line feed.  Each
different piece is encoded once per task and the ids are put together by
array indexing, which gives the same ids as encoding whole texts.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from transferlens.llm.text_arrays import Texts, Words, spans, word_array

# How byte-level tokenizers with their own pattern cut text before merging: contractions, letters, digits, other characters, spaces.
PRE_TOKENS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 120_000  # pieces known before rare ones are forgotten between slices of text; only the speed depends on it


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's definition as text, to be sent to tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes.  Byte-level vocabularies write visible bytes as themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}


def begins_word(definition: str, size: int) -> np.ndarray:
    """For each id below ``size``: does its text begin with a space, which byte-level vocabularies write as U+0120?"""
    found = np.zeros(size, bool)
    found[[i for token, i in json.loads(definition)["model"]["vocab"].items() if token.startswith("\u0120")]] = True
    return found


class SubwordEncoder:
    """Encodes slices of text, remembering pieces it has seen."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = byte_ranks({t: i for t, i in self.tokenizer.get_vocab().items() if t not in special})
        # Merges runs of letters directly, and visible ASCII text faster if the tokenizer cuts it in the usual way.
        self.merges = tiktoken.Encoding("merges", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        form = json.loads(definition)
        cuts = form["pre_tokenizer"] or {}
        usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.usual = form["normalizer"] is None and all(cuts.get(name) == value for name, value in usual.items())
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory of its own
        self.known: dict[bytes, int] = {}  # piece -> its place in the arrays, in their order
        self.ids = np.zeros(0, np.uint16)
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.slices = np.zeros(0, np.int64)  # how many slices had the piece, halved at each forgetting

    def forget_rare(self) -> None:
        """Keep the half of the pieces that most slices had."""
        kept = np.sort(np.argsort(-self.slices, kind="stable")[: REMEMBERED // 2])
        pieces = list(self.known)
        self.known = {pieces[i]: place for place, i in enumerate(kept.tolist())}
        self.length = self.length[kept]
        self.ids = self.ids[spans(self.begin[kept], self.length)]
        self.begin = np.cumsum(self.length) - self.length
        self.slices = self.slices[kept] // 2

    def learn(self, pieces: list[bytes]) -> None:
        letters, usual = self.merges._encode_single_piece, self.merges.encode_ordinary

        def merge(piece: bytes, text: str) -> list[int] | None:
            if text.removeprefix(" ").isalpha():
                return letters(piece)
            return usual(text) if self.usual and text.isascii() and text.isprintable() else None

        texts = [p.decode(errors="replace") for p in pieces]
        encoded = list(map(merge, pieces, texts))
        rest = [i for i, x in enumerate(encoded) if x is None]
        for i, x in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False), strict=True):
            encoded[i] = x.ids
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int64, int(length.sum()))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.slices = np.concatenate([self.slices, np.zeros(len(pieces), np.int64)])
        self.ids = np.concatenate([self.ids, flat.astype(np.uint16 if self.tokenizer.get_vocab_size() <= 65536 else np.uint32)])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of the slice, one after the other, and where each document's begin."""
        data, starts = texts.data, texts.starts
        following = np.zeros(len(data), np.uint8)
        following[:-1] = data[1:]
        inner = starts[1:] - 1
        following[inner[inner >= 0]] = 0
        # 0xC2, 0xE1, 0xE2 and 0xE3 can begin a white-space character; no cut is needed there.
        visible = (following > 32) & (following != 127) & (following != 0xC2) & ((following < 0xE1) | (following > 0xE3))
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        plain = (data > 32) & (data < 127)
        cut = (data == 32) & visible
        lone_feed = (data == 10) & visible
        lone_feed[:1] = False
        lone_feed[1:] &= plain[:-1]
        cut |= lone_feed
        cut[1:] |= lone_feed[:-1] | (letter[:-1] & ~letter[1:] & plain[1:])
        cut[starts[:-1][np.diff(starts) > 0]] = True
        cuts = np.flatnonzero(cut)
        ends = np.append(cuts[1:], len(data))
        ids, length = self.look_up(word_array(texts, Words(cuts, ends, np.zeros(0))))
        total = np.concatenate([[0], np.cumsum(length)])
        return ids, total[np.searchsorted(cuts, starts)]

    def look_up(self, pieces: pa.Array, prefix: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, each after ``prefix``, one after the other, and how many each has."""
        pieces = pieces if isinstance(pieces, pa.DictionaryArray) else pieces.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.forget_rare()
        known = self.known
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if prefix:
            distinct = [prefix + p for p in distinct]
        if fresh := [p for p in distinct if p not in known]:
            self.learn(fresh)
        places = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        self.slices[places] += 1
        at = places[pieces.indices.to_numpy()]
        length = self.length[at]
        return self.ids[spans(self.begin[at], length)], length


def encode_slice(definition: str) -> SubwordEncoder:
    """The encoder of this task's process for a tokenizer definition."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = SubwordEncoder(definition)
    return _ENCODERS[definition]


_ENCODERS: dict[str, SubwordEncoder] = {}
