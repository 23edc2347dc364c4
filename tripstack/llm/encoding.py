"""Token ids of whole texts, from a `tokenizers` file, for use inside Arrow functions.

A byte-level tokenizer first splits a text into words, runs of digits, runs of signs
and white space, and never joins them again.  So a text can be cut at many of these
bounds and each part encoded by itself.  Parts repeat: those of a batch are counted
as a dictionary, only unknown ones go to the tokenizer, and numpy gathers the ids.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tripstack.llm.arrays import text_buffer

#: Bytes of text that are cut into parts at once; a longer text is handled in sections.
SECTION = 4 << 20
#: Encoded parts kept in a worker; beyond it only those that were just met again stay.
KEPT_PARTS = 300_000

#: Kinds of bytes; two neighbours of different kinds among the first three never share a token.
LETTER, DIGIT, SIGN, APOSTROPHE, VISIBLE, SPACE, LINE_END, UNSURE = range(8)


def _kinds_by_first_byte() -> np.ndarray:
    """What a character is, as far as its first byte tells."""
    kinds = np.full(256, UNSURE, np.uint8)
    kinds[0x21:0x7F] = SIGN
    for low, high in ("09", "AZ", "az"):
        kinds[ord(low) : ord(high) + 1] = DIGIT if low == "0" else LETTER
    kinds[ord("'")], kinds[ord(" ")], kinds[ord("\n")] = APOSTROPHE, SPACE, LINE_END
    kinds[0xC3:0xF5] = VISIBLE
    kinds[[0xC4, 0xC5, 0xD0, 0xD1]] = LETTER  # further Latin letters, and Cyrillic ones
    kinds[[0xE1, 0xE2, 0xE3]] = UNSURE  # some of these characters are white space
    return kinds


_KINDS = _kinds_by_first_byte()


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of every byte's character."""
    kinds = _KINDS[data]
    first = np.flatnonzero(data >= 0xC2)
    if len(first):
        kind = kinds[first]
        second = data[np.minimum(first + 1, len(data) - 1)]
        kind[(data[first] == 0xC3) & (second != 0x97) & (second != 0xB7)] = LETTER  # all but the signs for times and divided by
        kinds[first] = kind
        for place, least in ((1, 0xC2), (2, 0xE0), (3, 0xF0)):
            long = data[first] >= least
            kinds[first[long] + place] = kind[long]
    return kinds


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text at which no token can cross and both sides can be encoded by themselves."""
    kinds = _kinds(data)
    before, after = kinds[:-1], kinds[1:]
    # An apostrophe may belong to the letters after it, but never to those before.
    cut = (before != after) & (before <= SIGN) & (after <= APOSTROPHE) & ~((before == SIGN) & (after == APOSTROPHE))
    cut |= (before <= VISIBLE) & ((after == SPACE) | (after == LINE_END))
    # A single line end is a token; several, or one after a space, may be joined.
    cut[1:] |= (kinds[:-2] <= VISIBLE) & (before[1:] == LINE_END) & (after[1:] <= VISIBLE)
    return np.flatnonzero(cut) + 1


class TextEncoder:
    """Token ids of text columns, with the parts met before kept."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(self._tokenizer.to_str())
        split = model["pre_tokenizer"] or {}
        self._cuts = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not model["normalizer"]
        self._special = [x["content"].encode() for x in model["added_tokens"]]
        self._known: dict[str, int] = {}
        #: The ids of all known parts, one after the other, and where each part's end.
        self._ids, self._ends = array("I"), array("q", [0])

    def _keep(self, parts: list[str]) -> None:
        """Forget all parts but these, which are known."""
        number = np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))
        ids, size = self._ids_of(number)
        self._known = dict(zip(parts, range(len(parts))))
        self._ids, self._ends = array("I", ids.tobytes()), array("q", [0, *np.cumsum(size).tolist()])

    def _ids_of(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known parts, one after the other, and how many each has."""
        ends = np.array(self._ends)
        start, size = ends[number], ends[number + 1] - ends[number]
        place = np.repeat(start - (np.cumsum(size) - size), size)
        place += np.arange(len(place))
        return np.array(self._ids)[place], size

    def _learn(self, parts: list[str]) -> np.ndarray:
        """The numbers of the parts, of which unknown ones are encoded first."""
        new = [x for x in parts if x not in self._known]
        if len(self._known) + len(new) > KEPT_PARTS:
            self._keep([x for x in parts if x in self._known])
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            self._known.update(zip(some, range(len(self._known), len(self._known) + len(some))))
            found = [x.ids for x in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self._ids.extend(chain.from_iterable(found))
            self._ends.extend((np.cumsum(list(map(len, found))) + self._ends[-1]).tolist())
        return np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))

    def _bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where parts begin and end: at safe cuts, around special tokens and between texts."""
        if not self._cuts or not len(data):
            return np.unique(offsets)
        chosen = np.zeros(len(data) + 1, bool)
        chosen[safe_cuts(data)] = True
        held = data.tobytes()
        for token in self._special:
            at = held.find(token)
            while at >= 0:
                chosen[at : at + len(token) + 1] = False
                chosen[[at, at + len(token)]] = True
                at = held.find(token, at + len(token))
        chosen[offsets] = True
        return np.flatnonzero(chosen)

    def _sections(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some parts at a time: their ids, and the number of ids of each."""
        at = 0
        while at < len(bounds) - 1:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SECTION, side="right")) - 1)
            held = np.ascontiguousarray(data[bounds[at] : bounds[stop]])
            places = pa.py_buffer(bounds[at : stop + 1] - bounds[at])
            parts = pa.Array.from_buffers(pa.large_string(), stop - at, [None, places, pa.py_buffer(held)]).dictionary_encode()
            number = self._learn(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(parts.indices)]
            yield self._ids_of(number)
            at = stop

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the places at which each text's begin and end; null is empty."""
        data, offsets = text_buffer(texts)
        bounds = self._bounds(data, offsets)
        found = [(np.zeros(0, np.uint32), np.zeros(0, np.int64)), *self._sections(data, bounds)]
        before = np.concatenate([[0], np.cumsum(np.concatenate([size for _, size in found]))])
        return np.concatenate([ids for ids, _ in found]), before[np.searchsorted(bounds, offsets)]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; one per worker process."""
    return TextEncoder(path)
