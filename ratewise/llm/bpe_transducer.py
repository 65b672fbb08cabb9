"""A word-level BPE tokenizer compiled to a deterministic finite-state transducer.

Byte-pair encoding looks like a whole-word computation, but the encoding of a prefix
needs only a short memory.  Two facts make this exact: a sequence of tokens is an
encoding when each adjacent pair of its tokens is one, and what remains of an encoding
without its last token is the encoding of the text before that token.

So a state holds the last tokens at the positions where a coming token may begin.  A
transition (state, byte) carries the change in the number of emitted tokens and the
token that ends at the byte.  States are compiled when a text first needs them and live
as long as the worker process.

Texts run through the transducer in chunks, all chunks one byte further per step.  A
chunk begins at a word start, where the transducer is in its start state whatever came
before, so a chunk's state map has one row: from start to start, with the tokens it
emits.  Composing such maps adds up their counts, which one prefix sum does for all.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

from ratewise.llm.text_buffer import DIGIT, SPACE, byte_classes, join_texts
from ratewise.llm.worker_memory import kept

CHUNK_BYTES = 384
#: Longer words take their steps alone; otherwise each would lengthen the steps of all chunks.
LONG_WORD = 256
#: A transition is numbered by its column and its state. A column stands for a byte, or for a byte that ends a
#: word (plus 256). Columns are dealt out when texts first use them, so the used ones lie side by side and the
#: rest of the tables takes no memory. When all states are taken, the tables are dropped and built anew.
STATE_BITS = 18
STATES, LAST, BLANK = 1 << STATE_BITS, 256, 32
MISSING, START = 0, 1
#: In place of a last token: the word begins here, or no coming token can.
NONE, CLOSED = -1, -2
CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")


def _byte_names() -> list[str]:
    """The character that stands for each byte value in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Full(Exception):
    """All states are taken."""


class WordTransducer:
    """Counts and ids of the tokens of whole texts, as the tokenizer library gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>":
            raise ValueError("a BPE vocabulary with the end-of-word suffix </w> is needed")
        self.path = path
        self.specials = [t["content"].lower().encode() for t in spec["added_tokens"]]
        vocab, value = model["vocab"], {c: b for b, c in enumerate(_byte_names())}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.inner, self.final, self.texts = {}, {}, {}
        for name, token in vocab.items():
            ends = name.endswith("</w>") and len(name) > 4
            text = bytes(value[c] for c in (name[:-4] if ends else name))
            (self.final if ends else self.inner)[text] = token
            self.texts[token] = text, ends
        self.openings = {text[:i] for text, _ in self.texts.values() for i in range(len(text))}
        self.lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        self.lengths[list(self.texts)] = [len(text) for text, _ in self.texts.values()]
        self.fits: dict[tuple[int, int], bool] = {}
        self._clear()

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer library, loaded when a text needs it."""
        return Tokenizer.from_file(self.path)

    def _clear(self) -> None:
        self.memory, self.states = [()], {}
        self.next, self.emitted, self.token = (np.zeros(2 * LAST << STATE_BITS, t) for t in (np.int32, np.int8, np.min_scalar_type(len(self.lengths))))
        self._state((b"", (NONE,), (0,)))
        self.columns, self.column_codes = np.full(2 * LAST, -1, np.int32), [BLANK]
        self.columns[BLANK] = 0
        self.next[:STATES] = START

    def _state(self, memory: tuple) -> int:
        if memory not in self.states:
            if len(self.memory) == STATES:
                raise _Full
            self.states[memory] = len(self.memory)
            self.memory.append(memory)
        return self.states[memory]

    def _encode(self, tokens: list[int]) -> list[int]:
        """Byte-pair encoding by its definition: merge the pair of lowest rank, the leftmost first."""
        while found := [(self.merges[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merges]:
            (_, merged), i = min(found)
            tokens = [*tokens[:i], merged, *tokens[i + 2:]]
        return tokens

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, are the encoding of their joint text."""
        if (left, right) not in self.fits:
            (a, _), (b, ends) = self.texts[left], self.texts[right]
            units = [self.inner[bytes([c])] for c in a + b]
            if ends:
                units[-1] = self.final[b[-1:]]
            self.fits[left, right] = self._encode(units) == [left, right]
        return self.fits[left, right]

    def _compile(self, transition: int) -> None:
        """Work out one transition from the memory of its state."""
        column, state = divmod(transition, STATES)
        code = self.column_codes[column]
        recent, lasts, counts = self.memory[state]
        text = recent + bytes([code % LAST])
        known = self.final if code >= LAST else self.inner
        start = next(i for i in range(len(text)) if lasts[i] != CLOSED and (token := known.get(text[i:])) is not None
                     and (lasts[i] == NONE or self._fit(lasts[i], token)))
        emitted = counts[start] + 1
        following = START
        if code < LAST:
            # Places where no coming token begins are forgotten, so that more texts share a state.
            open_at = [text[i:] in self.openings for i in range(len(text) + 1)]
            keep = open_at.index(True)
            following = self._state((
                text[keep:],
                tuple(t if o else CLOSED for t, o in zip((*lasts, token), open_at))[keep:],
                tuple(c - emitted if o else 0 for c, o in zip((*counts, emitted), open_at))[keep:]))
        self.next[transition], self.emitted[transition], self.token[transition] = following, emitted, token

    def _alone(self, codes: np.ndarray) -> np.ndarray:
        """The transitions that one long word takes."""
        taken, state = np.empty(len(codes), np.int32), START
        for i, code in enumerate(codes.tolist()):
            taken[i] = at = code + state
            if self.next[at] == MISSING:
                self._compile(at)
            state = int(self.next[at])
        return taken

    def _scan(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The transition taken at each byte of the buffer; codes hold the columns, that of blanks being 0."""
        taken = np.full(len(codes), START, np.int32)
        long = ends - starts > LONG_WORD
        words = [(a, b, self._alone(codes[a:b])) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        for a, b, _ in words:
            codes[a:b] = 0
        starts, ends = starts[~long], ends[~long]
        first = np.flatnonzero(np.diff(starts // CHUNK_BYTES, prepend=-1))
        begin = starts[first]
        length = ends[np.append(first[1:], len(starts))[:len(first)] - 1] - begin
        while len(begin):
            order = np.argsort(-length, kind="stable")
            at, state = begin[order], np.full(len(begin), START, np.int32)
            for n in np.searchsorted(-length[order], -np.arange(length.max())).tolist():
                here = at[:n]
                step = codes[here]
                step += state[:n]
                taken[here] = step
                state[:n] = self.next[step]
                here += 1
            lost = np.flatnonzero((self.next[taken] == MISSING) & (taken & (STATES - 1) != MISSING))
            for transition in np.unique(taken[lost]).tolist():
                self._compile(transition)
            again = np.unique(np.searchsorted(begin, lost, side="right") - 1)  # chunks that met a new transition
            begin, length = begin[again], length[again]
        for a, b, word in words:
            taken[a:b] = word
        return taken

    def _words(self, data: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last.

        Words are runs of letters, single digits, runs of other characters, and contractions.
        """
        cut = np.ones(len(data) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
        cut[:-1] |= (kind == DIGIT) & ((data < 0x80) | (data >= 0xC0))
        quotes = np.flatnonzero((data == 39) & cut[:-1])
        raw = data.tobytes() if len(quotes) else b""
        for q in quotes.tolist():
            if cut[q] and (found := CONTRACTION.match(raw, q)):
                cut[q + 1:found.end()] = False
                cut[found.end()] = True
        cuts = np.flatnonzero(cut)
        inside = kind[cuts[:-1]] != SPACE
        return cuts[:-1][inside], cuts[1:][inside]

    def _prepare(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lower-case bytes, where each text begins, and which texts are left to the library.

        The library gets texts that spell a special token, and those with characters beyond
        Latin letters, whose normalisation the transducer doesn't know.
        """
        data, offsets = join_texts([t.lower().encode("utf-8", "replace") for t in texts])
        after_c2 = np.flatnonzero(data[:-1] == 0xC2)
        odd = [np.flatnonzero(data >= 0xC9), after_c2[data[after_c2 + 1] <= 0xA0]]
        raw = data.tobytes()
        odd += [np.array([m.start() for m in re.finditer(re.escape(s), raw)], np.int64) for s in self.specials]
        left = np.zeros(len(texts), bool)
        left[np.searchsorted(offsets, np.concatenate(odd), side="right") - 1] = True
        if left.any():
            data = data.copy()
            for i in np.flatnonzero(left):
                data[offsets[i]:offsets[i + 1]] = BLANK
        return data, offsets, left

    def _trace(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The transition taken at each byte, and the words."""
        kind = byte_classes(data)
        starts, ends = self._words(data, kind)
        codes = np.where(kind == SPACE, BLANK, data).astype(np.int32)
        codes[ends - 1] += LAST
        used = np.bincount(codes, minlength=2 * LAST) > 0
        for code in np.flatnonzero(used & (self.columns < 0)).tolist():
            self.columns[code] = column = len(self.column_codes)
            self.column_codes.append(code)
            if code >= LAST:
                self.next[column << STATE_BITS] = START  # after a missing transition, go on with the next word
        return self._scan(self.columns[codes] << STATE_BITS, starts, ends), starts, ends

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        data, offsets, left = self._prepare(texts)
        try:
            taken, _, _ = self._trace(data)
        except _Full:
            self._clear()
            return np.array([len(self._library_ids(t)) for t in texts], np.int64)
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(self.emitted[taken], dtype=np.int64, out=total[1:])
        counts = total[offsets[1:]] - total[offsets[:-1]]
        for i in np.flatnonzero(left):
            counts[i] = len(self._library_ids(texts[i]))
        return counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        data, offsets, left = self._prepare(texts)
        try:
            taken, starts, ends = self._trace(data)
        except _Full:
            self._clear()
            return [self._library_ids(t) for t in texts]
        ending, chosen = self.token[taken], np.full(len(data), -1, np.int32)
        at = ends - 1
        while len(at):  # from the last token of each word to its first
            token = ending[at]
            chosen[at] = token
            at = at - self.lengths[token]
            more = at >= starts
            at, starts = at[more], starts[more]
        places = np.flatnonzero(chosen >= 0)
        ids, bounds = chosen[places], np.searchsorted(places, offsets).tolist()
        return [self._library_ids(t) if alone else ids[a:b]
                for t, alone, a, b in zip(texts, left.tolist(), bounds[:-1], bounds[1:])]

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)


def load_transducer(path: str) -> WordTransducer:
    """One transducer per worker process, with all states compiled so far."""
    return kept(("transducer", path), lambda: WordTransducer(path))
