"""Byte-pair encoding by a deterministic automaton compiled from the merges.

The automaton starts with a state for every single symbol, each followed by
any other.  Every merge, in order, then adds a gadget: the state of its left
part loses the arc of its right part; every state with an arc of the left part
gains one of the merged token; and the new token's state takes over the arcs
of the right part's.  What is left are exactly the sequences of tokens that
the merges produce, one for each text.

For reading text, the arcs are spelled out in bytes and made deterministic by
subset construction.  A word is then encoded by one table lookup per byte.  A
full table would have billions of entries, of which texts need few, so states
and arcs are made when first needed.  Each arc also carries by how many tokens
the encoding grows, so that tokens can be counted without listing them.

Texts are first split into words exactly as the vocabulary file prescribes.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Distinct stretches of text whose result a worker process remembers at least.
REMEMBERED_WORDS = 400_000
# States of the automaton, and neighbours looked up, that a worker holds before it starts anew.
REMEMBERED_STATES = 100_000
REMEMBERED_ARCS = 400_000

# White space as Unicode defines it; stated because `\s` differs between regex engines.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
LOWER_CASE_WORDS = regex.compile(rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
NOT_SPACE = regex.compile(f"[^{SPACE}]+")
SPACED_WORDS = regex.compile(
    rf"{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """Encodes single words (as bytes) into token ids."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = ""):
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, joined = (vocab[left], vocab[right]), vocab[left + right]
            if joined in self.parts or any(self.made.get(p, -1) >= rank for p in pair):
                raise ValueError(f"merge {rank} isn't in the order in which its parts are made")
            self.rank[pair], self.parts[joined], self.made[joined] = rank, pair, rank
        self._spell(vocab, word_end)
        self.follows: dict[tuple[int, int], bool] = {}
        self._start_tables()

    def _spell(self, vocab: dict[str, int], word_end: str) -> None:
        """Spell all tokens out as a trie: node and byte give the next node."""
        symbols = byte_symbols()
        self.step: dict[int, int] = {}
        self.inner: list[int] = [-1]  # the token whose label ends at a node, within a word
        self.last: list[int] = [-1]  # the same at a word's end
        self.size: dict[int, int] = {}
        for token, number in vocab.items():
            ends_word = bool(word_end) and token.endswith(word_end)
            label = token[: -len(word_end)] if ends_word else token
            if len(label) != 1 and number not in self.parts:
                continue  # a special token, which no merge makes
            node = 0
            for symbol in label:
                node = self.step.setdefault(node << 8 | symbols[symbol], len(self.inner))
                if node == len(self.inner):
                    self.inner.append(-1)
                    self.last.append(-1)
            (self.last if ends_word else self.inner)[node] = number
            self.size[number] = len(label)
        if not word_end:
            self.last = self.inner

    def _start_tables(self) -> None:
        # A state lists the tokens that may be under way: the trie node reached, the token before
        # and by how many tokens the encoding has grown since.
        self.states: list[tuple] = [((0, None, 0),)]
        self.numbers: dict[tuple, int] = {}
        self.emitted: list[int] = [-1]  # the last token of the encoding up to a state
        self.growth: list[int] = [0]  # tokens that the arc into a state adds; below 0 where pieces merge
        self.arcs: dict[int, int] = {}
        self.closing: dict[int, tuple[int, int]] = {}

    def has_arc(self, token: int, following: int) -> bool:
        """Whether the gadgets of all merges leave an arc of ``following`` at the state of ``token``.

        The gadgets are followed backwards, from the newer of the two tokens
        to the arc that its own gadget was made from.
        """
        before = NEVER
        while self.rank.get((token, following), NEVER) >= before:
            made, following_made = self.made.get(token, -1), self.made.get(following, -1)
            if made == following_made == -1:
                return True
            if made >= following_made:
                before = made
                following = self.parts[following][0] if made == following_made else following
                token = self.parts[token][1]
            else:
                # The gadget removes its own arc first: of three equal pieces the first two are merged.
                before = following_made + 1
                following = self.parts[following][0]
        return False

    def _ending(self, under_way: list[tuple], tokens: list[int]) -> tuple[int, int]:
        """The one token that may end here, and by how much the encoding grows with it."""
        for node, before, since in under_way:
            token = tokens[node]
            if token < 0:
                continue
            allowed = before is None or self.follows.get((before, token))
            if allowed is None:
                if len(self.follows) >= REMEMBERED_ARCS:
                    self.follows.clear()
                allowed = self.follows[before, token] = self.has_arc(before, token)
            if allowed:
                return token, 1 - since
        raise ValueError("the vocabulary lacks a byte")

    def _read(self, state: int, byte: int) -> list[tuple]:
        moved = ((self.step.get(node << 8 | byte), before, since) for node, before, since in self.states[state])
        return [m for m in moved if m[0] is not None]

    def _make_arc(self, state: int, byte: int) -> int:
        under_way = self._read(state, byte)
        token, growth = self._ending(under_way, self.inner)
        reached = ((0, token, 0), *((node, before, since + growth) for node, before, since in under_way))
        if len(self.states) >= REMEMBERED_STATES:
            self._start_tables()
            state = None
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            self.emitted.append(token)
            self.growth.append(growth)
        if state is not None:
            self.arcs[state << 8 | byte] = number
        return number

    def _make_closing(self, state: int, byte: int) -> tuple[int, int]:
        if len(self.closing) >= REMEMBERED_ARCS:
            self.closing.clear()
        made = self.closing[state << 8 | byte] = self._ending(self._read(state, byte), self.last)
        return made

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one word, read off backwards from the token that ends it."""
        if not word:
            return []
        state, path = 0, []
        for byte in word[:-1]:
            state = self.arcs.get(state << 8 | byte) or self._make_arc(state, byte)
            path.append(self.emitted[state])
        token, _ = self.closing.get(state << 8 | word[-1]) or self._make_closing(state, word[-1])
        ids, at = [token], len(word) - self.size[token]
        while at:
            token = path[at - 1]
            ids.append(token)
            at -= self.size[token]
        ids.reverse()
        return ids

    def count(self, word: bytes) -> int:
        """The number of tokens of one word: the sum of its arcs' growth."""
        if not word:
            return 0
        state = total = 0
        for byte in word[:-1]:
            state = self.arcs.get(state << 8 | byte) or self._make_arc(state, byte)
            total += self.growth[state]
        return total + (self.closing.get(state << 8 | word[-1]) or self._make_closing(state, word[-1]))[1]


class Remembered(dict):
    """Results by key; once full, only what is asked for again outlives the next filling."""

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, key: str) -> object:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Whole-text encoding and decoding with one lower-case vocabulary file.

    Follows the file's own steps: special tokens are cut out first, then each
    stretch is composed (NFC), lower-cased and split into words.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.encode_word = self._word_encoder(path, model)
        self.chunks = Remembered(self._chunk)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {s: array("I", [i]).tobytes() for s, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        size = max([*model["vocab"].values(), *special.values()]) + 1
        self.labels = [""] * size
        for token, number in (model["vocab"] | special).items():
            self.labels[number] = token

    def _word_encoder(self, path: str, model: dict) -> Callable[[bytes], list[int]]:
        return MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"] or "").encode

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isalpha():
            return array("I", self.encode_word(chunk.encode())).tobytes()
        if chunk[:-1].isalpha() and chunk[-1] in ".,":
            return self.chunks[chunk[:-1]] + self.chunks[chunk[-1]]
        ids: list[int] = []
        for word in LOWER_CASE_WORDS.findall(chunk):
            ids += self.encode_word(word.encode())
        return array("I", ids).tobytes()

    def _stretch(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # str.lower() has a rule for a sigma at a word's end that character-wise lower-casing lacks.
        text = text.replace("Σ", "σ").lower()
        # No word crosses white space.  str.split() also breaks at four control characters that are no white space.
        chunks = NOT_SPACE.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; a null text is empty."""
        if not text:
            return b""
        if self.special_pattern is None or "<|" not in text:
            return self._stretch(text)
        parts = self.special_pattern.split(text)
        return b"".join(self.special[p] if i % 2 else self._stretch(p) for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The tokens' texts in order, a space between each two."""
        return " ".join(map(self.labels.__getitem__, memoryview(ids).cast("I")))


class LibraryTextEncoder(TextEncoder):
    """Gives the same ids, but has the tokenizers library merge each new word.

    In texts with many distinct words, most of the time goes into those that
    aren't remembered yet.  The library takes a quarter of the automaton's time for them.
    """

    def _word_encoder(self, path: str, model: dict) -> Callable[[bytes], list[int]]:
        merges = Tokenizer.from_file(path).model
        symbols = "".join(sorted(byte_symbols(), key=byte_symbols().__getitem__))
        return lambda word: [t.id for t in merges.tokenize(charmap_decode(word, "strict", symbols)[0])]
