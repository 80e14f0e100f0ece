"""Byte-level byte-pair encoding as a finite-state transducer, shared by the
encoder and the counter.

A token sequence is the encoding of its text exactly when every two
neighbours are: encoding the two tokens' joined bytes gives back those two
tokens.  ``BytePairs.fits`` answers that question and remembers the answers,
so ``Transducer`` reads a text once from left to right instead of merging
pairs until none is left.
"""

from __future__ import annotations

import base64
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import regex

# Tokens never span two of these: short endings, words, numbers and other signs
# with one leading space, and white space runs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Numerals such as halves, which Python's ``\\d`` lacks, and four control
# characters, which its ``\\s`` has in addition.
UNCOMMON = frozenset("\x1c\x1d\x1e\x1f").union(
    c for c in map(chr, range(0x110000)) if unicodedata.category(c) in ("No", "Nl"))


def finder(pattern: str) -> Callable[[str], list[str]]:
    """All matches of a pattern with \\p{L} and \\p{N}.  Python's ``re`` has no
    such classes but is twice as fast, and serves texts where it can't differ."""
    common = pattern.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)").replace(r"\p{L}", r"[^\W\d_]").replace(r"\p{N}", r"\d")
    fast, full = re.compile(common).findall, regex.compile(pattern).findall
    return lambda text: fast(text) if UNCOMMON.isdisjoint(text) else full(text)


split_pieces = finder(SPLIT)

MOST_REMEMBERED = 400_000


class Remembered(dict):
    """A dictionary that works out missing entries and starts afresh when full."""

    def __init__(self, work_out, most: int = MOST_REMEMBERED):
        super().__init__()
        self.work_out, self.most = work_out, most

    def __missing__(self, key):
        value = self.work_out(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class BytePairs:
    """Tokens with ids, and the rank at which two neighbours merge."""

    def __init__(self, ids: dict[bytes, int], merges: dict[tuple[bytes, bytes], int] | None = None):
        self.ids = ids
        self.rank = merges.get if merges is not None else lambda pair: ids.get(pair[0] + pair[1])
        self.halves = {token: self.merge(token, 2) for token in ids if len(token) > 1}
        # A token that its own bytes do not encode to can never be emitted.
        self.tokens = {token for token in ids if len(token) == 1 or
                       len(self.halves[token]) == 2 and self.rank(tuple(self.halves[token])) is not None}
        self.beginnings = {token[:n] for token in self.tokens for n in range(1, len(token))}
        self.fits = Remembered(self.stay_apart, 1_000_000)
        self.right_edge = Remembered(lambda token: self.edge(token, 1))
        self.left_edge = Remembered(lambda token: self.edge(token, 0))

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Merge the neighbours of lowest rank, leftmost first, until none merge
        or so many parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            ranks = [self.rank(pair) for pair in zip(parts, parts[1:])]
            found = [(rank, i) for i, rank in enumerate(ranks) if rank is not None]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one edge of a token while it is merged, from
        its outermost byte on, each with the rank of the merge that ends it."""
        found, ends = [], float("inf")
        while True:
            found.append((token, ends))
            if len(token) == 1:
                return found[::-1]
            ends = self.rank(tuple(self.halves[token]))
            token = self.halves[token][side]

    def stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether nothing merges across the border of two tokens: of the parts
        that meet there, each is gone before their own merge has its turn.  Of
        equal merges the left one comes first."""
        left, right = self.right_edge[pair[0]], self.left_edge[pair[1]]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.rank((a, b))
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == float("inf"):
                return True
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)


class Transducer:
    """Reads bytes and names, after each, the last token of the text so far.

    A token may begin at every byte, so the plain machine is in many places at
    once: in all tokens begun and not finished.  The determinised state is that
    set; as its members are endings of its longest one, there are no more
    states than beginnings of tokens.  States and steps are worked out when a
    text first needs them and are kept.  A step emits the tokens that end with
    it, and exactly one of them fits the token before it.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.steps: dict[bytes, dict[int, tuple]] = {b"": {}}

    def step(self, unfinished: bytes, byte: int) -> tuple:
        """Determinise one step: the next state with its steps, the tokens of
        several bytes that end here, longest first, and the one of one byte."""
        grown = unfinished + bytes((byte,))
        endings = [grown[i:] for i in range(len(grown))]
        after = next((e for e in endings if e in self.pairs.beginnings), b"")
        longer = tuple((len(e), e) for e in endings[:-1] if e in self.pairs.tokens)
        found = after, self.steps.setdefault(after, {}), longer, endings[-1]
        self.steps[unfinished][byte] = found
        return found

    def last_tokens(self, data: bytes) -> list[bytes]:
        """The last token of the encoding of each prefix, the empty one first."""
        lasts = [b""]
        self.read(data, lasts, b"")
        return lasts

    def tokens(self, parts: Iterable[bytes]) -> Iterator[list[bytes]]:
        """The encoding of a text that comes in parts.  Before the next part is
        read, the tokens are emitted on which all that may follow agrees, and
        the notes of last tokens up to there are dropped."""
        lasts, state = [b""], b""
        for part in parts:
            if len(lasts) > 1:
                sure = self.agreed(lasts, state)
                yield self.back_from(sure, lasts)
                del lasts[:sure]
            state = self.read(part, lasts, state)
        yield self.back_from(len(lasts) - 1, lasts)

    def agreed(self, lasts: list[bytes], unfinished: bytes) -> int:
        """The last place that every encoding still open has a token end at.
        The next token begins at the end or is one of those unfinished."""
        end = len(lasts) - 1
        places = {end} | {end - len(unfinished) + i for i in range(len(unfinished)) if unfinished[i:] in self.pairs.beginnings}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - len(lasts[last]))
        return places.pop()

    @staticmethod
    def back_from(end: int, lasts: list[bytes]) -> list[bytes]:
        """The tokens up to a place, read off backwards."""
        found = []
        while end:
            found.append(lasts[end])
            end -= len(lasts[end])
        return found[::-1]

    def read(self, data: bytes, lasts: list[bytes], state: bytes) -> bytes:
        """Note the last token after each byte, and return the next state."""
        fits, steps = self.pairs.fits, self.steps[state]
        for byte in data:
            try:
                state, steps, longer, token = steps[byte]
            except KeyError:
                state, steps, longer, token = self.step(state, byte)
            for size, ending in longer:
                before = lasts[-size]
                if not before or fits[before, ending]:
                    token = ending
                    break
            lasts.append(token)
        return state


def read_ranks(content: bytes) -> BytePairs:
    """Tables of a rank file: one base64 token and its rank on each line."""
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def tokenizer_tables(model: dict) -> tuple[dict[bytes, int], dict[tuple[bytes, bytes], int], list[str]]:
    """Token ids, ranks of merges and special strings of a tokenizer JSON file.

    The file writes each byte as one visible character: printable Latin-1
    characters stand for themselves and the rest follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = [added["content"] for added in model.get("added_tokens", [])]
    raw = lambda token: bytes(byte_of[c] for c in token)
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["model"]["merges"]]
    merges = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
    ids = {raw(token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return ids, merges, special


def read_tokenizer(content: bytes) -> tuple[BytePairs, list[str]]:
    """Tables of a tokenizer JSON file, and its special strings."""
    ids, merges, special = tokenizer_tables(json.loads(content))
    return BytePairs(ids, merges), special
