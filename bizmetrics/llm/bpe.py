"""Byte-pair encoding of texts, and decoding, as streams with constant memory."""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "</w>"
#: What a text is cut into after lower-casing; white space is dropped.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
#: Characters that str.split takes for white space, but the tokenizer doesn't.
NOT_SPACE = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Characters from the first that Unicode 3.2 didn't have yet.
LATER = re.compile("[\u0221-\U0010ffff]")
#: Words and pieces remembered by one Python worker, and the longest of them.
REMEMBERED, LONGEST = 150_000, 100
#: From this many symbols on, the next merge is taken from a heap.
MANY = 48


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out = {b: chr(b) for b in own}
    for b in range(256):
        out.setdefault(b, chr(256 + b - sum(x < b for x in own)))
    return [out[b] for b in range(256)]


@cache
def _new_characters() -> re.Pattern:
    """Characters that Unicode 3.2 didn't have yet.

    Libraries built for different versions disagree only on these: whether they are letters,
    and what their lower case is.
    """
    old = unicodedata.ucd_3_2_0.category
    new = np.array([old(chr(c)) == "Cn" for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], new, [False])))).reshape(-1, 2)
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.tolist()) + "]")


class _Remembered(dict):
    """Results of a function by argument. When there are too many, those not used lately are forgotten."""

    def __init__(self, compute):
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.compute(key)
        if len(self) >= REMEMBERED:
            self.older = self.copy()
            self.clear()
        out = self.older.get(key)
        if out is None:
            out = self.compute(key)
        self[key] = out
        return out


class Transducer:
    """Encoder for the merge list of a tokenizer file with word ends."""

    def __init__(self, tokenizer: str):
        told = json.loads(tokenizer)
        self.ids: dict[str, int] = told["model"]["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in told["model"]["merges"]]
        # A pair of ids is looked up as one number, which is quicker to hash than two strings.
        self.ranks = {self.ids[a] << 32 | self.ids[b]: i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.merged = [self.ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.lookahead = _lookahead(merges)
        self.of_word = _Remembered(self._word)
        self.of_new_word = _Remembered(self._new_word)
        self.characters = byte_characters()
        self.inner, self.last = ([self.ids.get(c + end) for c in self.characters] for end in ("", END))
        # Cuts words only, so it needs no vocabulary.
        self.splitter = Tokenizer.from_str(json.dumps(told | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}))

    def _merge(self, parts: list[int]) -> list[int]:
        """Apply the merges to the ids ``parts``, the best ranked and leftmost first."""
        if len(parts) >= MANY:
            return self._merge_many(parts)
        get, merged, none = self.ranks.get, self.merged, len(self.merged)
        ranks = [get(a << 32 | b, none) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i] = token = merged[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(parts[i - 1] << 32 | token, none)
            if i < len(ranks):
                ranks[i] = get(token << 32 | parts[i + 1], none)
        return parts

    def _merge_many(self, parts: list[int]) -> list[int]:
        """The same for many parts, whose pairs wait in a heap as ``rank * size + place``."""
        get, merged, size = self.ranks.get, self.merged, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [rank * size + i for i, (a, b) in enumerate(pairwise(parts)) if (rank := get(a << 32 | b)) is not None]
        heapify(waiting)
        while waiting:
            rank, i = divmod(heappop(waiting), size)
            j = after[i]
            # Parts merged into others are -1, and a pair that has changed has another rank.
            if j >= size or parts[i] < 0 or get(parts[i] << 32 | parts[j]) != rank:
                continue
            parts[i] = token = merged[rank]
            parts[j] = -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := get(token << 32 | parts[k])) is not None:
                    heappush(waiting, rank * size + i)
            if (h := before[i]) >= 0 and (rank := get(parts[h] << 32 | token)) is not None:
                heappush(waiting, rank * size + h)
        return [p for p in parts if p >= 0]

    def stream(self, symbols: Iterator[str]) -> Iterator[str]:
        """Tokens of one piece, each given out once no later byte can change it.

        ``symbols`` are the characters that stand for the piece's bytes. They are read as needed,
        and at most five times the lookahead are held.
        """
        held: list[str] = []
        stable = 4 * self.lookahead
        while True:
            held += islice(symbols, stable + self.lookahead + 1 - len(held))
            if len(held) <= stable + self.lookahead:
                break
            done = 0
            for token in map(self.tokens.__getitem__, self._merge([self.ids[c] for c in held[:-1]])):
                if done + len(token) > stable:
                    break
                done += len(token)
                yield token
            del held[:done]
        held[-1] += END
        yield from map(self.tokens.__getitem__, self._merge([self.ids[c] for c in held]))

    def _ids(self, symbols: Iterator[str]) -> bytes:
        return np.fromiter((self.ids[t] for t in self.stream(symbols)), np.int32).tobytes()

    def _piece(self, piece: str) -> bytes:
        if len(piece) > LONGEST:
            return self._ids(self.characters[b] for i in range(0, len(piece), 4096) for b in piece[i : i + 4096].encode())
        # The stream would hold all of a short piece before it gives out anything.
        data = piece.encode()
        parts = [self.inner[b] for b in data]
        parts[-1] = self.last[data[-1]]
        return array("i", self._merge(parts)).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word. A piece is a word of its own, and is remembered as one."""
        if word.isalpha():
            return self._piece(word)
        pieces = [word[:-1], word[-1]] if word[:-1].isalpha() else PIECE.findall(word)
        return self._piece(word) if len(pieces) == 1 else b"".join(map(self.of_word.__getitem__, pieces))

    def _new_word(self, word: str) -> bytes:
        """Ids of a word with new characters, cut as the tokenizers library does."""
        pieces = self.splitter.pre_tokenizer.pre_tokenize_str(self.splitter.normalizer.normalize_str(word))
        return b"".join(self._ids(iter(piece)) for piece, _ in pieces)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit numbers."""
        if "<|" in text:
            parts = self.special_pattern.split(text)
            return b"".join(
                np.int32(self.special[p]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            if LATER.search(text) and _new_characters().search(text):
                words = filter(None, SPACE.split(text))
                return b"".join(self.of_new_word[w] if _new_characters().search(w) else self._plain(w) for w in words)
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        words = [w for w in SPACE.split(text) if w] if NOT_SPACE.search(text) else text.split()
        return b"".join(map(self.of_word.__getitem__, words))


def _lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after a token that can still change it, at most, for a merge list.

    A merge (a, b) can be prevented by an earlier one (x, c), if x is b or ends it; that one
    can be prevented in turn. The longest such chain bounds how far a change reaches back.
    """
    ending: dict[str, str] = {}
    reach: dict[str, int] = {}
    most = longest = 1
    for a, b in merges:
        ending.setdefault(a + b, b)
        size = len(b.removesuffix(END))
        follow, x = 0, b
        while x is not None:
            follow = max(follow, reach.get(x, 0))
            x = ending.get(x)
        reach[a] = max(reach.get(a, 0), size + follow)
        most, longest = max(most, reach[a]), max(longest, len(a + b))
    return most + longest


@lru_cache(2)
def _transducer(tokenizer: str) -> Transducer:
    return Transducer(tokenizer)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, in ``folder`` or in the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of each text under ``tokenizer``, the content of its file.

    The text is cut into words, whose bytes pass through the merge list as a stream: a token
    is given out once more bytes follow it than can change it, so that a word of any length
    takes constant memory. Null and empty texts have no ids.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _transducer(tokenizer)
        rows = [encoder.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows]))).astype(np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(rows))])
        return pa.ListArray.from_arrays(pa.array(offsets), values)

    return ids(text)


def decode(ids: Column, tokenizer: str, words: bool = True, block: int = 4096) -> Column:
    """Text of each array of token ids.

    The tokens' bytes pass in blocks through an incremental UTF-8 decoder, which holds an
    unfinished character until its last byte arrives. With ``words`` the bytes of the words
    are given back, a space after each; without, the vocabulary's own strings, joined by
    spaces, as tokenizers without a decoder do. A null array gives an empty text.
    """

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        tokens = _transducer(tokenizer).tokens
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        table = [b""] * (max(tokens) + 1)
        for i, token in tokens.items():
            if words:
                own = bytes(byte_of[c] for c in token.removesuffix(END) if c in byte_of)
                table[i] = own + b" " * token.endswith(END)
            else:
                table[i] = token.encode() + b" "
        out = []
        values = arrays.values.to_numpy()
        for first, end in zip(arrays.offsets[:-1].to_pylist(), arrays.offsets[1:].to_pylist()):
            state = codecs.getincrementaldecoder("utf-8")("replace")
            parts = [
                state.decode(b"".join(map(table.__getitem__, values[i : min(end, i + block)].tolist())))
                for i in range(first, end, block)
            ]
            out.append("".join([*parts, state.decode(b"", True)]).removesuffix(" "))
        return pa.array(out, pa.string())

    return texts(F.coalesce(ids, F.array().cast("array<int>")))
