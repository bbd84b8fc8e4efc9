"""BPE encoding in linear time, without running the merges, and decoding by table.

Of all ways to cut a word into tokens, exactly one has only neighbours that BPE
would leave apart, and that one is what the merges produce.  The encoder walks
through the word with the longest token found at each place (Aho-Corasick finds
them all in one pass), checks each new pair against a compatibility table, and
steps back where no token fits.  Each prefix of a word has a single such cut, so
no place is tried twice.

The vocabulary marks word ends, lower-cases its text and drops white space.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "Ā"  # stands behind the last byte of a word; bytes are the characters below it
END_SUFFIX = "</w>"


def _byte_of_symbol() -> dict[str, str]:
    """The byte, as a Latin-1 character, behind each printable symbol that byte-level vocabularies use."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class WordPieceEncoder:
    """Encoder and decoder of the tokenizer file at ``path``."""

    def __init__(self, path: str, remembered: int = 500_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._marks = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        of_symbol = _byte_of_symbol()
        self._automaton = ahocorasick.Automaton()
        by_body = {}
        for token, number in vocab.items():
            end = WORD_END if token.endswith(END_SUFFIX) else ""
            body = "".join(of_symbol[s] for s in (token.removesuffix(END_SUFFIX) if end else token)) + end
            self._automaton.add_word(body, number)
            by_body[body] = number
        self._automaton.make_automaton()
        self._length = {number: len(body) for body, number in by_body.items()}
        #: For each token the longest other token that it begins with.
        self._shorter = {number: next((by_body[body[:n]] for n in range(len(body) - 1, 0, -1) if body[:n] in by_body), None)
                         for body, number in by_body.items()}
        #: Tokens that merge, with the merge's rank; and the rank and parts that make each token.
        self._merged, self._parts = {}, {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merged[vocab[left], vocab[right]] = rank
            self._parts.setdefault(vocab[left + right], (rank, vocab[left], vocab[right]))
        names = dict(sorted({n: t for t, n in (vocab | self._special).items()}.items()))
        if list(names) != list(range(len(names))):
            raise ValueError("token ids must be gapless")
        self._text = b"".join(t.encode() for t in names.values())
        self._offsets = [0]
        for token in names.values():
            self._offsets.append(self._offsets[-1] + len(token.encode()))
        self._compatible: dict[tuple[int, int], bool] = {}
        self._known: dict[str, tuple[bytes, bytes]] = {}
        self._remembered = remembered

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens apart when one follows the other."""
        known = self._compatible.get((left, right))
        if known is None:
            # Undo both tokens from the last merge to the first.  At each moment, the two symbols at the border
            # must not have a merge that comes before those which have already been undone.
            a, b, undone, known = left, right, len(self._merged), True
            while known:
                rank = self._merged.get((a, b), len(self._merged))
                made_a, made_b = self._parts.get(a, (-1,))[0], self._parts.get(b, (-1,))[0]
                # Of equal merges the left one comes first, so on the right side an equal rank wins as well.
                known = not (rank < undone)
                if made_a < 0 and made_b < 0:
                    break
                if made_a > made_b:
                    undone, a = made_a, self._parts[a][2]
                else:
                    undone, b = made_b + 1, self._parts[b][1]
            self._compatible[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the split pattern."""
        symbols = word.encode("utf-8", "surrogatepass").decode("latin-1") + WORD_END
        length, end = self._length, len(symbols)
        longest: list[int | None] = [None] * end
        for last, number in self._automaton.iter(symbols):
            longest[last + 1 - length[number]] = number  # matches come by their last byte
        cut: list[int] = []
        at, tried = 0, bytearray(end + 1)
        number = longest[0]
        while at < end:
            while number is not None and (tried[at + length[number]] or cut and not self._stay_apart(cut[-1], number)):
                number = self._shorter[number]
            if number is not None:
                cut.append(number)
                at += length[number]
                tried[at] = 1
                number = longest[at] if at < end else None
            elif cut:
                at -= length[cut[-1]]
                number = self._shorter[cut.pop()]
            else:
                raise ValueError(f"the vocabulary has no tokens for {word!r}")
        return cut

    def decode(self, ids: list[int]) -> bytes:
        """Token texts in UTF-8, separated by spaces, as this kind of vocabulary is read back."""
        return b" ".join(self._text[self._offsets[i]:self._offsets[i + 1]] for i in ids)

    def _look_up(self, chunk: str) -> tuple[bytes, bytes]:
        """Ids and token texts of text between blanks, each followed by a space; remembered."""
        if len(self._known) >= self._remembered:
            self._known.clear()
        ids = [number for word in self._words.findall(chunk) for number in self.encode_word(word)]
        entry = "".join(f"{number} " for number in ids).encode(), self.decode(ids) + b" " * bool(ids)
        self._known[chunk] = entry
        return entry

    def encode(self, text: str | None) -> tuple[int, bytes, bytes]:
        """Number of ids of the whole text, the decimal ids and the decoded text, both joined by spaces."""
        found, known = [], self._known
        for part in self._marks.split(text or ""):
            if part in self._special:
                number = self._special[part]
                found.append((b"%d " % number, self.decode([number]) + b" "))
                continue
            # Lower-casing goes letter by letter, so a final sigma is no exception.  No word spans a blank.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found.extend([known.get(chunk) or self._look_up(chunk) for chunk in part.replace("\n", " ").split(" ")])
        ids = b"".join([i for i, _ in found])
        return ids.count(b" "), ids[:-1], b"".join([t for _, t in found])[:-1]


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordPieceEncoder:
    """The encoder of a file, kept for as long as the worker lives."""
    return WordPieceEncoder(path)


def token_digests(text: Column, path: str) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of the ids and of the decoded text, for each whole text.

    Null texts are empty: no ids, and the digests of nothing.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(path)
        for batch in texts:
            rows = [encoder.encode(text) for text in batch]
            yield pd.DataFrame({"n_tokens": [n for n, _, _ in rows],
                                "ids_sha256": [hashlib.sha256(i).hexdigest() for _, i, _ in rows],
                                "decoded_sha256": [hashlib.sha256(t).hexdigest() for _, _, t in rows]})

    return digests(text)
