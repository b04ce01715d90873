"""BPE encoding and decoding of whole documents by tree concatenation.

A text is halved until its parts are short.  The parts are encoded on their
own, then joined pairwise: around each join a growing window is encoded again
until its first tokens agree with the left side and its last tokens with the
right side.  White space always separates tokens of a word-level vocabulary,
so a window that reaches white space on both sides agrees at once; only a long
run without white space needs windows inside the run.

The result equals encoding the whole text in one call.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from functools import cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainledger.llm.batches import Memo, map_columns, running

#: Characters in a leaf of the tree.
LEAF = 2048
#: These control characters are white space to Python but not to the vocabulary.
CONTROLS = "\x1c\x1d\x1e\x1f"
RUN = regex.compile(rf"[\S{CONTROLS}]+")
#: How the vocabulary splits a run of characters before merging bytes.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|[" + CONTROLS + "]+")

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


@cache
def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is printable, else the next from U+0100."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    others = (b for b in range(256) if b not in set(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def word_ids(tokenizer: Tokenizer, word: str) -> list[int]:
    """Ids of a word that the vocabulary neither normalises nor splits further."""
    letters = word.encode().decode("latin-1").translate(byte_letters())
    return [token.id for token in tokenizer.model.tokenize(letters)]


def _is_space(char: str) -> bool:
    return char.isspace() and char not in CONTROLS


class TreeEncoder:
    """Encodes texts with one vocabulary; remembers runs it has seen."""

    def __init__(self, path: str, leaf: int = LEAF):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        self.words = Memo(lambda word: self._packed(word_ids(self.tokenizer, word)), 400_000)
        self.runs = Memo(self._run, 300_000)

    # A run's encoding is (number of tokens, ids as text, decoded text).

    def _packed(self, ids: list[int]) -> tuple[int, str, str]:
        return len(ids), " ".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False)

    def _whole(self, run: str) -> tuple[int, str, str]:
        return self._packed(self.tokenizer.encode(run, add_special_tokens=False).ids)

    def _run(self, run: str) -> tuple[int, str, str]:
        """Encode characters without white space between them."""
        if len(run) > self.leaf:
            return self._packed([t[0] for t in self.tokens(run)])
        if not run.isascii() and ("Σ" in run or not unicodedata.is_normalized("NFC", run)) or "<|" in run or any(c in run for c in CONTROLS):
            return self._whole(run)
        parts = [p for p in map(self.words.__getitem__, WORD.findall(run.lower())) if p[0]]
        return sum(p[0] for p in parts), " ".join(p[1] for p in parts), " ".join(p[2] for p in parts)

    def tokens(self, run: str) -> list[tuple[int, int, int]]:
        """``(id, start, end)`` of each token of a run, by halving it and mending the join."""
        if len(run) <= self.leaf:
            encoded = self.tokenizer.encode(run, add_special_tokens=False)
            return [(i, a, b) for i, (a, b) in zip(encoded.ids, encoded.offsets)]
        middle = len(run) // 2
        left = self.tokens(run[:middle])
        right = [(i, a + middle, b + middle) for i, a, b in self.tokens(run[middle:])]
        return self._join(run, left, right)

    def _join(self, run: str, left: list, right: list) -> list:
        width = 8
        while True:
            first, last = max(0, len(left) - width), min(len(right), width)
            begin = left[first][1] if first else 0
            end = right[last - 1][2] if last < len(right) else len(run)
            encoded = self.tokenizer.encode(run[begin:end], add_special_tokens=False)
            window = [(i, a + begin, b + begin) for i, (a, b) in zip(encoded.ids, encoded.offsets)]
            agrees_left = not first or window[:2] == left[first:first + 2]
            at = {token: k for k, token in enumerate(window)}
            agrees_right = (len(window), last) if last == len(right) else next(
                ((at[right[k]], k) for k in range(last - 2)
                 if (p := at.get(right[k])) is not None and window[p:p + 2] == right[k:k + 2]), None)
            if agrees_left and agrees_right:
                return left[:first] + window[:agrees_right[0]] + right[agrees_right[1]:]
            width *= 2

    def text(self, text: str) -> list[tuple[int, str, str]]:
        """Encodings of a text's runs, in order."""
        found, cut = self._half(text)
        return [self.runs[cut]] if cut is not None else found

    def _half(self, text: str) -> tuple[list, str | None]:
        """The encoded runs of ``text``, or the text itself where it is one run without white space."""
        if len(text) <= self.leaf:
            spaced = text.split() if not any(c in text for c in CONTROLS) else RUN.findall(text)
            if len(spaced) == 1 and len(spaced[0]) == len(text):
                return [], text
            return [self.runs[run] for run in spaced], None
        # Halve at the middle; the run that the cut goes through is encoded again as a whole.
        middle = len(text) // 2
        begin = end = middle
        if not _is_space(text[middle - 1]) and not _is_space(text[middle]):
            step = 16
            while begin and not any(map(_is_space, text[begin:middle])):
                begin, step = max(0, begin - step), step * 2
            step = 16
            while end < len(text) and not any(map(_is_space, text[middle:end])):
                end, step = min(len(text), end + step), step * 2
            begin = next((k + 1 for k in range(middle - 1, begin - 1, -1) if _is_space(text[k])), begin)
            end = next((k for k in range(middle, end) if _is_space(text[k])), end)
            if begin == 0 and end == len(text):
                return [], text
        return self.text(text[:begin]) + ([self.runs[text[begin:end]]] if end > begin else []) + self.text(text[end:]), None


@cache
def encoder(path: str) -> TreeEncoder:
    """One encoder per Python process, so what it has learnt serves later tasks."""
    return TreeEncoder(path)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document.

    ``vocabulary`` is the path of a tokenizer file that every executor has.  A
    null text counts as empty: no tokens, digests of the empty string.
    Repeated rows give repeated results.
    """
    def digests(ids: list, texts: list) -> dict:
        e = encoder(vocabulary)
        running(e.words, e.runs)
        out = {"doc_id": ids, "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in texts:
            runs = [r for r in e.text(text or "") if r[0]]
            out["n_tokens"].append(sum(r[0] for r in runs))
            out["ids_sha256"].append(hashlib.sha256(" ".join([r[1] for r in runs]).encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(" ".join([r[2] for r in runs]).encode()).hexdigest())
        return out

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), digests, SCHEMA)


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
