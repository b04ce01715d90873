"""Byte-level BPE encoding and decoding of whole documents by replaying merges over many words at once.

Texts are split into words, and the distinct words of a few million characters form a corpus.  An inverted
index lists, for each pair of neighbouring tokens that the vocabulary can merge, where in the corpus it
stands.  Merges are replayed in the order of their ranks; each touches only the places in its list and the
neighbours of those.  What a word came to is remembered for the corpora that follow in the same process.

The ids are those of encoding every word on its own, lowest rank first and leftmost among equals.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm.batches import map_columns, running

#: Characters whose words form one corpus.  Longer texts are cut before white space, where a word always ends.
CORPUS = 2_000_000
#: After so many words a process starts to forget those that it no longer meets.
REMEMBERED = 250_000
#: Pairs of ids are kept as one number.  ``GAP`` is no id: it stands between two words, and where a token was
#: merged into its left neighbour.
WIDE = 1 << 20
GAP = WIDE - 1
#: Characters that Unicode gave a class only after version 16, by which the vocabulary's library splits texts.
LATER = (
    r"՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F")
_SPACE, _LETTER, _NUMBER = r"\p{White_Space}", rf"[\p{{L}}--[{LATER}]]", rf"[\p{{N}}--[{LATER}]]"
#: How the vocabulary splits a text into words.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?(?:[^{_SPACE}\p{{L}}\p{{N}}]|[{LATER}])+"
    rf"|{_SPACE}+(?!\P{{White_Space}})|{_SPACE}+", regex.V1)
CUT = regex.compile(rf"(?<!{_SPACE})(?={_SPACE})")
#: The same split for texts that hold only these characters, by the faster standard library.
_LATIN, _PUNCTUATION = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "‐-‧‰-⁞"
COMMON = re.compile(rf"[\t\n\r -~¡-±´-¸º»¿-ɏ{_PUNCTUATION}]*")
COMMON_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+")

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def split(text: str) -> list[str]:
    return (COMMON_WORD if COMMON.fullmatch(text) else WORD).findall(text)


class Vocabulary:
    """Ranks of byte strings, and which two tokens make a third."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.merges = {
            self.ranks[token[:cut]] * WIDE + self.ranks[token[cut:]]: rank for token, rank in self.ranks.items()
            for cut in range(1, len(token)) if token[:cut] in self.ranks and token[cut:] in self.ranks}

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word, from one replay of the merges over all of them."""
        single = [self.ranks[bytes([b])] for b in range(256)]
        tokens = [GAP]
        for word in words:
            tokens += [single[b] for b in word] if word not in self.ranks else [self.ranks[word]]
            tokens.append(GAP)
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        merges, places = self.merges, {}
        for at, (left, right) in enumerate(zip(tokens, tokens[1:])):
            if (rank := merges.get(left * WIDE + right)) is not None:
                places.setdefault(rank, []).append(at)
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            found = places.pop(rank)
            found.sort()
            for n, at in enumerate(found):
                if waiting and waiting[0] < rank:  # a merge just made a pair that comes first
                    places.setdefault(rank, []).extend(found[n:])
                    heapq.heappush(waiting, rank)
                    break
                right = after[at]
                if merges.get(tokens[at] * WIDE + tokens[right]) != rank:
                    continue  # an earlier merge took one of the two
                tokens[at], tokens[right] = rank, GAP
                after[at] = end = after[right]
                before[end], left = at, before[at]
                for start, pair in ((left, tokens[left] * WIDE + rank), (at, rank * WIDE + tokens[end])):
                    if (new := merges.get(pair)) is not None:
                        if new in places:
                            places[new].append(start)
                        else:
                            places[new] = [start]
                            heapq.heappush(waiting, new)
        out, at = [], 1
        for _ in words:
            ids = []
            while tokens[at] != GAP:
                ids.append(tokens[at])
                at = after[at]
            out.append(ids)
            at += 1
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def slices(text: str, size: int = CORPUS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that split into the same words as the whole."""
    begin = 0
    while len(text) - begin > size and (cut := CUT.search(text, begin + size)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


class Encoder:
    """Encodes texts by way of their distinct words."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        #: For each known word its number of ids, the ids as text and the decoded bytes.
        self.known: dict[str, tuple[int, bytes, bytes]] = {}
        self.older: dict[str, tuple[int, bytes, bytes]] = {}

    def learn(self, words: set[str]) -> None:
        """Encode the words that aren't known; those not used for long are forgotten."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = dict(self.known), {}
        new = []
        for word in words.difference(self.known):
            if (found := self.older.get(word)) is not None:
                self.known[word] = found
            else:
                new.append(word)
        for word, ids in zip(new, self.vocabulary.encode([w.encode() for w in new])):
            self.known[word] = len(ids), b" ".join([b"%d" % i for i in ids]), self.vocabulary.decode(ids)

    def digests(self, texts: Iterable[str]) -> tuple[list[int], list[str], list[str]]:
        """Of each text the number of ids, and the SHA-256 of the ids as text and of the decoded bytes."""
        counts, encoded, decoded = [], [], []
        waiting: list[tuple[int, list[str]]] = []

        def finish() -> None:
            self.learn({w for _, words in waiting for w in words})
            for doc, words in waiting:
                found = [self.known[w] for w in words]
                if found:
                    encoded[doc].update((b" " if counts[doc] else b"") + b" ".join([f[1] for f in found]))
                    decoded[doc].update(b"".join([f[2] for f in found]))
                    counts[doc] += sum(f[0] for f in found)
            waiting.clear()

        size = 0
        for doc, text in enumerate(texts):
            counts.append(0)
            encoded.append(hashlib.sha256())
            decoded.append(hashlib.sha256())
            for part in slices(text):
                waiting.append((doc, split(part)))
                size += len(part)
                if size >= CORPUS:
                    finish()
                    size = 0
        finish()
        return counts, [d.hexdigest() for d in encoded], [d.hexdigest() for d in decoded]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python process, so what it has learnt serves later tasks."""
    return Encoder(path)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document.

    ``vocabulary`` is the path of a file of ranks that every executor has.  A null text counts as empty: no
    tokens, digests of the empty string.  Repeated rows give repeated results.  Other columns are left out.
    """
    def digests(ids: list, texts: list) -> dict:
        e = encoder(vocabulary)
        running(e.known, e.older)
        counts, encoded, decoded = e.digests(t or "" for t in texts)
        return {"doc_id": ids, "n_tokens": counts, "ids_sha256": encoded, "decoded_sha256": decoded}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), digests, SCHEMA)


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
