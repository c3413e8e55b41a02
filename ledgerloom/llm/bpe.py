"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one encoding, so it has exactly one last token. An
Aho-Corasick automaton over the vocabulary lists the tokens that end at each position. Of these,
the last token is the one that can stand behind the last token of the prefix before it, which a
test of the two tokens' edges decides without merging anything. Back-pointers then give the ids.

Words repeat, so each Python worker remembers the ids of words it has seen lately, up to a fixed
number.
"""

from __future__ import annotations

import functools
import json
import os
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import present
from ledgerloom.sources.tables import read_table

#: How byte-level vocabularies cut a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words a worker remembers before it forgets those not seen for as long, and the longest one worth remembering.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 300_000, 48
NEVER = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary as the ``tokenizers`` library stores it in JSON."""

    def __init__(self, content: str):
        spec = json.loads(content)
        if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without normaliser and prefix space are supported")
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for n, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = ids[left], ids[right], ids[left + right]
            if whole in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.rank[a, b], self.parts[whole] = n, (a, b)
        self.automaton = ahocorasick.Automaton()
        for i, raw in self.bytes_of.items():
            if len(raw) == 1 or i in self.parts:
                self.automaton.add_word(raw.decode("latin-1"), (i, len(raw)))
        self.automaton.make_automaton()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {s: struct.pack("<I", i) for s, i in special.items()}
        self.bytes_of |= {i: s.encode() for s, i in special.items()}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        tokens = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.fits: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.words = _Remembered(self)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge while ``token`` is merged together, each with the rank of the merge that takes it up."""
        if (found := self.edges[side].get(token)) is None:
            found, taken = [(token, NEVER)], token
            while taken in self.parts:
                rank, taken = self.rank[self.parts[taken]], self.parts[taken][side]
                found.append((taken, rank))
            self.edges[side][token] = found
        return found

    def can_follow(self, a: int, b: int) -> bool:
        """Whether merging the joined bytes of two tokens gives back just these two.

        It fails if a pair across the border merges while both of its tokens stand at the border.
        On equal ranks the leftmost pair merges first: one within ``a`` wins, one within ``b`` loses.
        """
        if (known := self.fits.get((a, b))) is None:
            known = True
            for left, left_taken in self._edge(a, 1):
                for right, right_taken in self._edge(b, 0):
                    rank = self.rank.get((left, right))
                    if rank is not None and rank < left_taken and rank <= right_taken:
                        known = False
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            self.fits[a, b] = known
        return known

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        raw = word.encode().decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(raw) + 1)
        fits = self.fits
        for end, found in self.automaton.iter(raw):
            if last[end + 1] is None:
                start = end + 1 - found[1]
                if start:
                    if (before := last[start]) is None:
                        continue
                    fit = fits.get((before[0], found[0]))
                    if not (self.can_follow(before[0], found[0]) if fit is None else fit):
                        continue
                last[end + 1] = found
        ids, at = [], len(raw)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """Ids of a text; the vocabulary's special strings take their own ids."""
        if self.special_cut is None or not any(s in text for s in self.special):
            return b"".join(map(self.words.__getitem__, WORD.findall(text)))
        pieces = self.special_cut.split(text)
        return b"".join(self.special[p] if k % 2 else b"".join(map(self.words.__getitem__, WORD.findall(p))) for k, p in enumerate(pieces))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.token_sizes[tokens]
        before = np.cumsum(sizes) - sizes
        at = np.repeat(self.token_starts[tokens] - before, sizes) + np.arange(sizes.sum())
        return self.token_bytes[at].tobytes().decode("utf-8", "replace")


class _Remembered(dict):
    """Ids of the words seen lately, worked out on first use.

    When it is full, its words become the older ones. Of these, only those seen again stay.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.vocabulary.encode_word(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """The vocabulary of a file's content, built once per Python process."""
    return Vocabulary(content)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids`` (packed little-endian 32-bit ids) and ``decoded`` (their text) of every row.

    Null and empty texts have no ids. Other columns are not read, repeated rows stay, and an
    empty table gives an empty result. The vocabulary file (a few MB) is read here and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def both_ways(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary(content.value)
        for batch in batches:
            ids = [known.encode(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "token_ids": ids, "decoded": [known.decode(i) for i in ids]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), present(F.col(text_col)).alias("text"))
    return rows.mapInPandas(both_ways, f"id {kind}, token_ids binary, decoded string").withColumnRenamed("id", id_col)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text per document."""
    return encode_documents(docs, tokenizer_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode the whole corpus, to compare tokenisation between systems and runs."""
    return token_digests(read_table(spark, root, "documents"), default_tokenizer())
