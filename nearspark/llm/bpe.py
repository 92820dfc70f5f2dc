"""Byte-pair encoding and decoding of texts with a given vocabulary.

Reads a byte-level BPE vocabulary in the JSON format of the ``tokenizers``
library.  A text is cut into words by the vocabulary's split pattern; within a
word the merges are applied best rank first from a priority queue over a doubly
linked list of symbols.  An entry whose symbols have changed since it was
queued is skipped when it comes up, so nothing is ever searched in the queue.
Decoding concatenates the vocabulary's strings.

The vocabulary is read on the driver and broadcast (its size does not depend on
the data).  Each worker remembers the words it has encoded, up to
``REMEMBERED_WORDS``.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.plans.tables import load

REMEMBERED_WORDS = 500_000
VOCABULARY_FILE = "byte_bpe_50k.json"
# Letters or digits with one space before them, English contractions, other
# marks, and white space, the last of it left for the word that follows.
_SPLIT = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PLACE_BITS = 40


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairVocabulary(dict):
    """Maps words to their token ids (little-endian unsigned 32-bit), encoding new words on first use."""

    def __init__(self, description: dict) -> None:
        super().__init__()
        model, before = description["model"], description["pre_tokenizer"] or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if model["type"] != "BPE" or description["normalizer"] or plain.items() - before.items():
            raise ValueError("only byte-level BPE vocabularies without normalisation or prefix space are supported")
        byte_of = byte_characters()
        strings = {i: bytes(byte_of[c] for c in s) for s, i in model["vocab"].items()}
        self.bytes = [0] * 256
        for character, byte in byte_of.items():
            self.bytes[byte] = model["vocab"][character]
        # Two ids side by side in one number lead to the rank of their merge.
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[model["vocab"][left] << 32 | model["vocab"][right]] = rank
            self.merged.append(model["vocab"][left + right])
        self.added = {t["content"]: t["id"] for t in description["added_tokens"]}
        strings.update({i: s.encode() for s, i in self.added.items()})
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]

    def __reduce__(self):
        # Workers start with an empty memory of words.
        return _restored, (self.__dict__,)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = np.array(self.encode_word(word.encode()), dtype="<u4").tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode_word(self, word: bytes) -> list[int]:
        """Merge a word's bytes, lowest rank first and leftmost among equals."""
        symbols = [self.bytes[b] for b in word]
        rank_of, place = self.ranks.get, (1 << _PLACE_BITS) - 1
        # A queue entry is a number: the rank, then the place of the left symbol.
        queue = []
        for i in range(len(word) - 1):
            rank = rank_of(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                queue.append(rank << _PLACE_BITS | i)
        if not queue:
            return symbols
        heapq.heapify(queue)
        following = [*range(1, len(word)), -1]
        preceding = [*range(-1, len(word) - 1)]
        while queue:
            entry = heapq.heappop(queue)
            left, rank = entry & place, entry >> _PLACE_BITS
            right = following[left]
            if symbols[left] < 0 or right < 0 or rank_of(symbols[left] << 32 | symbols[right]) != rank:
                continue
            merged = symbols[left] = self.merged[rank]
            symbols[right] = -1
            after, before = following[right], preceding[left]
            following[left] = after
            if after >= 0:
                preceding[after] = left
                rank = rank_of(merged << 32 | symbols[after])
                if rank is not None:
                    heapq.heappush(queue, rank << _PLACE_BITS | left)
            if before >= 0:
                rank = rank_of(symbols[before] << 32 | merged)
                if rank is not None:
                    heapq.heappush(queue, rank << _PLACE_BITS | before)
        return [s for s in symbols if s >= 0]


def _restored(state: dict) -> BytePairVocabulary:
    vocabulary = BytePairVocabulary.__new__(BytePairVocabulary)
    vocabulary.__dict__.update(state)
    return vocabulary


def read_vocabulary(path: str | None = None) -> BytePairVocabulary:
    """Read a vocabulary file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return BytePairVocabulary(json.load(file))


def encode_text(vocabulary: BytePairVocabulary, text: str) -> bytes:
    """Token ids of a text; added tokens written out in it get their own ids."""
    find = regex.compile(_SPLIT).findall
    if not any(token in text for token in vocabulary.added):
        return b"".join(map(vocabulary.__getitem__, find(text)))
    longest_first = sorted(vocabulary.added, key=len, reverse=True)
    out = []
    for part in re.split("(" + "|".join(map(re.escape, longest_first)) + ")", text):
        if part in vocabulary.added:
            out.append(vocabulary.added[part].to_bytes(4, "little"))
        else:
            out.extend(map(vocabulary.__getitem__, find(part)))
    return b"".join(out)


def decode_ids(vocabulary: BytePairVocabulary, ids: bytes) -> str:
    """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id, token_ids, decoded`` of every row of ``docs`` (doc_id, text).

    ``token_ids`` holds the ids as little-endian unsigned 32-bit numbers, as
    training files do; ``decoded`` is the text that they decode to.  A null or
    empty text has no tokens.  Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(texts: pd.Series) -> pd.DataFrame:
        ids = [encode_text(shared.value, text) for text in texts]
        return pd.DataFrame({"token_ids": ids, "decoded": [decode_ids(shared.value, i) for i in ids]})

    encoded = F.pandas_udf(encode, "token_ids binary, decoded string")(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Encoded documents with their number of tokens and hashes of ids and decoded text, which is dropped."""
    return encoded.select(
        "doc_id",
        F.floor(F.length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and hashes of all documents, encoded and decoded again."""
    return with_digests(encode_documents(load(spark, tables_dir, "documents"))).drop("token_ids")
