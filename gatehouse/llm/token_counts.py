"""Count word pieces of texts without building the pieces.

A word is split greedily: always the longest vocabulary piece that fits next. A trie of the
pieces reads each letter once. Where it cannot go on, a failure link leads to the state that greedy
splitting would have reached, and the node holds how many pieces are complete by then.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.shared import table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
KNOWN_WORDS = 500_000
# Letters, single digits, and other marks are words of their own.
PARTS = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class PieceCounts(dict):
    """Number of pieces by text between blanks, found when first asked for.

    A piece that may only end a word has ``WORD_END`` behind it; others may not end one. A word that
    the vocabulary cannot spell counts as one piece.
    """

    def __init__(self, vocabulary: Iterable[str], spell=lambda part: part):
        super().__init__()
        import regex

        self.parts, self.spell = regex.compile(PARTS).findall, spell
        self.next: list[dict[str, int]] = [{}]
        whole = set()
        for piece in vocabulary:
            node = 0
            for letter in self.letters(piece.removesuffix(WORD_END)) if piece.endswith(WORD_END) else piece:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                node = self.next[node][letter]
            if node:
                whole.add(node)
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            for node in level:
                for letter, child in self.next[node].items():
                    if child in whole:
                        self.link[child], self.popped[child] = 0, 1
                    else:
                        self.link[child], self.popped[child] = self.leave(node, letter)
            level = [child for node in level for child in self.next[node].values()]

    @staticmethod
    def letters(word: str) -> list[str]:
        """The word's letters, the last one marked as its end."""
        return [*word[:-1], word[-1:] + WORD_END]

    def leave(self, node: int, letter: str) -> tuple[int | None, int]:
        """Follow links from a node until the letter fits; the state behind it and the pieces completed."""
        popped, state = self.popped[node], self.link[node]
        while state is not None and letter not in self.next[state]:
            popped, state = popped + self.popped[state], self.link[state]
        return (None, 0) if state is None else (self.next[state][letter], popped)

    def pieces(self, word: str) -> int:
        """Number of pieces of one word."""
        total = state = 0
        for letter in self.letters(word):
            if letter in self.next[state]:
                state = self.next[state][letter]
            else:
                state, popped = self.leave(state, letter)
                total += popped
                if state is None:
                    return 1
        while state:
            total, state = total + self.popped[state], self.link[state]
        return 1 if state is None else total

    def __missing__(self, text: str) -> int:
        parts = self.parts(unicodedata.normalize("NFC", text).lower())
        many = sum(self.pieces(self.spell(part)) for part in parts)
        if len(self) < KNOWN_WORDS:
            self[text] = many
        return many


@functools.lru_cache(1)
def piece_counts(path: str) -> PieceCounts:
    """Counts with the vocabulary of a tokenizer file whose pieces spell UTF-8 bytes as letters."""
    unseen = [*range(0x21), *range(0x7F, 0xA1), 0xAD]  # bytes spelled as letters from U+0100 on
    letters = {byte: 0x100 + n for n, byte in enumerate(unseen)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return PieceCounts(vocabulary, lambda part: part.encode("utf-8", "surrogatepass").decode("latin-1").translate(letters))


def count_tokens(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row's whole text.

    Words lie between blanks. Null, empty and blank texts have none. Other columns are not read,
    repeated rows are counted each. ``vocabulary_path`` defaults to the word tokenizer in the folder TOKENIZER_DIR.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = piece_counts(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).__getitem__
        for batch in batches:
            split = ((text.as_py() or "").split() for text in batch["text"])
            words, tokens = zip(*((len(words), sum(map(many, words))) for words in split)) if len(batch) else ((), ())
            yield pa.record_batch([batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                  ["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pieces of every document."""
    return count_tokens(table(spark, tables_dir, "documents", "doc_id", "text"))
