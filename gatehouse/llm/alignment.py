"""Align the tokens that two tokenizers make of the same texts.

1. Texts are cut before every blank between two other characters, where neither tokenizer joins
   anything, so a word's alignment is worked out once and serves all its occurrences.
2. Within a word, both tokenizers' character spans say where tokens end. Only where one character is
   spread over several tokens, as multibyte characters and byte-fallback tokens are, do the tokens'
   decoded bytes place the ends within it.
3. Tokens whose bytes overlap are linked. Spark adds up how often each pair of ids is linked in all
   texts. The counts of the ``COMMON_PAIRS`` most frequent pairs then travel to the documents; those
   of rarer pairs are joined.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.packing import BYTE_LETTERS
from gatehouse.llm.shared import table
from gatehouse.session import new_store_root

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
KNOWN_WORDS = 400_000
TEXTS_AT_ONCE = 500
COMMON_PAIRS = 1 << 19
PAIRS_HELD = 1 << 21  # different pairs that a task counts before it hands them on
WORDS_AT_ONCE = 2_000

ALIGNED_COLUMNS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                   "pairs binary, times binary")
ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("groups", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])
RARE = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
WORD_START = re.compile(r"(?<=\S)(?= \S)")
# A link is held as its pair of ids and two bits: whether a token of the first or second tokenizer ends there.
ENDS_A, ENDS_B, MARKS = 2, 1, 2


def token_ends(spans: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    ``spans`` are the tokens' character spans, ``lengths`` the lengths of their decoded bytes, and ``places``
    holds the byte at which each character starts. A token that ends inside a character ends its own length
    behind the token before it.
    """
    starts, stops = spans.T
    clean = starts < stops
    clean[:-1] &= starts[1:] >= stops[:-1]
    decoded = np.cumsum(lengths)
    before = np.maximum.accumulate(np.where(clean, np.arange(len(clean)), -1))
    ends = np.where(clean, places[stops], decoded)
    after = ~clean & (before >= 0)
    ends[after] += (ends - decoded)[before[after]]
    return ends


def spans_of(pairs: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(pairs), np.int64, 2 * len(pairs)).reshape(-1, 2)


class Aligner(dict):
    """Word (without the blank before it) to its links and its groups as text."""

    def __init__(self, byte_path: str, piece_path: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self.faulty: set[str] = set()  # words whose own bytes a tokenizer does not give back
        self.by_bytes = Tokenizer.from_file(byte_path)
        self.by_bytes.encode_special_tokens = True  # their strings are ordinary text
        self.by_pieces = SentencePieceProcessor(model_file=piece_path)
        letters = {chr(BYTE_LETTERS.get(byte, byte)): byte for byte in range(256)}
        vocabulary = self.by_bytes.get_vocab()
        self.a_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, n in vocabulary.items():
            self.a_bytes[n] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = map(self.by_pieces.id_to_piece, range(self.by_pieces.vocab_size()))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.by_pieces.is_byte(n) else piece.replace("▁", " ").encode()
                        for n, piece in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([*map(len, side)]) for side in (self.a_bytes, self.b_bytes))
        # Each id as text, with the mark behind it: first within a group of tokens, then at its end.
        self.spelled = [f"{n}{mark}" for many, last in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";"))
                        for n in range(many) for mark in (",", last)]
        self.spelled_lengths = np.array([*map(len, self.spelled)])

    def learn(self, words: set[str], loose: set[str]) -> None:
        """Align words, in as few calls as possible.

        Words that neither begin nor end with a blank keep their own tokens when they stand side by side; ``loose`` words do not.
        """
        plain = [*words - loose]
        runs = [plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        self.learn_runs(runs + [[word] for word in loose])

    def learn_runs(self, runs: list[list[str]]) -> None:
        texts = [" ".join(run) for run in runs]
        byte_tokens = self.by_bytes.encode_batch([" " + text for text in texts], add_special_tokens=False)
        # This tokenizer puts the first blank there itself.
        piece_tokens = self.by_pieces.encode(texts, return_type="offset_mapping", num_threads=1)
        for run, text, a, b in zip(runs, texts, byte_tokens, piece_tokens):
            a_ids, b_ids, whole = a.ids, b["ids"], b" " + text.encode()
            if any(b"".join(map(side.__getitem__, ids)) != whole for side, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
                if len(run) == 1:
                    self.faulty.add(run[0])
                    self[run[0]] = b"", ""
                else:  # find the words at fault
                    self.learn_runs([run[:len(run) // 2], run[len(run) // 2:]])
                continue
            points = np.frombuffer((" " + text).encode("utf-32-le"), np.uint32)
            places = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
            a_ids, b_ids = np.array(a_ids), np.array(b_ids)
            a_ends = token_ends(spans_of(a.offsets), self.a_lengths[a_ids], places)
            b_ends = token_ends(spans_of(b["offsets"]) + 1, self.b_lengths[b_ids], places)
            word_ends = places[[*accumulate(1 + len(word) for word in run)]]
            self.update(zip(run, zip(self.links(a_ids, a_ends, b_ids, b_ends, word_ends), self.groups(a_ids, a_ends, b_ids, b_ends, word_ends))))

    def links(self, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray, word_ends: np.ndarray) -> list[bytes]:
        """The links of each word. Every place where a token of either side ends is the end of one overlap."""
        ends = np.union1d(a_ends, b_ends)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        pairs = a_ids[a_at] * len(self.b_bytes) + b_ids[b_at]
        held = (pairs << MARKS | ENDS_A * (a_ends[a_at] == ends) | ENDS_B * (b_ends[b_at] == ends)).tobytes()
        return slices(held, 8 * np.searchsorted(ends, word_ends, "right"))

    def groups(self, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray, word_ends: np.ndarray) -> list[str]:
        """The groups of each word as text: ids of the one side, then of the other, between places where both have a token's end."""
        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        spelled = np.concatenate([2 * a_ids + (both[a_group] == a_ends), 2 * (len(self.a_bytes) + b_ids) + (both[b_group] == b_ends)])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        spelled = spelled[order]
        ends = np.cumsum(self.spelled_lengths[spelled])
        tokens = np.searchsorted(a_ends, word_ends, "right") + np.searchsorted(b_ends, word_ends, "right")
        return slices("".join(map(self.spelled.__getitem__, spelled.tolist())), ends[tokens - 1])

    def of_texts(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: tokens of both sides, groups and links; the groups' digest; each linked pair of ids and how often."""
        cut = [text.split(" ") if text else [] for text in texts]
        new = set(chain.from_iterable(cut)).difference(self)
        if loose := uneven(new):
            # Only a blank between two other characters parts words.
            cut = [words if loose.isdisjoint(words) else [word[1:] for word in WORD_START.split(" " + text)]
                   for text, words in zip(texts, cut)]
            new = set(chain.from_iterable(cut)).difference(self)
            loose = uneven(new)
        self.learn(new, loose)
        for words in cut:
            if not words or self.faulty and not self.faulty.isdisjoint(words):
                yield 0, 0, 0, 0, "", b"", b""
                continue
            links, groups = zip(*map(self.__getitem__, words))
            links = np.frombuffer(b"".join(links), np.int64)
            a_ends, b_ends = links & ENDS_A != 0, links & ENDS_B != 0
            pairs, times = np.unique(links >> MARKS, return_counts=True)
            digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest()
            yield (np.count_nonzero(a_ends), np.count_nonzero(b_ends), np.count_nonzero(a_ends & b_ends), len(links), digest,
                   pairs.tobytes(), times.tobytes())
        for word in new if len(self) > KNOWN_WORDS else loose:
            del self[word]
        self.faulty.intersection_update(self)


def uneven(words: Iterable[str]) -> set[str]:
    """The words that are empty, or begin or end with a blank of any kind."""
    return {word for word in words if not word or word.strip() != word}


def slices(whole: bytes | str, ends: np.ndarray) -> list:
    ends = ends.tolist()
    return [whole[start:end] for start, end in zip([0, *ends], ends)]


@functools.lru_cache(1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One per Python worker, so that its words serve the worker's later tasks too."""
    return Aligner(byte_path, piece_path)


def align_texts(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Each text's counts of tokens, groups and links, its groups' digest, and its different pairs with their counts."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                aligned = zip(*known.of_texts([text or "" for text in part["text"].to_pylist()]))
                yield pa.record_batch([part["doc_id"], *map(pa.array, aligned, ALIGNED.types[1:])], schema=ALIGNED)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_COLUMNS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: (pair, many)."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, many = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            found, places = np.unique(np.concatenate([pairs, joined(batch["pairs"])]), return_inverse=True)
            many = np.bincount(places, np.concatenate([many, joined(batch["times"])])).astype(np.int64)
            pairs = found
            if len(pairs) > PAIRS_HELD:
                yield pa.record_batch({"pair": pairs, "many": many})
                pairs, many = pairs[:0], many[:0]
        yield pa.record_batch({"pair": pairs, "many": many})

    counted = aligned.select("pairs", "times").mapInArrow(add_up, "pair long, many long")
    return counted.groupBy("pair").agg(F.sum("many").alias("many"))


def joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def align_documents(documents: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None,
                    common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) on every whole text.

    Reads ``doc_id`` and ``text`` only; each row gives one row, repeated rows and null ids too. Returns doc_id,
    n_a and n_b (tokens), n_groups (stretches between places where both sides have a token's end), n_links (overlapping tokens),
    n_best (links whose pair is the most frequent one of its B id in all texts, ties included), count_sum (the
    counts of the links' pairs, added up) and groups_sha256, over text such as ``1,2|3;4|5,6``. A null or empty text, and one that
    a tokenizer does not give back byte for byte, has zeros and an empty digest.

    The tokenizers' paths default to files in the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    piece_tokenizer = piece_tokenizer or os.path.join(folder, PIECE_TOKENIZER_FILE)
    path = new_store_root(spark, "alignment")
    aligned = align_texts(documents, byte_tokenizer or os.path.join(folder, BYTE_TOKENIZER_FILE), piece_tokenizer)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    aligned = spark.read.parquet(f"{path}/texts")

    pair_counts(aligned).write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs").withColumn("b", F.col("pair") % pieces_in(piece_tokenizer))
    highest = counts.groupBy("b").agg(F.max("many").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "many", (F.col("many") == F.col("highest")).alias("best"))
    # Bounded by ``common_pairs``, whatever the corpus.
    common = counts.orderBy(F.desc("many"), "pair").limit(common_pairs).toPandas().sort_values("pair")
    table_of_common = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "many", "best")])

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, many, best = table_of_common.value
        for batch in batches:
            sums, rare = [], []
            for pairs, times in zip(batch["pairs"].to_pylist(), batch["times"].to_pylist()):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int64)
                at = np.searchsorted(known, pairs).clip(max=max(len(known) - 1, 0))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at, there = at[found], times[found]
                sums.append((int(there @ best[at]), int(there @ many[at])))
                rare.append([{"pair": pair, "times": n} for pair, n in zip(pairs[~found].tolist(), times[~found].tolist())])
            n_best, count_sum = zip(*sums) if sums else ((), ())
            yield pa.record_batch([batch["row"], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), pa.array(rare, RARE)],
                                  names=["row", "n_best", "count_sum", "rare"])

    summed = aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    if len(common) == common_pairs:
        rest = summed.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "pair").select(
            "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("many")).alias("count_sum"))
        summed = summed.select("row", "n_best", "count_sum").union(rest)
    summed = summed.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(summed, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def pieces_in(piece_tokenizer: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_tokenizer).vocab_size()


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tokenizers' tokens of all documents, aligned."""
    return align_documents(table(spark, tables_dir, "documents", "doc_id", "text"))
