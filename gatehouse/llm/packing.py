"""Pack tokenised documents into fixed-length training sequences that waste little room.

1. Every document becomes token ids followed by one end id; documents longer than a sequence
   are cut into whole sequences and a rest.
2. Only the number of pieces of each length is counted. Best fit, longest first, is played
   over those counts: its steps place *runs* of equal pieces into runs of equal sequences,
   so the plan's size depends on the sequence length and never on the corpus.
3. Pieces are numbered within their length and take the planned slot of that number by a join.
"""

from __future__ import annotations

import bisect
import functools
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.shared import ROWS_PER_BUCKET, running_sum, send_fewer_texts, settled, table

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 500_000
MARKS = ".,;:!?#$%&*"
# Byte-level models spell a byte that is no visible Latin-1 character as a letter from U+0100 on.
UNSEEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 0x100 + n for n, byte in enumerate(UNSEEN)}
PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLAN = "length long, first long, until long, per_sequence long, first_sequence long, room_used long"


class WordIds(dict):
    """Word to token ids (little-endian 32-bit), found when first asked for.

    The tokenizer lower-cases, never joins characters across a blank or line feed, and splits
    a letter or digit from the marks behind it. So a text's ids are those of its words in a
    row, and many words share the ids of their stem. The first ``KNOWN_WORDS`` words, which
    hold the frequent ones, are remembered.
    """

    def __init__(self, path: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        stem, lower = word.rstrip(MARKS), word.lower()
        if stem != word and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif lower != word and "Σ" not in word:  # whose lower case depends on the place in the word
            ids = self[lower]
        elif lower == word and word.isalpha() and unicodedata.is_normalized("NFC", word):
            # One stretch of letters needs only the tokenizer's model, at a third of the time.
            spelled = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(1)
def word_ids(path: str) -> WordIds:
    """One per Python worker, so that its words serve the worker's later tasks too."""
    return WordIds(path)


def cut_documents(
    documents: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Token ids of every document's whole text, cut into pieces of at most one sequence.

    Reads ``doc_id`` and ``text`` only. Returns doc_id, piece (from 0), start (ids of the
    document before it), length and ids (little-endian unsigned 32-bit). A null or empty text
    is one piece that holds the end id. Repeated rows give repeated pieces.
    ``tokenizer_path`` defaults to the word tokenizer in the folder TOKENIZER_DIR.
    """
    width, end = 4 * sequence_tokens, end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = known.of_text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    send_fewer_texts(documents)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts of lengths, longest first.

    Each row places the pieces of one length numbered ``first`` to ``until`` (exclusive):
    ``per_sequence`` of them side by side in each sequence from ``first_sequence`` on, behind
    the ``room_used`` tokens already there.
    """
    plan, made = [], 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, how many)
    rooms: list[int] = []  # the rooms that have runs, in order

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_runs:
                bisect.insort(rooms, room)
            open_runs.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, first, many = capacity, made, -(-(total - placed) // (capacity // length))
                made += many
            each = room // length
            full = min(many, (total - placed) // each)
            if full:
                plan.append((length, placed, placed + full * each, each, first, capacity - room))
                placed += full * each
                leave(room - each * length, first, full)
            rest = total - placed
            if full < many and rest:  # fewer than a sequence would take: one more run of one
                plan.append((length, placed, total, rest, first + full, capacity - room))
                placed = total
                leave(room - rest * length, first + full, 1)
                full += 1
            leave(room, first + full, many - full)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence_id and its offset there; other columns are carried along.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``); names used by the plan
    (``bucket``, ``one``, ``number`` and the like) are taken. Sequences have no gaps before their last token.
    """
    pieces = settled(pieces)
    # At most ``capacity`` rows, whatever the corpus.
    counts = {r["length"]: r["many"] for r in pieces.groupBy("length").agg(F.count("*").alias("many")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLAN)
    buckets = pieces.sparkSession.createDataFrame(
        [(length, 1 + many // ROWS_PER_BUCKET) for length, many in counts.items()], "length long, buckets long")
    dealt = pieces.join(F.broadcast(buckets), "length").withColumns(
        {"bucket": F.pmod(F.xxhash64("doc_id", "piece"), F.col("buckets")), "one": F.lit(1)})
    numbered = running_sum(dealt, "length", "bucket", [F.col("doc_id"), F.col("piece")], "one", "number")
    slot = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), "length")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("until")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("room_used") + slot % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row per piece, its ids as a checksum."""
    pieces = cut_documents(table(spark, tables_dir, "documents", "doc_id", "text"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
