"""Remove passages that repeat across documents, found by recompression.

Recompression shortens a text round by round: runs of one symbol, then pairs of neighbours
of opposite kinds, are replaced by new symbols. A new symbol's name is a digest of what it
stands for, so the same name means the same words everywhere, and equal passages get equal
symbols but for those near their ends.

1. Each task recompresses its texts. For every window of ``window_words`` words it
   picks the highest-level symbol that the window's own words determine. Neighbouring
   windows share their symbol, and equal windows always have equal ones.
2. Windows travel to the task of their symbol, where equal ones are verified by digest, and
   those that also start in a document with a smaller id are reported. What a task can decide among its own texts
   it does not send: a passage that is in a third of all documents is sent once per
   stretch of texts, not once per document.
3. Reported windows are gathered per document and their words cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.shared import table

WINDOW_WORDS = 13
PAIR_ROUNDS = 3
STRETCH_CHARS = 8_000_000
DIGEST_BYTES = 6  # beside the symbol's own 8
NO_ID = np.iinfo(np.int64).max  # rows without an id count as later than all others

WINDOWS = pa.schema([("symbol", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()),
                     ("windows", pa.int32()), ("digests", pa.binary())])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit names (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of the pair of two names."""
    return mixed(mixed(a) * np.uint64(3) + b)


class Symbols:
    """The symbols of one level over a row of texts.

    ``low`` and ``high`` bound the words on which a symbol's making depended. Words before
    and behind each text are strangers to it, so symbols that depended on a text's end reach beyond it.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.name, self.text = words, text
        self.low = np.arange(len(words))
        self.high = self.low + 1

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Words on which the symbols before and behind each one depend."""
        same = self.text[1:] == self.text[:-1]
        before = np.append(self.low[:1] - 1, np.where(same, self.low[:-1], self.low[1:] - 1))
        behind = np.append(np.where(same, self.high[1:], self.high[:-1] + 1), self.high[-1:] + 1)
        return before, behind

    def take(self, first: np.ndarray, last: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.name, self.text = name, self.text[first]
        self.low, self.high = np.minimum(low[first], low[last]), np.maximum(high[first], high[last])

    def name_runs(self) -> None:
        new = np.append(True, (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        many = (last - first + 1).astype(np.uint64)
        name = np.where(many > 1, joined(self.name[first], many), self.name[first])
        self.take(first, last, name, *self.neighbours())

    def name_pairs(self, round_no: int) -> None:
        """Join each symbol of the left kind with one of the right kind behind it."""
        left = mixed(self.name + np.uint64(round_no)) >> np.uint64(63) == 1
        pair = np.append(left[:-1] & ~left[1:] & (self.text[1:] == self.text[:-1]), False)
        second = np.append(False, pair[:-1])
        before, behind = self.neighbours()
        low = np.where(left | second, self.low, np.minimum(self.low, before))
        high = np.where(~left | pair, self.high, np.maximum(self.high, behind))
        first = np.flatnonzero(~second)
        last = first + pair[first]
        name = np.where(pair[first], joined(self.name[first], self.name[last]), self.name[first])
        self.take(first, last, name, low, high)

    def strongest(self, words: int, window: int) -> np.ndarray:
        """For a window at each word, the largest mixed name among symbols it determines (0: none)."""
        size = words + window + 2
        starts = np.arange(words)
        from_symbol = np.cumsum(np.bincount(np.maximum(self.low, -1) + 1, minlength=size))[starts]
        to_symbol = np.cumsum(np.bincount(self.high, minlength=size))[starts + window]
        many = to_symbol - from_symbol
        best, most, span = np.zeros(words, np.uint64), mixed(self.name) | np.uint64(1), 1
        while span <= window:
            here = np.flatnonzero((many >= span) & (many < 2 * span))
            best[here] = np.maximum(most[from_symbol[here]], most[to_symbol[here] - span])
            most = np.maximum(most[:-span], most[span:]) if len(most) > span else most[:0]
            span *= 2
        return best


def window_digests(words: np.ndarray, window: int) -> np.ndarray:
    """A digest of the ``window`` words from each word on (as far as there are so many)."""
    total, power = np.zeros(max(len(words) - window + 1, 0), np.uint64), words
    done, span = 0, 1  # ``power`` has digests of ``span`` words
    while done < window:
        if window & span:
            total = joined(total, power[done:done + len(total)])
            done += span
        power = joined(power[:-span], power[span:]) if len(power) > span else power[:0]
        span *= 2
    return total


def anchors(words: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """For a window at each word, the name of the highest-level symbol that it determines."""
    symbols = Symbols(words, text)
    best = symbols.strongest(len(words), window)
    symbols.name_runs()
    for round_no in range(PAIR_ROUNDS + 1):
        if round_no:
            symbols.name_pairs(round_no)
        higher = symbols.strongest(len(words), window)
        best = np.where(higher > 0, higher, best)
    return best


def runs(*keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of stretches where ``at`` counts up and the keys stay equal."""
    new = at[1:] != at[:-1] + 1
    for key in keys:
        new |= key[1:] != key[:-1]
    first = np.flatnonzero(np.append(np.ones(min(len(at), 1), bool), new))
    return first, np.diff(np.append(first, len(at)))


def repeated(group: list[np.ndarray], doc: np.ndarray) -> np.ndarray:
    """Which rows have a row with equal keys and a smaller document."""
    order = np.lexsort([doc, *group])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([key[order][1:] != key[order][:-1] for key in group])
    first = np.flatnonzero(new)
    least = np.repeat(doc[order][first], np.diff(np.append(first, len(order))))
    found = np.zeros(len(order), bool)
    found[order] = doc[order] > least
    return found


def open_windows(texts: list[bytes], doc_ids: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    """The windows of some texts: repeats among them decided, the rest by symbol with digests."""
    from xxhash import xxh64_intdigest
    from zlib import crc32

    split = [np.fromiter(map(xxh64_intdigest, text.split()), np.uint64) for text in texts]
    sizes = np.array([len(w) for w in split])
    words = np.concatenate(split)
    if len(words) < window:
        return
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    digest = window_digests(words, window)
    whole = np.flatnonzero(text[:len(digest)] == text[window - 1:])
    symbol = anchors(words, text, window)[whole].view(np.int64)
    digest, text, at = digest[whole], text[whole], at[whole]
    doc = doc_ids[text]
    place = np.array([crc32(t) for t in texts], np.int64)[text] << 31 | at
    known = repeated([digest], doc)
    if known.any():
        rows = np.flatnonzero(known)
        first, many = runs(text[rows], at=at[rows])
        rows = rows[first]
        # Decided rows need no symbol; their own place deals them out evenly.
        yield pa.record_batch([place[rows], doc[rows], place[rows], pa.array(many, pa.int32()),
                               pa.nulls(len(rows), pa.binary())], schema=WINDOWS)
    rows = np.flatnonzero(~known)
    first, many = runs(text[rows], symbol[rows], at=at[rows])
    ends = np.append(0, np.cumsum(many)) * DIGEST_BYTES
    packed = digest[rows].view(np.uint8).reshape(-1, 8)[:, :DIGEST_BYTES].tobytes()
    binary = pa.Array.from_buffers(pa.binary(), len(many), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
    rows = rows[first]
    yield pa.record_batch([symbol[rows], doc[rows], place[rows], pa.array(many, pa.int32()), binary], schema=WINDOWS)


def windows_of(window: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            held, first, chars = [], 0, 0
            for n, text in enumerate(batch["text"], 1):
                held.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
                chars += len(held[-1])
                if chars > STRETCH_CHARS or n == len(ids):
                    yield from open_windows(held, ids[first:n], window)
                    held, first, chars = [], n, 0

    return read


def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Report windows whose digest a smaller document has under the same symbol.

    Rows come sorted by symbol and document. Of the last symbol, the windows seen are held for the next batch.
    """
    held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)]
    for batch in batches:
        decided = batch.filter(batch["digests"].is_null())
        yield decided.select(["doc_id", "place", "windows"])
        batch = batch.filter(batch["digests"].is_valid())
        if not len(batch):
            continue
        many = batch["windows"].to_numpy()
        row = np.repeat(np.arange(len(many)), many)
        packed = np.frombuffer(b"".join(batch["digests"].to_pylist()), np.uint8).reshape(-1, DIGEST_BYTES)
        digest = np.zeros((len(packed), 8), np.uint8)
        digest[:, :DIGEST_BYTES] = packed
        symbol, doc = batch["symbol"].to_numpy()[row], batch["doc_id"].to_numpy()[row]
        place = batch["place"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        symbol, digest, doc = (np.concatenate(x) for x in zip(held, (symbol, digest.view(np.uint64).ravel(), doc)))
        old = len(held[0])
        found = np.flatnonzero(repeated([digest, symbol], doc)[old:])
        first, length = runs(doc[old:][found], at=place[found])
        found = found[first]
        yield pa.record_batch([doc[old:][found], place[found], pa.array(length, pa.int32())], ["doc_id", "place", "windows"])
        last = symbol == symbol[-1]
        seen, first = np.unique(digest[last], return_index=True)  # the first has the smallest document
        held = [np.full(len(seen), symbol[-1]), seen, doc[last][first]]


def shrink(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, as whole texts have to travel to what was found in them."""
    from zlib import crc32

    from zstandard import ZstdCompressor

    small = ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [(text.as_py() or "").encode("utf-8", "surrogatepass") for text in batch["text"]]
        yield pa.record_batch([batch["doc_id"], pa.array(map(crc32, texts), pa.int64()),
                               pa.array(map(small, texts), pa.binary())], ["doc_id", "crc", "packed"])


def cut_out(window: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdDecompressor

        full = ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, found in zip(batch["packed"], batch["found"]):
                words = full(packed.as_py()).split()
                keep = np.ones(len(words) + 1, np.int64)
                if found.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    for run in found.as_py():
                        change[run["start"]] += 1
                        change[run["start"] + run["windows"] + window - 1] -= 1
                    keep = np.cumsum(change) == 0
                kept = [w for w, k in zip(words, keep.tolist()) if k] if found.is_valid else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            if rows:
                n_words, n_removed, kept = zip(*rows)
                yield pa.record_batch([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                       pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return cut


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the passages that a document with a smaller id holds too.

    Reads doc_id and text. A word goes if some window of ``window_words`` consecutive words
    that covers it also starts in a document with a smaller doc_id. Returns doc_id, n_words,
    n_removed and kept (the other words, joined by single spaces). Null texts have no words.
    Rows without an id count as later than all others, rows with equal ids as one document.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sent = documents.mapInArrow(windows_of(window_words), "symbol long, doc_id long, place long, windows int, digests binary")
    found = (
        sent.repartition("symbol").sortWithinPartitions("symbol", "doc_id")
        .mapInArrow(verify, "doc_id long, place long, windows int")
        .groupBy(F.col("doc_id").alias("id"), F.shiftright("place", 31).alias("text_crc"))
        .agg(F.collect_list(F.struct(F.col("place").bitwiseAND((1 << 31) - 1).alias("start"), "windows")).alias("found"))
    )
    texts = documents.mapInArrow(shrink, "doc_id long, crc long, packed binary")
    same = (F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("id")) & (F.col("crc") == F.col("text_crc"))
    return texts.join(found, same, "left").select("doc_id", "packed", "found").mapInArrow(
        cut_out(window_words), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document other documents hold too, and a digest of what is left."""
    left = remove_repeats(table(spark, tables_dir, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
