"""Document fingerprints from content-defined chunks, and how much two texts share.

A gear hash of the last 16 bytes decides where a text is cut, so an edit moves only the cuts
near it. Cutting is normalised: cuts are rarer before the usual chunk length and more
frequent behind it, which keeps chunks of similar length. The fingerprint lists each distinct chunk's
digest and length; two texts share as many bytes as the chunks in both are long.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

LEAST, USUAL, MOST = 12, 32, 128  # bytes of a chunk
RARE, FREQUENT = 0xFC00, 0xF000  # bits that are 0 at a cut before and behind the usual length
ROWS_AT_ONCE = 500
GEAR = np.random.default_rng(2024).integers(0, 1 << 16, 256, np.uint16)


def cuts(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    gear = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):  # the sum over 16 bytes, each byte doubled once for every later one
        gear[span:] += gear[:-span] << np.uint16(span)
    frequent = np.flatnonzero(gear & FREQUENT == 0) + 1
    rare = (gear[frequent - 1] & RARE == 0).tolist()
    ends, start, size = [], 0, len(data)
    for end, strong in zip(frequent.tolist(), rare):
        while end - start > MOST:
            start += MOST
            ends.append(start)
        if end - start >= (LEAST if strong else USUAL):
            start = end
            ends.append(start)
    while size - start > MOST:
        start += MOST
        ends.append(start)
    return ends if start == size else [*ends, size]


@functools.lru_cache(8)
def fingerprint(text: str) -> str:
    """The distinct chunks of a text in order: 8 hexadecimal digits of digest and 2 of length each."""
    data = text.encode("utf-8", "surrogatepass")
    start, found = 0, {}
    for end in cuts(data):
        found[f"{crc32(data[start:end]):08x}{end - start:02x}"] = None
        start = end
    return "".join(found)


def chunks(mark: str) -> set[str]:
    return {mark[at:at + 10] for at in range(0, len(mark), 10)}


def length(found: Iterable[str]) -> int:
    return sum(int(chunk[8:], 16) for chunk in found)


def likeness(mark: str, other: str) -> float:
    """The share (0 to 1) of the shorter fingerprint's chunks, by length, that the other has too.

    1 if one text's chunks are all in the other, also for two empty texts; 0 if only one is empty.
    """
    if mark == other:
        return 1.0
    if not mark or not other:
        return 0.0
    a, b = chunks(mark), chunks(other)
    return length(a & b) / min(length(a), length(b))


def compare_versions(rows: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Replace text columns by fingerprints and by their likeness to the first.

    ``text`` becomes ``fingerprint``; each column ``v`` of ``versions`` becomes ``v_fingerprint`` and
    ``near_v``. Other columns stay, unless they have one of these names. Null texts count as empty.
    """
    texts = [text, *versions]
    made = ["fingerprint", *(f"{v}_fingerprint" for v in versions), *(f"near_{v}" for v in versions)]
    kept = [f.name for f in rows.schema if f.name not in (*texts, *made)]
    schema = StructType([rows.schema[c] for c in kept])
    for name in made:
        schema = schema.add(name, DoubleType() if name.startswith("near_") else StringType())

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (large.slice(at, ROWS_AT_ONCE) for large in batches for at in range(0, len(large), ROWS_AT_ONCE)):
            # Row by row, as neighbouring rows often hold the same texts.
            marks = [[fingerprint(t.as_py() or "") for t in row] for row in zip(*(batch[c] for c in texts))]
            near = [[likeness(row[0], mark) for mark in row[1:]] for row in marks]
            columns = [[row[n] for row in marks] for n in range(len(texts))]
            scores = [[row[n] for row in near] for n in range(len(versions))]
            yield pa.record_batch(
                [*(batch[c] for c in kept), *(pa.array(c, pa.string()) for c in columns),
                 *(pa.array(c, pa.float64()) for c in scores)], [*kept, *made])

    return rows.select(*kept, *texts).mapInArrow(compare, schema)


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every whole text."""
    return compare_versions(documents.select("doc_id", "text"), "text", [])
