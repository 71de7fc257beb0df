"""Token alignment against both tokenizers run on whole texts and a walk over their tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
ALIGNER = alignment.Aligner(os.path.join(FOLDER, alignment.BYTE_TOKENIZER_FILE), os.path.join(FOLDER, alignment.PIECE_TOKENIZER_FILE))
# Made up for the tests.
TEXTS = [
    "A plain line.", "héllo  wörld 😀漢字 a\n b\tc", " leading and trailing ", "<s> </s> <|endoftext|> <0x41>", "don't  we'll 's",
    "one ▁ mark", "\n\n", "", None, "a　b á ´ \u0000", "A plain line.", "word " * 300, "x" * 5000,
]


def walk(text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Tokens of both sides, groups and links of a whole text, found one by one."""
    whole = f" {text}".encode()
    a = ALIGNER.by_bytes.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = ALIGNER.by_pieces.encode(text) if text else []
    if any(b"".join(side[n] for n in ids) != whole for side, ids in ((ALIGNER.a_bytes, a), (ALIGNER.b_bytes, b))):
        return 0, 0, [], []
    links, groups, now, i, j = [], [], ([], []), 0, 0
    a_end = b_end = 0
    for at in range(len(whole)):
        if at == a_end:
            now[0].append(a[i])
            a_end, i = a_end + len(ALIGNER.a_bytes[a[i]]), i + 1
        if at == b_end:
            now[1].append(b[j])
            b_end, j = b_end + len(ALIGNER.b_bytes[b[j]]), j + 1
        if not links or links[-1] != (i, j):
            links.append((i, j))
        if at + 1 == a_end == b_end:
            groups.append("|".join(",".join(map(str, ids)) for ids in now))
            now = [], []
    return len(a), len(b), groups, [(a[i - 1], b[j - 1]) for i, j in links]


def digest(groups: list[str]) -> str:
    return hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é漢😀\n \t'1.▁   s") | st.characters(codec="utf-8"), max_size=30), max_size=6))
def test_words_align_as_whole_texts_do(texts):
    for text, found in zip(texts, ALIGNER.of_texts(texts)):
        n_a, n_b, groups, links = walk(text)
        assert found[:5] == (n_a, n_b, len(groups), len(links), digest(groups))


def expected(texts: list[str | None]) -> list[tuple]:
    walked = [walk(text) for text in texts]
    counts = Counter(link for *_, links in walked for link in links)
    highest: dict[int, int] = {}
    for (_, b), many in counts.items():
        highest[b] = max(many, highest.get(b, 0))
    return [(n, n_a, n_b, len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links),
             sum(map(counts.__getitem__, links)), digest(groups)) for n, (n_a, n_b, groups, links) in enumerate(walked)]


def test_counts_over_all_texts_with_common_and_rare_pairs(spark):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    for common_pairs in (alignment.COMMON_PAIRS, 5):
        found = alignment.align_documents(documents, common_pairs=common_pairs)
        assert sorted(map(tuple, found.collect())) == expected(TEXTS)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    found = alignment.align_documents(documents).collect()
    assert [r.doc_id for r in found].count(1) == 2 and len({tuple(r)[1:] for r in found}) == 1 and len(found) == 3
    assert alignment.align_documents(documents.where("false")).count() == 0
