"""Token alignment against whole-text encoding and all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wardflow.llm import token_alignment as ta

TEXTS = ["Hello, World's  end ", None, "", " ", "a\n\nb \t c", "<|endoftext|> <s> </s>", "é É 日本語テキスト 😀 x",
         "a▁b", "▁", "word " * 3_000, " " * 700 + "x" + "=" * 999, "don't stop. " * 9, "same text", "same text", "\x00 ﬁ ́a"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def encoded_whole(text: str | None, first: Tokenizer, second, letters: dict[str, int]) -> tuple[list, list]:
    """Ids and bytes of each token of both tokenizers; nothing if the tokens do not spell the text."""
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] \
        if text else []
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
          else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)] if text else []
    spelled = {b"".join(t for _, t in tokens) for tokens in (a, b)}
    return (a, b) if text and spelled == {(" " + text).encode()} else ([], [])


def test_documents_match_all_pairs_of_tokens(spark, paths, monkeypatch):
    monkeypatch.setattr(ta, "LARGE_GROUP", 64)
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    # The letters that stand for bytes: printable ones for themselves, the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(i): i for i in plain} | {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in plain)}
    want, linked = [], []
    for text in TEXTS:
        a, b = encoded_whole(text, first, second, letters)
        ends = [np.cumsum([len(t) for _, t in tokens], dtype=int).tolist() for tokens in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for (i, _), e in zip(tokens, own) if low < e <= high] for tokens, own in ((a, ends[0]), (b, ends[1])))
                  for low, high in zip([0, *cuts], cuts)]
        linked.append(Counter((i, j) for x, y in groups for i in x for j in y))
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want.append([len(a), len(b), len(groups), linked[-1].total(), hashlib.sha256(written.encode()).hexdigest() if a else ""])
    counts = Counter(pair for links in linked for pair in links)
    top: dict[int, int] = {}
    for (i, _), n in counts.items():
        top[i] = max(top.get(i, 0), n)
    for row, links in zip(want, linked):
        row += [sum(n for p, n in links.items() if counts[p] == top[p[0]]), sum(n * counts[p] for p, n in links.items())]

    docs = spark.createDataFrame([(i // 2, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row int, a string")
    aligned = ta.align_tokens(docs, *paths)
    table = ta.pair_counts(aligned)
    assert {((r.a_id, r.b_id), r.docs) for r in table.collect()} == set(counts.items())
    checksums = {r.row: r for r in ta.group_checksums(aligned).collect()}
    for most_pairs in (10**6, 50):
        scores = {r.row: r for r in ta.score_links(aligned, table, most_pairs).collect()}
        found = [[r.doc_id, r.n_a, r.n_b, r.n_groups, checksums[r.row].n_links, checksums[r.row].groups_sha256,
                  *((scores[r.row].n_best, scores[r.row].count_sum) if r.row in scores else (0, 0))]
                 for r in aligned.collect()]
        assert sorted(found) == sorted([i // 2, *row] for i, row in enumerate(want))
    assert ta.align_tokens(docs.limit(0), *paths).count() == 0


def test_common_ends_of_random_lists():
    rng = random.Random(2)
    for _ in range(300):
        ends: list[list[int]] = [[], []]
        starts, offset = [], 0
        for _ in range(rng.randint(1, 5)):
            starts.append(len(ends[0]))
            n = rng.randint(1, 30)
            for own in ends:
                own += sorted({offset + n, *(offset + rng.randint(1, n) for _ in range(rng.randint(0, 20)))})
            offset += n
        a, b = ta.common_ends(*map(np.array, (*ends, starts)), stretch=rng.choice([1, 2, 3, 256]))
        both = sorted(set(ends[0]) & set(ends[1]))
        assert a.tolist() == [ends[0].index(e) + 1 for e in both]
        assert b.tolist() == [ends[1].index(e) + 1 for e in both]
