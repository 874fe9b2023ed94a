"""Byte-pair encoding by last tokens, against merging and against the tokenizers library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wardflow.llm.pair_encoding import PairEncoder, PairVocabulary, decode_ids, encode_texts

ODD_TEXTS = ["", None, " \n", "Hello, World's it's 123 DON'T", "<|endoftext|>a<|startoftext|> b <|endoftext", "é É ΑΣ İİ",
             "a b \u0085 c\x1fd", "aaaaaaa aaaa", "ﬁ ́a", "日本語テキスト 😀", "!!!???..." * 30, "x" * 3_000, "same", "same"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merged(word: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Plain byte-pair encoding: join the leftmost pair of the lowest rank until none is left."""
    while True:
        found = [(ranks[pair], i) for i, pair in enumerate(zip(word, word[1:])) if pair in ranks]
        if not found:
            return word
        i = min(found)[1]
        word = [*word[:i], word[i] + word[i + 1], *word[i + 2:]]


@pytest.mark.parametrize("suffix", ["", "$"])
def test_last_tokens_equal_merging(suffix):
    rng = random.Random(5)
    for _ in range(40):
        # A vocabulary learned from nothing: merges of random known tokens.
        tokens = list("abc") + [c + suffix for c in "abc" if suffix]
        merges: list[tuple[str, str]] = []
        while len(merges) < 12:
            a, b = rng.choice(tokens), rng.choice(tokens)
            if a + b not in tokens and (not suffix or suffix not in a):
                # A real merge table only joins tokens that its earlier merges leave side by side.
                ranks = {m: i for i, m in enumerate(merges)}
                letters = list((a + b).removesuffix(suffix) if suffix else a + b)
                if suffix and b.endswith(suffix):
                    letters[-1] += suffix
                if merged(letters, ranks) == [a, b]:
                    merges.append((a, b))
                    tokens.append(a + b)
        vocabulary = PairVocabulary({"vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges,
                                     "end_of_word_suffix": suffix or None})
        ranks = {m: i for i, m in enumerate(merges)}
        for _ in range(200):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            want = merged([*word[:-1], word[-1] + suffix], ranks)
            assert [tokens[i] for i in vocabulary.encode(word)] == want


def test_ids_equal_the_library_on_random_texts(path):
    rng = random.Random(3)
    letters = "abcdeéÉ'sSt ...!\n\t ́<|>İΣ12٣日本😀ﬃ​\x1c\x00"
    texts = [*ODD_TEXTS, *("".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(5_000)),
             *("".join(rng.choices("thingerao ", k=60)) for _ in range(5_000))]
    found = [ids for run in PairEncoder(path).encode(pa.array(texts, pa.string())) for ids in run.to_pylist()]
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == [e.ids for e in whole]


def test_tables_are_encoded_and_decoded(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i % 12, t, "x", "y") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, ids string, decoded string")
    rows = decode_ids(encode_texts(docs, path), path).collect()
    want = [(i % 12, library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)]
    assert sorted((r.doc_id, r.ids) for r in rows) == sorted(want)
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in rows)
    odd = spark.createDataFrame([(None,), ([],), ([320, None, 10**6, -1, 321],)], "ids array<int>")
    assert [r.decoded for r in decode_ids(odd, path).collect()] == ["", "", library.decode([320, 321])]
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0
