"""Token shards and embedding groups, against the plain tokenizer and all pairs."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa

from wardflow.llm.token_shards import WordTokenizer, read_token_shards, write_token_shards
from wardflow.llm.vector_duplicates import vector_duplicates
from wardflow.llm.wavelet_matrix import read_shard, write_shard
from wardflow.session import new_output_dir


def test_wavelet_matrix_access_count_and_find():
    rng = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 1), (5_000, 50_000), (4_097, 3)):
        ids = rng.integers(0, top, size).astype(np.uint32)
        one = np.array([size])
        matrix, _, counts = read_shard(write_shard(ids, one, one) + b"\n")
        assert (matrix.ids() == ids).all() and counts.tolist() == [size]
        for i in range(0, size, 701):
            token = int(ids[i])
            places = np.flatnonzero(ids == token)
            assert matrix[i] == token and matrix.count(token) == len(places)
            assert matrix.count(token, i) == int((ids[:i] == token).sum())
            assert [matrix.find(token, k) for k in (0, len(places) - 1, len(places))] == [places[0], places[-1], -1]


def test_token_shards_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["it's 'tis  a \n\n b  \n c", None, "", "×÷ a…. b", "日本語 x", "<|endoftext|> a", "don't.'s \"'s",
             "tab\t x \t y", "a b ²³", "word " * 30_000, "same", "same"]
    docs = spark.createDataFrame([(7 * i % 13, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    out = new_output_dir(spark, "shards")
    write_token_shards(docs.repartition(4), out, path, shard_ids=1_000)
    plain, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted((7 * i % 13, t) for i, t in enumerate(texts)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_shards(spark, out).collect())) == want


def test_white_space_is_encoded_as_in_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = WordTokenizer(path)
    runs = ["".join(r) for n in range(5) for r in itertools.product(" \n\t", repeat=n)]
    texts = ["a\n\nb", "a \n\nb", "a\n\n\n\nb", *[f"a{r}{end}" for end in ("b", ".", "'s", "") for r in runs], *runs, "b"]
    got = [part.tolist() for counts, ids in encoder.encode(pa.array(texts)) for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + 0.04 * rng.standard_normal(16)).tolist() for c in centres for _ in range(5)] + [centres[0].tolist()] * 60
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    got = {r["vec_id"]: r for r in vector_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    for i in range(len(vectors)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
    for i in range(len(vectors), len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
