"""Tokens, chunks, chunk pairs, negatives, truncation and encoding."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from wardflow.operators import samples as sm


def pairs(spark, n=6):
    words = ["fever", "cough", "rash", "pain", "nausea", "chills", "Ödem", "x1"]
    rows = []
    for d in range(n):
        adm = " ".join(words[(d + i) % len(words)] for i in range(40 + 13 * d)) + ", ok."
        dis = " ".join(words[(d * 3 + i) % len(words)] for i in range(35 + 29 * d))
        rows.append((d, adm, dis))
    return spark.createDataFrame(rows, "doc_id long, admission string, discharge string")


def test_tokenize_offsets_and_law(spark):
    df = spark.createDataFrame([(1, " Héllo,  wörld42 !\tx", "b")], "doc_id long, admission string, discharge string")
    r = sm.tokenize_pairs(df).where("side = 'admission'").first()
    assert r["tokens"] == ["héllo", ",", "wörld42", "!", "x"]
    assert r["offsets"] == [1, 6, 9, 17, 19]
    assert r["start_of_word"] == [True, False, True, True, True]
    assert "".join(r["tokens"]) == "".join(" Héllo,  wörld42 !\tx".lower().split())


def test_chunk_plan_example(spark):
    plan = spark.range(1).select(sm.chunk_plan(F.lit(101), F.lit(50)).alias("p")).first()["p"]
    assert [c["len"] for c in plan] == [34, 34, 33]
    assert [c["start"] for c in plan] == [0, 34, 68]


def test_even_chunks_laws(spark):
    tok = sm.tokenize_pairs(pairs(spark))
    chunks = sm.even_chunks(tok).collect()
    by = {}
    for c in chunks:
        by.setdefault((c["doc_id"], c["side"]), []).append(c)
    whole = {(r["doc_id"], r["side"]): r["tokens"] for r in tok.collect()}
    for k, cs in by.items():
        cs.sort(key=lambda c: c["chunk_no"])
        lens = [len(c["tokens"]) for c in cs]
        assert sum((c["tokens"] for c in cs), []) == whole[k]
        assert max(lens) - min(lens) <= 1 and lens == sorted(lens, reverse=True) and max(lens) <= 50


def test_chunk_counts_tokenize_each_text_once(spark):
    p = pairs(spark)
    counts = sm.chunk_counts(p)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 2
    built = Counter((r["doc_id"], r["side"]) for r in sm.even_chunks(sm.tokenize_pairs(p)).collect())
    assert {(r["doc_id"], s): r[c] for r in counts.collect() for s, c in (("admission", "a"), ("discharge", "d"))} == built


def test_pairs_and_negatives(spark):
    p = pairs(spark)
    counts = sm.chunk_counts(p)
    c = {r["doc_id"]: (r["a"], r["d"]) for r in counts.collect()}
    allp = sm.all_chunk_pairs(counts).collect()
    assert Counter(r["doc_id"] for r in allp) == {k: a * d for k, (a, d) in c.items()}
    aligned = sm.aligned_chunk_pairs(counts).collect()
    for k, (a, d) in c.items():
        rows = sorted((r for r in aligned if r["doc_id"] == k), key=lambda r: r["adm_chunk"])
        assert len(rows) == a
        first = [r["dis_chunk"] for r in rows[:min(a, d)]]
        assert len(set(first)) == len(first) and all(0 <= r["dis_chunk"] < d for r in rows)
    neg = sm.negative_pairs(sm.aligned_chunk_pairs(counts), counts).collect()
    assert len(neg) == len(aligned)
    assert all(r["neg_doc_id"] != r["doc_id"] and 0 <= r["neg_chunk"] < c[r["neg_doc_id"]][1] for r in neg)
    one = sm.chunk_counts(p.where("doc_id = 0"))
    assert sm.negative_pairs(sm.aligned_chunk_pairs(one), one).count() == 0


def brute_truncate(a, b, max_len):
    while a + b > max_len - 3:
        if a > b:
            a -= 1
        else:
            b -= 1
    return a, b


def test_truncation_equals_trimming(spark):
    cases = [(10, 10, 10), (2, 10, 10), (0, 0, 10), (600, 3, 512), (300, 300, 512), (7, 8, 10), (1, 1, 4)]
    df = spark.createDataFrame(cases, "a int, b int, m int")
    for (a, b, m) in cases:
        got = df.where(f"a = {a} and b = {b} and m = {m}").select(*sm.truncate_lengths(F.col("a"), F.col("b"), m)) \
            .first()
        assert tuple(got) == brute_truncate(a, b, m)


def test_encoding_lengths(spark):
    p = pairs(spark, 3)
    tok = sm.tokenize_pairs(p)
    vocab = sm.token_vocabulary(tok.select("tokens"))
    ids = [r["id"] for r in vocab.collect()]
    assert sorted(ids) == list(range(5, 5 + len(ids)))
    tp = p.select("doc_id", sm.tokens("admission").alias("adm_tokens"), sm.tokens("discharge").alias("dis_tokens"))
    enc = sm.encode_pairs(sm.truncate_pairs(tp, max_seq_len=64), vocab, 64).collect()
    for r in enc:
        assert len(r["input_ids"]) == len(r["padding_mask"]) == len(r["segment_ids"]) == 64
        assert r["input_ids"][0] == 2 and r["input_ids"].count(3) == 2
        assert r["label"] == 0
    samples = sm.pretraining_samples(p, max_seq_len=64).collect()
    assert Counter(r["label"] for r in samples)[0] == Counter(r["label"] for r in samples)[1]


def test_sequence_stats_by_hand(spark):
    # Lengths 3 + 2 + 3, 1 + 0 + 3 and 2 + 2 + 3 tokens; a full stop is a token of its own.
    rows = [("a b.", "c d", "train"), ("été", "", "train"), ("x-", "1 2", "val")]
    df = spark.createDataFrame(rows, "text_admission string, text_discharge string, split string")
    found = sorted(tuple(r) for r in sm.sequence_stats(df, max_seq_len=7).collect())
    assert found == [("train", 2, 8, 5.5, 0.5), ("val", 1, 7, 7.0, 1.0)]
