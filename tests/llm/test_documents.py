"""Near-duplicates, decontamination, quality, mixing and line runs on small made-up documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.decontamination import MASKS, PASSAGE_WORDS, benchmark_passages, without_benchmark
from wardflow.llm.jobs import domain_labels
from wardflow.llm.line_runs import delete_repeated_runs
from wardflow.llm.mixing import domain_posteriors, drawn, mixing_rates
from wardflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from wardflow.llm.quality import accepted, score_quality
from wardflow.llm.shingles import shingle_sets

DOCS = "doc_id bigint, text string, source string, n bigint, id string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def frame(spark, texts):
    """Documents with extra columns, some named like the operators' own."""
    return spark.createDataFrame([(i, t, None, 7, "x") for i, t in texts], DOCS)


def test_shingle_sets_equal_plain_python():
    texts = ["A b\tc  d e", "", None, "one two", " \n ", "Été a B c", "a b c d a b c d"]

    def plain(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i: i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    assert [len(s) for s in shingle_sets(pa.array(texts), 4)] == [len(plain(t)) for t in texts]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3), (2, 1)]
    got = {r["id"]: r["component_id"] for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = [prose(rng, 80) for _ in range(6)]
    texts = [(i, None if i == 3 else "") for i in range(3, 5)] + [(5, "two words"), (6, "Two  words"), (7, " \t")]
    for k, words in enumerate(base):
        for copy in range(8):
            own = list(words)
            for _ in range(copy % 4):
                own[rng.randrange(80)] = "changed"
            texts.append((10 + 10 * k + copy, " ".join(own)))
    sets = {i: {tuple(w[j: j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
            for i, t in texts for w in [(t or "").lower().split()]}
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    docs = frame(spark, texts)
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if root[i] == i}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_tolerate_substitutions(spark):
    rng = random.Random(2)
    items = [prose(rng, 30), prose(rng, 14), prose(rng, 5)]
    changed = [w if i % 9 else "other" for i, w in enumerate(items[0])]
    texts = [(1, " ".join(prose(rng, 50) + changed + prose(rng, 50))), (2, "x, ".join(items[1]).replace("x, ", ", ").upper()),
             (3, " ".join(items[2])), (4, " ".join(prose(rng, 300))), (5, None), (6, ""),
             (7, " ".join(items[0][:12] + prose(rng, 30)))]
    benchmark = spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)] + [(8, None), (9, "")], "item_id bigint, text string")
    docs = frame(spark, texts)
    got = {(r["doc_id"], r["item_id"]): (r["first_word"], r["equal_words"])
           for r in benchmark_passages(docs, benchmark).collect()}
    assert got.pop((1, 0)) == (50, 26) and got.pop((2, 1)) == (0, 14) and got.pop((3, 2)) == (0, 5)
    assert set(got) <= {(7, 0)}
    assert {1, 2, 3}.isdisjoint(r["doc_id"] for r in without_benchmark(docs, benchmark).collect())
    assert benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_a_seed_fits_between_all_placements_of_unequal_words():
    for size in range(1, 2 * PASSAGE_WORDS):
        masks = MASKS[max(n for n in MASKS if n <= size)]
        read = [sum(1 << (at + i) for i, used in enumerate(m) if used == "1")
                for m in masks for at in range(size - len(m) + 1)]
        changed = np.array([sum(1 << i for i in places) for places in itertools.combinations(range(size), size // 5)])
        assert np.any([changed & r == 0 for r in read], axis=0).all(), size


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions.
    items = ["Who wrote it?", "What is the tallest hill", "one two three four five six seven eight nine ten eleven",
             "世界上最高的山峰是哪一座？", "“Yes”", " ".join(f"w{i}" for i in range(20))]
    texts = ["so who wrote it then", "what is a tallest hill", "one two x four five six seven eight x ten eleven",
             "请问，世界上最长的山岭是哪一座呢", "yes, sir", " ".join("x" if i in (6, 7, 12, 13) else f"w{i}" for i in range(20)),
             "who wrote them", "what is a tall hill", "one x three x five six x eight nine ten eleven", "世界很大"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = benchmark_passages(frame(spark, list(enumerate(texts))), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, i) for i in range(6)}


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        words = prose(rng, rng.randint(20, 90))
        kind = i % 4
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        if kind == 1:
            words[3] = words[9] = "vile"
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind != 0), int(kind == 1)))
    rows += [(400, None), (401, ""), (402, "long " * 50_000)]
    return frame(spark, rows), spark.createDataFrame(labels + [(9999, 1, 0), (400, None, None)],
                                                     "doc_id bigint, quality int, toxic int")


def test_quality_on_held_out_labels(spark, judged):
    docs, labels = judged
    scored = score_quality(docs, labels)
    assert scored.count() == 403 and scored.where("score is null or score < 0 or score > 1").count() == 0
    held = scored.where("held_out").join(labels.where("quality is not null"), "doc_id")
    assert held.where("predicted = quality").count() > 0.95 * held.count()
    assert accepted(docs, labels).columns == docs.columns
    assert accepted(docs, labels.limit(0)).count() == 403


def test_mixing_reaches_targets(spark, judged):
    docs, labels = judged
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").otherwise("junk")
    labelled = labels.where("quality is not null").select("doc_id", domain.alias("domain"))
    docs = docs.where("doc_id < 402")
    weights = {"clean": 0.7, "junk": 0.2, "toxic": 0.1}
    rates = mixing_rates(docs, labelled, weights)
    assert rates.where("rate >= 0").count() == 402
    share = [F.sum(F.col("n_words") * F.col(f"p_{d}") * F.col("rate")) / F.sum("n_words") for d in weights]
    assert np.allclose(rates.agg(*share).first(), list(weights.values()), atol=0.01)
    once = mixing_rates(docs, labelled, {"clean": 1.0, "junk": 1.0, "toxic": 0.0}, max_rate=1.0)
    kept = drawn(docs, once)
    assert kept.columns == docs.columns and kept.count() == kept.select("doc_id").distinct().count()
    toxic = labels.where("toxic = 1").select("doc_id")
    assert kept.join(toxic, "doc_id").count() < 20
    assert mixing_rates(docs.limit(0), labelled, weights).count() == 0


def test_domains_of_documents_outside_the_training_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    labelled = domain_labels(labels).dropDuplicates(["doc_id"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    domains = ["clean", "junk", "toxic"]
    found = domain_posteriors(docs, labelled.where(~held_out), domains).withColumnRenamed("id", "doc_id")
    own = F.get("posterior", F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1)
    shares = (found.join(labelled.where(held_out), "doc_id").groupBy("domain")
              .agg(F.sum(own * F.col("n_words")) / F.sum("n_words")).collect())
    shares = dict(tuple(r) for r in shares)
    assert shares["clean"] > 0.97 and shares["junk"] > 0.9 and shares["toxic"] > 0.88, shares


def test_disagreeing_labels_and_clashing_columns(spark, judged):
    docs, labels = judged
    flipped = labels.where("quality is not null").withColumn("quality", 1 - F.col("quality"))
    both = labels.unionByName(flipped).unionByName(labels.where("doc_id % 2 = 0"))
    named = docs.withColumns({"_y": F.lit(1), "_id": F.lit(2), "_copy": F.lit(3), "id": F.lit(4), "copies": F.lit(5)})
    scores = [{r["doc_id"]: r["score"] for r in score_quality(named, rows).collect()}
              for rows in (both.orderBy("quality"), both.orderBy(F.desc("quality")))]
    assert scores[0] == scores[1]
    domain = F.when(F.col("quality") == 1, "clean").otherwise("junk")
    posteriors = [{r["id"]: r["posterior"] for r in domain_posteriors(
        named, rows.select("doc_id", domain.alias("domain")), ["clean", "junk"]).collect()}
        for rows in (both.orderBy("quality"), both.orderBy(F.desc("quality")))]
    assert all(np.allclose(p, posteriors[1][i], atol=1e-6) for i, p in posteriors[0].items())
    twice = drawn(named, named.select("doc_id", F.lit(2.0).alias("rate")))
    assert twice.columns == named.columns and twice.count() == 2 * named.count()


def test_repeated_runs_are_deleted_once(spark):
    rng = random.Random(4)
    run = [" ".join(prose(rng, 20)) for _ in range(4)]
    other = [" ".join(prose(rng, 20)) for _ in range(8)]
    texts = [(1, "\n".join([other[0], *run, other[1]])), (2, "\n".join([other[2], run[0], "", *run[1:], other[3]])),
             (3, "\n".join([run[1], other[4]])), (4, None), (5, ""), (6, "\n".join([*run, *run])),
             (7, "\n".join([other[5]] * 6))]
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in delete_repeated_runs(docs).collect()}
    assert got[1] == (texts[0][1], 0) and got[3] == (texts[2][1], 0)
    assert got[2] == ("\n".join([other[2], other[3]]), 5)
    assert got[4] == (None, 0) and got[5] == ("", 0) and got[6] == ("", 8)
    assert got[7] == ("\n".join([other[5]] * 3), 3)
    assert delete_repeated_runs(docs.limit(0)).count() == 0
