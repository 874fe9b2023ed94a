"""Matching samples for admission/discharge pretraining.

Texts are tokenized with one regular expression (runs of Unicode letters or
digits, or any other single visible character), cut into nearly equal
chunks, paired with a chunk of the same document (label 0) and with one of
another document (label 1), truncated to the sequence budget and encoded
as fixed-length id, mask and segment arrays.

Everything that concerns one document happens inside its row with array
functions: chunk bounds, the aligned permutation and the truncation are
arithmetic on lengths.  Only the random negative needs another document; it
is found by an equi-join on a dense document index, whose targets are
uniform and so never skewed.  Token ids come from an equi-join with the
vocabulary (broadcast only when its counted size is small), after which
each chunk's ids are regrouped by the chunk key.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.random import seeded_hash
from wardflow.operators.splits import DEFAULT_SEED, global_rank, hash_rank
from wardflow.session import work_root

# A token: a maximal run of Unicode letters or digits, or one other non-white-space character.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
# A token with the white space before it (group 1) and the token itself (group 2).
_SPACED_TOKEN = r"(?U)(\s*)([\p{L}\p{N}]+|[^\p{L}\p{N}\s])"

# Reserved ids, in order from 0.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
PAD_ID, UNK_ID, CLS_ID, SEP_ID = 0, 1, 2, 3
MIN_CHUNK, MAX_CHUNK = 30, 50
MAX_SEQ_LEN = 512
# Vocabularies up to this many tokens (counted first) are broadcast to the id lookup.
BROADCAST_VOCABULARY_ROWS = 2_000_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of ``text`` in order."""
    col = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit("(?U)" + TOKEN), 0)
    return F.transform(found, lambda t: F.lower(t))


def token_count(text: Column | str) -> Column:
    return F.size(tokens(text))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _offsets(steps: pd.Series, gaps: pd.Series) -> pd.Series:
    """Start of each token: the running length of earlier (gap + token) pieces plus its own gap."""
    out = []
    for step, gap in zip(steps, gaps):
        step = np.asarray(step, dtype=np.int64)
        before = np.concatenate(([0], np.cumsum(step)[:-1])) if len(step) else step
        out.append((before + np.asarray(gap, dtype=np.int64)).astype(np.int32))
    return pd.Series(out)


def tokenize(df: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """``tokens``, code-point ``offsets`` and ``start_of_word`` flags of ``text_col``.

    The running offsets are a cumulative sum over each row's token lengths,
    taken per Arrow batch with NumPy; the rest stays in the JVM.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    gaps = F.regexp_extract_all(text, F.lit(_SPACED_TOKEN), 1)
    toks = F.regexp_extract_all(text, F.lit(_SPACED_TOKEN), 2)
    pieces = df.select(*keys, gaps.alias("_gaps"), toks.alias("_toks"))
    gap_len = F.transform("_gaps", lambda g: F.length(g))
    step = F.zip_with("_gaps", "_toks", lambda g, t: F.length(g) + F.length(t))
    return pieces.select(
        *keys,
        F.transform("_toks", lambda t: F.lower(t)).alias("tokens"),
        _offsets(step, gap_len).alias("offsets"),
        F.transform("_gaps", lambda g, i: (i == 0) | (g != "")).alias("start_of_word"))


def tokenize_pairs(pairs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document and side (``admission``, ``discharge``) with tokens, offsets and flags."""
    sides = pairs.select(key, F.inline(F.array(
        F.struct(F.lit("admission").alias("side"), F.col("admission").alias("text")),
        F.struct(F.lit("discharge").alias("side"), F.col("discharge").alias("text")))))
    return tokenize(sides, "text", [key, "side"])


def token_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Distinct tokens with counts; ``id`` is 5 plus the rank by count (descending), then token."""
    counts = tokenized.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))
    ranked = global_rank(counts, [F.col("count").desc(), F.col("token")])
    return ranked.select("token", "count", (F.col("rank") + len(SPECIAL_TOKENS) - 1).cast("int").alias("id"))


def chunk_number(n_tokens: Column, size: Column) -> Column:
    """How many chunks a text of ``n_tokens`` gives: ``ceil(L / size)``, at least one."""
    return F.greatest(F.ceil(n_tokens / size), F.lit(1)).cast("int")


def chunk_plan(n_tokens: Column, size: Column) -> Column:
    """``array<struct<start, len>>`` of nearly equal chunks, longer chunks first.

    ``n_tokens`` is evaluated again for every chunk, so pass a stored column, not the tokenization itself.
    """
    n = chunk_number(n_tokens, size)
    q = F.floor(n_tokens / n).cast("int")
    r = (n_tokens - q * n).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.struct(
        (k * q + F.least(k, r)).alias("start"), (q + F.when(k < r, 1).otherwise(0)).alias("len")))


def chunk_size(seed: int, *keys: str | Column) -> Column:
    """A reproducible chunk size in ``[MIN_CHUNK, MAX_CHUNK]`` per row."""
    return (F.lit(MIN_CHUNK) + seeded_hash(seed, *keys) % F.lit(MAX_CHUNK - MIN_CHUNK + 1)).cast("int")


def even_chunks(tokenized: DataFrame, seed: int = DEFAULT_SEED, key: str = "doc_id") -> DataFrame:
    """One row per chunk of each document side: ``chunk_no`` from 0 and its tokens."""
    size = chunk_size(seed, key, "side")
    plan = chunk_plan(F.size("tokens"), size)
    chunks = F.transform(plan, lambda c: F.slice("tokens", c["start"] + 1, c["len"]))
    return tokenized.select(key, "side", F.posexplode(chunks).alias("chunk_no", "tokens")) \
        .withColumn("chunk_no", F.col("chunk_no").cast("int"))


def chunk_counts(pairs: DataFrame, seed: int = DEFAULT_SEED, key: str = "doc_id") -> DataFrame:
    """Per pair: the number of admission chunks ``a`` and discharge chunks ``d``.

    Computed from the token counts inside the pair's row with the same
    seeded sizes as ``even_chunks``, so no chunk is built and nothing shuffles.
    """
    def n(side: str) -> Column:
        return chunk_number(token_count(side), chunk_size(seed, F.col(key), F.lit(side)))
    return pairs.select(key, n("admission").alias("a"), n("discharge").alias("d"))


def all_chunk_pairs(counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every admission chunk with every discharge chunk of the same document (label 0).

    The product is the operator's definition (``a * d`` rows per document);
    it is generated from the two counts inside the document's row.
    """
    return (counts.select(key, F.explode(F.sequence(F.lit(0), F.col("a") - 1)).alias("adm_chunk"), "d")
            .select(key, "adm_chunk", F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("dis_chunk"))
            .select(key, F.col("adm_chunk").cast("int"), F.col("dis_chunk").cast("int"), F.lit(0).alias("label")))


def aligned_chunk_pairs(counts: DataFrame, seed: int = DEFAULT_SEED, key: str = "doc_id") -> DataFrame:
    """Admission chunk ``i`` takes the ``i``-th discharge chunk of a seeded permutation, or a random one past ``d``."""
    perm = F.transform(
        F.array_sort(F.transform(F.sequence(F.lit(0), F.col("d") - 1),
                                 lambda j: F.struct(seeded_hash(seed, F.col(key), j, F.lit("perm")).alias("h"),
                                                    j.alias("j")))),
        lambda e: e["j"])
    pick = F.transform(F.sequence(F.lit(0), F.col("a") - 1), lambda i: F.struct(
        i.alias("adm_chunk"),
        F.when(i < F.col("d"), F.element_at("_perm", i + 1))
        .otherwise((seeded_hash(seed, F.col(key), i, F.lit("reuse")) % F.col("d")).cast("int")).alias("dis_chunk")))
    return counts.select(key, "a", "d", perm.alias("_perm")).select(key, F.inline(pick)).select(key, F.col("adm_chunk").cast("int"),
                                                     F.col("dis_chunk").cast("int"), F.lit(0).alias("label"))


def negative_pairs(positives: DataFrame, counts: DataFrame, seed: int = DEFAULT_SEED,
                   key: str = "doc_id") -> DataFrame:
    """One negative per positive: a uniform other document with discharge chunks, then a uniform chunk.

    Documents get a dense index ``0..n-1`` by a seeded permutation; the draw
    ``(i + 1 + h mod (n - 1)) mod n`` is uniform over the other documents and
    is resolved by an equi-join on the index.  With one document there are
    no negatives.
    """
    docs = hash_rank(counts.where(F.col("d") > 0).select(key, "d"), seed, [key])
    docs = docs.select(key, "d", (F.col("rank") - 1).alias("idx"), "total")
    h = seeded_hash(seed, F.col(key), F.col("adm_chunk"), F.lit("negative"))
    draws = (positives.join(docs.select(key, "idx", "total"), key)
             .where(F.col("total") > 1)
             .select(key, "adm_chunk", h.alias("_h"),
                     ((F.col("idx") + 1 + h % (F.col("total") - 1)) % F.col("total")).alias("_target")))
    targets = docs.select(F.col(key).alias("neg_" + key), F.col("d").alias("_nd"), F.col("idx").alias("_target"))
    return (draws.join(targets, "_target")
            .select(key, "adm_chunk", "neg_" + key,
                    (F.shiftright(F.col("_h"), 20) % F.col("_nd")).cast("int").alias("neg_chunk"),
                    F.lit(1).alias("label")))


def matching_samples(pairs: DataFrame, seed: int = DEFAULT_SEED, key: str = "doc_id") -> DataFrame:
    """Aligned positives (label 0) and one negative each (label 1), as chunk keys of both sides.

    The chunk counts are read several times below, so they are saved first and the texts tokenized once for them.
    """
    work_root(pairs.sparkSession)
    counts = chunk_counts(pairs, seed, key).checkpoint(eager=True)
    pos = aligned_chunk_pairs(counts, seed, key)
    neg = negative_pairs(pos, counts, seed, key)
    return (pos.select(key, "adm_chunk", F.col(key).alias("dis_" + key), "dis_chunk", "label")
            .unionByName(neg.select(key, "adm_chunk", F.col("neg_" + key).alias("dis_" + key),
                                    F.col("neg_chunk").alias("dis_chunk"), "label")))


def truncate_lengths(a: Column, b: Column, max_seq_len: int = MAX_SEQ_LEN) -> tuple[Column, Column]:
    """Kept lengths when the longer side loses its last token first (the second side on ties)."""
    budget = max_seq_len - 3
    a_kept = F.least(a, F.greatest(F.lit(budget) - b, F.lit(-(-budget // 2))))
    b_kept = F.least(b, F.lit(budget) - a_kept)
    return a_kept, b_kept


def truncate_pairs(pairs: DataFrame, adm_col: str = "adm_tokens", dis_col: str = "dis_tokens",
                   max_seq_len: int = MAX_SEQ_LEN, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Trim both token lists from the end until the pair fits ``max_seq_len`` with its three specials."""
    a_kept, b_kept = truncate_lengths(F.size(adm_col), F.size(dis_col), max_seq_len)
    return pairs.select(*keys, F.slice(adm_col, 1, a_kept).alias(adm_col), F.slice(dis_col, 1, b_kept).alias(dis_col))


def token_ids(rows: DataFrame, vocabulary: DataFrame, keys: list[str], list_cols: list[str]) -> DataFrame:
    """Replace each token list by its ids (unknown tokens get 1), keeping order.

    Tokens are exploded with their places, joined to the vocabulary on the
    token and regrouped per row.  The vocabulary is broadcast only when its
    counted size is at most ``BROADCAST_VOCABULARY_ROWS``; otherwise the join
    shuffles and adaptive execution splits the partitions of frequent tokens.
    """
    vocab = vocabulary.select("token", "id")
    if vocab.count() <= BROADCAST_VOCABULARY_ROWS:
        vocab = F.broadcast(vocab)
    parts = [rows.select(*keys, F.lit(i).alias("_list"), F.posexplode_outer(c).alias("_pos", "token"))
             for i, c in enumerate(list_cols)]
    exploded = parts[0]
    for p in parts[1:]:
        exploded = exploded.unionByName(p)
    looked = exploded.join(vocab, "token", "left").select(
        *keys, "_list", "_pos", F.when(F.col("token").isNull(), None).otherwise(
            F.coalesce(F.col("id"), F.lit(UNK_ID))).alias("id"))
    grouped = looked.groupBy(*keys).agg(*[
        F.array_sort(F.collect_list(F.when((F.col("_list") == i) & F.col("id").isNotNull(),
                                           F.struct("_pos", "id")))).alias(c)
        for i, c in enumerate(list_cols)])
    return grouped.select(*keys, *[F.transform(c, lambda e: e["id"]).alias(c) for c in list_cols])


def encode_ids(adm_ids: Column, dis_ids: Column, max_seq_len: int = MAX_SEQ_LEN) -> tuple[Column, Column, Column]:
    """``input_ids``, ``padding_mask`` and ``segment_ids`` of one pair at a fixed length."""
    used = F.size(adm_ids) + F.size(dis_ids) + 3
    pad = F.greatest(F.lit(max_seq_len) - used, F.lit(0))
    ids = F.concat(F.array(F.lit(CLS_ID)), adm_ids, F.array(F.lit(SEP_ID)), dis_ids, F.array(F.lit(SEP_ID)),
                   F.array_repeat(F.lit(PAD_ID), pad))
    mask = F.concat(F.array_repeat(F.lit(1), used), F.array_repeat(F.lit(0), pad))
    segments = F.concat(F.array_repeat(F.lit(0), F.size(adm_ids) + 2), F.array_repeat(F.lit(1), F.size(dis_ids) + 1),
                        F.array_repeat(F.lit(0), pad))
    return ids, mask, segments


def encode_pairs(truncated: DataFrame, vocabulary: DataFrame, max_seq_len: int = MAX_SEQ_LEN,
                 keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fixed-length encoding of truncated token pairs of matching sides (label 0)."""
    with_ids = token_ids(truncated, vocabulary, list(keys), ["adm_tokens", "dis_tokens"])
    ids, mask, segments = encode_ids(F.col("adm_tokens"), F.col("dis_tokens"), max_seq_len)
    return with_ids.select(*keys, ids.alias("input_ids"), mask.alias("padding_mask"),
                           segments.alias("segment_ids"), F.lit(0).alias("label"))


def pretraining_samples(pairs: DataFrame, seed: int = DEFAULT_SEED, max_seq_len: int = MAX_SEQ_LEN,
                        key: str = "doc_id") -> DataFrame:
    """Encoded matching samples: aligned positives (label 0) and one random negative each (label 1).

    Each sample is ``(doc_id, adm_chunk, dis_doc_id, dis_chunk)``.  Chunks
    are mapped to ids once each, then attached to the samples by equi-joins
    on the chunk keys, truncated by their lengths and encoded.
    """
    tokenized = tokenize_pairs(pairs, key).select(key, "side", "tokens")
    chunks = even_chunks(tokenized, seed, key)
    samples = matching_samples(pairs, seed, key)
    vocab = token_vocabulary(tokenized)
    ids = token_ids(chunks, vocab, [key, "side", "chunk_no"], ["tokens"])
    adm = ids.where(F.col("side") == "admission").select(key, F.col("chunk_no").alias("adm_chunk"),
                                                         F.col("tokens").alias("adm_ids"))
    dis = ids.where(F.col("side") == "discharge").select(F.col(key).alias("dis_" + key),
                                                         F.col("chunk_no").alias("dis_chunk"),
                                                         F.col("tokens").alias("dis_ids"))
    joined = samples.join(adm, [key, "adm_chunk"]).join(dis, ["dis_" + key, "dis_chunk"])
    a_kept, b_kept = truncate_lengths(F.size("adm_ids"), F.size("dis_ids"), max_seq_len)
    input_ids, mask, segments = encode_ids(F.slice("adm_ids", 1, a_kept), F.slice("dis_ids", 1, b_kept),
                                           max_seq_len)
    return joined.select(key, "adm_chunk", "dis_" + key, "dis_chunk", input_ids.alias("input_ids"),
                         mask.alias("padding_mask"), segments.alias("segment_ids"), "label")


def sequence_stats(pairs: DataFrame, adm_col: str = "text_admission", dis_col: str = "text_discharge",
                   max_seq_len: int = MAX_SEQ_LEN) -> DataFrame:
    """Per split: pairs, longest pair length, mean capped length and share at the limit."""
    length = token_count(adm_col) + token_count(dis_col) + 3
    per = pairs.select("split", length.alias("len"))
    return per.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.max("len").cast("bigint").alias("max_len"),
        F.avg(F.least(F.col("len"), F.lit(max_seq_len))).alias("mean_len"),
        F.avg((F.col("len") >= max_seq_len).cast("double")).alias("share_at_limit"))
