"""Document sampling rates that bring a corpus to target token totals per domain.

Domains are soft: a classifier fitted on labelled documents gives every document
a probability for each domain.  Non-negative rates are then fitted by
projected-gradient least squares, so that the expected tokens of each domain
match its target.  Everything runs on built-in DataFrame functions and MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.storage import saved

# Labelled documents the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
# The classifier reads words linked with a domain, at most so many. They stand in LEAST_DOCUMENTS
# labelled documents or more, and at most CHANCE_FINDS of them are expected to be there by chance.
MOST_WORDS = 4_096
LEAST_DOCUMENTS = 5
CHANCE_FINDS = 1.0
MAX_STEPS = 60
# Rates are written after so many steps, which keeps their expression short.
STEPS_PER_TABLE = 6
TOLERANCE = 1e-3

# Characters whose share of a text the classifier reads.
SYMBOLS = "#|!&*$%"


def _terms(texts: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns with ``_words`` (in lower case) and ``_marks`` of each ``text``.

    Marks stand for the characters of ``SYMBOLS`` that make up over 1% of the
    text, and for words of which over 10% repeat the word before them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text)
    marks = [F.when((size - F.octet_length(F.replace(text, F.lit(c), F.lit("")))) * 100 > size, F.lit(c))
             for c in SYMBOLS]
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    cut = texts.select(*kept, words.alias("_words"), F.array_compact(F.array(*marks)).alias("_marks"))
    count = F.size("_words")
    same = F.zip_with("_words", F.slice("_words", F.lit(2), count), lambda a, b: a.eqNullSafe(b))
    repeats = F.size(F.filter(same, lambda x: x)) * 10 > count
    return cut.select(*kept, "_words", F.when(repeats, F.array_append("_marks", F.lit("(repeats)")))
                      .otherwise(F.col("_marks")).alias("_marks"))


def telling_terms(train: DataFrame, sizes: dict[int, int]) -> list[str]:
    """Terms that stand in clearly more or fewer documents of a domain than its share of all documents.

    ``train`` has ``_label`` and ``_terms``; ``sizes`` is the number of documents
    by label.  If a term in ``n`` documents had no link with a domain of share
    ``p``, a share of at least ``q`` in it would have a probability of at most
    ``exp(-n * KL(q, p))``, which also holds for rare terms.
    """
    found = [F.count_if(F.col("_label") == i).alias(f"_{i}") for i in sizes]
    counts = saved(train.select("_label", F.explode(F.array_distinct("_terms")).alias("term"))
                   .groupBy("term").agg(F.count(F.lit(1)).alias("n"), *found)
                   .where(F.col("n") >= LEAST_DOCUMENTS), "terms")

    def part(share: Column, expected: float) -> Column:
        return F.when(share > 0, share * F.ln(share / expected)).otherwise(0.0)

    evidence = []
    for i, size in sizes.items():
        p, q = size / sum(sizes.values()), F.col(f"_{i}") / F.col("n")
        evidence.append(F.col("n") * (part(q, p) + part(1 - q, 1 - p)))
    least = math.log(max(counts.count(), 1) * 2 * len(sizes) / CHANCE_FINDS)
    best = counts.select("term", F.greatest(*evidence).alias("evidence")).where(F.col("evidence") > least)
    return [r["term"] for r in best.orderBy(F.desc("evidence"), "term").limit(MOST_WORDS).collect()]


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id",
                      text_col: str = "text", domain_col: str = "domain", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``id``, ``n_words`` and ``posterior`` (one probability per entry of ``domains``) of every document.

    ``labelled`` holds ids and a domain name; null or unknown names are left
    out.  A document labelled several times has its most frequent domain, of
    equally frequent ones the first in ``domains``.  Of more than ``max_rows``
    labelled documents, those with the smallest hash of their id are used.
    Without any label, every domain is equally likely.  A null text counts as
    empty.

    The classifier reads only words that are linked with a domain across many
    documents.  Given all words, it would know its training rows by their rare
    words and miss the domains of others.
    """
    index = F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1
    sample = (labelled.select(F.col(id_col).alias("_id"), index.cast("double").alias("_label"))
              .where("_id is not null and _label >= 0")
              .groupBy("_id").agg(F.mode("_label", True).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = _terms(texts, "id")
    # The sample is written first, so that only its texts are cut into words.
    train = saved(texts.join(F.broadcast(sample), F.col("id") == F.col("_id")).drop("_id"), "labelled")
    train = saved(_terms(train, "_label"), "labelled")
    sizes = {int(i): n for i, n in sorted(train.groupBy("_label").count().collect())}
    known = list(sizes)
    columns = [F.col("id"), F.size("_words").cast("bigint").alias("n_words")]
    if len(known) < 2:
        sure = [1.0 if i in known else 0.0 if known else 1 / len(domains) for i in range(len(domains))]
        return read.select(*columns, F.array(*map(F.lit, sure)).alias("posterior"))
    terms = F.concat("_words", "_marks")
    telling = telling_terms(train.select("_label", terms.alias("_terms")), sizes)
    # Terms hold no spaces, so one constant carries them all.
    own = F.array_intersect(terms, F.split(F.lit(" ".join(telling)), " ")).alias("_terms")
    vectors = CountVectorizerModel.from_vocabulary(telling or ["-"], inputCol="_terms", outputCol="_features")
    classifier = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                                    family="multinomial", regParam=1e-3, maxIter=60)
    model = Pipeline(stages=[vectors, classifier]).fit(saved(train.select("_label", own), "labelled"))
    # The model has a class for each index up to the largest one seen.
    found = vector_to_array("_probability")
    posterior = F.array(*[F.get(found, F.lit(i)) if i <= known[-1] else F.lit(0.0) for i in range(len(domains))])
    return model.transform(read.select(*columns, own)).select("id", "n_words", posterior.alias("posterior"))


def fit_rates(weighted: DataFrame, targets: list[float], max_rate: float | None = None) -> DataFrame:
    """Add ``rate``: how often to draw each row so that expected words per domain meet ``targets``.

    ``weighted`` has ``n_words`` and ``posterior``.  Starting from one, each step
    moves all rates against the gradient of the squared relative errors and
    sets negative ones to zero (and those above ``max_rate`` to it).  A step
    needs one total per domain; nothing else reaches the driver.  Targets
    that no such rates can reach are approached as closely as possible.
    """
    k = len(targets)
    rows = saved(weighted.withColumn("rate", F.lit(1.0)), "rates")

    def totals(df: DataFrame) -> list[float]:
        sums = [F.sum(F.col("n_words") * F.col("posterior")[i] * F.col("rate")) for i in range(k)]
        return [x or 0.0 for x in df.agg(*sums).first()]

    start = totals(rows)
    now, at, error = rows, start, None
    for step in range(1, MAX_STEPS + 1):
        gaps = [(a - t) / s if s else 0.0 for a, t, s in zip(at, targets, start)]
        before, error = error, sum(g * g for g in gaps) ** 0.5
        if error < TOLERANCE or before is not None and before - error < TOLERANCE * before:
            break
        # With errors taken relative to the start, a step of length one never overshoots.
        moved = F.col("rate") - sum((F.col("posterior")[i] * F.lit(g) for i, g in enumerate(gaps)), F.lit(0.0))
        moved = F.greatest(moved, F.lit(0.0))
        now = now.withColumn("rate", moved if max_rate is None else F.least(moved, F.lit(float(max_rate))))
        if step % STEPS_PER_TABLE == 0:
            now = saved(now, "rates")
        at = totals(now)
    return now


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], id_col: str = "doc_id",
                 text_col: str = "text", domain_col: str = "domain", max_rate: float | None = None) -> DataFrame:
    """Rates that give each domain its share ``weights[domain]`` of the corpus' words.

    Returns ``<id_col>``, ``n_words``, one ``p_<domain>`` per domain and ``rate``,
    for every document.  Weights are scaled to sum to one.  Texts without letters
    or digits, null ones included, have no words, so their rate follows from their posterior only.
    """
    domains = list(weights)
    posteriors = saved(domain_posteriors(docs, labelled, domains, id_col, text_col, domain_col), "posteriors")
    words = posteriors.agg(F.sum("n_words")).first()[0] or 0
    scale = words / sum(weights.values())
    rated = fit_rates(posteriors, [w * scale for w in weights.values()], max_rate)
    return rated.select(F.col("id").alias(id_col), "n_words",
                        *[F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(domains)], "rate")


def drawn(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """Documents repeated or left out by their rate: 2.3 gives two copies, and a third with probability 0.3.

    The draw depends on the id and the seed only, so it is the same on every run.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 20)) / float(1 << 20)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    wanted = rates.select(F.col(id_col).alias("id"), copies.alias("copies")).where("copies > 0")
    whole = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc"))
    return whole.join(wanted, "id").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
