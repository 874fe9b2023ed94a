"""Outcome labels: death flag, length of stay, code groups and code hierarchies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import codes

# English stop words removed from code titles: the common 179-word list.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've", "you'll", "you'd",
    "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "she's", "her", "hers",
    "herself", "it", "it's", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "that'll", "these", "those", "am", "is", "are", "was", "were", "be", "been",
    "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against", "between",
    "into", "through", "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out",
    "on", "off", "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "don't",
    "should", "should've", "now", "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn",
    "couldn't", "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't",
    "isn", "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn", "wouldn't",
)

# ASCII punctuation except the backslash, deleted from titles before splitting.
TITLE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"


def distinct_stays(admissions: DataFrame) -> DataFrame:
    """Admissions rows equal in ``hadm_id`` are copies: keep one per stay."""
    return admissions.dropDuplicates(["hadm_id"])


def death_flags(admissions: DataFrame) -> DataFrame:
    """One non-null ``hospital_expire_flag`` per stay (admissions copies count once)."""
    return (admissions.where(F.col("hospital_expire_flag").isNotNull())
            .groupBy("hadm_id").agg(F.first("hospital_expire_flag").alias("hospital_expire_flag")))


def with_death_flag(rows: DataFrame, admissions: DataFrame) -> DataFrame:
    """``rows`` (keyed by ``hadm_id``) with the stay's death flag; stays without one drop out."""
    return rows.join(death_flags(admissions), "hadm_id")


def mortality_label(cohort: DataFrame, admissions: DataFrame) -> DataFrame:
    """The in-hospital death flag of each cohort stay; stays without a flag are dropped."""
    return with_death_flag(cohort.select("hadm_id", "subject_id"), admissions)


def stay_days(admittime, dischtime):
    """Stay length in days, rounded to one decimal with halves to even.

    The seconds are those of the interval between the two wall-clock times, so
    a change of the session's time zone or its clocks does not matter.
    """
    stay = dischtime - admittime
    units = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    seconds = sum((F.extract(F.lit(u), stay).cast("double") * n for u, n in units.items()), F.lit(0.0))
    return F.bround(seconds / F.lit(8640.0), 0) / F.lit(10.0)


def los_class(days):
    """0 up to 3 days (negative stays included), 1 up to 7, 2 up to 14, else 3."""
    return (F.when(days <= 3, 0).when(days <= 7, 1).when(days <= 14, 2).otherwise(3)).cast("int")


def length_of_stay_label(admissions: DataFrame) -> DataFrame:
    """Per stay with a discharge time: its length in days and four-class label."""
    days = stay_days(F.col("admittime"), F.col("dischtime"))
    return (admissions.where(F.col("dischtime").isNotNull())
            .dropDuplicates(["hadm_id"])
            .select("hadm_id", days.alias("days"))
            .withColumn("los_label", los_class(F.col("days"))))


RETURN_DAYS = 30


def readmission_label(admissions: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per stay with a discharge time: whether the patient's next stay began within ``days`` of it.

    Stays are looked up in periods of ``days``, so a return lies in the period
    of the discharge or the one after it and no patient's stays meet as a whole.
    """
    def period(time: str) -> Column:
        return F.floor(F.unix_date(F.col(time).cast("date")) / days)

    stays = distinct_stays(admissions).select("hadm_id", "subject_id", "admittime", "dischtime")
    left = stays.where(F.col("dischtime").isNotNull())
    sought = left.select("hadm_id", "subject_id", "dischtime",
                         F.explode(F.array(period("dischtime"), period("dischtime") + 1)).alias("period"))
    begun = stays.select("subject_id", F.col("hadm_id").alias("next_id"), "admittime", period("admittime").alias("period"))
    after = F.col("dischtime") + F.make_dt_interval(F.lit(days))
    returned = (sought.alias("s").join(begun.alias("b"), (F.col("s.subject_id") == F.col("b.subject_id"))
                                       & (F.col("s.period") == F.col("b.period"))
                                       & (F.col("next_id") != F.col("hadm_id"))
                                       & (F.col("admittime") > F.col("dischtime")) & (F.col("admittime") <= after),
                                       "left_semi").select("hadm_id").distinct())
    return (left.select("hadm_id").join(returned.withColumn("readmitted", F.lit(1)), "hadm_id", "left")
            .select("hadm_id", F.coalesce("readmitted", F.lit(0)).alias("readmitted")))


def truncate_codes(facts: DataFrame, kind: str) -> DataFrame:
    """Short and long code of every non-null code of a fact table (repeats stay)."""
    code = F.col("icd9_code")
    return (facts.where(code.isNotNull())
            .select(F.lit(kind).alias("kind"), "row_id", "hadm_id", "icd9_code",
                    codes.short_code(code, kind).alias("short_code"),
                    codes.long_code(code, kind).alias("long_code")))


def _first_seen_order():
    """Order of first occurrence in a stay: seq_num (nulls last), then row_id."""
    return F.struct(F.col("seq_num").isNull().alias("unnumbered"), F.col("seq_num"), F.col("row_id"))


def code_sets(facts: DataFrame, kind: str = "diagnosis") -> DataFrame:
    """Per stay, its distinct short codes in order of first occurrence.

    One shuffle by ``hadm_id``: the minimum order key per (stay, code) is a
    partial aggregate, so only one row per stay and code crosses the network
    before the per-stay list is built.
    """
    first = (facts.where(F.col("icd9_code").isNotNull())
             .select("hadm_id", codes.short_code(F.col("icd9_code"), kind).alias("short_code"),
                     _first_seen_order().alias("o"))
             .groupBy("hadm_id", "short_code").agg(F.min("o").alias("o")))
    return (first.groupBy("hadm_id")
            .agg(F.array_sort(F.collect_list(F.struct("o", "short_code"))).alias("codes"))
            .select("hadm_id",
                    F.array_join(F.transform("codes", lambda e: e["short_code"]), ",").alias("short_codes"),
                    F.size("codes").cast("bigint").alias("n_codes")))


def title_words(code_titles: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Distinct lower-case content words of each code's long title, in first-seen order."""
    cleaned = F.lower(F.translate(F.col("long_title"), TITLE_PUNCTUATION, ""))
    words = F.filter(F.split(cleaned, r"(?U)\s+"), lambda w: w != "")
    stops = F.array(*[F.lit(w) for w in stop_words])
    kept = F.array_distinct(F.filter(words, lambda w: ~F.array_contains(stops, w)))
    return code_titles.select("kind", "icd9_code", kept.alias("words"))


def hierarchy_labels(facts: DataFrame, code_titles: DataFrame, kind: str = "diagnosis",
                     stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Per stay, the sorted distinct union of short codes, long codes and title words.

    The code dictionary (a fixed, bounded table of ICD-9 titles) is broadcast
    and joined on the full code; a code without a title contributes only its
    codes.  One aggregate per stay builds the set, deduplicating map-side.
    """
    titles = title_words(code_titles.where(F.col("kind") == kind), stop_words).select("icd9_code", "words")
    per_code = (facts.where(F.col("icd9_code").isNotNull())
                .select("hadm_id", "icd9_code")
                .join(F.broadcast(titles), "icd9_code", "left"))
    code = F.col("icd9_code")
    labels = F.concat(F.array(codes.short_code(code, kind), codes.long_code(code, kind)),
                      F.coalesce(F.col("words"), F.array().cast("array<string>")))
    return (per_code
            .select("hadm_id", F.explode(labels).alias("label"))
            .where(F.col("label") != "")
            .groupBy("hadm_id")
            .agg(F.sort_array(F.collect_set("label")).alias("labels")))


def label_vocabulary(facts: DataFrame, kind: str = "diagnosis") -> DataFrame:
    """Every short code of the fact table once, ranked by the smallest row_id it occurs at.

    The ranking runs over the distinct codes only (a few thousand at most),
    so the final single-partition window is bounded by the code space.
    """
    firsts = (facts.where(F.col("icd9_code").isNotNull())
              .select(codes.short_code(F.col("icd9_code"), kind).alias("short_code"), "row_id")
              .groupBy("short_code").agg(F.min("row_id").alias("first_row")))
    w = Window.orderBy("first_row", "short_code")
    return firsts.select("short_code", F.row_number().over(w).cast("int").alias("position"))


def label_space(rows: DataFrame, codes_col: str = "short_codes") -> DataFrame:
    """Distinct labels of comma-separated label sets, with 1-based positions in code-point order."""
    labels = (rows.select(F.explode(F.split(F.col(codes_col), ",")).alias("label"))
              .where(F.col("label") != "").distinct())
    return labels.select("label", F.row_number().over(Window.orderBy("label")).cast("int").alias("position"))


def multi_hot(rows: DataFrame, vocabulary: DataFrame, codes_col: str = "short_codes",
              keys: Sequence[str] = ("id", "split")) -> DataFrame:
    """Indicator vector of each row's comma-separated labels over the vocabulary.

    ``vocabulary`` has ``label`` and ``position`` (1-based, as from
    ``label_space``).  Labels outside it are ignored.  Each row's labels are
    matched by an equi-join, whatever the size of the vocabulary.
    """
    n_labels = vocabulary.count()
    present = F.split(F.col(codes_col), ",")
    hits = (rows.select(*keys, F.explode(F.array_distinct(present)).alias("label"))
            .join(vocabulary, "label")
            .groupBy(*keys).agg(F.collect_list("position").alias("hit")))
    every = rows.select(*keys).join(hits, list(keys), "left")
    places = F.sequence(F.lit(1), F.lit(n_labels)) if n_labels else F.array().cast("array<int>")
    ind = F.transform(places,
                      lambda i: F.coalesce(F.array_contains(F.col("hit"), i), F.lit(False)).cast("int"))
    return every.select(*keys, ind.alias("indicators"))


# Risk-factor tags and the diagnosis code groups they map to.
RISK_FACTOR_CODES = {"HYPERTENSION": "401", "HYPERLIPIDEMIA": "272", "CAD": "414", "DIABETES": "250",
                     "OBESE": "278"}
# Tag times that count for a label.
RISK_FACTOR_TIMES = ("before DCT", "during DCT", "after DCT")


def risk_factor_labels(records: DataFrame) -> DataFrame:
    """Distinct sorted code groups of each record's timed, non-medication tags.

    ``records`` holds ``tags array<struct<tag, time>>``; records without a
    label are dropped and unmapped tags ignored.
    """
    mapping = F.create_map(*[x for k, v in RISK_FACTOR_CODES.items() for x in (F.lit(k), F.lit(v))])
    times = F.array(*[F.lit(t) for t in RISK_FACTOR_TIMES])
    timed = F.filter("tags", lambda t: F.array_contains(times, t["time"]) & (t["tag"] != "MEDICATION"))
    mapped = F.filter(F.transform(timed, lambda t: F.try_element_at(mapping, t["tag"])), lambda c: c.isNotNull())
    labels = F.array_sort(F.array_distinct(mapped))
    return (records.select("set_name", "id", labels.alias("labels"))
            .where(F.size("labels") > 0))


# DuckDB statements of the label tables over views named after the tables.
_DIAGNOSIS_SHORT = ("CASE WHEN icd9_code LIKE 'V%' OR icd9_code LIKE 'E%' THEN substr(icd9_code, 1, 4) "
                    "ELSE substr(icd9_code, 1, 3) END")
_DIAGNOSIS_LONG = ("CASE WHEN icd9_code LIKE 'V%' OR icd9_code LIKE 'E%' THEN substr(icd9_code, 1, 5) "
                   "ELSE substr(icd9_code, 1, 4) END")

TRUNCATE_CODES_SQL = f"""
SELECT 'diagnosis' AS kind, row_id, hadm_id, icd9_code, {_DIAGNOSIS_SHORT} AS short_code,
       {_DIAGNOSIS_LONG} AS long_code
FROM diagnoses WHERE icd9_code IS NOT NULL
UNION ALL
SELECT 'procedure', row_id, hadm_id, icd9_code, substr(icd9_code, 1, 3), substr(icd9_code, 1, 4)
FROM procedures WHERE icd9_code IS NOT NULL
"""

CODE_SETS_SQL = f"""
WITH c AS (SELECT hadm_id, {_DIAGNOSIS_SHORT} AS short_code, seq_num, row_id FROM diagnoses
           WHERE icd9_code IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY hadm_id, short_code ORDER BY seq_num NULLS LAST, row_id) AS rn
      FROM c)
SELECT hadm_id, string_agg(short_code, ',' ORDER BY seq_num NULLS LAST, row_id) AS short_codes,
       count(*) AS n_codes
FROM f WHERE rn = 1 GROUP BY hadm_id
"""

LABEL_VOCABULARY_SQL = f"""
SELECT short_code, CAST(row_number() OVER (ORDER BY min(row_id), short_code) AS INTEGER) AS position
FROM (SELECT {_DIAGNOSIS_SHORT} AS short_code, row_id FROM diagnoses WHERE icd9_code IS NOT NULL)
GROUP BY short_code
"""

READMISSION_LABEL_SQL = """
WITH s AS (SELECT DISTINCT hadm_id, subject_id, admittime, dischtime FROM admissions)
SELECT hadm_id, CAST(EXISTS (SELECT 1 FROM s r WHERE r.subject_id = s.subject_id AND r.hadm_id <> s.hadm_id
                             AND r.admittime > s.dischtime AND r.admittime <= s.dischtime + INTERVAL 30 DAY)
                     AS INTEGER) AS readmitted
FROM s WHERE dischtime IS NOT NULL
"""

LENGTH_OF_STAY_LABEL_SQL = """
WITH s AS (SELECT DISTINCT hadm_id, admittime, dischtime FROM admissions WHERE dischtime IS NOT NULL),
d AS (SELECT hadm_id, round_even((epoch_us(dischtime) - epoch_us(admittime)) / 8640000000.0, 0) / 10 AS days
      FROM s)
SELECT hadm_id, days, CAST(CASE WHEN days <= 3 THEN 0 WHEN days <= 7 THEN 1 WHEN days <= 14 THEN 2 ELSE 3 END
                           AS INTEGER) AS los_label
FROM d
"""
