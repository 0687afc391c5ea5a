"""Quality rules whose cutoffs are held to a limit on wrongly rejected documents.

Two fixed rules come first: a text needs ``LEAST_WORDS`` words, and at most half
of them may lie in runs that the text repeats.  Each further rule compares one
measure with a cutoff that labelled documents choose, language by language.  The
cutoffs of a rule are tested from the most lenient to the strictest, and one
passes only while the exact binomial probability of seeing so few good
documents rejected, were more than the limit rejected in truth, stays under the
error rate divided by all rules and languages.  So, with the chosen confidence,
no language loses more than ``FALSE_REJECTIONS`` of its good documents to these
rules, all together.  Of the cutoffs that pass, the one that does most
good is used; a language with too few labels gets none and keeps its texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.sources.storage import Stages

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
FALSE_REJECTIONS = 0.025
ERROR_RATE = 0.05
#: So many bad documents must go for each good one, in shares of their kinds.
COST_OF_GOOD = 10.0

#: A document is rejected when the measure is above the cutoff.
CUTOFFS = {
    "symbol_share": [0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6],
    "mark_share": [0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9],
    "repeated_line_share": [0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "repeated_word_share": [0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
    "word_length": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0],
}


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts of whole texts, beside ``document``, a struct of the columns ``keep``.

    A null text has none of anything.  The counts are

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_marks`` (exclamation marks), ``n_lines`` (with a
    word), ``n_dup_lines`` (of those, equal to an earlier one) and
    ``n_repeat_words`` (words inside any three-word run that the text holds twice).
    ``text_key`` is a hash of the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r\n")) != ""
    split = docs.select(
        F.struct(*keep).alias("document"),
        F.xxhash64(text).alias("text_key"),
        F.array_remove(F.split(text, SPACE), "").alias("_words"),
        F.filter(F.split(text, "\n"), has_word).alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_marks"),
    )
    n_words = F.size("_words")
    run = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    counted = split.withColumns(
        {
            "_runs": F.slice(F.transform("_words", run), F.lit(1), F.greatest(n_words - 2, F.lit(0))),
            "n_words": n_words.cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    ).drop("_words", "_lines")
    place = lambda h, i: F.struct(h.alias("h"), i.alias("i"))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    ordered = counted.withColumn(
        "_ordered", F.when(repeats, F.sort_array(F.transform("_runs", place)))
    ).drop("_runs")
    return ordered.withColumn("n_repeat_words", _covered("_ordered")).drop("_ordered")


def _covered(ordered: str) -> Column:
    """Words in runs that occur twice, from the runs' sorted (hash, place) pairs."""
    near = lambda x, j, by: F.coalesce(F.get(ordered, j + by)["h"] == x["h"], F.lit(False))
    again = F.filter(ordered, lambda x, j: near(x, j, -1) | near(x, j, 1))
    state = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda s, i: F.struct(
        i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")
    )
    places = F.sort_array(F.transform(again, lambda x: x["i"]))
    return F.coalesce(F.aggregate(places, state, step, lambda s: s["n"]), F.lit(0).cast("long"))


def _rule_values() -> Column:
    """The measure of each rule in ``CUTOFFS``, by name."""
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")
    values = {
        "symbol_share": share(F.col("n_symbols"), F.col("word_chars")),
        "mark_share": share(F.col("n_marks"), F.col("n_words")),
        "repeated_line_share": share(F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_word_share": share(F.col("n_repeat_words"), F.col("n_words")),
        "word_length": share(F.col("word_chars"), F.col("n_words")),
    }
    return F.array(*(F.struct(F.lit(k).alias("rule"), v.alias("value")) for k, v in values.items()))


def _base_failed() -> Column:
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeated


def _stratum() -> Column:
    return F.coalesce("document.lang", F.lit(""))


def _at_most(k: Column, n: Column, p: float) -> Column:
    """Log of the probability of at most ``k`` successes in ``n`` draws of chance ``p``; ``k`` < ``n``."""
    state = F.struct((n * math.log1p(-p)).alias("term"), (n * math.log1p(-p)).alias("sum"))

    def step(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + F.lit(math.log(p / (1 - p)))
        total = F.greatest(s["sum"], term) + F.log1p(F.exp(-F.abs(s["sum"] - term)))
        return F.struct(term.alias("term"), total.alias("sum"))

    draws = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(draws, state, step, lambda s: s["sum"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stages: Stages) -> DataFrame:
    """Per language (``stratum``), a map ``cutoffs`` from rule to cutoff.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); a document with
    both counts as good.  Only texts that pass the fixed rules take part, and copies of a
    text count as one: the bound holds for documents that are independent of each other.
    """
    label = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("quality"))
    cutoffs = F.create_map(*(x for k, v in CUTOFFS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    passed = (
        measured.where(~_base_failed())
        .select(F.col("document.doc_id").alias("labelled"), _stratum().alias("stratum"), "text_key", _rule_values().alias("rules"))
        .join(label.where("quality in (0, 1)"), "labelled")
        .groupBy("stratum", "text_key")
        .agg(F.max("quality").alias("quality"), F.first("rules").alias("rules"))
        .select("stratum", "quality", F.inline("rules"))
    )
    over = F.size(F.filter(cutoffs[F.col("rule")], lambda c: F.col("value") > c))
    counts = passed.groupBy("stratum", "rule", over.alias("over")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    cells = stages.keep(
        counts.groupBy("stratum", "rule").agg(
            F.collect_list(F.struct("over", "good", "bad")).alias("levels"),
            F.sum("good").alias("good"),
            F.sum("bad").alias("bad"),
        ),
        "levels",
    )
    tests = max(1, cells.count())
    limit = FALSE_REJECTIONS / len(CUTOFFS)
    above = lambda i, kind: F.aggregate(
        F.filter("levels", lambda x: x["over"] > i), F.lit(0).cast("long"), lambda n, x: n + x[kind]
    )
    tried = cells.select("stratum", "rule", "good", "bad", "levels", F.posexplode(cutoffs[F.col("rule")]).alias("i", "cutoff"))
    tried = tried.withColumns({"good_over": above(F.col("i"), "good"), "bad_over": above(F.col("i"), "bad")})
    likely = F.when(
        F.col("good_over") < limit * F.col("good"), _at_most(F.col("good_over"), F.col("good"), limit)
    ).otherwise(0.0)
    tested = tried.withColumns(
        {
            "passes": likely <= math.log(ERROR_RATE / tests),
            "gain": F.coalesce(F.try_divide("bad_over", "bad"), F.lit(0.0))
            - COST_OF_GOOD * F.coalesce(F.try_divide("good_over", "good"), F.lit(0.0)),
        }
    )
    strictest = tested.groupBy("stratum", "rule").agg(
        F.coalesce(F.max(F.when(~F.col("passes"), F.col("i"))), F.lit(-1)).alias("failed"),
        F.collect_list(F.struct("gain", "i", "cutoff")).alias("tried"),
    )
    best = F.array_max(F.filter("tried", lambda x: (x["i"] > F.col("failed")) & (x["gain"] > 0)))
    chosen = strictest.select("stratum", "rule", best["cutoff"].alias("cutoff")).where("cutoff is not null")
    return chosen.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``failed_rules`` (names) and ``kept``."""
    over = F.filter(_rule_values(), lambda x: x["value"] > F.col("cutoffs")[x["rule"]])
    failed = F.when(F.col("cutoffs").isNotNull(), F.transform(over, lambda x: x["rule"]))
    judged = (
        measured.withColumn("stratum", _stratum())
        .join(cutoffs, "stratum", "left")
        .withColumns(
            {
                "base_failed": _base_failed(),
                "failed_rules": F.coalesce(failed, F.array().cast("array<string>")),
            }
        )
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Empty and null texts fail for want of words.  A null language is one of its own.
    Without labels only the fixed rules apply.  Other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "quality-rules")
    measured = stages.keep(text_measures(docs, ["doc_id", "lang"]), "measures")
    verdicts = judge(measured, stages.keep(choose_cutoffs(measured, labels, stages), "cutoffs"))
    return verdicts.select("document.doc_id", *(c for c in verdicts.columns if c not in ("document", "cutoffs", "text_key")))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.

    Rows are written with their measures first: a filter on a measure would
    otherwise be moved below it and work it out again for every word.
    """
    stages = Stages(docs.sparkSession, "quality-filter")
    measured = stages.keep(text_measures(docs, docs.columns), "measures")
    cutoffs = stages.keep(choose_cutoffs(measured, labels, stages), "cutoffs")
    return judge(measured, cutoffs).where("kept").select("document.*")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for all ``documents``, with cutoffs chosen by ``labels``."""
    verdicts = quality_verdicts(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )
