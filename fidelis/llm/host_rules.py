"""Quality rules for documents, with a verdict on each host as a whole.

Every document is measured on its own. Failures are then summed per host, and
a host whose share of failing documents is too high loses all its documents.
Small hosts prove little, so their share is drawn towards what hosts have in
common: a beta prior fitted to the shares of all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm.columns import join_by_source, let, words
from fidelis.session import materialize
from fidelis.sources.tables import read_table

FEWEST_WORDS = 50
MOST_REPEATED = 0.5
# More than one symbol in so many words, or one repeated line in so many lines, is junk.
WORDS_PER_SYMBOL = 10
LINES_PER_REPEAT = 3
MOST_FAILING = 0.8
SYMBOLS = "#*$%&|<>"


def _repeated_words(w: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more.

    Window hashes are sorted together with their positions, packed into one
    number, so that equal windows become neighbours; the positions they cover
    are then counted once each.
    """

    def covered(h: Column) -> Column:
        n = F.size(h).cast("long")
        packed = F.transform(h, lambda x, i: F.pmod(x, F.floor(F.lit(1 << 62) / n)) * n + i)

        def flagged(s: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.get(h, (F.get(s, i) % n).cast("int")).eqNullSafe(F.get(h, (F.get(s, j) % n).cast("int")))

            here = F.filter(s, lambda x, i: ((i > 0) & same(i, i - 1)) | ((i < n - 1) & same(i, i + 1)))
            spots = F.flatten(F.transform(here, lambda x: F.array(x % n, x % n + 1, x % n + 2)))
            return F.size(F.array_distinct(spots))

        return F.when(F.size(F.array_distinct(h)) == n, 0).otherwise(let(F.sort_array(packed), flagged))

    hashes = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) < 4, 0).otherwise(let(hashes, covered))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use; null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Whether a document fails by itself: too short, or mostly repeated phrases."""
    return (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > int(100 * MOST_REPEATED) * m["n_words"])


def failed(m: Column) -> Column:
    """Whether a document fails any rule: ``base_failed``, many symbols, or many lines that repeat earlier ones."""
    return base_failed(m) | (WORDS_PER_SYMBOL * m["n_symbols"] > m["n_words"]) | (LINES_PER_REPEAT * m["n_dup_lines"] > m["n_lines"])


def host_verdicts(checked: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """Judge each host from rows of ``source`` and ``failed``.

    The beta prior has the mean and spread of the failing shares over hosts
    (method of moments, weighing hosts alike); ``host_rate`` is the share after
    adding the prior's counts. With fewer than two hosts, or no spread beyond
    what chance gives, the prior counts as much as one average host.
    """
    hosts = checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failed")
    )
    hosts = materialize(hosts)
    share = F.col("host_failed") / F.col("host_docs")
    prior = hosts.agg(
        (F.sum("host_failed") / F.sum("host_docs")).alias("mean"),
        F.var_samp(share).alias("spread"),
        F.avg(1 / F.col("host_docs")).alias("chance"),
        F.avg("host_docs").alias("typical"),
    )
    between = F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("chance")
    strength = F.when(between > 0, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / between - 1)).otherwise(F.col("typical"))
    prior = prior.select("mean", F.least(strength, F.col("typical")).alias("strength"))
    rate = (F.col("host_failed") + F.col("mean") * F.col("strength")) / (F.col("host_docs") + F.col("strength"))
    # The prior is a single row of totals.
    judged = hosts.crossJoin(F.broadcast(prior)).withColumn("host_rate", rate)
    return judged.select("source", "host_docs", "host_failed", "host_rate", (F.col("host_rate") <= most_failing).alias("host_kept"))


def keep_good_documents(docs: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """The documents that pass the rules and whose host passes too, with all their columns.

    ``docs`` needs ``text`` and ``source``, either of them null; documents
    without a source form one host.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source", let(measures(F.col("text")), failed).alias("failed"))
    judged = join_by_source(rows.filter(~F.col("failed")), host_verdicts(rows, most_failing).select("source", "host_kept"))
    return judged.filter("host_kept").select("doc.*")


def quality_report(docs: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and the verdict after all rules and its host's."""
    measured = docs.select("doc_id", "source", measures(F.col("text")).alias("m"))
    m = F.col("m")
    checked = materialize(measured.select("doc_id", "source", "m.*", base_failed(m).alias("base_failed"), failed(m).alias("failed")))
    hosts = host_verdicts(checked, most_failing)
    return join_by_source(checked, hosts.select("source", "host_rate", "host_kept")).select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "host_rate", (~F.col("failed") & F.col("host_kept")).alias("kept"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """``quality_report`` for the documents table."""
    return quality_report(read_table(spark, base_dir, "documents"))
