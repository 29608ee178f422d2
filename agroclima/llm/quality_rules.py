"""Rule-based quality filter: word and line measures, and lines repeated across a host.

Built from DataFrame functions only. A line that many different documents of one host share
(a menu, a notice) is removed; a document left with little after that is rejected. Copies of
one document do not make its lines common: exact ones count once, and near ones are told by
their longest own line, which is an edited one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm.scratch import written

_BLANK = r"[\x20\x09-\x0D]+"
#: Documents with fewer words, or less of their words left, are rejected.
MIN_WORDS = 10
MIN_LEFT = 0.3
#: A text whose repeated five-word runs cover a larger percentage of its words is rejected.
MAX_REPEATED_PERCENT = 20
#: A line is common in a host from so many documents with different lines on, if so many of
#: them are no near copies of others.
COMMON_DOCUMENTS = 10
DIFFERENT_DOCUMENTS = 5
#: Share of a document's shared and own words that its longest own line has at least, or the
#: document counts as a near copy.
OWN_SHARE = 0.03
#: Five-word windows by which edited lines are recognised.
FRAGMENTS = 6

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*MEASURES, "base_failed", "n_common_lines", "clean_text", "kept")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in ``words``."""
    windows = F.when(
        F.size(words) >= 5,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 5),
            lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(5)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(in_order, lambda s: _let(_repeated(s), _span))

    def _repeated(s: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))

        again = F.filter(s, lambda x, k: same(x, k + 1) | same(x, k - 1))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def _span(starts: Column) -> Column:
        # A window covers five words, or those up to the next repeated window.
        new = F.transform(starts, lambda p, k: F.least(F.lit(5), F.coalesce(F.get(starts, k + 1) - p, F.lit(5))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return _let(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    )


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures of single texts and ``base_failed``; a null text has no words.

    ``n_words``, ``word_chars`` (their code points), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in five-word windows found twice or more). ``base_failed``: too few words or too
    many repeated ones.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    by_words = _let(
        F.array_remove(F.split(text, _BLANK), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = _let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda with_words: (F.size(with_words) - F.size(F.array_distinct(with_words))).cast("long"),
    )
    return (
        docs.withColumns(
            {
                "_by_words": by_words,
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": lines,
            }
        )
        .withColumns({name: F.col("_by_words")[name] for name in ("n_words", "word_chars", "n_repeat_words")})
        .drop("_by_words")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def _row_key() -> Column:
    """Equal for rows whose id, host and text are equal, which then share a verdict."""
    return F.xxhash64("doc_id", F.coalesce(F.col("source"), F.lit("")), "text")


def _fragments(line: Column) -> Column:
    """The lowest hashes of a line's five-word windows; a shorter line is one window."""
    windows = _let(
        F.split(line, " "),
        lambda w: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - 5, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(5)]),
        ),
    )
    return F.slice(F.sort_array(F.array_distinct(windows)), 1, FRAGMENTS)


def common_lines(docs: DataFrame) -> DataFrame:
    """Find each document's lines that are common in its host.

    Returns ``_row`` (see ``_row_key``), ``_lines`` (their positions among all lines, from 0)
    and ``_words`` (the words in them), for documents that have any. Lines are compared in
    lower case, with blanks squeezed.
    """
    plain = F.regexp_replace(F.lower(F.col("text")), r"[\x20\x09\x0B-\x0D]+", " ")
    lines = F.transform(
        F.split(plain, "\n"),
        lambda raw, at: _let(
            F.trim(raw),
            lambda line: F.when(
                line != "",
                F.struct(
                    at.alias("at"),
                    F.xxhash64(line).alias("hash"),
                    (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words"),
                    _fragments(line).alias("fragments"),
                ),
            ),
        ),
    )
    rows = written(
        docs.where("text is not null")
        .select(_row_key().alias("_row"), F.xxhash64("source").alias("host"), F.array_compact(lines).alias("lines"))
        # Documents with the same lines are one.
        .withColumn("doc", F.xxhash64(F.sort_array(F.array_distinct("lines.hash")))),
        "lines",
    )
    frequent = written(
        rows.select("host", "doc", F.explode(F.array_distinct("lines.hash")).alias("hash"))
        .distinct()
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= COMMON_DOCUMENTS)
        .select("host", "hash", F.lit(True).alias("frequent")),
        "frequent-lines",
    )
    line = F.struct("line.at", "line.hash", "line.words", "line.fragments")
    # Each document's frequent lines, and the longest of its others.
    held = written(
        rows.select("_row", "host", "doc", F.explode("lines").alias("line"))
        .withColumn("hash", F.col("line.hash"))
        .join(frequent, ["host", "hash"], "left")
        .groupBy("_row", "host", "doc")
        .agg(
            F.collect_set(F.when(F.col("frequent"), line)).alias("found"),
            F.max(F.when(F.col("frequent").isNull(), F.struct("line.words", "line.fragments"))).alias("own"),
        )
        .where(F.size("found") > 0),
        "frequent-lines-by-document",
    )
    common = written(
        held.groupBy("host", "doc")
        .agg(F.min("found.hash").alias("hashes"))
        .join(_different_documents(held), ["host", "doc"])
        .select("host", F.explode(F.array_distinct("hashes")).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= DIFFERENT_DOCUMENTS)
        .select("host", "hash"),
        "common-lines",
    )
    return written(
        held.select("_row", "host", F.explode("found").alias("line"))
        .select("_row", "host", F.col("line.hash").alias("hash"), F.struct("line.at", "line.words").alias("line"))
        .join(common, ["host", "hash"])
        .groupBy("_row")
        .agg(F.collect_set("line").alias("found"))
        .select(
            "_row",
            F.col("found.at").alias("_lines"),
            F.aggregate("found", F.lit(0), lambda total, line: total + line["words"]).alias("_words"),
        ),
        "common-lines-by-document",
    )


def _different_documents(held: DataFrame) -> DataFrame:
    """``host`` and ``doc`` of documents that are no near copies of others in their host.

    The longest line that few others have speaks for a document. In a near copy it is an
    edited line, and has fragments of a frequent line or of another copy's; or it is short
    against the text. Of documents that share fragments, only the first can count.
    """
    all_words = F.aggregate("found", F.lit(0), lambda total, line: total + line["words"]) + F.col("own.words")
    own = held.where(F.col("own.words") >= OWN_SHARE * all_words).select(
        "host", F.explode("own.fragments").alias("fragment"), "doc", F.size("own.fragments").alias("size")
    )
    frequent = held.select("host", F.explode("found").alias("line")).select(
        "host", F.explode("line.fragments").alias("fragment"), F.lit(-(2**63)).alias("doc"), F.lit(0).alias("size")
    )
    return (
        own.union(frequent)
        .groupBy("host", "fragment")
        .agg(F.min(F.struct("doc", "size")).alias("first"))
        .groupBy("host", "first")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == F.col("first.size"))
        .select("host", F.col("first.doc").alias("doc"))
    )


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every document, remove its common lines and give a verdict.

    ``docs`` needs ``doc_id``, ``source`` (the host) and ``text``. All rows and columns are
    kept; columns named like those added here (``ADDED``) are replaced. Adds the measures of
    ``measured``, ``n_common_lines``, ``clean_text`` (the text without common lines) and
    ``kept``: false if ``base_failed``, or if common lines leave fewer than ``MIN_WORDS``
    words or a smaller share than ``MIN_LEFT``. Documents without a host count as one host.
    """
    docs = docs.drop(*ADDED)
    left = F.col("n_words") - F.coalesce("_words", F.lit(0))
    lines = F.split("text", "\n")
    clean = _let(
        lines,
        lambda all_lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_lines")),
                lambda i: F.get(all_lines, i),
            ),
            "\n",
        ),
    )
    return (
        measured(docs)
        .withColumn("_row", _row_key())
        # These rows grow with the corpus: no broadcast, however few there are.
        .join(common_lines(docs).hint("merge"), "_row", "left")
        .withColumn("n_common_lines", F.coalesce(F.size("_lines"), F.lit(0)).cast("long"))
        .withColumn("clean_text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(clean))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= MIN_LEFT * F.col("n_words")),
        )
        .drop("_row", "_lines", "_words")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", *MEASURES, "base_failed", "kept", "n_common_lines"
    )
