"""Quality rules from line frequencies: lines that many documents of a host share are boilerplate.

Each document's lines are normalised and hashed, and a line's documents are counted per host.  Copies of
one document must not make its lines look like boilerplate, so near-copies count as one document: each document
is compared, word by word, with the first document of every line that it holds, and counts as the first one that
it is nearly equal to.  Documents that share a template but have some lines of their own all count.

Lines above the limit are removed; a document that keeps too little of itself is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.columns import SPACES, bind, words
from tripwire.session import materialize

#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Word hashes kept of a document to compare it with others.
SKETCH_WORDS = 32
#: Share of distinct words that near-copies have in common.  Below it, two lines beside a template of twenty make another document.
NEAR_COPY = 0.9


def _repeated_words(text: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more in the text, first occurrences included."""
    none = F.lit(0).cast("long")

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(by_hash: Column) -> Column:
            same = lambda x, other: F.coalesce(F.get(by_hash, other)["h"] == x["h"], F.lit(False))
            marked = F.transform(by_hash, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))
            return F.array_sort(F.array_compact(marked))

        gaps = lambda at: F.transform(at, lambda p, k: F.least(
            F.lit(WINDOW), p - F.coalesce(F.get(at, k - 1), F.lit(-WINDOW))))
        total = lambda at: F.aggregate(gaps(at), none, lambda acc, gap: acc + gap)
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, bind(bind(placed, starts), total)).otherwise(none)

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))
        return F.when(F.size(w) > WINDOW,
                      bind(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW))), covered)).otherwise(none)

    return bind(words(text), windows)


def base_metrics(text: Column) -> dict[str, Column]:
    """Per-text measures by name; null and empty texts have zeros."""
    text = F.coalesce(text, F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bind(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeated_words(text),
    }


def _normalised(line: Column) -> Column:
    """A line without its white space, in lower case and with every digit 0."""
    return F.translate(F.lower(line), "123456789" + SPACES, "0" * 9)


def _lines(text: Column, host: Column) -> Column:
    """(key, n_chars) of each line that is not blank: its hash under the host, and its characters but for white space."""
    described = lambda line: F.struct(F.xxhash64(host, line).alias("key"), F.length(line).alias("n_chars"))
    return F.filter(F.transform(F.transform(F.split(text, "\n"), _normalised), described), lambda x: x["n_chars"] > 0)


def _word_sketch(text: Column) -> Column:
    """The smallest hashes of a text's words, in order."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(words(text), lambda w: F.hash(w)))), 1, SKETCH_WORDS)


def _likeness(a: Column, b: Column) -> Column:
    """Estimated share of distinct words that two sketched texts have in common."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_WORDS)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _near_copies(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """(document, original) for each document that nearly equals the first document of one of its lines."""
    pairs = lines.where("document <> first").select("document", "first").distinct()
    own = pairs.join(texts.select("document", "sketch"), "document").withColumn("at", F.bitwise_not("first"))
    # As a computed key, it has both sides shuffled for it, so Spark can split a document with many partners.
    firsts = texts.join(pairs.select(F.col("first").alias("document")).distinct(), "document", "left_semi").select(
        F.bitwise_not("document").alias("at"), F.col("sketch").alias("first_sketch"))
    return (own.join(firsts, "at").where(_likeness(F.col("sketch"), F.col("first_sketch")) >= NEAR_COPY)
            .groupBy("document").agg(F.min("first").alias("original")))


def frequent_lines(texts: DataFrame, max_documents: float) -> DataFrame:
    """(document, key) of each line that more than ``max_documents`` documents hold, near-copies counted once."""
    # Joined on a computed key, counts are shuffled apart from their aggregation, so Spark can split a very common line.
    at = F.bitwise_not("key").alias("at")
    lines = texts.select("document", F.explode(F.array_distinct("lines.key")).alias("key"))
    holders = lines.groupBy("key").agg(F.count("*").alias("n"), F.min("document").alias("first")).where("n > 1")
    shared = materialize(lines.select("*", at).join(holders.select(at, "n", "first"), "at").drop("at"))
    often = shared.where(F.col("n") > max_documents)
    compared = shared.join(often.select("document").distinct(), "document", "left_semi")
    counted = often.join(_near_copies(compared, texts), "document", "left").select(
        "key", F.coalesce("original", "document").alias("original")).distinct()
    frequent = counted.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select(at)
    return often.select("document", "key", at).join(frequent, "at").drop("at")


def judge_lines(docs: DataFrame, text: str = "text", host: str = "source", max_documents: float = 20.0,
                min_left: float = 0.3) -> DataFrame:
    """The documents with ``removed_lines`` (hashes), ``n_removed_chars`` and ``depleted``.

    A line is removed when more than ``max_documents`` documents of its host hold it, near-copies counted once; a document is
    depleted when less than ``min_left`` of its characters remain, white space aside.  Null hosts form one host;
    null and blank texts lose nothing and are not depleted; equal rows get equal results.  Input columns named
    like the three results are replaced.
    """
    # Rows with the same text and host have the same lines and so share a key.
    document = F.xxhash64(F.col(text), F.col(host))
    texts = materialize(docs.where(F.col(text).isNotNull()).select(
        document.alias("document"), _lines(F.col(text), F.col(host)).alias("lines"), _word_sketch(F.col(text)).alias("sketch"))
        .dropDuplicates(["document"]))
    removed = frequent_lines(texts, max_documents).groupBy("document").agg(F.collect_set("key").alias("removed_lines"))
    count = lambda kept: F.aggregate(F.filter("lines", kept), F.lit(0), lambda n, x: n + x["n_chars"]).cast("long")
    sizes = texts.join(removed, "document").select(
        "document", count(lambda x: F.array_contains("removed_lines", x["key"])).alias("n_removed_chars"),
        count(lambda x: F.lit(True)).alias("n_line_chars"))
    found = removed.join(sizes, "document").select(
        F.col("document").alias("__document"), "removed_lines", "n_removed_chars",
        (F.col("n_line_chars") * (1 - min_left) < F.col("n_removed_chars")).alias("depleted"))
    rows = docs.drop("removed_lines", "n_removed_chars", "depleted").withColumn("__document", document)
    return rows.join(found, "__document", "left").drop("__document").withColumns({
        "n_removed_chars": F.coalesce("n_removed_chars", F.lit(0).cast("long")), "depleted": F.coalesce("depleted", F.lit(False))})


def without_lines(text: Column, host: Column, removed_lines: Column) -> Column:
    """The text less its removed lines; unchanged where none are."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed_lines, F.xxhash64(host, _normalised(line))))
    return F.when(removed_lines.isNull(), text).otherwise(F.array_join(kept, "\n"))


def quality_rules(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 20,
                  max_repeated: float = 0.3, **limits: float) -> DataFrame:
    """``judge_lines`` with the base measures, ``base_failed`` and ``kept``.

    The base rule fails texts of fewer than ``min_words`` words and texts of which more than ``max_repeated``
    stands in repeated windows; null and empty texts fail it.  ``kept`` is false for those and for depleted
    documents.  Input columns named like a result are replaced.
    """
    measures = base_metrics(F.col(text))
    docs = docs.drop(*measures, "base_failed", "kept").withColumns(measures)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (judge_lines(docs, text, host, **limits).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted")))
