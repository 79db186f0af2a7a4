"""Quality rules: divergence of a document from how its language is usually written.

For each document two histograms are taken: of character classes, and of the
language's commonest words beside all its other words. The references are the
same histograms over all documents of the language. A document is rejected when
the Jensen-Shannon distance to its reference is above a limit in either
histogram. A histogram with few counts says little, so both comparisons have a
minimum length in words, below which they pass, and the limit for words is wider
for shorter texts.

A text without a language is read as the known language whose common words it
has most of. A language without a word list is compared by character classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import WORD, table, without
from ledgerloom.session import checkpoint

#: Very common words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "was", "on", "with", "as", "by", "are", "be"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est", "pour", "qui", "dans", "par"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "im", "für", "ein", "eine", "nicht"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "una"),
}
#: Character classes counted beside letters and white space, which are the rest of the text.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,;:!?]", "symbol": r"[#*$%&|<>]", "other": r"[^\p{L}\p{N}\s.,;:!?#*$%&|<>]"}
#: Languages that get a reference; there are fewer than 200 two-letter codes.
MOST_LANGUAGES = 200

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*COUNTS, "base_failed", "class_distance", "word_distance", "kept")


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two count arrays of equal length; null if either is empty."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    term = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    tp, tq = total(p), total(q)
    pieces = F.zip_with(p, q, lambda x, y: (term(x / tp, (x / tp + y / tq) / 2) + term(y / tq, (x / tp + y / tq) / 2)) / 2)
    return F.when((tp > 0) & (tq > 0), F.sqrt(F.greatest(total(pieces), F.lit(0.0))))


def occurrences(words: Column, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word)).cast("double")


def shifted(a: str, by: int = 1) -> Column:
    return F.slice(a, by + 1, F.greatest(F.size(a), F.lit(1)))


def repeated_window_words(words: str) -> list[tuple[str, Column]]:
    """Steps that count the words lying in 8-word windows found twice or more in the text.

    Windows are compared by 64-bit hashes, built by doubling: of 1, 2, 4 and
    8 words. Only texts with a repeated window go on to locate them. Every
    array is zipped with itself, shifted, rather than looked up by position,
    so that no step is evaluated anew for each element.
    """
    double = lambda a, by: F.zip_with(a, shifted(a, by), lambda x, y: F.xxhash64(x, y))
    repeats = F.size(F.array_distinct("__h8")) < F.size("__h8")
    placed = F.when(repeats, F.sort_array(F.transform("__h8", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    tied = F.zip_with("__placed", shifted("__placed"), lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False)))
    after_tie = F.concat(F.array(F.lit(False)), "__tied")
    starts = F.array_compact(F.zip_with(F.zip_with("__tied", after_tie, lambda x, y: x | y), "__placed", lambda t, x: F.when(t, x["i"])))
    gaps = F.zip_with("__starts", shifted("__starts"), lambda x, y: F.least(F.lit(8), F.coalesce(y - x, F.lit(8))))
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)
    return [("__h1", F.transform(words, lambda w: F.xxhash64(w))), ("__h2", double("__h1", 1)), ("__h4", double("__h2", 2)),
            ("__h8", F.slice(double("__h4", 4), 1, F.greatest(F.size(words) - 7, F.lit(0)))), ("__placed", placed),
            ("__tied", tied), ("__starts", F.sort_array(starts)), ("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))]


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the base counts and the two histograms ``__classes`` and ``__common``.

    Null text counts as empty. Input columns named like added ones are replaced.
    """
    docs = without(docs, *ADDED)
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    docs = docs.withColumn("__words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    docs = docs.withColumn("n_words", F.size("__words").cast("long"))
    docs = docs.withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    docs = docs.withColumn("__lines", lines).withColumn(
        "n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
    docs = docs.withColumn("__marks", F.array(*[count(p) for p in CLASSES.values()]))
    letters = F.greatest(F.col("word_chars") - F.aggregate("__marks", F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    docs = docs.withColumn("n_symbols", F.col("__marks")[list(CLASSES).index("symbol")].cast("long"))
    docs = docs.withColumn("__classes", F.concat("__marks", F.array(letters, (F.length(text) - F.col("word_chars")).cast("double"))))
    lower = F.col("__lower")
    found = [F.struct(F.size(F.filter(lower, lambda w: w.isin(*known))).alias("n"), F.lit(lang).alias("lang"))
             for lang, known in COMMON_WORDS.items()]
    common = F.lit(None).cast("array<double>")
    for lang, known in COMMON_WORDS.items():
        counts = F.array(*[occurrences(lower, k) for k in known])
        common = F.when(F.col("__lang") == lang, counts).otherwise(common)
    every = sorted({w for known in COMMON_WORDS.values() for w in known})
    docs = docs.withColumn("__lower", F.filter(F.transform("__words", lambda w: F.lower(w)), lambda w: w.isin(every)))
    docs = docs.withColumn("__lang", F.when(F.col("lang").isNull(), F.array_max(F.array(*found))["lang"]).otherwise(F.col("lang")))
    docs = docs.withColumn("__common", common)
    others = F.col("n_words") - F.aggregate("__common", F.lit(0.0), lambda a, b: a + b)
    docs = docs.withColumn("__common", F.concat("__common", F.array(others)))
    for name, step in repeated_window_words("__words"):
        docs = docs.withColumn(name, step)
    return docs.drop("__words", "__lines", "__marks", "__lower", "__h1", "__h2", "__h4", "__h8", "__placed", "__tied", "__starts")


def references(measured: DataFrame) -> dict[str | None, tuple[list[float], list[float]]]:
    """Mean histograms of each language over all its documents, for the ``MOST_LANGUAGES`` with most documents.

    Under None stands the mean over all of these, for texts whose language has no reference of its own.
    """
    share = lambda a: F.transform(a, lambda x: x / F.greatest(F.aggregate(a, F.lit(0.0), lambda s, y: s + y), F.lit(1.0)))
    known = measured.where(F.col("n_words") >= 20)
    known = known.select("lang", share(F.col("__classes")).alias("c"), share(F.col("__common")).alias("w"))
    means = [F.array(*[F.avg(F.col(h)[i]) for i in range(n)]).alias(h)
             for h, n in (("c", len(CLASSES) + 2), ("w", len(COMMON_WORDS["en"]) + 1))]
    rows = known.groupBy("lang").agg(F.count("*").alias("n"), *means).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    total = lambda h: [sum(r["n"] * (x or 0) for r, x in zip(rows, column)) for column in zip(*(r[h] for r in rows))]
    return {**{r["lang"]: (r["c"], r["w"]) for r in rows}, None: (total("c"), total("w"))}


def judge(measured: DataFrame, class_limit: float = 0.3, word_limit: float = 0.15, word_spread: float = 1.1,
          min_words: int = 20, min_compared: int = 50, min_worded: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Adds both distances, ``base_failed`` and ``kept`` to measured documents.

    A text of fewer than ``min_words`` words, or with over
    ``max_repeat_percent`` of its words in repeated 8-word windows, fails the
    base rules. A text of n words may differ from its language's words by
    ``word_limit + word_spread / sqrt(n)``, for chance weighs more in short
    texts. ``measured`` is read twice: write it out before.
    """
    known = references(measured)
    mean = lambda k, i: F.array(*[F.lit(float(x or 0)) for x in known[k][i]]).cast("array<double>")
    pick = lambda i: F.coalesce(*[F.when(F.col("__lang") == k, mean(k, i)) for k in known if k is not None], mean(None, i))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    far = lambda c, limit: F.coalesce(F.col(c) > limit, F.lit(False))
    return (measured.withColumns({
        "class_distance": F.when(F.col("n_words") >= min_compared, js_distance(F.col("__classes"), pick(0))),
        "word_distance": F.when(F.col("n_words") >= min_worded, js_distance(F.col("__common"), pick(1))),
        "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & ~far("class_distance", class_limit) & ~far("word_distance", word_limit + word_spread / F.sqrt("n_words")))
        .drop("__classes", "__common", "__lang"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with their own columns."""
    return judge(checkpoint(measure(docs))).where("kept").select(*[c for c in docs.columns if c.lower() not in ADDED])


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict for every document of ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge(checkpoint(measure(docs).drop("text"))).select(
        "doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")
