"""Dropping recurring lines by their templates.

Lines are parsed like log messages, through a tree of fixed depth: first by
number of words, then by the leading words. Words with digits count as
variable from the start, unless little else is left of the line: dates, rows of
numbers and the like are data, so they recur only where they are equal, and a
line of nothing but numbers never does. A leaf holds as many templates as its
lines form: each line is known by those of its fixed words after the leading
ones that are commonest at their place in the leaf, as many as lines must agree
in, and lines known by the same words share a template. A template found in
enough documents is
boilerplate: it stays in the document with the smallest id and is dropped from
all others.

Everything is counted per distinct line before lines meet in a leaf, and a
leaf is only ever counted, not gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import WORD, table, without
from ledgerloom.session import checkpoint

LEADING = 3
#: A line with variables has at least so many fixed words, and no more variables than them; otherwise it is data.
LEAST_FIXED = 2
VARIABLE = "<*>"
ADDED = ("n_lines", "n_dropped", "kept_text")


def masked(line: Column) -> Column:
    """A line whose words with digits read as a variable."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^ \t-\r0-9]*[0-9][^ \t-\r]*", VARIABLE)).otherwise(line)


def n_words(line: Column) -> Column:
    """Words of a trimmed line that has some: one more than its spaces, unless other white space or double spaces occur."""
    unusual = F.lit(False)
    for gap in ("  ", "\t", "\n", "\v", "\f", "\r"):
        unusual = unusual | F.contains(line, F.lit(gap))
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(unusual, F.regexp_count(line, F.lit(WORD))).otherwise(spaces + 1)


def recurring_lines(lines: DataFrame, agree: float, long_line: int, few: int, many: int) -> DataFrame:
    """(row, number) of the lines to drop, from ``lines`` (row, doc_id, number, line)."""
    # Lines without a fixed word go first: a filter on what is parsed below would parse every line several times.
    worded = lines.where(F.col("line").rlike(r"(^|[ \t-\r])[^ \t-\r0-9]+([ \t-\r]|$)")).withColumn("__masked", F.trim(masked(F.col("line"))))
    variables = (F.length("__masked") - F.length(F.replace("__masked", F.lit(VARIABLE), F.lit("")))) / len(VARIABLE)
    worded = worded.withColumn("__words", n_words(F.col("__masked"))).withColumn("__fixed", F.col("__words") - variables)
    # A line without variables is its own mask. Data keep their numbers and are compared as a whole.
    data = (variables > 0) & ((F.col("__fixed") < LEAST_FIXED) | (2 * F.col("__fixed") < F.col("__words")))
    worded = worded.withColumn("line", F.when(data, F.trim("line")).otherwise(F.col("__masked")))
    leaf = F.when(data, F.xxhash64("line")).otherwise(F.xxhash64("__words", F.substring_index("line", " ", LEADING)))
    parsed = worded.select("row", "doc_id", "number", leaf.alias("leaf"), "line")
    shared = parsed.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1").select("leaf")
    found = checkpoint(parsed.join(shared, "leaf").withColumn("exact", F.xxhash64("line")))
    distinct = found.groupBy("leaf", "exact").agg(F.count("*").alias("n"), F.first("line").alias("line"))
    distinct = checkpoint(distinct.select("leaf", "exact", "n", F.regexp_extract_all("line", F.lit(WORD), F.lit(0)).alias("words")))
    at = distinct.select("leaf", "exact", "n", F.posexplode("words").alias("place", "word")).where((F.col("place") >= LEADING) & (F.col("word") != VARIABLE))
    at = at.select("leaf", "exact", "n", "place", F.xxhash64("leaf", "place", "word").alias("key"))
    # A word seen once at its place is in no other line.
    counted = at.groupBy("key").agg(F.sum("n").alias("seen")).where("seen > 1")
    known_by = at.join(counted, "key").groupBy("leaf", "exact").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("seen")).alias("rank"), "place", "key"))).alias("top"))
    fixed = F.size(F.filter(F.slice("words", LEADING + 1, F.greatest(F.size("words"), F.lit(1))), lambda w: w != VARIABLE))
    needed = F.ceil(F.round(agree * fixed, 6)).cast("int")
    top = F.transform(F.slice("top", 1, F.greatest(needed, F.lit(0))), lambda x: x["key"])
    templates = distinct.join(known_by, ["leaf", "exact"], "left").select(
        "leaf", "exact", F.size("words").alias("length"),
        F.when((needed > 0) & (F.size("top") >= needed), F.xxhash64(F.array_sort(top))).otherwise(F.col("exact")).alias("template"))
    placed = checkpoint(found.select("row", "doc_id", "number", "leaf", "exact").join(templates, ["leaf", "exact"]))
    # Documents are counted after each has been reduced to one row per template.
    once = placed.select("template", "length", "doc_id", "row").distinct()
    recurring = (once.groupBy("template", "length").agg(F.count("*").alias("docs"), F.min(F.struct("doc_id", "row")).alias("first"))
                 .where(F.col("docs") >= F.when(F.col("length") >= long_line, few).otherwise(many)).select("template", "length", "first"))
    return placed.join(recurring, ["template", "length"]).where(F.col("row") != F.col("first.row")).select("row", "number")


def drop_recurring_lines(docs: DataFrame, agree: float = 0.8, long_line: int = 20, few: int = 2, many: int = 5) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines of a template agree in at least the share ``agree`` of the fixed words after
    their leading ones. A template is boilerplate when at least ``few`` documents have it, for
    lines of ``long_line`` words or more, or ``many`` for shorter ones. Lines
    that consist of numbers for the most part must be equal to recur, and those
    of numbers alone are kept. Null ids come first in the order of ids. Null
    text stays null and has no lines. Lines without words are kept. Rows equal
    in id and text count as one document. Input columns named like added ones
    are replaced.
    """
    docs = without(docs, *ADDED, "__row").withColumn("__row", F.xxhash64("doc_id", "text"))
    lines = docs.select(F.col("__row").alias("row"), "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    dropped = recurring_lines(lines, agree, long_line, few, many)
    dropped = dropped.groupBy(F.col("row").alias("__row")).agg(F.collect_set("number").alias("__dropped"))
    joined = docs.join(dropped, "__row", "left")
    all_lines = F.split("text", "\n")
    kept = F.array_join(F.filter(all_lines, lambda x, i: ~F.array_contains("__dropped", i)), "\n")
    return joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).cast("long"),
        "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
        "kept_text": F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(kept)}).drop("__row", "__dropped")


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; ``n_chars``, if there, follows."""
    cut = drop_recurring_lines(docs).withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*[c for c in docs.columns if c.lower() not in ADDED])


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document of ``documents``, and what is left of its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text")
