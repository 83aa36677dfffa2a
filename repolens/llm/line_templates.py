"""Boilerplate lines, found as templates that recur across documents.

A line's place in a tree of fixed depth is its number of words and its first
words. Words that hold a digit are numbers, dates and ids; they are fields, and
never count as fixed words. Of the other words of a line, the most frequent at
their positions in the leaf are constant, MIN_CONSTANT of them at least, and
those that are rarer than these are fields too, however often a value occurs.
A line's template is what stays constant. Lines of templates that recur across
documents are dropped; a long line needs fewer documents to recur.

Near copies of a document count once, so what only they share stays in them:
each text counts for one divided by the number of texts that have nearly all of
its shingles, which adds up to one for a group of copies of any size.

Only hashes of lines are counted at first. The words of a line are looked at
when its leaf has lines from enough documents, and the shingles of a text when
it has a shared line. A bitmap of fixed size, which every task gets, holds back
most other rows before they are shuffled; the joins after it are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

MIN_DOCS = 5  # that are not near copies, for a template to recur
LONG_WORDS = 50  # a line with more words recurs from LONG_DOCS documents on
LONG_DOCS = 2
LEAD_WORDS = 3  # the tree's levels below the number of words
MIN_CONSTANT = 0.8  # share of a line's words without digits that are constant
MIN_FIXED = 1 / 3  # share of all its words that are constant
SHINGLE_WORDS = 4
SKETCH = 64  # smallest shingle hashes that are kept of a text
NEAR_SHARE = 0.85  # of a text's shingles that its near copies have too, at least
BITMAP_BITS = 1 << 26  # 8 MB

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
FIELD = "0"  # stands for every word with a digit


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def _words(line: Column) -> Column:
    spaced = F.regexp_replace(line, SPACE, " ")
    return F.split(F.regexp_replace(spaced, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", FIELD), " ")


def _lines(texts: DataFrame) -> DataFrame:
    """Every line with a word: text_key and line_key, hashes of both, and the line."""
    return (texts.select(F.xxhash64("text").alias("text_key"),
                         F.explode(F.split("text", "\n")).alias("line"))
            .select("text_key", F.btrim("line", F.lit(BLANKS)).alias("line"))
            .where("line <> ''").withColumn("line_key", F.xxhash64("line")))


def _placed(lines: DataFrame) -> DataFrame:
    """text_key and line_key of every line with n, its number of words, and its leaf."""
    lead = _words(F.regexp_extract("line", rf"^(?:\S+\s*){{1,{LEAD_WORDS}}}", 0))
    return lines.select("text_key", "line_key", F.size(F.split("line", SPACE)).alias("n"),
                        lead.alias("lead")).select(
        "text_key", "line_key", "n", F.xxhash64("n", F.slice("lead", 1, LEAD_WORDS)).alias("leaf"))


def _likely(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``.

    The bitmap has the same size for every input; the fuller it is, the more rows pass.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS)) + 1
    bits = (keys.select(F.bitmap_bucket_number(bit).alias("part_"),
                        F.bitmap_bit_position(bit).alias("bit_"))
            .repartition("part_").groupBy("part_")
            .agg(F.bitmap_construct_agg("bit_").alias("bits_")))
    # Never null, so that no null filter computes the key a second time.
    placed = rows.withColumns({"part_": F.coalesce(F.bitmap_bucket_number(bit), F.lit(0)),
                               "bit_": F.coalesce(F.bitmap_bit_position(bit), F.lit(0))})
    return placed.join(F.broadcast(bits), "part_").where("""
        shiftright(cast(conv(hex(substring(bits_, cast(bit_ div 8 + 1 as int), 1)), 16, 10) as int),
                   cast(bit_ % 8 as int)) % 2 = 1""").select(*rows.columns)


def _sketches(texts: DataFrame) -> DataFrame:
    """text_key and sketch, the smallest hashes of the text's shingles, for each text."""
    words = texts.select("text_key", F.split(F.btrim(F.lower("text"), F.lit(BLANKS)), SPACE)
                         .alias("w"))
    shingle = ", ".join(f"get(w, i + {k})" for k in range(SHINGLE_WORDS))
    return words.selectExpr("text_key", f"""slice(sort_array(array_distinct(
        transform(sequence(0, greatest(0, size(w) - {SHINGLE_WORDS})),
                  i -> xxhash64({shingle})))), 1, {SKETCH}) as sketch""")


def _copies(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """text_key and copies, for the texts of ``keys`` that have near copies among them.

    copies is how many texts, itself included, have nearly all of a text's shingles.
    """
    keyed = _likely(texts.select(F.xxhash64("text").alias("text_key"), "text"), keys, "text_key")
    sketches = stored(_sketches(keyed).join(keys.hint("merge"), "text_key", "left_semi")
                      .dropDuplicates(["text_key"]), "line-sketches")
    hashes = sketches.select("text_key", F.size("sketch").alias("size"),
                             F.explode("sketch").alias("shingle"))
    shared = stored(hashes.groupBy("shingle").agg(F.count("*").alias("texts"))
                    .where("texts > 1"), "line-shingles")
    return (hashes.join(shared.hint("merge"), "shingle").groupBy("text_key", "size")
            .agg(F.sort_array(F.collect_list("texts"), asc=False).alias("texts"))  # SKETCH at most
            .withColumn("least", F.ceil(F.col("size") * NEAR_SHARE).cast("int"))
            .where(F.size("texts") >= F.col("least"))
            .selectExpr("text_key", "texts[least - 1] as copies"))


def recurring_lines(texts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The lines of recurring templates: text_key and line_keys, an array, for
    each text that has any. ``texts`` has column text."""
    lines = _lines(texts)
    needed = F.when(F.col("n") > LONG_WORDS, min(LONG_DOCS, min_docs)).otherwise(min_docs)
    keys = stored(_placed(lines), "line-keys")
    leaves = stored(keys.select("leaf", "text_key", needed.alias("needed")).distinct()
                    .groupBy("leaf", "needed").count().where("count >= needed")
                    .select("leaf", "needed"), "line-leaves")
    seen = stored(keys.join(leaves, "leaf").distinct(), "line-candidates")
    # Each distinct line once, weighted by its texts, so that a frequent line is one row.
    counted = stored(seen.groupBy("leaf", "line_key", "needed", "n").agg(
        F.count("*").alias("texts")), "line-counts")
    worded = _likely(lines.select("line_key", "line"), counted, "line_key").dropDuplicates(
        ["line_key"])
    distinct = stored(counted.join(worded, "line_key").withColumn(
        "words", _words(F.col("line"))).withColumn(
        "plain", F.size(F.filter("words", lambda w: w != FIELD))).drop("line"), "line-distinct")
    words = distinct.select(
        "leaf", "line_key", "needed", "texts", "n", "plain",
        F.posexplode("words").alias("at", "word")).where(F.col("word") != FIELD).withColumn(
        "word", F.xxhash64("at", "word")).drop("at")
    common = stored(words.groupBy("leaf", "word", "needed").agg(F.sum("texts").alias("seen"))
                    .where("seen >= needed").select("leaf", "word", "seen"), "line-constants")
    templates = stored(
        words.drop("texts").join(common, ["leaf", "word"]).groupBy("leaf", "line_key")
        .agg(F.sort_array(F.collect_list(F.struct("seen", "word")), asc=False).alias("w"),
             F.max("n").alias("n"), F.ceil(F.max("plain") * MIN_CONSTANT).cast("int").alias("least"))
        .where(F.size("w") >= F.col("least"))
        .withColumn("w", F.expr("filter(w, x -> x.seen >= w[least - 1].seen)"))
        .where(F.size("w") >= F.col("n") * MIN_FIXED)
        .selectExpr("leaf", "line_key", "aggregate(w, 0L, (a, x) -> a ^ x.word) as template"),
        "line-templates")
    placed = seen.select("leaf", "line_key", "text_key", "needed").join(
        templates, ["leaf", "line_key"])
    pairs = placed.select("leaf", "template", "needed", "text_key").distinct()
    shared = (pairs.groupBy("leaf", "template", "needed").count().where("count >= needed")
              .select("leaf", "template"))
    held = stored(placed.join(shared, ["leaf", "template"], "left_semi"), "line-shared")
    copies = stored(_copies(texts, held.select("text_key").distinct()), "line-copies")
    share = 1 / F.coalesce("copies", F.lit(1))
    # Shares of a group of copies add up to about one, hence the half.
    recurring = stored(
        held.select("leaf", "template", "needed", "text_key").distinct()
        .join(copies, "text_key", "left").groupBy("leaf", "template", "needed")
        .agg(F.sum(share).alias("documents")).where("documents > needed - 0.5D")
        .select("leaf", "template"), "line-recurring")
    return (held.join(recurring, ["leaf", "template"], "left_semi")
            .groupBy("text_key").agg(F.collect_set("line_key").alias("line_keys")))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, text_col: str = "text",
                         dropped_col: str = "dropped_lines") -> DataFrame:
    """``docs`` with recurring lines taken out of the text, and how many went.

    All rows and columns stay. Lines are compared without the white space
    around them; blank lines stay. Null and empty texts stay as they are, with 0
    lines dropped; a text of recurring lines only becomes empty. Repeated rows
    are treated alike, and an empty table gives an empty table.
    """
    cuts = stored(recurring_lines(docs.select(F.col(text_col).alias("text")), min_docs),
                  "line-cuts").select(F.col("text_key").alias("cut_key_"),
                                      F.col("line_keys").alias("cut_lines_"))
    lines = F.split(text_col, "\n")
    rest = F.filter(lines, lambda line: ~F.array_contains("cut_lines_", _line_key(line)))
    # The table of cuts grows with the corpus, so both sides are shuffled at every size.
    joined = docs.join(cuts.hint("merge"), F.xxhash64(text_col) == F.col("cut_key_"), "left")
    rest = joined.withColumn("cut_rest_", F.when(F.col("cut_lines_").isNotNull(), rest))
    cut = F.col("cut_rest_").isNotNull()
    return rest.withColumn(
        dropped_col, F.when(cut, F.size(lines) - F.size("cut_rest_")).otherwise(F.lit(0))
    ).withColumn(text_col, F.when(cut, F.array_join("cut_rest_", "\n")).otherwise(F.col(text_col))
                 ).drop("cut_key_", "cut_lines_", "cut_rest_")
