"""Remove lines that repeat an earlier line, exactly or but for one word.

Two different lines are near copies when one word was replaced, inserted or
deleted and the longer has at least :data:`MIN_WORDS` words, so four fifths of
it or more agree.  They are found by their deletion neighbourhood: each line is
keyed by all its variants with one word left out, a line meets the earliest
other line that shares a variant, and the pair is then compared word by word.
An edit of one word leaves one half of the line alone, so only lines that share
a half with another line emit variants.

Lines are told apart by 96 bits of hashes.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.workspace import materialize

MIN_WORDS = 5


def _versions(documents: DataFrame) -> DataFrame:
    """Texts with what names them: the id, and a hash for ids that come with several texts."""
    return documents.select("doc_id", F.xxhash64("text").alias("version"), "text").filter("text is not null")


def _halves(line: Column, n: Column) -> list[Column]:
    """Keys of the first and the last half of ``line`` when it is compared as one of ``n`` words."""
    size = F.floor(n / 2).cast("int")
    first, last = (F.call_function("substring_index", line, F.lit(" "), count) for count in (size, -size))
    return [F.xxhash64(n, F.lit(0), first), F.xxhash64(n, F.lit(1), last)]


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Every different line at its earliest place, with the keys of its halves; blank lines all count as different."""
    lines = _versions(documents).select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = (F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1).cast("int")
    counted = lines.withColumn("words", words).withColumn("blank", ~F.col("content").rlike(r"[^\x20\x09-\x0D]"))
    halves = F.array(*_halves(F.col("content"), F.col("words")), *_halves(F.col("content"), F.col("words") - 1))
    place = F.struct("doc_id", "version", "line")
    keyed = counted.select(
        place.alias("place"),
        "blank",
        F.when(F.col("blank"), F.xxhash64(place)).otherwise(F.xxhash64("content")).alias("long_hash"),
        F.when(F.col("blank"), F.col("line")).otherwise(F.hash("content")).alias("short_hash"),
        F.when(~F.col("blank") & (F.col("words") >= MIN_WORDS - 1), halves).alias("halves"),
    )
    first = F.min(F.struct("place", "halves")).alias("first")
    return keyed.groupBy("blank", "long_hash", "short_hash").agg(first).select("long_hash", "first.place", "first.halves")


def _near_candidates(distinct: DataFrame) -> DataFrame:
    """Places of the lines that share a half with another line."""
    keyed = distinct.select("place", "long_hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = keyed.groupBy("half").agg(F.min("long_hash").alias("least"), F.max("long_hash").alias("most")).filter("least <> most")
    return keyed.join(shared.select("half"), "half", "left_semi").select("place").distinct()


def _with_words(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the lines at ``places``."""
    wanted = places.groupBy(F.col("place.doc_id").alias("of_doc"), F.col("place.version").alias("of_version")).agg(
        F.collect_list("place.line").alias("wanted")
    )
    texts = _versions(documents)
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["of_doc"]) & (texts["version"] == wanted["of_version"]))
    split = found.select("doc_id", "version", "wanted", F.split("text", "\n").alias("lines"))
    each = split.select("doc_id", "version", F.explode("wanted").alias("line"), "lines")
    line = F.get("lines", F.col("line"))
    return each.select(F.struct("doc_id", "version", "line").alias("place"), F.split(line, " ").alias("words")).distinct()


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two different word lists become equal by replacing, inserting or deleting one word."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    skip_a, skip_b = (F.size(a) >= F.size(b)).cast("int"), (F.size(b) >= F.size(a)).cast("int")
    rest_a, rest_b = F.slice(a, differ + skip_a, F.size(a)), F.slice(b, differ + skip_b, F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (rest_a == rest_b)


def _near_copies(lines: DataFrame) -> DataFrame:
    """Places of the lines that are one word apart from an earlier one of ``lines`` (``place``, ``words``)."""
    numbered = lines.select(F.xxhash64("place").alias("id"), "place", "words")
    each = numbered.select("id", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    each = each.select("id", "n", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved_up"))
    whole_line = Window.partitionBy("id")
    up_to_here = whole_line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A line's key joins the hashes of its words at their positions; words after a removed one move up.
    line_key = F.bit_xor("here").over(whole_line)
    before = F.bit_xor("here").over(up_to_here).bitwiseXOR(F.col("here"))
    after = F.bit_xor("moved_up").over(whole_line).bitwiseXOR(F.bit_xor("moved_up").over(up_to_here))
    keyed = each.select("id", "n", "i", "here", line_key.alias("all"), before.bitwiseXOR(after).alias("others"))
    replaced = F.struct(F.xxhash64("n", "i", F.col("all").bitwiseXOR(F.col("here"))).alias("key"), F.lit(False).alias("whole"))
    shortened = F.struct(F.xxhash64(F.col("n") - 1, F.col("others")).alias("key"), F.lit(False).alias("whole"))
    whole = F.struct(F.xxhash64("n", "all").alias("key"), F.lit(True).alias("whole"))
    cut = F.when(F.col("n") >= MIN_WORDS, F.array(replaced, shortened))
    emitted = F.filter(F.concat(F.coalesce(cut, F.array(whole)), F.array(whole)), lambda v: ~v["whole"] | (F.col("i") == 0))
    variants = materialize(keyed.select("id", F.explode(emitted).alias("variant")).select("id", "variant.*"), "line-variants")
    shared = variants.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least <> most")
    variants = variants.join(shared.select("key"), "key", "left_semi").join(numbered.select("id", "place"), "id")
    variants = materialize(variants, "shared-variants")
    earliest = variants.groupBy("key").agg(
        F.min(F.when(~F.col("whole"), F.col("place"))).alias("first_cut"),
        F.min(F.when(F.col("whole"), F.col("place"))).alias("first_whole"),
    )
    # Cut lines meet the earliest cut one where a word was replaced, and the whole one where a word was inserted.
    partners = F.explode(F.when(F.col("whole"), F.array("first_cut")).otherwise(F.array("first_cut", "first_whole")))
    pairs = variants.join(earliest, "key").select("place", partners.alias("earlier")).filter("earlier < place").distinct()
    ours, theirs = lines.select("place", "words"), lines.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words"))
    compared = pairs.join(ours, "place").join(theirs, "earlier")
    return compared.filter(_one_word_apart(F.col("words"), F.col("earlier_words"))).select("place").distinct()


def _line_count(text: Column | str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1


def _kept_lines(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` as ``row``, with the numbers of the lines that it keeps (null for none)."""
    distinct = materialize(_distinct_lines(documents), "distinct-lines")
    candidates = materialize(_with_words(documents, _near_candidates(distinct)), "near-lines")
    kept = distinct.select("place").join(_near_copies(candidates), "place", "left_anti")
    per_document = kept.groupBy(F.col("place.doc_id").alias("of_doc"), F.col("place.version").alias("of_version")).agg(
        F.sort_array(F.collect_list("place.line")).alias("kept")
    )
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    same = rows["doc_id"].eqNullSafe(per_document["of_doc"]) & (rows["version"] == per_document["of_version"])
    return rows.join(per_document, same, "left").select("row", "kept")


def _remaining_text() -> Column:
    """The text of ``row`` with only its ``kept`` lines."""
    # As the argument of a lambda the split text is worked out once, not for every line.
    join_kept = lambda lines: F.array_join(F.transform("kept", lambda i: F.get(lines, i)), "\n")
    some = F.get(F.transform(F.array(F.split("row.text", "\n")), join_kept), 0)
    whole = F.size("kept") == _line_count("row.text")
    return F.when(F.col("row.text").isNull() | whole, F.col("row.text")).when(F.col("kept").isNull(), F.lit("")).otherwise(some)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with only the lines that repeat no earlier line, exactly or but for one word.

    Earlier means in a document with a smaller ``doc_id`` (null first), or
    higher up in the same one.  Lines are judged on the input, not on what is
    left.  Blank lines stay.  One row per input row: a text all of whose lines
    were removed becomes empty, a null text stays null.  Rows that agree in
    ``doc_id`` and ``text`` are one document and keep the same lines.  Other
    columns pass through whatever their names.
    """
    return _kept_lines(documents).select(F.col("row").withField("text", _remaining_text()).alias("row")).select("row.*")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its remaining text, and how many lines were removed (null for null texts)."""
    kept = _kept_lines(tables.table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.col("n_lines") - F.coalesce(F.size("kept"), F.lit(0))
    return kept.select("row.doc_id", _remaining_text().alias("text"), _line_count("row.text").alias("n_lines"), "kept").select(
        "doc_id", "text", "n_lines", F.when(F.col("n_lines").isNotNull(), removed).alias("n_removed")
    )
