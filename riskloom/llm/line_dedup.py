"""Remove lines that repeat an earlier line of the corpus, exactly or with one character edited.

Two lines within one edit (a character replaced, added or missing) are equal
once the right character is left out. Emitting every such variant costs a row
a character, so variants are emitted coarse to fine: first each line leaves
out one quarter at a time, and only lines that then share the other three
quarters with a different line leave out the single characters of that quarter.
A fine variant is made of its position too, so all lines that share one differ
in that character alone, and no pairs are written. A line goes only because of
an earlier one that stays: in a chain of single edits every other line stays.
Short lines would be within one edit by chance, so only their exact repeats are removed.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed

#: Parts of a line that are left out in the first step.
PARTS = 4
#: Shared coarse variants (8 bytes each) that are broadcast at most; beyond it they are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0), text in lower case without outer spaces, and its hashes; lines of white space are left out."""
    split = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
    lines = split.select("doc_id", "line_no", F.lower(F.trim("line")).alias("line")).where(F.col("line").rlike(r"(?U)\S"))
    return lines.withColumns({"key": F.xxhash64("line"), "check": F.hash("line")})


def _parts(lines: DataFrame) -> tuple[DataFrame, Column]:
    """What each line can leave out: start, width, and the hash of the rest, as a column of structs.

    A line stands for itself (``lost`` 0) and for one that has a character more
    (``lost`` 1). Quarters before the left-out one are counted from the start,
    those after it from the end, so both lines of a pair get the same rest.
    """
    lines = lines.withColumn("size", F.length("line")).withColumns(
        {f"width{lost}": F.ceil((F.col("size") + lost) / PARTS).cast("int") for lost in (0, 1)}
    )
    quarters, parts = {}, []
    for lost in (0, 1):
        width = F.col(f"width{lost}")
        for i in range(PARTS):
            quarters[f"before{lost}{i}"] = F.xxhash64(F.substring("line", width * i + 1, width))
            quarters[f"after{lost}{i}"] = quarters[f"before{lost}{i}"] if not lost else F.xxhash64(F.substring("line", width * i + 1 - lost, width))
        for i in range(PARTS):
            rest = [F.col(f"before{lost}{j}") for j in range(i)] + [F.col(f"after{lost}{j}") for j in range(i + 1, PARTS)]
            left = F.least(width, F.col("size") + lost - width * i)
            parts.append(F.struct(
                F.xxhash64(F.col("size") + lost, F.lit(i), *rest).alias("rest"), (width * i).alias("start"), left.alias("width"), F.lit(lost).alias("lost")
            ))
    return lines.withColumns(quarters), F.array(*parts)


def _near(lines: DataFrame) -> DataFrame:
    """(key, kept) for every line text with an earlier one within one edit that stays."""
    lines, choices = _parts(lines)
    parts = lines.select("doc_id", "line_no", "key", "line", F.explode(choices).alias("part")).select("*", "part.*").where("width > 0")
    rests = parts.select("key", "rest")
    shared = checkpointed(
        rests.groupBy("rest").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("rest")
    )
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    left_out = F.substring(F.col("line"), F.col("start") + 1, F.col("width") - F.col("lost"))
    met = parts.join(shared, "rest", "left_semi").select("key", "rest", "width", left_out.alias("part"), F.struct("doc_id", "line_no").alias("at"))
    texts = met.groupBy("key", "rest", "width", "part").agg(F.min("at").alias("at"))
    single = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.xxhash64("rest", i, F.left(F.col("part"), i), F.right(F.col("part"), F.col("width") - 1 - i)),
    )
    # Lines that share a variant differ in one character, so a group is no larger than the alphabet.
    group = Window.partitionBy("variant")
    variants = texts.select("key", "at", "part", F.explode(single).alias("variant"))
    first = variants.withColumn("first", F.min(F.struct("at", "part", "key")).over(group))
    later = first.where((F.col("first.at") < F.col("at")) & (F.levenshtein("part", "first.part") == 1)).select("variant", "key", "at", "first")
    later = checkpointed(later)
    return _without_chains(later.select("variant", "key", "at").union(later.select("variant", "first.key", "first.at")).distinct())


def _without_chains(members: DataFrame) -> DataFrame:
    """(key, kept) of the texts to remove, from groups (variant) of texts of which only the earliest may stay.

    A text stays if it is the earliest of all its groups. The others of these groups go, which may make the next ones
    the earliest of theirs, and so on; a chain of edits takes a round for every other text, and usually there is none.
    """
    members, removed = checkpointed(members), []
    while True:
        led = members.withColumn("first", F.min(F.struct("at", "key")).over(Window.partitionBy("variant")))
        is_first = F.col("first.key") == F.col("key")
        staying = led.groupBy("key").agg(F.every(is_first).alias("stays")).where("stays").select(F.col("key").alias("stays"))
        gone = led.where(~is_first).join(staying, F.col("first.key") == F.col("stays")).groupBy("key").agg(F.min("first.at").alias("kept"))
        removed.append(checkpointed(gone))
        if removed[-1].isEmpty():
            return reduce(DataFrame.union, removed)
        members = checkpointed(members.join(removed[-1], "key", "left_anti"))


def repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """Every line to remove: doc_id, line_no, kept_doc_id, kept_line_no, edited.

    Lines are compared in lower case without outer spaces; the earliest by
    (doc_id, line_no) stays. ``edited`` tells a line that differs by one character from
    an exact repeat. Of lines under ``min_chars`` characters only exact repeats are
    removed; null, empty and blank ones never are. Of repeated rows with one doc_id, lines
    with equal numbers count as one line. An empty table gives no rows.
    """
    lines = _lines(docs)
    texts = lines.groupBy("key", "check").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"), F.count("*").alias("n"))
    exact = texts.where("n > 1").select("key", "kept", F.lit(False).alias("edited"))
    near = _near(lines.where(F.length("line") >= min_chars)).select("key", "kept", F.lit(True).alias("edited"))
    earliest = exact.union(near).groupBy("key").agg(F.min(F.struct("kept", "edited")).alias("first")).select("key", "first.*")
    # Stored, so that the join below is a stage of its own whose large partitions (one line in many documents) Spark can split.
    earliest = checkpointed(earliest)
    return (
        lines.select("doc_id", "line_no", "key")
        .join(earliest, "key")
        .where(F.struct("doc_id", "line_no") > F.col("kept"))
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "edited")
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """The documents without their repeated lines, in the same columns.

    A document of which no text remains is dropped; one that had none before stays.
    Rows without a doc_id stay as they are.
    """
    gone = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")).join(gone, "doc_id", "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    whole = joined.select("row", text.alias("rest"), F.col("gone").isNotNull().alias("cut")).where(~F.col("cut") | (F.trim("rest") != ""))
    return whole.select(*(F.col("rest").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
