"""Fingerprints of documents as Merkle trees over their sections and paragraphs.

Lines are the sections of a text. They are cut into phrases of a few words, and the cuts depend on the
last letter of a word only, so an edit moves no cut but its own and texts of any length have parts to
compare. A leaf is the hash of a phrase, a section's node the hash of its leaves, the root the hash of
all nodes. Equal roots mean equal texts; where roots differ, the branches that differ lead to the edits.

A fingerprint is text: the root, ``;``, then a group for each section, a space apart. A group is the
section's node, ``:`` and its leaves, cut to 16 and 6 hexadecimal digits. Hashes are made from whole ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.llm.shared import stored

LEAF_DIGITS, NODE_DIGITS = 6, 16
#: A phrase ends after a word that does not end in one of these letters.
GOING_ON = "bcdfghjklmnpqrstvwxz"


def fingerprint(text: Column) -> Column:
    """The tree of a text as a string; null counts as empty. Equal texts have equal fingerprints."""
    text = F.coalesce(text, F.lit(""))

    def leaves(line: Column) -> Column:
        return F.transform(F.split(line, f"(?<=[^{GOING_ON}] )"), lambda phrase: F.md5(phrase))

    def section(line: Column) -> Column:
        # An array of one, so that the leaves are hashed once for both uses.
        return F.transform(
            F.array(leaves(line)),
            lambda hashes: F.struct(
                F.md5(F.array_join(hashes, "")).alias("node"),
                F.array_join(F.transform(hashes, lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), "").alias("leaves"),
            ),
        )[0]

    def tree(sections: Column) -> Column:
        groups = F.transform(sections, lambda s: F.concat(F.substring(s["node"], 1, NODE_DIGITS), F.lit(":"), s["leaves"]))
        return F.concat(F.md5(F.array_join(sections["node"], "")), F.lit(";"), F.array_join(groups, " "))

    return F.transform(F.array(F.transform(F.split(text, "\n"), section)), tree)[0]


def _sections(tree: Column) -> Column:
    return F.split(F.substring_index(tree, ";", -1), " ")


def _leaves(tree: Column) -> Column:
    groups = F.transform(_sections(tree), lambda group: F.substring_index(group, ":", -1))
    return F.array_distinct(F.regexp_extract_all(F.array_join(groups, ""), F.lit(f".{{{LEAF_DIGITS}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprinted texts is the same, from 0 to 1; 1 only if their roots are equal.

    Twice the number of distinct leaves that they share, over the number that each has.
    """
    in_a, in_b = _leaves(a), _leaves(b)
    shared = 2 * F.size(F.array_intersect(in_a, in_b)) / (F.size(in_a) + F.size(in_b))
    return F.when(a == b, 1.0).otherwise(F.least(shared, F.lit(0.999999)))


def changed_sections(before: Column, after: Column) -> Column:
    """Positions (from 0) of the sections in ``after`` that ``before`` does not have."""
    known = _sections(before)
    marked = F.transform(_sections(after), lambda group, at: F.when(~F.array_contains(known, group), at))
    return F.array_compact(marked)


def following_ids(ids: DataFrame, id_col: str) -> DataFrame:
    """Every id with the next smaller one as ``next_id``; the least is followed by the greatest.

    Ids are unique and not null. They are dealt out in ranges, and only the first id of each range
    meets the others in one task.
    """
    slices = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = ids.select(id_col).repartitionByRange(slices, F.desc(id_col))
    # Stored, so that the ranges are the same each time they are read.
    ranged = stored(ranged.withColumn("_slice", F.spark_partition_id()), "id-ranges")
    firsts = ranged.groupBy("_slice").agg(F.max(id_col).alias("_first"))
    every = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = F.coalesce(F.lead("_first").over(Window.orderBy("_slice")), F.first("_first").over(every))
    next_first = firsts.select("_slice", after.alias("_after"))
    inside = F.lead(id_col).over(Window.partitionBy("_slice").orderBy(F.desc(id_col)))
    joined = ranged.withColumn("_inside", inside).join(F.broadcast(next_first), "_slice")
    return joined.select(id_col, F.coalesce("_inside", "_after").alias("next_id"))


def fingerprint_documents(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with their ``fingerprint``; every row by itself, an existing column is replaced."""
    return documents.withColumn("fingerprint", fingerprint(F.col(text_col)))


def compare_with_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document before and after a large edit, to see how much of it is recognised.

    The edit replaces the last half of the text by the start of the next document's, in descending
    order of id; null ids come last, and the last document is followed by the first. Texts that share
    an id are ordered by their hash. Repeated rows count as one document there, and each gets the same
    result. A null text is an empty one. Columns: ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and to the next document's (``near_next``).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Ids can be null or shared; fields of a struct are compared with nulls as values.
    # The cast gives the type that stored places have, or one of the joins would shuffle a type of its own.
    id_type = documents.schema[id_col].dataType.simpleString()
    place = F.struct(F.col(id_col), F.xxhash64(text)).cast(f"struct<id: {id_type}, hash: bigint>")
    read = documents.select(place.alias("place"), text.alias("text"))
    sizes = read.select("place", F.char_length("text").alias("n_chars")).distinct()
    wanted = sizes.join(following_ids(sizes, "place"), "place")
    # The id is carried along here, so that both joins below read the same columns and share one shuffle of the texts.
    asked = wanted.select(
        F.col("place").alias("for"), F.col("place.id").alias("id"), F.floor(F.col("n_chars") / 2).alias("half"), F.col("next_id").alias("place")
    )
    heads = read.join(asked, "place").select(
        F.col("for").alias("place"),
        "id",
        F.col("half").cast("int").alias("half"),
        F.left("text", F.col("half").cast("int")).alias("head"),
        fingerprint(F.col("text")).alias("next_fingerprint"),
    )
    kept = F.left("text", F.char_length("text") - F.col("half"))
    # A repeated row has given its head once for each copy.
    edited = read.join(heads.dropDuplicates(["place"]), "place").withColumn("edited", F.concat(kept, F.col("head")))
    printed = edited.select(
        "id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "next_fingerprint",
    )
    tree = F.col("fingerprint")
    return printed.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(tree, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(tree, F.col("next_fingerprint")).alias("near_next"),
    )
