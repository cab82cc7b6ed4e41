"""Labels of report parts: at most 31 characters, distinct across groups.

A value whose first 31 characters no other value shares is labelled with exactly those
characters; a missing value is labelled ``NULL`` unless a value spells it. Values whose prefixes
collide keep a shorter prefix of themselves followed by ``~`` and a tag of 20 digits from a
hash of the whole value. The sizes of colliding groups are counted and stored before they are joined
back, so adaptive execution can split a large group over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.session import stored

MAX_LABEL = 31
NULL_LABEL = "NULL"
_TAG = 20


def _tag(value: Column, start: int) -> Column:
    digest = F.sha2(F.coalesce(F.concat(F.lit("v:"), value), F.lit("null")), 256)
    return F.substring(digest, start, _TAG)


def group_labels(values: DataFrame, column: str, label: str = "label") -> DataFrame:
    """Distinct values of ``column`` (null included) with a distinct ``label`` each."""
    distinct = values.select(F.col(column).cast("string").alias("value")).distinct()
    based = distinct.withColumn(
        "_base", F.coalesce(F.substring("value", 1, MAX_LABEL), F.lit(NULL_LABEL))
    )
    sizes = stored(based.groupBy("_base").agg(F.count("value").alias("_values")), "label-sizes")
    joined = based.join(sizes, "_base")
    unique = (F.col("value").isNotNull() & (F.col("_values") == 1)) | (
        F.col("value").isNull() & (F.col("_values") == 0)
    )
    prefix = F.substring("_base", 1, MAX_LABEL - 1 - _TAG)
    labelled = joined.withColumn(
        label, F.when(unique, F.col("_base")).otherwise(F.concat(prefix, F.lit("~"), _tag(F.col("value"), 1)))
    ).withColumn("_unique", unique)
    # A tagged label could still meet another label; such rare clashes take a second tag.
    clashes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_same"))
    checked = labelled.join(clashes, label)
    return checked.select(
        "value",
        F.when(
            (F.col("_same") > 1) & ~F.col("_unique"),
            F.concat(prefix, F.lit("~"), _tag(F.col("value"), 1 + _TAG)),
        )
        .otherwise(F.col(label))
        .alias(label),
    )
