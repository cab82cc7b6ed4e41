"""Taking over a history that another tool left as month files, without loading its workbooks again.

The files count as one delivery that came before all others. So its rows obey the row rules, later
deliveries replace them, and they return when such a delivery is taken back.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.operators.validate import REASON
from feedrecon.plans.ingest import load
from feedrecon.session import apply_recommended_conf
from feedrecon.sources.store import Store, column_types, common_type, quoted
from feedrecon.sources.tables import Feeds
from feedrecon.specs import SourceSpec

#: The delivery that stands for all files taken over; those of an inbox have positive numbers.
TAKEN_OVER = -1
#: More rows than a month file holds; numbers the rows of all files in the order of their months.
MONTH_ROWS = 10**12


def month_file_rows(spark: SparkSession, folder: str, names: Mapping[str, str]) -> DataFrame:
    """Rows of every ``year=YYYY/month=MM`` folder below ``folder``, numbered by ``row_seq`` in file order.

    Columns take the new name that ``names`` gives to their old one. They may differ in type from month to
    month, as when a month without nulls has whole numbers, and then take a type that holds all values.
    Files beside the month folders are left alone.
    """
    files = spark.read.schema("_any int").parquet(f"{folder}/year=*/month=*").inputFiles()
    months = sorted({found for file in files for found in re.findall(r"/(year=\d+/month=\d+)/[^/]+$", file)})
    alike = defaultdict(list)
    for month in months:
        written = spark.read.parquet(f"{folder}/{month}").schema
        alike[tuple(column_types(written).items())].append(f"{folder}/{month}")
    kinds: dict[str, str] = {}
    for written in alike:
        for name, kind in written:
            kinds[name] = common_type(kinds.get(name, kind), kind)
    parts = []
    for written, folders in alike.items():
        schema = ", ".join(f"{quoted(name)} {kind}" for name, kind in written)
        rows = spark.read.schema(f"{schema}, year int, month int").option("basePath", folder).parquet(*folders)
        number = (F.col("year") * 100 + F.col("month")).cast("bigint") * MONTH_ROWS + F.col("_metadata.row_index")
        held = dict(written)
        values = [(F.col(quoted(c)) if c in held else F.lit(None)).cast(kind).alias(names.get(c, c)) for c, kind in kinds.items()]
        parts.append(rows.select(number.alias("row_seq"), *values))
    return reduce(DataFrame.unionByName, parts)


def take_over_history(spark: SparkSession, root: str, spec: SourceSpec, folder: str, names: Mapping[str, str]) -> Store:
    """Start the source ``spec`` of the store below ``root`` with the month files below ``folder``.

    Keys become canonical; of rows that then share key and month, the last in the file wins. Dates may be
    timestamps of any precision. Rows without a key or date are rejected and counted like those of any
    delivery. Fails if the store already has this source, or if there are no month files.
    """
    if spec.name in Store(spark, root).state():
        raise ValueError(f"{spec.name} is already stored below {root}")
    # Spark reads times in nanoseconds only as whole numbers, by a setting that no other reader should see.
    reader = spark.newSession()
    apply_recommended_conf(reader)
    reader.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    reader.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    rows = month_file_rows(reader, folder, names)
    if dict(rows.dtypes)[spec.date_column] == "bigint":
        moment = F.timestamp_micros(F.expr(f"{quoted(spec.date_column)} div 1000"))
        rows = rows.withColumn(spec.date_column, moment.cast("timestamp_ntz"))
    lines = rows.withColumn("file_id", F.lit(TAKEN_OVER).cast("bigint"))
    header = [c for c in lines.columns if c not in ("file_id", "row_seq")]
    delivered = reader.createDataFrame(
        [(TAKEN_OVER, spec.name, True, header, ("", TAKEN_OVER))],
        "file_id bigint, source string, accepted boolean, header array<string>, batch_key struct<position:string,file_id:bigint>",
    )
    # Stored dates are complete, whatever form the source's exports have.
    feeds = Feeds(files=delivered, lines={spec.name: lines}, sources=(replace(spec, date_format=None),), pairs=())
    load(reader, feeds, root, (spec.name,), delivered=delivered)
    return Store(spark, root)


def history_with_origin(store: Store, source: str) -> DataFrame:
    """The history with ``taken_over``: whether no delivery has replaced the row since the takeover."""
    group = [*store.state()[source].keys, "year", "month"]
    delivered = store.rows(source).where(F.col(REASON).isNull() & (F.col("file_id") != TAKEN_OVER))
    replaced = delivered.select(*group).distinct().withColumn("_replaced", F.lit(True))
    return store.history(source).join(replaced, group, "left").withColumn("taken_over", F.col("_replaced").isNull()).drop("_replaced")
