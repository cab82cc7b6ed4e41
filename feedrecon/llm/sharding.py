"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a score from the hash of the record key and its own number; the best score wins.
A shard's chance is its share of the weights. A new shard can only win records for itself, so all
others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.shared import number_within


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record, from its key columns and the weights alone."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_records(
    records: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per record its size, checksum, shard, place in the shard, and shard after adding one of weight 1.

    Columns: ``id_col``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``,
    ``slot`` (0-based, gapless), ``grown_shard``. A null text counts as empty. A record without id
    is placed by its text. Repeated rows share a shard and take one slot each. No rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    crc = F.crc32(text)
    keys = [F.col(id_col), F.when(F.col(id_col).isNull(), crc)]
    placed = records.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text).cast("long") + 8).alias("size"),
        crc.alias("text_crc32"),
        rendezvous_shard(keys, weights).alias("shard"),
        rendezvous_shard(keys, [*weights, 1.0]).alias("grown_shard"),
    )
    numbered = number_within(placed, ["shard"], ["_id", "text_crc32"], "slot")
    return numbered.select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot", "grown_shard")
