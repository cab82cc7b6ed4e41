"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into pieces. How many pieces there are of each length is
all that the packing depends on, and there are at most ``capacity`` lengths. So the corpus is
packed on its length counts: minimum bin slack fills one sequence after another, each time with
the fullest combination that a subset-sum over the remaining lengths can reach, and repeats that
combination as often as the counts allow. Spark then deals the pieces of each length out to the
places that the plan holds for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedrecon.llm.shared import in_small_batches, kept_by_worker, number_within, stored

END_OF_DOCUMENT = 0
#: Chunks of text whose token ids a worker remembers, and the longest chunk worth remembering.
REMEMBERED_CHUNKS, LONGEST_REMEMBERED = 1_000_000, 40


class ChunkIds(dict):
    """Token ids (little-endian, 32 bits each) of texts without spaces or line breaks.

    The tokenizer drops white space and never joins text across it, so the ids of a text are those
    of its chunks in order, and frequent chunks are encoded once.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, chunk: str) -> bytes:
        ids = np.asarray(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every document's token ids, ended by id 0, into pieces of at most ``capacity`` ids.

    Columns: ``id_col``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``. The tokenizer
    must drop white space. A null text is an empty one: a single piece with the end mark.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    end = np.asarray([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = kept_by_worker(f"ids by {tokenizer_path}", lambda: ChunkIds(Tokenizer.from_file(tokenizer_path)))
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(chunks.encode(text.as_py() or "") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = f"_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return in_small_batches(texts).mapInArrow(cut, schema).withColumnRenamed("_id", id_col)


def fullest_combination(counts: Mapping[int, int], room: int) -> list[int]:
    """The lengths, each used at most as often as counted, whose sum is the largest up to ``room``.

    Bit ``s`` of ``reached`` says that some combination sums to ``s``. Long lengths come first, so
    short ones are kept for the gaps that only they can fill.
    """
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            used = min(copies, left)
            steps.append((reached, length, used))
            reached |= reached << (length * used) & mask
            left, copies = left - used, copies * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, used in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * used
            total -= length * used
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Combinations of lengths that use up ``counts``, with how many sequences each one fills."""
    left, plan = {length: n for length, n in counts.items() if n > 0}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        rest = fullest_combination({x: n for x, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        combination = [longest, *rest]
        times = min(left[x] // combination.count(x) for x in set(combination))
        for x in combination:
            left[x] -= times
        left = {x: n for x, n in left.items() if n}
        plan.append((times, combination))
    return plan


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset``, the ids before it there.

    The driver sees one count for each length, the plan has a few places for each; neither grows
    with the corpus. Repeated pieces are packed once each. No pieces give no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece of {max(counts)} ids does not fit into {capacity}")
    places, used, sequences = [], dict.fromkeys(counts, 0), 0
    for times, combination in plan_sequences(counts, capacity):
        offset = 0
        for length in combination:
            places.append((length, used[length], used[length] + times, sequences - used[length], offset))
            used[length] += times
            offset += length
        sequences += times
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _shift long, offset long")
    ranked = number_within(pieces, ["length"], [id_col, "piece"], "_rank")
    fits = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(plan), "length").where(fits)
    return placed.select(*pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise whole documents and pack them into as few sequences of ``capacity`` ids as it can."""
    pieces = stored(token_pieces(documents, tokenizer_path, capacity, id_col, text_col), "token-pieces")
    return pack(pieces, capacity, id_col)
