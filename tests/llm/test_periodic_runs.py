"""Periodic runs, compared with trying every period at every place."""

import random

from feedrecon.llm.jobs import summarised_runs
from feedrecon.llm.periodic_runs import LEAST_WORDS, REPEATS, find_runs, periodic_runs

SCHEMA = "doc_id long, text string, runs string, _id string"


def runs_by_trial(words):
    found = {}
    for period in range(1, len(words) // REPEATS + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(LEAST_WORDS, REPEATS * period):
                # Multiples of a run's period cover the same stretch.
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(rng):
    words = []
    for _ in range(rng.randrange(6)):
        part = [str(rng.randrange(rng.choice([1, 2, 3]))) for _ in range(rng.randrange(1, 14))]
        words += (part * 9)[: rng.randrange(1, 9 * len(part))]
    return words


def test_runs_are_those_found_by_trial():
    rng = random.Random(5)
    for _ in range(300):
        texts = [repetitive_text(rng) for _ in range(rng.randrange(1, 6))]
        found = find_runs([[word.encode() for word in words] for words in texts])
        assert [[tuple(run) for run in runs] for runs in found] == [runs_by_trial(words) for words in texts]


def test_runs_of_a_table_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000)) + " x y z" * 5000
    rows = [(1, "a b  a\tb a b\na b c"), (1, "a b  a\tb a b\na b c"), (2, None), (3, ""), (None, "q q q q q q"), (4, long), (5, "é é " * 6)]
    found = periodic_runs(spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    runs = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in found}
    assert runs[1] == ([(0, 8, 2)], "a b c") and runs[2] == runs[3] == ([], "")
    assert runs[None] == ([(0, 6, 1)], "q") and runs[5] == ([(0, 6, 1)], "é é")
    assert runs[4][0] == [(60_000, 15_000, 3)] and len(runs[4][1].split()) == 60_003
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    # Six periods of one word, then 6.5 of two, then 6.5 of two again.
    text = "a a a a a a 1 b c b c b c b c b c b c b 2 d e d e d e d e d e d e d"
    rows = spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in summarised_runs(rows).collect()}
    assert found[1][1:6] == (3, 7, 13, 2, 6500) and found[2][1:6] == (0, None, None, None, None)
