"""Date parsers against a plain-Python statement of the same rules, on generated texts."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from feedrecon.functions.dates import parse_day_first, parse_inferred, parse_yyyymm

_TIME = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"
_FIRST = re.compile(r"([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4})" + _TIME)
_ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME)


def _stamp(y, m, d, hh, mi, ss):
    h, mi_, s = int(hh or 0), int(mi or 0), int(ss or 0)
    if h > 23 or mi_ > 59 or s > 59:
        return None
    try:
        return dt.datetime(int(y), int(m), int(d), h, mi_, s)
    except ValueError:
        return None


def expected(text, day_first):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    iso = _ISO.fullmatch(s)
    if iso:
        return _stamp(*iso.groups())
    two = _FIRST.fullmatch(s)
    if two:
        a, _, b, y, hh, mi, ss = two.groups()
        d, m = (a, b) if day_first else (b, a)
        return _stamp(y, m, d, hh, mi, ss)
    return None


def expected_yyyymm(text):
    if text is None:
        return None
    s = text.strip(" \t")
    if re.fullmatch(r"[0-9]{6}", s) and 1 <= int(s[4:]) <= 12 and int(s[:4]) >= 1:
        return dt.datetime(int(s[:4]), int(s[4:]), 1)
    return None


def _texts(seed=11, n=600):
    rng = random.Random(seed)
    out = [None, "", " ", "pendiente", "TBD", "00-00-0000", "46096", "2026-3-15", "15-03-26"]
    for _ in range(n):
        d, m, y = rng.randint(0, 32), rng.randint(0, 13), rng.choice([1999, 2024, 2026, 2028, 2100])
        sep = rng.choice("-/.")
        pad = rng.random() < 0.5
        date = f"{d:02d}{sep}{m:02d}{sep}{y}" if pad else f"{d}{sep}{m}{sep}{y}"
        if rng.random() < 0.2:
            date = f"{y}-{m:02d}-{d:02d}"
        if rng.random() < 0.1:
            date = date.replace(sep, rng.choice("-/."), 1)  # mixed separators
        if rng.random() < 0.3:
            date += f" {rng.randint(0, 25)}:{rng.randint(0, 61):02d}" + (f":{rng.randint(0, 61):02d}" if rng.random() < 0.5 else "")
        if rng.random() < 0.2:
            date = rng.choice([" ", "\t", "  "]) + date + rng.choice(["", " ", "\t"])
        out.append(date)
    return out


def test_day_first_and_inferred_match_rules(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_day_first(F.col("t")).alias("d"), parse_inferred(F.col("t")).alias("i")).collect()
    for r in got:
        assert r.d == expected(r.t, True), r.t
        assert r.i == expected(r.t, False), r.t


def test_yyyymm_matches_rules(spark):
    rng = random.Random(5)
    texts = [None, "", "n/a", "202305.0", "2023-05", "20235", " 202305 ", "\t202312\t"]
    texts += [f"{rng.randint(0, 9999):04d}{rng.randint(0, 19):02d}" for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_yyyymm(F.col("t")).alias("p")).collect():
        assert r.p == expected_yyyymm(r.t), r.t
