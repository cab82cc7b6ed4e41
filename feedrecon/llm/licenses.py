"""Recognition of licences by their sentences.

The sentences of a text are known by the licence wordings in them; case, spacing, punctuation and line
breaks inside a wording don't count, nor does what stands before or after it, such as the holder's
name. What a document says is then a sequence of sentence identifiers, and ordered rules name the
licence: specific sequences stand before the general ones that they contain, and identifiers that a
rule has used up are not read again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FREE = "[This program] is free software: you can redistribute it and/or modify it under the terms of the GNU"
_FSF = "as published by the Free Software Foundation"
_LATER = "or (at your option) any later version"


def _gnu_sentences(short: str, name: str, versions: list[str]) -> list[tuple[str, str]]:
    """Notices and grants of the GNU licence ``name``; the version stands in one of several places."""
    found = []
    for version in versions:
        grant, notice = f"{short}Grant{version}", f"{short}Notice{version}"
        found += [
            (notice, f"{_FREE} {name}, {_FSF}, [either] version {version} [of the License], {_LATER}"),
            (grant, f"{_FREE} {name}, {_FSF}, version {version} [of the License]"),
            (grant, f"{_FREE} {name}, version {version}, {_FSF}"),
            (grant, f"licensed under the [GNU] {name}, version {version}"),
            (grant, f"licensed under the [GNU] {short} v{version}"),
            (grant, f"licensed under the [GNU] {short} version {version}"),
        ]
    return found


#: Identifier and wording of sentences that grant or describe a licence. What is in brackets can be
#: missing, so that a notice cut to its opening is known too.
LICENSE_SENTENCES = [
    ("ApacheGrant2", "Licensed under the Apache License[,] [Version] 2.0"),
    ("ApacheComply", "you may not use this file except in compliance with the License"),
    ("ApacheCopy", "You may obtain a copy of the License at http[s]://www.apache.org/licenses/LICENSE-2.0"),
    ("MitGrant", "Released under the MIT License"),
    ("MitGrant", "licensed under the [terms of the] MIT License"),
    (
        "MitPermission",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software [and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions]",
    ),
    (
        "IscPermission",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "IscPermission",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("IscGrant", "licensed under the ISC License"),
    ("MplNotice2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MplGrant2", "licensed under the Mozilla Public License[,] [Version] 2.0"),
    *_gnu_sentences("GPL", "General Public License", ["3", "2"]),
    *_gnu_sentences("LGPL", "Lesser General Public License", ["3", "2.1"]),
    *_gnu_sentences("AGPL", "Affero General Public License", ["3"]),
    # All GNU licences begin like this, so the opening alone names none.
    ("GnuRedistribute", "This program is free software: you can redistribute it and/or modify it"),
    ("LaterVersion", _LATER),
    ("CcByNc4", "Licensed under CC BY-NC 4.0"),
    ("CcBy4", "Licensed under CC BY 4.0"),
    ("CcBySa4", "Licensed under CC BY-SA 4.0"),
    ("Cc0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "BsdForms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "[provided that the following conditions are met]",
    ),
    (
        "BsdAdvertise",
        "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    ),
    (
        "BsdEndorse",
        "nor the names of its contributors may be used "
        "[to endorse or promote products derived from this software without specific prior written permission]",
    ),
    (
        "NoWarranty",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND [, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT]",
    ),
    ("AllRights", "All rights reserved"),
]
#: GNU licences: what their identifiers begin with, the version there and in the licence's name.
_GNU = [("GPL", "3", "3.0"), ("GPL", "2", "2.0"), ("LGPL", "3", "3.0"), ("LGPL", "2.1", "2.1"), ("AGPL", "3", "3.0")]
#: Licence and the identifiers that name it, in this order; other identifiers may stand between them.
LICENSE_RULES = [
    *[(f"{short}-{full}-or-later", [f"{short}Notice{version}"]) for short, version, full in _GNU],
    *[(f"{short}-{full}-or-later", [f"{short}Grant{version}", "LaterVersion"]) for short, version, full in _GNU],
    *[(f"{short}-{full}-only", [f"{short}Grant{version}"]) for short, version, full in _GNU],
    ("Apache-2.0", ["ApacheGrant2"]),
    ("MPL-2.0", ["MplNotice2"]),
    ("MPL-2.0", ["MplGrant2"]),
    ("CC-BY-NC-4.0", ["CcByNc4"]),
    ("CC-BY-SA-4.0", ["CcBySa4"]),
    ("CC-BY-4.0", ["CcBy4"]),
    ("CC0-1.0", ["Cc0"]),
    ("Unlicense", ["Unlicense"]),
    ("BSD-4-Clause", ["BsdForms", "BsdAdvertise", "BsdEndorse"]),
    ("BSD-3-Clause", ["BsdForms", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdForms"]),
    ("ISC", ["IscPermission"]),
    ("ISC", ["IscGrant"]),
    ("MIT", ["MitPermission", "NoWarranty"]),
    ("MIT", ["MitGrant"]),
    ("MIT", ["MitPermission"]),
]
#: A file can also name its licence in a tag.
TAGGED = list(dict.fromkeys(name for name, _ in LICENSE_RULES))
LICENSE_SENTENCES += [(f"Tag {name}", f"SPDX-License-Identifier: {name}") for name in TAGGED]
LICENSE_RULES += [(name, [f"Tag {name}"]) for name in TAGGED]


def _pattern(wording: str) -> str:
    """A regular expression for a wording in a text from ``_lines``."""
    signs = {"[": "(?:", "]": ")?"}
    parts = re.findall(r"[^\W_]+|[\[\]]", wording.lower())
    return "".join(signs.get(part, part) + ("" if part == "[" else r"[ \n]?") for part in parts)


def _lines(text: Column) -> Column:
    """Lower-case words with one space or line break between them; sentences end lines."""
    ended = F.regexp_replace(F.lower(text), r"[.!?;:]\s", "\n")
    return F.regexp_replace(F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")


def _sentences(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order."""
    # The longest wording is tried first.
    patterns = sorted(((_pattern(wording), name) for name, wording in LICENSE_SENTENCES), key=lambda x: -len(x[0]))
    any_of_them = "|".join(pattern for pattern, _ in patterns)
    found = F.regexp_extract_all(_lines(text), F.lit(rf"(?<![^ \n])(?:{any_of_them})(?![^ \n])"), F.lit(0))
    known = F.array(*[F.struct(F.lit(f"^(?:{pattern})$").alias("pattern"), F.lit(name).alias("name")) for pattern, name in patterns])
    return F.transform(found, lambda sentence: F.filter(known, lambda k: F.rlike(sentence, k["pattern"]))[0]["name"])


def _named(sequence: Column) -> Column:
    """Licences of a sequence ``,A,B,``: each rule in turn takes the identifiers that it needs."""

    def rule(name: str, identifiers: list[str]) -> Column:
        pattern = "^(.*?,)" + "(,(?:.*?,)?)".join(identifiers) + "(,.*)$"
        rest = "".join(f"${i}" for i in range(1, len(identifiers) + 2))
        return F.struct(F.lit(name).alias("name"), F.lit(pattern).alias("pattern"), F.lit(rest).alias("rest"))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.rlike(state["left"], rule["pattern"])
        left = F.regexp_replace(state["left"], rule["pattern"], rule["rest"])
        names = F.when(fits, F.array_union(state["names"], F.array(rule["name"]))).otherwise(state["names"])
        return F.struct(left.alias("left"), names.alias("names"))

    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("names"))
    return F.aggregate(F.array(*[rule(*x) for x in LICENSE_RULES]), start, apply)["names"]


def recognise_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with licence sentences: ``id_col``, ``sentences`` (identifiers in order), ``licenses``.

    ``licenses`` is empty where no rule fits the sentences. Each rule names its licence once.
    Documents without a known sentence, null and empty texts among them, give no row; repeated
    rows give one.
    """
    read = documents.select(
        F.col(id_col).alias("_id"), F.xxhash64(id_col, text_col).alias("_key"), _sentences(F.col(text_col)).alias("sentences")
    )
    found = read.where(F.size("sentences") > 0).dropDuplicates(["_id", "_key"])
    sequence = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    return found.select(F.col("_id").alias(id_col), "sentences", _named(sequence).alias("licenses"))
