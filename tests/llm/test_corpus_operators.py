"""Small tables built here, compared with brute force, round trips or held-out labels."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedrecon.llm import decontamination, jobs, licenses, merkle, near_dedup, packing, secrets, sharding, toxicity, url_filter, warc
from feedrecon.llm.components import connected_components

#: Columns of the caller whose names an operator might use itself.
CLASHING = ["_id", "key", "_key", "row", "id", "text_id", "_text_id", "spans", "secrets", "candidates", "score", "copy"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHING)


def words(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(n)]


def table(spark, texts):
    """Documents with odd rows: a null and an empty text, a null id, a repeated row, clashing columns."""
    others = [name.upper() for name in CLASHING]
    rows = [(i, text, *others) for i, text in enumerate(texts)]
    rows += [(900, None, *[None] * len(CLASHING)), (901, "", *others), (None, "no id here", *others), rows[0], rows[0]]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(3)
    a, b = rng.integers(1, 9, 200), rng.integers(1, 9, 200)
    real = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agreed = []
    for turn in range(40):
        elements = near_dedup._mixed(np.arange(200, dtype=np.uint64) + np.uint64(turn * 1000))
        signed = near_dedup.bag_min_hash(np.repeat([0, 1], 200), np.tile(elements, 2), np.concatenate([a, b]), 2)
        agreed.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(agreed) - real) < 0.03


def test_near_duplicates_are_all_linked(spark):
    texts = []
    for family in range(12):
        base = words(family, 120)
        for copy in range(6):
            changed, rng = list(base), random.Random(family * 100 + copy)
            for _ in range(copy):
                changed[rng.randrange(120)] = f"edit{family}x{copy}"
            texts.append(" ".join(changed))
    docs = table(spark, texts)
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    classes = {r["doc_id"]: r["class_id"] for r in found}
    hashes = near_dedup.WordHashes()
    bags = [near_dedup.shingle_counts(text, hashes) for text in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.weighted_jaccard(bags[i], bags[j]) >= 0.8:
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    assert [classes[i] for i in range(len(texts))] == parent
    assert classes[900] == classes[901] == 900
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, {*parent, 900, None}))
    assert near_dedup.near_duplicates(empty(spark)).count() == 0


def test_classes_that_share_their_least_id_each_keep_a_document(spark):
    one, other, third = (" ".join(words(3000 + i, 80)) for i in range(3))
    rows = [(1, one), (1, other), (2, one + " more"), (3, other + " more"), (None, third), (None, third + " more")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} >= {(1, one), (1, other)} and len(kept) == 3


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_licences(spark):
    docs = table(
        spark,
        [
            "Some code.\nLicensed under the apache license,  version 2.0.\nMore",
            "This work is licensed under the GNU General Public License, version 3.\nor (at your option) any later version.",
            "All rights reserved.",
            "Nothing to see",
        ],
    )
    found = {r["doc_id"]: r["licenses"] for r in licenses.recognise_licenses(docs).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["GPL-3.0-or-later"], 2: []}
    assert licenses.recognise_licenses(empty(spark)).count() == 0


# The usual notices, with an invented holder.
MIT = """Copyright (c) 2020 Jo Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_3 = f"""{BSD_2}
3. Neither the name of Example Works, Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful.
"""
GPL_2 = GPL_3.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""


def test_full_licence_notices(spark):
    notices = {
        "MIT": MIT,
        "BSD-2-Clause": BSD_2,
        "BSD-3-Clause": BSD_3,
        "GPL-3.0-or-later": GPL_3,
        "GPL-2.0-or-later": GPL_2,
        "GPL-2.0-only": GPL_2.replace("either ", "").replace(", or\n(at your option) any later version", ""),
        "Apache-2.0": APACHE,
    }
    rows = []
    for name, notice in notices.items():
        commented = "".join(f" * {line}\n" for line in notice.splitlines())
        rows += [(name, notice), (name, " ".join(notice.split())), (name, f"/*\n{commented} */\nint x;"), (name, notice.replace("\n", "\r\n"))]
    rows.append(("AGPL-3.0-or-later", GPL_3.replace("GNU General", "GNU Affero General")))
    rows.append(("BSD-3-Clause", BSD_3.replace("Example Works", "the very long invented name of a society " * 9)))
    docs = spark.createDataFrame([*rows, ("long", "-\n. " * 50_000), ("words", "licensed under the " * 50_000)], "doc_id string, text string")
    found = [tuple(r) for r in licenses.recognise_licenses(docs).select("doc_id", "licenses").collect()]
    assert sorted(found) == sorted((name, [name]) for name, _ in rows)


def test_grants_inside_sentences_and_tags(spark):
    said = {
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "The code is licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n License, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": ["ISC"],
        "unlicensed under the mitten licenses": None,
    }
    docs = spark.createDataFrame([(text, text) for text in said], "doc_id string, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.recognise_licenses(docs).collect()}
    assert {text: found.get(text) for text in said} == said


def test_licence_sentences_match_word_by_word_search(spark):
    def plain(text):
        return re.findall(r"[^\W_]+", text.lower())

    def wordings(text):
        """All forms of a wording with or without each part in brackets."""
        if "[" not in text:
            return [text]
        before, _, rest = text.partition("[")
        inside, _, after = rest.partition("]")
        return [f"{before} {middle} {tail}" for middle in (inside, "") for tail in wordings(after)]

    known = {tuple(plain(form)): name for name, wording in licenses.LICENSE_SENTENCES for form in wordings(wording)}
    rng, texts = random.Random(8), []
    for _ in range(60):
        parts = [" ".join(rng.choice(list(known))) if rng.random() < 0.4 else " ".join(words(rng.randrange(999), 4)) for _ in range(8)]
        texts.append(rng.choice([" ", "\n", ". ", " - "]).join(parts))
    expected = {}
    for i, text in enumerate(texts):
        said, at, names = plain(text), 0, []
        while at < len(said):
            fits = [form for form in known if tuple(said[at : at + len(form)]) == form]
            longest = max(fits, key=len, default=())
            names += [known[longest]] if longest else []
            at += len(longest) or 1
        if names:
            expected[i] = names
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["sentences"] for r in licenses.recognise_licenses(docs).collect()} == expected


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for number in range(400):
        sentences = [" ".join(words(number * 50 + i, 8)) + "." for i in range(6)]
        labels.append(number % 4 == 0)
        if labels[-1]:
            sentences[rng.randrange(6)] = "you are a grumble snark."
        texts.append(" ".join(sentences))
    model = toxicity.fit(texts[:300], labels[:300])
    docs = table(spark, texts[300:])
    scored = toxicity.score_documents(docs, model).collect()
    assert len(scored) == docs.count()
    by_id = {r["doc_id"]: r for r in scored}
    assert [bool(by_id[i]["predicted"]) for i in range(100)] == labels[300:]
    assert by_id[900]["score"] == by_id[901]["score"] == 0
    span = by_id[0]["sentences"][0]
    assert "grumble snark" in texts[300][span["start"] : span["end"]]
    assert toxicity.drop_toxic(docs, model).count() == sum(not r["predicted"] for r in scored)
    assert toxicity.fit([], []).scorer().score("anything")[0] < 0.5


def test_very_long_clean_texts_are_not_toxic():
    # Made-up texts; the model has only seen short ones.
    rng = random.Random(6)
    texts = [" ".join(" ".join(words(rng.randrange(10**9), 8)) + "." for _ in range(rng.randrange(2, 60))) for _ in range(400)]
    labels = [number % 4 == 0 for number in range(400)]
    scorer = toxicity.fit([text + " you are a grumble snark." * toxic for text, toxic in zip(texts, labels)], labels).scorer()
    long_text = " ".join(" ".join(words(10**9 + i, 8)) + "." for i in range(6000))
    assert len(long_text) > 200_000
    assert scorer.score(long_text)[0] < toxicity.THRESHOLD <= scorer.score(long_text + " you are a grumble snark.")[0]


def test_secrets_match_the_patterns(spark):
    # All credentials below are made up for this test.
    rng = random.Random(2)
    pieces = ["password", "TOKEN", "api_key", "apikey", "=", ": ", " = '", '"', "abc", "a1b2c3d4", "AKIA", "QWERTYUIOP123456", "é", "\n", " ", "0123456789abcdef0123456789"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    docs = table(spark, [*texts, "x" * 200_000 + " secret=hunter22"])
    found = secrets.find_secrets(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        expected = []
        for rank, rule in enumerate(secrets.RULES):
            for match in re.finditer(rule.pattern, row["text"] or "", re.ASCII):
                if len(match[rule.group]) >= rule.least_length:
                    expected.append((match.start(), rank, match.end(), rule.kind))
        assert [tuple(s) for s in row["secrets"]] == sorted(expected)
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked[300] == "x" * 200_000 + " [secret]"
    assert masked[900] is None
    assert secrets.mask_secrets(docs).drop("text").exceptAll(docs.drop("text")).count() == 0
    assert secrets.find_secrets(empty(spark)).count() == secrets.mask_secrets(empty(spark)).count() == 0


def test_trigram_queries():
    assert secrets.trigram_query("ab(cd|ef)+x") == []
    assert secrets.trigram_query("(cat|dogs)[0-9]+Fish") == [{"cat", "fis", "ish"}, {"dog", "fis", "ish", "ogs"}]
    assert secrets.trigram_query("[0-9a-f]+") == []


def test_fingerprints_compare_texts(spark):
    texts = [". ".join(" ".join(words(i * 10 + j, 20)) for j in range(8)) + "." for i in range(30)]
    docs = spark.createDataFrame([*enumerate(texts), (40, None), (41, ""), (42, texts[0])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in merkle.compare_with_edits(docs).collect()}
    order = sorted(found, reverse=True)
    by_id = {**dict(enumerate(texts)), 40: "", 41: "", 42: texts[0]}
    for place, doc_id in enumerate(order):
        text, other = by_id[doc_id], by_id[order[(place + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[42]["fingerprint"] and found[40]["fingerprint"] == found[41]["fingerprint"]
    assert all(found[i]["near_edited"] > 0.3 > found[i]["near_next"] for i in range(2, 30))

    def phrases(text):
        return {phrase for line in text.split("\n") for phrase in re.split(f"(?<=[^{merkle.GOING_ON}] )", line)}

    for place, doc_id in enumerate(order):
        own, other = by_id[doc_id], by_id[order[(place + 1) % len(order)]]
        a, b = phrases(own), phrases(other)
        same = 1 if own == other else min(2 * len(a & b) / (len(a) + len(b)), 0.999999)
        assert found[doc_id]["near_next"] == pytest.approx(same)
    assert merkle.compare_with_edits(empty(spark)).count() == 0


def test_one_more_word_changes_one_phrase_at_any_length(spark):
    texts = [" ".join(words(70 + n, n)) for n in (3, 12, 18, 2000, 60_000)]
    docs = spark.createDataFrame([(t, f"{t} more") for t in texts], "text string, longer string")
    trees = docs.select(merkle.fingerprint(docs["text"]).alias("a"), merkle.fingerprint(docs["longer"]).alias("b"))
    for row in trees.collect():
        a, b = (re.findall(".{6}", tree.split(":")[1]) for tree in row)
        assert row["a"] != row["b"] and a[:-1] == b[: len(a) - 1] and len(b) - len(a) <= 1


def test_nodes_are_hashes_of_their_children(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    parts = [["Some ", "words"], ["A ", "first sentence ", "that is long enough. ", "And a ", "second one, ", "so ", "that"], [""]]
    docs = spark.createDataFrame([("\n".join("".join(p) for p in parts),)], "text string")
    nodes = [md5("".join(map(md5, p))) for p in parts]
    groups = [f"{node[:16]}:{''.join(md5(x)[:6] for x in p)}" for node, p in zip(nodes, parts)]
    assert merkle.fingerprint_documents(docs).first()["fingerprint"] == f"{md5(''.join(nodes))};{' '.join(groups)}"


def test_fingerprints_of_null_shared_and_repeated_ids(spark):
    rows = [(1, "one two three four"), (2, "five six seven"), (2, "five six seven"), (3, "eight nine"), (3, "ten eleven"), (None, "no id here"), (None, "no id here")]
    found = merkle.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"]) for r in found) == sorted((str(i), len(text)) for i, text in rows)
    edited = {(r["doc_id"], r["edited_sha256"]) for r in found}
    expected = [(2, "five sixone two"), (1, "one two tno id he")]
    assert len(edited) == 5
    for doc_id, text in expected:
        own, following = dict(rows)[doc_id], dict(rows)[{2: 1, 1: None}[doc_id]]
        half = len(own) // 2
        assert (doc_id, hashlib.sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()) in edited


def test_leaks_match_exact_containment(spark):
    items = [" ".join(words(1000 + i, 15 + i * 9)) for i in range(12)]
    texts = []
    for i in range(60):
        own, item = words(i, 300), items[i % 12].upper().split()
        cut = len(item) if i % 3 == 0 else int(len(item) * (0.95 if i % 3 == 1 else 0.5))
        texts.append(" ".join(own[:150]) + ". " + ", ".join(item[:cut]) + "! " + " ".join(own[150:]))
    docs = table(spark, texts)
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (None, "a b c d e f")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, bench).collect()}

    def runs(text):
        split = re.findall(r"\w+", text.lower())
        return {tuple(split[i : i + 5]) for i in range(len(split) - 4)}

    expected = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if len(runs(item) & runs(t)) >= 0.8 * len(runs(item))}
    assert found == expected
    clean = decontamination.drop_leaking(docs, bench)
    assert clean.columns == docs.columns and clean.exceptAll(docs).count() == 0 and clean.count() == docs.count() - len({i for i, _ in found}) - 2
    assert decontamination.find_leaks(empty(spark), bench).count() == 0


def test_leaks_of_short_items_and_odd_ids(spark):
    long_items = [" ".join(words(2000 + i, 30)) for i in range(3)]
    bench = [(1, long_items[0]), (1, long_items[1]), (None, long_items[2]), (2, "Blue, heron"), (3, "one two three four"), (3, "one two three four")]
    texts = [*(f"so it goes: {item} and on" for item in long_items), "the blue heron flew off at dawn", "blue and heron", "blue heron", "one two three", "zero one two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(bench, "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    expected = [(0, 1), (1, 1), (2, None), (3, 2), (5, 2), (7, 3)]
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == expected and all(r["containment"] == 1 for r in found)
    assert sorted(r["doc_id"] for r in decontamination.drop_leaking(docs, items).collect()) == [4, 6]


def test_shards_keep_their_records_when_one_is_added(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'é' as text")
    found = sharding.shard_records(docs, [1.0, 1.0, 2.0]).collect()
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in found)
    assert 1350 < sum(r["shard"] == 2 for r in found) < 1650
    assert found[0]["size"] == 10 and found[0]["text_crc32"] == zlib.crc32("é".encode())
    odd = table(spark, ["a", "b"])
    assert sharding.shard_records(odd, [1.0]).count() == odd.count()
    assert sharding.shard_records(empty(spark), [1.0]).count() == 0


def test_url_rules(spark):
    rules = [
        url_filter.site_rule("allow", "org", "/"),
        url_filter.site_rule("block", "a.org", "/x"),
        *[url_filter.UrlRule(f"*junk{i}**", "block") for i in range(40)],
    ]
    urls = ["http://A.org/x1?q", "https://b.a.org/y", "http://aa.org/x", "http://org", "http://c.com/a.org/x", "http://junk39.com", "org/", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert found[:4] == [("a.org", "/x1", "a.org/x", "block"), ("b.a.org", "/y", "org/", "allow"), ("aa.org", "/x", "org/", "allow"), ("org", "", None, "allow")]
    assert found[4:6] == [("c.com", "/a.org/x", None, "allow"), ("junk39.com", "", None, "block")]
    assert found[6:] == [("", "", None, "allow")] * 3
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_globs_match_their_regular_expressions():
    rng = random.Random(12)
    globs = ["".join(rng.choice(["a", "b", ".", "/", "*", "**"]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    globs = [re.sub(r"\*{3,}", "**", glob) for glob in globs]
    addresses = ["".join(rng.choice("ab./") for _ in range(rng.randrange(12))) for _ in range(400)] + ["a" * 100_000 + "/b"]
    found = url_filter.WildcardAutomaton(globs).matches([address.encode() for address in addresses])
    for column, glob in enumerate(globs):
        pattern = "".join({"**": ".*", "*": "[^/]*"}.get(part, re.escape(part)) for part in re.split(r"(\*\*|\*)", glob))
        expected = [re.fullmatch(pattern, address) is not None for address in addresses]
        assert found[:, column].tolist() == expected, glob


def test_host_words_count_at_the_edges_of_names_only(spark):
    hosts = {
        "uploads-eu.example.net": "allow", "downloads-cdn.example.net": "allow", "essex-adult-education.net": "allow",
        "m.ads-track.example.com": "block", "casino-win.example.com": "block", "free-bets.example.com": "block", "www.cheap-pills.example.com": "block",
    }
    pages = spark.createDataFrame([(host, f"https://{host}/ads-free") for host in hosts], "page_id string, url string")
    assert {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages, jobs.HOST_RULES).collect()} == hosts


@pytest.fixture()
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_places_every_token_once(spark, tokenizer_path):
    texts = [" ".join(words(i, 3 + i * 7 % 150)) + "\n\tÉcole's  end" for i in range(120)]
    docs = table(spark, texts)
    found = packing.pack_documents(docs, tokenizer_path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for row in found:
        if row["doc_id"] is not None and row["doc_id"] < 900:
            ids = [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 0]
            part = np.asarray(ids[row["start"] : row["start"] + row["length"]], "<u4")
            assert len(part) == row["length"] and zlib.crc32(part.tobytes()) == row["ids_crc32"]
    sequences = {}
    for row in found:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in found) // 256) + 1
    assert packing.pack_documents(empty(spark), tokenizer_path).count() == 0


def test_fullest_combination_is_optimal():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 9))]
        room = rng.randrange(5, 80)
        sums = {0}
        for length in lengths:
            sums |= {s + length for s in sums if s + length <= room}
        counts = {x: lengths.count(x) for x in lengths}
        chosen = packing.fullest_combination(counts, room)
        assert sum(chosen) == max(sums) and all(chosen.count(x) <= counts[x] for x in chosen)


def test_archives_round_trip(spark):
    bodies = ["é" * 700, "short", "é" * 700, None, "short", "y" * 5000]
    urls = ["http://b.org/1", "http://a.org/", "http://b.org/1", None, "", "http://a.org/\nodd"]
    pages = spark.createDataFrame(list(zip(range(6), urls, bodies)), "page_id long, url string, html string")
    folder = warc.new_run_dir(spark, "test")
    read = warc.read_captures(pages, warc.write_archives(pages, folder), payloads=True)
    found = {r["page_id"]: r for r in read.collect()}
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        assert found[i]["payload_bytes"] == len(data) and found[i]["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert i == 0 or bytes(found[i]["payload"]) == data
    assert (found[0]["record_type"], found[0]["refers_to"]) == ("revisit", 2)
    assert all(found[i]["record_type"] == "response" for i in range(1, 6))
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_captures_that_share_id_and_address_are_all_found(spark):
    bodies = [f"body {i}" for i in range(2500)]
    pages = spark.createDataFrame([(7, "http://a.org/", body) for body in bodies] + [(8, None, "x" * 300_000)], "page_id long, url string, html string")
    found = warc.archive_pages(pages).collect()
    assert sorted(r["payload_digest"] for r in found) == sorted(hashlib.sha1(body.encode()).hexdigest() for body in [*bodies, "x" * 300_000])


def test_records_carry_a_date():
    record = warc._gzip(warc._record("1", "http://a.org/", "2026-01-02T03:04:05Z", "00" * 20, 1, None, b"x"))
    named, http, payload = warc.read_record(record)
    assert named["WARC-Date"] == "2026-01-02T03:04:05Z" and http["Content-Length"] == "1" and payload == b"x"
