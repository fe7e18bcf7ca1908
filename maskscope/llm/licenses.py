"""Licence scan of file trees: which licence each file states or inherits.

Notices are found by the cosine of sparse TF-IDF vectors with the usual
wordings, in single lines and in runs of neighbouring lines, since headers wrap
a notice over several. Every text is also compared as a whole with full licence
texts. A file that states no licence takes that of the nearest licence file in
its own folder or one above. Everything is DataFrame code; only word weights of
the templates reach the driver.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskscope.llm.text import checkpointed

# Usual wordings of licence notices, by SPDX identifier.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
TEXTS = Path(__file__).with_name("licence_texts")  # full licence texts, named by SPDX identifier
# What the AGPL says beside the GPL's text.
REMOTE_USE = """Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding
Source from a network server at no charge, through some standard or customary means of facilitating copying of software."""
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([-._].*)?$"
MIN_COSINE = 0.7
RUN_LINES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)  # a notice of any length up to the last fills most of one of these
_SPLIT = r"[^\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Lower-cased runs of letters and digits, repeats included."""
    return F.array_remove(F.split(F.lower(text), _SPLIT), "")


def _template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of every licence known in full."""
    texts = {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    # The AGPL is the GPL under another name, with a duty to those who use the program over a network.
    named = re.sub(r"(?i)GNU General Public License", "GNU Affero General Public License", texts["GPL-3.0"])
    return [*texts.items(), ("AGPL-3.0", named + REMOTE_USE)]


def _rarity(files: DataFrame, vocabulary: set[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of the templates' words, and that of a word no file has."""
    known = files.sparkSession.createDataFrame([(w,) for w in ["", *sorted(vocabulary)]], "term string")
    present = files.select(F.explode(F.array_append(F.array_distinct(terms(F.col("text"))), "")).alias("term"))
    found = present.join(F.broadcast(known), "term", "left_semi").groupBy("term").count().collect()
    seen = {r["term"]: r["count"] for r in found}
    total = seen.pop("", 0)
    return {w: math.log((1 + total) / (1 + seen.get(w, 0))) + 1 for w in vocabulary}, math.log(1 + total) + 1


def _telling_words(vectors: list[dict[str, float]]) -> list[str]:
    """Words of which a text must have one to reach the least cosine with any template.

    A cosine can't exceed the share of the template's length that lies in
    shared words, so the heaviest words that make up the rest must be hit.
    """
    out: set[str] = set()
    for vector in vectors:
        spare = 1 - MIN_COSINE**2
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            out.add(word)
            spare -= weight**2
            if spare < 0:
                break
    return sorted(out)


def _line_runs(text: Column, telling: str) -> tuple[Column, Column]:
    """Overlapping pieces of a text's lines, and the runs of lines in a piece that hold a telling word.

    Lines without a letter or digit, such as empty comment lines, don't part a
    notice. Runs start at every quarter of their length, so one of them fits.
    """
    longest = RUN_LINES[-1]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]"))
    begins = F.sequence(F.lit(1), F.greatest(F.size(lines), F.lit(1)), F.lit(longest))
    pieces = F.transform(begins, lambda i: F.slice(lines, i, 2 * longest))
    piece = F.col("piece")

    def runs(size: int) -> Column:
        # A run that begins in the second half of a piece begins in the first half of the next.
        last = F.least(F.greatest(F.size(piece), F.lit(1)), F.lit(longest))
        starts = F.sequence(F.lit(1), last, F.lit(max(1, size // 4)))
        return F.transform(starts, lambda i: F.array_join(F.slice(piece, i, size), "\n"))

    return pieces, F.filter(F.array_distinct(F.concat(*map(runs, RUN_LINES))), lambda run: run.rlike(telling))


def stated_licenses(files: DataFrame) -> DataFrame:
    """(path, licence, cosine): the licence whose text the file is, or else the notice most like some of its lines."""
    spark = files.sparkSession
    full = full_texts()
    templates = [*full, *NOTICES]
    words = [Counter(_template_words(text)) for _, text in templates]
    rarity, unseen = _rarity(files, set().union(*words))
    vectors = []
    for counts in words:
        raw = {w: n * rarity[w] for w, n in counts.items()}
        length = math.sqrt(sum(v * v for v in raw.values()))
        vectors.append({w: v / length for w, v in raw.items()})
    telling = rf"(?i)(?<![\p{{L}}\p{{N}}])({'|'.join(_telling_words(vectors[len(full) :]))})(?![\p{{L}}\p{{N}}])"
    shares = [f"share_{i}" for i in range(len(templates))]
    held = [f"held_{i}" for i in range(len(full), len(templates))]
    weights = spark.createDataFrame(
        [(w, r, *(v.get(w, 0.0) for v in vectors), *(r if w in v else 0.0 for v in vectors[len(full) :])) for w, r in rarity.items()],
        ", ".join(["term string", "rarity double", *(f"{c} double" for c in shares + held)]),
    )

    # A file that may state a licence is shuffled once, as a text. All that is
    # counted for it is grouped by (path, file, ...), so it stays in one task.
    likely = files.where(F.col("text").rlike(telling)).select("path", F.xxhash64("path", "text").alias("file"), "text")
    likely = likely.dropDuplicates(["path", "file"])
    pieces, runs = _line_runs(F.col("text"), telling)
    whole = F.array(F.array("text"))  # the first piece, one long line
    parts = likely.select("path", "file", F.posexplode(F.concat(whole, pieces)).alias("at", "piece")).select(
        "path", "file", "at", F.posexplode(runs).alias("part", "words")
    )
    unit = ["path", "file", "at", "part"]
    counted = (
        parts.select(*unit, F.explode(terms(F.col("words"))).alias("term"))
        .groupBy(*unit, "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(weights), "term", "left")
        .withColumn("weight", F.col("n") * F.coalesce("rarity", F.lit(unseen)))
    )
    products = [F.sum(F.col("weight") * F.col(c)).alias(c) for c in shares]
    compared = counted.groupBy(*unit).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), *products, *[F.sum(c).alias(c) for c in held]
    )
    candidates = []
    for i, (licence, _) in enumerate(templates):
        cosine = F.col(shares[i]) / F.col("length")
        fits = cosine >= MIN_COSINE
        if i < len(full):
            # A full text names other licences in passing, so it goes before the notices inside it.
            fits &= F.col("at") == 0
            rank, lack = 0, F.lit(0.0)
        else:
            # Notices share most of their words: the one with the most words found and the fewest missing is meant.
            missed = sum(rarity[w] for w in vectors[i]) - F.col(f"held_{i}")
            rank, lack = 1, F.round(missed - F.col(f"held_{i}"), 6)
        order = (-F.round(cosine, 9)).alias("order")
        entry = F.struct(F.lit(rank).alias("rank"), lack.alias("lack"), order, F.lit(licence).alias("licence"))
        candidates.append(F.when(fits, entry))
    # The highest cosine wins among equals, then the first licence by name.
    best = compared.select("path", F.least(*candidates).alias("best")).groupBy("path").agg(F.min("best").alias("best"))
    return best.where("best IS NOT NULL").select("path", "best.licence", (-F.col("best.order")).alias("cosine"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """(doc_id, path, licence, cosine, licence_file) for every row of ``files`` (doc_id, path, text).

    ``licence_file`` is the path a licence was inherited from, null for a
    file's own. Without a notice in the file or a licence file above it, the
    licence is null. A null text states nothing; a null path inherits nothing
    and its text isn't judged; rows with one path are one file; other columns are ignored.
    """
    rows = files.select("doc_id", "path", "text", F.regexp_extract("path", r"[^/]*$", 0).alias("name"))
    stated = checkpointed(stated_licenses(rows.where("path IS NOT NULL AND text IS NOT NULL")))
    named = stated.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    per_folder = named.groupBy(_folder(F.col("path")).alias("above")).agg(F.min(F.struct("path", "licence")).alias("given"))

    # Each folder is compared with its ancestors once, however many files it holds.
    folders = rows.where("path IS NOT NULL").select(_folder(F.col("path")).alias("folder")).distinct()
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(per_folder, "above")
        .groupBy("folder")
        .agg(F.max_by("given", F.length("above")).alias("given"))
    )
    found = rows.select("doc_id", "path", _folder(F.col("path")).alias("folder")).join(stated, "path", "left").join(nearest, "folder", "left")
    own = F.col("licence").isNotNull()
    return found.select(
        "doc_id",
        "path",
        F.coalesce("licence", "given.licence").alias("licence"),
        "cosine",
        F.when(~own, F.col("given.path")).alias("licence_file"),
    )
