"""License scans: which license covers each file of a source tree.

Whole files, comment blocks, paragraphs and lines are compared as sparse TF-IDF vectors with full
license texts, standard file headers and short declarations; the largest part that fits names the
file's own license. Files without one inherit from the licence file in the nearest directory above
them, found by joining on directory paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import stored

_FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
         "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_CREATIVE = "This work is licensed under a Creative Commons {} 4.0 International License. http://creativecommons.org/licenses/{}/4.0/"
#: SPDX identifiers with the headers and sentences by which files declare each license.
DECLARATIONS = {
    "AGPL-3.0": [_FREE.format("Affero General Public License", 3)],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", _CREATIVE.format("Attribution", "by")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", _CREATIVE.format("Attribution-NonCommercial", "by-nc")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", _CREATIVE.format("Attribution-ShareAlike", "by-sa")],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright to this work"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", _FREE.format("General Public License", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", _FREE.format("General Public License", 3)],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1", _FREE.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3", _FREE.format("Lesser General Public License", 3)],
    "MIT": ["Released under the MIT License",
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
            "to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Proprietary": ["All rights reserved"],
}
#: Titles that declare a license only as a whole line or paragraph.
TITLES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}
#: Many licenses reserve rights too, so this one counts only where no other fits.
RESERVED = "Proprietary"
#: A part of a file with at least this cosine to a declaration, or to a full text, has that license.
THRESHOLD, TEXT_THRESHOLD = 0.7, 0.85
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
#: Program files such as license.py grant nothing to their folder.
PROGRAM_FILE = r"(?i)\.(py|pyi|ipynb|jsx?|tsx?|java|kt|scala|c|cc|cpp|h|hpp|cs|go|rs|rb|php|pl|sh|sql|json|xml|ya?ml|toml|css)$"
_TOKEN = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")
#: Years and holders of a copyright, which differ from file to file.
_HOLDER = re.compile(r"(?im)(?:\bcopyright[ \t]*(?:\(c\)|©|(?=\d{4}))|©|\(c\)[ \t]*(?=\d{4})).*?(?=\ball rights reserved\b|$)")
_COMMENT = re.compile(r"\s*(?:#|//|/\*|\*|;|--|%|<!--)")


def tokens(line: str) -> list[str]:
    return _TOKEN.findall(line.lower())


def templates() -> list[tuple[str, str, float]]:
    """License, text and least cosine of every template."""
    full = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # the Affero text is that of the GNU GPL under its own name, but for one section
    full["AGPL-3.0"] = re.sub(r"(?i)\bGNU General\b", "GNU Affero General", full["GPL-3.0"])
    return [(name, text, least) for named, least in ((DECLARATIONS, THRESHOLD), (TITLES, 0.999)) for name, texts in named.items() for text in texts] + [
        (name, text, TEXT_THRESHOLD) for name, text in full.items()]


def parts(text: str) -> Iterator[list[list[str]]]:
    """Words of the whole text, of its comment blocks, of its paragraphs and of its lines, largest parts first."""
    lines, blocks, paragraphs = [], [[]], [[]]
    before = inside = False
    for line in text.splitlines():
        words = tokens(line)
        comment = inside or bool(_COMMENT.match(line))
        inside = line.rfind("/*") > line.rfind("*/") or line.rfind("<!--") > line.rfind("-->") or inside and "*/" not in line and "-->" not in line
        if comment != before:
            blocks.append([])
        if comment != before or not words:
            paragraphs.append([])
        if comment:
            blocks[-1].extend(words)
        paragraphs[-1].extend(words)
        lines.append(words)
        before = comment
    yield [[w for words in lines for w in words]]
    yield blocks
    yield paragraphs
    yield lines


def term_weights(files: DataFrame, text_col: str, known: list[tuple[str, str, float]]) -> tuple[dict[str, float], float]:
    """Inverse document frequency over all files of the templates' words, and that of an unseen word."""
    words = frozenset(t for _, text, _ in known for t in tokens(text))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter({"": len(batch)})
            for text in batch["text"]:
                found.update(words.intersection(tokens(text or "")))
            yield pd.DataFrame(found.items(), columns=["word", "n"])

    held = files.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r["word"]: r["n"] for r in held.collect()}  # at most one row per template word
    total = counts.get("", 0)
    weight = lambda n: math.log((total + 1) / (n + 1)) + 1.0
    return {w: weight(counts.get(w, 0)) for w in words}, weight(0)


class TemplateIndex:
    """Cosine of parts of files to the templates."""

    def __init__(self, weights: dict[str, float], unseen: float, known: list[tuple[str, str, float]]) -> None:
        self.weights, self.unseen = weights, unseen
        self.names, self.least = [name for name, _, _ in known], np.array([least for _, _, least in known])
        self.rows = {w: k for k, w in enumerate(sorted(weights))}
        self.matrix, self.cues = np.zeros((len(weights), len(known))), set()
        for k, (_, text, least) in enumerate(known):
            vector = self.vector(tokens(_HOLDER.sub("", text)))
            norm, held = math.sqrt(sum(v * v for v in vector.values())), 0.0
            # a part without any of these rare words cannot reach the least cosine
            for word in sorted(vector, key=lambda w: (-weights[w], w)):
                self.matrix[self.rows[word], k] = vector[word] / norm
                if held <= 1 - least**2 + 1e-9:
                    self.cues.add(word)
                held += (vector[word] / norm) ** 2

    def vector(self, words: list[str]) -> dict[str, float]:
        return {w: (1 + math.log(n)) * self.weights.get(w, self.unseen) for w, n in Counter(words).items()}

    def cosines(self, words: list[str]) -> np.ndarray:
        vector = self.vector(words)
        shared = [w for w in vector if w in self.rows]
        return np.array([vector[w] for w in shared]) @ self.matrix[[self.rows[w] for w in shared]] / math.sqrt(sum(v * v for v in vector.values()))

    def best(self, text: str | None) -> tuple[str | None, float]:
        """License and cosine of the largest part that fits a template; ties go to the first template.

        An SPDX tag is taken at its word. Without a license, the cosine is the best of all parts
        that hold a template's rare words.
        """
        if tag := _TAG.search(text or ""):
            return tag[1], 1.0
        top, reserved = 0.0, 0.0
        if self.cues.isdisjoint(tokens(text or "")):
            return None, top
        for group in parts(_HOLDER.sub("", text)):
            found = (0.0, None)
            for words in group:
                if self.cues.isdisjoint(words):
                    continue
                cosines = self.cosines(words)
                top = max(top, float(cosines.max()))
                for k in np.flatnonzero(cosines >= self.least):
                    if self.names[k] == RESERVED:
                        reserved = max(reserved, float(cosines[k]))
                    elif cosines[k] > found[0] + 1e-12:
                        found = (float(cosines[k]), self.names[k])
            if found[1]:
                return found[1], found[0]
        return (RESERVED, reserved) if reserved else (None, top)


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """License of every file.

    Returns one row per row of ``files``: ``file`` (the input row as a struct, so names never clash),
    ``own_license``, ``cosine``, ``license`` (own or inherited) and ``inherited_from`` (directory).
    Null or empty texts have no license of their own; null paths inherit nothing. If a directory
    holds several licence files, the first path with a license counts. If none of them is recognised,
    the files below have no known license, whatever the directories above grant. An empty table gives
    an empty result.
    """
    known = templates()
    weights, unseen = term_weights(files, text_col, known)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(weights, unseen, known)
        for texts in batches:
            yield pd.DataFrame([index.best(t) for t in texts], columns=["license", "cosine"])

    found = F.pandas_udf(judge, "license string, cosine double")(F.col(text_col))
    rows = files.select(F.struct(*[c for c in files.columns if c != text_col]).alias("file"), F.col(path_col).cast("string").alias("path"), found.alias("own"))
    rows = stored(rows.select("file", "path", "own.*"), "license-files")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.element_at(F.split("path", "/"), -1)
    granted = (rows.where(name.rlike(LICENSE_FILE) & ~name.rlike(PROGRAM_FILE)).select(folder.alias("above"), "path", "license")
               .groupBy("above").agg(F.min(F.struct(F.col("license").isNull(), "path", "license"))["license"].alias("granted")))
    # every folder of the tree once, with all folders above it
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    folders = rows.where("path is not null").select(folder.alias("folder")).distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(granted, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "granted")).alias("from"))
    joined = rows.withColumn("folder", folder).join(nearest, "folder", "left")
    return joined.select("file", F.col("license").alias("own_license"), "cosine", F.coalesce("license", "from.granted").alias("license"),
                         F.when(F.col("license").isNull(), F.col("from.above")).alias("inherited_from"))
