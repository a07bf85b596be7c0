"""Finding licence notices in texts by the Dice coefficient over word bigrams, with DataFrame functions only."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifiers and the wording of notices that people put into their texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
]


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else separates."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def hints(notices: list[tuple[str, str]], least: float) -> str:
    """A pattern that is found in a lower-cased text, after a space, if a passage resembles a notice enough.

    Such a passage lacks only so many word pairs of the notice, so it has one of any larger choice of pairs. Pairs that
    many notices share are chosen first.
    """
    own = [re.findall(r"[^\W_]+", notice.lower()) for _, notice in notices]
    pairs = [set(zip(w, w[1:], strict=False)) for w in own]
    shared = Counter(p for own_pairs in pairs for p in own_pairs)
    chosen = set()
    for w, own_pairs in zip(own, pairs, strict=True):
        m = len(w) - 1
        held = math.ceil(least * (m + math.ceil(m * least / (2 - least) - 1e-9)) / 2 - 1e-9)
        chosen |= set(sorted(own_pairs, key=lambda p: (-shared[p], -len(p[0] + p[1]), p))[:len(own_pairs) - held + 1])
    gap = r"[^\p{L}\p{N}]"
    return f"{gap}(?:{'|'.join(f'{a}{gap}+{b}' for a, b in sorted(chosen))})"


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line or paragraph that resembles a licence notice at least by ``least``.

    Returns the key, ``license``, ``similarity`` and ``passage``: for each distinct passage of a row, the notices that
    it resembles most. Null and empty texts and those without a notice give no row; repeated rows give theirs
    again. ``notices`` is a short list of (licence, wording).
    """
    known = docs.sparkSession.createDataFrame(notices, "license string, notice string").select(
        "license", words(F.col("notice")).alias("w")).select("license", bigrams(F.col("w")).alias("own"), (F.size("w") - 1).alias("m"))
    # With n and m pairs the coefficient is at most 2 min(n, m) / (n + m), so only these sizes can reach `least`.
    sizes = F.sequence(F.ceil(F.col("m") * least / (2 - least) - 1e-9).cast("int"),
                       F.floor(F.col("m") * (2 - least) / least + 1e-9).cast("int"))
    by_size = (known.withColumn("n", F.explode(sizes)).groupBy("n")
               .agg(F.collect_list(F.struct("license", "own", "m")).alias("candidates")))
    # A notice may be a line of a paragraph or be wrapped over several lines, so both kinds of passages are read.
    passages = F.array_distinct(F.concat(F.split(text, r"\r?\n|\r"), F.split(text, r"\n[ \t\r]*\n")))
    read = F.transform(passages, lambda p: F.struct(p.alias("passage"), words(p).alias("words")))
    rows = docs.where(F.concat(F.lit(" "), F.lower(text)).rlike(hints(notices, least))).select(
        F.col(key).alias("_key"), F.explode(read).alias("p")).select(
        "_key", "p.passage", "p.words", (F.size("p.words") - 1).alias("n"))
    near = rows.join(F.broadcast(by_size), "n").withColumn("pairs", bigrams(F.col("words")))
    scored = near.withColumn("found", F.transform("candidates", lambda c: F.struct(
        (2 * F.size(F.array_intersect("pairs", c["own"])) / (F.col("n") + c["m"])).alias("similarity"), c["license"].alias("license"))))
    best = F.array_max(F.transform("found", lambda f: f["similarity"]))
    kept = F.array_distinct(F.filter("found", lambda f: (f["similarity"] >= least) & (f["similarity"] == F.col("best"))))
    return scored.withColumn("best", best).select("_key", "passage", F.explode(kept).alias("f")).select(
        F.col("_key").alias(key), "f.license", "f.similarity", "passage")
