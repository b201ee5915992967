"""Find license notices in documents.

A document is read as overlapping text windows, each twice as long as a notice and
starting every notice length, so that each stretch as long as the notice lies whole in
one window. Every template has MinHash values of one row each: its smallest
shingle under as many hash orders as it has bands. A window is retrieved for a template when it
holds one of these shingles. That finds a window with a share c of the template's shingles with a probability
of at least 1 - (1 - c)^bands: over 0.9999999 for c = 0.75 and 12 bands, and always with a single band for short notices,
which must be there as a whole. The share is then counted exactly in the windows retrieved.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastro.llm.text import SHINGLE_WORDS, with_shingles

BANDS = 12
WORD = re.compile(r"[^\W_]+")
MIN_SHARE = 0.75

#: Notices of up to so many shingles must be there as a whole: in them a single word can name another license or version.
WHOLE = 16

#: How texts name a license.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache-2.0 License", "Apache Software License 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0",
                "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense license"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
}
VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "shared")

#: GNU licenses: identifier, name, short name, versions with the date in the title of their text.
GNU = [
    ("GPL", "General Public License", "GPL", {"2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Lesser General Public License", "LGPL", {"2.1": "February 1999", "3": "29 June 2007"}),
    ("AGPL", "Affero General Public License", "AGPL", {"3": "19 November 2007"}),
]
#: Creative Commons licenses: the short and the long form of their terms.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
           "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Passages of license texts and of the headers that they ask for.
PASSAGES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    # Only in the text with two clauses does the disclaimer follow the second.
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software "
                     "without specific prior written permission"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]


def usual_notices() -> list[tuple[str, str]]:
    """License identifiers and the notices by which texts usually declare them."""
    names = [(license, name) for license, own in NAMES.items() for name in own]
    found = list(PASSAGES)
    for code, name, short, versions in GNU:
        for version, date in versions.items():
            license = f"{code}-{version if '.' in version else version + '.0'}"
            forms = {version, license.removeprefix(f"{code}-")}
            names += [(license, f"{title} {mark}{form}") for title in (f"GNU {name}", f"GNU {short}", short)
                      for mark in ("version ", "v", "v. ", "") for form in forms]
            names += [(license, f"{short}v{form} license") for form in forms]
            found += [(license, f"GNU {name} as published by the Free Software Foundation; {either}version {version} of the License")
                      for either in ("either ", "")]
            found.append((license, f"GNU {name} Version {version}, {date}"))
    for code, terms in COMMONS.items():
        for version in ("4.0", "3.0", "2.0"):
            names += [(f"CC-{code}-{version}", name) for name in (
                f"CC {code} {version}", f"CC-{code}-{version}", f"Creative Commons {terms} {version}", f"Creative Commons {code} {version}")]
    for license, name in names:
        under = [f"under {article}{name}" for article in ("the ", "a ", "an ", "")]
        found += [(license, notice if enough(notice) else f"{verb} {notice}") for notice in under for verb in VERBS]
        found += [(license, f"{start} {notice}") for notice in under for start in ("licensed", "this work is licensed")]
        found += [(license, f"{lead} the {name}") for lead in ("terms of", "conditions of", "covered by", "subject to")]
    found += [(license, notice.replace("License", "Licence")) for license, notice in found]
    return sorted({(license, " ".join(WORD.findall(notice.lower()))) for license, notice in found if enough(notice)})


def enough(notice: str) -> bool:
    """Whether a notice has a whole shingle; a shorter one would only match a text of these words alone."""
    return len(WORD.findall(notice)) >= SHINGLE_WORDS


def plain_words(text: Column) -> Column:
    """A text's runs of letters and digits, so that neither punctuation nor comment marks count."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")


def templates(notices: DataFrame, bands: int = BANDS, whole: int = WHOLE) -> DataFrame:
    """Each notice (license, notice) with the distinct shingles it has, n of them, and those that retrieve windows for it."""
    named = notices.select("license", "notice", F.xxhash64("license", "notice").alias("template")).distinct()
    rows = (with_shingles(named.withColumn("notice", plain_words(F.col("notice"))), "notice")
            .withColumn("grams", F.array_distinct("grams")).filter("grams is not null"))
    orders = F.sequence(F.lit(1), F.when(F.size("grams") > whole, bands).otherwise(1))
    least = F.transform(orders, lambda band: F.array_min(
        F.transform("grams", lambda gram: F.struct(F.xxhash64(gram, band).alias("order"), gram.alias("gram"))))["gram"])
    return rows.select("license", "template", F.size("grams").alias("n"), "grams", F.array_distinct(least).alias("least"))


def scan(documents: DataFrame, notices: DataFrame | None = None, bands: int = BANDS,
         min_share: float = MIN_SHARE, whole: int = WHOLE) -> DataFrame:
    """One row per document and license found: doc_id, license, share, first_word.

    share is the largest part of a notice's distinct five-word shingles (letter case and punctuation are
    ignored) found in one window, min_share at least, and 1 for a notice of up to ``whole`` shingles. Words are runs of
    letters and digits; first_word is the position of the first
    shingle of the first such window. Documents without a notice, with a null or blank text, or
    with fewer than five words (unless they equal a short notice) give no row. ``notices`` is a small
    hand-kept table (license, notice), sent to all executors; repeated rows count once.

    Only shingles that some notice has leave the scan of the texts. They are gathered by sections of a document twice as
    long as the longest notice, each with the section after it, so that a window lies whole in the section where it starts.
    """
    if notices is None:
        notices = documents.sparkSession.createDataFrame(usual_notices(), "license string, notice string")
    known = templates(notices, bands, whole)
    section = F.lit(2 * (known.agg(F.max("n")).first()[0] or 1))
    grams = (with_shingles(documents.select("doc_id", plain_words(F.col("text")).alias("text")), "text")
             .select("doc_id", F.posexplode_outer("grams").alias("at", "gram")))
    hits = grams.join(F.broadcast(known.select(F.explode("grams").alias("gram")).distinct()), "gram", "left_semi")
    own = F.floor(F.col("at") / section)
    sections = (hits.withColumn("section", F.explode(F.array(own, own - 1)))
                .groupBy("doc_id", "section").agg(F.collect_set(F.struct("at", "gram")).alias("hits")))
    retrieving = known.select("license", "template", "n", "grams", F.explode("least").alias("gram"))
    window = F.floor(F.col("hit.at") / F.col("n"))
    retrieved = (sections.select("*", F.explode("hits").alias("hit")).withColumn("gram", F.col("hit.gram"))
                 .join(F.broadcast(retrieving), "gram")
                 .withColumn("start", F.explode(F.array(window * F.col("n"), (window - 1) * F.col("n"))))
                 .filter(F.floor(F.col("start") / section) == F.col("section")))
    inside = F.filter("hits", lambda hit: (hit["at"] >= F.col("start")) & (hit["at"] < F.col("start") + 2 * F.col("n"))
                      & F.array_contains("grams", hit["gram"]))
    counted = (retrieved.select("doc_id", "license", "n", inside.alias("inside"))
               .select("doc_id", "license", "n", F.size(F.array_distinct("inside.gram")).alias("shared"), F.array_min("inside.at").alias("at")))
    return (counted.filter(F.col("shared") >= F.when(F.col("n") <= whole, 1.0).otherwise(min_share) * F.col("n"))
            .groupBy("doc_id", "license")
            .agg(F.max(F.col("shared") / F.col("n")).alias("share"), F.min("at").alias("first_word")))
