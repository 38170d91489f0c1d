"""Licence recognition from known sentences.

A text is cut into sentences; each normalised sentence that states a licence
gets an identifier, and ordered rules turn runs of identifiers into licence
names.  Longer and more specific runs come first; a rule uses up the sentences
that it matches.  Sentences about licensing that no pattern knows are counted,
so that new wordings can be found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.extracts import read_extract

# Every known sentence has one of these stems; texts without them are not cut up.
CUES = ("licens", "licenc", "copyright", "warrant", "permission", "redistribut", "cc0", "noncommercial")
# Stems of several words; a wrapped line and its comment marks may lie between them.
CUE_PHRASES = "|".join(p.replace(" ", r"[\s*#/;-]+") for p in (
    "rights reserved", "public domain", "free software", "cc by", "creative commons", "endorse or promote"))

# Identifier and pattern of each known sentence, in its normalised form: lower
# case, with every other character than a-z and 0-9 turned into one space.
SENTENCES = (
    ("apache-2", r"licensed under the apache license version 2( 0)?"),
    ("apache-copy", r"you may obtain a copy of the license at"),
    ("apache-terms", r"you may not use this file except in compliance with the license"),
    ("apache-as-is", r"distributed under the license is distributed on an as is basis"),
    ("mit-name", r"(released|licensed|distributed|available) under (the )?(terms of the )?mit licen[cs]e"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included"),
    ("as-is", r"the software is provided as is without warranty of any kind"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose"),
    ("agpl-3", r"gnu affero general public licen[cs]e( as published by the free software foundation)?( either)? (version 3|v3)"),
    ("lgpl-3", r"gnu lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version 3|v3)"),
    ("lgpl-2.1", r"gnu lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version 2 1|v2 1)"),
    ("gpl-3", r"gnu general public licen[cs]e( as published by the free software foundation)?( either)? (version 3|v3)"),
    ("gpl-2", r"gnu general public licen[cs]e( as published by the free software foundation)?( either)? (version 2|v2)"),
    ("gpl-any", r"gnu general public licen[cs]e"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-names", r"neither the name of .* may be used to endorse or promote products"),
    ("mpl-2", r"subject to the terms of the mozilla public licen[cs]e v(ersion)? ?2( 0)?"),
    ("cc-by-nc-nd-4", r"\bcc by nc nd 4 0\b"),
    ("cc-by-nc-sa-4", r"\bcc by nc sa 4 0\b"),
    ("cc-by-nc-4", r"\bcc by nc 4 0\b|attribution noncommercial 4 0"),
    ("cc-by-sa-4", r"\bcc by sa 4 0\b|attribution sharealike 4 0"),
    ("cc-by-nd-4", r"\bcc by nd 4 0\b|attribution noderiv(ative)?s 4 0"),
    ("cc-by-4", r"\bcc by 4 0\b|creative commons attribution 4 0"),
    ("cc0", r"\bcc0\b|dedicated (.* )?to the public domain"),
    ("reserved", r"all rights reserved"),
)

# Runs of sentence identifiers and the licence that they state; the first match wins.
RULES = (
    ("bsd-grant bsd-source bsd-binary bsd-names", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary", "BSD-2-Clause"),
    ("apache-2 apache-terms apache-copy apache-as-is", "Apache-2.0"),
    ("apache-2 apache-copy", "Apache-2.0"),
    ("mit-grant mit-notice as-is", "MIT"),
    ("mit-name mit-grant", "MIT"),
    ("mit-grant", "MIT"),
    ("isc-grant as-is", "ISC"),
    ("isc-grant", "ISC"),
    ("apache-2", "Apache-2.0"),
    ("mit-name", "MIT"),
    ("agpl-3", "AGPL-3.0"),
    ("lgpl-3", "LGPL-3.0"),
    ("lgpl-2.1", "LGPL-2.1"),
    ("gpl-3", "GPL-3.0"),
    ("gpl-2", "GPL-2.0"),
    ("gpl-any", "GPL"),
    ("mpl-2", "MPL-2.0"),
    ("cc-by-nc-nd-4", "CC-BY-NC-ND-4.0"),
    ("cc-by-nc-sa-4", "CC-BY-NC-SA-4.0"),
    ("cc-by-nc-4", "CC-BY-NC-4.0"),
    ("cc-by-sa-4", "CC-BY-SA-4.0"),
    ("cc-by-nd-4", "CC-BY-ND-4.0"),
    ("cc-by-4", "CC-BY-4.0"),
    ("cc0", "CC0-1.0"),
    ("reserved", "All-Rights-Reserved"),
)


def has_cue(text: Column) -> Column:
    """Whether a lower-case text has a stem of licensing."""
    found = F.contains(text, F.lit(CUES[0]))
    for cue in CUES[1:]:
        found = found | F.contains(text, F.lit(cue))
    return found | text.rlike(CUE_PHRASES)


def sentences(text: Column) -> Column:
    """Normalised sentences with a cue.

    A sentence ends at a full stop before white space, at an empty line, and
    at a line break before a capital or a digit; other line breaks are wrapped
    lines, whose comment marks go.
    """
    parts = F.split(text, r"(?<=\.)\s+|\n\s*\n|\n(?=[\s*#/;-]*[\p{Lu}0-9])")
    cued = F.filter(parts, lambda s: has_cue(F.lower(s)))
    return F.transform(cued, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))


def sentence_id(sentence: Column) -> Column:
    """Identifier of the first pattern found in the sentence, else ``?``."""
    found = F.when(sentence.rlike(SENTENCES[0][1]), SENTENCES[0][0])
    for name, pattern in SENTENCES[1:]:
        found = found.when(sentence.rlike(pattern), name)
    return found.otherwise("?")


def licenses_of(ids: Column) -> Column:
    """Licences stated by an array of sentence identifiers, each once, in rule order."""
    rules = F.array(*[F.struct(F.lit(f" {run} ").alias("run"), F.lit(name).alias("name"))
                      for run, name in RULES])
    start = F.struct(F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["run"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["run"], F.lit(" . "))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"))

    return F.aggregate(rules, start, apply, lambda state: F.array_distinct(state["found"]))


def recognise_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``, ``license_sentences`` and ``n_unknown`` to every row.

    A text without a licence, an empty text and NULL get empty arrays and 0.
    Columns of these three names are replaced.
    """
    body = docs[f"`{text}`"]
    none = F.array().cast("array<string>")
    ids = F.when(F.coalesce(has_cue(F.lower(body)), F.lit(False)), F.transform(sentences(body), sentence_id)).otherwise(none)
    rows = docs.withColumn("license_sentences", ids)
    return (rows.withColumn("licenses", F.when(F.size("license_sentences") > 0, licenses_of(F.col("license_sentences")))
                            .otherwise(none))
            .withColumn("n_unknown", F.size(F.filter("license_sentences", lambda s: s == "?")).cast("long")))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in every document of the folder."""
    docs = read_extract(spark, folder, "documents").select("doc_id", "text")
    return recognise_licenses(docs).select("doc_id", "licenses", "license_sentences", "n_unknown")
