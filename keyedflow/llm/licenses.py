"""License detection with ordered signature rules, as DataFrame expressions only.

Rules are regular expressions over a text's lower-case words, joined by single spaces. A
rule runs only on texts that contain its keyword, and the rules as a whole only on texts with
wording that some rule needs. Each rule has a priority: where one detection lies inside
another of the same or a higher priority, only the outer one counts. The plain phrases of
``PHRASES`` always count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, keyword, names that the license goes by; each of them contains the keyword
NAMES = [
    ("mit", " mit ", r"mit|mit x11"),
    ("mit", "expat", r"expat"),
    ("apache", "apache", r"apache|apache software"),
    ("apache", " asl ", r"asl"),
    ("gpl", "gpl", r"(?:gnu )?gpl ?v?[123]?"),
    ("gpl", "general public", r"gnu general public|general public"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl ?v?[23]?(?: 1)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl", "library general", r"(?:gnu )?library general public"),
    ("agpl", "agpl", r"(?:gnu )?agpl ?v?3?"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("fdl", "free documentation", r"(?:gnu )?free documentation"),
    ("bsd", " bsd ", r"(?:2 clause |3 clause |4 clause |new |modified |simplified |revised )?bsd(?: 2 clause| 3 clause)?"),
    ("mpl", "mozilla", r"mozilla public"),
    ("mpl", " mpl ", r"mpl(?: [12] [01])?"),
    ("epl", "eclipse", r"eclipse public"),
    ("edl", "eclipse distribution", r"eclipse distribution(?= licen[cs]e)"),
    ("cddl", "common development", r"common development and distribution"),
    ("cpl", "common public", r"common public"),
    ("isc", " isc ", r"isc"),
    ("isc", "internet systems", r"internet systems consortium"),
    ("zlib", "zlib", r"zlib|zlib libpng"),
    ("boost", "boost", r"boost software|boost"),
    ("unlicense", "unlicense", r"unlicense"),
    ("cc0", "cc0", r"cc0"),
    ("cc0", "creative commons zero", r"creative commons zero"),
    ("cc-by", "creative commons", r"creative commons attribution|creative commons"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial"),
    ("artistic", "artistic", r"artistic|perl artistic|clarified artistic"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "open font", r"sil open font|open font"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "python software", r"python software foundation"),
    ("psf", " psf ", r"psf"),
    ("php", " php ", r"php"),
    ("ruby", " ruby ", r"ruby"),
    ("openssl", "openssl", r"openssl"),
    ("openssl", "ssleay", r"ssleay"),
    ("ms-pl", "microsoft public", r"microsoft public"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal"),
    ("eupl", "european union public", r"european union public"),
    ("cecill", "cecill", r"cecill(?: b| c)?"),
    ("ecl", "educational community", r"educational community"),
    ("afl", "academic free", r"academic free"),
    ("osl", "open software", r"open software(?= licen[cs]e)"),
    ("apsl", "apple public", r"apple public source"),
    ("qpl", "q public", r"q public"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("ncsa", "ncsa", r"university of illinois ncsa open source|ncsa"),
    ("vim", " vim ", r"vim"),
    ("beerware", "beer", r"beerware|beer ware"),
    ("bsl", "business source", r"business source"),
    ("elastic", "elastic", r"elastic"),
    ("sspl", "server side public", r"server side public"),
    ("openldap", "openldap", r"openldap public"),
    ("odbl", "open database", r"open database"),
    ("lppl", "latex project", r"latex project public"),
    ("blueoak", "blue oak", r"blue oak model"),
    ("upl", "universal permissive", r"universal permissive"),
]
UNDER = r"(?:licensed|released|distributed|published|available|provided) under "
# How a text refers to a license by name, with the priority and certainty of that form.
FORMS = [
    (1, 1.0, r"spdx license identifier (?:{name})"),
    (2, 0.9, UNDER + r"(?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[cs]e)?"),
    (2, 0.9, r"(?:{name}) licen[cs]e (?:version|v) ?[0-9]+(?: [0-9]+)?"),
    (3, 0.7, r"(?:{name}) licen[cs]e"),
]
# label, keyword, wording that only this license (or kind of notice) uses
WORDINGS = [
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "sublicense", r"use copy modify merge publish distribute sublicense and or sell copies"),
    ("mit", "substantial portions", r"shall be included in all copies or substantial portions of the software"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms"),
    ("bsd", "retain the above", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "binary form must", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "endorse or promote", r"may be used to endorse or promote products derived from this software"),
    ("apache", "in compliance with", r"you may not use this file except in compliance with the license"),
    ("apache", "licenses license 2", r"apache org licenses license 2 0"),
    ("gpl", "free software foundation", r"under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "any later version", r"either version [23] of the license or at your option any later version"),
    ("lgpl", "lesser", r"under the terms of the gnu lesser general public license as published by"),
    ("agpl", "affero", r"under the terms of the gnu affero general public license as published by"),
    ("mpl", "mozilla", r"subject to the terms of the mozilla public license"),
    ("epl", "eclipse", r"made available under the terms of the eclipse public license"),
    ("zlib", "as is without", r"provided as is without any express or implied warranty in no event"),
    ("boost", "machine executable", r"unless such copies or derivative works are solely in the form of machine executable object code"),
    ("unlicense", "public domain", r"free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:placed|released|dedicated) (?:in|into|to) the public domain"),
    ("ofl", "reserved font", r"with reserved font name"),
    ("warranty", "warrant", r"without warranties or conditions of any kind"),
    ("warranty", "warrant", r"without warranty of any kind express or implied"),
    ("warranty", "merchantability", r"implied warranty of merchantability or fitness for a particular purpose"),
    ("proprietary", "all rights reserved", r"all rights reserved (?:no part|unauthorized|proprietary)"),
    ("proprietary", "written permission", r"without (?:the )?(?:express |prior )*written permission"),
]
# Words without any of these cannot match a rule: each form by name has one of the first two, each wording its keyword.
GATE = "|".join(["licen[cs]e", UNDER, *sorted({keyword for _, keyword, _ in WORDINGS})])


def rules() -> list[tuple[str, str, str, int, float, bool]]:
    """All rules, in order: label, keyword, pattern, priority, certainty, whether it always counts."""
    plain = [(label, phrase, phrase, 3, 0.7, True) for phrase, label in PHRASES.items()]
    worded = [(label, keyword, pattern, 1, 1.0, False) for label, keyword, pattern in WORDINGS]
    named = [(label, keyword, form.format(name=name), priority, certainty, False)
             for priority, certainty, form in FORMS for label, keyword, name in NAMES]
    return plain + worded + named


def _rule_column() -> Column:
    fields = ("label", "keyword", "pattern", "priority", "certainty", "always")
    return F.array(*[F.struct(*[F.lit(rule[i] if i != 2 else f"(?<= )(?:{rule[2]})(?= )").alias(name)
                                for i, name in enumerate(fields)]) for rule in rules()])


def detections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a rule matches: the id, ``text_key``, the rule's fields, and the first
    and last word of the place (``first``, ``last``, from 0), with ``inside``, true where another
    detection of the same or a higher priority covers it. Repeated rows are listed once.
    """
    words = F.array_join(F.regexp_extract_all(F.lower(text_col), F.lit(WORD), F.lit(0)), " ")
    gated = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_key"),
                        F.concat(F.lit(" "), words, F.lit(" ")).alias("words")).where(F.col("words").rlike(GATE))
    tried = gated.select("*", F.explode(F.filter(
        _rule_column(), lambda r: F.col("words").contains(r["keyword"]))).alias("rule"))
    # Matches are marked in the text, so that one pass over its words gives all their places.
    marked = F.split(F.expr("trim(regexp_replace(words, rule.pattern, '\\u0001$0'))"), " ")
    places = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), i)), lambda i: i.isNotNull())
    sizes = F.transform(F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0)),
                        lambda m: F.size(F.split(m, " ")))
    found = (tried.where(F.expr("words rlike rule.pattern"))
             .select(id_col, "text_key", "rule.*", F.explode(F.arrays_zip(places.alias("at"), sizes.alias("size"))).alias("p"))
             .select(id_col, "text_key", "label", "pattern", "priority", "certainty", "always",
                     F.col("p.at").cast("long").alias("first"), (F.col("p.at") + F.col("p.size") - 1).cast("long").alias("last"))
             .distinct())
    before = (Window.partitionBy(id_col, "text_key").orderBy("first", F.desc("last"), "priority", F.desc("always"), "pattern")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = {p: F.max(F.when(F.col("priority") <= p, F.col("last"))).over(before) for p in (1, 2, 3)}
    covered = F.when(F.col("priority") == 1, reach[1]).when(F.col("priority") == 2, reach[2]).otherwise(reach[3])
    return found.withColumn("inside", F.coalesce(covered >= F.col("last"), F.lit(False)))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licenses that its whole text names or quotes.

    Columns: the id, ``n_words``, ``n_base`` (places of the plain phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of those, null without any), ``base_labels``,
    ``labels`` (all, sorted, comma-joined, empty if none) and ``score`` (certainty of the surest
    detection, 0 without any). Null texts count as empty.
    """
    counts = (F.col("always") | ~F.col("inside"))

    def listed(when: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")

    start = F.when(F.col("always"), F.col("first"))
    by_text = detections(docs, id_col, text_col).groupBy(F.col(id_col).alias("_id"), "text_key").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        listed(F.col("always")).alias("base_labels"), listed(counts).alias("labels"),
        F.max(F.when(counts, F.col("certainty"))).alias("score"))
    words = docs.select(F.col(id_col), F.xxhash64(text_col).alias("_key"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    joined = words.join(by_text, words[id_col].eqNullSafe(by_text["_id"]) & (words["_key"] == by_text["text_key"]), "left")
    return joined.select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
