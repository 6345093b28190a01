"""Recognise licences by known sentences and the order in which a licence has them.

Texts are cut into sentences and lower-cased, without punctuation.  Known sentences become
identifiers; a licence is found where a rule's identifiers follow one another in the
document, with other text between them allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences: identifier and text.
SENTENCES = (
    ("apache-notice", "Licensed under the Apache License, Version 2.0."),
    ("apache-grant", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit-notice", "Released under the MIT License."),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit-as-is", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"),
    ("gpl3-notice", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-free", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-hope", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"),
    ("cc-by-nc-notice", "Licensed under CC BY-NC 4.0."),
    ("cc-by-notice", "Licensed under CC BY 4.0."),
    ("bsd-redistribute", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd-no-endorsement", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("bsd-as-is", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
)
# Licences and their sentences in order; where several rules of one licence fit, it is reported once.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-as-is")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0", ("gpl-free", "gpl-hope")),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("BSD-3-Clause", ("bsd-redistribute", "bsd-no-endorsement", "bsd-as-is")),
    ("BSD-2-Clause", ("bsd-redistribute", "bsd-as-is")),
)
# A licence whose rule is part of another's gives way to it.
GIVES_WAY = {"BSD-2-Clause": "BSD-3-Clause"}


def _plain(text: str) -> str:
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def _pattern(text: str) -> str:
    """The sentence's words with anything but letters and digits between them."""
    return "[^a-z0-9]+".join(_plain(text).split())


def sentence_ids(text: Column, sentences: tuple[tuple[str, str], ...] = SENTENCES) -> Column:
    """Identifiers of the known sentences in a text, in order.

    One scan cuts out the stretches that read like a known sentence, longer sentences
    first; a map from the normalised sentence gives its identifier.
    """
    known = {_plain(sentence): name for name, sentence in sentences}
    either = "|".join(_pattern(s) for s in sorted(known, key=lambda s: (-len(s), s)))
    found = F.regexp_extract_all(text, F.lit(f"(?i)(?<![a-z0-9])({either})(?![a-z0-9])"), F.lit(1))
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(found, lambda s: names[F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))])


def _follows(ids: Column, rule: tuple[str, ...]) -> Column:
    """Whether the rule's identifiers occur in this order: each one met moves on to the next."""
    steps = F.array(*map(F.lit, rule))
    met = F.aggregate(ids, F.lit(0), lambda n, x: n + F.when(F.get(steps, n) == x, 1).otherwise(0))
    return met == len(rule)


def scan_licenses(docs: DataFrame, sentences: tuple[tuple[str, str], ...] = SENTENCES, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """``doc_id, licenses, sentence_ids`` for every document.

    ``licenses`` are the names of all licences found, in alphabetical order.  Null and
    empty texts have none.  Repeated rows are kept; further columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text").cast("string"), sentences), F.array().cast("array<string>")).alias("sentence_ids"))
    names = F.array_distinct(F.array_compact(F.array(*[F.when(_follows(F.col("sentence_ids"), ids), F.lit(name)) for name, ids in rules])))
    for weaker, stronger in GIVES_WAY.items():
        names = F.when(F.array_contains(names, stronger), F.array_remove(names, weaker)).otherwise(names)
    # most documents have no known sentence and need no rules
    found = F.when(F.size("sentence_ids") > 0, F.array_sort(names)).otherwise(F.array().cast("array<string>"))
    return rows.select("doc_id", found.alias("licenses"), "sentence_ids")
