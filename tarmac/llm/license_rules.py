"""Licences named in documents, found by recognising known sentences in order.

Licence texts are built from fixed sentences. Each sentence of a document is
normalised (lower case, letters and digits only) and mapped to the identifier of
the licence sentence it equals, if any. The document becomes a short sequence of
identifiers, which is matched against rules: the sentences that make up a
licence, in order. Longer rules come first and use up what they match, so that a
licence which contains another one's sentences is not reported as both.

Licences often stand in comments, wrapped and below a copyright line without a
full stop. So a line without words ends a sentence, whatever signs it holds, and
a line that opens like a known sentence begins one.

All of this happens inside a row, in built-in expressions: no shuffle, no join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licences and notices.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
    "as published by the Free Software Foundation.",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation;",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation;",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "version-2": "either version 2 of the License, or (at your option) any later version.",
    "version-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "version-3": "either version 3 of the License, or (at your option) any later version.",
    "gpl2-preamble": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and "
    "change free software--to make sure the software is free for all its users.",
    "lgpl2-preamble": "By contrast, the GNU General Public Licenses are intended to guarantee your freedom to share and "
    "change free software--to make sure the software is free for all its users.",
    "gpl3-preamble": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "agpl3-preamble": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of "
    "works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "lgpl3-preamble": "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
    "version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "apache-definition": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as "
    "defined by Sections 1 through 9 of this document.",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl2-definition": "\"Contributor\" means each individual or legal entity that creates, contributes to the creation "
    "of, or owns Covered Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
    "neighboring rights to this software to the public domain worldwide.",
    "cc0-purpose": "Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing "
    "to a commons of creative, cultural and scientific works (\"Commons\") that the public can reliably and without fear "
    "of later claims of infringement build upon, modify, incorporate in other works, reuse and redistribute as freely as "
    "possible in any form whatsoever and for any purposes, including without limitation commercial purposes.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0.",
    "cc-by-name": "Licensed under CC BY 4.0.",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "reserved": "All rights reserved.",
}

#: (licence, its sentences in order).
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-2.0-or-later", ["gpl2-terms", "version-2"]),
    ("GPL-3.0-or-later", ["gpl2-terms", "version-3"]),
    ("LGPL-2.1-or-later", ["lgpl2-terms", "version-2.1"]),
    ("LGPL-3.0-or-later", ["lgpl2-terms", "version-3"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("GPL-3.0-or-later", ["gpl3-terms"]),
    ("LGPL-3.0-or-later", ["lgpl3-terms"]),
    ("AGPL-3.0-or-later", ["agpl3-terms"]),
    ("GPL-2.0", ["gpl2-preamble"]),
    ("LGPL-2.1", ["lgpl2-preamble"]),
    ("GPL-3.0", ["gpl3-preamble"]),
    ("AGPL-3.0", ["agpl3-preamble"]),
    ("LGPL-3.0", ["lgpl3-preamble"]),
    ("Apache-2.0", ["apache-definition"]),
    ("MPL-2.0", ["mpl2-form"]),
    ("MPL-2.0", ["mpl2-definition"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-purpose"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-name"]),
    ("GPL-3.0-only", ["gpl3-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Reported only where no licence is found: many licences stand below these words.
RESERVED = "all-rights-reserved"

#: A known sentence in which every project puts its own name, as ``normalise`` leaves it, and what it is read as.
OWN_NAME = (r"^neither the names? of .+ nor the names of ", "neither the name of the copyright holder nor the names of ")

#: Where sentences end: after ``.``, ``;``, ``:``, ``!`` or ``?`` before white space, and at lines without words.
SENTENCE_END = r"(?<=[.;:!?])\s+|\n[^\w\n]*\n\W*"

#: The known texts, split like documents and as ``normalise`` leaves them: most are one sentence, some are several.
PARTS = {
    name: [" ".join(re.findall(r"[a-z0-9]+", part.lower())) for part in re.split(SENTENCE_END, sentence)]
    for name, sentence in SENTENCES.items()
}

#: Every known sentence once; an identifier is a position here, from 1.
KNOWN = list(dict.fromkeys(part for parts in PARTS.values() for part in parts))

#: The first words of every known sentence, but for those that also stand inside another one.
OPENINGS = [
    opening
    for opening in dict.fromkeys(" ".join(part.split()[:5]) for part in KNOWN)
    if not any(f" {opening} " in f"{part} " for part in KNOWN)
]

#: Line breaks before a known sentence.
KNOWN_START = r"\n(?=[^\w\n]*(?i:%s)\b)" % "|".join(opening.replace(" ", r"\W+") for opening in OPENINGS)


def normalise(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.when(F.startswith(words, F.lit("neither")), F.regexp_replace(words, *OWN_NAME)).otherwise(words)


def recognise(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order, as ``,3,4,``; ``,`` for none.

    A single line break may be wrapping or end a title. So each sentence is read
    with its line breaks as spaces, and line by line if that is not a known one.
    """
    known = F.array(*map(F.lit, KNOWN))

    def number(part: Column) -> Column:
        return F.array_position(known, normalise(part))

    def numbers(sentence: Column) -> Column:
        whole = F.array(number(sentence))
        by_line = F.transform(F.split(sentence, "\n"), number)
        return F.when(F.contains(sentence, F.lit("\n")) & (whole[0] == 0), by_line).otherwise(whole)

    found = F.filter(F.flatten(F.transform(F.split(text, f"{SENTENCE_END}|{KNOWN_START}"), numbers)), lambda n: n > 0)
    return F.concat(F.lit(","), F.array_join(F.transform(found, lambda n: F.concat(n.cast("string"), F.lit(","))), ""))


def match_rules(sequence: Column) -> Column:
    """Licences whose rules occur in a sequence of identifiers, each once, in rule order."""
    numbers = {name: ",".join(str(KNOWN.index(part) + 1) for part in parts) for name, parts in PARTS.items()}
    rules = [
        F.struct(F.lit(licence).alias("licence"), F.lit("," + ",".join(numbers[s] for s in parts) + ",").alias("parts"))
        for licence, parts in RULES
    ]

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(
            F.replace(state.left, rule.parts, F.lit(",,")).alias("left"),
            F.array_append(state.found, rule.licence).alias("found"),
        )
        return F.when(F.contains(state.left, rule.parts), used).otherwise(state)

    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    found = F.array_distinct(F.aggregate(F.array(*rules), start, apply, lambda state: state.found))
    return F.when(F.size(found) > 1, F.array_remove(found, RESERVED)).otherwise(found)


def scan_licences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, licences, known_sentences) for every row.

    ``licences`` is empty when the text is null, empty or names none. Repeated
    rows stay rows; an empty table gives no rows.
    """
    marked = docs.select(
        F.col(id_col).alias("id"), recognise(F.coalesce(F.col(text_col), F.lit(""))).alias("sequence")
    )
    count = F.length("sequence") - F.length(F.replace("sequence", F.lit(","), F.lit(""))) - 1
    return marked.select("id", match_rules(F.col("sequence")).alias("licences"), count.alias("known_sentences"))
