"""Licences named or quoted in texts, recognised sentence by sentence.

Each sentence of a text is normalised and looked up among known licence
sentences. The identifiers found, in text order, are matched against licence
rules: a rule is the sequence of sentences that states its licence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.tables import table_path

#: Licence sentences by identifier. Case, punctuation and line breaks don't matter.
SENTENCES = {
    "mit-named": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software."
    ),
    "apache-named": "Licensed under the Apache License, Version 2.0.",
    "apache-file": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "gpl2-free": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation;"
    ),
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "lgpl3-free": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "lgpl-free": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
        " by the Free Software Foundation;"
    ),
    "lgpl21-version": "either version 2.1 of the License, or (at your option) any later version.",
    "gpl3-version": "either version 3 of the License, or (at your option) any later version.",
    "agpl-free": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "spdx-tag": "SPDX-License-Identifier:",
    "cc-by-nc-named": "Licensed under CC BY-NC 4.0.",
    "cc-by-named": "Licensed under CC BY 4.0.",
    "cc-by-sa-named": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "rights-reserved": "All rights reserved.",
}

#: Titles of licences by SPDX name. A title states its licence alone or after "licensed under" and the like.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "GPL-2.0-only": ("GNU General Public License v2.0", "GNU General Public License, version 2"),
    "GPL-2.0-or-later": ("GNU General Public License v2.0 or later",),
    "GPL-3.0-only": ("GNU General Public License v3.0", "GNU General Public License, version 3"),
    "GPL-3.0-or-later": ("GNU General Public License v3.0 or later",),
    "LGPL-2.1-only": ("GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1"),
    "LGPL-2.1-or-later": ("GNU Lesser General Public License v2.1 or later",),
    "LGPL-3.0-only": ("GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3"),
    "LGPL-3.0-or-later": ("GNU Lesser General Public License v3.0 or later",),
    "AGPL-3.0-only": ("GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3"),
    "AGPL-3.0-or-later": ("GNU Affero General Public License v3.0 or later",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "ISC": ("ISC License", "The ISC License"),
    "CC0-1.0": ("Creative Commons Zero v1.0 Universal",),
}

#: Licences and the sentences that state them, in order. Earlier rules go first and use up their sentences.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-file", "apache-comply")),
    ("Apache-2.0", ("apache-named",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-3.0-or-later", ("gpl2-free", "gpl3-version")),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("LGPL-3.0-or-later", ("lgpl-free", "gpl3-version")),
    ("LGPL-2.1-or-later", ("lgpl-free", "lgpl21-version")),
    ("AGPL-3.0-or-later", ("agpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl2-version")),
    ("GPL-3.0-only", ("gpl3-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-named",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-named",)),
    ("CC-BY-4.0", ("cc-by-named",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-terms",)),
    ("LicenseRef-all-rights-reserved", ("rights-reserved",)),
)

# A title states its licence, an SPDX name only after its tag.
TITLE_RULES = tuple((name, rule) for name in TITLES for rule in (("spdx-tag", f"id-{name}"), (f"title-{name}",)))

# Every known sentence and title has one of these, so texts without them need no splitting.
HINTS = r"(?i)licen[sc]e|redistribut|permission|reserved|creative commons zero|(?:released|distributed|published|available)\s+under"

# Openings, already normalised, of sentences that place something under a licence.
UNDER = (
    "^(?:(?:this|the) [a-z]+ is )?(?:licen[sc]ed|released|distributed|published|available)"
    " under (?:the )?(?:terms of (?:the )?)?"
)

# The "v." of a version number ends no sentence.
SENTENCE_END = r"(?<! v)[.!?;:]\s+|\n\s*\n"


def normalised(text: Column) -> Column:
    """Lower-case letters and digits, everything between them one space."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def _table(pairs: Iterable[tuple[str, str]]) -> Column:
    """A map from normalised sentences to identifiers."""
    return F.create_map(*(x for sentence, name in pairs for x in (normalised(F.lit(sentence)), F.lit(name))))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences in ``text``, in order.

    A sentence ends at its punctuation or a blank line. One that isn't known
    may follow a line without punctuation, so its lines are looked up too.
    Bullets and numbers before a sentence don't matter.
    """
    known = _table((sentence, name) for name, sentence in SENTENCES.items())
    titles = [(title, f"title-{name}") for name, own in TITLES.items() for title in own]
    under = [(f"under {title}", name) for title, name in titles] + [(f"under {x}", f"title-{x}") for x in TITLES]
    named = _table([*titles, *under, *((name, f"id-{name}") for name in TITLES)])

    def look_up(part: Column) -> Column:
        sentence = F.regexp_replace(normalised(part), "^[0-9]+ ", "")
        return F.coalesce(F.element_at(known, sentence), F.element_at(named, F.regexp_replace(sentence, UNDER, "under ")))

    def of_sentence(sentence: Column) -> Column:
        whole = look_up(sentence)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(F.split(sentence, "\n"), look_up))

    return F.array_compact(F.flatten(F.transform(F.split(text, SENTENCE_END), of_sentence)))


def matched_licences(ids: Column) -> Column:
    """The licences whose rules the identifier sequence meets, each once, in the order of the rules.

    Notices of many licences open with a reservation of all rights. One right
    before a licence's sentences is part of them and states nothing of its own.
    """
    rules = F.array(
        *(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(rule)} ").alias("rule")) for name, rule in (*TITLE_RULES, *RULES))
    )
    start = F.struct(
        F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("rest"),
        F.array().cast("array<string>").alias("found"),
    )

    def apply(state: Column, rule: Column) -> Column:
        met = F.contains(state["rest"], rule["rule"])
        rest = F.replace(state["rest"], F.concat(F.lit(" rights-reserved "), rule["rule"]), F.lit("|"))
        return F.struct(
            F.replace(rest, rule["rule"], F.lit("|")).alias("rest"),
            F.when(met, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"),
        )

    return F.array_distinct(F.aggregate(rules, start, apply, lambda state: state["found"]))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences each whole text states: ``id_col``, ``sentences`` and ``licences``.

    ``sentences`` lists the known licence sentences in text order and
    ``licences`` the SPDX names of the rules they meet. Both are empty for a
    null or empty text and for one without licence sentences. Each row is read
    by itself, so repeated rows and null ids need no care. Other columns are
    not read, and no row is shuffled.
    """
    none = F.array().cast("array<string>")
    text = F.col(text_col)
    ids = F.when(text.rlike(HINTS), sentence_ids(text)).otherwise(none)
    found = docs.select(F.col(id_col), ids.alias("sentences"))
    return found.withColumn(
        "licences", F.when(F.size("sentences") > 0, matched_licences(F.col("sentences"))).otherwise(none)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return find_licences(spark.read.parquet(table_path(data_dir, "documents")))
