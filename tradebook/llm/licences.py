"""Licence recognition by sentences and rules.

Normalised sentences of a text that stand in ``SENTENCES`` become identifiers. They
may be wrapped over lines, with or without comment marks, and start and end where a line or sentence
does. The sequence of a text's identifiers is matched against ``RULES`` in their order. A rule takes
what it matches out of the sequence, so a full licence text isn't also read as its short notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.text import whole

#: Identifiers of known licence sentences, normalised as by :func:`normalised`.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-title": "apache license version 2 0 january 2004 http www apache org licenses",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl3-only": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl2-only": "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-program": "this program is licensed under the gnu general public license version 3",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl-received": "you should have received a copy of the gnu general public license along with this program",
    "cc-by-notice": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-title": "creative commons attribution 4 0 international public license",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa-notice": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-sa-title": "creative commons attribution sharealike 4 0 international public license",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc-notice": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-nc-title": "creative commons attribution noncommercial 4 0 international public license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-nd-notice": "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-nd-title": "creative commons attribution noderivatives 4 0 international public license",
    "cc-by-nd": "licensed under cc by nd 4 0",
    "cc0": "licensed under cc0 1 0",
    "lgpl3-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl21-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl-received": "you should have received a copy of the gnu lesser general public license along with this library",
    "lgpl-received-program": "you should have received a copy of the gnu lesser general public license along with this program",
    "agpl3-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl-received": "you should have received a copy of the gnu affero general public license along with this program",
    "mpl2-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl2-copy": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "mpl2-copy-https": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "epl2-terms": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "all-rights": "all rights reserved",
}

#: What a notice may call a licence, by the identifier of a notice of it.
NOTICE_NAMES = {
    "mit-named": ("mit license", "mit licence"),
    "apache-named": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license"),
    "bsd3-named": ("bsd 3 clause license", "3 clause bsd license"),
    "bsd2-named": ("bsd 2 clause license", "2 clause bsd license"),
    "gpl3-named": ("gnu general public license version 3", "gnu general public license v3 0", "gplv3"),
    "gpl2-named": ("gnu general public license version 2", "gnu general public license v2 0", "gplv2"),
    "lgpl3-named": ("gnu lesser general public license version 3", "gnu lesser general public license v3 0", "lgplv3"),
    "agpl3-named": ("gnu affero general public license version 3", "gnu affero general public license v3 0", "agplv3"),
    "mpl2-named": ("mozilla public license version 2 0", "mozilla public license 2 0"),
    "isc-named": ("isc license",),
    "epl2-named": ("eclipse public license version 2 0", "eclipse public license 2 0"),
    "unlicense-named": ("unlicense",),
}
#: What follows "SPDX-License-Identifier:", by the identifier of a notice of that licence.
SPDX_NAMES = {
    "mit-named": ("mit",),
    "apache-named": ("apache 2 0",),
    "bsd3-named": ("bsd 3 clause",),
    "bsd2-named": ("bsd 2 clause",),
    "gpl3-named": ("gpl 3 0 only", "gpl 3 0 or later", "gpl 3 0"),
    "gpl2-named": ("gpl 2 0 only", "gpl 2 0 or later", "gpl 2 0"),
    "lgpl3-named": ("lgpl 3 0 only", "lgpl 3 0 or later", "lgpl 3 0"),
    "agpl3-named": ("agpl 3 0 only", "agpl 3 0 or later", "agpl 3 0"),
    "mpl2-named": ("mpl 2 0",),
    "isc-named": ("isc",),
    "epl2-named": ("epl 2 0",),
    "unlicense-named": ("unlicense",),
}
#: A notice: what it is about, and how it may end after the licence's name.
SUBJECT = r"this (?:project|file|work|program|software|library|code|package|repository|module) is (?:licensed|released|distributed) under (?:the )?"
ENDING = r" see (?:the )?license (?:file )?for (?:more )?details| see (?:the )?license(?: file)?"
SPDX = "spdx license identifier "

#: Licence and the sequence of identifiers that states it, tried from first to last. A comma ends each identifier.
RULES = (
    ("Apache-2.0", "(apache-title,)?(apache-notice,|apache-header,)(apache-comply,)?(apache-copy,)?|apache-title,|apache-comply,apache-copy,"),
    ("Apache-2.0", "apache-named,(apache-comply,)?(apache-copy,)?"),
    ("BSD-3-Clause", "(bsd3-named,)?bsd-grant,bsd-source,bsd-binary,bsd-names,|bsd3-named,"),
    ("BSD-2-Clause", "(bsd2-named,)?bsd-grant,bsd-source,bsd-binary,|bsd2-named,"),
    ("MIT", "(mit-notice,|mit-licensed,|mit-named,)(mit-grant,)?(mit-keep,)?|mit-grant,(mit-keep,)?|mit-keep,"),
    ("GPL-3.0", "(gpl3-title,)?(gpl3-named,|gpl3-notice,|gpl3-program,|gpl3-terms,|gpl3-only,)(gpl-received,)?|gpl3-title,"),
    ("GPL-2.0", "(gpl2-title,)?(gpl2-named,|gpl2-notice,|gpl2-terms,|gpl2-only,)(gpl-received,)?|gpl2-title,"),
    ("GPL", "gpl-received,"),
    ("LGPL-3.0", "(lgpl3-terms,|lgpl3-named,)(lgpl-received,|lgpl-received-program,)?"),
    ("LGPL-2.1", "lgpl21-terms,(lgpl-received,|lgpl-received-program,)?"),
    ("LGPL", "lgpl-received,|lgpl-received-program,"),
    ("AGPL-3.0", "(agpl3-terms,|agpl3-named,)(agpl-received,)?|agpl-received,"),
    ("MPL-2.0", "(mpl2-terms,|mpl2-named,)(mpl2-copy,|mpl2-copy-https,)?"),
    ("ISC", "(isc-named,)?isc-grant,|isc-named,"),
    ("EPL-2.0", "epl2-terms,|epl2-named,"),
    ("Unlicense", "(unlicense-named,)?unlicense-grant,|unlicense-named,"),
    ("CC-BY-4.0", "cc-by(-notice|-title)?,"),
    ("CC-BY-SA-4.0", "cc-by-sa(-notice|-title)?,"),
    ("CC-BY-NC-4.0", "cc-by-nc(-notice|-title)?,"),
    ("CC-BY-ND-4.0", "cc-by-nd(-notice|-title)?,"),
    ("CC0-1.0", "cc0,"),
    ("All rights reserved", "all-rights,"),
)

#: Whose name the third BSD clause protects differs from text to text.
HOLDER = "of the copyright holder nor"


def _known_sentence() -> str:
    """Pattern of the known sentences in a text as of :func:`normalised`, the longest first."""
    words_apart = lambda pattern: pattern.replace(" ", r"[ \n]")
    names = lambda table: "|".join(sorted((name for own in table.values() for name in own), key=len, reverse=True))
    sentences = words_apart("|".join(sorted(SENTENCES.values(), key=len, reverse=True)))
    either = sentences.replace(words_apart(HOLDER), r"of[ \n][\p{L}\p{N} \n]+?[ \n]nor")
    notices = words_apart(f"{SUBJECT}(?:{names(NOTICE_NAMES)})(?:{ENDING})?|{SPDX}(?:{names(SPDX_NAMES)})")
    return rf"(?<![^\n])(?:{either}|{notices})(?![^\n])"


def normalised(text: Column) -> Column:
    """Lower case; what stands between words becomes a line break if a line or sentence may end there, else a space."""
    ends = F.regexp_replace(F.lower(text), r"[.!?;:][\x20\x09-\x0D]", "\n")
    spaced = F.regexp_replace(ends, r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.regexp_replace(spaced, r" ?\n[ \n]*", "\n"))


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, licences, sentence_ids, unmatched``.

    ``licences`` holds each licence once, in the order of the rules; ``sentence_ids`` the known
    sentences in text order; ``unmatched`` the number of those that no rule took. Null and empty
    texts have none of them, and a text that only mentions a licence within a sentence has none either.
    Repeated rows give repeated results, an empty table gives none, and texts may be of any length.
    Other columns are ignored. Every step works inside the row.
    """
    known = {sentence: name for name, sentence in SENTENCES.items()}
    for start_of, table in (("named ", NOTICE_NAMES), (SPDX, SPDX_NAMES)):
        known |= {start_of + called: name for name, own in table.items() for called in own}
    known = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    sentences = F.regexp_extract_all(normalised(whole("text")), F.lit(_known_sentence()), F.lit(0))

    def as_known(sentence: Column) -> Column:
        one_line = F.translate(sentence, "\n", " ")
        named = F.regexp_replace(F.regexp_replace(one_line, "^" + SUBJECT, "named "), f"(?<=^named .{{1,80}})(?:{ENDING})$", "")
        listed = F.exists(F.map_keys(known), lambda k: k == one_line)
        return F.when(listed, one_line).otherwise(F.regexp_replace(named, "(?<=^neither the name )of .* nor(?= the names)", HOLDER))

    found = F.transform(sentences, as_known)
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f"(?<![^,]){'(' + rule + ')'}").alias("rule")) for name, rule in RULES])
    start = F.struct(F.col("sequence").alias("rest"), F.array().cast("array<string>").alias("licences"))

    def applied(state: Column, rule: Column) -> Column:
        left = F.regexp_replace(state["rest"], rule["rule"], F.lit(""))
        hit = F.length(left) < F.length(state["rest"])
        return F.struct(
            left.alias("rest"),
            F.when(hit, F.concat(state["licences"], F.array(rule["name"]))).otherwise(state["licences"]).alias("licences"),
        )

    matched = F.when(F.size("sentence_ids") > 0, F.aggregate(rules, start, applied)).otherwise(start)
    return (
        docs.select("doc_id", found.alias("found"))
        .select("doc_id", F.transform("found", lambda s: F.element_at(known, s)).alias("sentence_ids"))
        .select("doc_id", "sentence_ids", F.concat(F.array_join("sentence_ids", ","), F.lit(",")).alias("sequence"))
        .select("doc_id", "sentence_ids", matched.alias("matched"))
        .select(
            "doc_id",
            F.col("matched.licences").alias("licences"),
            "sentence_ids",
            F.when(F.size("sentence_ids") == 0, 0)
            .otherwise(F.size(F.filter(F.split("matched.rest", ","), lambda s: s != "")))
            .cast("long")
            .alias("unmatched"),
        )
    )
