"""Finds license notices by how much a known wording helps to compress them.

Sentences that mention a license are compressed once alone and once with each template
as a raw Zstandard dictionary.  Templates are then compared with the sentences word by
word, those that save the most bytes first, until one is confirmed.
"""

from __future__ import annotations

import difflib
import functools
import re
from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# GNU licenses: identifier, name, version.
GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# Creative Commons licenses: short and long name.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
# Usual wordings of license notices: identifier, text, and the name in it that must stand exactly so.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License.", "MIT License"),
    ("BSD-2-Clause", "Licensed under the 2-Clause BSD License.", "2-Clause BSD License"),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License.", "3-Clause BSD License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0.", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved.", "All rights reserved"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Apache License, Version 2.0",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "without restriction",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "with or without modification, are permitted",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "endorse or promote products",
    ),
    *[(license, f"This work is licensed under the {name}, version {version}.", f"{name}, version {version}") for license, name, version in GNU],
    *[
        (
            license,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version.",
            name,
        )
        for license, name, version in GNU
    ],
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.", f"CC {short} 4.0") for short, _ in CREATIVE_COMMONS],
    *[
        (
            f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"Creative Commons {name} 4.0",
        )
        for short, name in CREATIVE_COMMONS
    ],
)
# Words that turn a notice into its opposite, and how many words before it they may stand.
DENIALS = frozenset("not never no nor neither without cannot unlike except formerly previously".split())
DENIAL_REACH = 3
MENTIONS = r"(?i)licen[cs]|rights reserved|permission is hereby|redistribution and use|endorse or promote|free software|public domain"
# A version number ("v. 2.0") and what goes on in lower case after a colon belong to the sentence.
SENTENCE_END = r"(?<=[.!?])(?!(?<=\b[vV]\.)\s+\d)\s+|(?<=:)\s+(?![\s\p{Ll}])|\n\s*\n"
NOTICES = "array<struct<sentence int, license string, saved double, differences array<string>>>"
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


@functools.cache
def _compressor(template: str | None) -> zstandard.ZstdCompressor:
    bare = zstandard.ZstdCompressionParameters.from_level(
        19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    known = template and zstandard.ZstdCompressionDict(template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=bare, dict_data=known or None)


def size_reduction(text: str, template: str) -> float:
    """The part of a text's compressed size that the template saves."""
    data = text.encode()
    alone = len(_compressor(None).compress(data))
    return 1 - len(_compressor(template).compress(data)) / alone


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _steps(known: list[str], given: list[str]) -> list[tuple[str, int, int, int, int]]:
    return difflib.SequenceMatcher(None, known, given, autojunk=False).get_opcodes()


def wording_differences(text: str, template: str) -> list[str]:
    """Words that the template has and the text lacks (-), and the other way round (+), in order.

    What the text says before or after the notice is no difference.
    """
    known, given = words(template), words(text)
    steps, found = _steps(known, given), []
    for place, (kind, a, b, c, d) in enumerate(steps):
        around = kind == "insert" and place in (0, len(steps) - 1)
        if kind != "equal" and not around:
            found += [f"-{word}" for word in known[a:b]] + [f"+{word}" for word in given[c:d]]
    return found


def same_license(text: str, template: str, name: str) -> bool:
    """Whether the text has the template's ``name`` word for word, and does not deny the notice."""
    known, given, named = words(template), words(text), words(name)
    first = next(i for i in range(len(known)) if known[i : i + len(named)] == named)
    equal = [(a, b, c) for kind, a, b, c, _ in _steps(known, given) if kind == "equal"]
    if not any(a <= first and first + len(named) <= b for a, b, _ in equal):
        return False
    begins = equal[0][2]
    return not DENIALS & set(given[max(begins - DENIAL_REACH, 0) : begins])


def recognised(text: str, most: float = 0.25) -> tuple[str, float, list[str]] | None:
    """License, saving and differences of the best template that the wording confirms.

    The license's name must stand as it is: one more word in it makes another license.  Of
    the other words, at most the part ``most`` may differ, but none with a digit and none
    that denies.
    """
    ranked = sorted(((size_reduction(text, template), -i) for i, (_, template, _) in enumerate(TEMPLATES)), reverse=True)
    for saved, place in ranked:
        license, template, name = TEMPLATES[-place]
        differences = wording_differences(text, template)
        changed = {word[1:] for word in differences}
        if len(differences) > most * len(words(template)) or DENIALS & changed or re.search(r"\d", "".join(changed)):
            continue
        if same_license(text, template, name):
            return license, saved, differences
    return None


def _notices(parts: list[dict] | None, known: Callable[[str], tuple | None]) -> list[tuple]:
    """The notices of one text.  The BSD licenses open alike, so a clause on endorsement names the opening too."""
    found = [(part["sentence"], *known(part["part"])) for part in (parts if parts is not None else ()) if known(part["part"])]
    if any(license == "BSD-3-Clause" for _, license, *_ in found):
        found = [(sentence, "BSD-3-Clause" if license == "BSD-2-Clause" else license, *rest) for sentence, license, *rest in found]
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id and notices of every row of ``docs``; columns other than doc_id and text are ignored.

    A notice has the number of its sentence in the text (from 0), the license, the part
    of its compressed size that the known wording saves, and the words that differ from
    it.  A text without notices, or a NULL one, has an empty array.
    """
    text = F.col("text").cast("string")
    sentences = F.transform(F.split(text, SENTENCE_END), lambda part, i: F.struct(i.alias("sentence"), part.alias("part")))
    mentions = F.when(text.rlike(MENTIONS), F.filter(sentences, lambda s: s["part"].rlike(MENTIONS)))

    @F.pandas_udf(NOTICES)
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = functools.lru_cache(10_000)(recognised)
        for batch in batches:
            yield pd.Series([_notices(parts, known) for parts in batch], dtype=object)

    return docs.select("doc_id", mentions.alias("mentions")).select("doc_id", compare("mentions").alias("notices"))
