"""License notice templates and a positional index of their rarest words."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The index is embedded in the query plan, so its size is capped.
MAX_TEMPLATE_WORDS = 500_000


@dataclass(frozen=True)
class Template:
    """A license notice template. Square brackets mark required key phrases."""

    label: str
    wording: str


# Standard short notices and the most distinctive sentences of widely used licenses.
NOTICE_TEMPLATES = tuple(
    Template(label, wording)
    for label, wordings in {
        "agpl-3": [
            "under the terms of the [GNU Affero General Public License], version 3"
        ],
        "all-rights-reserved": ["Copyright. [All rights reserved]."],
        "apache-2": [
            "Licensed under the [Apache License], Version [2.0] (the License); you may not use "
            "this file except in compliance with the License.",
            "[SPDX-License-Identifier: Apache-2.0]",
        ],
        "artistic": [
            "may be modified or distributed under the terms of the [Artistic License]"
        ],
        "bsd": [
            "[Redistribution and use in source and binary forms], with or without modification, "
            "[are permitted] provided that the following conditions are met",
            "[SPDX-License-Identifier: BSD]",
        ],
        "bsl-1": ["Distributed under the [Boost Software License], Version 1.0."],
        "cc-by": [
            "licensed under a [Creative Commons Attribution 4.0] International License",
            "Licensed under [CC BY 4.0]",
        ],
        "cc-by-nc": [
            "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 License"
        ],
        "cc-by-nd": ["Licensed under [CC BY-ND] 4.0"],
        "cc-by-sa": [
            "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 License",
            "Licensed under [CC BY-SA] 4.0",
        ],
        "cc0": ["dedicated to the public domain under [CC0 1.0] Universal"],
        "epl": ["made available under the terms of the [Eclipse Public License]"],
        "gpl-2": [
            "This work is licensed under the [GNU General Public License], [version 2].",
            "under the terms of the [GNU General Public License] as published by the Free Software "
            "Foundation; either [version 2] of the License, or (at your option) any later version.",
            "[SPDX-License-Identifier: GPL-2.0]",
        ],
        "gpl-3": [
            "This work is licensed under the [GNU General Public License], [version 3].",
            "under the terms of the [GNU General Public License] as published by the Free Software "
            "Foundation, either [version 3] of the License, or (at your option) any later version.",
            "[SPDX-License-Identifier: GPL-3.0]",
        ],
        "isc": [
            "[Permission to use, copy, modify], and/or distribute this software for any purpose "
            "[with or without fee] is hereby granted"
        ],
        "lgpl": [
            "under the terms of the [GNU Lesser General Public License] as published"
        ],
        "mit": [
            "[Permission is hereby granted, free of charge], to any person obtaining a copy of "
            "this software and [associated documentation files] (the Software), to deal in the "
            "Software without restriction",
            "[SPDX-License-Identifier: MIT]",
        ],
        "mpl-2": ["subject to the terms of the [Mozilla Public License], v. [2.0]."],
        "unlicense": [
            "This is [free and unencumbered software] released into the public domain."
        ],
    }.items()
    for wording in wordings
)


@dataclass(frozen=True)
class TemplateIndex:
    """A positional index of each template's rarest words, with metadata for verifying matches.

    Inverse document frequency (IDF) is computed over the templates. Each template is indexed by its
    anchors: the highest-IDF words of each key phrase, which every true match must contain.
    """

    postings: dict[str, list[dict]]
    templates: list[dict]

    POSTINGS_TYPE = "map<string, array<struct<template: int, place: int>>>"
    TEMPLATES_TYPE = """array<struct<
        label: string, length: int, anchors: int,
        phrases: array<struct<place: int, words: array<string>>>,
        weights: array<struct<word: string, weight: double>>>>"""

    @classmethod
    def of(
        cls, templates: Sequence[Template], anchors_per_phrase: int = 2
    ) -> "TemplateIndex":
        tokenized = [_words(template.wording) for template in templates]
        if sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Scan with at most {MAX_TEMPLATE_WORDS} template words at a time"
            )
        doc_freq = Counter(word for words in tokenized for word in set(words))
        idf = {
            word: math.log(1 + len(tokenized) / count)
            for word, count in doc_freq.items()
        }

        postings, entries = defaultdict(list), []
        for template_id, (template, words) in enumerate(zip(templates, tokenized)):
            phrases = _extract_key_phrases(template)
            anchors = []
            for phrase in phrases:
                positions = range(
                    phrase["place"], phrase["place"] + len(phrase["words"])
                )
                anchors += sorted(positions, key=lambda pos: -idf[words[pos]])[
                    :anchors_per_phrase
                ]
            for position in anchors:
                postings[words[position]].append(
                    {"template": template_id, "place": position}
                )
            total_idf = sum(idf[word] for word in set(words))
            weights = [
                {"word": word, "weight": idf[word] / total_idf}
                for word in sorted(set(words))
            ]
            sizes = {"length": len(words), "anchors": len(anchors)}
            entries.append(
                dict(sizes, label=template.label, phrases=phrases, weights=weights)
            )
        return cls(dict(postings), entries)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _extract_key_phrases(template: Template) -> list[dict]:
    phrases = [
        {
            "place": len(_words(template.wording[: match.start()])),
            "words": _words(match[1]),
        }
        for match in re.finditer(r"\[(.*?)]", template.wording, re.DOTALL)
    ]
    if not phrases or not all(phrase["words"] for phrase in phrases):
        raise ValueError(
            f"The template for {template.label} needs key phrases in square brackets"
        )
    return phrases
