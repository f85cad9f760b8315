"""Find license statements in texts by how well a license's wording compresses them.

A passage near a telling word of a template is compressed alone and once more with each template as
a raw dictionary. The more bytes a template saves, the more of the passage is its wording. The templates
are taken in this order, and the first that is confirmed is reported: at least ``LEAST_SIMILAR`` of its
words must be there in order. Words that are missing or added are named. Only templates of which too
few words are in the passage at all are left out, as they can't reach that.

Each template has telling words, its longest, of which every statement that fits it holds at least one.
They are the filter, so it never loses a statement that would be reported. Texts are searched whole;
long passages are cut with an overlap as long as the longest template. Statements never overlap: of two
that do, as where a passage is cut, the one closer to its template counts.

Rows: null and empty texts hold no statement. Repeated rows are reported each. Other columns are
ignored. Documents without a statement give no row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.session import table

#: Public notices by which works name their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied."
    ),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    ),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Licenses that are also found by a line with their identifier.
IDENTIFIERS = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-or-later",
    "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
TEMPLATES |= {f"{name} identifier": f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS}
LEAST_SIMILAR = 0.8
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_STATEMENT = (
    "doc_id bigint, license string, begin bigint, end bigint, saved double, similarity double, "
    "missing array<string>, added array<string>"
)


def _words(text: str) -> list[tuple[str, int, int]]:
    return [(m[0].lower(), m.start(), m.end()) for m in _WORD.finditer(text)]


def signal(templates: dict[str, str]) -> str:
    """A pattern that every statement of the templates matches.

    It looks for the longest words of each template, one more than a statement that fits it may lack.
    """
    chosen = set()
    for text in templates.values():
        words = sorted((w for w, _, _ in _words(text)), key=len, reverse=True)
        chosen.update(words[: int(len(words) * (1 - LEAST_SIMILAR) + 1e-9) + 1])
    return rf"(?i)\b(?:{'|'.join(map(re.escape, sorted(chosen)))})"


SIGNAL = signal(TEMPLATES)


class Licenses:
    """Templates with their primed compressors, which each process makes for itself."""

    def __init__(self, templates: dict[str, str]) -> None:
        self.signal = re.compile(signal(templates))
        self.reach = max(map(len, templates.values()))
        self.plain = zstandard.ZstdCompressor(level=9)
        self.primed = []
        for name, text in templates.items():
            raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed = zstandard.ZstdCompressor(level=9, dict_data=raw)
            self.primed.append((name, [w for w, _, _ in _words(text)], primed, len(self.plain.compress(text.encode()))))

    def ranked(self, data: bytes, held: set[str]) -> list[tuple[int, str, list[str], int]]:
        """Templates that the words ``held`` allow, by the bytes they save: these, name, words and own size."""
        possible = [p for p in self.primed if sum(w in held for w in p[1]) >= LEAST_SIMILAR * len(p[1])]
        if not possible:
            return []
        alone = len(self.plain.compress(data))
        saved = [(alone - len(primed.compress(data)), name, words, own) for name, words, primed, own in possible]
        # Of two that hold the same wording, the one with less besides comes first.
        return sorted(saved, key=lambda found: (-found[0], found[3]))


def passages(text: str, licenses: Licenses) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` that may hold a statement."""
    reach = licenses.reach
    begin = end = -1
    for m in licenses.signal.finditer(text):
        low, high = max(0, m.start() - reach), min(len(text), m.end() + reach)
        if begin >= 0 and low <= end and high - begin <= 8 * reach:
            end = high
            continue
        if begin >= 0:
            yield begin, end
        begin, end = low, high
    if begin >= 0:
        yield begin, end


def compare(template: list[str], words: list[str]) -> tuple[int, int, float, list[str], list[str]]:
    """Where ``words`` come closest to the template: begin, end, similarity, missing and added words."""
    match = SequenceMatcher(None, template, words, autojunk=False)
    seed = match.find_longest_match()
    slack = len(template) // 5
    low = max(0, seed.b - seed.a - slack)
    part = words[low : seed.b - seed.a + len(template) + slack]
    blocks = SequenceMatcher(None, template, part, autojunk=False).get_matching_blocks()[:-1]
    # A stray common word far off isn't part of the statement.
    blocks = [b for b in blocks if abs((b.b + low - b.a) - (seed.b - seed.a)) <= slack]
    if not blocks:
        return 0, 0, 0.0, template, []
    # Where the template's first or last words are missing, others stand in their place.
    begin = max(0, blocks[0].b - blocks[0].a)
    end = min(len(part), blocks[-1].b + len(template) - blocks[-1].a)
    shared = sum(b.size for b in blocks)
    in_template = {i for b in blocks for i in range(b.a, b.a + b.size)}
    in_part = {i for b in blocks for i in range(b.b, b.b + b.size)}
    missing = [w for i, w in enumerate(template) if i not in in_template]
    added = [part[i] for i in range(begin, end) if i not in in_part]
    return low + begin, low + end, shared / max(len(template), end - begin), missing, added


Statement = tuple[str, int, int, float, float, list[str], list[str]]


def statements(text: str, licenses: Licenses) -> list[Statement]:
    """License statements of a text: license, begin, end, share saved, similarity, missing and added words."""
    found = []
    for begin, end in passages(text, licenses):
        open_parts = [(begin, end)]
        while open_parts:
            low, high = open_parts.pop()
            part = text[low:high]
            if not licenses.signal.search(part):
                continue
            words = _words(part)
            for saved, name, template, own in licenses.ranked(part.encode("utf-8", "replace"), {w for w, _, _ in words}):
                first, last, similar, missing, added = compare(template, [w for w, _, _ in words])
                if similar >= LEAST_SIMILAR:
                    start, stop = words[first][1], words[last - 1][2]
                    found.append((name, low + start, low + stop, saved / own, similar, missing, added))
                    open_parts += [(low, low + start), (low + stop, high)]
                    break
    apart: list[Statement] = []
    for statement in sorted(found, key=lambda s: (s[1], s[2])):
        if not apart or statement[1] >= apart[-1][2]:
            apart.append(statement)
        elif statement[4] > apart[-1][4]:
            apart[-1] = statement
    return apart


def _scan(templates: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "license", "begin", "end", "saved", "similarity", "missing", "added"]
    words = pa.list_(pa.string())
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), words, words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        licenses = Licenses(templates)
        for batch in batches:
            rows = [
                (doc_id, *s)
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for s in statements(text, licenses)
            ]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """License statements in ``docs (doc_id, text)``, one row each, with their place in characters.

    ``templates`` gives the wording of each license's notice by name.
    """
    likely = docs.where(F.regexp_like("text", F.lit(signal(templates))))
    return likely.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_scan(templates), _STATEMENT)


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """License statements of all documents."""
    return find_licenses(table(spark, root, "documents"))
