"""License notices and texts inside documents.

A license is a short passage in a long text, so whole texts can't be compared.
Each document is covered by windows, each half over the next, that are two to
four times as long as the template looked for: some window then holds the whole
passage. A window and a template with enough in common agree on at least one of
their MinHash values, each a band of its own. Windows that do are checked by
counting the template's shingles in them.

A passage with four fifths of a template's shingles has a similarity of at
least 0.19 with its window in the worst case. With 32 bands it is then found
with probability 0.999; a complete passage, at 0.25 or more, with 0.9999.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.tables import read
from longdoc.llm.words import LETTERS_AND_DIGITS, seeds, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
BANDS = 32
LEAST_CONTAINED = 0.8

# Notices and passages of common licenses, by SPDX identifier.
_PASSAGES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
        "distribute, execute, and transmit the Software",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at",
    ),
    (
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    (
        "CC0-1.0",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
        "authorship and/or a database (each, a \"Work\").",
    ),
    (
        "GPL-1.0",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 1, or (at your option) any later version.",
    ),
    (
        "GFDL-1.2",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.2 or any later version published by the Free Software Foundation;",
    ),
    (
        "GFDL-1.3",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation;",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License.",
    ),
    (
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package,",
    ),
)

# Titles of the GNU licenses with their versions.
_GNU = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
# Other licenses, as short notices call them.
_NAMES = (
    ("MIT", ("the MIT License", "an MIT License", "the terms of the MIT License", "MIT License terms")),
    ("Apache-2.0", ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache License 2.0")),
    ("BSD", ("the BSD License", "a BSD-style license")),
    ("BSD-2-Clause", ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License")),
    ("BSD-3-Clause", ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License")),
    ("MPL-2.0", ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the MPL 2.0 license")),
    ("EPL-2.0", ("the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0")),
    ("ISC", ("the ISC License",)),
    ("BSL-1.0", ("the Boost Software License, Version 1.0", "the Boost Software License 1.0")),
    ("Zlib", ("the zlib License",)),
    ("Unlicense", ("the Unlicense license",)),
    ("CC0-1.0", ("the CC0 1.0 license", "CC0 1.0 Universal license", "a Creative Commons Zero license")),
)
_VERBS = ("Licensed", "Released", "Distributed", "Available", "Published", "Provided", "Shared", "Covered")


def _notices() -> Iterator[tuple[str, str]]:
    """Notices that differ only in the name of the license or in how they begin."""
    names = [(license_id, name) for license_id, called in _NAMES for name in called]
    for short, title, versions in _GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            license_id = f"{short}-{full}"
            published = "as published by the Free Software Foundation"
            yield license_id, f"under the terms of the {title} {published}, either version {version} of the License, or (at your option) any later version."
            yield license_id, f"under the terms of the {title} {published}, version {version} of the License."
            yield license_id, f"under the terms of the {title} version {version} {published}."
            for number in dict.fromkeys((f"version {version}", f"version {full}", f"v{version}", f"v{full}", full)):
                names.append((license_id, f"the {title} {number}"))
            for number in dict.fromkeys((f"v{version}", f"v{full}", full, version)):
                names.append((license_id, f"the {short} {number} license"))
                names.append((license_id, f"the {short}{number} license"))
    for short, title in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            license_id = f"CC-{short}-{version}"
            kind = "International" if version == "4.0" else "Unported"
            names.append((license_id, f"CC {short} {version}"))
            names.append((license_id, f"a Creative Commons {title} {version} {kind} License"))
            names.append((license_id, f"the Creative Commons {title} {version} License"))
    for license_id, name in names:
        for verb in _VERBS:
            yield license_id, f"{verb} under {name}."


def _distinct(templates: Iterable[tuple[str, str]]) -> tuple[tuple[str, str], ...]:
    """The templates without those that say the same words as an earlier one."""
    distinct: dict[str, tuple[str, str]] = {}
    for name, text in templates:
        distinct.setdefault(" ".join(re.findall(r"[^\W_]+", text.lower())), (name, text))
    return tuple(distinct.values())


LICENSES = _distinct((*_PASSAGES, *_notices()))


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_slices(pc.utf8_lower(texts)):
        words, _, first = word_hashes(data, offsets, LETTERS_AND_DIGITS)
        yield row, *shingle_hashes(words, first, SHINGLE_WORDS)


class TemplateIndex:
    """MinHash values of templates, by the size of window that is to hold them."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.factors = seeds(BANDS, 23) | np.uint64(1)
        self.templates: list[np.ndarray] = []
        for _, values, bounds in _shingles(pa.array(texts, type=pa.string())):
            self.templates += [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.by_stride: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        strides = np.array([1 << len(t).bit_length() for t in self.templates])
        for stride in np.unique(strides):
            held = np.flatnonzero(strides == stride)
            least = np.stack([[(self.templates[k] * f).min() for f in self.factors] for k in held])
            # Which low 16 bits occur in each band; most windows are ruled out by them.
            seen = np.zeros((BANDS, 1 << 16), dtype=bool)
            seen[np.arange(BANDS), least.astype(np.uint16)] = True
            self.by_stride[int(stride)] = (held, least, seen)

    def candidates(self, values: np.ndarray) -> set[tuple[int, int, int]]:
        """(template, first and last shingle of a window that shares a band with it)."""
        found: set[tuple[int, int, int]] = set()
        widest = max(self.by_stride, default=0)
        if not widest or not len(values):
            return found
        full = np.concatenate((values, np.full(-len(values) % widest, values[-1])))
        for band, factor in enumerate(self.factors):
            blocks = (full * factor).reshape(-1, 2).min(axis=1)
            stride = 2
            while True:
                if stride in self.by_stride:
                    windows = np.minimum(blocks, np.append(blocks[1:], blocks[-1]))
                    held, least, seen = self.by_stride[stride]
                    maybe = np.flatnonzero(seen[band][windows.astype(np.uint16)])
                    for window in maybe[np.isin(windows[maybe], least[:, band])]:
                        for k in held[least[:, band] == windows[window]]:
                            found.add((int(k), int(window) * stride, (int(window) + 2) * stride))
                if stride == widest:
                    break
                blocks = np.minimum(blocks[::2], blocks[1::2])
                stride *= 2
        return found

    def hits(self, values: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """For each text and template, the share of it that one window holds and the word where it starts.

        Related licenses share most of their words. Of templates that match the
        same place, only the one with the highest share counts, or the longest
        of those.
        """
        found: dict[int, list[tuple[float, int, int, np.ndarray]]] = {}
        for template, low, high in sorted(self.candidates(values)):
            wanted = self.templates[template]
            first, last = np.searchsorted(bounds, [low, min(high, len(values)) - 1], side="right") - 1
            for text in range(first, last + 1):
                begin = max(low, bounds[text])
                there = np.isin(values[begin : min(high, bounds[text + 1])], wanted)
                places = begin + np.flatnonzero(there)
                share = len(np.unique(values[places])) / len(wanted)
                if share >= LEAST_CONTAINED:
                    found.setdefault(text, []).append((share, len(wanted), template, places - bounds[text]))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, matches in sorted(found.items()):
            # For each shingle, the template that has it.
            taken: dict[int, int] = {}
            for share, _, template, places in sorted(matches, key=lambda m: (-m[0], -m[1], m[2], m[3][0])):
                own = places.tolist()
                if 2 * sum(taken.get(place, template) != template for place in own) >= len(own):
                    continue
                for place in own:
                    taken.setdefault(place, template)
                best.setdefault((text, template), (share, own[0]))
        return best


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = LICENSES) -> DataFrame:
    """License passages in ``docs(doc_id, text)``.

    ``templates`` pairs a license name with a text of at least five words.
    Returns ``doc_id``, ``license``, ``template`` (its place in the list),
    ``contained`` (share of its five-word shingles found together, 0.8 or more)
    and ``at_word``, once for each document row and template. Of templates that
    match the same place only the best is reported. Case and punctuation don't
    count. Null, blank and very short texts hold no license;
    repeated rows are reported each; other columns are ignored.
    """
    if any(len(text.split()) < SHINGLE_WORDS for _, text in templates):
        raise ValueError("a template needs at least five words")
    names = [name for name, _ in templates]
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex([text for _, text in templates]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in _shingles(batch.column("text")):
                hits = sorted(index.value.hits(values, bounds).items())
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(pa.array([row + text for (text, _), _ in hits])),
                            pa.array([names[k] for (_, k), _ in hits]),
                            pa.array([k for (_, k), _ in hits], type=pa.int32()),
                            pa.array([share for _, (share, _) in hits]),
                            pa.array([at for _, (_, at) in hits], type=pa.int32()),
                        ],
                        names=["doc_id", "license", "template", "contained", "at_word"],
                    )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(scan, "doc_id long, license string, template int, contained double, at_word int")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in the ``documents`` table."""
    return find_licenses(read(spark, root, "documents"))
