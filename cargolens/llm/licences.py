"""Licences in texts, recognised by their sentences.

Each sentence of a text is normalised to lower-case words and looked up among known licence
sentences.  The identifiers found form a sequence, and ordered rules name the licence that a run of
identifiers stands for.  Longer rules come first, so a full licence text is not reported by one part.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.words import text_slices

#: GNU licences: name and version number in the notices.
GNU = {
    "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

#: Creative Commons licences: the names in the notices.  Version 4.0 spells NoDerivs out.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivs", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivs",
}
PORTS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_notices() -> dict[str, tuple[str, str]]:
    """Licence and sentence by identifier, for programs and libraries, with and without later versions."""
    out = {}
    for key, (name, version) in GNU.items():
        out[f"{key}-short"] = (f"{key}-only", f"This work is licensed under the GNU {name} Public License, version {version}.")
        for work in ("program", "library"):
            terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
            by = "as published by the Free Software Foundation"
            later = "or (at your option) any later version."
            out |= {f"{key}-{work}-later": (f"{key}-or-later", f"{terms} {by}, either version {version} of the License, {later}"),
                    f"{key}-{work}-later-brief": (f"{key}-or-later", f"{terms} {by}; either version {version}, {later}"),
                    f"{key}-{work}-only": (f"{key}-only", f"{terms} {by}; version {version} of the License."),
                    f"{key}-{work}-only-brief": (f"{key}-only", f"{terms} {by}; version {version}."),
                    f"{key}-{work}-version": (f"{key}-only", f"{terms} version {version} {by}.")}
    return out


def _creative_commons_notices() -> dict[str, tuple[str, str]]:
    """Licence and sentence by identifier, for every kind and version."""
    out = {}
    for kind, name in CREATIVE_COMMONS.items():
        for version, port in PORTS.items():
            key = f"CC-{kind}-{version}"
            full = f"Creative Commons {name.replace('Derivs', 'Derivatives') if version == '4.0' else name} {version} {port} License."
            out |= {f"{key}-short": (key, f"Licensed under CC {kind} {version}."),
                    f"{key}-work": (key, f"This work is licensed under CC {kind} {version}."),
                    f"{key}-a": (key, f"This work is licensed under a {full}"),
                    f"{key}-the": (key, f"This work is licensed under the {full}")}
    return out


_NOTICES = _gnu_notices() | _creative_commons_notices()

#: Known licence sentences by identifier, as the licences' public texts have them.  If a sentence
#: stands here twice, the later identifier counts.
SENTENCES = {i: sentence for i, (_, sentence) in _NOTICES.items()} | {
    "all-rights-reserved": "All rights reserved.",
    "apache2-short": "Licensed under the Apache License, Version 2.0.",
    "apache2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache2-comply": "you may not use this file except in compliance with the License.",
    "apache2-copy": "You may obtain a copy of the License at",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc0-short": "Licensed under CC0 1.0.",
    "cc0-deed": "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law.",
    "epl1-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "epl1-place": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl2-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl2-place": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl2-place-http": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
    "epl2-v-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
    "epl2-v-place": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "library-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "isc-short": "Released under the ISC License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit-short": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mpl2-short": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl11-grant": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "unlicense-anyone": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
}

_EPL = {"epl1-grant": "EPL-1.0", "epl1-place": "EPL-1.0", "epl2-grant": "EPL-2.0", "epl2-place": "EPL-2.0",
        "epl2-place-http": "EPL-2.0", "epl2-v-grant": "EPL-2.0", "epl2-v-place": "EPL-2.0"}

#: Licence and the identifiers that name it when they follow one another.  Earlier rules win.  The BSD
#: and Eclipse notices begin by reserving all rights; alone, that sentence grants nothing.
RULES = [
    ("BSD-3-Clause", ("all-rights-reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("all-rights-reserved", "bsd-grant", "bsd-source", "bsd-binary")),
    *((licence, ("all-rights-reserved", i)) for i, licence in _EPL.items()),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache2-grant", "apache2-comply", "apache2-copy")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("Apache-2.0", ("apache2-grant",)),
    ("Apache-2.0", ("apache2-short",)),
    ("CC-BY-4.0", ("cc-by-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-short",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("MIT", ("mit-short",)),
    ("MPL-2.0", ("mpl2-short",)),
    ("MPL-1.1", ("mpl11-grant", "apache2-comply")),
    ("MPL-1.1", ("mpl11-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("ISC", ("isc-short",)),
    ("Unlicense", ("unlicense-free", "unlicense-anyone")),
    ("Unlicense", ("unlicense-free",)),
    ("CC0-1.0", ("cc0-short",)),
    ("CC0-1.0", ("cc0-deed",)),
    *((licence, (i,)) for i, licence in _EPL.items()),
    *((licence, (i, hope)) for i, (licence, _) in _gnu_notices().items() for hope in ("gpl-hope", "library-hope")),
    *((licence, (i,)) for i, (licence, _) in _NOTICES.items()),
    ("All-Rights-Reserved", ("all-rights-reserved",)),
]

_BREAK = re.compile(r"(?<=[.;:!?])\s+|\n+")
_WORD = re.compile(r"[^\W_]+")


def _normal(sentence: str) -> str:
    return " ".join(_WORD.findall(sentence.lower()))


class Recogniser:
    """Known sentences and rules, ready for lookup."""

    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, tuple[str, ...]]]):
        self.known = {_normal(s): i for i, s in sentences.items()}
        self.rules = rules
        self.begun = {" ".join(s.split()[:n]) for s in self.known for n in range(1, len(s.split()) + 1)}
        self.openings = {s.split()[0] for s in self.known}

    def identifiers(self, text: str) -> list[tuple[int, str]]:
        """(fragment number, identifier) of the known sentences, in order; lines may wrap anywhere."""
        parts, out, i = _BREAK.split(text), [], 0
        while i < len(parts):
            head = _WORD.search(parts[i])
            if head and head[0].lower() in self.openings:
                sentence, j, hit = _normal(parts[i]), i, None
                while sentence in self.begun:
                    if sentence in self.known:
                        hit = (j, self.known[sentence])
                    j += 1
                    if j == len(parts):
                        break
                    sentence = f"{sentence} {_normal(parts[j])}".strip()
                if hit:
                    out.append((i, hit[1]))
                    i = hit[0]
            i += 1
        return out

    def licences(self, text: str) -> list[tuple[str, list[str], int]]:
        """(licence, its identifiers, fragment where it begins) for every rule that matches."""
        found, out, i = self.identifiers(text), [], 0
        names = [name for _, name in found]
        while i < len(names):
            rule = next((r for r in self.rules if tuple(names[i:i + len(r[1])]) == r[1]), None)
            if rule:
                out.append((rule[0], list(rule[1]), found[i][0]))
            i += len(rule[1]) if rule else 1
        return out


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, tuple[str, ...]]] = RULES) -> DataFrame:
    """One row per licence mention: doc_id, licence, the sentence identifiers, and their place.

    ``fragment`` counts the sentences and lines before the mention.  Null and empty texts have none.
    """
    recogniser = Recogniser(sentences, rules)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = [(i, *hit) for i, text in enumerate(part.column(1).to_pylist()) if text
                        for hit in recogniser.licences(text)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.string()),
                     pa.array([r[2] for r in rows], pa.list_(pa.string())), pa.array([r[3] for r in rows], pa.int64())],
                    ["doc_id", "licence", "sentences", "fragment"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, licence string, sentences array<string>, fragment long")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence mention in the documents."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
