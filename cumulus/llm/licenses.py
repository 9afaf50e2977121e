"""Find licence notices in texts and say how much of each notice is there.

An inverted index holds winnowed fingerprints of all notices: of the word runs
in each window, the one with the smallest hash. Run and window are so short for
each notice that every text that holds enough of it has one of its fingerprints.
Where one stands with enough of the notice's other words around it, a sequence
alignment within a narrow band reports how many of them match in order and where
they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Set
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Wordings = str | tuple[str, ...]


def _versions(name: str, wording: str, versions: str) -> dict[str, Wordings]:
    """The wording with each version, and the one that names none."""
    return {name: wording.replace(", version {%}", "").replace(" {%}", "").replace(" %", "")} | {
        f"{name}-{version}": wording.replace("%", version) for version in versions.split()}


def _gnu_titles(title: str, before: str) -> list[str]:
    """``before`` and the licence's title. Without "GNU" nothing may stand in front that could belong to the title."""
    return [f"{before} the {{GNU {title}}}", f"{before} {{the {title}}}", f"{{{before} {title}}}"]


def _gnu_licenses() -> dict[str, Wordings]:
    found: dict[str, tuple[str, ...]] = {}
    for name, title, versions in (
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("LGPL", "Library General Public License", ("2.0",)),
        ("AGPL", "Affero General Public License", ("1.0", "3.0")),
    ):
        openings = [f"{start} {rest}" for start in ("This work is licensed", "Licensed")
                    for rest in _gnu_titles(title, "under")]
        found[name] = (*found.get(name, ()), *openings, f"Licensed under {{{name}}}")
        for version in versions:
            short = version.removesuffix(".0")
            found[f"{name}-{version}"] = (
                *[f"{opening}, version {{{version}}}" for opening in openings], f"Licensed under {{{name} {version}}}",
                f"Licensed under {{{name} version {version}}}", f"Licensed under {{{name}v{short}}}")
            found[f"{name}-{version} header"] = tuple(
                f"This program is free software: you can redistribute it and/or modify it under the terms {rest} as "
                f"published by the Free Software Foundation, either version {{{version}}} of the License"
                for rest in _gnu_titles(title, "of"))
    return dict(found)


def _creative_commons() -> dict[str, Wordings]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    apart = {"NonCommercial": "Non-Commercial", "ShareAlike": "Share-Alike", "NoDerivatives": "NoDerivs"}
    found: dict[str, Wordings] = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        title = " ".join(words[part] for part in kind.split("-"))
        other = " ".join(apart.get(word, word) for word in title.split())
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{kind}-{version}".rstrip("-")] = tuple(
                f"Licensed under {{{f'{name} {version}'.strip()}}}"
                for name in dict.fromkeys((f"CC {kind}", f"Creative Commons {title}", f"Creative Commons {other}")))
    return found


def _gnu_texts() -> dict[str, Wordings]:
    """How the GNU licences themselves begin."""
    return {
        f"{name} text": (
            f"{{GNU {title}}} Version {{{version}}}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted "
            "to copy and distribute verbatim copies of this license document, but changing it is not allowed.")
        for name, title, version, date in (
            ("GPL-2.0", "GENERAL PUBLIC LICENSE", "2", "June 1991"),
            ("GPL-3.0", "GENERAL PUBLIC LICENSE", "3", "29 June 2007"),
            ("LGPL-2.1", "LESSER GENERAL PUBLIC LICENSE", "2.1", "February 1999"),
            ("LGPL-3.0", "LESSER GENERAL PUBLIC LICENSE", "3", "29 June 2007"),
            ("AGPL-3.0", "AFFERO GENERAL PUBLIC LICENSE", "3", "19 November 2007"),
        )}


def _identifiers() -> dict[str, Wordings]:
    """The line that names a file's licence by its identifier."""
    names = (
        "Apache-2.0 MIT BSD-2-Clause BSD-3-Clause ISC GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 MPL-2.0 EPL-2.0 EUPL-1.2 "
        "BSL-1.0 Zlib Unlicense CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0").split()
    return {f"{name} identifier": f"{{SPDX-License-Identifier: {name}}}" for name in names}


# Public licence notices as they commonly appear in files and pages, in one or several wordings. Words in
# braces name the licence: a text without them, or with others between them, holds another notice. A name
# without a version stands for notices that give none, or one that is not listed.
NOTICES: dict[str, Wordings] = {
    **_versions("Apache", "Licensed under the {Apache} License, version {%}.", "1.0 1.1 2.0"),
    "Apache-2.0 header": (
        "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": "Released under the {MIT} License.",
    "MIT header": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    **_gnu_licenses(),
    "MIT disclaimer": (
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"),
    "BSD": "Released under the {BSD} License.",
    "BSD-2-Clause": ("Released under the {BSD 2-Clause} License", "Released under the {2-Clause BSD} License",
                     "Released under the {Simplified BSD} License"),
    "BSD-3-Clause": ("Released under the {BSD 3-Clause} License", "Released under the {3-Clause BSD} License",
                     "Released under the {New BSD} License"),
    "BSD header": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "ISC": "Released under the {ISC} License.",
    "ISC header": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    **_versions("MPL", "Licensed under the {Mozilla Public License}, version {%}", "1.0 1.1 2.0"),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"),
    **_versions("EPL", "Licensed under the {Eclipse Public License}, version {%}", "1.0 2.0"),
    **_versions("EUPL", "Licensed under the {European Union Public Licence}, version {%}", "1.0 1.1 1.2"),
    **_versions("Artistic", "Licensed under the {Artistic} License, version {%}", "1.0 2.0"),
    "BSL-1.0": "Licensed under the {Boost Software License}, version {1.0}",
    "Zlib": "Released under the {zlib} License.",
    "Unlicense": ("Released under the {Unlicense}",
                  "This is free and {unencumbered} software released into the public domain"),
    "CC0-1.0": ("Licensed under {CC0}", "Licensed under {CC0 1.0}", "Licensed under {Creative Commons Zero}"),
    **_creative_commons(),
    "Apache-2.0 text": (
        "{Apache} License Version {2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION"),
    **_gnu_texts(),
    **_identifiers(),
}

# A version such as 2.0 or v3 is one word.
WORD = re.compile(r"v?\d+(?:\.\d+)*(?![^\W_])|[^\W_]+")
BAND = 8
# Words in a fingerprint, if the notice allows as many.
RUN = 2


def winnowed(words: np.ndarray, first: int, last: int, stretch: int, base: int) -> dict[int, tuple[int, int]]:
    """Fingerprints of the words from ``first`` to before ``last``: (run length, value) by position.

    Every ``stretch`` words in a row hold one of them.
    """
    run = min(RUN, stretch)
    values = [int(words[at]) if run == 1 else int(words[at]) * base + int(words[at + 1]) for at in range(first, last - run + 1)]
    hashes = [value * 0x9E3779B1 % (1 << 32) for value in values]
    window = stretch - run + 1
    chosen = {min(range(at, at + window), key=hashes.__getitem__) for at in range(len(values) - window + 1)}
    return {first + at: (run, values[at]) for at in chosen}


@dataclass(frozen=True)
class Notice:
    """One wording of a notice as word numbers."""

    name: str
    words: np.ndarray
    needed: list[bool]  # the word is part of the licence's name
    joined: list[bool]  # so is the next one, with nothing between them
    distinct: frozenset[int]
    name_words: frozenset[int]

    def spare(self, coverage: float) -> int:
        """How many words may be missing."""
        return sum(matches / len(self.words) >= coverage for matches in range(len(self.words)))

    def accepts(self, match: Match, coverage: float) -> bool:
        """Whether enough of the notice is there; without a name in it, foreign words count like missing ones."""
        foreign = match.coverage * len(self.words) - match.fit
        return match.coverage >= coverage and (any(self.needed) or foreign <= self.spare(coverage) + 1e-9)

    def possible(self, near: Set[int], coverage: float) -> bool:
        """False if the words near a fingerprint can't reach the coverage in any order."""
        return self.name_words <= near and len(self.distinct - near) <= self.spare(coverage)


class NoticeIndex:
    """Notices as word numbers, and the places of their fingerprints."""

    def __init__(self, notices: Mapping[str, Wordings], coverage: float = 0.8):
        self.vocabulary: dict[str, int] = {}
        self.coverage = coverage
        self.notices = [
            self._read(name, text) for name, texts in notices.items() for text in ((texts,) if isinstance(texts, str) else texts)]
        self.base = len(self.vocabulary) + 1
        places: dict[tuple[int, int], list[tuple[Notice, int]]] = defaultdict(list)
        for notice in self.notices:
            for at, fingerprint in winnowed(notice.words, *self._intact(notice), self.base).items():
                places[fingerprint].append((notice, at))
        self.places = dict(places)
        self.known = {run: np.sort([value for length, value in places if length == run]) for run in {run for run, _ in places}}

    def _intact(self, notice: Notice) -> tuple[int, int, int]:
        """The part of a notice in which a text that reaches the coverage has so many words in a row unchanged.

        That is the longest part of the licence's name. A notice without one may
        miss some words and have as many foreign ones, which cut the others
        into so many runs; the longest is no shorter than their average.
        """
        parts, start = [], None
        for at, (must, more) in enumerate(zip(notice.needed, notice.joined)):
            start = at if must and start is None else start
            if must and not more:
                parts.append((start, at + 1))
                start = None
        if parts:
            first, last = max(parts, key=lambda part: part[1] - part[0])
            return first, last, last - first
        spare = notice.spare(self.coverage)
        return 0, len(notice.words), -(-(len(notice.words) - spare) // (2 * spare + 1))

    def candidates(self, words: np.ndarray) -> Iterator[tuple[Notice, int]]:
        """Notices with a fingerprint among the words, and where each would begin."""
        seen = set()
        for run, known in self.known.items():
            values = words if run == 1 else words[:-1] * self.base + words[1:]
            for position in np.flatnonzero(known[np.searchsorted(known[:-1], values)] == values).tolist():
                for notice, place in self.places[run, int(values[position])]:
                    if (id(notice), position - place) not in seen:
                        seen.add((id(notice), position - place))
                        yield notice, position - place

    def _read(self, name: str, text: str) -> Notice:
        words, needed, joined = [], [], []
        for number, part in enumerate(re.split(r"[{}]", text.lower())):
            found = WORD.findall(part)
            words += map(self._number, found)
            needed += [number % 2 == 1] * len(found)
            joined += [number % 2 == 1] * (len(found) - 1) + [False] * bool(found)
        return Notice(name, np.array(words, np.int64), needed, joined, frozenset(words),
                      frozenset(word for word, must in zip(words, needed) if must))

    def _number(self, word: str) -> int:
        """The word's number; 2, 2.0, v2 and v2.0 are the same."""
        if word not in self.vocabulary:
            version = re.fullmatch(r"v?(\d+(?:\.\d+)*?)(?:\.0)?", word)
            same = [f"{v}{version[1]}{end}" for v in ("", "v") for end in ("", ".0")] if version else [word]
            self.vocabulary |= dict.fromkeys(same, len(self.vocabulary) + 1)
        return self.vocabulary[word]


@dataclass(frozen=True, order=True)
class Match:
    """A notice found in a text, ordered by how well it fits. Positions count words."""

    fit: int  # matched words less those of the text that stand between them
    coverage: float
    name: str
    first: int
    last: int
    named: tuple[int, int]  # where the licence's name stands; the whole match if the notice has none


def align(notice: Notice, words: np.ndarray, shift: int, band: int = BAND) -> Match | None:
    """Longest common subsequence with each notice word at most ``band`` places from ``shift``.

    Every word of the licence's name must match, without other words in between.
    """
    # Each cell: matches, minus the length of the matched stretch, its first and last position, those of the name.
    never = (-1, 0, 0, -1, -1, -1)
    width = 2 * band + 1
    row = [(0, 0, 0, -1, -1, -1)] * (width + 1)
    begin = shift - band
    near = [0] * max(0, -begin) + words[max(0, begin) : max(0, begin + len(notice.words) + width)].tolist()
    near += [0] * (len(notice.words) + width - len(near))
    for i, word in enumerate(notice.words.tolist()):
        fresh, left, needed, joined = [], never, notice.needed[i], notice.joined[i]
        for j in range(width):
            best = left if needed else max(row[j + 1], left)
            if near[i + j] == word and row[j][0] >= 0:
                at = begin + i + j
                matches, _, first, _, named, until = row[j]
                first = first if matches else at
                if needed:
                    named, until = at if named < 0 else named, at
                best = max(best, (matches + 1, first - at, first, at, named, until))
            fresh.append(best)
            left = never if joined else best
        row = [*fresh, never]
    matches, length, first, last, named, until = max(row)
    if matches <= 0:
        return None
    return Match(2 * matches + length - 1, matches / len(notice.words), notice.name, first, last,
                 (named, until) if named >= 0 else (first, last))


def best_matches(matches: Iterable[Match], length: int) -> list[Match]:
    """Of matches that take the same words for the licence's name, the one that fits best."""
    taken = np.zeros(length, bool)
    best = []
    for match in sorted(matches, reverse=True):
        name = taken[match.named[0] : match.named[1] + 1]
        if not name.any():
            name[:] = True
            best.append(match)
    return best


def find_notices(text: str | None, index: NoticeIndex, coverage: float) -> list[tuple[str, float, int, int]]:
    """(notice, coverage, start, end) with character offsets, one for each place of a notice.

    ``coverage`` must not be below the index's.
    """
    words = np.array(list(map(index.vocabulary.get, WORD.findall((text or "").lower()), _zeros())), np.int64)
    matches = []
    for notice, shift in index.candidates(words):
        near = words[max(0, shift - BAND) : shift + len(notice.words) + BAND]
        if notice.possible(set(near.tolist()), coverage):
            match = align(notice, words, shift)
            if match and notice.accepts(match, coverage):
                matches.append(match)
    found = best_matches(matches, len(words))
    if not found:
        return []
    spans = [match.span() for match in WORD.finditer((text or "").lower())]
    return sorted((match.name, match.coverage, spans[match.first][0], spans[match.last][1]) for match in found)


def _zeros() -> Iterator[int]:
    while True:
        yield 0


def license_notices(
    docs: DataFrame, notices: Mapping[str, Wordings] = NOTICES, coverage: float = 0.8,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every licence notice in every text: (id, notice, coverage double, start long, end long, matched string).

    ``coverage`` is the share of the notice's words found in order. In a notice
    that doesn't name its licence, no more foreign words may stand between them
    than words may be missing. ``start`` and ``end`` are character offsets in the text. A text with several notices gives
    several rows, one without any gives none, as do NULL and empty texts.
    Repeated rows are reported each time. The notices are a parameter of fixed,
    small size and travel with the tasks.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, coverage)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for name, share, start, end in find_notices(text, index, coverage):
                    rows.append(row)
                    found.append((name, share, start, end, text[start:end]))
            columns = list(zip(*found)) or [()] * 5
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                names=["id", "notice", "coverage", "start", "end", "matched"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, notice string, coverage double, start long, end long, matched string"
    ).withColumnRenamed("id", id_column)
