"""Text templates used to detect licences."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Word separators: all non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Allow one inserted or deleted word, such as a name or a year, per this many template words.
_WORDS_PER_DRIFT = 6


@dataclass(frozen=True)
class Template:
    """One ``wording`` of the licence identified by ``label``.

    Key phrases are marked with braces. If none are marked, the whole wording is a single key phrase.
    """

    label: str
    wording: str

    def __post_init__(self) -> None:
        if not self.words or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"The template for {self.label} or one of its key phrases has no words."
            )

    @property
    def words(self) -> list[str]:
        return _words(self.wording)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The position and words of each phrase that a notice must contain verbatim."""
        matches = re.finditer(r"\{(.*?)}", self.wording)
        return [
            (len(_words(self.wording[: m.start()])), _words(m[1])) for m in matches
        ] or [(0, self.words)]

    @property
    def drift(self) -> int:
        """The maximum distance, in words, allowed between a word and its expected position."""
        return len(self.words) // _WORDS_PER_DRIFT if "{" in self.wording else 0


def _words(text: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())


# The shortest phrases that identify the three most common licences.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names and opening sentences of widely used public licences.
NOTICES = (
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "apache.org/licenses/LICENSE-2.0"),
    Template("apache-2", "under the Apache 2.0 license"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation; "
        "either {version 2} of the License",
    ),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation, "
        "either {version 3} of the License",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template("epl", "made available under the terms of the {Eclipse Public License}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = BASE_PHRASES + NOTICES
