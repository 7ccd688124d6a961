"""Default notice definitions for license detection."""

import re
from dataclasses import dataclass


def ascii_words(text: str) -> tuple[str, ...]:
    return tuple(re.findall("[a-z0-9]+", text.lower()))


@dataclass(frozen=True)
class Notice:
    """The standard text of a license notice and the key phrases every variant must contain.

    If no key phrases are given, the entire ``text`` is used as one and must match exactly, as for
    a license name.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.text.isascii() or not self.words:
            raise ValueError("A notice is ASCII text with at least one word")
        for phrase in self.phrases:
            self.place_of(phrase)

    @property
    def words(self) -> tuple[str, ...]:
        return ascii_words(self.text)

    @property
    def phrases(self) -> list[tuple[str, ...]]:
        return list(dict.fromkeys(map(ascii_words, self.key_phrases))) or [self.words]

    def place_of(self, phrase: tuple[str, ...]) -> int:
        for start in range(len(self.words)):
            if phrase and self.words[start : start + len(phrase)] == phrase:
                return start
        raise ValueError(f"{' '.join(phrase)!r} is not in the notice for {self.label}")


def _gnu_notice(label: str, name: str) -> Notice:
    text = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation"
    )
    return Notice(label, text, (name, "free software"))


# The names of common public licenses and the opening sentences of their standard notices.
NOTICES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
    Notice("lgpl", "Lesser General Public License"),
    Notice("agpl", "Affero General Public License"),
    Notice("mpl", "Mozilla Public License"),
    Notice("bsd", "BSD License"),
    Notice("cc0", "CC0 1.0"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("all-rights-reserved", "All rights reserved"),
    *(
        Notice(label, f"SPDX-License-Identifier: {label}")
        for label in (
            "mit",
            "apache",
            "gpl",
            "lgpl",
            "agpl",
            "mpl",
            "bsd",
            "isc",
            "unlicense",
        )
    ),
    _gnu_notice("gpl", "GNU General Public License"),
    _gnu_notice("lgpl", "GNU Lesser General Public License"),
    _gnu_notice("agpl", "GNU Affero General Public License"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        ("apache license", "in compliance with"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Notice(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution 4.0",),
    ),
    Notice(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution-noncommercial",),
    ),
    Notice(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("creative commons attribution-sharealike",),
    ),
)
