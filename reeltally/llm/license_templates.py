"""Templates for the license scanner: short notices, file headers and license texts."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. A match must include all its distinguishing ``key_words``."""

    license: str
    terms: str
    text: str
    key_words: str = ""


# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

# SPDX identifier -> (category, {common name: required keywords}).
_LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        {"GNU Affero General Public License, version 3": "affero 3"},
    ),
    "Apache-2.0": (
        "permissive",
        {
            "Apache License, Version 2.0": "apache 2.0",
            "Apache 2.0 License": "apache 2.0",
        },
    ),
    "BSD-2-Clause": ("permissive", {"BSD 2-Clause License": "2-clause"}),
    "BSD-3-Clause": ("permissive", {"BSD 3-Clause License": "3-clause"}),
    "CC0-1.0": ("public_domain", {"CC0 1.0 Universal": "cc0"}),
    "GPL-2.0": ("copyleft", {"GNU General Public License, version 2": "gnu 2"}),
    "GPL-3.0": ("copyleft", {"GNU General Public License, version 3": "gnu 3"}),
    "ISC": ("permissive", {"ISC License": "isc"}),
    "LGPL-2.1": (
        "copyleft",
        {"GNU Lesser General Public License, version 2.1": "lesser 2.1"},
    ),
    "LGPL-3.0": (
        "copyleft",
        {"GNU Lesser General Public License, version 3": "lesser 3"},
    ),
    "MIT": ("permissive", {"MIT License": "mit"}),
    "MPL-2.0": ("copyleft", {"Mozilla Public License 2.0": "mozilla 2.0"}),
    "Unlicense": ("public_domain", {"Unlicense": "unlicense"}),
}

# Creative Commons 4.0 licenses as (abbreviation, full name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"),
)
_LICENSES |= {
    f"CC-{abbrev}-4.0": (
        category,
        {
            f"CC {abbrev} 4.0": f"cc {abbrev} 4.0",
            f"Creative Commons {name} 4.0": f"{name} 4.0",
        },
    )
    for abbrev, name, category in _CREATIVE_COMMONS
}

# Phrases that precede the license name in a notice.
_NOTICE_PREFIXES = (
    "This work is licensed under",
    "Licensed under",
    "Released under",
    "Available under",
    "Distributed under",
    "under the terms of",
)

# Grant clauses from the published licenses and their standard file headers.
_APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GNU_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MOZILLA_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_LICENSE_TEXTS = {
    "AGPL-3.0": (_GNU_TEXT.format("Affero General", "3"), "affero 3"),
    "Apache-2.0": (_APACHE_TEXT, "apache 2.0"),
    "BSD-2-Clause": (_BSD_TEXT, ""),
    "BSD-3-Clause": (f"{_BSD_TEXT} {_BSD_THIRD_CLAUSE}", "endorse"),
    "GPL-2.0": (_GNU_TEXT.format("General", "2"), "gnu 2"),
    "GPL-3.0": (_GNU_TEXT.format("General", "3"), "gnu 3"),
    "ISC": (_ISC_TEXT, ""),
    "LGPL-2.1": (_GNU_TEXT.format("Lesser General", "2.1"), "lesser 2.1"),
    "LGPL-3.0": (_GNU_TEXT.format("Lesser General", "3"), "lesser 3"),
    "MIT": (_MIT_TEXT, ""),
    "MPL-2.0": (_MOZILLA_TEXT, "mozilla 2.0"),
    "Unlicense": (_UNLICENSE_TEXT, ""),
}

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
    *(
        LicenseTemplate(spdx, _LICENSES[spdx][0], *grant)
        for spdx, grant in _LICENSE_TEXTS.items()
    ),
    *(
        LicenseTemplate(spdx, category, f"{prefix} {article} {name}", keywords)
        for spdx, (category, names) in _LICENSES.items()
        for name, keywords in names.items()
        for prefix in _NOTICE_PREFIXES
        for article in ("the", "")
    ),
)
