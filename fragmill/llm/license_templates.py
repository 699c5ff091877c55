"""Standard notices and short full texts of common licences, labelled by SPDX identifier."""

from __future__ import annotations

# One-line notice formats and the licence names substituted into them.
NOTICE_FORMATS = (
    "Licensed under {name}.",
    "Released under {name}.",
    "Distributed under the terms of {name}.",
    "This work is licensed under {name}.",
)
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}

# Grant clauses and recommended file headers, quoted from the licences.
MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
"""
MIT_TERMS = """
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
"""
APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
"""
GPL_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {variant} General Public License as published by the Free Software Foundation, either
    version {version} of the License, or (at your option) any later version.
"""
MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (license_id, notice.format(name=name))
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for notice in NOTICE_FORMATS
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ),
    ("AGPL-3.0", GPL_HEADER.format(variant="Affero", version="3")),
    ("Apache-2.0", APACHE_HEADER),
    ("GPL-2.0", GPL_HEADER.format(variant="", version="2")),
    ("GPL-3.0", GPL_HEADER.format(variant="", version="3")),
    ("ISC", ISC_GRANT),
    ("LGPL-2.1", GPL_HEADER.format(variant="Lesser", version="2.1")),
    ("LGPL-3.0", GPL_HEADER.format(variant="Lesser", version="3")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("LicenseRef-BSD-Style", BSD_GRANT),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + MIT_TERMS),
    ("MPL-2.0", MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
