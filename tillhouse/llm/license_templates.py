"""Text templates for common public licences and their notices, by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    wording: str


# Abbreviations and full names of the Creative Commons licence elements.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# The GNU licences with their titles and versions.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Names used for the remaining licences in one-line notices.
_LICENSE_ALIASES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "CC0-1.0": ("CC0 1.0",),
}

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at
"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.
"""
_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the
    Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""


def _build_license_aliases() -> dict[str, tuple[str, ...]]:
    gnu_aliases = {
        spdx_id: (f"the {title}, version {version}",)
        for spdx_id, (title, version) in _GNU_LICENSES.items()
    }
    cc_aliases = {}
    for code in _CC_LICENSES:
        full_name = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        cc_aliases[f"CC-{code}-4.0"] = (
            f"CC {code} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
    return _LICENSE_ALIASES | gnu_aliases | cc_aliases


TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("MPL-2.0", _MOZILLA),
    LicenseTemplate("Unlicense", _UNLICENSE),
    *(
        LicenseTemplate(spdx_id, _GNU.format(title=title, version=version))
        for spdx_id, (title, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, f"under {alias}")
        for spdx_id, aliases in _build_license_aliases().items()
        for alias in aliases
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _build_license_aliases()
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)

# Adding or removing these words changes what a notice permits or which licence it refers to.
NEGATIONS = frozenset("no not non never neither nor without except unless".split())
DECISIVE_WORDS = NEGATIONS | frozenset("""
    only later prohibited forbidden commercial attribution noncommercial noderivatives sharealike nc nd sa cc cc0
    mit isc bsd apache mozilla gnu gpl lgpl agpl mpl lesser library affero all rights reserved
    """.split())
