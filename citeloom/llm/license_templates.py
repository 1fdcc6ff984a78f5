"""Templates of common license notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One notice text for a license. Licenses in the same ``family`` differ by only a few words."""

    license: str
    family: str
    text: str


# Standard notices, as published by the license stewards.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_2_CLAUSE = (
    f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
)
_BSD_3_CLAUSE = f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software"""
_GNU = """you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License"""

_LICENSE_TEXTS = {
    ("Apache-2.0", "Apache"): (
        _APACHE,
        "under the Apache License, Version 2.0",
        "under the Apache 2.0 license",
    ),
    ("MIT", "MIT"): (
        _MIT,
        "under the MIT License",
        "under the terms of the MIT License",
    ),
    ("ISC", "ISC"): (_ISC, "under the ISC License"),
    ("BSD-2-Clause", "BSD"): (_BSD_2_CLAUSE, "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD"): (_BSD_3_CLAUSE, "under the BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla"): (_MOZILLA, "under the Mozilla Public License, version 2.0"),
    ("Unlicense", "Unlicense"): (_UNLICENSE,),
    ("CC0-1.0", "Creative Commons"): ("CC0 1.0 Universal", "under CC0 1.0"),
}
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _iter_license_texts() -> Iterator[tuple[tuple[str, str], tuple[str, ...]]]:
    yield from _LICENSE_TEXTS.items()
    for spdx_id, name, version in _GNU_LICENSES:
        notice = _GNU.format(name=name, version=version)
        yield (spdx_id, "GNU"), (
            notice,
            f"{name}, version {version}",
            f"{name} v{version}",
        )
    for code in _CREATIVE_COMMONS_CODES:
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        for version in _CREATIVE_COMMONS_VERSIONS:
            texts = (f"CC {code} {version}", f"Creative Commons {terms} {version}")
            yield (f"CC-{code}-{version}", "Creative Commons"), texts


COMMON_TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, family, text)
        for (spdx_id, family), texts in _iter_license_texts()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ),
    LicenseTemplate("all-rights-reserved", "proprietary", "All rights reserved"),
)
