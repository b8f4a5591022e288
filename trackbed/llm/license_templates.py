"""Templates for well-known public licenses: license texts, standard notices and names."""

from __future__ import annotations

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = ("permissive", "copyleft", "restricted")

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software."""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at"""

_UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""


def _format_spdx_tag(identifier: str) -> str:
    return f"SPDX-License-Identifier: {identifier}"


def _build_short_notices(name: str) -> list[str]:
    return [
        f"under the {name} License",
        f"{name} License",
        f"License: {name}",
        f"Licensed under {name}",
    ]


def _build_gnu_license(
    code: str, name: str, version: str
) -> tuple[str, str, list[str]]:
    notice = f"""
        is free software: you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, either version {version} of the License,
        or (at your option) any later version."""
    identifier = f"{code}-{float(version)}"
    short_name = f"{code}v{version}"
    aliases = [
        f"{name}, version {version}",
        f"{name} v{version}",
        f"{code} v{version}",
        f"License: {identifier}",
    ]
    mentions = [
        *_build_short_notices(short_name),
        *(f"{prefix} {short_name}" for prefix in ("under", "under the", "GNU")),
    ]
    tags = [_format_spdx_tag(f"{identifier}-{scope}") for scope in ("only", "or-later")]
    return identifier, "copyleft", [notice, *aliases, *mentions, *tags]


# Creative Commons licenses as (code, name, category), followed by the versions available for each.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# One entry per license: (SPDX identifier, category, template texts that declare it).
_LICENSES = (
    ("MIT", "permissive", [_MIT_GRANT, *_build_short_notices("MIT")]),
    ("MIT-0", "permissive", ["MIT No Attribution", "License: MIT-0"]),
    ("ISC", "permissive", [_ISC_GRANT, *_build_short_notices("ISC")]),
    (
        "BSD-2-Clause",
        "permissive",
        [_BSD_CLAUSES, *_build_short_notices("BSD 2-Clause")],
    ),
    (
        "BSD-3-Clause",
        "permissive",
        [_BSD_CLAUSES + _BSD_ENDORSEMENT_CLAUSE, *_build_short_notices("BSD 3-Clause")],
    ),
    (
        "Apache-2.0",
        "permissive",
        [
            _APACHE_NOTICE,
            "Apache License, Version 2.0",
            "Apache License 2.0",
            *_build_short_notices("Apache 2.0"),
        ],
    ),
    ("Unlicense", "permissive", [_UNLICENSE_GRANT]),
    ("CC0-1.0", "permissive", ["CC0 1.0 Universal", "under CC0 1.0"]),
    (
        "MPL-2.0",
        "copyleft",
        [
            _MOZILLA_NOTICE,
            "Mozilla Public License Version 2.0",
            *_build_short_notices("MPL 2.0"),
        ],
    ),
    _build_gnu_license("GPL", "GNU General Public License", "2"),
    _build_gnu_license("GPL", "GNU General Public License", "3"),
    _build_gnu_license("LGPL", "GNU Lesser General Public License", "2.1"),
    _build_gnu_license("LGPL", "GNU Lesser General Public License", "3"),
    _build_gnu_license("AGPL", "GNU Affero General Public License", "3"),
    *(
        (
            f"CC-{code}-{version}",
            category,
            [f"CC {code} {version}", f"Creative Commons {name} {version}"],
        )
        for code, name, category in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)

# The default for a copyright notice. Any license grant in the same text takes precedence.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Rows with columns (license, terms, text).
TEMPLATES = [
    *(
        (name, category, text)
        for name, category, texts in _LICENSES
        for text in [*texts, _format_spdx_tag(name)]
    ),
    (ALL_RIGHTS_RESERVED, "restricted", "All rights reserved"),
]
