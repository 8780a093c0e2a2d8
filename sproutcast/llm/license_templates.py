"""Default notice templates for the licence scanner."""

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NO_DERIVATIVES, NON_COMMERCIAL, PROPRIETARY = (
    KINDS
) = (
    "public domain",
    "permissive",
    "copyleft",
    "no derivatives",
    "non-commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One wording of a licence notice. ``license`` is the SPDX identifier, where one exists."""

    license: str
    kind: str
    text: str


# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "under the terms of",
)

# Software licences and their common aliases.
_LICENSE_NAMES = {
    ("AGPL-3.0", COPYLEFT): (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL v3",
    ),
    ("Apache-2.0", PERMISSIVE): (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ),
    ("BSD-2-Clause", PERMISSIVE): (
        "the BSD 2-Clause License",
        "the 2-Clause BSD License",
    ),
    ("BSD-3-Clause", PERMISSIVE): (
        "the BSD 3-Clause License",
        "the 3-Clause BSD License",
    ),
    ("CC0-1.0", PUBLIC_DOMAIN): ("CC0 1.0", "the Creative Commons Zero license"),
    ("GPL-2.0", COPYLEFT): (
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    ("GPL-3.0", COPYLEFT): (
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    ("ISC", PERMISSIVE): ("the ISC License",),
    ("LGPL-2.1", COPYLEFT): ("the GNU Lesser General Public License, version 2.1",),
    ("LGPL-3.0", COPYLEFT): ("the GNU Lesser General Public License, version 3",),
    ("MIT", PERMISSIVE): ("the MIT License", "the MIT Licence"),
    ("MPL-2.0", COPYLEFT): (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ),
}

# Creative Commons licences, with their full names and versions.
_CREATIVE_COMMONS = {
    ("BY", PERMISSIVE): "Attribution",
    ("BY-SA", COPYLEFT): "Attribution-ShareAlike",
    ("BY-ND", NO_DERIVATIVES): "Attribution-NoDerivatives",
    ("BY-NC", NON_COMMERCIAL): "Attribution-NonCommercial",
    ("BY-NC-SA", NON_COMMERCIAL): "Attribution-NonCommercial-ShareAlike",
    ("BY-NC-ND", NON_COMMERCIAL): "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

# Grant clauses from the standard licence texts and headers.
_GRANTS = {
    "AGPL-3.0": _GNU_GRANT.format("Affero General", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    "GPL-2.0": _GNU_GRANT.format("General", 2),
    "GPL-3.0": _GNU_GRANT.format("General", 3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", 3),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
}


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates for all one-line notices, SPDX tags and grant clauses, plus two notices that name no licence."""
    license_names = dict(_LICENSE_NAMES)
    for (code, kind), full_name in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            license_names[f"CC-{code}-{version}", kind] = (
                f"CC {code} {version}",
                f"a Creative Commons {full_name} {version}",
            )

    templates = [
        LicenseTemplate("All-Rights-Reserved", PROPRIETARY, "All rights reserved."),
        LicenseTemplate(
            "Unlicense",
            PUBLIC_DOMAIN,
            "This is free and unencumbered software released into the public domain.",
        ),
    ]
    for (license_id, kind), aliases in license_names.items():
        notice_texts = [
            f"{prefix} {name}" for name in aliases for prefix in _NOTICE_PREFIXES
        ]
        notice_texts += [
            f"SPDX-License-Identifier: {license_id}",
            _GRANTS.get(license_id),
        ]
        templates += [
            LicenseTemplate(license_id, kind, text) for text in notice_texts if text
        ]
    return templates
