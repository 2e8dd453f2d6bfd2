"""Reference notices used to train the license classifier and confirm its findings."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A common license statement. ``license`` is its SPDX identifier, or the family if no version is specified."""

    family: str
    license: str
    text: str


# Reuse terms for each license family, ordered from least to most restrictive.
TERMS_BY_FAMILY = {
    "public-domain": "free",
    "MIT": "permissive",
    "BSD": "permissive",
    "ISC": "permissive",
    "Apache": "permissive",
    "CC-BY": "permissive",
    "MPL": "share-alike",
    "LGPL": "share-alike",
    "GPL": "share-alike",
    "AGPL": "share-alike",
    "GFDL": "share-alike",
    "CC-BY-SA": "share-alike",
    "CC-BY-ND": "no-derivatives",
    "CC-BY-NC": "non-commercial",
    "proprietary": "reserved",
}

# Each entry is (family, identifier prefix, common names, versions).
VERSIONED_LICENSES = (
    ("Apache", "Apache", ("Apache License", "Apache Software License"), ("2.0",)),
    ("MPL", "MPL", ("Mozilla Public License", "MPL"), ("1.1", "2.0")),
    ("GPL", "GPL", ("GNU General Public License", "GNU GPL", "GPL"), ("2.0", "3.0")),
    ("LGPL", "LGPL", ("GNU Lesser General Public License", "LGPL"), ("2.1", "3.0")),
    ("AGPL", "AGPL", ("GNU Affero General Public License", "AGPL"), ("3.0",)),
    ("GFDL", "GFDL", ("GNU Free Documentation License", "GFDL"), ("1.2", "1.3")),
    ("public-domain", "CC0", ("Creative Commons Zero", "CC0"), ("1.0",)),
    ("CC-BY", "CC-BY", ("Creative Commons Attribution", "CC BY"), ("3.0", "4.0")),
    (
        "CC-BY-SA",
        "CC-BY-SA",
        ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-ND",
        "CC-BY-ND",
        ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC",
        ("Creative Commons Attribution-NonCommercial", "CC BY-NC"),
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC-SA",
        ("Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"),
        ("4.0",),
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC-ND",
        ("Creative Commons Attribution-NonCommercial-NoDerivatives", "CC BY-NC-ND"),
        ("4.0",),
    ),
)

# Unversioned license names and distinctive phrases from the full license texts.
FIXED_NOTICES = (
    Notice("MIT", "MIT", "MIT License"),
    Notice("MIT", "MIT", "License: MIT"),
    Notice(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    Notice("BSD", "BSD", "BSD License"),
    Notice("BSD", "BSD-2-Clause", "BSD 2-Clause License"),
    Notice("BSD", "BSD-3-Clause", "BSD 3-Clause License"),
    Notice(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    Notice("ISC", "ISC", "ISC License"),
    Notice(
        "ISC",
        "ISC",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    Notice("Apache", "Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    Notice(
        "public-domain",
        "Unlicense",
        "free and unencumbered software released into the public domain",
    ),
    Notice("public-domain", "public-domain", "dedicated to the public domain"),
    Notice("public-domain", "public-domain", "work is in the public domain"),
    Notice("proprietary", "proprietary", "All rights reserved"),
    Notice(
        "proprietary", "proprietary", "No part of this publication may be reproduced"
    ),
    Notice("proprietary", "proprietary", "Alle Rechte vorbehalten"),
    Notice("proprietary", "proprietary", "Tous droits réservés"),
    Notice("proprietary", "proprietary", "Todos los derechos reservados"),
)

# Templates for sentences that commonly name a license.
SENTENCE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {} International License.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "Text is available under the {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {} or any later version.",
    "Copyright 2020 the authors. {}.",
)

# Hard negatives: unsupported or made-up names and license-like text that must not match a known family.
UNKNOWN_LICENSE_NAMES = (
    "Eclipse Public License 2.0",
    "Open Government Licence, version 3.0",
    "Artistic License 2.0",
    "Server Side Public License, version 1",
    "Community Data License 4.0",
    "general terms of the public library",
    "laws of the state",
    "license of the publisher",
)
NEGATIVE_EXAMPLES = (
    "She studied at MIT and got a driving license there.",
    "Er kam mit der Bahn und ging mit dem Hund.",
    "The Apache server in version 2.0 was released to the general public.",
    "The GNU tools are free and come with documentation.",
    "All seats are reserved, and all rights of way are marked.",
    "The creative director addressed the House of Commons without attribution.",
    "Please cc me by noon about the public domain name.",
    "BSD and other systems grant permission to any person with an account.",
)


def build_known_notices() -> list[Notice]:
    """Return the fixed notices, common variants of each license name and version, and the SPDX tags."""
    notices = list(FIXED_NOTICES)
    for family, prefix, names, versions in VERSIONED_LICENSES:
        notices += [
            Notice(family, prefix, name if " " in name else f"under the {name}")
            for name in names
        ]
        for version in versions:
            short_version = version.removesuffix(".0")
            suffixes = dict.fromkeys(
                [
                    f" {version}",
                    f", version {version}",
                    f", version {short_version}",
                    f" v{short_version}",
                ]
            )
            variants = [name + suffix for name in names for suffix in suffixes]
            variants += (
                [f"{prefix}-{version}", f"{prefix}v{short_version}"]
                if prefix.isalpha()
                else []
            )
            notices += [
                Notice(family, f"{prefix}-{version}", variant) for variant in variants
            ]
    family_by_spdx_id = {
        notice.license: notice.family
        for notice in notices
        if notice.license[0].isupper()
    }
    return notices + [
        Notice(family, spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, family in family_by_spdx_id.items()
    ]
