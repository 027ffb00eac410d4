"""Standard notice templates for common public licences, labelled by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Notice(NamedTuple):
    """A notice `text` that identifies a `license`. If several match, the highest `precedence` wins.

    Precedence is low for text shared with other licences and high for a distinguishing clause.
    """

    license: str
    text: str
    precedence: int = 0


# GNU licences: short name, full name, version, and the date in the licence title.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "1", "February 1989"),
    ("GPL", "GNU General Public License", "2", "June 1991"),
    ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GFDL", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL", "GNU Free Documentation License", "1.3", "3 November 2008"),
)

# Creative Commons licence terms, variants and versions.
_CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike"}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "NoDerivs", "4.0": "NoDerivatives"}

_OTHER_NOTICES = (
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    Notice(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        precedence=-1,
    ),
    Notice(
        "BSD-3-Clause",
        "be used to endorse or promote products derived from this software without specific prior"
        " written permission",
    ),
    Notice(
        "BSD-4-Clause",
        "All advertising materials mentioning features or use of this software must display the"
        " following acknowledgement",
        precedence=1,
    ),
    Notice(
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be"
        " copied",
        precedence=1,
    ),
    Notice("BSL-1.0", "Boost Software License, Version 1.0"),
    Notice("CC0-1.0", "CC0 1.0 Universal"),
    Notice("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    Notice("MIT", "under the MIT License"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Notice("MPL-1.1", "Mozilla Public License Version 1.1"),
    Notice("MPL-2.0", "Mozilla Public License Version 2.0"),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def _gnu_notices() -> Iterator[Notice]:
    for short_name, name, version, date in _GNU_LICENSES:
        identifier = f"{short_name}-{float(version)}"
        yield Notice(identifier, f"{name} Version {version}, {date}")
        yield Notice(identifier, f"under the {name}, version {version}")
        yield Notice(identifier, f"under the terms of the {name} version {version}")
        yield Notice(
            identifier,
            f"under the terms of the {name} as published by the Free Software Foundation, either"
            f" version {version} of the License",
        )
        for suffix in ("only", "or-later"):
            yield _spdx_notice(f"{identifier}-{suffix}")


def _cc_notices() -> Iterator[Notice]:
    for version, no_derivatives in _CC_VERSIONS.items():
        for variant in _CC_VARIANTS:
            name = "-".join(
                _CC_TERMS.get(term, no_derivatives) for term in variant.split("-")
            )
            for text in (
                f"CC {variant}",
                f"Creative Commons {name}",
                f"org/licenses/{variant}/",
            ):
                yield Notice(f"CC-{variant}-{version}", f"{text} {version}")


def _spdx_notice(identifier: str) -> Notice:
    return Notice(identifier, f"SPDX-License-Identifier: {identifier}")


_PROSE_NOTICES = (*_gnu_notices(), *_cc_notices(), *_OTHER_NOTICES)
NOTICES = (
    *dict.fromkeys(
        [*_PROSE_NOTICES, *(_spdx_notice(notice.license) for notice in _PROSE_NOTICES)]
    ),
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved", precedence=-2),
)
