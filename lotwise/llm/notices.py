"""Wordings by which common licenses are told, with their SPDX identifiers.

There are the notices that authors put into their files, and passages that
only the license's own text holds.  Every wording has at least five words.
"""

from __future__ import annotations


def _gnu() -> list[tuple[str, str]]:
    """GNU licenses: notices for one version or any later one, and the headings of their texts."""
    versions = [
        ("GPL-1.0", "General Public License", "1", "February 1989"),
        ("GPL-2.0", "General Public License", "2", "June 1991"),
        ("GPL-3.0", "General Public License", "3", "29 June 2007"),
        ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
        ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ]
    out = []
    for spdx, name, version, date in versions:
        later = f"either version {version} of the License, or (at your option) any later version"
        out += [
            (spdx, f"licensed under the GNU {name}, version {version}"),
            (spdx, f"under the terms of the GNU {name} version {version}"),
            (spdx, f"GNU {name} Version {version}, {date}"),
            (spdx, f"GNU {name} v{version}"),
            (spdx, f"GNU {name} as published by the Free Software Foundation, version {version} of the License"),
            (f"{spdx}-or-later", f"GNU {name} as published by the Free Software Foundation, {later}"),
        ]
    return out


def _creative_commons() -> list[tuple[str, str]]:
    kinds = [
        ("BY", ["Attribution"]),
        ("BY-SA", ["Attribution-ShareAlike", "Attribution-Share Alike"]),
        ("BY-ND", ["Attribution-NoDerivatives", "Attribution-NoDerivs"]),
        ("BY-NC", ["Attribution-NonCommercial", "Attribution-Non-Commercial"]),
        ("BY-NC-SA", ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"]),
        ("BY-NC-ND", ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"]),
    ]
    return [
        (f"CC-{kind}-{version}", wording)
        for kind, names in kinds
        for version in ("2.0", "2.5", "3.0", "4.0")
        for wording in [f"licensed under CC {kind} {version}", *[f"Creative Commons {name} {version}" for name in names]]
    ]


def _short() -> list[tuple[str, str]]:
    """One-line notices that name a license."""
    names = [
        ("MIT", "MIT License"),
        ("ISC", "ISC License"),
        ("BSD", "BSD License"),
        ("BSD-2-Clause", "BSD 2-Clause License"),
        ("BSD-3-Clause", "BSD 3-Clause License"),
        ("Apache-2.0", "Apache License, Version 2.0"),
        ("Apache-2.0", "Apache License 2.0"),
        ("MPL-2.0", "Mozilla Public License 2.0"),
        ("EPL-1.0", "Eclipse Public License 1.0"),
        ("EPL-2.0", "Eclipse Public License 2.0"),
        ("BSL-1.0", "Boost Software License, Version 1.0"),
        ("EUPL-1.2", "EUPL, Version 1.2"),
    ]
    return [(spdx, f"{verb} under the {name}") for spdx, name in names for verb in ("licensed", "released", "distributed")]


TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0-or-later", "either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0-or-later", "either version 3 of the License, or (at your option) any later version"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "Eclipse Public License v 1.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License v 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("CDDL-1.0", "Common Development and Distribution License (CDDL) Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("Zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
]

NOTICES = [*TEXTS, *_short(), *_gnu(), *_creative_commons()]
