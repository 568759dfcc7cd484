"""Text templates for common licenses, keyed by SPDX identifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license or its notice."""

    license: str
    text: str


# Standard license notices, or the grant paragraphs for licenses that have no notice.
_BSD_NOTICE = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": f"""{_BSD_NOTICE}
        Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.
    """,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    """,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version.
"""
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_LICENSE_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def standard_templates() -> tuple[LicenseTemplate, ...]:
    """Return templates for license notices, "under the <name>" statements and SPDX tags."""
    notices, names = list(_NOTICES.items()), list(_LICENSE_NAMES.items())
    for acronym, name, versions in _GNU_LICENSES:
        for version in versions:
            notice = _GNU_NOTICE.format(name=name, version=version)
            notices.append((f"{acronym}-{version}-or-later", notice))
            names += [
                (f"{acronym}-{version}", f"{n} {version}")
                for n in (name, f"GNU {acronym}")
            ]
    for terms in _CC_LICENSES:
        full_name = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in terms.split("-")
        )
        for version in ("3.0", "4.0"):
            names += [
                (f"CC-{terms}-{version}", f"{n} {version}")
                for n in (f"CC {terms}", full_name)
            ]
    statements = [(spdx_id, f"under the {name}") for spdx_id, name in names]
    tags = [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(names)]
    return tuple(LicenseTemplate(*entry) for entry in notices + statements + tags)
