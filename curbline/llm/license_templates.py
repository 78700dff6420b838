"""Text templates for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Licence text and the key phrases that must match exactly. With no key phrases, the whole text must match.

    A match directly preceded by a word in ``not_after`` is part of another licence's name and is ignored.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()
    not_after: tuple[str, ...] = ()


# Unversioned names of the three most common licence families.
FAMILY_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# (label, qualifier before "General Public License", version) for each GNU licence.
_GNU_LICENSES = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.0", "Library", "2"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)

# Versioned licence names and standard licence notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    *(
        LicenseTemplate(
            label,
            f"{qualifier} General Public License, version {version}",
            not_after=("library", "lesser", "affero"),
        )
        for label, qualifier, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the GNU {qualifier} General Public License as "
            f"published by the Free Software Foundation, either version {version} of the License",
            (f"GNU {qualifier} General Public License", f"version {version}"),
        )
        for label, qualifier, version in _GNU_LICENSES
    ),
    LicenseTemplate("lgpl", "Library General Public License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("cc-by-4.0", "CC BY 4.0"),
    LicenseTemplate("cc-by-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}")
        for name in (
            "mit",
            "apache-2.0",
            "gpl-2.0",
            "gpl-3.0",
            "lgpl",
            "agpl",
            "bsd",
            "isc",
            "mpl-2.0",
            "unlicense",
        )
    ),
)

TEMPLATES = FAMILY_TEMPLATES + NOTICE_TEMPLATES
