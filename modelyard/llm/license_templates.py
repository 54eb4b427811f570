"""Templates for license detection: the names of common licenses and their standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference text and the ``label`` assigned to its matches. Without ``key_phrases``, every word must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


LICENSE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Versioned license names and the opening text of standard notices. Labels follow SPDX identifiers where available.
LICENSE_NOTICES = (
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version.",
            ("GNU General Public License", f"version {version} of the License"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in ("mit", "apache-2.0", "gpl-2.0", "gpl-3.0")
    ),
)
