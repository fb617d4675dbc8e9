"""Text templates for detecting licence notices in files."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice and the key phrases that must match verbatim. With no key phrases, the full text must match."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Standalone phrases that indicate a licence family.
MENTIONS = (
    LicenceTemplate("cc-by", "CC BY"),
    LicenceTemplate("gpl", "General Public License"),
    LicenceTemplate("reserved", "All rights reserved"),
)

# Standard short notices and opening sentences of widely used public licences.
NOTICES = (
    LicenceTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenceTemplate(
        "cc-by",
        "Licensed under a Creative Commons Attribution License",
        ("Creative Commons Attribution",),
    ),
    *(
        LicenceTemplate(f"cc-by-{code.lower()}", f"Licensed under {name}", (name,))
        for code, term in (
            ("NC", "NonCommercial"),
            ("ND", "NoDerivatives"),
            ("SA", "ShareAlike"),
        )
        for name in (f"CC BY-{code}", f"Creative Commons Attribution-{term}")
    ),
    LicenceTemplate(
        "cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)
    ),
    LicenceTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    *(
        LicenceTemplate(
            f"gpl-{version}.0",
            f"under the GNU General Public License {publisher} version {version}",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for publisher in ("", "as published by the Free Software Foundation, either")
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenceTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenceTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        ("hereby granted", "free of charge", "any person obtaining a copy"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *(
        LicenceTemplate(
            name.lower(),
            f"SPDX-License-Identifier: {name}",
            (f"SPDX-License-Identifier: {name}",),
        )
        for name in (
            "AGPL",
            "Apache-2.0",
            "BSD",
            "GPL-2.0",
            "GPL-3.0",
            "ISC",
            "LGPL",
            "MIT",
            "MPL-2.0",
        )
    ),
)
