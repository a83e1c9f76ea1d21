"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. A ``verbatim`` template matches only when its words appear consecutively."""

    label: str
    text: str
    verbatim: bool = False


# Phrases whose occurrences are counted in the license report.
KEY_PHRASES = (
    LicenseTemplate("mit", "under the MIT License", verbatim=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
)

# Additional license names. These are too short for partial matching, so they must match verbatim.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", verbatim=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", verbatim=True),
    LicenseTemplate("cc-by", "CC BY 3.0", verbatim=True),
    LicenseTemplate("cc-by", "CC BY 4.0", verbatim=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 3.0", verbatim=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", verbatim=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", verbatim=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", verbatim=True),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", verbatim=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", verbatim=True),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", verbatim=True
    ),
    LicenseTemplate("cc0", "CC0 1.0", verbatim=True),
    LicenseTemplate("gpl", "GNU General Public License", verbatim=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", verbatim=True),
    LicenseTemplate("mpl", "Mozilla Public License", verbatim=True),
)

# SPDX tags used in source files, matched by prefix so that the version suffix is ignored.
SPDX_TAGS = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {label}", verbatim=True)
    for label in (
        "agpl",
        "apache-2",
        "bsd",
        "gpl",
        "isc",
        "lgpl",
        "mit",
        "mpl",
        "unlicense",
    )
)

# Opening text of the standard license notices, which are often reworded, rewrapped or shortened.
# All GNU licenses have nearly identical notices, so they can only be distinguished by name.
NOTICES = (
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = KEY_PHRASES + LICENSE_NAMES + SPDX_TAGS + NOTICES
