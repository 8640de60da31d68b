"""Default templates for licence detection: licence names and standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text to search for, with a unique template name and the label of its licence."""

    name: str
    label: str
    text: str


# Name-only templates for the three most common licences.
COMMON_NAMES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

OTHER_NAMES = (
    LicenseTemplate("agpl-name", "agpl", "GNU Affero General Public"),
    LicenseTemplate("lgpl-name", "lgpl", "GNU Lesser General Public"),
    LicenseTemplate("bsd-name", "bsd", "BSD License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate("cc-by-name", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0"),
    LicenseTemplate("reserved-name", "all-rights-reserved", "All rights reserved"),
)

# Standard grant or notice text for each licence.
NOTICES = (
    LicenseTemplate(
        "mit-grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

DEFAULT_TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
