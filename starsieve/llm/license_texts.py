"""Text templates for detecting common licenses, labeled by SPDX identifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice. A match must contain every word in ``essential``."""

    license_id: str
    text: str
    essential: str = ""


# SPDX id, name used in one-line notices, and keywords that distinguish it from similar licenses.
_LICENSE_NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0", "apache 2"),
    ("MIT", "the MIT License", "mit"),
    ("ISC", "the ISC License", "isc"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "bsd 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "gnu 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "gnu 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "lesser 2 1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "affero 3"),
    ("CC0-1.0", "CC0 1.0", "cc0"),
)
# The conditions that Creative Commons licenses add to attribution.
_CC_CONDITIONS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}
_CC_LICENSE_NAMES = tuple(
    (f"CC-BY{short_suffix}-{version}", f"{name} {version}", f"{name} {version}")
    for short_suffix, long_suffix in _CC_CONDITIONS.items()
    for name in (f"CC BY{short_suffix}", f"Creative Commons Attribution{long_suffix}")
    for version in ("3.0", "4.0")
)

# Standard grant text prescribed by each license.
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{} of the License, or (at your option) any later version."""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_GRANT = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    LicenseTemplate("Apache-2.0", _APACHE_GRANT, "apache"),
    LicenseTemplate("GPL-2.0", _GNU_GRANT.format(2), "gnu 2"),
    LicenseTemplate("GPL-3.0", _GNU_GRANT.format(3), "gnu 3"),
    LicenseTemplate("MPL-2.0", _MOZILLA_GRANT, "mozilla"),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("Unlicense", _UNLICENSE_GRANT, "unencumbered"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(license_id, f"{verb} under {name}", required_words)
        for license_id, name, required_words in _LICENSE_NAMES + _CC_LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
)
