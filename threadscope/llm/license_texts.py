"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text to match. Phrases must match word for word; notices may be modified or truncated."""

    label: str
    text: str
    is_phrase: bool = False


# Phrases that identify a license family or reserve all rights.
GENERIC_PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)

# Phrases that identify a specific license.
NAMING_PHRASES = (
    Template("agpl", "affero general public license", True),
    Template("apache-2.0", "apache license version 2.0", True),
    Template("apache-2.0", "apache license 2.0", True),
    Template("bsd", "bsd license", True),
    Template("cc-by", "creative commons attribution", True),
    Template("cc-by-nc", "cc by nc", True),
    Template("cc-by-nd", "cc by nd", True),
    Template("cc-by-sa", "cc by sa", True),
    Template("cc0", "cc0 1.0", True),
    Template("lgpl", "lesser general public license", True),
    Template("mit", "mit license", True),
    Template("mpl", "mozilla public license", True),
)

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

# Standard notices or opening grant clauses of common licenses.
NOTICES = (
    Template(
        "agpl", _GNU_NOTICE.format(work="program", name="Affero General Public License")
    ),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template("gpl", _GNU_NOTICE.format(work="program", name="General Public License")),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "lgpl", _GNU_NOTICE.format(work="library", name="Lesser General Public License")
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = GENERIC_PHRASES + NAMING_PHRASES + NOTICES
