"""Templates for common licenses, keyed by SPDX identifier: names, titles, notices and short full texts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each license, and the phrases used to declare a license in a notice.
_LICENSE_NAMES = {
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
    ),
    "Artistic-1.0": ("Artistic License",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 license"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License - v 2.0"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPL v2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_LICENSE_NAMES |= {
    f"CC-{code}-{version}": (
        f"Creative Commons {terms_label} {version} {scope} License",
        f"CC {code} {version}",
    )
    for code, terms in _CREATIVE_COMMONS_TERMS.items()
    for terms_label, version, scope in (
        (terms.replace("NoDerivatives", "NoDerivs"), "3.0", "Unported"),
        (terms, "4.0", "International"),
    )
}
_NOTICE_PHRASES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

# Titles of licenses whose full text is too long to use as a template.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
}

# Standard text for file headers and license files, as published by each license's steward.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
{name} for more details. You should have received a copy of the {name} along with this program."""
_GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU Free Documentation License, Version {version} or any later version published by the Free Software Foundation;
with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in
the section entitled "GNU Free Documentation License"."""
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT
HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""
NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format(
        name="GNU Affero General Public License", version="3"
    ),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed without any
warranty. You should have received a copy of the CC0 Public Domain Dedication along with this software.""",
    "GFDL-1.2": _GFDL_NOTICE.format(version="1.2"),
    "GFDL-1.3": _GFDL_NOTICE.format(version="1.3"),
    "GPL-1.0": _GNU_NOTICE.format(name="GNU General Public License", version="1"),
    "GPL-2.0": _GNU_NOTICE.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(name="GNU General Public License", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "LGPL-2.0": _GNU_NOTICE.format(
        name="GNU Library General Public License", version="2"
    ),
    "LGPL-2.1": _GNU_NOTICE.format(
        name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_NOTICE.format(
        name="GNU Lesser General Public License", version="3"
    ),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT
WARRANTY OF ANY KIND, either express or implied. See the License for the specific language governing rights and
limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as (`license`, `text`) rows, with several rows per license."""
    templates = [*NOTICES.items(), *_LICENSE_TITLES.items()]
    for spdx_id, names in _LICENSE_NAMES.items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            (spdx_id, phrase.format(name))
            for name in names
            for phrase in _NOTICE_PHRASES
        ]
    templates_json = json.dumps(
        [{"license": spdx_id, "text": text} for spdx_id, text in templates]
    )
    parsed = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
