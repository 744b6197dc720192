"""Published texts of common licences and licence notices, as (label, text) pairs.

Matching ignores case and punctuation. Names and years are omitted because match chaining skips over them.
"""

from __future__ import annotations

# Every occurrence of these phrases is reported, regardless of context.
PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to
in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_LICENCES = (
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3", "Lesser General", "3"),
    ("agpl-3", "Affero General", "3"),
)
_GNU_NOTICES = (
    "GNU {name} Public License, version {version}",
    "GNU {name} Public License v{version}",
    """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as
    published by the Free Software Foundation, either version {version} of the License""",
)

_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
}
_CC_LICENCES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    **{label: label for label, _, _ in _GNU_LICENCES},
}

TEMPLATES = (
    ("mit", _MIT),
    ("apache-2", _APACHE),
    ("apache-2", "Apache License 2.0"),
    ("bsd-2-clause", _BSD_2),
    ("bsd-3-clause", _BSD_3),
    ("isc", _ISC),
    ("mpl-2", _MPL),
    ("mpl-2", "Mozilla Public License, version 2"),
    ("unlicense", _UNLICENSE),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by", "CC BY 4.0"),
    ("all-rights-reserved", "All rights reserved"),
    *(
        (label, text.format(name=name, version=n))
        for label, name, n in _GNU_LICENCES
        for text in _GNU_NOTICES
    ),
    *((f"cc-{code}", f"CC {code}") for code in _CC_LICENCES if code != "by"),
    *(
        (
            f"cc-{code}",
            " ".join(
                ["Creative Commons", *(_CC_TERMS[term] for term in code.split("-"))]
            ),
        )
        for code in _CC_LICENCES
    ),
    *(
        (label, f"SPDX-License-Identifier: {name}")
        for label, name in _SPDX_IDENTIFIERS.items()
    ),
)
