"""Standard notice texts for common licenses, and the keywords that change their meaning."""

# Notices and opening clauses as published by the license stewards, paired with SPDX identifiers.
_SOFTWARE_NOTICES = (
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_TEMPLATES = (
    "Licensed under the {name}, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version.",
)

_CC_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_TEMPLATES = (
    "Licensed under CC {code} 4.0.",
    "Licensed under a Creative Commons {name} 4.0 International License.",
)

_OPEN_NOTICES = (
    *_SOFTWARE_NOTICES,
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    *[
        (spdx_id, template.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for template in _GNU_TEMPLATES
    ],
    *[
        (f"CC-{code}-4.0", template.format(code=code, name=name))
        for code, name in _CC_LICENSES
        for template in _CC_TEMPLATES
    ],
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)

# (license identifier, notice text) pairs. A license can have several notices.
NOTICES = (
    *_OPEN_NOTICES,
    *[
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_OPEN_NOTICES)
    ],
    ("All-Rights-Reserved", "All rights reserved."),
)

# Every notice contains one of these substrings, so text far from all of them can skip compression.
CUES = ("licen", "copyright", "reserved", "permission", "redistribut", "public domain")

NEGATIONS = frozenset({"no", "not", "never", "neither", "non"})

# Keywords that, along with version numbers, distinguish one license from another.
DECISIVE_WORDS = NEGATIONS | frozenset(
    """mit apache bsd isc mozilla mpl unlicense gnu gpl lgpl agpl lesser affero cc nc nd sa commons
    attribution noncommercial noderivatives sharealike commercial sell""".split()
)
