"""Common license notice texts, and labeled training paragraphs generated from them."""

from __future__ import annotations

import random

UNKNOWN = "unknown"

# Common names for each license family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache Software License",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL license", "GPLv2", "GPLv3"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL license",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL license"),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "public-domain": ("CC0 1.0", "CC0 Public Domain Dedication", "Unlicense"),
}

# Standard notice texts and SPDX tags for each license family.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "Released into the public domain",
        "Dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}

_PHRASE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This project is distributed under the terms of the {}",
    "Text is available under the {}; additional terms may apply",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
)
_VERSION_SUFFIXES = (
    "",
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    ", version 2",
    ", version 3",
    " v3 or later",
)
_UNLISTED_NAMES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "Open Font License",
    "GNU Free Documentation License",
    "Open Database License",
    "commercial license",
    "same license",
)
# Hard negatives: synthetic sentences that use license vocabulary but are not notices.
_NON_LICENSE_SENTENCES = (
    "She studied at MIT and got her driving license that year",
    "Wir fahren mit dem Zug und mit dem Rad",
    "An Apache helicopter flew over the valley",
    "The Apache web server, version 2.0, was released in spring",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and all people have equal rights",
    "The House of Commons debated a creative plan",
    "A gnu is a lesser known antelope",
    "The library bought new software from the foundation",
    "Mozilla released a version of its browser for BSD systems",
    "Put the manager on cc by Friday",
    "They drove from NC to ND and flew on to SA",
    "The bar is licensed to serve anyone but those under eighteen",
    "The domain of this function is given in the documentation",
    "Permission to copy the file was granted without further conditions",
    "The attribution of this work is confidential, said the publisher",
    "The source code is part of an international project",
    "You can use this program or modify the text in any form",
)


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for every license name and notice that can confirm a prediction."""
    return [
        (family, text)
        for by_family in (LICENSE_NAMES, NOTICES)
        for family, texts in by_family.items()
        for text in texts
    ]


def generate_training_paragraphs(
    per_family: int = 150, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(family, paragraph)`` training examples.

    Half are license notices mixed with copyright lines and prose; the rest are labeled ``unknown``.
    """
    rng = random.Random(seed)

    def generate_license_mention(names: tuple[str, ...]) -> str:
        return rng.choice(_PHRASE_TEMPLATES).format(
            rng.choice(names) + rng.choice(_VERSION_SUFFIXES)
        )

    def generate_paragraph(family: str) -> str:
        if family == UNKNOWN:
            sentences = [
                (
                    generate_license_mention(_UNLISTED_NAMES)
                    if rng.random() < 0.4
                    else rng.choice(_NON_LICENSE_SENTENCES)
                )
            ]
        elif family in LICENSE_NAMES and (family not in NOTICES or rng.random() < 0.7):
            sentences = [generate_license_mention(LICENSE_NAMES[family])]
        else:
            sentences = [rng.choice(NOTICES[family])]
        if rng.random() < 0.3:
            sentences.insert(
                0, f"Copyright (c) {rng.randrange(1990, 2030)} the authors"
            )
        if family in LICENSE_NAMES and rng.random() < 0.2:
            sentences.insert(-1, "All rights reserved")
        if rng.random() < 0.3:
            sentences.append(rng.choice(_NON_LICENSE_SENTENCES))
        return ". ".join(sentences) + "."

    families = sorted({*LICENSE_NAMES, *NOTICES})
    return [
        (family, generate_paragraph(family))
        for family in (families + [UNKNOWN] * len(families)) * per_family
    ]
