"""Training and reference text for licence detection.

Square brackets in a notice mark the keywords that identify its licence family. A paragraph must contain all of them to
match the notice.
"""

# Templates for common ways of declaring a licence by name.
STATEMENT_TEMPLATES = (
    "Licensed under the {} License.",
    "Released under the {}.",
    "Licensed under {}.",
    "Distributed under the terms of the {} license.",
    "Available under a {} license.",
    "Published under {}.",
    "Use of this source code is governed by a {}-style license.",
    "This file is subject to the terms of the {}.",
    "Covered by the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "{} License",
    "{} licensed",
)

# Licence names and SPDX identifiers by family, without versions.
LICENSE_NAMES = {
    "MIT": ("MIT",),
    "Apache": ("Apache", "Apache 2.0", "Apache Software"),
    "BSD": ("BSD", "BSD 2-Clause", "BSD 3-Clause", "3-Clause BSD", "2-Clause BSD"),
    "ISC": ("ISC",),
    "GPL": ("GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public"),
    "LGPL": (
        "LGPL",
        "LGPLv2",
        "LGPLv3",
        "GNU LGPL",
        "GNU Lesser General Public",
        "GNU Library General Public",
    ),
    "AGPL": ("AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public"),
    "MPL": ("MPL", "Mozilla Public"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0", "Unlicense", "Creative Commons Zero"),
}

# Distinctive sentences from licence texts and their standard headers, by family.
LICENSE_EXCERPTS = {
    "MIT": (
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the [Apache] License, Version 2.0.",
        "You may obtain a copy of the License at http://www.[apache.org/licenses]/LICENSE-2.0",
    ),
    "BSD": (
        "[Redistribution and use in source and binary forms], with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted.",
    ),
    **{
        family: (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the [{name}] "
            "License as published by the Free Software Foundation.",
        )
        for family, name in {
            "GPL": "GNU General Public",
            "LGPL": "GNU Lesser General Public",
            "AGPL": "GNU Affero General Public",
        }.items()
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the [public domain].",
        "Dedicated to the [public domain].",
        "This work is in the [public domain].",
    ),
    "proprietary": (
        "[All rights reserved].",
        "No part of this publication [may be reproduced] without the prior written permission of the publisher.",
        "[Unauthorized copying] of this file, via any medium, is strictly prohibited.",
    ),
}

# The family that grants no rights. Alongside a licence grant, its wording is just copyright boilerplate.
PROPRIETARY = "proprietary"

NOTICES = {
    family: (
        *LICENSE_EXCERPTS.get(family, ()),
        *(
            template.format(f"[{name}]")
            for name in LICENSE_NAMES.get(family, ())
            for template in STATEMENT_TEMPLATES
        ),
    )
    for family in LICENSE_NAMES | LICENSE_EXCERPTS
}

# Licences outside the families above. They use the same templates, so the model learns to rely on the licence name
# rather than the surrounding words.
OTHER_LICENSE_NAMES = (
    "Academic Free",
    "Artistic",
    "Boost Software",
    "CDDL",
    "CeCILL",
    "Common Public",
    "European Union Public",
    "GNU Free Documentation",
    "LaTeX Project Public",
    "Microsoft Public",
    "ODbL",
    "Open Data Commons Attribution",
    "Open Government",
    "OpenSSL",
    "PHP",
    "PostgreSQL",
    "PSF",
    "SIL Open Font",
    "Zlib",
    "end user",
    "evaluation",
    "same",
)

# Version suffixes that may follow any licence name.
VERSIONS = (
    "",
    "",
    "1.0",
    "2.0",
    "2.1",
    "3.0",
    "4.0 International",
    "2.0-only",
    "3.0-or-later",
    "v3",
)

# Text that commonly precedes a notice of any family.
NOTICE_PREFIXES = (
    "",
    "This work is",
    "This project is",
    "The source code of this software is",
    "Unless otherwise noted, content on this site is",
    "Copyright (c) 2019 The Authors.",
    "Copyright 2024 the contributors.",
    "Version 2.0 of this program is",
    "This is version 3.",
)

# Sentences that use licence vocabulary without declaring a licence.
HARD_NEGATIVES = (
    "She studied at MIT and got her driving license there.",
    "The general public is invited to the opening of version 3 of the exhibition.",
    "The Apache helicopter flew under the bridge.",
    "Install version 2.0 of the Apache web server from source code.",
    "All seats are reserved, and human rights are the subject of the evening.",
    "The restaurant is licensed under the local liquor act.",
    "The prisoner was released under the terms of the amnesty.",
    "A creative use of the commons is the subject of this work.",
    "The GNU compiler runs on BSD and is free of charge.",
    "Mozilla published the software in source and binary forms on Monday.",
    "The public may register a domain with or without a fee.",
    "Please cc the international team by 4 and ask for written permission.",
    "A fishing license is available to any person who meets the following conditions.",
    "You can modify this program or copy this file for any purpose of the exercise.",
)
