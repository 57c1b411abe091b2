"""Built-in training data for the license classifier."""

UNKNOWN = "unknown"
NO_LICENSE = "none"

# License names as they appear in notices, by family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL"),
    "apache": ("Apache License, Version 2.0", "Apache 2.0", "Apache License"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "cc-by": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL 2.0", "GPL 3.0"),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL"),
    "mit": ("MIT License", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL 2.0"),
    "public-domain": ("CC0 1.0", "Public Domain Dedication"),
}

# Abbreviations and SPDX identifiers, by family.
SHORT_NAMES = {
    "agpl": ("AGPL", "AGPLv3", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "apache": ("Apache-2.0",),
    "bsd": ("BSD", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-nc": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    "cc-by-nd": ("CC-BY-ND-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "gpl": ("GPL", "GPLv2", "GPLv3", "GPL-2.0-only", "GPL-3.0-or-later"),
    "isc": ("ISC",),
    "lgpl": ("LGPL", "LGPLv2", "LGPLv3", "LGPL-2.1-only", "LGPL-3.0-or-later"),
    "mit": ("MIT",),
    "mpl": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Excerpts from the license texts and their standard notices.
PASSAGES = {
    "apache": (
        "You may not use this file except in compliance with the License.",
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "mpl": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Sentence templates that cite a license by name.
CITATION_TEMPLATES = (
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Copyright the authors. Distributed and made available under a {}.",
    "Content is shared under a {} 4.0 International License.",
    "These files are covered by the {}.",
    "The code is available under the {}.",
)

# Citation templates that also work with short names.
SHORT_CITATION_TEMPLATES = (
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Available under the {}.",
)

# Templates stating that a license does not apply.
NEGATION_TEMPLATES = (
    "This work is not licensed under the {}.",
    "It is not released under {}.",
    "The code is no longer available under a {}.",
    "These files are not covered by the {}.",
)

# Common English words that may appear in the text around a notice.
COMMON_WORDS = """a all and any are as at be by can for free from if in is it may no not of on one or part that the
    this to under use was with without work you""".split()

# Licenses outside the known families, used to train and calibrate the unknown class.
OTHER_LICENSE_NAMES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "Educational Community License, Version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "LaTeX Project Public License",
    "Open Data Commons Attribution License",
    "Open Government Licence",
    "SIL Open Font License",
    "commercial license agreement",
    "zlib License",
    "end user license agreement",
)

# Sentences that share vocabulary with license notices but are not notices.
HARD_NEGATIVES = (
    "They renewed a driving license at the public office.",
    "The general public may use the park free of charge.",
    "They studied at MIT and now work on free software.",
    "The Apache helicopter was released from the hangar.",
    "All seats are reserved under the name of the authors.",
    "Version 2.0 was released with the source code and a list of changes.",
    "Human rights were granted to any person under the terms of the treaty.",
    "Send a copy of this file by mail, with the team in CC.",
    "The commons are a creative place to work.",
    "The licensed pilot asked for permission to modify the route.",
    "GNU and BSD tools are distributed with the system.",
    "This work is made available in the public library.",
)
