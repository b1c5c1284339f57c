"""Names and standard notice templates for common licence families."""

from itertools import product

PROPRIETARY = "Proprietary"

_GRANT_VERBS = (
    "licensed",
    "licenced",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
)
_GRANT_CONNECTORS = ("under", "under the", "under a", "under the terms of the")
_OTHER_PREFIXES = (
    "License:",
    "Licence:",
    "SPDX-License-Identifier:",
    "governed by the",
    "covered by the",
    "subject to the terms of the",
    "modify it under the terms of the",
)

_CC_ATTRIBUTION = "Creative Commons Attribution"
_LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License", "MIT"),
    "Apache": ("Apache License", "Apache Software License", "Apache 2.0", "Apache"),
    "BSD": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license", "BSD"),
    "ISC": ("ISC License", "ISC"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
        "LGPLv2",
        "LGPLv3",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "MPL": ("Mozilla Public License", "MPL"),
    "EPL": ("Eclipse Public License", "EPL"),
    "CC-BY": (
        "CC BY",
        "CC BY 4.0",
        _CC_ATTRIBUTION,
        f"{_CC_ATTRIBUTION} 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        f"{_CC_ATTRIBUTION}-ShareAlike",
        f"{_CC_ATTRIBUTION}-Share Alike",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        f"{_CC_ATTRIBUTION}-NoDerivatives",
        f"{_CC_ATTRIBUTION}-NoDerivs",
        f"{_CC_ATTRIBUTION}-No Derivative Works",
        f"{_CC_ATTRIBUTION}-No Derivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        f"{_CC_ATTRIBUTION}-NonCommercial",
        f"{_CC_ATTRIBUTION}-Non Commercial",
        f"{_CC_ATTRIBUTION}-NonCommercial-ShareAlike",
    ),
    "Public-Domain": ("CC0", "CC0 1.0 Universal", "Unlicense"),
}
# Names that can also refer to something other than a licence.
AMBIGUOUS_NAMES = ("MIT", "Apache", "BSD", "ISC", "MPL", "EPL")

_GNU_PREFIX = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)

# Opening sentences of each licence's full text or standard file header.
_LICENSE_OPENINGS = {
    "MIT": (
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache": (
        'Licensed under the {Apache License}, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        "Licensed to the {Apache Software Foundation} (ASF) under one or more contributor license "
        "agreements.",
        "{Apache License} Version 2.0, January 2004",
    ),
    "BSD": (
        "Redistribution and use in {source and binary forms}, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a {BSD-style license}",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or "
        "without fee} is hereby granted",
    ),
    **{
        family: (
            f"{_GNU_PREFIX} {{{_LICENSE_NAMES[family][0]}}} as published by the Free Software Foundation",
            f"{{{_LICENSE_NAMES[family][0]}}} Version 3, {release_date} 2007",
        )
        for family, release_date in (
            ("GPL", "29 June"),
            ("LGPL", "29 June"),
            ("AGPL", "19 November"),
        )
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
        "The contents of this file are subject to the {Mozilla Public License}",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the "
        "{Eclipse Public License}",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the {public domain}.",
        "has {waived all copyright} and related or neighboring rights",
        "dedicated to the {public domain}",
        "released into the {public domain}",
        "placed in the {public domain}",
    ),
    PROPRIETARY: (
        "{All rights reserved}.",
        "{Unauthorized copying} of this file, via any medium, is strictly prohibited.",
        "No part of this publication {may be reproduced}",
    ),
}

# Sentences that share vocabulary with licence notices but grant none of the licences above.
HARD_NEGATIVES = (
    "She studied at MIT before she moved to the coast.",
    "The report was published by the MIT Press.",
    "The Apache web server is available for download.",
    "Apache Spark is a distributed engine, and version 2.0 was released in July.",
    "The BSD kernel and the GNU compiler are distributed on one disk.",
    "Mozilla released a new version of the browser to the general public.",
    "The eclipse was seen by the public under a clear sky.",
    "You need a license to drive, and a licensed doctor must sign the form.",
    "The prisoner was released under the terms of the agreement.",
    "The pub is licensed under the Licensing Act.",
    "This file is licensed under the Example Corporation License.",
    "All seats are reserved, and all rights of way are marked on the map.",
    "The reserved words of the language are all in lower case.",
    "Human rights belong to all people.",
    "Send a cc by mail to the house of commons.",
    "The domain is public and the software is free of charge.",
    "Permission to use the hall is granted by the council.",
    "No part of the work was published without attribution.",
    "People often compare the GPL with the LGPL.",
)


def standard_notices() -> dict[str, list[str]]:
    """Return the notice templates for each family. Braces mark words that must match exactly."""
    prefixes = [
        *map(" ".join, product(_GRANT_VERBS, _GRANT_CONNECTORS)),
        *_OTHER_PREFIXES,
    ]
    return {
        family: [
            *_LICENSE_OPENINGS.get(family, ()),
            *(
                f"{prefix} {{{name}}}"
                for prefix, name in product(prefixes, _LICENSE_NAMES.get(family, ()))
            ),
        ]
        for family in [*_LICENSE_NAMES, PROPRIETARY]
    }
