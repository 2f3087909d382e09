"""Text templates used to identify licence families."""

# Common names for each family. The last entry is its SPDX identifier.
LICENSE_NAMES = {
    "mit": ("the MIT License", "MIT"),
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "Apache-2.0",
    ),
    "bsd": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
        "BSD-3-Clause",
    ),
    "isc": ("the ISC License", "ISC"),
    "mpl": ("the Mozilla Public License, v. 2.0", "MPL-2.0"),
    "gpl": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
    ),
    "lgpl": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPL-2.1"),
    "agpl": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "cc-by": ("a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    "cc-by-sa": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC-BY-SA-4.0",
    ),
    "cc-by-nd": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC-BY-ND-4.0",
    ),
    "cc-by-nc": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC-BY-NC-SA-4.0",
        "CC-BY-NC-ND-4.0",
        "CC-BY-NC-4.0",
    ),
    "public-domain": (
        "the Unlicense",
        "the CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
    ),
}

# Notice sentences with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The text is available under {}.",
)

# Characteristic passages from the licence texts and their standard headers.
LICENSE_PASSAGES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {title} Public License as published by the Free Software Foundation",
        )
        for family, title in (
            ("gpl", "General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        )
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
}

# Training examples for the unknown class: licences outside the families above, and ordinary uses of the same words.
OTHER_LICENSE_NAMES = (
    "the Artistic License 2.0",
    "the Eclipse Public License, Version 1.0",
    "the European Union Public Licence",
    "the Boost Software License, Version 1.0",
    "the GNU Free Documentation License, version 1.3",
    "the Open Government Licence v3.0",
    "the zlib License",
    "a commercial license",
    "the laws of the state",
)
NEGATIVE_PASSAGES = (
    "You need a license to drive on public roads.",
    "The general public is free to use the software in any of the following forms.",
    "The work was done at MIT and published by the foundation.",
    "Version 2.0 of the Apache web server has been released.",
    "All seats are reserved, and the rights of any person are subject to these terms and conditions.",
    "The prisoner was released under the terms of an international agreement.",
    "A copy of this file may be distributed free of charge by the creative team.",
    "Copyright is the subject of this publication.",
    "The domain is available for a fee, with or without a written permission.",
)


def notices(names: tuple[str, ...]) -> list[str]:
    """Format every notice template with each licence name."""
    return [template.format(name) for name in names for template in NOTICE_TEMPLATES]


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every template."""
    name_notices = [
        (family, text)
        for family, names in LICENSE_NAMES.items()
        for text in notices(names)
    ]
    spdx_tags = [
        (family, f"SPDX-License-Identifier: {names[-1]}")
        for family, names in LICENSE_NAMES.items()
    ]
    return (
        name_notices
        + spdx_tags
        + [
            (family, text)
            for family, texts in LICENSE_PASSAGES.items()
            for text in texts
        ]
    )
