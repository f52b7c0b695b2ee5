"""Notice templates and key phrases used for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One variant of a licence notice.

    Attributes:
        label: The licence identifier.
        names: Keywords that distinguish it from licences with similar notices.
        text: The notice text.
    """

    label: str
    names: str
    text: str


# Phrases that assign a label whenever their words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as"
    " published by the Free Software Foundation"
)
_GNU = {
    "gpl": ("GNU General", "GNU General Public License"),
    "lgpl": ("GNU Lesser", "GNU Lesser General Public License"),
    "agpl": ("GNU Affero", "GNU Affero General Public License"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard one-line notices for common licences, and the opening words of their full texts.
TEMPLATES = (
    Template("mit", "MIT License", "Released under the MIT License"),
    Template("mit", "MIT", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "deal restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache", "Apache License", "Licensed under the Apache License, Version 2.0"
    ),
    Template("apache", "Apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD License", "Released under the BSD License"),
    Template("bsd", "BSD", "SPDX-License-Identifier: BSD"),
    Template(
        "bsd",
        "redistribution binary",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "permission fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("mpl", "Mozilla License", "Licensed under the Mozilla Public License"),
    Template(
        "mpl",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    Template(
        "gfdl",
        "GNU Documentation",
        "under the terms of the GNU Free Documentation License",
    ),
    Template("reserved", "rights reserved", "Copyright. All rights reserved"),
    Template(
        "reserved",
        "no reproduced permission",
        "No part of this publication may be reproduced or transmitted in any form or by any means"
        " without the prior written permission of the publisher",
    ),
    *(
        template
        for label, (keywords, title) in _GNU.items()
        for template in (
            Template(label, keywords, f"Licensed under the {title}"),
            Template(label, keywords, _GNU_NOTICE.format(title)),
            Template(label, label, f"SPDX-License-Identifier: {label}"),
        )
    ),
    *(
        Template(f"cc-{code.lower()}", title, f"Licensed under {title} 4.0")
        for code, terms in _CREATIVE_COMMONS.items()
        for title in (f"CC {code}", f"Creative Commons {terms}")
    ),
)
