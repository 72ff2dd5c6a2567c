"""Notice templates used by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice and its ``label``. A match must contain every key phrase verbatim.

    If no key phrases are given, the entire text is used as the key phrase.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Standard names of the three most common licence families.
FAMILY_NAMES = (
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
)

# Additional licence names and SPDX identifiers, keyed by label.
_NAMES = {
    "agpl": ["Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "apache": ["SPDX-License-Identifier: Apache"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "epl": ["Eclipse Public License"],
    "gpl": ["SPDX-License-Identifier: GPL"],
    "lgpl": ["Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License"],
    "rights-reserved": ["All rights reserved"],
}

# Opening sentences of public licence texts and their standard file headers.
_NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-header",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        ("apache license", "except in compliance"),
    ),
    Template(
        "gpl-header",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("redistribute it", "gnu general public license"),
    ),
    Template(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "are permitted provided"),
    ),
    Template(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "zlib-grant",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications,"
        " and to alter it and redistribute it freely, subject to the following restrictions",
        ("is granted to anyone", "redistribute it freely"),
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (
    *FAMILY_NAMES,
    *(Template(name, label, name) for label, names in _NAMES.items() for name in names),
    *_NOTICES,
)
