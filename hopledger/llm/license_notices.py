"""The text of common license notices, used to generate training examples and matching templates."""

from dataclasses import dataclass

UNKNOWN_FAMILY = "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    """The names of a license family, and clauses quoted from its license texts."""

    names: tuple[str, ...] = ()
    clauses: tuple[str, ...] = ()


def _creative_commons_names(code: str, terms: str) -> tuple[str, ...]:
    return (
        f"CC {code}",
        f"CC {code} 3.0",
        f"CC {code} 4.0",
        f"Creative Commons {terms} 4.0 International License",
    )


LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache-2.0",
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "New BSD License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GPL-2.0",
            "GPL-3.0",
            "GPLv3",
            "GNU GPL",
            *(f"GNU General Public License{suffix}" for suffix in ("", ", version 2")),
        )
    ),
    "LGPL": LicenseFamily(
        ("LGPL-2.1", "LGPL-3.0", "GNU LGPL", "GNU Lesser General Public License")
    ),
    "AGPL": LicenseFamily(
        ("AGPL-3.0", "AGPLv3", "GNU AGPL", "GNU Affero General Public License")
    ),
    "MPL": LicenseFamily(
        ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, v. 2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "CC-BY": LicenseFamily(_creative_commons_names("BY", "Attribution")),
    "CC-BY-SA": LicenseFamily(
        _creative_commons_names("BY-SA", "Attribution-ShareAlike")
    ),
    "CC-BY-ND": LicenseFamily(
        _creative_commons_names("BY-ND", "Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseFamily(
        (
            *_creative_commons_names("BY-NC", "Attribution-NonCommercial"),
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        clauses=(
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file is strictly prohibited",
            "No part of this publication may be reproduced",
        )
    ),
}

# The minimal context around a license name in a notice.
TEMPLATE_FORMATS = (
    "under {}",
    "under the {}",
    "under a {}",
    "terms of the {}",
    "by a {}",
    "License: {}",
    "Identifier: {}",
)

# Full notice sentences with a placeholder for the license name.
NOTICE_FORMATS = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Distributed under the {}; see the accompanying file for details.",
    "This project is released under the {}.",
    "This work is licensed under a {}.",
    "Text is available under {} unless otherwise noted.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by a {}.",
    "Copyright 2019 the authors. All rights reserved. Licensed under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
CLAUSE_FORMATS = ("{}.", "Copyright (c) 2021 the authors. {}.")

# Negative examples: licenses outside the known families, and sentences with similar vocabulary that are not notices.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Eclipse Public License",
    "zlib License",
    "Open Font License, Version 1.1",
    "terms",
)
HARD_NEGATIVES = (
    "The pub lost its license after the inspection.",
    "They studied at MIT and worked in public health.",
    "The Apache server was upgraded to version 2.4.",
    "The park is open to the general public.",
    "All seats are reserved, and human rights are on the agenda.",
    "The House of Commons debated the creative industries.",
    "The prisoner was released under the terms of an amnesty.",
    "Mozilla and GNU publish source code.",
)


def build_templates() -> dict[str, list[str]]:
    """Return the templates for each family. A notice must contain at least one of them."""
    return {
        label: [
            *(fmt.format(name) for name in family.names for fmt in TEMPLATE_FORMATS),
            *family.clauses,
        ]
        for label, family in LICENSE_FAMILIES.items()
    }


def build_labelled_notices() -> list[tuple[str, str]]:
    """Return (label, sentence) pairs, where the label is a license family or `UNKNOWN_FAMILY`."""
    families = {
        **LICENSE_FAMILIES,
        UNKNOWN_FAMILY: LicenseFamily(OTHER_LICENSE_NAMES, HARD_NEGATIVES),
    }
    return [
        (label, fmt.format(phrase))
        for label, family in families.items()
        for phrases, formats in (
            (family.names, NOTICE_FORMATS),
            (family.clauses, CLAUSE_FORMATS),
        )
        for phrase in phrases
        for fmt in formats
    ]
