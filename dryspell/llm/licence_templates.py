"""Default templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a licence. Required key phrases are enclosed in braces."""

    name: str
    label: str
    text: str


# Minimal licence mentions. Each is a single key phrase, so it requires an exact phrase match.
BASE_TEMPLATES = (
    Template("mit-mention", "mit", "{under the MIT license}"),
    Template("apache-2-mention", "apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc-mention", "cc-by-nc", "{CC BY-NC}"),
)

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {{GNU {kind} Public License}} "
    "as published by the Free Software Foundation, either {{version {version}}} of the License"
)
_GNU_LICENCES = {
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}

# SPDX identifiers by label.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    **{label: label.upper() for label in _GNU_LICENCES},
}

# Opening text of the licences and of their recommended notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    Template(
        "mit-text",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), {to deal in the Software '
        "without restriction}",
    ),
    Template(
        "apache-2-notice",
        "apache-2",
        "You may obtain a copy of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    Template(
        "bsd-text",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc-text",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}",
    ),
    Template(
        "mpl-2-notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "unlicense-text",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    *(
        Template(
            f"{label}-notice", label, _GNU_NOTICE.format(kind=kind, version=version)
        )
        for label, (kind, version) in _GNU_LICENCES.items()
    ),
    *(
        Template(
            f"{label}-mention",
            label,
            f"{{GNU {kind} Public License}}, {{version {version}}}",
        )
        for label, (kind, version) in _GNU_LICENCES.items()
    ),
    *(
        Template(
            f"{label}-identifier", label, f"{{SPDX-License-Identifier: {identifier}}}"
        )
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
    Template("cc-by-mention", "cc-by", "{CC BY 4.0}"),
    Template("cc-by-name", "cc-by", "{Creative Commons Attribution 4.0}"),
    Template("cc-by-sa-mention", "cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa-name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc0-mention", "cc0", "{CC0 1.0}"),
    Template("reservation", "all-rights-reserved", "{All rights reserved}"),
)
