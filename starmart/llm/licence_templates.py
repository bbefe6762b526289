"""Default licence notice templates for licence scanning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A notice that identifies the licence ``label``.

    ``key_phrases`` are parts of ``text`` that a match must contain verbatim. If empty, the whole text is required.
    """

    name: str
    label: str
    text: str
    key_phrases: Sequence[str] = ()


# Short phrases that identify a licence on their own.
BASE_PHRASES = (
    Template("mit-phrase", "mit", "under the mit license"),
    Template("apache-2-phrase", "apache-2", "apache license version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "cc by nc"),
)


def _gnu_templates(label: str, title: str, version: str) -> tuple[Template, Template]:
    """Build templates for a GNU licence's recommended file header and its one-line statement."""
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {title} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    statement = f"is licensed under the {title}, version {version}"
    return (
        Template(f"{label}-header", label, header, (title, f"version {version}")),
        Template(
            f"{label}-statement", label, statement, (f"{title} version {version}",)
        ),
    )


def _creative_commons_templates(label: str, terms: str) -> tuple[Template, Template]:
    """Build templates for the long and short forms of a Creative Commons statement."""
    statement = (
        f"is licensed under a Creative Commons {terms} 4.0 International License"
    )
    return (
        Template(
            f"{label}-statement", label, statement, (f"Creative Commons {terms} 4.0",)
        ),
        Template(f"{label}-short", label, f"{label} 4.0"),
    )


# The standard wording of common licence notices.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-2-header",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        ("apache license", "2.0"),
    ),
    Template(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "provided that"),
    ),
    Template(
        "mpl-2-header",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    *_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    *_creative_commons_templates("cc-by", "Attribution"),
    *_creative_commons_templates("cc-by-sa", "Attribution-ShareAlike"),
    *_creative_commons_templates("cc-by-nc", "Attribution-NonCommercial"),
    Template("rights-reserved", "all-rights-reserved", "all rights reserved"),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
