"""Phrases and templates for detecting common licence notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice template. Licences in a ``family`` are similarly worded and mutually exclusive."""

    label: str
    family: str
    text: str


# Phrases that unambiguously identify a licence when their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short notices, and the opening words of the licences that are usually quoted in full.
TEMPLATES = (
    Template("mit", "mit", "Released under the MIT License"),
    Template("mit", "mit", "Licensed under the MIT License"),
    Template("mit", "mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    Template("apache-2", "apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2", "apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("gpl-2", "gnu", "GNU General Public License, version 2"),
    Template("gpl-3", "gnu", "GNU General Public License, version 3"),
    Template("lgpl-2.1", "gnu", "GNU Lesser General Public License, version 2.1"),
    Template("lgpl-3", "gnu", "GNU Lesser General Public License, version 3"),
    Template("agpl-3", "gnu", "GNU Affero General Public License, version 3"),
    Template(
        "gpl-2",
        "gnu",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    Template(
        "gpl-3",
        "gnu",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    Template(
        "mpl-2", "mozilla", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("cc-by", "commons", "CC BY 4.0"),
    Template("cc-by", "commons", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-sa", "commons", "CC BY-SA"),
    Template("cc-by-sa", "commons", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "commons", "CC BY-NC"),
    Template("cc-by-nc", "commons", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "commons", "CC BY-ND"),
    Template("cc0", "commons", "CC0 1.0 Universal"),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
)
