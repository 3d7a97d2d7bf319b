"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text to match and its label.

    A few words can co-occur in a block of text by chance, so a ``verbatim`` template matches only
    where all its words appear consecutively. Other templates also match text that is rephrased,
    reordered or partly missing.
    """

    label: str
    text: str
    verbatim: bool = False


# Phrases for which every occurrence in a text is reported.
BASE_PHRASES = (
    Template("cc-by", "cc by", verbatim=True),
    Template("gpl", "general public license", verbatim=True),
    Template("reserved", "all rights reserved", verbatim=True),
)

# Names of common licences, followed by characteristic sentences from their standard notices.
NOTICES = (
    Template("agpl", "Affero General Public License", verbatim=True),
    Template("apache-2.0", "Apache License, Version 2.0", verbatim=True),
    Template("bsd", "BSD 2-Clause", verbatim=True),
    Template("bsd", "BSD 3-Clause", verbatim=True),
    Template("cc-by", "Creative Commons Attribution", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc0", "CC0 1.0", verbatim=True),
    Template("lgpl", "Lesser General Public License", verbatim=True),
    Template("mit", "MIT License", verbatim=True),
    Template("mpl-2.0", "Mozilla Public License 2.0", verbatim=True),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)
