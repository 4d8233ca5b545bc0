"""Templates for the names and standard notices of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for license ``label``. A span must match at least ``min_score`` of its words."""

    label: str
    text: str
    min_score: float = 1.0


# Names of the four most common licenses.
COMMON_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of additional licenses and usage restrictions.
FURTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening lines of standard license headers. These are often reworded, so allow fuzzy matches.
NOTICES = tuple(
    Template(label, text, min_score=0.8)
    for label, text in {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
            this software and associated documentation files (the "Software"), to deal in the
            Software without restriction""",
        "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
            this file except in compliance with the License""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU General Public License as published by the Free Software Foundation""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification,
            are permitted provided that the following conditions are met""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License,
            v. 2.0. If a copy of the MPL was not distributed with this file""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
            with or without fee is hereby granted""",
        "unlicense": "This is free and unencumbered software released into the public domain",
    }.items()
)

TEMPLATES = COMMON_NAMES + FURTHER_NAMES + NOTICES
