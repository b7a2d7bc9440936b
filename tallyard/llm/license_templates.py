"""Text templates used to detect license statements in documents."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A phrase of at least three words and the label assigned to documents that match it.

    Attributes:
        min_similarity: One minus the fraction of characters allowed to differ. At 1, the words
            must match exactly and every occurrence is reported.
    """

    label: str
    text: str
    min_similarity: float = 1.0


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Common names of additional licenses.
NAME_PHRASES = (
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)

# Opening sentences of the standard notices, which often appear with minor wording changes.
_NOTICE_TEXTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ),
    "apache-2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted"
    ),
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "gpl-2": _GNU_NOTICE.format("General", 2),
    "gpl-3": _GNU_NOTICE.format("General", 3),
    "lgpl": _GNU_NOTICE.format("Lesser General", 3),
    "agpl": _GNU_NOTICE.format("Affero General", 3),
}
NOTICES = tuple(
    LicenseTemplate(label, text, 0.8) for label, text in _NOTICE_TEXTS.items()
)

DEFAULT_TEMPLATES = (*BASE_PHRASES, *NAME_PHRASES, *NOTICES)
