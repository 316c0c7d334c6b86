"""The standard notices by which works name their license.

Long license texts close or open with their notice, so that it marks the full
text as well. Notices of different versions and variants share most of their
words; each has *telling* words, which stand one after the other and belong to
its own license alone.
"""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    telling: str
    """A pattern for lower-cased words with single spaces between them."""
    text: str


#: Licenses of the GNU family: label, word before "General", versions.
GNU = [("gpl", "", ("2", "3")), ("lgpl", "Lesser ", ("2.1", "3")), ("agpl", "Affero ", ("3",))]
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU_TITLE = "GNU {}General Public License Version {} Copyright (C) Free Software Foundation, Inc."
GNU_SHORT = "licensed under the GNU {}General Public License"

#: Creative Commons: label, short name, long name.
COMMONS = [("cc-by", "BY", "Attribution"), ("cc-by-sa", "BY-SA", "Attribution-ShareAlike"), ("cc-by-nd", "BY-ND", "Attribution-NoDerivatives"),
           ("cc-by-nc", "BY-NC", "Attribution-NonCommercial"), ("cc-by-nc-sa", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("cc-by-nc-nd", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
       "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
       "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
       "the following disclaimer in the documentation and/or other materials provided with the distribution. ")

OTHERS = [
    Notice("apache-2.0", r"apache license( version| v)? ?2 0",
           'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
           "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    Notice("apache-2.0", r"apache license( version| v)? ?2 0", "Licensed under the Apache License 2.0"),
    Notice("mit", r"permission is hereby granted free of charge",
           "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
           "merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Notice("mit", r"under the( terms of the)? mit license", "under the MIT License"),
    Notice("bsd-2-clause", r"provided with the distribution this software is provided", BSD + "This software is provided"),
    Notice("bsd-3-clause", r"provided with the distribution (3 )?neither the name",
           BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission."),
    Notice("isc", r"distribute this software for any purpose with or without fee is hereby granted provided",
           "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice appear in all copies."),
    Notice("mpl-2.0", r"mozilla public license( version| v)? ?2 0",
           "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Notice("epl-1.0", r"eclipse public license( version)? (v ?)?1 0",
           "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    Notice("epl-2.0", r"eclipse public license( version)? (v ?)?2 0",
           "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
]


def _gnu(label: str, variant: str, version: str) -> list[Notice]:
    number = version.replace(".", " ")
    telling = (rf"gnu {variant.lower()}general public license( as published by the free software foundation)?( either)?"
               rf"( version| v)? ?{number}" + (r"(?! 1\b)" if version == "2" else ""))
    name = f"{label}-{version if '.' in version else version + '.0'}"
    return [Notice(name, telling, form.format(variant, version)) for form in (GNU_NOTICE, GNU_TITLE, GNU_SHORT)]


def _commons(label: str, short: str, name: str, version: str) -> list[Notice]:
    number = version.replace(".", " ")
    return [Notice(f"{label}-{version}", rf"cc {short.lower().replace('-', ' ')} {number}", f"licensed under CC {short} {version}"),
            Notice(f"{label}-{version}", rf"commons {name.lower().replace('-', ' ')} {number}", f"licensed under a Creative Commons {name} {version} License")]


NOTICES = [*(notice for label, variant, versions in GNU for version in versions for notice in _gnu(label, variant, version)),
           *(notice for kind in COMMONS for version in ("3.0", "4.0") for notice in _commons(*kind, version)), *OTHERS]
