"""Templates for detecting common licenses, as (label, template) pairs.

Templates use SPDX license list markup: ``<<beginOptional>>`` and ``<<endOptional>>`` enclose
optional text, and ``<<var;name="...">>`` marks replaceable text.
"""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


_HOLDER = '<<var;name="holder">>'
_WORK = '<<var;name="work">>'

# Label suffix for matches of a license's opening only; the other terms may be missing or modified.
OPENING_SUFFIX = "-opening"

# Short phrases that name a license explicitly.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_GNU_LICENSES = (
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3", "Lesser General", "3"),
    ("agpl-3", "Affero General", "3"),
)

_CREATIVE_COMMONS = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional("1.")} Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

_BSD_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_HOLDER} nor the names of {_optional("its")} contributors
    may be used to endorse or promote products"""

_BSD_DISCLAIMER = f"""
    This software is provided by {_HOLDER} "as is" and any {_optional("express")}
    {_optional("expressed")} or implied warranties, including, but not limited to, the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed. In no event
    shall {_HOLDER} be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""

_MIT_GRANT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of {_WORK} to deal
    in the {_WORK} without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies"""

# Avoid a replaceable region in the conditions: it could match an added restriction as the work's name.
_SOFTWARE = _optional("Software") + _optional("Materials")
_IS = _optional("is") + _optional("are")

_MIT_TERMS = f"""
    of the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} {_IS} furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_SOFTWARE}. The {_SOFTWARE} {_IS} provided "as is", without warranty of any
    kind, express or implied, including but not limited to the warranties of merchantability,
    fitness for a particular purpose and {_optional("noninfringement")}
    {_optional("non-infringement")}. In no event shall {_HOLDER} be liable for any claim, damages or
    other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
    connection with the {_SOFTWARE} or the use or other dealings in the {_WORK}."""

# Full license texts, grants and standard notices.
NOTICES = (
    ("mit", _MIT_GRANT + _MIT_TERMS),
    (f"mit{OPENING_SUFFIX}", _MIT_GRANT),
    (
        "isc",
        f"""Permission to use, copy, modify, and {_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies""",
    ),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    (
        f"bsd-2-clause{OPENING_SUFFIX}",
        f"{_BSD_CONDITIONS} This software is provided by {_HOLDER} as is",
    ),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} derived from this software without specific prior
        written permission. {_BSD_DISCLAIMER}""",
    ),
    (f"bsd-3-clause{OPENING_SUFFIX}", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    (
        "mpl-2",
        f"""subject to the terms of the Mozilla Public License, {_optional("v.")}
        {_optional("version")} 2.0""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        (
            label,
            f"""under the {_optional("terms of the")} GNU {name} Public License
            {_optional("as published by the Free Software Foundation, " + _optional("either"))}
            version {version}""",
        )
        for label, name, version in _GNU_LICENSES
    ),
    *((label, f"Creative Commons {name} 4.0") for label, name in _CREATIVE_COMMONS),
    *((label, f"{label} 4.0") for label, _ in _CREATIVE_COMMONS),
)
