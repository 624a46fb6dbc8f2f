"""Standard texts and notices of common licenses, in SPDX template markup."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. ``form`` is ``phrase`` (mention), ``notice`` or ``text`` (full text)."""

    label: str
    form: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _var(name: str, match: str = ".+") -> str:
    return f'<<var;name="{name}";match="{match}">>'


_COPYRIGHT = _optional(
    f"Copyright {_var('holder')} {_optional('All rights reserved.')}"
)
_LICENSE = _var("license", "license|licence")
_VERSION = _var("version", "version|v|")
_GRANT_CLAUSE = (
    _optional(
        f"This {_var('work', 'work|file|program|library|project|software|code')} is"
    )
    + _var("granted", "licensed|licenced|released|distributed|published|available")
    + f"under {_optional('the terms of')} {_var('article', 'the|a|')}"
)

_NO_WARRANTY = f"""THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND {_var("spelling", "NONINFRINGEMENT|NON-INFRINGEMENT")}. IN NO EVENT SHALL
    {_var("holder")} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
    OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = f"""{_optional(f"{_optional('The')} MIT {_LICENSE} {_optional('(MIT)')}")} {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice {_optional("(including the next paragraph)")} shall be included in
    all copies or substantial portions of the Software. {_NO_WARRANTY}"""

_ISC = f"""{_optional(f"ISC {_LICENSE}")} {_COPYRIGHT}
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_var("holder")} DISCLAIMS ALL WARRANTIES WITH REGARD TO
    THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {_var("holder")} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional("1.")} Redistributions of source
    code must retain the above copyright notice, this list of conditions and the following
    disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_var("organization")} nor the
    names of its contributors may be used to endorse or promote products derived from this software
    without specific prior written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_var("provider")} "AS IS" AND ANY
    {_var("express", "EXPRESS|EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL {_var("holder")} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
    OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_APACHE = f"""{_COPYRIGHT} {_GRANT_CLAUSE} Apache {_optional(_LICENSE)}, {_VERSION} 2.0
    <<beginOptional>>(the "License"); you may not use this file except in compliance with the
    License.<<endOptional>>"""

_MPL = f"""This Source Code Form is subject to the terms of the Mozilla Public {_LICENSE},
    {_VERSION} 2.0."""

_UNLICENSE = f"""This is free and unencumbered software released into the public domain.
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
    by any means.
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
    any and all copyright interest in the software to the public domain. We make this dedication for
    the benefit of the public at large and to the detriment of our heirs and successors. We intend
    this dedication to be an overt act of relinquishment in perpetuity of all present and future
    rights to this software under copyright law. {_NO_WARRANTY}"""


def _gnu_templates(label: str, name: str, version: str) -> list[Template]:
    version_var = _var(
        "version", f"version {version}|v{version}|v {version}".replace(".", r"\.")
    )
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} {_LICENSE} as published by the Free Software Foundation,
        {_optional("either")} version {version} {_optional("of the License")}
        {_optional("or (at your option) any later version.")}"""
    return [
        Template(
            label, "notice", f"{_GRANT_CLAUSE} GNU {name} {_LICENSE}, {version_var}"
        ),
        Template(label, "notice", header),
    ]


def _creative_commons_templates(code: str, name: str) -> list[Template]:
    version = _var("version", r"1\.0|2\.0|2\.5|3\.0|4\.0")
    return [
        Template(
            f"cc-{code}", "notice", f"{_optional(_GRANT_CLAUSE)} {title} {version}"
        )
        for title in (f"CC {code}", f"Creative Commons {name}")
    ]


_NO_DERIVATIVES = _var("terms", "NoDerivatives|NoDerivs")

TEMPLATES = (
    Template("mit", "phrase", "under the MIT license"),
    Template("apache-2", "phrase", "Apache License, Version 2"),
    Template("cc-by-nc", "phrase", "CC BY-NC"),
    Template("mit", "notice", f"{_GRANT_CLAUSE} MIT {_LICENSE}"),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3", "text", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    Template("apache-2", "notice", _APACHE),
    Template("mpl-2", "notice", _MPL),
    Template("unlicense", "text", _UNLICENSE),
    *_gnu_templates("gpl-2", "General Public", "2"),
    *_gnu_templates("gpl-3", "General Public", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser General Public", "2.1"),
    *_gnu_templates("lgpl-3", "Lesser General Public", "3"),
    *_gnu_templates("agpl-3", "Affero General Public", "3"),
    *_creative_commons_templates("by", "Attribution"),
    *_creative_commons_templates("by-sa", "Attribution-ShareAlike"),
    *_creative_commons_templates("by-nd", f"Attribution-{_NO_DERIVATIVES}"),
    *_creative_commons_templates("by-nc", "Attribution-NonCommercial"),
    *_creative_commons_templates("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates(
        "by-nc-nd", f"Attribution-NonCommercial-{_NO_DERIVATIVES}"
    ),
    Template(
        "cc0", "notice", f"{_optional(_GRANT_CLAUSE)} CC0 1.0 {_optional('Universal')}"
    ),
    Template("all-rights-reserved", "notice", "All rights reserved."),
)
