"""Templates for common license texts and notices, in the markup parsed by ``templates``."""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*phrases: str) -> str:
    return f'<<var;name="wording";original="{phrases[0]}";match="{"|".join(phrases)}">>'


def _wildcard(name: str) -> str:
    return f'<<var;name="{name}";original="{name}";match=".+">>'


_LICENSE = _one_of("license", "licence")
_LICENSED_UNDER = (
    _one_of("licensed", "licenced", "released", "distributed", "published", "available")
    + f" under {_optional('the terms of')} {_one_of('the', 'a', 'an', '')}"
)


def _version(major: int) -> str:
    return _one_of(
        f"version {major}", f"v {major}", f"v{major}", str(major)
    ) + _optional(".0")


def _gnu_notices(variant: str, short_name: str, major: int) -> list[str]:
    name = f"{variant} General Public License"
    fsf_clause = "as published by the Free Software Foundation"
    return [
        f"{_LICENSED_UNDER} {_optional('GNU')} {_one_of(name, short_name)}, {_version(major)}",
        f"{_LICENSED_UNDER} {_optional('GNU')} {short_name}v{major}",
        f"""is free software: you can redistribute it and/or modify it under the terms of the GNU
        {name} {_optional(fsf_clause)}, {_optional("either")} {_version(major)}
        {_optional("of the License, or (at your option) any later version")}""",
    ]


def _creative_commons_notices(short_name: str, name: str) -> list[str]:
    version = _one_of("4 0", "3 0", "2 5", "2 0", "1 0")
    return [
        f"{_LICENSED_UNDER} CC {short_name} {version}",
        f"Creative Commons {name} {version} {_optional('International')} {_optional(_LICENSE)}",
    ]


_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice {_optional("(including the next paragraph)")} shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT
SHALL {_wildcard("holder")} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_wildcard("holder")}
{_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_wildcard("holder")} BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: {_optional("1.")}
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the {_one_of("name", "names")} of {_wildcard("holder")}
nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_wildcard("holder")} "AS IS" AND ANY
{_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
{_wildcard("holder")} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_HEADER_REST = f"""(the "License"); you may not use this {_one_of("file", "work")} except in
compliance with the License."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# Labels are lowercase SPDX identifiers; the CC BY labels omit the version.
TEMPLATES = {
    "agpl-3.0": _gnu_notices("Affero", "AGPL", 3),
    "apache-2.0": [
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)}, {_version(2)} {_optional(_APACHE_HEADER_REST)}"
    ],
    "bsd-2-clause": [
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        f"{_LICENSED_UNDER} BSD 2-Clause {_LICENSE}",
    ],
    "bsd-3-clause": [
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        f"{_LICENSED_UNDER} BSD 3-Clause {_LICENSE}",
    ],
    "cc-by": _creative_commons_notices("BY", "Attribution"),
    "cc-by-nc": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nd": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "cc0-1.0": [
        f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')}"
    ],
    "gpl-2.0": _gnu_notices("", "GPL", 2),
    "gpl-3.0": _gnu_notices("", "GPL", 3),
    "isc": [_ISC, f"{_LICENSED_UNDER} ISC {_LICENSE}"],
    "lgpl-3.0": _gnu_notices("Lesser", "LGPL", 3),
    "mit": [_MIT, f"{_LICENSED_UNDER} MIT {_LICENSE}"],
    "mpl-2.0": [
        f"is subject to the terms of the Mozilla Public License, {_version(2)}",
        f"{_LICENSED_UNDER} Mozilla Public License, {_version(2)}",
    ],
    "unlicense": [_UNLICENSE],
}
