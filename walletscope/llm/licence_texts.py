"""Standard headers and bodies of licences, by SPDX name.

Short licences are given from their first condition to their last. Of long ones
there is the passage that opens them below the title.
"""

from __future__ import annotations

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""


def gnu_header(licence: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the
    {licence} as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""


def gnu_header_of_one_version(licence: str, version: str) -> str:
    return f"""This program is free software; you can redistribute it and/or modify it under the terms of the
    {licence} version {version} as published by the Free Software Foundation."""


GNU = [("AGPL-3.0", "GNU Affero General Public License", "3"), ("GPL-2.0", "GNU General Public License", "2"),
       ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
       ("LGPL-3.0", "GNU Lesser General Public License", "3")]

PASSAGES = [
    *((name, header(licence, version).replace("This program", start)) for name, licence, version in GNU
      for header in (gnu_header, gnu_header_of_one_version)
      for start in ("This program", "This library", "This file")),
    *((name, f"under the terms of the {licence} as published by the Free Software Foundation, either version "
             f"{version} of the License") for name, licence, version in GNU),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", """TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean
     the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this
     document."""),
    ("BSD-2-Clause", f"{BSD_TWO_CLAUSES} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}"),
    ("CC-BY-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms
     and conditions of this Creative Commons Attribution 4.0 International Public License"""),
    ("CC-BY-NC-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
     terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License"""),
    ("CC-BY-SA-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
     terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License"""),
    ("GPL-2.0", """The licenses for most software are designed to take away your freedom to share and change it. By
     contrast, the GNU General Public License is intended to guarantee your freedom to share and change free
     software"""),
    ("GPL-3.0", """The GNU General Public License is a free, copyleft license for software and other kinds of
     works."""),
    ("ISC", f"{ISC_GRANT}{ISC_CONDITION} {ISC_DISCLAIMER}"),
    ("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
    ("LGPL-3.0", """This version of the GNU Lesser General Public License incorporates the terms and conditions of
     version 3 of the GNU General Public License, supplemented by the additional permissions listed below."""),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_REST}"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
     the MPL was not distributed with this file, You can obtain one at"""),
    ("MPL-2.0", """"Contributor" means each individual or legal entity that creates, contributes to the creation of,
     or owns Covered Software."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
     modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
     binary, for any purpose, commercial or non-commercial, and by any means."""),
]
