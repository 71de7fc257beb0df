"""Licences recognised in short texts made up for the test."""

from __future__ import annotations

import pytest

from gatehouse.llm import licences

MIT = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""

GPL_WARRANTY = """
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""" + GPL_WARRANTY + """
You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
""" + GPL_WARRANTY
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
APACHE = """Copyright 2020 Somebody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty.  In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""
CC0 = """To the extent possible under law, Somebody has waived all copyright and
related or neighboring rights to Some Work.
"""
BOOST = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to
do so, all subject to the following:
"""
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "dnl "])
@pytest.mark.parametrize("notice, want", [
    (MIT, ("MIT", "")), (ISC, ("ISC", "")), (BSD_2, ("BSD-2-Clause", "")), (BSD_3, ("BSD-3-Clause", "")),
    (APACHE, ("Apache", "2.0")), (MPL, ("MPL", "2.0")), (GPL_3, ("GPL-or-later", "3")), (GPL_2, ("GPL-or-later", "2")),
    (GPL_2.replace("; either version 2 of the License, or\n(at your option) any later version", "; version 2 of the License"), ("GPL", "2")),
    (GPL_2.replace("GNU General", "GNU Lesser General").replace("program", "library").replace("2", "2.1"), ("LGPL-or-later", "2.1")),
    (GPL_3.replace("GNU General", "GNU Affero General"), ("AGPL-or-later", "3")),
    (CC.format(""), ("CC-BY", "4.0")), (CC.format("-ShareAlike"), ("CC-BY-SA", "4.0")),
    (CC.format("-NonCommercial"), ("CC-BY-NC", "4.0")), (CC.format("-NoDerivatives"), ("CC-BY-ND", "4.0")),
    (CC.format("-NonCommercial-ShareAlike"), ("CC-BY-NC-SA", "4.0")),
    (CC.format("-NonCommercial-NoDerivatives"), ("CC-BY-NC-ND", "4.0")),
    ("This is free and unencumbered software released into the public domain.", ("Unlicense", "")),
    (ZLIB, ("Zlib", "")), (CC0, ("CC0", "")), (BOOST, ("BSL", "")), ("Distributed under the Boost Software License, Version 1.0.", ("BSL", "1.0")),
    (BSD_3.replace("the copyright holder", "Some Company Inc."), ("BSD-3-Clause", "")),
    ("SPDX-License-Identifier: MIT", ("MIT", "")), ("SPDX-License-Identifier: Apache-2.0", ("Apache", "2.0")),
    ("SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0", ("GPL-or-later", "2.0")),
])
def test_original_notices(notice, want, mark):
    text = "".join((mark + line).rstrip() + "\n" for line in notice.splitlines())
    assert [found[:2] for found in licences.recognise(text)] == [want]


@pytest.mark.parametrize("text, want", [
    (MIT, [("MIT", "")]),
    ("Some text without an end |\nLicensed under CC BY-NC 4.0.", [("CC-BY-NC", "4.0")]),
    ("One.\nThis work is licensed under the GNU General Public License, version 3.", [("GPL", "3")]),
    ("Licensed under the Apache License, Version 2.0. More text.\nReleased under the MIT License.", [("Apache", "2.0"), ("MIT", "")]),
    ("LICENSED UNDER THE APACHE LICENCE, VERSION 2.0!", [("Apache", "2.0")]),
    ("Available under the Example House License.", [("unknown", "")]),
    ("This project is licensed under\nthe MIT License - see the LICENSE file for details.", [("MIT", "")]),
    ("Licensed under the Apache License 2.0", [("Apache", "2.0")]),
    ("Use of this code is governed by nobody. It is released under a BSD-style license.", [("BSD", "")]),
    ("The tool (2019) is licensed under the GPLv3.", [("GPL", "3")]),
    ("made available under the terms of the Eclipse Public License v2.0 which accompanies it", [("EPL", "2.0")]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) */\nint x;", [("GPL", "2.0"), ("BSD-3-Clause", "")]),
    ("She has a driving licence, and no permission to drive.", []),
    ("", []),
])
def test_recognise(text, want):
    assert [found[:2] for found in licences.recognise(text)] == want


def test_place_and_rules():
    text = "Before.\n" + MIT
    (_, _, start, end, sentences), = licences.recognise(text)
    assert text[start:end].startswith("Permission is") and text[start:end].endswith("NONINFRINGEMENT.")
    assert sentences == ["mit-grant", "mit-notice", "as-is"]
    assert {name for _, rule in licences.RULES for name in rule} <= {name for name, _ in licences.SENTENCES} | set(licences.NAMES.values())
    for _, wording in licences.SENTENCES:
        assert licences.TELLING.search(wording) and licences.normalise(wording) == wording


def test_table(spark):
    rows = [(1, MIT), (1, MIT), (2, None), (3, ""), (None, "Released under the MIT License.")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, licence int")
    assert [(r.doc_id, r.licence) for r in licences.scan_licences(table).collect()] == [(1, "MIT"), (1, "MIT"), (None, "MIT")]
    assert licences.scan_licences(table.limit(0)).count() == 0
