"""License wording as templates.

Markup: ``<<beginOptional>>`` ... ``<<endOptional>>`` encloses wording that a
text may leave out, ``<<var;match="...">>`` stands for any number of words that
each match the pattern.  Everything else is mandatory.
"""

# Short phrases that name a license family.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Notices and whole license texts, by SPDX-style identifier.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the<<beginOptional>> terms of the<<endOptional>> MIT license"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "gpl-3.0",
        "licensed under the<<beginOptional>> terms of the<<endOptional>> GNU General Public License,"
        "<<beginOptional>> version<<endOptional>> 3",
    ),
    (
        "gpl-2.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    (
        "gpl-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    (
        "lgpl-2.1-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    ),
    (
        "lgpl-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    (
        "agpl-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License<<beginOptional>> v<<endOptional>> 2.0"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0-1.0", 'To the extent possible under law, <<var;match=".+">> waived all copyright and related or neighboring rights to'),
    ("cc-by-4.0", "Licensed under<<beginOptional>> a<<endOptional>> CC BY 4.0<<beginOptional>> license<<endOptional>>"),
    ("cc-by-sa-4.0", "Licensed under<<beginOptional>> a<<endOptional>> CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under<<beginOptional>> a<<endOptional>> CC BY-NC 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice<<beginOptional>> (including the next paragraph)<<endOptional>> shall
        be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;match=".+">> BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND <<var;match=".+">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.
        <<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    ),
]
