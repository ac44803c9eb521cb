import random

import pytest

from retailkit.llm.licenses import NOTICES, _plain_words, find_licenses


def brute_force(text):
    """License to largest share of a notice's shingles in any stretch of the notice's length."""
    def shingles(words):
        return {" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4))}

    def speaks_for(name, held, wanted):
        """Whether something speaks against each similar notice of another license."""
        others = [shingles(_plain_words(n)) for other, n in NOTICES if other != name]
        return all(held & (wanted - x) or wanted <= x for x in others if 2 * len(x & wanted) >= len(wanted))

    words, best = _plain_words(text or ""), {}
    for name, notice in NOTICES:
        wanted = _plain_words(notice)
        for k in range(max(1, len(words) - len(wanted) + 1)):
            held = shingles(words[k : k + len(wanted)])
            share = len(held & shingles(wanted)) / len(shingles(wanted))
            if share >= 0.8 and speaks_for(name, held, shingles(wanted)):
                best[name] = max(best.get(name, 0), share)
    return best


@pytest.fixture(scope="module")
def texts():
    draw, made = random.Random(9), {}
    for k in range(3 * len(NOTICES)):
        notice = NOTICES[k % len(NOTICES)][1]
        words = [draw.choice(["license", "the", "released", "work", "under", "xyz"]) for _ in range(80)]
        if k >= 2 * len(NOTICES):  # one word changed near the end, or cut off
            notice = " ".join(notice.split()[:-1])
        words.insert(draw.randrange(80), notice.upper() if k % 2 else notice)
        made[k] = " ".join(words)
    return made


def test_finds_every_notice(documents, texts):
    found = find_licenses(documents(list(texts.items()))).collect()
    expected = {(k, name) for k, t in texts.items() for name in brute_force(t)}
    assert len(expected) > 2 * len(NOTICES) - 1
    assert {(r.id, r.license) for r in found} == expected
    assert len(found) == len(expected)
    assert all(0.8 <= r.containment <= 1 for r in found)


def test_similar_licenses_are_told_apart(documents):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
           "Public License as published by the Free Software Foundation; either version {} of the License, or "
           "(at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
           "notice. 2. Redistributions in binary form must reproduce it in the documentation and/or other materials "
           "provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE AUTHORS")
    third = ("3. Neither the name of the firm nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
    texts = {
        "GPL-2.0-or-later": gnu.format("General", "2"), "GPL-3.0-or-later": gnu.format("General", "3"),
        "LGPL-3.0-or-later": gnu.format("Lesser General", "3"), "AGPL-3.0-or-later": gnu.format("Affero General", "3"),
        "GPL-2.0": "under the GNU General Public License, version 2. This work is licensed under the GNU General "
                   "Public License, version 2.",
        "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(third),
    }
    found = find_licenses(documents(list(enumerate(texts.values())))).where("license not like '% OR %'").collect()
    assert sorted((r.id, r.license) for r in found) == list(enumerate(texts))


def test_odd_rows(documents):
    notice = "Released under the MIT License."
    rows = [(1, None), (2, ""), (3, "License"), (4, notice), (4, notice), (None, notice + " " + notice),
            (5, "word " * 50_000 + notice), (6, "released under the license of MIT")]
    found = find_licenses(documents(rows)).collect()
    assert {(r.id, r.license, r.containment) for r in found} == {(4, "MIT", 1), (None, "MIT", 1), (5, "MIT", 1)}
    assert len(found) == 3
    assert next(r.first_word for r in found if r.id == 5) == 50_000
    assert find_licenses(documents(rows).limit(0)).count() == 0


def test_common_licenses_by_their_own_words(documents):
    """Beginnings of license texts and file headers as projects carry them."""
    texts = {
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                   "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/. */",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice and this permission notice appear in all "
               "copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
        "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring "
                   "rights to this work.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-NC-ND-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                           "International License. To view a copy of this license, visit the site.",
        "CC-BY-4.0": "this work is licensed under a creative commons attribution 4.0 international license",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy",
        "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                "and to alter it and redistribute it freely, subject to the following restrictions:",
    }
    found = find_licenses(documents(list(enumerate(texts.values())))).collect()
    assert sorted((r.id, r.license) for r in found) == list(enumerate(texts))
