"""License notices inside texts, in SQL functions only.

Texts are cut into overlapping windows about as long as the notices looked for. Windows and
notices that share one of ``BANDS`` MinHash values are compared exactly: a notice counts as
found when the window holds at least ``containment`` of its shingles of five words. Texts and
windows that hold too few words or shingles of the notices for that are passed over.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices as licensors ask to place them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files, to deal in the Software without restriction",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "GPL": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
           "Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
GPL_TERMS = "under the terms of the GNU General Public License as published by the Free Software Foundation, "
#: Further wordings of the same and of other licenses, and passages of the license texts themselves. Versions of a
#: license differ in one word, so a wording that names one is short enough for that word to count. ``GPL`` is any version.
WORDINGS = {
    "Apache-2.0": [
        "under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
        "licensed under the Apache-2.0 license", "under the terms of the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable "
        "copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
        "distribute the Work and such Derivative Works in Source or Object form"],
    "MIT": [
        "licensed under the MIT License", "licensed under the MIT licence", "is licensed under the MIT", "available under the MIT License",
        "distributed under the MIT License", "under the terms of the MIT License", "governed by an MIT-style license",
        "The MIT License (MIT) Copyright"],
    "MIT-text": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        'modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'],
    "ISC": [
        "licensed under the ISC License", "released under the ISC License", "under the terms of the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD": [
        "licensed under the BSD License", "released under the BSD License", "distributed under the BSD License",
        "under the terms of the BSD License", "governed by a BSD-style license", "under the BSD 3-Clause License",
        "under the BSD 2-Clause License", "under the 3-Clause BSD License", "under the 2-Clause BSD License",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "GPL-2.0": [
        "under the GNU General Public License, version 2", "under the GNU General Public License v2",
        "under the GNU General Public License v2.0", "under the GNU GPL version 2",
        GPL_TERMS + "either version 2 of the License",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": [
        "under the GNU General Public License v3", "under the GNU General Public License v3.0", "under the GNU GPL version 3",
        "under the GNU GPL v3", GPL_TERMS + "either version 3 of the License",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works"],
    "GPL": ["under the terms of the GNU General Public License", "licensed under the GNU General Public License"],
    "LGPL": [
        "under the terms of the GNU Lesser General Public License", "under the GNU Lesser General Public License",
        "under the GNU Library General Public License", "GNU LESSER GENERAL PUBLIC LICENSE Version",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
        "General Public License"],
    "AGPL-3.0": [
        "under the GNU Affero General Public License", "under the terms of the GNU Affero General Public License",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works"],
    "MPL-2.0": [
        "under the Mozilla Public License 2.0", "under the Mozilla Public License, version 2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    **{f"CC-{short}-4.0": [
        f"under a Creative Commons {name} 4.0", f"under the Creative Commons {name} 4.0", f"Creative Commons {name} 4.0 International",
        f"licensed under CC {short} 4.0", f"available under CC {short} 4.0", f"under the CC {short} 4.0", f"under a CC {short} 4.0"]
       for short, name in {
           "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
           "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
    "CC0-1.0": [
        "Creative Commons CC0 1.0 Universal", "under the CC0 1.0 Universal", "released under CC0 1.0 Universal", "licensed under the CC0 1.0",
        "has waived all copyright and related or neighboring rights to",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
KNOWN = {name: [*([NOTICES[name]] if name in NOTICES else []), *WORDINGS.get(name, [])] for name in {**NOTICES, **WORDINGS}}
SHINGLE_WORDS = 5
#: One MinHash value per band: at a similarity of 0.5 a pair is missed once in 16 million.
BANDS = 24


def words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[^\\\\s,;:()\"]*[^\\\\s,;:.()\"]', 0)"


def shingles(words: str) -> str:
    return (f"transform(sequence(1, greatest(size({words}) - {SHINGLE_WORDS - 1}, 1)), "
            f"i -> xxhash64(array_join(slice({words}, i, {SHINGLE_WORDS}), ' ')))")


def bands(shingles: str) -> str:
    return f"transform(sequence(1, {BANDS}), b -> xxhash64(b, array_min(transform({shingles}, s -> xxhash64(s, b)))))"


def needed_words(notices: Sequence[Sequence[str]], containment: float) -> list[str]:
    """Words of which every text that holds ``containment`` of a notice's shingles has one.

    The shingles of a notice that hold none of its needed words are too few for a match.
    Words about licences are taken first, then long ones, as other texts seldom have them.
    """
    needed: list[str] = []
    for notice in notices:
        left = {tuple(notice[i:i + SHINGLE_WORDS]) for i in range(max(1, len(notice) - SHINGLE_WORDS + 1))}
        enough = math.ceil(containment * len(left) - 1e-9)
        for word in sorted(set(notice), key=lambda w: (w not in needed, "licen" not in w, -len(w), w)):
            if len(left) < max(1, enough):
                break
            rest = {s for s in left if word not in s}
            if len(rest) < len(left):
                left, needed = rest, needed if word in needed else [*needed, word]
    return [w for w in needed if not any(o != w and o in w for o in needed)]


def window_widths(lengths: Sequence[int]) -> dict[int, int]:
    """The longest notice of each window width, with the shortest: no notice is under four fifths of its window."""
    widths: dict[int, int] = {}
    for n in sorted(set(lengths), reverse=True):
        widths[next((w for w in widths if w <= 1.25 * n), n)] = n
    return widths


def license_matches(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = KNOWN, containment: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, license, containment, word``: the best match of every license in every document.

    ``notices`` gives one or several wordings for each license; every wording needs at least
    five words. ``word`` is the number of words before the matching window. Texts without a
    notice, null and empty ones give no row; repeated rows count once per id. The notices are
    few and given by the caller, so they are broadcast.
    """
    wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    known = (docs.sparkSession.createDataFrame(wordings, "license string, text string")
             .withColumn("words", F.expr(words("text"))).withColumn("notice", F.expr(f"array_distinct({shingles('words')})")))
    rows = known.select("words", "notice").collect()
    needed = "|".join(map(re.escape, needed_words([r["words"] for r in rows], containment)))
    hashes = ", ".join(f"bigint('{h}')" for h in sorted({h for r in rows for h in r["notice"]}))
    starts = []
    for width, shortest in window_widths([len(r["words"]) for r in rows]).items():
        least = min(math.ceil(containment * len(r["notice"]) - 1e-9) for r in rows if shortest <= len(r["words"]) <= width)
        step, size = max(1, width // 8), max(1, width + width // 8 - SHINGLE_WORDS + 1)
        starts.append(f"transform(filter(sequence(1, greatest(size(s) + {SHINGLE_WORDS - 1 - width + step}, 1), {step}), "
                      f"i -> size(array_compact(slice(marks, i, {size}))) >= {max(1, least)}), "
                      f"i -> named_struct('word', i - 1, 'held', slice(s, i, {size})))")
    known = known.select("license", "notice", F.size("notice").alias("shingles"), F.explode(F.expr(bands("notice"))).alias("band"))
    # Windows are cut only from texts that hold a shingle of some notice, and kept if they hold enough of them for a match.
    cut = (f"transform(array({shingles('words')}), s -> transform(array(transform(s, h -> if(h in ({hashes}), h, null))), marks -> "
           f"if(exists(marks, m -> m is not null), concat({', '.join(starts)}), array()))[0])[0]")
    windows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
               .where(F.lower("text").rlike(needed)).select("id", F.expr(words("text")).alias("words"))
               .select("id", F.explode(F.expr(cut)).alias("window")).select("id", "window.word", "window.held"))
    found = (windows.withColumn("band", F.explode(F.expr(f"array_distinct({bands('held')})")))
             .join(F.broadcast(known), "band")
             .withColumn("containment", F.expr("size(array_intersect(notice, held)) / shingles"))
             .where(F.col("containment") >= containment))
    best = F.max(F.struct("containment", (-F.col("word")).alias("before"))).alias("best")
    return (found.groupBy("id", "license").agg(best)
            .select("id", "license", "best.containment", (-F.col("best.before")).alias("word")))
